"""End-to-end jobs: extract, cleanse, load, catch-up and replay.

Each job reads and writes datasets under paths it is given and returns what it wrote, read
back. Answers of the archive are staged once per run, so recomputation never repeats a fetch;
batches that are costly to recompute are staged before they are merged, and every batch is
fully evaluated before the table is touched, so a failed merge leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.config import CLEANSED_ARRIVAL, HISTORY_START, KEY, LANDED_ARRIVAL
from stratus.functions import city_code_from_file, is_landing_file
from stratus.operators.deliveries import dedup_keep_last, upsert_change_report
from stratus.operators.documents import (
    documents_within,
    flatten_documents,
    is_ok_answer,
    landed_documents,
    rows_from_landing,
    with_validation,
)
from stratus.operators.requests import backfill_requests, catchup_plan, city_watermarks, successful_responses
from stratus.operators.series import has_measure, hours_missing, repair_requests
from stratus.schemas import CLEANSED_SCHEMA, FLATTENED_SCHEMA
from stratus.sources.archive import fetch_history
from stratus.sources.cleansed import scan_cleansed, set_aside, without_set_aside, write_cleansed
from stratus.sources.curated import CuratedTable
from stratus.sources.landing import read_landing, write_landing
from stratus.sources.mixed_files import inspect_files, read_whole_files

log = logging.getLogger("stratus.jobs")


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class ExtractResult:
    landed: DataFrame
    failed: DataFrame


def run_extract(spark: SparkSession, cities: DataFrame, transport, landing_dir: str, work_dir: str,
                landing_run: int, as_of: dt.date | None = None, start: dt.date = HISTORY_START) -> ExtractResult:
    """Request every configured city's history from ``start`` to ``as_of`` and land each
    successful answer verbatim under ``landing_run``; failed answers are logged, and no
    failure stops the other cities."""
    requests = backfill_requests(cities, as_of, start)
    answers = _stage(spark, fetch_history(requests, transport, landing_run), f"{work_dir}/answers")
    ok = successful_responses(answers)
    failed = answers.where(~is_ok_answer())
    failed = _stage(spark, failed.select("response_id", "city_code", "start_date", "end_date", "status", "error"),
                    f"{work_dir}/failed_fetches")
    for row in failed.groupBy("status", "error").count().toLocalIterator():
        log.warning("fetch failed: status %s, %s, for %d requests", row["status"], row["error"], row["count"])
    write_landing(ok, landing_dir, landing_run)
    return ExtractResult(read_landing(spark, landing_dir, runs=[landing_run]), failed)


def extract_report(spark: SparkSession, cities: DataFrame, answers: DataFrame, work_dir: str,
                   as_of: dt.date | None = None, start: dt.date = HISTORY_START) -> DataFrame:
    """How a full-history extract went for every configured city: ``landed``, ``failed`` or ``unanswered``.

    With it come the number of answers, of those worth landing, of distinct hours from ``start`` to ``as_of`` in valid documents, and the
    status and error of the latest answer. Each payload is parsed once.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    known = cities.select("city_code").distinct()
    checked = with_validation(answers.join(known, "city_code", "left_semi"))
    staged = _stage(spark, checked.select(
        "city_code", "run_id", "response_id", "status", "error",
        (F.coalesce(F.col("status") == 200, F.lit(False)) & (F.coalesce("_found.keys", F.lit(0)) > 0)).alias("landed"),
        F.when(F.col("reason").isNull(), F.col("_found.time")).alias("times"),
    ), f"{work_dir}/checked")
    per_city = staged.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if("landed").alias("landed"),
        F.max_by(F.struct("status", "error"), F.struct("run_id", "response_id")).alias("_last"),
    )
    times = staged.select("city_code", F.explode("times").alias("time")).distinct()
    dated = times.where(F.to_date(F.left("time", F.lit(10))).between(F.lit(start), F.lit(as_of)))
    hours = dated.groupBy("city_code").agg(F.count(F.lit(1)).alias("hours"))
    joined = known.join(per_city, "city_code", "left").join(hours, "city_code", "left")
    outcome = F.when(F.col("landed") > 0, "landed").when(F.col("answers") > 0, "failed").otherwise("unanswered")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("answers", "landed", "hours")]
    return joined.select("city_code", outcome.alias("outcome"), *counts,
                         F.col("_last.status").alias("last_status"), F.col("_last.error").alias("last_error"))


@dataclass
class CleanseResult:
    rows: DataFrame
    rejected: DataFrame
    rows_per_city: DataFrame


def run_cleanse(spark: SparkSession, landed: DataFrame, cleansed_dir: str, quarantine_dir: str,
                work_dir: str, fmt: str = "parquet") -> CleanseResult:
    """Validate every landed document under a ``*_raw.json`` name, quarantine rejected ones
    with their reason, flatten the valid ones and write the cleansed layer by city.

    Each payload is parsed once: the verdict and the typed document are staged, and both the
    quarantine and the flattened rows are read from that stage.
    """
    checked = with_validation(landed_documents(landed))
    staged = _stage(spark, checked.select(
        "response_id", "run_id", "city_code", "file_name", "fetched_at", "reason",
        F.when(F.col("reason").isNull(), F.col("_doc")).alias("_doc"),
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    ), f"{work_dir}/checked")
    rejected = staged.where(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "city_code", "file_name", "reason", "payload", "fetched_at"
    )
    rejected.write.mode("append").parquet(quarantine_dir)
    rows = flatten_documents(staged.where(F.col("reason").isNull()), city_code_from_file("file_name"),
                             ["response_id", "run_id"])
    write_cleansed(rows, cleansed_dir, fmt)
    written = scan_cleansed(spark, cleansed_dir, FLATTENED_SCHEMA, fmt).rows
    per_city = written.groupBy("city_code").agg(F.count(F.lit(1)).alias("rows"))
    return CleanseResult(written, rejected, per_city)


def run_load(curated: CuratedTable, batch: DataFrame, order: list[str]) -> int:
    """Upsert a batch of hourly rows into curated, the latest arrival per key winning;
    returns the number of distinct batch keys."""
    return curated.merge(batch, order).batch_keys


def parallel_loads(curated: CuratedTable, batches: list[DataFrame], order: list[str]) -> list[int | Exception]:
    """Load several batches at the same time, as a scheduled and a manual load may overlap.

    All start before any ends. Readers see each load whole or not at all, and no load undoes another. Returns each one's number of distinct
    keys, or the error that stopped it: such a load leaves no row and does not touch the others.
    """
    ready = Barrier(len(batches))

    def load(batch: DataFrame) -> int:
        ready.wait()
        return run_load(curated, batch, order)

    with ThreadPoolExecutor(len(batches)) as pool:
        loads = [pool.submit(load, batch) for batch in batches]
    for failed in filter(None, (done.exception() for done in loads)):
        log.warning("a load failed: %s", failed)
    return [done.exception() or done.result() for done in loads]


def load_mixed_files(curated: CuratedTable, folder: str, work_dir: str) -> tuple[int, DataFrame]:
    """Load the cleansed Parquet files under ``folder``, whose columns and types may differ, as one batch.

    Damaged files give no row; they are logged and returned as ``path, error``, with the number of distinct keys
    loaded before them. Fails, naming it, when a required column is in no file. Nothing is
    published until the whole batch is written.
    """
    report = inspect_files(curated.spark, folder, f"{work_dir}/files")
    skipped = report.where("error is not null").select("path", "error")
    for row in skipped.toLocalIterator():
        log.warning("left out damaged file %s: %s", row["path"], row["error"])
    return run_load(curated, read_whole_files(report, CLEANSED_SCHEMA), CLEANSED_ARRIVAL), skipped


def withdraw_run(curated: CuratedTable, cleansed: DataFrame, run_id: int, loaded_from: int, aside_dir: str,
                 work_dir: str) -> list[int]:
    """Undo the load of one cleansed run, as if it had never been delivered.

    The run is set aside under ``aside_dir`` first, so that later loads (of ``without_set_aside``) skip it. Each
    key that it delivered then gets the latest row of the other runs, or the row it had in the table's version ``loaded_from``, the
    last one before the cleansed runs were loaded, or none. Returns the months rewritten, those of these keys. Withdrawing a
    run twice, or one without rows, changes nothing; one that was stopped is completed by another.
    """
    spark = curated.spark
    keys = _stage(spark, cleansed.where(F.col("run_id") == run_id).select(*KEY).distinct(), f"{work_dir}/withdrawn-keys")
    if keys.isEmpty():
        return []
    set_aside(spark, aside_dir, run_id)
    others = without_set_aside(cleansed, aside_dir).join(keys, KEY, "left_semi")
    latest = dedup_keep_last(others, order=CLEANSED_ARRIVAL)
    before = curated.read(version=loaded_from).join(keys, KEY, "left_semi")
    both = latest.withColumn("_loaded", F.lit(1)).unionByName(before.withColumn("_loaded", F.lit(0)))
    rows = _stage(spark, dedup_keep_last(both, order=["_loaded"]), f"{work_dir}/restored")
    return curated.replace_keys(keys, rows)


@dataclass
class RepairResult:
    requests: DataFrame
    filled: int
    hours_missing: DataFrame


def repair_series(spark: SparkSession, cities: DataFrame, curated: CuratedTable, transport, landing_dir: str,
                  work_dir: str, landing_run: int) -> RepairResult:
    """Fill the holes inside each configured city's series from the archive.

    Only days with missing hours, or with hours that hold no measure, are requested, and the answers are landed
    append-only under ``landing_run``. An answered hour with at least one measure goes in where the
    table has no row or an empty one, between the city's first and last hour; every other
    row stays. Returns the requests, the number of hours filled and, by city, those still missing.
    """
    requests = _stage(spark, repair_requests(curated.read(), cities), f"{work_dir}/requests")
    answers = _stage(spark, fetch_history(requests, transport, landing_run), f"{work_dir}/answers")
    write_landing(successful_responses(answers), landing_dir, landing_run)
    rows, _ = rows_from_landing(read_landing(spark, landing_dir, runs=[landing_run]), city_from="city_code")
    latest = dedup_keep_last(rows.where(has_measure()), order=LANDED_ARRIVAL)
    span = curated.read().groupBy("city_code").agg(F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"))
    inside = latest.where(has_measure()).join(span, "city_code").where(F.col("timestamp").between(F.col("_from"), F.col("_to")))
    held = curated.read().where(has_measure()).select(*KEY)
    fills = inside.join(held, KEY, "left_anti").drop("_from", "_to")
    filled = curated.merge(fills).batch_keys
    asked = curated.read().join(cities.select("city_code"), "city_code", "left_semi")
    left = _stage(spark, hours_missing(asked), f"{work_dir}/hours-missing")
    log.info("repair run %s filled %d hours", landing_run, filled)
    return RepairResult(requests, filled, left)


def upsert_landed(curated: CuratedTable, landed: DataFrame) -> tuple[int, DataFrame]:
    """Upsert the rows of every valid landed document (``*_raw.json`` names; city from the
    name) into curated. Returns the batch key count and the rejected documents."""
    rows, rejected = rows_from_landing(landing_named(landed), city_from="file_name")
    return curated.merge(rows, LANDED_ARRIVAL).batch_keys, rejected


def landing_named(landed: DataFrame) -> DataFrame:
    """Answers stored under a landing document name, ``*_raw.json``, whatever their status."""
    return landed.where(is_landing_file("file_name"))


def replay_landing(curated: CuratedTable, landed: DataFrame) -> DataFrame:
    """Rebuild curated from scratch from every landed run: valid documents are flattened, the
    latest row per key by (run_id, response_id, pos) wins, and the table is replaced whole.
    Returns the rejected documents."""
    rows, rejected = rows_from_landing(landing_named(landed), city_from="file_name")
    curated.replace_all(dedup_keep_last(rows, order=LANDED_ARRIVAL))
    return rejected


@dataclass
class CatchupResult:
    plan: DataFrame
    batch_keys: int
    upserted_per_city: DataFrame
    rejected: DataFrame


def run_catchup(spark: SparkSession, cities: DataFrame, curated: CuratedTable, transport, landing_dir: str,
                work_dir: str, landing_run: int, as_of: dt.date | None = None) -> CatchupResult:
    """Catch every configured city up from its own latest curated hour to ``as_of``.

    The plan is made from per-city marks and staged before anything is written. Answers are
    landed append-only under ``landing_run``; the rows of valid documents dated within each
    city's requested days are upserted. No cleansed files are written.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    plan = _stage(spark, catchup_plan(cities, curated.read(), as_of), f"{work_dir}/plan")
    answers = _stage(spark, fetch_history(plan, transport, landing_run), f"{work_dir}/answers")
    write_landing(successful_responses(answers), landing_dir, landing_run)
    landed = read_landing(spark, landing_dir, runs=[landing_run])
    _, rejected = rows_from_landing(landed, city_from="city_code")
    ranges = plan.select("city_code", F.col("start_date").alias("_from"), F.col("end_date").alias("_to"))
    # Most of a recorded history is older than the days asked for: such documents are not parsed whole.
    rows, _ = rows_from_landing(documents_within(landed, ranges), city_from="city_code")
    dated = rows.join(ranges, "city_code")
    day = F.to_date("timestamp")
    batch = dated.where((day >= F.col("_from")) & (day <= F.col("_to"))).drop("_from", "_to")
    batch = _stage(spark, batch, f"{work_dir}/batch")
    per_key = batch.select("city_code", "timestamp").distinct()
    per_city = per_key.groupBy("city_code").agg(F.count(F.lit(1)).alias("rows_upserted"))
    # Read from the staged batch, so the report stays valid after the merge rewrites curated.
    per_city = per_city.rollup("city_code").agg(F.sum("rows_upserted").alias("rows_upserted"))
    keys = curated.merge(batch, LANDED_ARRIVAL).batch_keys
    log.info("catch-up run %s upserted %d keys", landing_run, keys)
    return CatchupResult(plan, keys, per_city, rejected)


def catchup_dry_run(cities: DataFrame, curated: DataFrame, transport, as_of: dt.date | None = None,
                    run_id: int = 0) -> DataFrame:
    """What a catch-up would do, without landing or writing anything: per planned city, its
    requested days and how many keys it would insert, replace with new values, or replace
    unchanged. Cities already current are not listed."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    plan = catchup_plan(cities, curated, as_of)
    answers = successful_responses(fetch_history(plan, transport, run_id))
    rows, _ = rows_from_landing(answers, city_from="city_code")
    ranges = plan.select("city_code", F.col("start_date").alias("_from"), F.col("end_date").alias("_to"))
    day = F.to_date("timestamp")
    dated = rows.join(ranges, "city_code").where((day >= F.col("_from")) & (day <= F.col("_to")))
    report = upsert_change_report(curated, dedup_keep_last(dated, order=LANDED_ARRIVAL))
    zero = F.lit(0).cast("bigint")
    return plan.select("city_code", "start_date", "end_date").join(report, "city_code", "left").select(
        "city_code", "start_date", "end_date",
        *[F.coalesce(c, zero).alias(c) for c in ("inserted", "changed", "unchanged")],
    )


def catchup_until_current(spark: SparkSession, cities: DataFrame, curated: CuratedTable, transport,
                          landing_dir: str, work_dir: str, first_run: int, as_of: dt.date | None = None) -> DataFrame:
    """Repeat catch-up rounds until a round moves no configured city's mark.

    Returns one row per configured city: its mark before the first round, after the last
    round, and in how many rounds it moved. Marks of every round are kept as a table.
    """
    def marks(round_no: int) -> DataFrame:
        m = city_watermarks(cities, curated.read()).select("city_code", "max_ts")
        return m.withColumn("round", F.lit(round_no))

    history = f"{work_dir}/marks"
    marks(0).write.mode("overwrite").parquet(f"{history}/round=0")
    for round_no in count(1):
        run_catchup(spark, cities, curated, transport, landing_dir, f"{work_dir}/round-{round_no}",
                    first_run + round_no - 1, as_of)
        marks(round_no).drop("round").write.mode("overwrite").parquet(f"{history}/round={round_no}")
        seen = spark.read.parquet(history)
        now = seen.where(F.col("round") == round_no).alias("n")
        before = seen.where(F.col("round") == round_no - 1).alias("b")
        moved = now.join(before, "city_code").where(~F.col("n.max_ts").eqNullSafe(F.col("b.max_ts"))).count()
        if moved == 0:
            break
    seen = spark.read.parquet(history)
    w = Window.partitionBy("city_code").orderBy("round")
    steps = seen.withColumn("_prev", F.lag("max_ts").over(w)).withColumn(
        "_moved", F.when(F.col("round") > 0, ~F.col("max_ts").eqNullSafe(F.col("_prev"))).otherwise(False)
    )
    return steps.groupBy("city_code").agg(
        F.min_by("max_ts", "round").alias("start_mark"),
        F.max_by("max_ts", "round").alias("final_mark"),
        F.count(F.when(F.col("_moved"), 1)).cast("int").alias("rounds_moved"),
    )
