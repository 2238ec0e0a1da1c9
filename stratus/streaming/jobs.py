"""Streaming jobs over the landing layer, the cleansed layer and the archive answers.

``foreachBatch`` sinks merge each micro-batch into tables by key with merges that are
idempotent, so the at-least-once delivery of a micro-batch after a failure is harmless.
Reports that must take late data of any age (corrections, late answers) keep their state
as tables keyed like the data, not as event-time state with a watermark, which would drop
late rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.config import CLEANSED_ARRIVAL, KEY, LANDED_ARRIVAL, VALUE_COLUMNS
from stratus.functions import is_landing_file, nan_to_null
from stratus.operators.climate import daily_city_summary
from stratus.operators.documents import is_ok_answer, rows_from_landing, with_validation
from stratus.schemas import CLEANSED_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.curated import MONTH, CuratedTable, month_of
from stratus.sources.landing import LANDING_SCHEMA, TIME_OPTIONS
from stratus.sources.versions import current_version, publish_version

QUARANTINE_COLUMNS = ["response_id", "run_id", "city_code", "reason", "payload", "fetched_at"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_landing(spark: SparkSession, landing_dir: str, curated: CuratedTable, quarantine_dir: str,
                   checkpoint_dir: str, available_now: bool = True, interval: str = "1 hour",
                   fmt: str = "json") -> StreamingQuery:
    """Stream landed answers into curated: validate, flatten, upsert.

    Each micro-batch's rejected documents go to ``quarantine_dir/batch=<id>`` (rewritten if
    the batch is replayed); its valid rows are merged into curated, the latest
    (run_id, response_id, pos) per key winning within the batch and the batch winning over
    stored rows. Runs must be landed in run order.
    """
    source = spark.readStream.schema(LANDING_SCHEMA).format(fmt).options(**TIME_OPTIONS).load(landing_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = rows_from_landing(batch.where(is_landing_file("file_name")), city_from="file_name")
        rejected.select(*[c for c in QUARANTINE_COLUMNS] + ["file_name"]).write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch={batch_id}"
        )
        curated.merge(rows, LANDED_ARRIVAL)

    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def quarantine_answers(spark: SparkSession, answers_dir: str, quarantine_dir: str, checkpoint_dir: str,
                       available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Append every invalid archive answer to the quarantine table as it arrives, with its
    reason and the original payload. The file sink commits each micro-batch exactly once."""
    source = spark.readStream.schema(RESPONSE_SCHEMA).parquet(answers_dir)
    checked = with_validation(source).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    writer = checked.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option(
        "path", quarantine_dir).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def fetch_health(spark: SparkSession, answers_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Hourly fetch outcomes (requests, ok, failed) by ``fetched_at`` window.

    Late answers still count in their hour: the aggregate keeps one state row per hour
    window and no watermark, and each micro-batch rewrites the whole (small) result table.
    """
    source = spark.readStream.schema(RESPONSE_SCHEMA).parquet(answers_dir)
    ok = is_ok_answer()
    health = source.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(~ok, 1)).alias("failed"),
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "requests", "ok", "failed")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = health.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def _cleansed_source(spark: SparkSession, cleansed_dir: str) -> DataFrame:
    return spark.readStream.schema(CLEANSED_SCHEMA).parquet(cleansed_dir)


ARRIVAL_TYPES = [("run_id", "bigint"), ("source_file", "string"), ("pos", "int")]


def daily_summary(spark: SparkSession, cleansed_dir: str, state_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Daily weather per city, kept current as cleansed deliveries stream in.

    Each micro-batch is merged into a latest-row-per-key table that stores every key's
    arrival (run_id, source_file, pos), so the latest delivery wins whatever order batches
    come in. The daily summaries of the months the batch touched are then recomputed from
    that table and replace those months in ``out_dir``; the recomputed days of the batch are
    also written to ``out_dir/../updates/batch=<id>``.
    """
    latest = CuratedTable(spark, f"{state_dir}/latest", f"{state_dir}/work", arrival=ARRIVAL_TYPES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        result = latest.merge(batch, CLEANSED_ARRIVAL)
        if not result.months:
            return
        rows = latest.read(result.months).select(*KEY, *VALUE_COLUMNS)
        daily = daily_city_summary(rows).withColumn(MONTH, month_of(F.col("day")))
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(out_dir)
        touched = result.latest.select("city_code", F.to_date("timestamp").alias("day")).distinct()
        fresh = spark.read.parquet(out_dir).where(F.col(MONTH).isin(result.months)).drop(MONTH)
        fresh.join(touched, ["city_code", "day"], "left_semi").write.mode("overwrite").parquet(
            f"{state_dir}/updates/batch={batch_id}"
        )

    writer = _cleansed_source(spark, cleansed_dir).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def newest_rows(rows: DataFrame) -> DataFrame:
    """The rows of each city's newest hour. Finding them takes one value a city, not a sort of whole rows."""
    newest = rows.groupBy("city_code").agg(F.max("timestamp").alias("_newest")).withColumnRenamed("city_code", "_city")
    same = F.col("city_code").eqNullSafe(F.col("_city")) & F.col("timestamp").eqNullSafe(F.col("_newest"))
    return rows.join(F.broadcast(newest), same, "left_semi")


def latest_reading(spark: SparkSession, cleansed_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Per city, the newest hour delivered so far and the values of its latest delivery.

    Each micro-batch is first reduced to the rows of each city's newest hour, so that few rows are compared whole,
    then to one candidate per city, and merged with the stored table of one row per city by
    (timestamp, arrival): a maximum, so batch order and replays do not matter.
    """
    order = F.struct("timestamp", *CLEANSED_ARRIVAL)
    carried = ["timestamp", *CLEANSED_ARRIVAL, "temperature", "humidity", "precipitation", "wind_speed"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[nan_to_null(c).alias(c) if c in VALUE_COLUMNS[2:] else F.col(c) for c in batch.columns])
        candidates = newest_rows(rows).groupBy("city_code").agg(F.max_by(F.struct(*carried), order).alias("_c"))
        candidates = candidates.select("city_code", *[F.col(f"_c.{c}").alias(c) for c in carried])
        stored = current_version(spark, out_dir)
        both = candidates
        if stored:
            both = candidates.unionByName(spark.read.parquet(f"{out_dir}/{stored['folder']}"))
        best = both.groupBy("city_code").agg(F.max_by(F.struct(*carried), order).alias("_c")).select(
            "city_code", *[F.col(f"_c.{c}").alias(c) for c in carried])
        folder = f"batch={batch_id}-{uuid.uuid4().hex}"
        best.write.parquet(f"{out_dir}/{folder}")
        publish_version(spark, out_dir, {"folder": folder})

    writer = _cleansed_source(spark, cleansed_dir).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_latest_reading(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-city latest readings maintained by :func:`latest_reading`."""
    return spark.read.parquet(f"{out_dir}/{current_version(spark, out_dir)['folder']}").select(
        "city_code", F.col("timestamp").alias("latest_ts"), "temperature", "humidity", "precipitation", "wind_speed"
    )


def read_daily_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily summaries maintained by :func:`daily_summary`."""
    return spark.read.parquet(out_dir).drop(MONTH)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined answers written by :func:`quarantine_answers` or :func:`ingest_landing`."""
    return spark.read.parquet(quarantine_dir).select(*QUARANTINE_COLUMNS)
