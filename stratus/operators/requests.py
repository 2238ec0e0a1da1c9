"""Archive requests, answers and the per-city high-water marks that drive catch-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.config import HISTORY_START, HOURLY_VARIABLES, MEASURES, REQUEST_TIMEZONE
from stratus.functions import city_code_from_file, is_landing_file, ntz_literal, resume_date
from stratus.operators.documents import is_ok_answer, validate_documents, with_validation


def _as_date(value) -> F.Column:
    return F.lit(value).cast("date") if value is not None else F.current_date()


def _request(cities: DataFrame, start, end) -> DataFrame:
    return cities.select(
        "city_code",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(HOURLY_VARIABLES).alias("hourly"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
    )


def backfill_requests(cities: DataFrame, as_of: dt.date | None = None, start: dt.date = HISTORY_START) -> DataFrame:
    """One request per configured city for its whole history, ``start`` to ``as_of``
    (both inclusive; ``as_of`` defaults to today's UTC date)."""
    return _request(cities, F.lit(start), _as_date(as_of))


def max_timestamp(curated: DataFrame) -> DataFrame:
    """One row: the latest stored hour overall, NULL for an empty table."""
    return curated.agg(F.max("timestamp").alias("max_ts"))


def max_timestamp_by_city(curated: DataFrame) -> DataFrame:
    """Each stored city's high-water mark; rows whose measures are all NULL count."""
    return curated.groupBy("city_code").agg(F.max("timestamp").alias("max_ts"))


def city_watermarks(cities: DataFrame, curated: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """Every configured city with its mark (NULL without data) and the day to resume from.
    Stored cities that are not configured are ignored."""
    marks = max_timestamp_by_city(curated)
    return cities.select("city_code").join(marks, "city_code", "left").select(
        "city_code", "max_ts", resume_date("max_ts", start).alias("resume_date")
    )


def catchup_plan(cities: DataFrame, curated: DataFrame, as_of: dt.date | None = None,
                 start: dt.date = HISTORY_START) -> DataFrame:
    """Per configured city, the request from its resume day to ``as_of``; a city whose
    resume day is ``as_of`` or later is current and gets none. Marks are per city."""
    marks = city_watermarks(cities, curated, start)
    planned = cities.join(marks.select("city_code", "resume_date"), "city_code")
    end = _as_date(as_of)
    planned = planned.where(F.col("resume_date") < end)
    return _request(planned, F.col("resume_date"), end)


def city_code_from_path(responses: DataFrame) -> DataFrame:
    """The city code each landing file name yields, and whether it equals the requested one."""
    landing = responses.where(is_landing_file("file_name"))
    derived = city_code_from_file("file_name")
    return landing.select(
        "response_id", "file_name", derived.alias("derived_code"),
        (derived == F.col("city_code")).alias("matches"),
    )


def successful_responses(responses: DataFrame) -> DataFrame:
    """Answers with HTTP 200 and a non-empty JSON object; every other answer is dropped."""
    return responses.where(is_ok_answer())


def latest_landing_run(responses: DataFrame) -> DataFrame:
    """Per city, the landed answers of its latest run only (all of them when several share it)."""
    landed = successful_responses(responses)
    latest = landed.groupBy("city_code").agg(F.max("run_id").alias("run_id"))
    return landed.join(latest, ["city_code", "run_id"], "left_semi").select(
        "response_id", "run_id", "city_code", "start_date", "end_date"
    )


def fetch_health_by_run(responses: DataFrame) -> DataFrame:
    """Per ingest run: requests, answers by outcome, payload characters and cities."""
    status = F.col("status")
    return responses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_ok_answer(), 1)).alias("ok"),
        F.count(F.when(status == 429, 1)).alias("throttled"),
        F.count(F.when((status >= 500) & (status <= 599), 1)).alias("server_error"),
        F.count(F.when(status.isNull(), 1)).alias("no_answer"),
        F.coalesce(F.sum(F.length("payload")), F.lit(0)).cast("bigint").alias("payload_chars"),
        F.countDistinct("city_code").alias("cities"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def rejected_documents_report(responses: DataFrame) -> DataFrame:
    """Rejected answers per run and reason, with the number of cities involved."""
    return validate_documents(responses).groupBy("run_id", "reason").agg(
        F.count(F.lit(1)).alias("documents"), F.countDistinct("city_code").alias("cities")
    )


def retry_failed_requests(responses: DataFrame) -> DataFrame:
    """Requests (city and date range) whose latest attempt failed, to be sent again."""
    latest = responses.groupBy("city_code", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "error", "run_id"), F.struct("run_id", "response_id")).alias("_l"),
    )
    failed = F.col("_l.status").isNull() | (F.col("_l.status") != 200)
    return latest.where(failed).select(
        "city_code", "start_date", "end_date", "attempts",
        F.col("_l.status").alias("last_status"),
        F.col("_l.error").alias("last_error"),
        F.col("_l.run_id").alias("last_run_id"),
    )


def coordinate_drift(cities: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Per configured city, each grid point its deliveries used, how many rows used it, and
    its distance (largest of the two degree differences) from the configured point."""
    points = (
        cleansed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("city_code", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = points.join(cities.select("city_code", "lat", "lon"), "city_code")
    return joined.select(
        "city_code", "latitude", "longitude", "rows",
        F.greatest(F.abs(F.col("latitude") - F.col("lat")), F.abs(F.col("longitude") - F.col("lon"))).alias("distance_deg"),
    )


def orphan_cities(cities: DataFrame, curated: DataFrame) -> DataFrame:
    """Cities stored but not configured (with their row count), and configured cities
    without data."""
    stored = curated.groupBy("city_code").agg(F.count(F.lit(1)).alias("rows"))
    configured = cities.select("city_code").distinct().withColumn("_cfg", F.lit(True))
    joined = stored.join(configured, "city_code", "full_outer")
    return joined.where(F.col("_cfg").isNull() | F.col("rows").isNull()).select(
        "city_code",
        F.when(F.col("_cfg").isNull(), F.lit("not_configured")).otherwise(F.lit("no_data")).alias("kind"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def freshness_lag(cities: DataFrame, curated: DataFrame, as_of) -> DataFrame:
    """Per configured city: its latest hour, whole hours from it to ``as_of``, and its latest
    hour carrying any measure."""
    valued = F.lit(False)
    for m in MEASURES:
        valued = valued | F.col(m).isNotNull()
    marks = curated.groupBy("city_code").agg(
        F.max("timestamp").alias("max_ts"),
        F.max(F.when(valued, F.col("timestamp"))).alias("last_valued_ts"),
    )
    at = ntz_literal(as_of)
    joined = cities.select("city_code").join(marks, "city_code", "left")
    return joined.select(
        "city_code",
        "max_ts",
        F.timestamp_diff("HOUR", F.col("max_ts"), at).cast("bigint").alias("lag_hours"),
        "last_valued_ts",
    )


def misnamed_answers(responses: DataFrame) -> DataFrame:
    """Successful answers stored under a name that is not a landing document name (such as
    ``<code>.json``): cleansing skips them, so they are listed for renaming and replay,
    with the name they would need."""
    skipped = successful_responses(responses).where(~is_landing_file("file_name"))
    return skipped.select(
        "response_id", "run_id", "city_code", "file_name",
        F.concat("city_code", F.lit("_raw.json")).alias("expected_name"),
    )


def landing_run_report(responses: DataFrame) -> DataFrame:
    """Per ingest run: answers received, documents that would flatten and those rejected,
    and the hourly rows the valid documents hold."""
    checked = with_validation(responses)
    valid = F.col("reason").isNull()
    return checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(valid, 1)).alias("valid_documents"),
        F.count(F.when(~valid, 1)).alias("rejected_documents"),
        F.coalesce(F.sum(F.when(valid, F.size("_doc.hourly.time"))), F.lit(0)).cast("bigint").alias("hourly_rows"),
    )
