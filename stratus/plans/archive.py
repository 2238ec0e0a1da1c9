"""Queries over the city list, the archive answers and the curated high-water marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import CURATED_COLUMNS, SNAPSHOT_AS_OF
from stratus.functions import timestamp_text
from stratus.operators import requests as ops
from stratus.operators.documents import validate_documents as validate
from stratus.sources.tables import archive_responses, city_registry, cleansed_readings, curated_hourly


def city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured city list with its fixed schema, values as stored."""
    return city_registry(spark, tables_dir)


def backfill_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """One full-history archive request per configured city."""
    return ops.backfill_requests(city_registry(spark, tables_dir), as_of)


def max_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored hour overall."""
    return ops.max_timestamp(curated_hourly(spark, tables_dir))


def max_timestamp_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored city's latest hour."""
    return ops.max_timestamp_by_city(curated_hourly(spark, tables_dir))


def city_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured city with its mark and resume date."""
    return ops.city_watermarks(city_registry(spark, tables_dir), curated_hourly(spark, tables_dir))


def catchup_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """The request of each configured city that is behind ``as_of``."""
    return ops.catchup_plan(city_registry(spark, tables_dir), curated_hourly(spark, tables_dir), as_of)


def city_code_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city code each landing file name yields."""
    return ops.city_code_from_path(archive_responses(spark, tables_dir))


def latest_landing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, its landed answers of the latest run."""
    return ops.latest_landing_run(archive_responses(spark, tables_dir))


def fetch_health_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer outcomes and volume per ingest run."""
    return ops.fetch_health_by_run(archive_responses(spark, tables_dir))


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer that cannot become hourly rows, with its reason."""
    return validate(archive_responses(spark, tables_dir))


def rejected_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected answers per run and reason."""
    return ops.rejected_documents_report(archive_responses(spark, tables_dir))


def retry_failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose latest attempt failed."""
    return ops.retry_failed_requests(archive_responses(spark, tables_dir))


def coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid points of each configured city's deliveries against its configured point."""
    return ops.coordinate_drift(city_registry(spark, tables_dir), cleansed_readings(spark, tables_dir))


def orphan_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored but unconfigured cities, and configured cities without data."""
    return ops.orphan_cities(city_registry(spark, tables_dir), curated_hourly(spark, tables_dir))


def freshness_lag(spark: SparkSession, tables_dir: str,
                  as_of: dt.datetime = dt.datetime.combine(SNAPSHOT_AS_OF, dt.time())) -> DataFrame:
    """How far each configured city lags behind ``as_of``."""
    return ops.freshness_lag(city_registry(spark, tables_dir), curated_hourly(spark, tables_dir), as_of)


def misnamed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful answers that cleansing skips because of their file name."""
    return ops.misnamed_answers(archive_responses(spark, tables_dir))


def landing_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers, valid and rejected documents, and hourly rows per ingest run."""
    return ops.landing_run_report(archive_responses(spark, tables_dir))


def export_curated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table with its key time as canonical text."""
    curated = curated_hourly(spark, tables_dir)
    return curated.select(
        "city_code", timestamp_text("timestamp").alias("ts_text"),
        *[F.col(c) for c in CURATED_COLUMNS[2:]],
    )


_VARIABLES = "'temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m'"

CITY_DIMENSION_SQL = """
SELECT id, city_code, name, country, lat, lon, population, is_capital FROM city_registry
"""

BACKFILL_REQUESTS_SQL = f"""
SELECT city_code, lat AS latitude, lon AS longitude, DATE '2016-01-01' AS start_date,
       DATE '2027-01-08' AS end_date, {_VARIABLES} AS hourly, 'UTC' AS timezone
FROM city_registry
"""

MAX_TIMESTAMP_SQL = "SELECT max(timestamp) AS max_ts FROM curated_hourly"

MAX_TIMESTAMP_BY_CITY_SQL = "SELECT city_code, max(timestamp) AS max_ts FROM curated_hourly GROUP BY 1"

_WATERMARKS = """
SELECT r.city_code, m.max_ts, coalesce(CAST(m.max_ts AS DATE), DATE '2016-01-01') AS resume_date
FROM city_registry r
LEFT JOIN (SELECT city_code, max(timestamp) AS max_ts FROM curated_hourly GROUP BY 1) m ON m.city_code = r.city_code
"""

CITY_WATERMARKS_SQL = _WATERMARKS

CATCHUP_PLAN_SQL = f"""
SELECT r.city_code, r.lat AS latitude, r.lon AS longitude, w.resume_date AS start_date,
       DATE '2027-01-08' AS end_date, {_VARIABLES} AS hourly, 'UTC' AS timezone
FROM city_registry r JOIN ({_WATERMARKS}) w ON w.city_code = r.city_code
WHERE w.resume_date < DATE '2027-01-08'
"""

CITY_CODE_FROM_PATH_SQL = """
SELECT response_id, file_name, replace(regexp_replace(file_name, '\\.json$', ''), '_raw', '') AS derived_code,
       replace(regexp_replace(file_name, '\\.json$', ''), '_raw', '') = city_code AS matches
FROM archive_responses WHERE ends_with(file_name, '_raw.json')
"""

# An answer worth landing: HTTP 200 and a JSON object with at least one key.
_OK = """(coalesce(status = 200, false) AND CASE WHEN coalesce(json_valid(payload), false)
  THEN coalesce(json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0, false) ELSE false END)"""

LATEST_LANDING_RUN_SQL = f"""
WITH landed AS (SELECT * FROM archive_responses WHERE {_OK})
SELECT response_id, run_id, city_code, start_date, end_date FROM landed
WHERE run_id = (SELECT max(run_id) FROM landed l WHERE l.city_code = landed.city_code)
"""

FETCH_HEALTH_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS requests,
       count(*) FILTER (WHERE {_OK}) AS ok,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE status IS NULL) AS no_answer,
       CAST(coalesce(sum(length(payload)), 0) AS BIGINT) AS payload_chars,
       count(DISTINCT city_code) AS cities,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM archive_responses GROUP BY run_id
"""

# The checks of a landed document, in the order they are applied, over any relation with
# the columns of the archive table.
def document_checks_sql(source: str = "archive_responses") -> str:
    return """
checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(status = 200, false) THEN 'not_ok_status'
      WHEN doc IS NULL OR NOT coalesce(json_type(doc) = 'OBJECT', false) THEN 'not_json'
      WHEN NOT (coalesce(json_type(doc, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
            AND coalesce(json_type(doc, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
            AND coalesce(json_type(doc, '$.hourly') = 'OBJECT', false)
            AND coalesce(json_type(doc, '$.hourly.time') = 'ARRAY', false)
            AND coalesce(json_type(doc, '$.hourly.temperature_2m') = 'ARRAY', false)
            AND coalesce(json_type(doc, '$.hourly.relative_humidity_2m') = 'ARRAY', false)
            AND coalesce(json_type(doc, '$.hourly.precipitation') = 'ARRAY', false)
            AND coalesce(json_type(doc, '$.hourly.wind_speed_10m') = 'ARRAY', false)) THEN 'missing_field'
      WHEN NOT (json_array_length(doc, '$.hourly.time') = json_array_length(doc, '$.hourly.temperature_2m')
            AND json_array_length(doc, '$.hourly.time') = json_array_length(doc, '$.hourly.relative_humidity_2m')
            AND json_array_length(doc, '$.hourly.time') = json_array_length(doc, '$.hourly.precipitation')
            AND json_array_length(doc, '$.hourly.time') = json_array_length(doc, '$.hourly.wind_speed_10m')) THEN 'unequal_length'
      WHEN coalesce(list_bool_or(list_transform(json_extract(doc, '$.hourly.time[*]'),
             lambda x: json_type(x) <> 'VARCHAR'
                  OR NOT regexp_full_match(x ->> '$', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                  OR try_strptime(x ->> '$', '%Y-%m-%dT%H:%M') IS NULL)), false) THEN 'bad_time'
      WHEN coalesce(list_bool_or(list_transform(
             list_concat(json_extract(doc, '$.hourly.temperature_2m[*]'),
                         json_extract(doc, '$.hourly.relative_humidity_2m[*]'),
                         json_extract(doc, '$.hourly.precipitation[*]'),
                         json_extract(doc, '$.hourly.wind_speed_10m[*]')),
             lambda x: json_type(x) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))), false) THEN 'bad_measure'
    END AS reason
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS doc
        FROM {source}))
""".format(source=source)


DOCUMENT_CHECKS = document_checks_sql()

VALIDATE_DOCUMENTS_SQL = "WITH " + DOCUMENT_CHECKS + """
SELECT response_id, run_id, city_code, reason FROM checked WHERE reason IS NOT NULL
"""

REJECTED_DOCUMENTS_REPORT_SQL = "WITH " + DOCUMENT_CHECKS + """
SELECT run_id, reason, count(*) AS documents, count(DISTINCT city_code) AS cities
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""

RETRY_FAILED_REQUESTS_SQL = """
SELECT city_code, start_date, end_date, count(*) AS attempts,
       arg_max_null(status, (run_id, response_id)) AS last_status,
       arg_max_null(error, (run_id, response_id)) AS last_error,
       max(run_id) AS last_run_id
FROM archive_responses GROUP BY 1, 2, 3
HAVING coalesce(arg_max_null(status, (run_id, response_id)) <> 200, true)
"""

COORDINATE_DRIFT_SQL = """
SELECT p.city_code, p.latitude, p.longitude, p.rows,
       greatest(abs(p.latitude - r.lat), abs(p.longitude - r.lon)) AS distance_deg
FROM (SELECT city_code, latitude, longitude, count(*) AS rows FROM cleansed_readings
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3) p
JOIN city_registry r ON r.city_code = p.city_code
"""

ORPHAN_CITIES_SQL = """
SELECT city_code, 'not_configured' AS kind, count(*) AS rows FROM curated_hourly
WHERE city_code NOT IN (SELECT city_code FROM city_registry) GROUP BY 1
UNION ALL
SELECT DISTINCT city_code, 'no_data', CAST(0 AS BIGINT) FROM city_registry
WHERE city_code NOT IN (SELECT city_code FROM curated_hourly)
"""

FRESHNESS_LAG_SQL = """
SELECT r.city_code, m.max_ts,
       CAST(trunc(date_diff('second', m.max_ts, TIMESTAMP '2027-01-08 00:00:00') / 3600) AS BIGINT) AS lag_hours,
       m.last_valued_ts
FROM city_registry r LEFT JOIN (
  SELECT city_code, max(timestamp) AS max_ts,
         max(timestamp) FILTER (WHERE temperature IS NOT NULL OR humidity IS NOT NULL
                                  OR precipitation IS NOT NULL OR wind_speed IS NOT NULL) AS last_valued_ts
  FROM curated_hourly GROUP BY 1) m ON m.city_code = r.city_code
"""

EXPORT_CURATED_TEXT_SQL = """
SELECT city_code, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS ts_text,
       latitude, longitude, temperature, humidity, precipitation, wind_speed
FROM curated_hourly
"""

MISNAMED_ANSWERS_SQL = f"""
SELECT response_id, run_id, city_code, file_name, city_code || '_raw.json' AS expected_name
FROM archive_responses WHERE {_OK} AND NOT ends_with(file_name, '_raw.json')
"""

LANDING_RUN_REPORT_SQL = "WITH " + DOCUMENT_CHECKS + """
SELECT run_id, count(*) AS answers,
       count(*) FILTER (WHERE reason IS NULL) AS valid_documents,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_documents,
       CAST(coalesce(sum(json_array_length(doc, '$.hourly.time')) FILTER (WHERE reason IS NULL), 0) AS BIGINT)
         AS hourly_rows
FROM checked GROUP BY run_id
"""
