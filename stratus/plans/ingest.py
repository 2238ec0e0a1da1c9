"""Ingest queries: each runs a job of :mod:`stratus.plans.jobs` on the snapshot tables in a
fresh folder under the session's shared folder, and returns what the job wrote, read back.

The archive table stands in for the archive service (its answers are replayed by city), and
the curated snapshot is imported as the starting table where a job updates curated.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import CLEANSED_ARRIVAL, SNAPSHOT_AS_OF
from stratus.operators.requests import backfill_requests
from stratus.plans import jobs
from stratus.plans.archive import DOCUMENT_CHECKS, document_checks_sql
from stratus.schemas import CLEANSED_SCHEMA
from stratus.session import new_run_dir
from stratus.sources.archive import RecordedArchive, fetch_history as fetch
from stratus.sources.cleansed import CSV_OPTIONS, scan_cleansed as scan, write_cleansed
from stratus.sources.curated import CuratedTable
from stratus.sources.tables import archive_responses, city_registry, cleansed_readings, curated_hourly, table_path

log = logging.getLogger(__name__)

FLATTENED_COLUMNS = ["city_code", "timestamp", "latitude", "longitude", "temperature", "humidity",
                     "precipitation", "wind_speed", "response_id", "run_id", "pos"]


def _curated_from_snapshot(spark: SparkSession, tables_dir: str, run: str, seed: bool = True) -> CuratedTable:
    table = CuratedTable(spark, f"{run}/curated", f"{run}/work")
    if seed:
        table.replace_all(curated_hourly(spark, tables_dir))
    return table


def fetch_history(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Answers to the full-history request of every configured city, replayed from the
    recorded archive."""
    requests = backfill_requests(city_registry(spark, tables_dir), as_of)
    return fetch(requests, RecordedArchive(archive_responses(spark, tables_dir)), run_id=0)


def run_extract(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Land every successful answer to the configured cities' full-history requests."""
    run = new_run_dir(spark, "run_extract")
    result = jobs.run_extract(spark, city_registry(spark, tables_dir),
                              RecordedArchive(archive_responses(spark, tables_dir)),
                              f"{run}/landing", f"{run}/work", landing_run=1, as_of=as_of)
    return result.landed.select("response_id", "run_id", "city_code", "start_date", "end_date", "payload")


def run_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and flatten every landed answer into the cleansed layer."""
    run = new_run_dir(spark, "run_cleanse")
    result = jobs.run_cleanse(spark, archive_responses(spark, tables_dir), f"{run}/cleansed",
                              f"{run}/quarantine", f"{run}/work")
    return result.rows.select(*FLATTENED_COLUMNS)


def run_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all cleansed rows into curated, the latest arrival per key winning."""
    run = new_run_dir(spark, "run_load")
    curated = _curated_from_snapshot(spark, tables_dir, run)
    jobs.run_load(curated, cleansed_readings(spark, tables_dir), CLEANSED_ARRIVAL)
    return curated.read()


def parallel_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated after two overlapping loads, one of the even and one of the odd hours of all cleansed rows."""
    curated = _curated_from_snapshot(spark, tables_dir, new_run_dir(spark, "parallel_loads"))
    cleansed = cleansed_readings(spark, tables_dir)
    even = F.hour("timestamp") % 2 == 0
    for outcome in jobs.parallel_loads(curated, [cleansed.where(even), cleansed.where(~even)], CLEANSED_ARRIVAL):
        if isinstance(outcome, Exception):
            raise outcome
        log.info("one of the loads brought %d keys", outcome)
    return curated.read()


def upsert_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the rows of every valid landed document into curated."""
    run = new_run_dir(spark, "upsert_curated")
    curated = _curated_from_snapshot(spark, tables_dir, run)
    jobs.upsert_landed(curated, archive_responses(spark, tables_dir))
    return curated.read()


def curated_month_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cities and files per curated month folder after the hourly table is laid out
    and every cleansed row is merged into it, to plan compaction of the months rewritten."""
    run = new_run_dir(spark, "curated_month_layout")
    curated = _curated_from_snapshot(spark, tables_dir, run)
    jobs.run_load(curated, cleansed_readings(spark, tables_dir), CLEANSED_ARRIVAL)
    return curated.layout()


def replay_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild curated from every landed run."""
    run = new_run_dir(spark, "replay_landing")
    curated = _curated_from_snapshot(spark, tables_dir, run, seed=False)
    jobs.replay_landing(curated, archive_responses(spark, tables_dir))
    return curated.read()


def run_catchup(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Catch every configured city up from its own mark and return curated afterwards."""
    run = new_run_dir(spark, "run_catchup")
    curated = _curated_from_snapshot(spark, tables_dir, run)
    jobs.run_catchup(spark, city_registry(spark, tables_dir), curated,
                     RecordedArchive(archive_responses(spark, tables_dir)),
                     f"{run}/landing", f"{run}/work", landing_run=1, as_of=as_of)
    return curated.read()


def catchup_until_current(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Repeat catch-up rounds until no configured city's mark moves."""
    run = new_run_dir(spark, "catchup_until_current")
    curated = _curated_from_snapshot(spark, tables_dir, run)
    return jobs.catchup_until_current(spark, city_registry(spark, tables_dir), curated,
                                      RecordedArchive(archive_responses(spark, tables_dir)),
                                      f"{run}/landing", f"{run}/work", first_run=1, as_of=as_of)


def catchup_dry_run(spark: SparkSession, tables_dir: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """What a catch-up of every configured city would change, without writing."""
    return jobs.catchup_dry_run(city_registry(spark, tables_dir), curated_hourly(spark, tables_dir),
                                RecordedArchive(archive_responses(spark, tables_dir)), as_of)


def scan_cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleansed row with the fixed schema, NaN read as NULL."""
    result = scan(spark, table_path(tables_dir, "cleansed_readings"), CLEANSED_SCHEMA, partitioned=False)
    for row in result.unread_files.toLocalIterator():
        log.warning("left out unreadable file %s", row["path"])
    return result.rows


def cleansed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed rows as headed CSV by city and read them back with the schema."""
    run = new_run_dir(spark, "cleansed_csv")
    write_cleansed(cleansed_readings(spark, tables_dir), f"{run}/cleansed", fmt="csv")
    rows = spark.read.schema(CLEANSED_SCHEMA).options(**CSV_OPTIONS).csv(f"{run}/cleansed")
    return rows.select(*[F.col(f.name) for f in CLEANSED_SCHEMA.fields])




_FLATTEN = """
docs AS (SELECT response_id, run_id, city_code, file_name, doc FROM checked WHERE reason IS NULL),
flat AS (
  SELECT response_id, run_id, city_code AS requested_city,
         replace(regexp_replace(file_name, '\\.json$', ''), '_raw', '') AS file_city,
         CAST(json_extract(doc, '$.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(doc, '$.longitude') AS DOUBLE) AS longitude,
         unnest(CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[])) AS t,
         unnest(CAST(json_extract(doc, '$.hourly.temperature_2m') AS DOUBLE[])) AS temperature,
         unnest(CAST(json_extract(doc, '$.hourly.relative_humidity_2m') AS DOUBLE[])) AS humidity,
         unnest(CAST(json_extract(doc, '$.hourly.precipitation') AS DOUBLE[])) AS precipitation,
         unnest(CAST(json_extract(doc, '$.hourly.wind_speed_10m') AS DOUBLE[])) AS wind_speed,
         unnest(range(CAST(json_array_length(doc, '$.hourly.time') AS BIGINT))) AS pos
  FROM docs)
"""


def _flat_rows(city: str) -> str:
    return f"""
rows AS (SELECT {city} AS city_code, CAST(strptime(t, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS timestamp,
                latitude, longitude, temperature, humidity, precipitation, wind_speed,
                response_id, run_id, CAST(pos AS INTEGER) AS pos
         FROM flat)
"""


# Hourly rows of every valid document, by the city that was asked for.
FLATTENED_ROWS = _FLATTEN + "," + _flat_rows("requested_city")

_LATEST_ROWS = """
latest AS (SELECT city_code, timestamp, latitude, longitude, temperature, humidity, precipitation, wind_speed
           FROM (SELECT *, row_number() OVER (PARTITION BY city_code, timestamp
                                              ORDER BY run_id DESC, response_id DESC, pos DESC) AS rn FROM rows)
           WHERE rn = 1)
"""

_UPSERTED = """
SELECT * FROM curated_hourly c
WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.city_code = c.city_code AND b.timestamp = c.timestamp)
UNION ALL
SELECT * FROM latest
"""


def _landing_checks() -> str:
    return document_checks_sql("(SELECT * FROM archive_responses WHERE ends_with(file_name, '_raw.json'))")


RUN_CLEANSE_SQL = ("WITH " + _landing_checks().replace(
    "(SELECT * FROM archive_responses WHERE ends_with(file_name, '_raw.json'))",
    "(SELECT * FROM archive_responses WHERE ends_with(file_name, '_raw.json') AND coalesce(status = 200, false))")
    + "," + _FLATTEN + "," + _flat_rows("file_city") + """
SELECT * FROM rows
""")

UPSERT_CURATED_SQL = "WITH " + _landing_checks() + "," + _FLATTEN + "," + _flat_rows("file_city") + "," + _LATEST_ROWS + _UPSERTED

REPLAY_LANDING_SQL = "WITH " + _landing_checks() + "," + _FLATTEN + "," + _flat_rows("file_city") + "," + _LATEST_ROWS + """
SELECT * FROM latest
"""

RUN_CATCHUP_SQL = ("WITH " + DOCUMENT_CHECKS + "," + _FLATTEN + ","
                   + _flat_rows("requested_city") + """,
plan AS (SELECT r.city_code, coalesce(CAST(m.max_ts AS DATE), DATE '2016-01-01') AS start_date
         FROM city_registry r LEFT JOIN (SELECT city_code, max(timestamp) AS max_ts FROM curated_hourly GROUP BY 1) m
           ON m.city_code = r.city_code),
dated AS (SELECT rows.* FROM rows JOIN plan p ON p.city_code = rows.city_code
          WHERE p.start_date < DATE '2027-01-08'
            AND CAST(rows.timestamp AS DATE) BETWEEN p.start_date AND DATE '2027-01-08'),
latest AS (SELECT city_code, timestamp, latitude, longitude, temperature, humidity, precipitation, wind_speed
           FROM (SELECT *, row_number() OVER (PARTITION BY city_code, timestamp
                                              ORDER BY run_id DESC, response_id DESC, pos DESC) AS rn FROM dated)
           WHERE rn = 1)
""" + _UPSERTED)

RUN_LOAD_SQL = """
WITH cleansed AS (
  SELECT city_code, timestamp, latitude, longitude,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         run_id, source_file, pos
  FROM cleansed_readings),
latest AS (SELECT city_code, timestamp, latitude, longitude, temperature, humidity, precipitation, wind_speed
           FROM (SELECT *, row_number() OVER (PARTITION BY city_code, timestamp
                                              ORDER BY run_id DESC, source_file DESC, pos DESC) AS rn FROM cleansed)
           WHERE rn = 1)
""" + _UPSERTED

PARALLEL_LOADS_SQL = RUN_LOAD_SQL

RUN_EXTRACT_SQL = """
SELECT response_id, run_id, city_code, start_date, end_date, payload FROM archive_responses
WHERE city_code IN (SELECT city_code FROM city_registry) AND coalesce(status = 200, false)
  AND CASE WHEN coalesce(json_valid(payload), false)
           THEN coalesce(json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0, false) ELSE false END
"""

SCAN_CLEANSED_SQL = """
SELECT city_code, timestamp, latitude, longitude,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       run_id, source_file, pos
FROM cleansed_readings
"""

CLEANSED_CSV_SQL = "SELECT * FROM cleansed_readings"

# With a recorded archive the first round fetches everything a city has, so the marks move in
# round 1 only and round 2 confirms them.
CATCHUP_UNTIL_CURRENT_SQL = """
WITH before AS (SELECT city_code, max(timestamp) AS max_ts FROM curated_hourly GROUP BY 1),
after AS (SELECT city_code, max(timestamp) AS max_ts FROM (""" + RUN_CATCHUP_SQL + """) GROUP BY 1)
SELECT r.city_code, b.max_ts AS start_mark, a.max_ts AS final_mark,
       CAST(CASE WHEN b.max_ts IS NOT DISTINCT FROM a.max_ts THEN 0 ELSE 1 END AS INTEGER) AS rounds_moved
FROM city_registry r
LEFT JOIN before b ON b.city_code = r.city_code
LEFT JOIN after a ON a.city_code = r.city_code
"""

_SAME_VALUES = """c.latitude IS NOT DISTINCT FROM b.latitude AND c.longitude IS NOT DISTINCT FROM b.longitude AND c.temperature IS NOT DISTINCT FROM b.temperature AND c.humidity IS NOT DISTINCT FROM b.humidity AND c.precipitation IS NOT DISTINCT FROM b.precipitation AND c.wind_speed IS NOT DISTINCT FROM b.wind_speed"""

CATCHUP_DRY_RUN_SQL = RUN_CATCHUP_SQL[:RUN_CATCHUP_SQL.index("SELECT * FROM curated_hourly c")] + """
SELECT r.city_code, p.start_date, DATE '2027-01-08' AS end_date,
       count(b.city_code) FILTER (WHERE c.city_code IS NULL) AS inserted,
       count(b.city_code) FILTER (WHERE c.city_code IS NOT NULL AND NOT (""" + _SAME_VALUES + """)) AS changed,
       count(b.city_code) FILTER (WHERE c.city_code IS NOT NULL AND (""" + _SAME_VALUES + """)) AS unchanged
FROM city_registry r JOIN plan p ON p.city_code = r.city_code
LEFT JOIN latest b ON b.city_code = r.city_code
LEFT JOIN curated_hourly c ON c.city_code = b.city_code AND c.timestamp = b.timestamp
WHERE p.start_date < DATE '2027-01-08'
GROUP BY r.city_code, p.start_date
"""
