"""Spell, event and gap queries over each city's hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import regions, series as ops
from stratus.sources.tables import city_registry, curated_hourly


def rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive rainy hours grouped into events."""
    return ops.rain_events(curated_hourly(spark, tables_dir))


def longest_dry_spell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's longest run of consecutive dry hours."""
    return ops.longest_dry_spell(curated_hourly(spark, tables_dir))


def heat_spells(spark: SparkSession, tables_dir: str, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of hot days per city."""
    return ops.heat_spells(curated_hourly(spark, tables_dir), threshold, min_days)


def regional_heat_waves(spark: SparkSession, tables_dir: str, threshold: float = 30.0, reach_km: float = 1000.0) -> DataFrame:
    """How far, how long and how hot heat spread over neighbouring cities."""
    waves = regions.regional_heat_waves(curated_hourly(spark, tables_dir), city_registry(spark, tables_dir), threshold, reach_km)
    return waves.select("first_day", "first_city", "last_day", "cities", "city_days", "peak")


def find_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each city's hourly series."""
    return ops.find_gaps(curated_hourly(spark, tables_dir))


def gap_refetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive requests that would repair the holes of configured cities."""
    return ops.gap_refetch_requests(curated_hourly(spark, tables_dir), city_registry(spark, tables_dir))


def interpolate_missing_temperature(spark: SparkSession, tables_dir: str, max_gap_hours: int = 6) -> DataFrame:
    """Short runs of missing temperatures filled linearly in time."""
    return ops.interpolate_missing_temperature(curated_hourly(spark, tables_dir), max_gap_hours)


def _runs_sql(member: str) -> str:
    return f"""
WITH r AS (
  SELECT city_code, timestamp, precipitation, ({member}) AS m,
         lag({member}) OVER w AS pm, lag(timestamp) OVER w AS pts
  FROM curated_hourly WINDOW w AS (PARTITION BY city_code ORDER BY timestamp)),
s AS (
  SELECT *, sum(CASE WHEN m AND NOT (coalesce(pm, false) AND coalesce(timestamp - pts = INTERVAL 1 HOUR, false))
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY city_code ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS run
  FROM r)
"""


RAIN_EVENTS_SQL = _runs_sql("precipitation > 0") + """
SELECT city_code, min(timestamp) AS start_ts, max(timestamp) AS end_ts, CAST(count(*) AS INTEGER) AS hours,
       sum(precipitation) AS total, max(precipitation) AS peak
FROM s WHERE m GROUP BY city_code, run
"""

LONGEST_DRY_SPELL_SQL = _runs_sql("precipitation = 0") + """,
spells AS (SELECT city_code, min(timestamp) AS start_ts, max(timestamp) AS end_ts, CAST(count(*) AS INTEGER) AS hours
           FROM s WHERE m GROUP BY city_code, run)
SELECT city_code, start_ts, end_ts, hours FROM (
  SELECT *, row_number() OVER (PARTITION BY city_code ORDER BY hours DESC, start_ts) AS rn FROM spells)
WHERE rn = 1
"""

HEAT_SPELLS_SQL = """
WITH d AS (SELECT city_code, CAST(timestamp AS DATE) AS day, max(temperature) AS dmax
           FROM curated_hourly WHERE temperature IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dmax >= 30.0 AS m, lag(dmax >= 30.0) OVER w AS pm, lag(day) OVER w AS pday
      FROM d WINDOW w AS (PARTITION BY city_code ORDER BY day)),
s AS (SELECT *, sum(CASE WHEN m AND NOT (coalesce(pm, false) AND coalesce(day - pday = 1, false)) THEN 1 ELSE 0 END)
                OVER (PARTITION BY city_code ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM r)
SELECT city_code, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, max(dmax) AS peak
FROM s WHERE m GROUP BY city_code, run HAVING count(*) >= 3
"""

# Day by day: every hot day takes the smallest label among the days linked to it until none changes.
REGIONAL_HEAT_WAVES_SQL = """
WITH RECURSIVE hot AS (
  SELECT city_code, CAST(timestamp AS DATE) AS day, max(temperature) AS peak FROM curated_hourly
  WHERE city_code IN (SELECT city_code FROM city_registry) GROUP BY 1, 2 HAVING max(temperature) >= 30.0),
numbered AS (SELECT *, row_number() OVER (ORDER BY day, city_code) AS id FROM hot),
near AS (SELECT a.city_code AS a, b.city_code AS b FROM city_registry a JOIN city_registry b ON a.city_code <> b.city_code
         WHERE 2 * 6371.0 * asin(sqrt(least(1.0, power(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 1000.0),
links AS (
  SELECT x.id AS a, y.id AS b FROM numbered x JOIN numbered y ON x.city_code = y.city_code AND abs(x.day - y.day) = 1
  UNION ALL
  SELECT x.id, y.id FROM numbered x JOIN near ON near.a = x.city_code JOIN numbered y ON y.city_code = near.b AND y.day = x.day),
labels(id, wave) USING KEY (id) AS (
  SELECT id, id FROM numbered
  UNION
  SELECT l.b, min(t.wave) FROM labels t JOIN links l ON l.a = t.id JOIN recurring.labels r ON r.id = l.b
  WHERE t.wave < r.wave GROUP BY l.b)
SELECT f.day AS first_day, f.city_code AS first_city, max(n.day) AS last_day, count(DISTINCT n.city_code) AS cities,
       count(*) AS city_days, max(n.peak) AS peak
FROM labels JOIN numbered n ON n.id = labels.id JOIN numbered f ON f.id = labels.wave GROUP BY 1, 2
"""

_GAPS = """
SELECT city_code, prev + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
       CAST(floor(date_diff('second', prev, timestamp) / 3600) - 1 AS BIGINT) AS missing_hours
FROM (SELECT city_code, timestamp, lag(timestamp) OVER (PARTITION BY city_code ORDER BY timestamp) AS prev
      FROM curated_hourly)
WHERE date_diff('second', prev, timestamp) > 3600
"""

FIND_GAPS_SQL = _GAPS

GAP_REFETCH_REQUESTS_SQL = """
WITH g AS (""" + _GAPS + """),
s AS (SELECT city_code, CAST(gap_start AS DATE) AS s, CAST(gap_end AS DATE) AS e FROM g
      WHERE city_code IN (SELECT city_code FROM city_registry)),
m AS (SELECT *, max(e) OVER (PARTITION BY city_code ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
k AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY city_code ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m),
merged AS (SELECT city_code, grp, min(s) AS start_date, max(e) AS end_date FROM k GROUP BY city_code, grp)
SELECT merged.city_code, r.lat AS latitude, r.lon AS longitude, start_date, end_date,
       'temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m' AS hourly, 'UTC' AS timezone
FROM merged JOIN city_registry r ON r.city_code = merged.city_code
"""

INTERPOLATE_MISSING_TEMPERATURE_SQL = """
WITH n AS (
  SELECT city_code, timestamp, temperature,
         last_value(CASE WHEN temperature IS NOT NULL THEN timestamp END IGNORE NULLS) OVER b AS tb,
         last_value(temperature IGNORE NULLS) OVER b AS vb,
         first_value(CASE WHEN temperature IS NOT NULL THEN timestamp END IGNORE NULLS) OVER a AS ta,
         first_value(temperature IGNORE NULLS) OVER a AS va
  FROM curated_hourly
  WINDOW b AS (PARTITION BY city_code ORDER BY timestamp
               RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING),
         a AS (PARTITION BY city_code ORDER BY timestamp
               RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 6 HOUR FOLLOWING))
SELECT city_code, timestamp,
       CASE WHEN temperature IS NULL AND tb IS NOT NULL AND ta IS NOT NULL
            THEN vb + (va - vb) * date_diff('second', tb, timestamp) / date_diff('second', tb, ta)
            ELSE temperature END AS temperature,
       (temperature IS NULL AND tb IS NOT NULL AND ta IS NOT NULL) AS filled
FROM n
"""
