"""Climate report queries over the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import climate as ops
from stratus.sources.tables import curated_hourly


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range and mean, rain total and peak wind per city."""
    return ops.daily_city_summary(curated_hourly(spark, tables_dir))


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means, rain total, peak wind and coverage per city."""
    return ops.monthly_city_climate(curated_hourly(spark, tables_dir))


def diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and humidity per city and UTC hour of day."""
    return ops.diurnal_profile(curated_hourly(spark, tables_dir))


def rolling_24h_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature of every stored hour."""
    return ops.rolling_24h_temperature(curated_hourly(spark, tables_dir))


def city_month_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by mean temperature within each month."""
    return ops.city_month_ranking(curated_hourly(spark, tables_dir))


def yearly_city_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest and hottest hour per city and year."""
    return ops.yearly_city_extremes(curated_hourly(spark, tables_dir))


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-degree temperature bins per city."""
    return ops.temperature_histogram(curated_hourly(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Hours far from their city's usual temperature for the calendar month."""
    return ops.temperature_anomalies(curated_hourly(spark, tables_dir), z)


def completeness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours stored, complete and empty per city and day."""
    return ops.completeness_by_day(curated_hourly(spark, tables_dir))


def null_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values per measure and city."""
    return ops.null_rate_report(curated_hourly(spark, tables_dir))


def wind_alert_hours(spark: SparkSession, tables_dir: str, level: float = 50.0) -> DataFrame:
    """Hours at or above a wind alert level per city and day."""
    return ops.wind_alert_hours(curated_hourly(spark, tables_dir), level)


def hottest_hours_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hottest hours of each city."""
    return ops.hottest_hours_topk(curated_hourly(spark, tables_dir), k)


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per city."""
    return ops.approx_temperature_percentiles(curated_hourly(spark, tables_dir))


def city_pair_compare(spark: SparkSession, tables_dir: str, city_a: str | None = None,
                      city_b: str | None = None) -> DataFrame:
    """Two cities' temperatures side by side at their shared hours."""
    return ops.city_pair_compare(curated_hourly(spark, tables_dir), city_a, city_b)


def degree_days(spark: SparkSession, tables_dir: str, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per city and month."""
    return ops.degree_days(curated_hourly(spark, tables_dir), base)


def typical_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's year of typical months, hour by hour."""
    return ops.typical_year(curated_hourly(spark, tables_dir))


DAILY_CITY_SUMMARY_SQL = """
SELECT city_code, CAST(timestamp AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours,
       min(temperature) AS t_min, max(temperature) AS t_max, avg(temperature) AS t_avg,
       sum(precipitation) AS rain_total, max(wind_speed) AS wind_max
FROM curated_hourly GROUP BY 1, 2
"""

MONTHLY_CITY_CLIMATE_SQL = """
SELECT city_code, month, hours, t_avg, h_avg, rain_total, wind_max,
       hours / (24.0 * datediff('day', month, month + INTERVAL 1 MONTH)) AS coverage
FROM (SELECT city_code, CAST(date_trunc('month', timestamp) AS DATE) AS month,
             CAST(count(*) AS INTEGER) AS hours, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
             sum(precipitation) AS rain_total, max(wind_speed) AS wind_max
      FROM curated_hourly GROUP BY 1, 2)
"""

DIURNAL_PROFILE_SQL = """
SELECT city_code, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(temperature) AS readings,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM curated_hourly GROUP BY 1, 2
"""

ROLLING_24H_TEMPERATURE_SQL = """
SELECT city_code, timestamp,
       avg(temperature) OVER w AS t_avg_24h,
       CAST(count(temperature) OVER w AS INTEGER) AS n_24h
FROM curated_hourly
WINDOW w AS (PARTITION BY city_code ORDER BY timestamp
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""

CITY_MONTH_RANKING_SQL = """
SELECT month, city_code, t_avg,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY t_avg DESC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, city_code, avg(temperature) AS t_avg
      FROM curated_hourly WHERE temperature IS NOT NULL GROUP BY 1, 2)
"""

YEARLY_CITY_EXTREMES_SQL = """
SELECT city_code, CAST(year(timestamp) AS INTEGER) AS year, count(*) AS readings,
       min(temperature) AS t_min, arg_min(timestamp, (temperature, timestamp)) AS t_min_at,
       max(temperature) AS t_max, arg_min(timestamp, (-temperature, timestamp)) AS t_max_at
FROM curated_hourly WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

TEMPERATURE_HISTOGRAM_SQL = """
SELECT city_code, bin, hours, hours / sum(hours) OVER (PARTITION BY city_code) AS share
FROM (SELECT city_code, CAST(floor(temperature) AS INTEGER) AS bin, count(*) AS hours
      FROM curated_hourly WHERE temperature IS NOT NULL GROUP BY 1, 2)
"""

TEMPERATURE_ANOMALIES_SQL = """
SELECT city_code, timestamp, temperature, score FROM (
  SELECT city_code, timestamp, temperature, sd,
         (temperature - mu) / sd AS score
  FROM (SELECT *, avg(temperature) OVER g AS mu, stddev_pop(temperature) OVER g AS sd
        FROM curated_hourly WHERE temperature IS NOT NULL
        WINDOW g AS (PARTITION BY city_code, month(timestamp))))
WHERE sd > 0 AND abs(score) >= 3.0
"""

COMPLETENESS_BY_DAY_SQL = """
SELECT city_code, CAST(timestamp AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours_present,
       CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL
            AND precipitation IS NOT NULL AND wind_speed IS NOT NULL) AS INTEGER) AS hours_complete,
       CAST(count(*) FILTER (WHERE temperature IS NULL AND humidity IS NULL
            AND precipitation IS NULL AND wind_speed IS NULL) AS INTEGER) AS hours_empty
FROM curated_hourly GROUP BY 1, 2
"""

NULL_RATE_REPORT_SQL = """
SELECT city_code, count(*) AS rows,
       avg(CASE WHEN temperature IS NULL THEN 1.0 ELSE 0.0 END) AS temperature_null,
       avg(CASE WHEN humidity IS NULL THEN 1.0 ELSE 0.0 END) AS humidity_null,
       avg(CASE WHEN precipitation IS NULL THEN 1.0 ELSE 0.0 END) AS precipitation_null,
       avg(CASE WHEN wind_speed IS NULL THEN 1.0 ELSE 0.0 END) AS wind_speed_null
FROM curated_hourly GROUP BY 1
"""

WIND_ALERT_HOURS_SQL = """
SELECT * FROM (
  SELECT city_code, CAST(timestamp AS DATE) AS day,
         CAST(count(*) FILTER (WHERE wind_speed >= 50.0) AS INTEGER) AS alert_hours,
         min(timestamp) FILTER (WHERE wind_speed >= 50.0) AS first_alert,
         max(wind_speed) AS peak
  FROM curated_hourly GROUP BY 1, 2)
WHERE alert_hours > 0
"""

HOTTEST_HOURS_TOPK_SQL = """
SELECT city_code, rank, timestamp, temperature FROM (
  SELECT city_code, timestamp, temperature,
         CAST(row_number() OVER (PARTITION BY city_code ORDER BY temperature DESC, timestamp) AS INTEGER) AS rank
  FROM curated_hourly WHERE temperature IS NOT NULL)
WHERE rank <= 10
"""

CITY_PAIR_COMPARE_SQL = """
WITH top AS (SELECT city_code, row_number() OVER (ORDER BY count(*) DESC, city_code) AS i
             FROM curated_hourly GROUP BY city_code),
a AS (SELECT timestamp, temperature AS temp_a FROM curated_hourly WHERE city_code = (SELECT city_code FROM top WHERE i = 1)),
b AS (SELECT timestamp, temperature AS temp_b FROM curated_hourly WHERE city_code = (SELECT city_code FROM top WHERE i = 2))
SELECT timestamp, temp_a, temp_b, temp_a - temp_b AS diff FROM a JOIN b USING (timestamp)
"""

DEGREE_DAYS_SQL = """
WITH means AS (SELECT city_code, CAST(timestamp AS DATE) AS day, avg(temperature) AS mean
               FROM curated_hourly WHERE temperature IS NOT NULL GROUP BY 1, 2)
SELECT city_code, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
       round(sum(CASE WHEN mean < 18 THEN 18 - mean ELSE 0 END), 6) AS heating,
       round(sum(CASE WHEN mean > 18 THEN mean - 18 ELSE 0 END), 6) AS cooling
FROM means GROUP BY 1, 2
"""

TYPICAL_YEAR_SQL = """
WITH means AS (SELECT city_code, CAST(timestamp AS DATE) AS day, round(avg(temperature), 6) AS mean
               FROM curated_hourly WHERE temperature IS NOT NULL GROUP BY 1, 2),
months AS (SELECT city_code, month(day) AS m, year(day) AS y FROM means
           GROUP BY 1, 2, 3 HAVING count(*) = max(day(last_day(day)))),
days AS (SELECT c.city_code, c.m, c.y, d.mean FROM means d
         JOIN months c ON c.city_code = d.city_code AND c.m = month(d.day) AND c.y = year(d.day)),
shares AS (SELECT city_code, m, y, cume_dist() OVER (PARTITION BY city_code, m, y ORDER BY mean)
                                 - cume_dist() OVER (PARTITION BY city_code, m ORDER BY mean) AS gap FROM days),
distances AS (SELECT city_code, m, y, avg(abs(gap)) AS distance FROM shares GROUP BY 1, 2, 3),
least AS (SELECT city_code, m, min(distance) AS distance FROM distances GROUP BY 1, 2),
chosen AS (SELECT d.city_code, d.m, min(d.y) AS y FROM distances d
           JOIN least l ON l.city_code = d.city_code AND l.m = d.m AND d.distance <= l.distance + 1e-9 GROUP BY 1, 2)
SELECT h.city_code, CAST(c.m AS INTEGER) AS month, CAST(c.y AS INTEGER) AS year, h.timestamp,
       h.temperature, h.humidity, h.precipitation, h.wind_speed
FROM curated_hourly h JOIN chosen c ON c.city_code = h.city_code AND c.m = month(h.timestamp) AND c.y = year(h.timestamp)
"""
