"""Dashboard queries: per-city figures, their labels, the city picker and the charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import dashboard as ops
from stratus.sources.tables import curated_hourly

DEFAULT_KPIS_AT = dt.datetime(2026, 7, 1)


def city_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest temperature, mean temperature and humidity, and peak wind of every city."""
    return ops.city_kpis(curated_hourly(spark, tables_dir))


def kpis_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_KPIS_AT) -> DataFrame:
    """The dashboard figures as they stood at ``at``."""
    return ops.kpis_as_of(curated_hourly(spark, tables_dir), at)


def format_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text labels of every city's figures."""
    return ops.format_kpis(ops.city_kpis(curated_hourly(spark, tables_dir)))


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with data, numbered in order of their first reading."""
    return ops.distinct_cities(curated_hourly(spark, tables_dir))


def filter_city(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """All rows of one city (default: the city with the most rows)."""
    return ops.filter_city(curated_hourly(spark, tables_dir), city)


def city_detail(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """One city's detail table, oldest hour first."""
    return ops.city_detail(curated_hourly(spark, tables_dir), city)


def temperature_series(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """One city's temperature chart points in time order."""
    return ops.measure_series(curated_hourly(spark, tables_dir), "temperature", city)


def humidity_series(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """One city's humidity chart points in time order."""
    return ops.measure_series(curated_hourly(spark, tables_dir), "humidity", city)


def ordered_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole curated table, oldest hour first."""
    return ops.ordered_history(curated_hourly(spark, tables_dir))


CITY_KPIS_SQL = """
SELECT city_code,
       arg_max_null(temperature, timestamp) AS latest_temperature,
       avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity,
       max(wind_speed) AS max_wind_speed
FROM curated_hourly
GROUP BY city_code
"""

KPIS_AS_OF_SQL = """
SELECT city_code,
       arg_max_null(temperature, timestamp) AS latest_temperature,
       avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity,
       max(wind_speed) AS max_wind_speed
FROM curated_hourly
WHERE timestamp <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY city_code
"""

FORMAT_KPIS_SQL = """
WITH k AS (""" + CITY_KPIS_SQL + """)
SELECT city_code,
       upper(city_code) AS title,
       coalesce(printf('%.1f', latest_temperature), 'nan') || ' °C' AS latest_temperature,
       coalesce(printf('%.1f', avg_temperature), 'nan') || ' °C' AS avg_temperature,
       coalesce(printf('%.1f', avg_humidity), 'nan') || ' %' AS avg_humidity,
       coalesce(printf('%.1f', max_wind_speed), 'nan') || ' km/h' AS max_wind_speed
FROM k
"""

DISTINCT_CITIES_SQL = """
SELECT city_code, first_ts,
       CAST(row_number() OVER (ORDER BY first_ts, city_code) AS INTEGER) AS ordinal
FROM (SELECT city_code, min(timestamp) AS first_ts FROM curated_hourly GROUP BY city_code)
"""

_BUSIEST_CITY = """
(SELECT city_code FROM curated_hourly GROUP BY city_code ORDER BY count(*) DESC, city_code LIMIT 1)
"""

FILTER_CITY_SQL = """
SELECT * FROM curated_hourly WHERE city_code = """ + _BUSIEST_CITY

CITY_DETAIL_SQL = FILTER_CITY_SQL + " ORDER BY timestamp"

TEMPERATURE_SERIES_SQL = """
SELECT timestamp, temperature FROM curated_hourly WHERE city_code = """ + _BUSIEST_CITY + " ORDER BY timestamp"

HUMIDITY_SERIES_SQL = """
SELECT timestamp, humidity FROM curated_hourly WHERE city_code = """ + _BUSIEST_CITY + " ORDER BY timestamp"

ORDERED_HISTORY_SQL = """
SELECT * FROM curated_hourly ORDER BY timestamp, city_code
"""
