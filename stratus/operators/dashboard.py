"""The dashboard's figures and series, for every city at once.

All figures of a city come from one grouped aggregate, so a whole-table dashboard costs a
pruned scan, a partial aggregate per task and one small exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.config import CURATED_COLUMNS
from stratus.functions import format_figure, ntz_literal
from stratus.operators.ordinals import number_rows


def city_kpis(curated: DataFrame) -> DataFrame:
    """Per city: temperature of its newest row (NULL stays NULL), mean temperature and
    humidity over non-NULL values, and the peak wind speed."""
    return curated.groupBy("city_code").agg(
        F.max_by("temperature", "timestamp").alias("latest_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def kpis_as_of(curated: DataFrame, at) -> DataFrame:
    """The dashboard figures over the rows stored up to and including ``at``."""
    return city_kpis(curated.where(F.col("timestamp") <= ntz_literal(at)))


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Text labels of the four figures, with the upper-cased city code as title."""
    return kpis.select(
        "city_code",
        F.upper("city_code").alias("title"),
        format_figure("latest_temperature", "°C").alias("latest_temperature"),
        format_figure("avg_temperature", "°C").alias("avg_temperature"),
        format_figure("avg_humidity", "%").alias("avg_humidity"),
        format_figure("max_wind_speed", "km/h").alias("max_wind_speed"),
    )


def distinct_cities(curated: DataFrame) -> DataFrame:
    """Cities with data, numbered from 1 in order of their first reading, ties by code.

    The numbering runs over one row per city, after the aggregate has reduced the table, and
    is spread over range slices of that order rather than one task.
    """
    first = curated.groupBy("city_code").agg(F.min("timestamp").alias("first_ts"))
    return number_rows(first, ["first_ts", "city_code"], "ordinal").select("city_code", "first_ts", "ordinal")


def busiest_city(curated: DataFrame) -> DataFrame:
    """One row: the city with the most stored rows, ties to the smallest code."""
    counts = curated.groupBy("city_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "city_code").limit(1).select("city_code")


def _city_rows(curated: DataFrame, city: str | None) -> DataFrame:
    if city is not None:
        return curated.where(F.col("city_code") == F.lit(city))
    # The default city is a one-row relation, so the semi-join broadcasts a single row.
    return curated.join(F.broadcast(busiest_city(curated)), "city_code", "left_semi")


def filter_city(curated: DataFrame, city: str | None = None) -> DataFrame:
    """All rows of one city, matched exactly; by default the city with the most rows."""
    return _city_rows(curated, city).select(*CURATED_COLUMNS)


def city_detail(curated: DataFrame, city: str | None = None) -> DataFrame:
    """The eight columns of one city, oldest hour first."""
    return filter_city(curated, city).orderBy("timestamp")


def measure_series(curated: DataFrame, measure: str, city: str | None = None) -> DataFrame:
    """The chart points of one measure of one city, unsmoothed, in time order."""
    return _city_rows(curated, city).select("timestamp", measure).orderBy("timestamp")


def ordered_history(curated: DataFrame) -> DataFrame:
    """The whole table oldest hour first, ties by city code (a range-partitioned sort)."""
    return curated.select(*CURATED_COLUMNS).orderBy("timestamp", "city_code")


