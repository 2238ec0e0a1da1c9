"""Climate reports over the curated table: daily, monthly, yearly, by hour of day.

Every report is a grouped aggregate with partial aggregation before the exchange, so the
shuffle carries one row per group and task, whatever the size of a city's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import MEASURES


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("timestamp"))


def daily_city_summary(curated: DataFrame) -> DataFrame:
    """Per city and UTC day: hours stored, temperature range and mean, rain total, peak wind."""
    return _day(curated).groupBy("city_code", "day").agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
        F.avg("temperature").alias("t_avg"),
        F.sum("precipitation").alias("rain_total"),
        F.max("wind_speed").alias("wind_max"),
    )


def monthly_city_climate(curated: DataFrame) -> DataFrame:
    """Per city and calendar month: means, rain total, peak wind and the share of hours stored."""
    monthly = (
        curated.withColumn("month", F.trunc(F.to_date("timestamp"), "month"))
        .groupBy("city_code", "month")
        .agg(
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.avg("temperature").alias("t_avg"),
            F.avg("humidity").alias("h_avg"),
            F.sum("precipitation").alias("rain_total"),
            F.max("wind_speed").alias("wind_max"),
        )
    )
    hours_in_month = F.datediff(F.add_months("month", 1), F.col("month")) * 24
    return monthly.withColumn("coverage", F.col("hours") / hours_in_month)


def diurnal_profile(curated: DataFrame) -> DataFrame:
    """Per city and UTC hour of day: count of temperatures and mean temperature and humidity."""
    return curated.groupBy("city_code", F.hour("timestamp").cast("int").alias("hour_of_day")).agg(
        F.count("temperature").alias("readings"),
        F.avg("temperature").alias("t_avg"),
        F.avg("humidity").alias("h_avg"),
    )


def rolling_24h_temperature(curated: DataFrame) -> DataFrame:
    """Trailing mean of the temperatures stored in (t - 24 h, t], by time, for every row.

    The window is per city and ordered by time. A city's curated series has at most one row
    per hour, so a window partition holds at most about 8,800 rows per year of history,
    however large the table grows.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', timestamp)")
    day = 24 * 3600 * 1_000_000
    window = Window.partitionBy("city_code").orderBy("_t").rangeBetween(-(day - 1), 0)
    return curated.withColumn("_t", micros).select(
        "city_code",
        "timestamp",
        F.avg("temperature").over(window).alias("t_avg_24h"),
        F.count("temperature").over(window).cast("int").alias("n_24h"),
    )


def city_month_ranking(curated: DataFrame) -> DataFrame:
    """Within each calendar month, cities ranked by mean temperature, warmest first (dense)."""
    means = (
        curated.where(F.col("temperature").isNotNull())
        .groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month"), "city_code")
        .agg(F.avg("temperature").alias("t_avg"))
    )
    # The window sees one row per city in each month.
    warmest = Window.partitionBy("month").orderBy(F.desc("t_avg"))
    return means.withColumn("rank", F.dense_rank().over(warmest))


def yearly_city_extremes(curated: DataFrame) -> DataFrame:
    """Per city and UTC year: coldest and hottest temperature and the earliest hour of each."""
    valued = curated.where(F.col("temperature").isNotNull())
    return valued.groupBy("city_code", F.year("timestamp").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("t_min"),
        F.min_by("timestamp", F.struct(F.col("temperature"), F.col("timestamp"))).alias("t_min_at"),
        F.max("temperature").alias("t_max"),
        F.min_by("timestamp", F.struct(-F.col("temperature"), F.col("timestamp"))).alias("t_max_at"),
    ).select("city_code", "year", "readings", "t_min", "t_min_at", "t_max", "t_max_at")


def temperature_histogram(curated: DataFrame) -> DataFrame:
    """Per city, hourly temperatures in one-degree bins (floor) with each bin's share."""
    bins = (
        curated.where(F.col("temperature").isNotNull())
        .groupBy("city_code", F.floor("temperature").cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    # The window sees one row per city and bin, a few dozen rows per city.
    total = F.sum("hours").over(Window.partitionBy("city_code"))
    return bins.withColumn("share", F.col("hours") / total)


def temperature_anomalies(curated: DataFrame, z: float = 3.0) -> DataFrame:
    """Hours whose temperature lies at least ``z`` population standard deviations from the
    mean of their city and calendar month over all years.

    The statistics are one row per city and month of year, joined back to the hours, so the
    hours themselves are not shuffled for them.
    """
    valued = curated.where(F.col("temperature").isNotNull()).withColumn(
        "_moy", F.month("timestamp")
    )
    usual = valued.groupBy("city_code", "_moy").agg(
        F.avg("temperature").alias("_mean"), F.stddev_pop("temperature").alias("_sd")
    )
    scored = valued.join(usual, ["city_code", "_moy"]).select(
        "city_code",
        "timestamp",
        "temperature",
        "_mean",
        "_sd",
    ).withColumn("score", (F.col("temperature") - F.col("_mean")) / F.col("_sd"))
    return scored.where((F.col("_sd") > 0) & (F.abs("score") >= F.lit(z))).select(
        "city_code", "timestamp", "temperature", "score"
    )


def completeness_by_day(curated: DataFrame) -> DataFrame:
    """Per city and UTC day: hours stored, hours with all four measures, hours with none."""
    all_set = F.lit(True)
    none_set = F.lit(True)
    for m in MEASURES:
        all_set = all_set & F.col(m).isNotNull()
        none_set = none_set & F.col(m).isNull()
    return _day(curated).groupBy("city_code", "day").agg(
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        F.count(F.when(all_set, 1)).cast("int").alias("hours_complete"),
        F.count(F.when(none_set, 1)).cast("int").alias("hours_empty"),
    )


def null_rate_report(curated: DataFrame) -> DataFrame:
    """Per city: rows stored and, per measure, the fraction of rows where it is missing."""
    return curated.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(m).isNull().cast("double")).alias(f"{m}_null") for m in MEASURES],
    )


def wind_alert_hours(curated: DataFrame, level: float = 50.0) -> DataFrame:
    """Per city and UTC day with wind at or above ``level``: how many such hours, the first
    one, and the day's peak wind."""
    alert = F.col("wind_speed") >= F.lit(level)
    daily = _day(curated).groupBy("city_code", "day").agg(
        F.count(F.when(alert, 1)).cast("int").alias("alert_hours"),
        F.min(F.when(alert, F.col("timestamp"))).alias("first_alert"),
        F.max("wind_speed").alias("peak"),
    )
    return daily.where(F.col("alert_hours") > 0)


def hottest_hours_topk(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest hours of each city, ties to the earlier hour.

    The rank filter lets Spark keep only the top ``k`` rows per city in each task before the
    exchange, so a city with a long history sends ``k`` rows per task, not its whole series.
    """
    order = Window.partitionBy("city_code").orderBy(F.desc("temperature"), F.asc("timestamp"))
    ranked = curated.where(F.col("temperature").isNotNull()).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.where(F.col("rank") <= k).select(
        "city_code", F.col("rank").cast("int"), "timestamp", "temperature"
    )


def approx_temperature_percentiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per city (rank error about n / accuracy)."""
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (
        curated.where(F.col("temperature").isNotNull())
        .groupBy("city_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "city_code",
            "n",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def city_pair_compare(curated: DataFrame, city_a: str | None = None, city_b: str | None = None) -> DataFrame:
    """Two cities' temperatures at the hours both have, with their difference.

    By default the two cities with the most rows (ties to the smaller code), a given one left
    out; the choice is a two-row relation, broadcast into semi-joins.
    """
    if city_a is None or city_b is None:
        given = [c for c in (city_a, city_b) if c is not None]
        counts = curated.where(~F.col("city_code").isin(given)).groupBy("city_code").agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.desc("n"), "city_code").limit(2)
        top = top.withColumn("_i", F.row_number().over(Window.orderBy(F.desc("n"), "city_code")))
        pick_a = F.broadcast(top.where(F.col("_i") == 1).select("city_code"))
        pick_b = F.broadcast(top.where(F.col("_i") == (2 if city_a is None else 1)).select("city_code"))
        rows_a = curated.join(pick_a, "city_code", "left_semi") if city_a is None else None
        rows_b = curated.join(pick_b, "city_code", "left_semi") if city_b is None else None
    else:
        rows_a = rows_b = None
    if rows_a is None:
        rows_a = curated.where(F.col("city_code") == F.lit(city_a))
    if rows_b is None:
        rows_b = curated.where(F.col("city_code") == F.lit(city_b))
    a = rows_a.select("timestamp", F.col("temperature").alias("temp_a"))
    b = rows_b.select("timestamp", F.col("temperature").alias("temp_b"))
    return a.join(b, "timestamp").withColumn("diff", F.col("temp_a") - F.col("temp_b"))



def daily_means(curated: DataFrame) -> DataFrame:
    """Mean temperature of each city and UTC day that has any."""
    known = _day(curated).where(F.col("temperature").isNotNull())
    return known.groupBy("city_code", "day").agg(F.avg("temperature").alias("mean"))


def degree_days(curated: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per city and month, from daily means below and above ``base``.

    Days without a temperature are left out, not estimated; ``days`` counts the others.
    """
    above = F.col("mean") - F.lit(base)
    return daily_means(curated).groupBy("city_code", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.round(F.sum(F.greatest(-above, F.lit(0.0))), 6).alias("heating"),
        F.round(F.sum(F.greatest(above, F.lit(0.0))), 6).alias("cooling"),
    )


def typical_months(curated: DataFrame) -> DataFrame:
    """For each city and calendar month, the year whose daily means are distributed most like those of all years.

    Only months with a mean on every day take part. The distance between a month and all years together is the
    average gap between their cumulative distributions at the month's own days. Of months within 1e-9 of
    the smallest distance, the earliest is chosen.
    """
    days = daily_means(curated).select(
        "city_code", F.month("day").alias("month"), F.year("day").alias("year"), F.round("mean", 6).alias("mean"),
        F.dayofmonth(F.last_day("day")).alias("_length"),
    )
    one, every = ["city_code", "month", "year"], ["city_code", "month"]
    complete = days.withColumn("_days", F.count("*").over(Window.partitionBy(*one))).where("_days = _length")
    gap = F.cume_dist().over(Window.partitionBy(*one).orderBy("mean")) - F.cume_dist().over(Window.partitionBy(*every).orderBy("mean"))
    distances = complete.withColumn("_gap", F.abs(gap)).groupBy(*one).agg(F.avg("_gap").alias("_distance"))
    least = F.min("_distance").over(Window.partitionBy(*every))
    near = distances.withColumn("_least", least).where("_distance <= _least + 1e-9")
    return near.groupBy(*every).agg(F.min("year").alias("year"))


def typical_year(curated: DataFrame) -> DataFrame:
    """The stored hours of each city's typical months, measures as they are."""
    dated = curated.withColumn("month", F.month("timestamp")).withColumn("year", F.year("timestamp"))
    return dated.join(typical_months(curated), ["city_code", "month", "year"]).select(
        "city_code", "month", "year", "timestamp", *MEASURES
    )
