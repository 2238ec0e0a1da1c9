"""Runs, spells and holes in each city's hourly series (gaps and islands).

These operators order one city's rows in time. A city's curated series has at most one row
per hour, so a per-city window holds at most about 8,800 rows per year of history however
many cities or runs the table holds; the windows below never see more than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import HOURLY_VARIABLES, MEASURES, REQUEST_TIMEZONE
from stratus.functions import epoch_micros, epoch_seconds

HOUR = 3600


def _runs(df: DataFrame, member: Column, step_ok: Column, order: str) -> DataFrame:
    """Number the maximal runs of consecutive member rows of each city.

    A member row continues the run of the row before it when that row is a member too and
    ``step_ok`` holds for the step between them; any other row ends the run.
    """
    w = Window.partitionBy("city_code").orderBy(order)
    flagged = df.withColumn("_member", member.cast("boolean") & member.isNotNull())
    flagged = flagged.withColumn("_prev_member", F.lag("_member").over(w))
    starts = flagged.withColumn(
        "_start",
        F.when(F.col("_member") & ~(F.coalesce(F.col("_prev_member"), F.lit(False)) & F.coalesce(step_ok, F.lit(False))), 1).otherwise(0),
    )
    return starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("_member"))


def _hour_step(order: str = "_at") -> Column:
    w = Window.partitionBy("city_code").orderBy(order)
    return (F.col(order) - F.lag(order).over(w)) == HOUR * 1_000_000


def rain_events(curated: DataFrame) -> DataFrame:
    """Consecutive rainy hours (precipitation > 0, exactly one hour apart) of each city as
    events with start, last rainy hour, duration, total and peak."""
    rows = curated.select("city_code", "timestamp", "precipitation").withColumn(
        "_at", epoch_micros("timestamp")
    )
    runs = _runs(rows, F.col("precipitation") > 0, _hour_step(), "_at")
    return runs.groupBy("city_code", "_run").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("precipitation").alias("total"),
        F.max("precipitation").alias("peak"),
    ).drop("_run")


def longest_dry_spell(curated: DataFrame) -> DataFrame:
    """Per city, its longest run of consecutive stored hours with zero precipitation; among
    equally long runs the earliest."""
    rows = curated.select("city_code", "timestamp", "precipitation").withColumn(
        "_at", epoch_micros("timestamp")
    )
    runs = _runs(rows, F.col("precipitation") == 0, _hour_step(), "_at")
    spells = runs.groupBy("city_code", "_run").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("hours"),
    )
    best = spells.groupBy("city_code").agg(
        F.min_by(
            F.struct("start_ts", "end_ts", "hours"),
            F.struct(-F.col("hours"), F.col("start_ts")),
        ).alias("_b")
    )
    return best.select("city_code", "_b.start_ts", "_b.end_ts", "_b.hours")


def heat_spells(curated: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of consecutive UTC days whose maximum temperature is at least ``threshold``,
    lasting ``min_days`` or more; a day without any temperature breaks a run."""
    daily = (
        curated.where(F.col("temperature").isNotNull())
        .groupBy("city_code", F.to_date("timestamp").alias("day"))
        .agg(F.max("temperature").alias("_dmax"))
    )
    w = Window.partitionBy("city_code").orderBy("day")
    next_day = F.datediff(F.col("day"), F.lag("day").over(w)) == 1
    runs = _runs(daily, F.col("_dmax") >= F.lit(threshold), next_day, "day")
    spells = runs.groupBy("city_code", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("_dmax").alias("peak"),
    )
    return spells.where(F.col("days") >= min_days).drop("_run")


def find_gaps(curated: DataFrame) -> DataFrame:
    """Holes between consecutive stored hours of each city: first and last missing hour and
    how many hours are missing. Rows with missing measures count as stored."""
    w = Window.partitionBy("city_code").orderBy("timestamp")
    steps = curated.select("city_code", "timestamp").withColumn("_prev", F.lag("timestamp").over(w))
    diff = F.expr("timestampdiff(MICROSECOND, _prev, timestamp)") / 1_000_000
    gaps = steps.where(F.col("_prev").isNotNull() & (diff > HOUR))
    return gaps.select(
        "city_code",
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (F.floor(diff / HOUR) - 1).cast("bigint").alias("missing_hours"),
    )


def gap_refetch_requests(curated: DataFrame, cities: DataFrame) -> DataFrame:
    """Archive requests that would fill the holes of configured cities: one per run of
    overlapping or adjacent gap dates."""
    gaps = find_gaps(curated.join(cities.select("city_code"), "city_code", "left_semi"))
    return _requests_for(_gap_days(gaps), cities)


def repair_requests(curated: DataFrame, cities: DataFrame) -> DataFrame:
    """As ``gap_refetch_requests``, but also for the days of stored hours without any measure."""
    known = curated.join(cities.select("city_code"), "city_code", "left_semi")
    day = F.to_date("timestamp")
    empty = known.where(~has_measure()).select("city_code", day.alias("s"), day.alias("e")).distinct()
    return _requests_for(_gap_days(find_gaps(known)).unionByName(empty), cities)


def has_measure() -> Column:
    """True where any of the four measures is known."""
    return F.coalesce(*[F.col(m) for m in MEASURES]).isNotNull()


def hours_missing(curated: DataFrame) -> DataFrame:
    """Per city, the hours between its first and last that are not stored or hold no measure (0 if complete)."""
    absent = find_gaps(curated).groupBy("city_code").agg(F.sum("missing_hours").alias("absent"))
    stored = curated.groupBy("city_code").agg(F.count_if(~has_measure()).alias("empty"))
    return stored.join(absent, "city_code", "left").select(
        "city_code", (F.coalesce("absent", F.lit(0)) + F.col("empty")).alias("hours_missing")
    )


def _gap_days(gaps: DataFrame) -> DataFrame:
    return gaps.select("city_code", F.to_date("gap_start").alias("s"), F.to_date("gap_end").alias("e"))


def _requests_for(spans: DataFrame, cities: DataFrame) -> DataFrame:
    """One request for each run of overlapping or adjacent spans of days."""
    w = Window.partitionBy("city_code").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn(
        "_start", F.when(F.col("s") > F.date_add(reach, 1), 1).when(reach.isNull(), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("city_code", "_grp").agg(
        F.min("s").alias("start_date"), F.max("e").alias("end_date")
    )
    return merged.join(cities.select("city_code", "lat", "lon"), "city_code").select(
        "city_code",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "start_date",
        "end_date",
        F.lit(HOURLY_VARIABLES).alias("hourly"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
    )


def interpolate_missing_temperature(curated: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Fill a missing temperature linearly in time between the nearest earlier and later
    stored temperatures of the city, when both lie within ``max_gap_hours``.

    Both neighbours are searched in bounded time frames, so each row looks at no more than
    ``max_gap_hours`` of history on either side.
    """
    span = max_gap_hours * HOUR
    rows = curated.select("city_code", "timestamp", "temperature").withColumn(
        "_s", epoch_seconds("timestamp")
    )
    w = Window.partitionBy("city_code").orderBy("_s")
    point = F.when(F.col("temperature").isNotNull(), F.struct(F.col("_s").alias("s"), F.col("temperature").alias("t")))
    before = F.last(point, ignorenulls=True).over(w.rangeBetween(-span, -1))
    after = F.first(point, ignorenulls=True).over(w.rangeBetween(1, span))
    rows = rows.withColumn("_b", before).withColumn("_a", after)
    fraction = (F.col("_s") - F.col("_b.s")) / (F.col("_a.s") - F.col("_b.s"))
    estimate = F.col("_b.t") + (F.col("_a.t") - F.col("_b.t")) * fraction
    can_fill = F.col("temperature").isNull() & F.col("_b").isNotNull() & F.col("_a").isNotNull()
    return rows.select(
        "city_code",
        "timestamp",
        F.when(can_fill, estimate).otherwise(F.col("temperature")).alias("temperature"),
        can_fill.alias("filled"),
    )

