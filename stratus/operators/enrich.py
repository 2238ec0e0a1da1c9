"""Weather at the time and place of business events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import MEASURES
from stratus.functions import epoch_micros
from stratus.operators.series import has_measure


def attach_weather(events: DataFrame, curated: DataFrame, max_age: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """Every event with the latest reading of its city that is not after it and at most ``max_age`` old.

    ``events`` has ``city_code`` and ``event_time``; its columns come first, then ``weather_time`` and the four measures of that one
    reading, nulls kept. Readings without any measure are passed over. An event without such a reading, time or city
    gets nulls; none is lost or repeated.

    Time is cut into spans of ``max_age``, and a reading also counts in the span after its own. So events and readings meet by city
    and span, and a city with many events is spread over as many tasks as it has spans.
    """
    length = int(max_age.total_seconds() * 1_000_000) + 1
    reading = F.struct(F.col("timestamp").alias("weather_time"), *MEASURES, epoch_micros("timestamp").alias("seen"))
    own = F.floor(epoch_micros("timestamp") / length)
    readings = curated.where(has_measure()).select(
        F.col("city_code").alias("_city"), F.explode(F.array(own, own + 1)).alias("_span"), epoch_micros("timestamp").alias("_at"), reading.alias("_reading")
    )
    asked = events.select(
        F.col("city_code").alias("_city"), F.floor(epoch_micros("event_time") / length).alias("_span"), epoch_micros("event_time").alias("_at"),
        F.struct(*[F.col(f"`{c}`") for c in events.columns]).alias("_event"),
    )
    placed = F.col("_city").isNotNull() & F.col("_at").isNotNull()
    # A reading sorts before an event of the same instant.
    before = Window.partitionBy("_city", "_span").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = asked.where(placed).unionByName(readings, allowMissingColumns=True).withColumn("_last", F.last("_reading", ignorenulls=True).over(before))
    young = F.col("_at") - F.col("_last.seen") < length
    found = met.where(F.col("_event").isNotNull()).select("_event", F.when(young, F.col("_last")).alias("_last"))
    alone = asked.where(~placed).select("_event", F.lit(None).cast(found.schema["_last"].dataType).alias("_last"))
    return found.unionByName(alone).select("_event.*", "_last.weather_time", *[f"_last.{m}" for m in MEASURES])
