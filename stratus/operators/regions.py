"""Weather that reaches over several cities."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.groups import linked_groups
from stratus.operators.series import heat_spells
from stratus.session import new_run_dir

EARTH_RADIUS_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    half = F.sin(north) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(east) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def neighbouring_cities(cities: DataFrame, reach_km: float) -> DataFrame:
    """Pairs of cities at most ``reach_km`` apart: ``city_code, neighbour``, each pair once, the smaller code first.

    Places are put into cubes as wide as the reach, in space instead of on the map, so that poles and the date line need no care.
    Only cities of the same or touching cubes are compared. Cities without coordinates have no neighbours.
    """
    width = max(2 * math.sin(min(reach_km / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001, 1e-6)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cubes = [F.floor(axis / width) for axis in axes]
    placed = cities.where("lat IS NOT NULL AND lon IS NOT NULL").select("city_code", "lat", "lon", *[c.alias(f"c{i}") for i, c in enumerate(cubes)])
    around = F.array(*[F.struct(*[F.lit(s).alias(f"s{i}") for i, s in enumerate(steps)]) for steps in itertools.product((-1, 0, 1), repeat=3)])
    spread = placed.withColumn("_s", F.explode(around)).select(
        F.col("city_code").alias("neighbour"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *[(F.col(f"c{i}") + F.col(f"_s.s{i}")).alias(f"c{i}") for i in range(3)])
    near = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= reach_km
    pairs = placed.join(spread, ["c0", "c1", "c2"]).where((F.col("city_code") < F.col("neighbour")) & near)
    return pairs.select("city_code", "neighbour").distinct()


def regional_heat_waves(curated: DataFrame, cities: DataFrame, threshold: float = 30.0, reach_km: float = 1000.0) -> DataFrame:
    """Hot days of the configured cities joined into waves: days in a row in one city, and same days in cities at most ``reach_km`` apart.

    A city's hot days in a row are one spell, and spells are what is linked: two neighbours share one link however many
    days they are hot together. Spells meet by month, so that a city's long history is not compared with all of another's.
    One row per wave; ``first_city`` is the smallest code among the cities hot on its first day.
    """
    spark = curated.sparkSession
    known = curated.join(cities.select("city_code").distinct(), "city_code", "left_semi")
    path = f"{new_run_dir(spark, 'heat-spells')}/table"
    heat_spells(known, threshold, min_days=1).select(F.struct("first_day", "city_code").alias("spell"), "city_code", "last_day", "days", "peak").write.parquet(path)
    spells = spark.read.parquet(path)
    months = F.sequence(F.trunc("spell.first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = spells.select("city_code", "spell", "last_day", F.explode(months).alias("month"))
    others = by_month.select(F.col("city_code").alias("neighbour"), F.col("spell").alias("_spell"), F.col("last_day").alias("_last"), "month")
    meeting = by_month.join(neighbouring_cities(cities, reach_km), "city_code").join(others, ["neighbour", "month"])
    links = meeting.where((F.col("spell.first_day") <= F.col("_last")) & (F.col("_spell.first_day") <= F.col("last_day")))
    waves = spells.join(linked_groups(links.select("spell", "_spell")).withColumnRenamed("member", "spell"), "spell", "left")
    # One row per wave and city first: a wave may hold a large share of all spells.
    per_city = waves.groupBy(F.coalesce("first", "spell").alias("wave"), "city_code").agg(
        F.max("last_day").alias("last_day"), F.sum("days").alias("days"), F.max("peak").alias("peak"))
    return per_city.groupBy("wave").agg(
        F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("cities"), F.sum("days").alias("city_days"), F.max("peak").alias("peak"),
    ).select(F.col("wave.first_day").alias("first_day"), F.col("wave.city_code").alias("first_city"), "last_day", "cities", "city_days", "peak")
