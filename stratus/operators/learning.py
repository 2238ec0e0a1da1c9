"""Learned reports: climate clusters of cities, next-hour temperature forecasts and next-hour
rain probabilities, trained with Spark ML on features built by window functions.

Features of an hour use only rows at or before that hour (lags are exact time offsets,
found with one-instant range frames on a per-city window, so a missing hour gives a missing
lag rather than a wrong one). Per-city windows hold at most one row per hour.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import epoch_seconds, ntz_literal
from stratus.session import shared_dir

log = logging.getLogger("stratus.learning")
HOUR = 3600
SAME_DISTANCE = 1e-9


def _at_offset(column: str, seconds: int) -> Column:
    """The value of ``column`` on the same city's row exactly ``seconds`` earlier (NULL if none)."""
    w = Window.partitionBy("city_code").orderBy("_s").rangeBetween(-seconds, -seconds)
    return F.max(column).over(w)


def _seasonal(df: DataFrame) -> DataFrame:
    hour = F.hour("timestamp") * (2 * math.pi / 24)
    day = F.dayofyear("timestamp") * (2 * math.pi / 365.25)
    return (df.withColumn("hour_sin", F.sin(hour)).withColumn("hour_cos", F.cos(hour))
              .withColumn("doy_sin", F.sin(day)).withColumn("doy_cos", F.cos(day)))


# ---------------------------------------------------------------------------------------
# Climate clusters


def monthly_profiles(curated: DataFrame) -> DataFrame:
    """Per city, its 12 month-of-year mean temperatures (January first); cities missing any
    month are left out."""
    means = (
        curated.where(F.col("temperature").isNotNull())
        .groupBy("city_code", F.month("timestamp").alias("moy"))
        .agg(F.avg("temperature").alias("t"))
    )
    wide = means.groupBy("city_code").pivot("moy", list(range(1, 13))).agg(F.first("t"))
    months = [F.col(f"`{m}`") for m in range(1, 13)]
    complete = F.lit(True)
    for m in months:
        complete = complete & m.isNotNull()
    return wide.where(complete).select("city_code", F.array(*months).alias("features"))


def _assigned(cities: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """Each city with its cluster, the distance to that cluster's center and whether it ``moved``.

    A city leaves its cluster only for a center that is nearer by more than ``SAME_DISTANCE``, so
    rounding never moves one. The ``k`` centers are literals of the Spark expressions.
    """
    x = F.col("features")
    away = {c: F.sqrt(sum(((x[i] - F.lit(float(v))) ** 2 for i, v in enumerate(center)), F.lit(0.0)))
            for c, center in centers.items()}
    ranked = [F.struct(d.alias("dist"), F.lit(c).alias("cluster")) for c, d in away.items()]
    best = ranked[0] if len(ranked) == 1 else F.least(*ranked)
    own = F.coalesce(*[F.when(F.col("cluster") == c, d) for c, d in away.items()])
    placed = cities.select("city_code", "features", "cluster", own.alias("own"), best.alias("best"))
    moved = F.coalesce(F.col("own") - F.col("best.dist") > SAME_DISTANCE, F.lit(True))
    return placed.select(
        "city_code", "features", F.when(moved, F.col("best.cluster")).otherwise(F.col("cluster")).alias("cluster"),
        F.when(moved, F.col("best.dist")).otherwise(F.col("own")).alias("dist"), moved.alias("moved"),
    )


def climate_clusters(curated: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster cities by their monthly mean temperatures.

    Spark's k-means (k-means|| start) gives the first centers; further steps run until no city
    changes its cluster, so every city is nearest to its own cluster's centroid and each centroid
    is the mean of its members. Every step brings the cities nearer to their centers, so the
    steps end. An empty cluster gets the city farthest from its centroid among those that do not
    leave their cluster empty: all ``k`` clusters are used when at least ``k`` cities remain,
    also when cities share a profile. Only ``k`` rows of statistics come back from a step.
    """
    shared_dir(curated.sparkSession)
    cities = monthly_profiles(curated).withColumn("cluster", F.lit(None).cast("int")).checkpoint(eager=True)
    if cities.isEmpty():
        return cities.select("city_code", "cluster", "features")
    # The row solver copes with fewer distinct profiles than clusters; the block solver fails.
    model = KMeans(k=k, seed=seed, featuresCol="v", solver="row").fit(cities.select(array_to_vector("features").alias("v")))
    centers = dict(enumerate(model.clusterCenters()))
    centered = False  # whether the centers are the means of the clusters
    while True:
        cities = _assigned(cities, centers).checkpoint(eager=True)
        stats = cities.groupBy("cluster").agg(
            F.max("moved").alias("moved"), F.min_by("city_code", F.struct("dist", "city_code")).alias("nearest"),
            F.array(*[F.avg(F.col("features")[i]) for i in range(12)]).alias("mean"),
        ).collect()
        centers = {row["cluster"]: np.array(row["mean"]) for row in stats}
        empty = [c for c in range(k) if c not in centers]
        free = cities.where(~F.col("city_code").isin([row["nearest"] for row in stats]))
        founders = free.orderBy(F.desc("dist"), "city_code").limit(len(empty)).collect() if empty else []
        if centered and not founders and not any(row["moved"] for row in stats):
            return cities.select("city_code", "cluster", "features")
        for c, city in zip(empty, founders):
            centers[c] = np.array(city["features"])
            cities = cities.withColumn("cluster", F.when(F.col("city_code") == city["city_code"], c).otherwise(F.col("cluster")))
        centered = not founders


# ---------------------------------------------------------------------------------------
# Next-hour temperature


TEMPERATURE_FEATURES = ["reversion", "momentum", "day_change", "diurnal_step", "hour_sin", "hour_cos",
                        "hour2_sin", "hour2_cos"]


def temperature_features(curated: DataFrame) -> DataFrame:
    """Per row: the previous hour's temperature and features of the next change, all
    relative to it (so the model carries over between seasons and cities): distance from
    the trailing 24-hour mean, the last step, the change since the same hour yesterday,
    yesterday's step into this hour, and the hour of day."""
    rows = curated.select("city_code", "timestamp", "temperature").withColumn("_s", epoch_seconds("timestamp"))
    trailing = Window.partitionBy("city_code").orderBy("_s").rangeBetween(-24 * HOUR, -1)
    rows = (rows.withColumn("prev1", _at_offset("temperature", HOUR))
                .withColumn("_p2", _at_offset("temperature", 2 * HOUR))
                .withColumn("_p23", _at_offset("temperature", 23 * HOUR))
                .withColumn("_p24", _at_offset("temperature", 24 * HOUR))
                .withColumn("_p25", _at_offset("temperature", 25 * HOUR))
                .withColumn("_m24", F.avg("temperature").over(trailing)))
    hour = F.hour("timestamp") * (2 * math.pi / 24)
    zero = F.lit(0.0)
    return rows.select(
        "city_code", "timestamp", "temperature", "prev1",
        F.coalesce(F.col("prev1") - F.col("_m24"), zero).alias("reversion"),
        F.coalesce(F.col("prev1") - F.col("_p2"), zero).alias("momentum"),
        F.coalesce(F.col("prev1") - F.col("_p25"), zero).alias("day_change"),
        F.coalesce(F.col("_p23") - F.col("_p24"), zero).alias("diurnal_step"),
        F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
        F.sin(hour * 2).alias("hour2_sin"), F.cos(hour * 2).alias("hour2_cos"),
    )


@dataclass
class ForecastResult:
    predictions: DataFrame
    metrics: dict


def next_hour_temperature_forecast(curated: DataFrame, cutoff, model_path: str) -> ForecastResult:
    """Train a linear model of the change from the previous hour on hours before ``cutoff``
    and forecast every later hour whose temperature and previous hour's temperature are
    known. The model is saved to ``model_path``; training and test mean absolute errors
    (and those of repeating the previous hour) are returned and written next to it."""
    at = ntz_literal(cutoff)
    data = temperature_features(curated).where(F.col("temperature").isNotNull() & F.col("prev1").isNotNull())
    data = _staged(data.withColumn("change", F.col("temperature") - F.col("prev1")), f"{model_path}-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=TEMPERATURE_FEATURES, outputCol="x"),
        LinearRegression(featuresCol="x", labelCol="change", predictionCol="predicted_change",
                         regParam=0.01, elasticNetParam=0.0, loss="huber"),
    ])
    train = data.where(F.col("timestamp") < at)
    if train.isEmpty():
        # Nothing to learn from: the forecast is the previous hour's temperature.
        log.warning("no training rows before %s; forecasting the previous hour", cutoff)
        scored = data.withColumn("predicted_change", F.lit(0.0))
    else:
        pipeline.fit(train).write().overwrite().save(model_path)
        scored = PipelineModel.load(model_path).transform(data)
    scored = scored.withColumn("predicted", F.col("prev1") + F.col("predicted_change"))
    err = F.abs(F.col("predicted") - F.col("temperature"))
    base = F.abs(F.col("prev1") - F.col("temperature"))
    summary = scored.groupBy((F.col("timestamp") >= at).alias("test")).agg(
        F.avg(err).alias("mae"), F.avg(base).alias("baseline_mae"), F.count(F.lit(1)).alias("rows")
    ).collect()
    metrics = {("test" if r["test"] else "train"): {"mae": r["mae"], "baseline_mae": r["baseline_mae"],
                                                      "rows": r["rows"]} for r in summary}
    _write_metrics(curated.sparkSession, model_path, metrics)
    predictions = scored.where(F.col("timestamp") >= at).select(
        "city_code", "timestamp", F.col("temperature").alias("actual"), "predicted"
    )
    return ForecastResult(predictions, metrics)


# ---------------------------------------------------------------------------------------
# Rain in the next hour


RAIN_FEATURES = ["raining", "precip_now", "share_24h", "share_7d", "known_24h", "known_7d", "known_30d",
                 "humidity_now", "humidity_known", "humidity_step", "temperature_step", "wind_now",
                 "hour_sin", "hour_cos"]
# Pseudo-hours of the training-period rain rate mixed into a city's 30-day rain share.
PRIOR_HOURS = 48.0


def rain_features(curated: DataFrame) -> DataFrame:
    """Per row: the label (rain in the same city's next hour, NULL when that hour or its
    precipitation is missing) and features of the current and previous hours."""
    rows = curated.withColumn("_s", epoch_seconds("timestamp"))
    next_hour = Window.partitionBy("city_code").orderBy("_s").rangeBetween(HOUR, HOUR)
    rainy = F.when(F.col("precipitation").isNotNull(), (F.col("precipitation") > 0).cast("double"))
    rows = rows.withColumn("_rainy", rainy)
    rows = (rows.withColumn("_next", F.max("precipitation").over(next_hour))
                .withColumn("_h1", _at_offset("humidity", HOUR))
                .withColumn("_t1", _at_offset("temperature", HOUR)))
    for name, hours in (("24h", 24), ("7d", 24 * 7), ("30d", 24 * 30)):
        # The share of rainy hours among the city's recent hours tracks how rainy the current
        # period is; "known" says how many hours that share rests on (log-scaled).
        recent = Window.partitionBy("city_code").orderBy("_s").rangeBetween(-hours * HOUR, 0)
        rows = (rows.withColumn(f"share_{name}", F.coalesce(F.avg("_rainy").over(recent), F.lit(0.0)))
                    .withColumn(f"_n_{name}", F.count("_rainy").over(recent).cast("double"))
                    .withColumn(f"_r_{name}", F.coalesce(F.sum("_rainy").over(recent), F.lit(0.0)))
                    .withColumn(f"known_{name}", F.log1p(F.col(f"_n_{name}"))))
    out = rows.select(
        "city_code", "timestamp",
        (F.col("_next") > 0).alias("label"),
        F.coalesce("precipitation", F.lit(0.0)).alias("precip_now"),
        F.coalesce("_rainy", F.lit(0.0)).alias("raining"),
        "share_24h", "share_7d", "known_24h", "known_7d", "known_30d", "_r_30d", "_n_30d",
        F.coalesce("humidity", F.lit(0.0)).alias("humidity_now"),
        F.col("humidity").isNotNull().cast("double").alias("humidity_known"),
        F.coalesce(F.col("humidity") - F.col("_h1"), F.lit(0.0)).alias("humidity_step"),
        F.coalesce(F.col("temperature") - F.col("_t1"), F.lit(0.0)).alias("temperature_step"),
        F.coalesce("wind_speed", F.lit(0.0)).alias("wind_now"),
    )
    return _seasonal(out)


def rain_next_hour_classifier(curated: DataFrame, cutoff, model_path: str) -> ForecastResult:
    """Train a logistic model on hours before ``cutoff`` and give, for every later hour whose
    next hour has a known precipitation, the probability that it rains.

    The model is anchored on the city's recent rain rate: its share of rainy hours over the
    last 30 days, mixed with ``PRIOR_HOURS`` pseudo-hours of the training-period rate, enters
    as a fixed offset on the logit scale, and the learned terms adjust it with the current
    hour's readings. The baseline is each city's training-period rain rate. The model is
    saved to ``model_path`` with its metrics (Brier scores)."""
    at = ntz_literal(cutoff)
    data = _staged(rain_features(curated).where(F.col("label").isNotNull()), f"{model_path}-hours")
    train = data.where(F.col("timestamp") < at)
    rates = train.groupBy("city_code").agg(F.avg(F.col("label").cast("double")).alias("city_rain_rate"))
    overall = train.agg(F.avg(F.col("label").cast("double"))).first()[0]
    overall = 0.5 if overall is None else float(overall)
    data = data.join(rates, "city_code", "left").withColumn(
        "city_rain_rate", F.coalesce("city_rain_rate", F.lit(overall)))
    recent = (F.col("_r_30d") + PRIOR_HOURS * overall) / (F.col("_n_30d") + PRIOR_HOURS)
    recent = F.least(F.greatest(recent, F.lit(1e-4)), F.lit(1 - 1e-4))
    data = data.withColumn("offset", F.log(recent / (1 - recent))).withColumn("y", F.col("label").cast("double"))
    data = _staged(data, f"{model_path}-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RAIN_FEATURES, outputCol="x"),
        GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="x", labelCol="y",
                                    offsetCol="offset", predictionCol="probability_rain", maxIter=50,
                                    regParam=1e-3),
    ])
    if data.where(F.col("timestamp") < at).isEmpty():
        # Nothing to learn from: the probability is the city's recent rain rate.
        log.warning("no training rows before %s; using recent rain rates", cutoff)
        scored = data.withColumn("probability_rain", 1 / (1 + F.exp(-F.col("offset"))))
    else:
        pipeline.fit(data.where(F.col("timestamp") < at)).write().overwrite().save(model_path)
        scored = PipelineModel.load(model_path).transform(data)
    brier = (F.col("probability_rain") - F.col("y")) ** 2
    base = (F.col("city_rain_rate") - F.col("y")) ** 2
    summary = scored.groupBy((F.col("timestamp") >= at).alias("test")).agg(
        F.avg(brier).alias("brier"), F.avg(base).alias("baseline_brier"), F.count(F.lit(1)).alias("rows")
    ).collect()
    metrics = {("test" if r["test"] else "train"): {"brier": r["brier"], "baseline_brier": r["baseline_brier"],
                                                      "rows": r["rows"]} for r in summary}
    _write_metrics(curated.sparkSession, model_path, metrics)
    predictions = scored.where(F.col("timestamp") >= at).select(
        "city_code", "timestamp", "label", F.col("probability_rain").alias("probability")
    )
    return ForecastResult(predictions, metrics)


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Write the feature table once and read it back: the solvers pass over it many times,
    and the window features behind it are not recomputed on each pass."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_metrics(spark: SparkSession, model_path: str, metrics: dict) -> None:
    log.info("model %s metrics %s", model_path, json.dumps(metrics))
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("overwrite").text(
        f"{model_path}-metrics")
