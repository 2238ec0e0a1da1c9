"""Learned queries over the curated table; models are saved under a fresh run folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import learning
from stratus.session import new_run_dir
from stratus.sources.tables import curated_hourly

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)


def climate_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Cities grouped by their monthly mean temperatures."""
    new_run_dir(spark, "climate_clusters")
    return learning.climate_clusters(curated_hourly(spark, tables_dir), k)


def next_hour_temperature_forecast(spark: SparkSession, tables_dir: str,
                                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Next-hour temperature forecasts for the hours from ``cutoff`` on."""
    run = new_run_dir(spark, "next_hour_temperature_forecast")
    return learning.next_hour_temperature_forecast(curated_hourly(spark, tables_dir), cutoff,
                                                   f"{run}/model").predictions


def rain_next_hour_classifier(spark: SparkSession, tables_dir: str,
                              cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Probabilities of rain in the next hour for the hours from ``cutoff`` on."""
    run = new_run_dir(spark, "rain_next_hour_classifier")
    return learning.rain_next_hour_classifier(curated_hourly(spark, tables_dir), cutoff,
                                              f"{run}/model").predictions
