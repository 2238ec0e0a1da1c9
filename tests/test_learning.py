"""Laws of the learned reports on series built by the test."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from stratus.operators import learning
from stratus.schemas import CURATED_SCHEMA


def _climate_rows(n_cities=12):
    rows = []
    rnd = random.Random(3)
    for c in range(n_cities):
        base, amp = rnd.uniform(-10, 30), rnd.uniform(1, 15)
        for m in range(1, 13):
            for d in (1, 15):
                t = dt.datetime(2024, m, d, 12)
                rows.append((f"C{c:02d}", t, 0.0, 0.0, base + amp * math.cos(2 * math.pi * (m - 1) / 12), None, None, None))
    rows.append(("Partial", dt.datetime(2024, 1, 1), 0.0, 0.0, 5.0, None, None, None))
    return rows


def test_climate_clusters_reach_a_fixed_point(spark):
    curated = spark.createDataFrame(_climate_rows(), CURATED_SCHEMA)
    k = 4
    got = learning.climate_clusters(curated, k=k).collect()
    assert "Partial" not in {r["city_code"] for r in got}
    assert len(got) == 12 and {r["cluster"] for r in got} == set(range(k))
    x = {r["city_code"]: np.array(r["features"]) for r in got}
    members = {}
    for r in got:
        members.setdefault(r["cluster"], []).append(x[r["city_code"]])
    centroids = {c: np.mean(v, axis=0) for c, v in members.items()}
    for r in got:
        own = np.linalg.norm(x[r["city_code"]] - centroids[r["cluster"]])
        assert all(own <= np.linalg.norm(x[r["city_code"]] - c) + 1e-6 for c in centroids.values())


@pytest.mark.parametrize("cities,used", [(10, 8), (8, 8), (3, 3), (0, 0)])
def test_clusters_are_all_used_when_cities_share_profiles(spark, cities, used):
    rows = [(f"C{c}", dt.datetime(2024, m, 1), 0.0, 0.0, c % 5 * 3.1 + m / 7, None, None, None)
            for c in range(cities) for m in range(1, 13)]
    got = learning.climate_clusters(spark.createDataFrame(rows, CURATED_SCHEMA), k=8).collect()
    assert len(got) == cities and len({r["cluster"] for r in got}) == used
    profiles = {}
    for r in got:
        profiles.setdefault(r["cluster"], set()).add(tuple(r["features"]))
    assert all(len(p) == 1 for p in profiles.values())  # five profiles fit eight clusters exactly


def _hourly_rows(hours=24 * 120, cities=3):
    rnd = random.Random(5)
    rows = []
    start = dt.datetime(2025, 11, 1)
    for c in range(cities):
        level, rain = 10.0 + 5 * c, False
        for h in range(hours):
            t = start + dt.timedelta(hours=h)
            level = 0.9 * level + 0.1 * (10 + 5 * c) + rnd.gauss(0, 1.0)
            rain = rnd.random() < (0.7 if rain else 0.08)
            temp = level + 4 * math.sin(2 * math.pi * t.hour / 24)
            rows.append((f"S{c}", t, 0.0, 0.0, temp if rnd.random() > 0.02 else None, 60.0,
                         rnd.uniform(0.1, 3.0) if rain else 0.0, 5.0))
    return rows


def test_forecast_beats_repeating_the_previous_hour(spark, scratch):
    curated = spark.createDataFrame(_hourly_rows(), CURATED_SCHEMA)
    result = learning.next_hour_temperature_forecast(curated, dt.datetime(2026, 1, 1), os.path.join(scratch, "m"))
    assert result.metrics["test"]["mae"] < result.metrics["test"]["baseline_mae"]
    assert os.path.exists(os.path.join(scratch, "m"))
    assert result.predictions.where("timestamp < '2026-01-01'").count() == 0


def test_rain_probabilities_beat_the_city_rate(spark, scratch):
    curated = spark.createDataFrame(_hourly_rows(), CURATED_SCHEMA)
    result = learning.rain_next_hour_classifier(curated, dt.datetime(2026, 1, 1), os.path.join(scratch, "m"))
    assert result.metrics["test"]["brier"] < result.metrics["test"]["baseline_brier"]
    bounds = result.predictions.selectExpr("min(probability)", "max(probability)").first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_without_training_rows_the_models_fall_back_to_their_anchors(spark, scratch):
    curated = spark.createDataFrame(_hourly_rows(hours=24 * 3, cities=1), CURATED_SCHEMA)
    cutoff = dt.datetime(2020, 1, 1)
    forecast = learning.next_hour_temperature_forecast(curated, cutoff, os.path.join(scratch, "f"))
    rows = forecast.predictions.collect()
    assert rows and forecast.metrics["test"]["mae"] == forecast.metrics["test"]["baseline_mae"]
    rain = learning.rain_next_hour_classifier(curated, cutoff, os.path.join(scratch, "r"))
    assert rain.predictions.where("probability < 0 OR probability > 1").count() == 0
