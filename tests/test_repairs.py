"""Loads of mixed files, withdrawn runs, repaired series and histories, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import logging
import os
import random
from collections import defaultdict
from itertools import groupby

import pytest
from stratus.operators.climate import degree_days, typical_year
from stratus.operators.dashboard import city_kpis
from stratus.operators.deliveries import reading_history
from stratus.schemas import CLEANSED_SCHEMA, CURATED_SCHEMA

T0 = dt.datetime(2024, 1, 31, 20)


def hour(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def content(curated, *columns) -> list[tuple]:
    rows = curated.read()
    return sorted((tuple(r) for r in (rows.select(*columns) if columns else rows).collect()), key=str)


def delivered(spark, *rows):
    """Cleansed rows from (city, hour, temperature, run)."""
    return spark.createDataFrame(
        [(c, hour(n), 1.0, 2.0, t, 50.0, 0.0, 3.0, run, f"{c}-{run}", i) for i, (c, n, t, run) in enumerate(rows)], CLEANSED_SCHEMA)


# Files that differ in columns and types


def spoil(folder: str) -> str:
    """Change some bytes in the middle of the one data file in ``folder``, which keeps its footer."""
    name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    path = os.path.join(folder, name)
    with open(path, "r+b") as file:
        file.seek(os.path.getsize(path) // 3)
        file.write(b"\xff" * 40)
    os.remove(os.path.join(folder, f".{name}.crc"))
    return path


# Withdrawing a run


ROWS = [("a", 0, 10.0, 1), ("a", 0, 20.0, 2), ("a", 0, 30.0, 3), ("a", 1, 21.0, 2), ("a", 2, 11.0, 1), ("a", 2, 22.0, 2), ("new", 900, 5.0, 2), ("z", 1, 1.0, 1)]


# Repairing holes


def answer(i: int, city: str, hours: list[int], temperatures: list) -> tuple:
    n = len(hours)
    body = {"latitude": 5.0, "longitude": 6.0, "hourly": {"time": [hour(h).strftime("%Y-%m-%dT%H:%M") for h in hours], "temperature_2m": temperatures,
            "relative_humidity_2m": [None] * n, "precipitation": [None] * n, "wind_speed_10m": [None] * n}}
    return (i, i, city, f"{city}.json", T0.date(), T0.date(), 200, None, json.dumps(body), T0)


# Histories and typical years against plain Python


def test_history_equals_a_walk_through_the_runs(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randrange(4), rng.choice([None, float("nan"), 1.0, 2.0]), rng.randrange(9)) for _ in range(300)]
    by_key = defaultdict(dict)
    for i, (city, n, t, run) in enumerate(rows):
        by_key[city, hour(n)][run] = None if t != t else t
    expected = []
    for (city, at), runs in by_key.items():
        parts = [(value, [r for r, _ in part]) for value, part in groupby(sorted(runs.items()), key=lambda r: r[1])]
        ends = [p[1][0] for p in parts[1:]] + [None]
        expected += [(city, at, part[0], end, len(part), value) for (value, part), end in zip(parts, ends)]
    frame = delivered(spark, *rows)
    found = reading_history(frame.unionByName(frame.limit(50))).select("city_code", "timestamp", "from_run", "to_run", "runs", "temperature")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_typical_year_and_degree_days_equal_plain_versions(spark):
    rng = random.Random(6)
    days = [dt.datetime(y, m, 1) + dt.timedelta(days=d) for y in range(2019, 2024) for m in (2, 3) for d in range(31) if (dt.datetime(y, m, 1) + dt.timedelta(days=d)).month == m]
    days = [d for d in days if d != dt.datetime(2020, 3, 9)]  # an incomplete month
    means = {d: float(rng.randrange(10, 25)) for d in days}
    for d in days:  # 2023 repeats 2022, so both are equally near
        if d.year == 2023:
            means[d] = means[d.replace(year=2022)]
    rows = [("a", d + dt.timedelta(hours=h), 0.0, 0.0, t + s, None, None, None) for d, t in means.items() for h, s in ((1, -1.0), (2, 1.0))] + [
        ("a", dt.datetime(2020, 3, 9), 0.0, 0.0, None, 1.0, None, None)]
    curated = spark.createDataFrame(rows, CURATED_SCHEMA)
    expected = set()
    for month in (2, 3):
        years = {y: [t for d, t in means.items() if (d.year, d.month) == (y, month)] for y in range(2019, 2024) if (y, month) != (2020, 3)}
        every = [t for ts in years.values() for t in ts]
        share = lambda ts, x: sum(t <= x for t in ts) / len(ts)
        distance = {y: sum(abs(share(ts, x) - share(every, x)) for x in ts) / len(ts) for y, ts in years.items()}
        expected.add((month, min(y for y, d in distance.items() if d <= min(distance.values()) + 1e-9)))
    found = typical_year(curated)
    assert {(r["month"], r["year"]) for r in found.collect()} == expected
    assert found.count() == sum(1 for r in rows if (r[1].month, r[1].year) in expected)
    cold = {r["month"]: (r["days"], r["heating"], r["cooling"]) for r in degree_days(curated).collect()}
    march = [t for d, t in means.items() if (d.year, d.month) == (2020, 3)]
    assert cold[dt.date(2020, 3, 1)] == (30, sum(18 - t for t in march if t < 18), sum(t - 18 for t in march if t > 18))


# Figures after every run
