"""Catch-up planning from per-city marks, and a whole catch-up over a folder of documents."""

from __future__ import annotations

import datetime as dt
import json
import os

from stratus.operators.requests import catchup_plan, city_watermarks
from stratus.schemas import CITY_SCHEMA, CURATED_SCHEMA

# Made up for these tests.
CITIES = [
    (11, "Orvik", "Orvik", "Norland", 61.5, 9.25, 120000, True),
    (12, "Salbera", "Salbera", "Costera", -12.75, -70.5, 45000, False),
    (13, "Tenzu", "Tenzu", "Hokanda", 35.25, 133.0, None, False),
    (14, "Maruel", "Maruel", "Valonne", 47.0, 3.5, 9000, True),
    (15, "Quindry", "Quindry", "Austra", -30.25, 140.75, 300000, False),
]


def _row(city, ts, temp=1.0):
    return (city, ts, 0.0, 0.0, temp, temp, temp, temp)


STORED = [
    _row("Orvik", dt.datetime(2024, 3, 7, 13)),
    _row("Orvik", dt.datetime(2024, 3, 1, 0)),
    ("Salbera", dt.datetime(2024, 3, 9, 23), 0.0, 0.0, None, None, None, None),
    _row("Salbera", dt.datetime(2024, 3, 9, 1)),
    _row("Tenzu", dt.datetime(2024, 3, 10, 0)),
    _row("Maruel", dt.datetime(2024, 3, 11, 5)),
    _row("Oslo", dt.datetime(2024, 1, 1, 0)),
]


def test_plan_starts_each_city_from_its_own_mark(spark):
    cities = spark.createDataFrame(CITIES, CITY_SCHEMA)
    curated = spark.createDataFrame(STORED, CURATED_SCHEMA)
    plan = {r["city_code"]: (r["start_date"], r["end_date"]) for r in
            catchup_plan(cities, curated, dt.date(2024, 3, 10)).collect()}
    end = dt.date(2024, 3, 10)
    assert plan == {
        "Orvik": (dt.date(2024, 3, 7), end),
        "Salbera": (dt.date(2024, 3, 9), end),
        "Quindry": (dt.date(2016, 1, 1), end),
    }


def test_without_a_table_every_city_starts_at_the_beginning(spark):
    cities = spark.createDataFrame(CITIES, CITY_SCHEMA)
    curated = spark.createDataFrame([], CURATED_SCHEMA)
    starts = {r["start_date"] for r in catchup_plan(cities, curated, dt.date(2024, 3, 10)).collect()}
    assert starts == {dt.date(2016, 1, 1)}
    marks = city_watermarks(cities, curated).collect()
    assert len(marks) == 5 and all(r["max_ts"] is None for r in marks)


def _document(days: int, start: dt.datetime, temp: float) -> dict:
    times = [start + dt.timedelta(hours=h) for h in range(days * 24)]
    return {
        "latitude": 1.0, "longitude": 2.0,
        "hourly": {
            "time": [t.strftime("%Y-%m-%dT%H:%M") for t in times],
            "temperature_2m": [temp] * len(times),
            "relative_humidity_2m": [50] * len(times),
            "precipitation": [0.0] * len(times),
            "wind_speed_10m": [3.5] * len(times),
        },
    }
