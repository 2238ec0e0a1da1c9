"""Weather attached to events, against a plain search through all readings."""

from __future__ import annotations

import datetime as dt
import random

from stratus.operators.enrich import attach_weather
from stratus.schemas import CURATED_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def test_events_get_the_latest_reading_that_is_young_enough(spark):
    rng = random.Random(2)
    times = rng.sample(range(0, 6000), 150)  # minutes, at any distance from each other
    readings = [(rng.choice("ab"), T0 + dt.timedelta(minutes=m), rng.choice([None, float(m)]), rng.choice([None, 5.0])) for m in times]
    curated = spark.createDataFrame([(c, at, 0.0, 0.0, t, h, None, None) for c, at, t, h in readings], CURATED_SCHEMA)
    events = [(i % 300, rng.choice(["a", "b", "c", None]), rng.choice([None, T0 + dt.timedelta(minutes=rng.randrange(-200, 6500))])) for i in range(400)]
    events += [(500, c, at) for c, at, _, _ in readings] + [(501, c, at + dt.timedelta(hours=3)) for c, at, _, _ in readings]

    def plain(city, at):
        fit = [r for r in readings if at and r[0] == city and dt.timedelta(0) <= at - r[1] <= dt.timedelta(hours=3) and (r[2] is not None or r[3] is not None)]
        return (max(fit, key=lambda r: r[1])[1:] if fit else (None, None, None))

    found = attach_weather(spark.createDataFrame(events, "temperature_id long, city_code string, event_time timestamp_ntz"), curated)
    got = [tuple(r) for r in found.select("temperature_id", "city_code", "event_time", "weather_time", "temperature", "humidity").collect()]
    assert sorted(got, key=str) == sorted(((i, c, at, *plain(c, at)) for i, c, at in events), key=str)
    assert attach_weather(found.select("city_code", "event_time").limit(0), curated).count() == 0
