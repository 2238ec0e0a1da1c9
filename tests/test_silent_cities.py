"""Alerts for silent cities: one for each silence, while it lasts, whatever stops and restarts come between."""

from __future__ import annotations

import datetime as dt
import json

from stratus.schemas import RESPONSE_SCHEMA
from stratus.sources.versions import current_version
from stratus.streaming.alerts import read_alerts, silent_cities

START = dt.datetime(2024, 1, 1)


def _answer(number, city, hours_later, newest=None):
    """An answer made up for the test; without ``newest`` it failed."""
    body = newest and json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {
        "time": ["2023-12-01T00:00", newest], "temperature_2m": [1, 1], "relative_humidity_2m": [1, 1], "precipitation": [0, 0], "wind_speed_10m": [2, 2]}})
    return (number, 1, city, f"{city}_raw.json", START.date(), START.date(), 200 if newest else 500, None, body, START + dt.timedelta(hours=hours_later))


DELIVERIES = [
    [_answer(1, "steady", 0, "2024-01-01T00:00"), _answer(2, "silent", 0, "2024-01-01T00:00"), _answer(3, "failing", 1)],
    # The same hours again are no news, and 48 hours are not yet too long.
    [_answer(4, "silent", 30, "2024-01-01T00:00"), _answer(5, "steady", 48, "2024-01-02T00:00")],
    # Only another city speaks, and it is enough to notice.
    [_answer(6, "steady", 60, "2024-01-03T00:00")],
    [_answer(7, "silent", 70, "2024-01-03T00:00"), _answer(8, "steady", 100, "2024-01-04T00:00")],
    [_answer(9, "steady", 119, "2024-01-05T00:00"), _answer(10, "late", 119), _answer(11, "silent", 119, "2024-01-03T00:00")],
]


def _alerts(spark, out):
    hours = lambda t: t and (t - START).total_seconds() / 3600
    return sorted((r["city_code"], hours(r["silent_since"]), hours(r["alert_at"]), hours(r["last_hour"]), hours(r["resumed_at"]))
                  for r in read_alerts(spark, out).collect())


def test_each_silence_gives_one_alert(spark, scratch):
    seen = []
    for delivery in DELIVERIES:
        spark.createDataFrame(delivery, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        for _ in range(2):  # the second start finds nothing new
            silent_cities(spark, f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        seen.append(_alerts(spark, f"{scratch}/out"))
    failing, silent = ("failing", 1.0, 49.0, None, None), ("silent", 0.0, 48.0, 0.0)
    assert seen[:3] == [[], [], [failing, (*silent, None)]]
    assert seen[3] == [failing, (*silent, 70.0)]
    assert seen[4] == [failing, (*silent, 70.0), ("silent", 70.0, 118.0, 48.0, None)]
    # Each alert is given once while it lasts, and once more with its end.
    given = spark.read.parquet(f"{scratch}/out/alerts").groupBy("city_code", "silent_since").count().collect()
    assert {(r["city_code"], (r["silent_since"] - START).total_seconds() / 3600): r["count"] for r in given} == {
        ("failing", 1.0): 1, ("silent", 0.0): 2, ("silent", 70.0): 1}

    # A stream that has lost its checkpoint delivers its first batch anew: it is known to be done.
    version = current_version(spark, f"{scratch}/out")
    silent_cities(spark, f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/new-checkpoint").awaitTermination()
    assert _alerts(spark, f"{scratch}/out") == seen[4] and current_version(spark, f"{scratch}/out") == version
