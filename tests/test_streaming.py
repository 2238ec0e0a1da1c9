"""The streaming ingest agrees with a batch merge, and a restart or replay changes nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
from stratus.schemas import CLEANSED_SCHEMA, RESPONSE_SCHEMA
from stratus.streaming import jobs as streams


def _doc(temps):
    times = [f"2024-01-01T{h:02d}:00" for h in range(len(temps))]
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {
        "time": times, "temperature_2m": temps, "relative_humidity_2m": [1] * len(temps),
        "precipitation": [0] * len(temps), "wind_speed_10m": [2] * len(temps)}})


def _answers(spark, run, rid, temps, payload=None):
    return spark.createDataFrame([(rid, run, "A", "A_raw.json", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 200, None,
                                   payload or _doc(temps), dt.datetime(2024, 1, 2))], RESPONSE_SCHEMA)


def test_daily_summary_tells_the_days_of_each_delivery(spark, scratch):
    def deliver(run, *rows):
        made = [(c, dt.datetime(2024, 1, d, 5), 1.0, 2.0, t, None, 0.5, 3.0, run, f"{c}-{run}", i) for i, (c, d, t) in enumerate(rows)]
        spark.createDataFrame(made + made, CLEANSED_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        streams.daily_summary(spark, f"{scratch}/in", f"{scratch}/state", f"{scratch}/daily", f"{scratch}/ck").awaitTermination()

    found = lambda df: {(r["city_code"], r["day"].day): (r["hours"], r["t_max"]) for r in df.collect()}
    deliver(2, ("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0))
    deliver(1, ("a", 1, 9.0), ("b", 3, 4.0), ("b", 3, None))  # late: day 1 keeps its newer value
    assert found(spark.read.parquet(f"{scratch}/state/updates/batch=1")) == {("a", 1): (1, 1.0), ("b", 3): (1, None)}
    assert found(streams.read_daily_summary(spark, f"{scratch}/daily")) == {
        ("a", 1): (1, 1.0), ("a", 2): (1, 2.0), ("b", 1): (1, 3.0), ("b", 3): (1, None)}


def test_only_the_newest_hour_of_each_city_is_compared(spark):
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [("a", hour(1), 1), ("a", hour(2), 2), ("a", hour(2), 3), (None, hour(1), 4), (None, None, 5), ("b", None, 6)]
    found = streams.newest_rows(spark.createDataFrame(rows, "city_code string, timestamp timestamp_ntz, pos int"))
    assert sorted(r["pos"] for r in found.collect()) == [2, 3, 4, 6]
