"""Moving a store with text keys: keys of one hour meet, unreadable ones are set aside."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stratus.sources.text_store import key_time

DDL = "city_code string, timestamp string, latitude double, longitude double, temperature double, humidity double, precipitation double, wind_speed double, row int"


@pytest.mark.parametrize("text, hour", [
    ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)), ("2024-01-02", dt.datetime(2024, 1, 2)), ("2024-01-02T03:00", dt.datetime(2024, 1, 2, 3)),
    ("2024-01-02 03:04:05.000001", dt.datetime(2024, 1, 2, 3, 4, 5, 1)), ("NaT", None), ("", None), (None, None), ("2024", None), ("2024-02-30", None),
    ("2024-01-02 25:00:00", None), ("2024-01-02 03:00:00+02:00", None), ("02.01.2024", None),
])
def test_text_keys(spark, text, hour):
    assert spark.createDataFrame([(text,)], "k string").select(key_time(F.col("k"))).first()[0] == hour
