"""Empty, absent and unreadable files in each layer."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest

from stratus.plans import jobs
from stratus.schemas import CLEANSED_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.cleansed import CSV_OPTIONS, scan_cleansed
from stratus.sources.landing import read_landing, write_landing

ANSWER = (1, 1, "A", "A_raw.json", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 200, None,
          '{"latitude":1,"longitude":2,"hourly":{"time":["2024-01-01T00:00"],"temperature_2m":[1],'
          '"relative_humidity_2m":[2],"precipitation":[0],"wind_speed_10m":[3]}}', dt.datetime(2024, 1, 2))


def test_empty_landing_is_a_no_op(spark, scratch):
    landed = read_landing(spark, os.path.join(scratch, "landing"))
    assert landed.count() == 0
    result = jobs.run_cleanse(spark, landed, os.path.join(scratch, "cleansed"), os.path.join(scratch, "q"),
                              os.path.join(scratch, "w"))
    assert result.rows.count() == 0 and result.rejected.count() == 0


def test_landing_keeps_every_run(spark, scratch):
    landing = os.path.join(scratch, "landing")
    answers = spark.createDataFrame([ANSWER], RESPONSE_SCHEMA)
    write_landing(answers, landing, landing_run=1)
    write_landing(answers, landing, landing_run=2)
    assert sorted(r[0] for r in read_landing(spark, landing).select("landing_run").collect()) == [1, 2]


def _cleansed_frame(humidity_dtype):
    return pd.DataFrame({
        "city_code": ["A", "A"], "timestamp": pd.to_datetime(["2024-01-01 00:00", "2024-01-01 01:00"]),
        "latitude": [1.0, 1.0], "longitude": [2.0, 2.0], "temperature": [1.0, float("nan")],
        "humidity": pd.Series([50, 60], dtype=humidity_dtype), "precipitation": [0.0, 0.0],
        "wind_speed": [1.0, 2.0], "run_id": [1, 1], "source_file": ["f", "f"],
        "pos": pd.Series([0, 1], dtype="int32"),
    })


def test_unreadable_and_foreign_files_are_reported_not_dropped(spark, scratch):
    folder = os.path.join(scratch, "cleansed")
    os.makedirs(folder)
    _cleansed_frame("float64").to_parquet(os.path.join(folder, "good.parquet"), index=False, coerce_timestamps="us")
    _cleansed_frame("int64").to_parquet(os.path.join(folder, "integer_humidity.parquet"), index=False, coerce_timestamps="us")
    with open(os.path.join(folder, "garbage.parquet"), "wb") as fh:
        fh.write(b"this is not parquet")
    scan = scan_cleansed(spark, folder, CLEANSED_SCHEMA, partitioned=False)
    rows = scan.rows.count()
    unread = {os.path.basename(r[0]) for r in scan.unread_files.collect()}
    assert "garbage.parquet" in unread and "good.parquet" not in unread
    # Every row of a readable file is either read or its file is reported.
    assert rows == 4 or (rows == 2 and "integer_humidity.parquet" in unread)
    assert scan.rows.where("temperature IS NULL").count() == rows // 2


def test_partition_names_with_accents_and_spaces_are_not_reported(spark, scratch):
    from stratus.sources.cleansed import write_cleansed

    folder = os.path.join(scratch, "cleansed")
    frame = _cleansed_frame("float64")
    frame["city_code"] = ["São Paulo", "New York"]
    write_cleansed(spark.createDataFrame(frame).select(*[f.name for f in CLEANSED_SCHEMA.fields]), folder)
    scan = scan_cleansed(spark, folder, CLEANSED_SCHEMA)
    assert scan.unread_files.count() == 0
    assert sorted(r[0] for r in scan.rows.select("city_code").collect()) == ["New York", "São Paulo"]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    from stratus.sources.cleansed import write_cleansed

    folder = os.path.join(scratch, "csv")
    ts = dt.datetime(2024, 1, 1, 5, 0, 0, 123456)
    rows = [
        ("São Paulo", ts, 0.1 + 0.2, -1e-300, float("nan"), None, 1.7976931348623157e308, 0.0,
         1, 'a,b "quoted" file', 0),
        ("São Paulo", ts, None, None, None, None, None, None, 2, "", 1),
        ("New York", ts, 1.0, 2.0, -0.0, 5e-324, 3.0, 4.0, 3, "plain", 2),
    ]
    df = spark.createDataFrame(rows, CLEANSED_SCHEMA)
    write_cleansed(df, folder, fmt="csv")
    scan = scan_cleansed(spark, folder, CLEANSED_SCHEMA, fmt="csv")
    back = spark.read.schema(CLEANSED_SCHEMA).options(**CSV_OPTIONS).csv(folder)
    got = sorted((tuple(r) for r in back.select(*[f.name for f in CLEANSED_SCHEMA.fields]).collect()), key=lambda r: r[8])
    assert scan.unread_files.count() == 0
    for want, have in zip(rows, got):
        for a, b in zip(want, have):
            if isinstance(a, float) and a != a:
                assert b != b
            else:
                assert a == b and (not isinstance(a, float) or str(a) == str(b))
    assert len(got) == 3


def test_latest_landing_run_per_city(spark, scratch):
    from stratus.sources.landing import latest_run_only

    landing = os.path.join(scratch, "landing")
    a = spark.createDataFrame([ANSWER], RESPONSE_SCHEMA)
    b = spark.createDataFrame([(2,) + ANSWER[1:2] + ("B", "B_raw.json") + ANSWER[4:]], RESPONSE_SCHEMA)
    write_landing(a.unionByName(b), landing, landing_run=1)
    write_landing(a, landing, landing_run=2)
    got = sorted((r["city_code"], r["landing_run"]) for r in latest_run_only(read_landing(spark, landing)).collect())
    assert got == [("A", 2), ("B", 1)]
