"""Writes that stop before they are published, and documents that only look valid."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions import format_figure
from stratus.operators.climate import city_month_ranking, city_pair_compare
from stratus.operators.deliveries import load_counts
from stratus.operators.documents import is_ok_answer, validate_documents
from stratus.schemas import CLEANSED_SCHEMA, CURATED_SCHEMA


def _rows(spark, *items):
    return spark.createDataFrame([(c, dt.datetime(2024, m, 1, h), 1.0, 2.0, t, t, t, t) for c, m, h, t in items], CURATED_SCHEMA)


# Made up for the test: one good document and ways to spoil it.
GOOD = ('{"latitude": 1.5, "longitude": 2, "hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1.0], '
        '"relative_humidity_2m": [2], "precipitation": [0], "wind_speed_10m": [null]}}')


@pytest.mark.parametrize("payload, reason", [
    (GOOD, None), (f"\n {GOOD} \n", None), (GOOD + " oops", "not_json"), (GOOD + GOOD, "not_json"), (GOOD + "," + GOOD, "not_json"),
    (GOOD.replace("[1.0]", '["NaN"]'), "bad_measure"), (GOOD.replace("[1.0]", '["Infinity"]'), "bad_measure"),
    (GOOD.replace("1.5", '"NaN"'), "missing_field"), (GOOD.replace('"', "'"), "not_json"), (GOOD.replace("latitude", "lati\ttude"), "not_json"),
    (GOOD.replace("[1.0]", "[NaN]"), "not_json"), (GOOD + "}", "not_json"), (GOOD + "]", "not_json"), (GOOD[:-1], "not_json"), (GOOD + ",", "not_json"),
    (GOOD.replace("[1.0]", "[null, null]"), "unequal_length"), (GOOD.replace("[1.0]", "null"), "missing_field"), (GOOD.replace("[1.0]", "7"), "missing_field"),
    (GOOD.replace('"2024-01-01T00:00"', '{"a": 1}'), "bad_time"),
])
def test_documents_hold_one_object_with_real_numbers(spark, payload, reason):
    answer = spark.createDataFrame([(1, 1, "a", 200, payload)], "response_id long, run_id long, city_code string, status int, payload string")
    assert [r["reason"] for r in validate_documents(answer).collect()] == ([reason] if reason else [])
    assert answer.select(is_ok_answer()).first()[0] == (reason != "not_json")


def test_figures_round_once(spark):
    df = spark.createDataFrame([(18.249999999999996,), (18.25,), (0.35,), (-0.35,), (None,)], "v double")
    assert [r[0] for r in df.select(format_figure("v", "x")).collect()] == ["18.2 x", "18.2 x", "0.3 x", "-0.3 x", "nan x"]


def test_empty_load_has_a_total(spark):
    assert [tuple(r) for r in load_counts(spark.createDataFrame([], CLEANSED_SCHEMA)).collect()] == [(None, 0, 0)]


def test_one_given_city_is_compared_with_another(spark):
    rows = _rows(spark, ("a", 1, 0, 1.0), ("a", 1, 1, 1.0), ("b", 1, 0, 5.0))
    assert [r["diff"] for r in city_pair_compare(rows, city_b="a").collect()] == [4.0]
    assert [r["diff"] for r in city_pair_compare(rows, city_a="a").collect()] == [-4.0]


def test_ranking_reads_once_and_joins_nothing(spark, tables_small):
    df = city_month_ranking(spark.read.parquet(f"{tables_small}/curated_hourly.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert df.where(F.col("rank") == 1).count() > 0
