"""Validation and flattening of single documents, including broken ones."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from stratus.operators.documents import documents_within, landed_documents, rows_from_landing, with_validation
from stratus.schemas import RESPONSE_SCHEMA

BASE = {
    "latitude": 21.0,
    "longitude": 105.875,
    "timezone": "UTC",
    "hourly": {
        "time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"],
        "temperature_2m": [18.0, 18.5, None],
        "relative_humidity_2m": [80, None, 85],
        "precipitation": [0.0, 0.2, 0.0],
        "wind_speed_10m": [5.4, 7.2, 6.1],
    },
}


def answer(rid, payload, status=200, file_name="Ha_Noi_raw.json", city="Ha_Noi"):
    return (rid, 1, city, file_name, dt.date(2024, 1, 1), dt.date(2024, 1, 1), status, None, payload,
            dt.datetime(2024, 1, 2))


def variant(change):
    doc = copy.deepcopy(BASE)
    change(doc)
    return json.dumps(doc)


def reasons(spark, rows):
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    return {r["response_id"]: r["reason"] for r in with_validation(df).select("response_id", "reason").collect()}


def test_base_document_flattens_to_three_rows(spark):
    df = spark.createDataFrame([answer(1, json.dumps(BASE))], RESPONSE_SCHEMA)
    rows, rejected = rows_from_landing(df)
    got = [tuple(r) for r in rows.orderBy("pos").select(
        "city_code", "timestamp", "latitude", "longitude", "temperature", "humidity", "precipitation",
        "wind_speed", "pos").collect()]
    assert rejected.count() == 0
    assert got == [
        ("Ha_Noi", dt.datetime(2024, 1, 1, 0), 21.0, 105.875, 18.0, 80.0, 0.0, 5.4, 0),
        ("Ha_Noi", dt.datetime(2024, 1, 1, 1), 21.0, 105.875, 18.5, None, 0.2, 7.2, 1),
        ("Ha_Noi", dt.datetime(2024, 1, 1, 2), 21.0, 105.875, None, 85.0, 0.0, 6.1, 2),
    ]


def _shorter(d):
    d["hourly"]["wind_speed_10m"].pop()


def _drop(path):
    def change(d):
        if len(path) == 1:
            del d[path[0]]
        else:
            del d[path[0]][path[1]]
    return change


def _set(i, field, value):
    def change(d):
        d["hourly"][field][i] = value
    return change


def _empty(d):
    for k in d["hourly"]:
        d["hourly"][k] = []


CASES = [
    (_shorter, "unequal_length"),
    (_drop(["hourly", "precipitation"]), "missing_field"),
    (_drop(["hourly"]), "missing_field"),
    (_drop(["latitude"]), "missing_field"),
    (_set(1, "time", "x"), "bad_time"),
    (_set(1, "time", None), "bad_time"),
    (_set(0, "temperature_2m", "warm"), "bad_measure"),
    (_set(0, "time", "2024-02-30T00:00"), "bad_time"),
    (_empty, None),
]


@pytest.mark.parametrize("change,reason", CASES)
def test_changed_document_is_rejected_whole(spark, change, reason):
    got = reasons(spark, [answer(1, variant(change))])
    assert got[1] == reason


def test_answers_that_are_not_documents(spark):
    # Made-up answers of a weather archive that failed in different ways.
    rows = [
        answer(1, None, status=429),
        answer(2, None, status=None),
        answer(3, "{}"),
        answer(4, "<html><body>busy</body></html>"),
        answer(5, json.dumps(BASE)[:120]),
        answer(6, "[1, 2]"),
    ]
    assert reasons(spark, rows) == {1: "not_ok_status", 2: "not_ok_status", 3: "missing_field", 4: "not_json",
                                    5: "not_json", 6: "not_json"}


def test_empty_arrays_are_valid_and_give_no_rows(spark):
    df = spark.createDataFrame([answer(1, variant(_empty))], RESPONSE_SCHEMA)
    rows, rejected = rows_from_landing(df)
    assert rows.count() == 0 and rejected.count() == 0


def test_city_code_comes_from_the_landing_name(spark):
    df = spark.createDataFrame([
        answer(1, json.dumps(BASE), file_name="a_raw_b_raw.json"),
        answer(2, json.dumps(BASE), file_name="São Paulo_raw.json"),
        answer(3, json.dumps(BASE), file_name="other.json"),
    ], RESPONSE_SCHEMA)
    rows, _ = rows_from_landing(landed_documents(df))
    assert sorted({r[0] for r in rows.select("city_code").collect()}) == ["São Paulo", "a_b"]


def test_city_code_can_come_from_the_request(spark):
    df = spark.createDataFrame([answer(1, json.dumps(BASE), file_name="x.json", city="Tokyo")], RESPONSE_SCHEMA)
    rows, _ = rows_from_landing(df, city_from="city_code")
    assert {r[0] for r in rows.select("city_code").collect()} == {"Tokyo"}


def test_folder_of_per_city_files(spark, scratch):
    import os

    from stratus.sources.landing import read_document_files

    for name in ("Ha_Noi_raw.json", "São Paulo_raw.json", "other.json"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            json.dump(BASE, fh, indent=2)
    answers = read_document_files(spark, scratch)
    rows, rejected = rows_from_landing(answers)
    assert rejected.count() == 0
    assert sorted({r[0] for r in rows.select("city_code").collect()}) == ["Ha_Noi", "São Paulo"]
    assert rows.count() == 6


def test_times_do_not_depend_on_the_session_zone(spark):
    # A wall-clock hour that does not exist in New York (clocks jump on 10 March 2024).
    doc = copy.deepcopy(BASE)
    doc["hourly"]["time"] = ["2024-03-10T02:00", "2024-03-10T02:30", "2024-11-03T01:30"]
    df = spark.createDataFrame([answer(1, json.dumps(doc))], RESPONSE_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows, rejected = rows_from_landing(df)
        got = [r[0] for r in rows.orderBy("pos").select("timestamp").collect()]
        from stratus.operators.dashboard import kpis_as_of
        from stratus.schemas import CURATED_SCHEMA
        kept = kpis_as_of(spark.createDataFrame([("A", dt.datetime(2024, 3, 10, 2, 30), 0.0, 0.0, 1.0, None, None, None)],
                                                CURATED_SCHEMA), dt.datetime(2024, 3, 10, 2, 30)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rejected.count() == 0
    assert got == [dt.datetime(2024, 3, 10, 2, 0), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30)]
    assert kept == 1


def test_only_documents_with_hours_of_the_asked_days_are_kept(spark):
    # Made-up answers: the asked days are 5 to 6 March for A only.
    def dated(*times, city="A"):
        return city, json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {"time": list(times), "temperature_2m": [1.0] * len(times)}})

    answers = [
        dated("2024-03-04T23:00"), dated("2024-03-04T23:00", "2024-03-05T00:00"), dated("2024-03-06T23:00"), dated("2024-03-07T00:00"),
        ("A", dated("2024-03-05T01:00")[1].replace("2024", "\\u0032024")), dated(), ("A", "no json"), ("A", None), dated("2024-03-05T00:00", city="B"),
    ]
    rows = spark.createDataFrame([(i, *a) for i, a in enumerate(answers)], "response_id long, city_code string, payload string")
    ranges = spark.createDataFrame([("A", dt.date(2024, 3, 5), dt.date(2024, 3, 6))] * 2, "city_code string, _from date, _to date")
    kept = documents_within(rows, ranges)
    assert kept.columns == rows.columns
    assert sorted(r["response_id"] for r in kept.collect()) == [1, 2, 4]
