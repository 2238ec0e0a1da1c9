"""The archive read as a table, from kept documents and from recorded answers made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.operators.requests import backfill_requests
from stratus.schemas import CITY_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.archive_table import WeatherArchive, archive_readings, overlapping, recorded_answers, request_options

FIRST, LAST = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def document(times: list[str], **change) -> str:
    hourly = {"time": times, **{m: [float(i) for i in range(len(times))] for m in ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m")}}
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": hourly, **change})


TIMES = ["2024-02-29T23:00", "2024-03-01T00:00", "2024-03-02T23:00", "2024-03-01T00:00", "2024-03-03T00:00"]


def test_service_is_read_like_a_table(spark, scratch):
    for city, text in {"good": document(TIMES), "broken": "{", "outside": document(TIMES[-1:])}.items():
        with open(f"{scratch}/{city}.json", "w") as file:
            file.write(text)
    cities = spark.createDataFrame([(i, c, c, "x", 1.0, 2.0, None, False) for i, c in enumerate(["good", "broken", "outside", "absent"])], CITY_SCHEMA)
    requests = overlapping(backfill_requests(cities, LAST, FIRST), FIRST, LAST)
    spark.dataSource.register(WeatherArchive)
    answers = spark.read.format("weather_archive").options(**request_options(requests.union(requests), folder=scratch, partitions="3")).load()
    got = {r["city_code"]: r for r in archive_readings(answers, FIRST, LAST).collect()}
    assert {c: (r["status"], r["failure"]) for c, r in got.items()} == {
        "good": (200, None), "broken": (None, "not_ok_status"), "outside": (200, None), "absent": (404, "not_ok_status")}
    assert [(h["timestamp"].isoformat(), h["temperature"]) for h in got["good"]["readings"]] == [
        ("2024-03-01T00:00:00", 1.0), ("2024-03-02T23:00:00", 2.0), ("2024-03-01T00:00:00", 3.0)]
    assert got["outside"]["readings"] == [] and got["absent"]["readings"] is None
    assert answers.where("city_code = 'broken'").first()["error"].startswith("JSONDecodeError")


def test_no_requests_and_no_archive(spark, scratch):
    spark.dataSource.register(WeatherArchive)
    assert spark.read.format("weather_archive").option("folder", scratch).load().count() == 0
    with pytest.raises(Exception, match="name the url"):
        spark.read.format("weather_archive").load().count()


def test_latest_answer_to_each_request_counts_even_if_worse(spark):
    def answer(i, run, first, last, status, payload):
        return (i, run, "a", "x", first, last, status, None, payload, None)

    early, late = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    rows = [answer(1, 1, early, late, 200, document(TIMES)), answer(2, 2, early, late, 500, None), answer(3, 1, FIRST, FIRST, 200, document(TIMES)),
            answer(4, 9, early, dt.date(2024, 2, 29), 200, document(TIMES))]
    found = archive_readings(recorded_answers(spark.createDataFrame(rows, RESPONSE_SCHEMA), FIRST, LAST), FIRST, LAST).collect()
    assert sorted((r["start_date"], r["failure"], r["readings"] and len(r["readings"])) for r in found) == [(early, "not_ok_status", None), (FIRST, None, 3)]
