"""Fetching through per-request transports: every request gets one answer row, failures
included, and only real documents are kept as successful."""

from __future__ import annotations

import datetime as dt
import json

from stratus.operators.requests import backfill_requests, successful_responses
from stratus.schemas import CITY_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.archive import PerRequestArchive, RecordedArchive, fetch_history

BASE = {"latitude": 1.0, "longitude": 2.0, "hourly": {"time": [], "temperature_2m": [],
        "relative_humidity_2m": [], "precipitation": [], "wind_speed_10m": []}}


class ScriptedArchive(PerRequestArchive):
    """Answers made up for the test: one document, a throttle, a timeout, an empty object and
    an HTML page."""

    def answer(self, request):
        city = request["city_code"]
        if city == "A":
            return 200, json.dumps(BASE), None
        if city == "B":
            return 429, "slow down", "HTTP Error 429"
        if city == "C":
            raise TimeoutError("timed out")
        if city == "D":
            return 200, "{}", None
        return 200, "<html>maintenance</html>", None


def test_each_request_gets_one_answer_and_failures_do_not_stop_others(spark):
    cities = spark.createDataFrame([(i, c, c, "X", 0.0, 0.0, None, False) for i, c in enumerate("ABCDE")],
                                   CITY_SCHEMA)
    requests = backfill_requests(cities, dt.date(2024, 1, 1))
    answers = fetch_history(requests, ScriptedArchive(), run_id=3, partitions=2)
    got = {r["city_code"]: (r["status"], r["error"] is not None) for r in answers.collect()}
    assert got == {"A": (200, False), "B": (429, True), "C": (None, True), "D": (200, False), "E": (200, False)}
    assert [r["city_code"] for r in successful_responses(answers).collect()] == ["A"]
    first = answers.where("city_code = 'A'").first()
    assert first["file_name"] == "A_raw.json" and first["run_id"] == 3


def test_recorded_archive_reports_requests_without_an_answer(spark):
    cities = spark.createDataFrame([(i, c, c, "X", 0.0, 0.0, None, False) for i, c in enumerate("AB")], CITY_SCHEMA)
    day = dt.date(2024, 1, 1)
    recorded = spark.createDataFrame(
        [(i, 1, c, f"{c}_raw.json", day, day, 200, None, json.dumps(BASE), None) for i, c in enumerate("AAZ")], RESPONSE_SCHEMA
    )
    answers = fetch_history(backfill_requests(cities, day), RecordedArchive(recorded), run_id=3)
    got = sorted((r["city_code"], r["status"] or 0, r["error"]) for r in answers.collect())
    assert got == [("A", 200, None), ("A", 200, None), ("B", 0, "no recorded answer")]


def test_backfill_requests_cover_history_in_utc(spark):
    cities = spark.createDataFrame([(1, "A", "A", "X", 1.5, 2.5, None, False)], CITY_SCHEMA)
    r = backfill_requests(cities, dt.date(2027, 1, 8)).first()
    assert (r["start_date"], r["end_date"], r["timezone"]) == (dt.date(2016, 1, 1), dt.date(2027, 1, 8), "UTC")
    assert r["hourly"] == "temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m"
    assert (r["latitude"], r["longitude"]) == (1.5, 2.5)
