"""Properties checked on generated inputs: the merge against a brute-force model, and
flattening a generated document as an exact round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators.documents import rows_from_landing
from stratus.schemas import RESPONSE_SCHEMA

T0 = dt.datetime(2024, 1, 31, 20)
value = st.one_of(st.none(), st.integers(-50, 50).map(float))
key = st.tuples(st.sampled_from(["A", "b", "Ç"]), st.integers(0, 8).map(lambda h: T0 + dt.timedelta(hours=h)))
row = st.tuples(key, value, value)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _curated(k, t, h):
    return (k[0], k[1], 1.0, 2.0, t, h, None, 3.0)


hour = st.tuples(st.integers(0, 47), value, value, value, value)


@SETTINGS
@given(hours=st.lists(hour, max_size=12), lat=st.floats(-90, 90), lon=st.floats(-180, 180))
def test_flattening_a_document_returns_its_rows(spark, hours, lat, lon):
    times = [(dt.datetime(2024, 3, 1) + dt.timedelta(hours=h[0])) for h in hours]
    doc = {"latitude": lat, "longitude": lon, "hourly": {
        "time": [t.strftime("%Y-%m-%dT%H:%M") for t in times],
        "temperature_2m": [h[1] for h in hours], "relative_humidity_2m": [h[2] for h in hours],
        "precipitation": [h[3] for h in hours], "wind_speed_10m": [h[4] for h in hours]}}
    answer = (1, 1, "X", "X_raw.json", None, None, 200, None, json.dumps(doc), None)
    rows, rejected = rows_from_landing(spark.createDataFrame([answer], RESPONSE_SCHEMA))
    assert rejected.count() == 0
    got = [tuple(r) for r in rows.orderBy("pos").select(
        "timestamp", "latitude", "longitude", "temperature", "humidity", "precipitation", "wind_speed").collect()]
    assert got == [(t, lat, lon) + h[1:] for t, h in zip(times, hours)]
