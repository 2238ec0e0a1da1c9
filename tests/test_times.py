"""Times keep every digit: on their way through landing, and when hours are compared."""

from __future__ import annotations

import datetime as dt

from stratus.operators.series import find_gaps, longest_dry_spell, rain_events
from stratus.schemas import CURATED_SCHEMA, RESPONSE_SCHEMA
from stratus.sources.landing import read_landing, write_landing

T0 = dt.datetime(2024, 1, 1)


def test_landing_keeps_microseconds(spark, scratch):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    answer = (1, 1, "a", "a_raw.json", T0.date(), T0.date(), 200, None, "{}", at)
    write_landing(spark.createDataFrame([answer], RESPONSE_SCHEMA), f"{scratch}/landing", 1)
    assert read_landing(spark, f"{scratch}/landing").first()["fetched_at"] == at


def test_half_a_second_more_than_an_hour_is_a_gap(spark):
    late = T0 + dt.timedelta(hours=1, milliseconds=500)
    for rain in (1.0, 0.0):
        rows = spark.createDataFrame([("a", t, 0.0, 0.0, 1.0, 1.0, rain, 1.0) for t in (T0, late)], CURATED_SCHEMA)
        assert find_gaps(rows).count() == 1
        assert rain_events(rows).count() == (2 if rain else 0)
        assert [r["hours"] for r in longest_dry_spell(rows).collect()] == ([] if rain else [1])
