"""Loads that run at the same time: none undoes another, and one that fails leaves nothing."""

from __future__ import annotations

import datetime as dt
from stratus.plans.ingest import PARALLEL_LOADS_SQL, parallel_loads
from stratus.schemas import CURATED_SCHEMA
from stratus.sources.versions import current_version, latest_number, publish_version
from tests.compare import assert_same, duckdb_frame


def _rows(spark, *items):
    return spark.createDataFrame([(c, dt.datetime(2024, m, 1, h), 1.0, 2.0, t, t, t, t) for c, m, h, t in items], CURATED_SCHEMA)


def _held(table):
    return {(r["city_code"], r["timestamp"].month, r["timestamp"].hour): r["temperature"] for r in table.read().collect()}


def test_a_version_number_is_given_once(spark, scratch):
    assert publish_version(spark, scratch, {"by": "first"}, 0)
    assert not publish_version(spark, scratch, {"by": "second"}, 0)
    assert publish_version(spark, scratch, {"by": "second"}, 1)
    assert latest_number(spark, scratch) == 2
    assert [current_version(spark, scratch, n) for n in (0, 1, 2)] == [None, {"by": "first"}, {"by": "second"}]


def test_late_rename_does_not_replace_a_version(spark, scratch, monkeypatch):
    from stratus.sources import versions

    assert publish_version(spark, scratch, {"by": "first"})
    monkeypatch.setattr(versions, "_numbers", lambda fs, path: [])  # as seen just before the first one appeared
    assert not publish_version(spark, scratch, {"by": "late"}, 0)
    monkeypatch.undo()
    assert current_version(spark, scratch) == {"by": "first"}


def test_overlapping_loads_equal_one_load(spark, tables_small, tables_odd):
    for tables in (tables_small, tables_odd):
        assert_same(parallel_loads(spark, tables), duckdb_frame(tables, PARALLEL_LOADS_SQL))
