"""Approximate reports stay within their stated error on the bundled tables."""

from __future__ import annotations

import math

import duckdb
import os

from stratus.plans import climate


def test_percentiles_within_one_percent_of_rank(spark, tables_small):
    got = climate.approx_temperature_percentiles(spark, tables_small).collect()
    path = os.path.join(tables_small, "curated_hourly.parquet")
    for r in got:
        values = sorted(v for (v,) in duckdb.sql(
            f"SELECT temperature FROM read_parquet('{path}') WHERE city_code = ? AND temperature IS NOT NULL",
            params=[r["city_code"]]).fetchall())
        assert r["n"] == len(values)
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9
