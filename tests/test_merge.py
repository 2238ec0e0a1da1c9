"""The curated merge: whole-row replacement by key, keep-last by arrival, month rewrites."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 1, 1, 0)
BASE = [
    ("Ha_Noi", T0, 21.0, 105.875, 18.0, 80.0, 0.0, 5.4),
    ("Ha_Noi", T0 + dt.timedelta(hours=1), 21.0, 105.875, 18.5, None, 0.2, 7.2),
    ("Ha_Noi", T0 + dt.timedelta(hours=2), 21.0, 105.875, None, 85.0, 0.0, 6.1),
]
BATCH_DDL = ("city_code string, timestamp timestamp_ntz, latitude double, longitude double, temperature double, "
             "humidity double, precipitation double, wind_speed double, seq long")


def content(t):
    return sorted(tuple(r) for r in t.read().collect())


def batch(spark, rows):
    return spark.createDataFrame(rows, BATCH_DDL)


def _layout_by_hand(path):
    """Rows, cities, files and bytes per month folder, read file by file with pyarrow."""
    import pyarrow.parquet as pq
    out = {}
    # The newest folder of a month is the one in use.
    for folder in sorted(glob.glob(os.path.join(path, "write=*", "obs_month=*")), key=os.path.getmtime):
        month = folder.rsplit("=", 1)[1]
        if not month.isdigit():
            continue
        files = sorted(glob.glob(os.path.join(folder, "*.parquet")))
        tables = [pq.read_table(f, columns=["city_code", "timestamp"]) for f in files]
        counts = [t.num_rows for t in tables if t.num_rows]
        if not counts:
            continue
        cities = {c for t in tables for c in t.column("city_code").to_pylist()}
        times = [ts for t in tables for ts in t.column("timestamp").to_pylist()]
        sizes = sum(os.path.getsize(f) for f, t in zip(files, tables) if t.num_rows)
        out[int(month)] = (sum(counts), len(cities), len(counts), sizes, min(counts), max(counts),
                           min(times), max(times))
    return out


def test_layout_after_a_full_load_agrees_with_the_loaded_rows(spark, tables_odd):
    from stratus.plans import ingest
    loaded = ingest.run_load(spark, tables_odd)
    month = (F.year("timestamp") * 100 + F.month("timestamp")).alias("obs_month")
    want = {r["obs_month"]: (r["rows"], r["cities"]) for r in loaded.groupBy(month).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("city_code").alias("cities")).collect()}
    layout = ingest.curated_month_layout(spark, tables_odd).collect()
    assert {r["obs_month"]: (r["rows"], r["cities"]) for r in layout} == want
    assert all(r["files"] >= 1 and r["min_file_rows"] <= r["max_file_rows"] for r in layout)
