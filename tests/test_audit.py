"""An audit of cleansed files that the test deletes, cuts, copies and spoils."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from stratus.schemas import CLEANSED_SCHEMA
from stratus.sources.audit import audit_files, intact_runs, record_files
from stratus.sources.cleansed import CSV_OPTIONS

T0 = dt.datetime(2024, 1, 1)
NAMES = {1: 'plain "quoted", with\nbreaks', 2: None, 3: "", 4: "São+Paulo %", 5: "e"}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_every_harmed_file_is_named(spark, scratch, fmt):
    layer, record = f"{scratch}/a b+c/layer", f"{scratch}/record"
    rows = spark.createDataFrame([(NAMES[run], T0 + dt.timedelta(hours=h), 1.0, 2.0, float(h), None, float("nan"), 0.1, run, "s", h) for run in NAMES for h in range(500)], CLEANSED_SCHEMA)
    for run in NAMES:
        some = rows.where(f"run_id = {run}").coalesce(1)
        some.write.options(**(CSV_OPTIONS if fmt == "csv" else {})).format(fmt).save(f"{layer}/{run}")
        record_files(spark, layer, record, fmt)  # each run notes its own files

    file = {run: glob.glob(f"{layer}/{run}/*.{fmt}")[0] for run in NAMES}
    os.remove(file[1])
    with open(file[2], "rb+") as f:
        f.truncate(os.path.getsize(file[2]) - 12)
    os.remove(os.path.join(os.path.dirname(file[2]), f".{os.path.basename(file[2])}.crc"))
    shutil.copy(file[3], file[3].replace("part-", "part-again-"))
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{layer}/*/*")}
    audit = audit_files(spark, layer, record, f"{scratch}/report", fmt)
    short = 499 if fmt == "csv" else 0
    assert sorted(map(tuple, audit.runs.collect())) == [
        (1, 500, 0, "missing"), (2, 500, short, "short"), (3, 500, 1000, "surplus"), (4, 500, 500, "intact"), (5, 500, 500, "intact")]
    assert sorted((r["run_id"], r["fault"], os.path.basename(r["path"])) for r in audit.files.collect()) == [
        (1, "missing", os.path.basename(file[1])), (2, "cut", os.path.basename(file[2])), (3, "doubled", os.path.basename(file[3]).replace("part-", "part-again-"))]
    assert {r["run_id"] for r in intact_runs(rows, audit).collect()} == {4, 5}
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{layer}/*/*")} == before
