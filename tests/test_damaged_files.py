"""Cleansed files that break off in the middle, and texts that CSV could change."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratus.schemas import CLEANSED_SCHEMA
from stratus.sources.cleansed import scan_cleansed, write_cleansed


def _frame(spark, cities):
    rows = spark.createDataFrame([(c, i) for i, c in enumerate(cities)], "city_code string, n int")
    return rows.select(*[
        (F.col("city_code") if f.name == "city_code" else F.lit("a.json") if f.name == "source_file"
         else F.expr("timestamp_ntz'2024-01-01 00:00:00'") if f.name == "timestamp" else F.col("n")).cast(f.dataType).alias(f.name)
        for f in CLEANSED_SCHEMA.fields])


def test_file_with_a_damaged_row_group_is_left_out_and_reported(spark, scratch):
    data = _frame(spark, ["a"] * 6000).toArrow()
    for name in ("good", "bad"):
        pq.write_table(data, os.path.join(scratch, f"{name}.parquet"), row_group_size=2000, compression="snappy")
    path = os.path.join(scratch, "bad.parquet")
    column = pq.read_metadata(path).row_group(2).column(2)
    with open(path, "r+b") as f:  # corrupted on purpose
        f.seek(column.dictionary_page_offset or column.data_page_offset)
        f.write(b"\xff" * 64)
    scan = scan_cleansed(spark, scratch, CLEANSED_SCHEMA, partitioned=False)
    assert [os.path.basename(r[0]) for r in scan.unread_files.collect()] == ["bad.parquet"]
    assert scan.rows.count() == 6000


def test_csv_keeps_texts_as_they_are(spark, scratch):
    cities = ["", "  outer spaces ", "two\nlines", 'quote " and \\ slash', "plain", "a,b"]  # made up to be awkward
    folder = os.path.join(scratch, "csv")
    write_cleansed(_frame(spark, cities), folder, fmt="csv")
    scan = scan_cleansed(spark, folder, CLEANSED_SCHEMA, fmt="csv")
    assert sorted(r[0] for r in scan.rows.select("city_code").collect()) == sorted(cities)


def test_city_gets_one_file_however_many_tasks_hold_it(spark, scratch):
    folder = os.path.join(scratch, "cities")
    write_cleansed(_frame(spark, ["a", "b", "c"] * 100).repartition(20), folder)
    files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert len(files) == 3
