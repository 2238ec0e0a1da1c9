"""A record of what each file of the cleansed layer held when it was written, to check the layer against later.

The record is a small table: each file's name, the rows of each run in it and a checksum of them. An audit reads the
layer once and compares. It finds files that are gone, cut or damaged, and files that are there twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import CLEANSED_SCHEMA
from stratus.sources.cleansed import CSV_OPTIONS
from stratus.sources.landing import path_exists

RECORD_DDL = "file string, run_id long, rows long, checksum decimal(38,0)"


def count_files(spark: SparkSession, layer_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rows and checksum of each run in each file under ``layer_dir``. Lines that lack columns are no rows, damaged files end where they break."""
    if not path_exists(spark, layer_dir):
        return spark.createDataFrame([], RECORD_DDL)
    reader = spark.read.option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true").format(fmt)
    names = CLEANSED_SCHEMA.fieldNames()
    if fmt == "csv":
        schema = CLEANSED_SCHEMA.simpleString()[7:-1].replace(":", " ")
        rows = reader.options(**CSV_OPTIONS).option("columnNameOfCorruptRecord", "_cut").schema(f"{schema}, _cut string").load(layer_dir)
        rows = rows.select(*names, "_cut", F.col("_metadata.file_path").alias("file")).where("_cut is null")
    else:
        rows = reader.schema(CLEANSED_SCHEMA).load(layer_dir).select(*names, F.col("_metadata.file_path").alias("file"))
    return rows.groupBy("file", "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*names).cast("decimal(38,0)")).alias("checksum")
    )


def record_files(spark: SparkSession, layer_dir: str, record_dir: str, fmt: str = "parquet") -> None:
    """Note what the files just written under ``layer_dir`` hold. Files noted before keep their first record."""
    found = count_files(spark, layer_dir, fmt)
    if path_exists(spark, record_dir):
        found = found.join(spark.read.schema(RECORD_DDL).parquet(record_dir).select("file").distinct(), "file", "left_anti").select(*found.columns)
    found.write.mode("append").parquet(record_dir)


@dataclass
class Audit:
    runs: DataFrame
    files: DataFrame


def audit_files(spark: SparkSession, layer_dir: str, record_dir: str, report_path: str, fmt: str = "parquet") -> Audit:
    """Compare the layer with its record; changes no file of either.

    ``runs`` has one row for each run written: ``rows_written``, ``rows_found`` and the ``outcome``, which is ``missing`` without
    any file left, else ``short``, ``surplus`` or ``intact``. ``files`` names each file with a ``fault``: ``missing``, ``cut``
    (rows lost or changed), ``doubled`` (holds just what a recorded file does) or ``unknown``. The comparison is stored under ``report_path``.
    """
    record = spark.read.schema(RECORD_DDL).parquet(record_dir)
    found = count_files(spark, layer_dir, fmt)
    there = spark.createDataFrame([], "path string")
    if path_exists(spark, layer_dir):
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{fmt}").load(layer_dir)
        there = listing.select("path")
    plain = lambda c: F.url_decode(F.replace(F.col(c), F.lit("+"), F.lit("%2B")))
    written, now = record.alias("w"), found.alias("f")
    both = written.join(now, (F.col("w.file") == F.col("f.file")) & (F.col("w.run_id") == F.col("f.run_id")), "full").select(
        F.coalesce("w.file", "f.file").alias("file"), F.coalesce("w.run_id", "f.run_id").alias("run_id"),
        F.col("w.rows").alias("written"), F.col("f.rows").alias("found"), F.col("w.checksum").alias("was"), F.col("f.checksum").alias("checksum"),
    ).withColumn("path", plain("file"))
    both.join(there.withColumn("there", F.lit(True)), "path", "left").write.parquet(report_path)
    compared = spark.read.schema("path string, file string, run_id long, written long, found long, was decimal(38,0), checksum decimal(38,0), there boolean").parquet(report_path)

    known = record.select("run_id", F.col("rows").alias("found"), "checksum", F.lit(True).alias("copy")).distinct()
    fault = (
        F.when(F.col("there").isNull(), "missing").when(F.col("written").isNull(), F.when(F.col("copy"), "doubled").otherwise("unknown"))
        .when(~F.col("was").eqNullSafe(F.col("checksum")) | ~F.col("written").eqNullSafe(F.col("found")), "cut")
    )
    files = compared.join(known, ["run_id", "found", "checksum"], "left").select("path", "run_id", fault.alias("fault")).where("fault is not null").distinct()
    sums = compared.groupBy("run_id").agg(
        F.sum("written").alias("rows_written"), F.coalesce(F.sum("found"), F.lit(0)).alias("rows_found"), F.count_if("there").alias("left"),
    ).where("rows_written is not null")
    outcome = (
        F.when(F.col("left") == 0, "missing").when(F.col("rows_found") < F.col("rows_written"), "short")
        .when(F.col("rows_found") > F.col("rows_written"), "surplus").otherwise("intact")
    )
    return Audit(sums.select("run_id", "rows_written", "rows_found", outcome.alias("outcome")), files)


def intact_runs(rows: DataFrame, audit: Audit) -> DataFrame:
    """Of ``rows``, those of runs that the audit found intact, with no fault in any file."""
    faulty = audit.files.select("run_id").distinct()
    sound = audit.runs.where("outcome = 'intact'").join(faulty, "run_id", "left_anti")
    return rows.join(sound.select("run_id"), "run_id", "left_semi").select(*rows.columns)
