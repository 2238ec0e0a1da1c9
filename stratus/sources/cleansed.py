"""The cleansed layer: typed hourly rows per city, with the arrival order of each row.

Written as Parquet (or headed CSV, as an option) in one folder for each city; writing a city
replaces only that city's folder. The scan reads every file with the fixed schema. It leaves out
and reports files that cannot be read to the end, so neither a damaged file nor one of another
type is dropped silently, in whole or in part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import new_run_dir
from stratus.sources.landing import path_exists
from stratus.sources.tables import normalize_measures

# Headed CSV: NULL is written as \N so that an empty string stays an empty string.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "nanValue": "NaN",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "multiLine": "true", "escape": '"',
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


FOLDER = "city"


def write_cleansed(rows: DataFrame, cleansed_dir: str, fmt: str = "parquet") -> None:
    """Write rows by city, replacing only the cities present in ``rows``.

    Rows are gathered by city first, a large city over several tasks, so that a city gets few
    files. The code itself stays in the files: a folder name cannot tell an empty one from NULL.
    """
    by_city = rows.withColumn(FOLDER, F.col("city_code")).hint("rebalance", F.col(FOLDER))
    writer = by_city.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(cleansed_dir)
    else:
        writer.parquet(cleansed_dir)


@dataclass
class CleansedScan:
    rows: DataFrame
    unread_files: DataFrame


def scan_cleansed(spark: SparkSession, cleansed_dir: str, schema: T.StructType, fmt: str = "parquet",
                  partitioned: bool = True) -> CleansedScan:
    """Read every cleansed file with ``schema``, NaN measures read as NULL.

    ``unread_files`` lists the files left out: those that gave no row and, for Parquet, those that
    gave fewer rows than their footer counts. An absent or empty folder gives no rows.
    """
    if not path_exists(spark, cleansed_dir):
        empty = spark.createDataFrame([], schema)
        return CleansedScan(empty, spark.createDataFrame([], "path string"))
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", "true")
    if partitioned:
        reader = reader.option("basePath", cleansed_dir)
    if fmt == "csv":
        df = reader.options(**CSV_OPTIONS).csv(cleansed_dir)
    else:
        df = reader.parquet(cleansed_dir)
    suffix = "*.csv" if fmt == "csv" else "*.parquet"
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", suffix).load(cleansed_dir).select("path")
    )
    # The scan reports file paths URI-encoded; the listing gives them plain.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    names = [f.name for f in schema.fields]
    located = df.select(*names, decoded.alias("_path"))
    # Hashing every column makes the scan read each to the end.
    read = located.groupBy("_path").agg(F.count_if(F.xxhash64(*names) != 0).alias("_read"))
    if fmt != "csv":
        # Without columns only the footers are read.
        held = df.select(decoded.alias("_path")).groupBy("_path").agg(F.count(F.lit(1)).alias("_held"))
        read = read.join(held, "_path").where("_read = _held")
    whole = read.select("_path")
    # Stored, so that every file is read once to find them and not again with each use of the rows.
    found = f"{new_run_dir(spark, 'unread-files')}/paths"
    files.join(whole, files["path"] == whole["_path"], "left_anti").write.parquet(found)
    unread = spark.read.schema("path string").parquet(found)
    rows = located.join(unread.select(F.col("path").alias("_path")), "_path", "left_anti")
    return CleansedScan(normalize_measures(rows.select(*names)), unread)


def set_aside(spark: SparkSession, aside_dir: str, run_id: int) -> None:
    """Note under ``aside_dir`` that the rows of ``run_id`` are not to be loaded any more."""
    spark.createDataFrame([(run_id,)], "run_id long").coalesce(1).write.mode("append").parquet(aside_dir)


def without_set_aside(rows: DataFrame, aside_dir: str) -> DataFrame:
    """The rows of all runs but those noted under ``aside_dir``."""
    spark = rows.sparkSession
    if not path_exists(spark, aside_dir):
        return rows
    return rows.join(spark.read.schema("run_id long").parquet(aside_dir), "run_id", "left_anti").select(*rows.columns)
