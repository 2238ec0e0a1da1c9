"""Readers of the snapshot tables, one Parquet dataset per table under a folder.

Each reader names its columns, so scans read only what a query selects and the schema of a
query does not drift with the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import CURATED_COLUMNS, MEASURES
from stratus.functions import nan_to_null
from stratus.schemas import CITY_SCHEMA, CLEANSED_SCHEMA, CURATED_SCHEMA, RESPONSE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def city_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured cities: id, city_code, name, country, lat, lon, population, is_capital."""
    return _read(spark, tables_dir, "city_registry", CITY_SCHEMA)


def archive_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers of the weather archive, one row per request, payload verbatim."""
    return _read(spark, tables_dir, "archive_responses", RESPONSE_SCHEMA)


def cleansed_readings(spark: SparkSession, tables_dir: str, nan_as_null: bool = False) -> DataFrame:
    """Flattened hourly rows of earlier cleansing runs, with their arrival order."""
    df = _read(spark, tables_dir, "cleansed_readings", CLEANSED_SCHEMA)
    return normalize_measures(df) if nan_as_null else df


def curated_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table: one row per (city_code, timestamp), NaN read as NULL."""
    return normalize_measures(_read(spark, tables_dir, "curated_hourly", CURATED_SCHEMA)).select(
        *CURATED_COLUMNS
    )


def normalize_measures(df: DataFrame) -> DataFrame:
    """Turn NaN measures into NULL, keeping every column and its position."""
    return df.select(
        *[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in df.columns]
    )
