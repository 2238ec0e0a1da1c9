"""Schemas of every layer, as Spark DDL strings."""

from __future__ import annotations

from pyspark.sql import types as T

CITY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("is_capital", T.BooleanType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("city_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("hourly", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

# One answer of the archive, as fetched and as landed.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CURATED_SCHEMA = T.StructType([
    T.StructField("city_code", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
])

# Cleansed rows written by earlier runs carry their arrival order (run_id, source_file, pos).
CLEANSED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [
    T.StructField("run_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("pos", T.IntegerType()),
])

# Rows flattened from landed documents carry (run_id, response_id, pos) instead.
FLATTENED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

# A document with every measure as a number, which fails an array holding anything but numbers.
_HOURLY_FIELDS = ["time", "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]
DOCUMENT_TYPED_DDL = (
    "latitude DOUBLE, longitude DOUBLE, hourly STRUCT<time: ARRAY<STRING>, "
    + ", ".join(f"{f}: ARRAY<DOUBLE>" for f in _HOURLY_FIELDS[1:])
    + ">"
)
HOURLY_FIELDS = _HOURLY_FIELDS
