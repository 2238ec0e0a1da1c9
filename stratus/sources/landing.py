"""The landing layer: archive answers kept verbatim, append-only, one folder per landing run.

Each record is one answer: the request (city, date range), the HTTP status, the body as
received and the run that made the request. Records are JSON lines under
``<landing>/landing_run=<n>/``; a run never rewrites an earlier run's folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import RESPONSE_SCHEMA

# Without a pattern of its own, JSON keeps times to the millisecond only.
TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

LANDING_SCHEMA = T.StructType(RESPONSE_SCHEMA.fields + [T.StructField("landing_run", T.LongType())])


def write_landing(answers: DataFrame, landing_dir: str, landing_run: int | Column, fmt: str = "json") -> None:
    """Append ``answers`` to the landing layer under ``landing_run`` (one run, or the column that
    names each answer's run); payloads stay verbatim."""
    cols = [F.col(f.name).cast(f.dataType) for f in RESPONSE_SCHEMA.fields]
    out = answers.select(*cols).withColumn("landing_run", F.lit(landing_run).cast("bigint"))
    out.write.mode("append").partitionBy("landing_run").format(fmt).options(**TIME_OPTIONS).save(landing_dir)


def read_landing(spark: SparkSession, landing_dir: str, runs: list[int] | None = None,
                 fmt: str = "json") -> DataFrame:
    """Every landed answer (or those of ``runs``), with its landing run; empty when the
    layer does not exist yet."""
    if not _exists(spark, landing_dir):
        return spark.createDataFrame([], LANDING_SCHEMA)
    df = spark.read.schema(LANDING_SCHEMA).format(fmt).options(**TIME_OPTIONS).load(landing_dir)
    if runs is not None:
        df = df.where(F.col("landing_run").isin(list(runs)))
    return df


def latest_run_only(landed: DataFrame) -> DataFrame:
    """Per city, only the answers of its latest landing run (the view a per-city overwrite
    of landing files would leave)."""
    latest = landed.groupBy("city_code").agg(F.max("landing_run").alias("landing_run"))
    return landed.join(latest, ["city_code", "landing_run"], "left_semi")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


path_exists = _exists


def read_document_files(spark: SparkSession, folder: str, pattern: str = "*_raw.json") -> DataFrame:
    """A folder of one-document-per-file landing files (``<city_code>_raw.json``), as answers.

    Each file becomes one answer row: its whole text as the payload, its decoded file name,
    HTTP 200, a response id derived from its path and its modification time as the run (a
    later file wins a key). Files not matching ``pattern`` are not read. The documents are
    parsed later, by validation, like any landed answer.
    """
    if not _exists(spark, folder):
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    files = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    modified = F.col("_metadata.file_modification_time")
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.unix_micros(modified).alias("run_id"),
        F.replace(F.regexp_replace(name, r"\.json$", ""), F.lit("_raw"), F.lit("")).alias("city_code"),
        name.alias("file_name"),
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(200).alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.col("value").alias("payload"),
        modified.cast("timestamp_ntz").alias("fetched_at"),
    )
