"""Reading the input tables and staging intermediate ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import new_run_dir

SLOTS, SLOTS_A_ROW = 1 << 26, 1 << 15


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later jobs then see the same rows whatever executors are lost, and do not compute them again.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_be_in(listed: DataFrame, key: str) -> Column:
    """Whether a row's ``key`` may be among those of ``listed``: true for all of them, and for few others.

    Texts that need no join can so be kept out of it, and are not shuffled. The filter is a bitmap of hashed keys, 8 MB whatever the tables hold.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    part, place = F.floor(slot / SLOTS_A_ROW).cast("int").alias("part"), slot % SLOTS_A_ROW
    bits = np.zeros((SLOTS // SLOTS_A_ROW, SLOTS_A_ROW // 8), np.uint8)
    for row in listed.select(part, place.alias("place")).groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")).toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = listed.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return marked(slot)


def small_batches(docs: DataFrame) -> DataFrame:
    """Have texts handed to Python 2,000 at a time: the default of 10,000 long texts fills a worker's memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return docs


def id_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), chosen by the hash of their key."""
    total = df.count()
    return df if total <= rows else df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int((1 << 40) * rows / total))
