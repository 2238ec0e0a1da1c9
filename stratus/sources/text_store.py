"""Moving a store whose hours are text keys into the curated table.

Such a store writes an hour as ``yyyy-MM-dd HH:mm:ss``, but as ``yyyy-MM-dd`` when a whole batch fell on midnights, and a
missing hour as ``NaT``. One hour may so be stored under two keys, which typed keys bring together.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sources.curated import CuratedTable

log = logging.getLogger(__name__)

KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"


def key_time(text: Column) -> Column:
    """The hour that a text key names, NULL if it names none."""
    return F.when(text.rlike(KEY_PATTERN), text.try_cast("timestamp_ntz"))


@dataclass
class Migration:
    """``keys`` hours stored, ``merged`` rows replaced by a later one of the same hour, and rows ``set_aside`` by city."""

    keys: int
    merged: int
    set_aside: DataFrame


def migrate_text_store(curated: CuratedTable, store: DataFrame, order: list[str], aside_dir: str) -> Migration:
    """Merge the rows of ``store`` (curated columns, ``timestamp`` as text) into the curated table in one step.

    Of the rows that name the same hour of a city, the latest in ``order`` is stored whole, missing values included. Rows whose
    hour cannot be read, or without a city, are written as they are to a new folder under ``aside_dir``. A second migration changes nothing.
    """
    hour = key_time(F.col("timestamp"))
    readable = hour.isNotNull() & F.col("city_code").isNotNull()
    path = f"{aside_dir}/migration={uuid.uuid4().hex}"
    store.where(~readable).write.parquet(path)
    aside = curated.spark.read.schema(store.schema).parquet(path).groupBy("city_code").agg(F.count(F.lit(1)).alias("rows"))
    for row in aside.toLocalIterator():
        log.warning("set aside %d rows of %s: their hour cannot be read", row["rows"], row["city_code"])
    typed = store.where(readable).withColumn("timestamp", hour)
    keys = curated.merge(typed, order).batch_keys
    merged = typed.count() - keys
    log.info("stored %d hours; %d rows gave way to a later one of the same hour", keys, merged)
    return Migration(keys, merged, aside)
