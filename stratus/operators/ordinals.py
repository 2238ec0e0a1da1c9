"""Numbering rows in a total order without sending a whole group to one task.

A window ordered over a whole group (or the whole table) runs in one task per group. Here
the rows are range-partitioned on (group, order) instead, so a large group spreads over many
tasks in contiguous slices; each slice is numbered on its own and shifted by the row counts
of the group's earlier slices. Only one count per (group, slice) leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import shared_dir

SLICE = "_slice"


def _sort(order: Sequence[str], descending: Sequence[str]) -> list[Column]:
    return [F.col(c).desc() if c in descending else F.col(c).asc() for c in order]


def number_rows(df: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = (),
                descending: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``name``: 1, 2, ... within each group of ``within`` in the order of
    ``order`` (columns in ``descending`` high to low), which must be a total order there.

    The range-partitioned rows are checkpointed with their slice number, so the counts and
    the numbering see the same slices even when a lost task is recomputed.
    """
    shared_dir(df.sparkSession)
    sort = _sort(order, descending)
    sliced = (df.repartitionByRange(*[F.col(c) for c in within], *sort)
                .withColumn(SLICE, F.spark_partition_id())
                .checkpoint(eager=True))
    sizes = sliced.groupBy(*within, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*within).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and slice: at most the number of groups plus the number of slices.
    offsets = sizes.select(*within, SLICE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*within, SLICE).orderBy(*sort))
    # A NULL group is a group of its own, so the keys match NULL-safely.
    on = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_offsets.{c}")) for c in [*within, SLICE]]
    numbered = sliced.withColumn("_local", local).alias("_rows").join(offsets.alias("_offsets"), on)
    position = F.col("_offsets._offset") + F.col("_rows._local")
    return numbered.select(*[F.col(f"_rows.{c}") for c in df.columns], position.cast("int").alias(name))
