"""Keep-last reduction of repeated deliveries and the reports built on it.

A key may arrive many times across runs. Rows are exchanged by key first and reduced then: comparing
whole rows takes a sort, and a task that reads files would have to sort all rows of its share,
which well-compressed files make very many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import CLEANSED_ARRIVAL, CURATED_COLUMNS, KEY, MEASURES, VALUE_COLUMNS
from stratus.functions import nan_to_null


def _normalized(df: DataFrame) -> DataFrame:
    return df.select(*[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in df.columns])


def _arrival(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def dedup_keep_last(rows: DataFrame, order: list[str] = CLEANSED_ARRIVAL, keep: list[str] | None = None) -> DataFrame:
    """One row per (city_code, timestamp): the row latest in ``order``, NaN read as NULL.

    The winner's values are taken whole, NULLs included; nothing is filled from other rows.
    ``keep`` lists extra columns of the winner to carry along (such as its arrival columns).
    """
    extra = [c for c in (keep or []) if c not in CURATED_COLUMNS]
    carried = VALUE_COLUMNS + extra
    # The maximum of (arrival, values) is the latest row: rows equal in arrival are copies.
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carried])
    latest = _normalized(rows).repartition(*KEY).groupBy(*KEY).agg(F.max(packed).alias("_w"))
    return latest.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in carried])


def conflicting_deliveries(cleansed: DataFrame, order: list[str] = CLEANSED_ARRIVAL) -> DataFrame:
    """Keys delivered with more than one distinct set of values, the delivery that wins, and
    the spread of the temperatures delivered."""
    rows = _normalized(cleansed).repartition(*KEY)
    versions = rows.groupBy(*KEY, *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(_arrival(order)).alias("_last"),
    )
    per_key = versions.groupBy(*KEY).agg(
        F.sum("_n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.max("_last").alias("_win"),
        (F.max("temperature") - F.min("temperature")).alias("temp_spread"),
    )
    return per_key.where(F.col("versions") > 1).select(
        *KEY,
        "deliveries",
        "versions",
        F.col("_win.run_id").alias("winner_run_id"),
        F.col("_win.pos").alias("winner_pos"),
        "temp_spread",
    )


def reading_history(cleansed: DataFrame) -> DataFrame:
    """Every version that each city and hour has had, with the runs between which it held.

    Within a run the last row by (source_file, pos) counts. Successive runs that deliver the same six values, NULL equal to
    NULL, are one version: ``from_run`` is its first run, ``runs`` how many there were, and ``to_run`` the run that replaced it,
    NULL for the current version. A value that comes back after another one starts a new version.
    """
    per_run = _normalized(cleansed).repartition(*KEY).groupBy(*KEY, "run_id").agg(
        F.max(F.struct("source_file", "pos", *VALUE_COLUMNS)).alias("_last")
    )
    by_run = Window.partitionBy(*KEY).orderBy("run_id")
    values = F.struct(*[F.col(f"_last.{c}").alias(c) for c in VALUE_COLUMNS])
    changes = per_run.select(*KEY, "run_id", values.alias("_v")).select(
        "*", F.row_number().over(by_run).alias("_n"), F.count("*").over(Window.partitionBy(*KEY)).alias("_all"),
        F.lag("_v").over(by_run).alias("_before"),
    ).where((F.col("_n") == 1) | ~F.col("_v").eqNullSafe(F.col("_before")))
    return changes.select(
        *KEY, F.col("run_id").alias("from_run"), F.lead("run_id").over(by_run).alias("to_run"),
        (F.coalesce(F.lead("_n").over(by_run), F.col("_all") + 1) - F.col("_n")).cast("bigint").alias("runs"),
        *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS],
    )


def duplicate_delivery_report(cleansed: DataFrame) -> DataFrame:
    """Per city: rows, distinct whole rows (NaN equal to NaN), distinct hours, and the most
    rows delivered for one hour."""
    whole = cleansed.groupBy(*cleansed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*KEY).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.groupBy("city_code").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max("_rows").cast("bigint").alias("max_deliveries"),
    )


def load_counts(cleansed: DataFrame) -> DataFrame:
    """Rows read and keys upserted per city by a full load, plus a total row (city NULL)."""
    per_key = cleansed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_city = per_key.groupBy("city_code").agg(
        F.sum("_n").cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("rows_upserted"),
    )
    total = per_city.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_upserted")])
    return per_city.unionByName(total.select(F.lit(None).cast("string").alias("city_code"), "*"))


def late_arrivals(cleansed: DataFrame) -> DataFrame:
    """Per run and city: rows delivered, rows for hours no later than what earlier runs had
    already delivered for that city, and the oldest such hour."""
    # Copies collapse first: one row per (city, run, hour) with its count reaches the join.
    per_hour = cleansed.groupBy("city_code", "run_id", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    per_run = per_hour.groupBy("city_code", "run_id").agg(F.max("timestamp").alias("_max"))
    # One row per city and run: the mark of a run is the running maximum over the city's
    # earlier runs. The marks are joined back on (city, run); AQE broadcasts them when the
    # measured table is small and splits a skewed run otherwise.
    earlier = Window.partitionBy("city_code").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select("city_code", "run_id", F.max("_max").over(earlier).alias("_mark"))
    rows = per_hour.join(marks, ["city_code", "run_id"])
    late = F.col("timestamp") <= F.col("_mark")
    return rows.groupBy("run_id", "city_code").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("late_rows"),
        F.min(F.when(late, F.col("timestamp"))).alias("oldest_late"),
    )


def _values_equal(a: str, b: str) -> Column:
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def curated_cleansed_reconcile(curated: DataFrame, latest: DataFrame) -> DataFrame:
    """Per city: keys only in curated, keys only in the latest cleansed rows, and shared keys
    whose values differ or match (NULL equal to NULL)."""
    joined = curated.withColumn("_in_c", F.lit(True)).alias("c").join(
        latest.withColumn("_in_b", F.lit(True)).alias("b"), KEY, "full_outer"
    )
    in_c = F.col("_in_c").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    same = _values_equal("c", "b")
    return joined.groupBy("city_code").agg(
        F.count(F.when(in_c & ~in_b, 1)).alias("only_curated"),
        F.count(F.when(in_b & ~in_c, 1)).alias("only_cleansed"),
        F.count(F.when(in_b & in_c & ~same, 1)).alias("differing"),
        F.count(F.when(in_b & in_c & same, 1)).alias("matching"),
    )


def upsert_change_report(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch city: keys the load would insert, replace with new values, or replace
    unchanged. Keys only in curated are not counted."""
    joined = batch.alias("b").join(
        curated.withColumn("_in_c", F.lit(True)).alias("c"), KEY, "left"
    )
    in_c = F.col("_in_c").isNotNull()
    same = _values_equal("c", "b")
    return joined.groupBy("city_code").agg(
        F.count(F.when(~in_c, 1)).alias("inserted"),
        F.count(F.when(in_c & ~same, 1)).alias("changed"),
        F.count(F.when(in_c & same, 1)).alias("unchanged"),
    )


def null_overwrite_audit(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored measures that a load of ``batch`` would replace with NULL, one row per key and
    measure, with the value that would be lost."""
    joined = batch.alias("b").join(curated.alias("c"), KEY)
    lost = F.array(*[
        F.when(F.col(f"c.{m}").isNotNull() & F.col(f"b.{m}").isNull(),
               F.struct(F.lit(m).alias("measure"), F.col(f"c.{m}").alias("old_value")))
        for m in MEASURES
    ])
    exploded = joined.select(*KEY, F.explode(F.filter(lost, lambda x: x.isNotNull())).alias("_l"))
    return exploded.select(*KEY, "_l.measure", "_l.old_value")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name; a column missing from a batch is filled with NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
