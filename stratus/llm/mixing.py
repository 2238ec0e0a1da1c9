"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words, so each of its documents should appear
``target / source size`` times, a fraction. Whole copies are fixed at once; the fractions are settled in pairs: words are moved at random from one document of a pair
to the other, without changing their sum or either one's expected value, until one of them is taken or left. What stays open in a task, one document at
most, is settled with that of other tasks in a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
LEAF_ROWS = 4096
FAN_IN = 256


def source_targets(sizes: dict, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> dict:
    """Share the total size over the sources by weight, none above ``most`` times its own size.

    Sources are ordered by code point with null last and take the weights in turn. What a
    capped source cannot use goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def settle(share: np.ndarray, size: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Round shares to 0 or 1 in pairs, keeping the sum of share times size.

    Returns the shares and the place of the one that stays open (-1: none).
    """
    share, held = share.tolist(), -1
    for i, (s, u) in enumerate(zip(size.tolist(), draws.tolist())):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        w = size[held]
        up = min((1 - share[held]) * w, share[i] * s)
        down = min(share[held] * w, (1 - share[i]) * s)
        moved = up if u * (up + down) < down else -down
        share[held] += moved / w
        share[i] -= moved / s
        for j in (held, i):
            if share[j] < 1e-9 or share[j] > 1 - 1e-9:
                share[j] = float(round(share[j]))
        held = next((j for j in (held, i) if 0 < share[j] < 1), -1)
    return np.array(share), held


def _settled(rows: pd.DataFrame) -> pd.DataFrame:
    order = [c for c in ("draw", "size", "node", "doc_id") if c in rows]
    rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
    share, held = settle(rows["share"].to_numpy(float), rows["size"].to_numpy(float), rows["draw"].to_numpy(float))
    return rows.assign(share=share, open=np.arange(len(rows)) == held)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """How many copies of every document the mix takes.

    Returns ``doc_id, source, size, source_size, target, copies``. A document appears at most
    ``most`` times. A null text has no words; documents without words take the whole copies only.
    Null is a source of its own. Reruns give the same copies; repeated rows are settled one by one.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    light = staged(
        docs.select(
            "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64("doc_id", text, F.lit(seed)).alias("dice"),
        ),
        "mix-sizes",
    )
    # One row for each source, not for each document.
    sources = light.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    targets = source_targets({r["source"]: r["size"] for r in sources}, weights, most)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], float(targets[r["source"]]), targets[r["source"]] / max(r["size"], 1), -(-r["rows"] // LEAF_ROWS)) for r in sources],
        "mix_source string, source_size long, target double, rate double, leaves long",
    )
    rated = light.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source"))).withColumn(
        "whole", F.floor(F.col("rate") + 1e-9)
    )
    leaves = rated.select(
        "doc_id", "mix_source", "size", "source_size", "target", "whole",
        F.when((F.col("size") > 0) & (F.col("rate") - F.col("whole") > 1e-9), F.col("rate") - F.col("whole")).otherwise(0.0).alias("share"),
        (F.pmod("dice", F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("draw"),
        F.pmod(F.shiftright("dice", 31), "leaves").alias("node"),
    )
    schema = leaves.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", open boolean"
    settled = staged(leaves.groupBy("mix_source", "node").applyInPandas(_settled, schema), "mix-leaves")

    last = settled.where("open").select("mix_source", "node", "size", "share", "draw")
    found, rest = [], int(max((-(-r["rows"] // LEAF_ROWS) for r in sources), default=0))
    fields = "mix_source string, node long, size long, share double, draw double, parent long, open boolean"
    while rest > 1:
        rest = -(-rest // FAN_IN)
        level = staged(
            last.withColumn("parent", F.pmod("node", F.lit(rest))).groupBy("mix_source", "parent").applyInPandas(_settled, fields), "mix-tree"
        ).drop("parent")
        found.append(level.where("not open"))
        last = level.where("open").drop("open")
    # The last open document of a source goes to the nearer side.
    ended = last.withColumn("share", F.round("share"))
    for level in found:
        ended = ended.unionByName(level.drop("open"))
    ended = ended.select(F.col("mix_source").alias("s"), F.col("node").alias("n"), F.col("share").alias("ended"))
    return settled.join(
        ended, F.col("open") & F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("node") == F.col("n")), "left"
    ).select(
        "doc_id", F.col("mix_source").alias("source"), "size", "source_size", "target",
        (F.col("whole") + F.coalesce("ended", "share")).cast("int").alias("copies"),
    )
