"""Balanced shards by vector bin packing.

Documents with equal texts form a group. Every group is a vector of bytes, tokens and rows. The
groups are placed, largest first, in the shard whose remaining capacity has the highest dot
product with the group's vector, so all three are balanced at once.

Groups are gathered into bundles whose number does not depend on the data: small groups share
a bundle chosen by their hash, a group above ``1 / HEAVY_PARTS`` of all bytes has its own. A group stays
in one shard unless it holds more than half of a shard's bytes; only then is it cut, into even pieces.
Only the bundles' vectors reach the driver. Documents are numbered bundle by bundle, those of a large
group in slices of ``1 / HEAVY_PARTS`` of all bytes, so that no task gets the whole group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import staged

BUNDLES = 16384
HEAVY_PARTS = 2560
# Bytes weigh most: shards must be near equal in them even where single documents are large.
WEIGHTS = np.array([10.0, 1.0, 1.0])
ROW_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every vector (bytes, tokens, rows)."""
    total = np.maximum(vectors.sum(axis=0), 1)
    share = vectors / total
    room = np.full((shards, vectors.shape[1]), 1 / shards)
    out = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-(share @ WEIGHTS), kind="stable"):
        out[i] = s = int(np.argmax(room @ (share[i] * WEIGHTS)))
        room[s] -= share[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Assign every document a shard and a gapless slot in it.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's UTF-8 length plus
    16. A null text counts as empty, repeated rows each get a slot, an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    light = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("tokens"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("copies"),
        ),
        "shard-sizes",
    )
    total = light.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slice_bytes = max(1, total // HEAVY_PARTS)
    # At most HEAVY_PARTS groups can exceed that share of the total.
    heavy = light.groupBy("copies").agg(F.sum("size").alias("held")).where(F.col("held") > slice_bytes)
    slices = heavy.select("copies", F.ceil(F.col("held") / slice_bytes).alias("slices"))
    bundled = light.join(F.broadcast(slices), "copies", "left").select(
        "doc_id", "size", "tokens", "text_crc32",
        F.when(F.col("slices").isNull(), F.pmod("copies", F.lit(BUNDLES))).otherwise(F.col("copies")).alias("bundle"),
        F.when(F.col("slices").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64("doc_id"), "slices")).alias("slice"),
    )
    found = (
        bundled.groupBy("bundle", "slice")
        .agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
        .orderBy("bundle", "slice")
        .toPandas()
    )
    of_bundle = found.groupby("bundle")["bytes"]
    held = of_bundle.transform("sum")
    pieces = -(-held * 2 * shards // max(1, total))
    found["piece"] = (of_bundle.cumsum() - found["bytes"]) * pieces // held
    whole = found.groupby(["bundle", "piece"])
    found["shard"] = place(whole[["bytes", "tokens", "rows"]].sum().to_numpy(float), shards)[whole.ngroup()]
    found["before"] = found.groupby("shard")["rows"].cumsum() - found["rows"]
    placed = spark.createDataFrame(
        pd.DataFrame(found[["bundle", "slice", "shard", "before"]].astype("int64")),
        "bundle long, slice long, shard long, before long",
    )
    in_slice = Window.partitionBy("bundle", "slice").orderBy("doc_id", "text_crc32", "size")
    return bundled.join(F.broadcast(placed), ["bundle", "slice"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("before") + F.row_number().over(in_slice) - 1).alias("slot"),
    )
