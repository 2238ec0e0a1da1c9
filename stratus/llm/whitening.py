"""Embeddings projected on their leading principal directions and scaled to unit variance.

Tasks reduce their blocks of centred rows to small triangular matrices by QR factorisation, and a tree
of further tasks joins those until one is left. Its singular values and directions are those of all
rows, found without ever squaring the data, which would halve the digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.singular import singular_directions
from stratus.llm.tables import staged

ROWS = 8192
FAN_IN = 32


def grid_vectors(embeddings: DataFrame, width: int = 1024, offset: int = 100_000) -> DataFrame:
    """``vec_id`` and the whole numbers ``x = floor(width * entry) + offset`` of every usable vector.

    Left out are vectors that are null or empty, that hold a null or non-finite entry or one whose ``x``
    is beyond 2^52, where doubles skip whole numbers, and those of another length than most have (of
    equally common lengths, the longest counts).
    """
    entry = F.col("embedding")
    sound = F.forall(entry, lambda c: F.coalesce(F.abs(c.cast("double")) * width + offset < 2.0**52, F.lit(False)))
    kept = embeddings.where(entry.isNotNull() & (F.size(entry) > 0) & sound)
    lengths = kept.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(entry, lambda c: F.floor(c.cast("double") * width) + offset)
    return kept.where(F.size(entry) == (lengths["length"] if lengths else 0)).select("vec_id", x.alias("x"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of every dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                # Halves of 26 bits, so that the sum of a batch fits 64 bits.
                x = _rows(batch)
                high, low = (x >> 26).sum(axis=0), (x & ((1 << 26) - 1)).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"rows": [len(batch)] * len(high), "place": np.arange(len(high)), "high": high, "low": low})

    parts = vectors.select("x").mapInArrow(summed, "rows long, place long, high long, low long")
    sums = parts.groupBy("place").agg(F.sum("rows").alias("rows"), F.sum(F.col("high").cast("decimal(38,0)")).alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low"))
    found = sums.orderBy("place").collect()
    return (found[0]["rows"], [int(r["high"]) * (1 << 26) + int(r["low"]) for r in found]) if found else (0, [])


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n`` with the whole part of the mean taken off in whole numbers."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n for s in sums], float) / n


def triangular_factor(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The triangular factor R of all centred rows, joined in a tree of ``FAN_IN`` factors a task."""
    width = len(sums)

    def joined(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, width))
        for block in blocks:
            r = np.linalg.qr(np.concatenate([r, block]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([r.tobytes()])], ["part", "r"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return joined(centred(_rows(b.slice(at, ROWS)), n, sums) for b in batches for at in range(0, len(b), ROWS))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return joined(np.frombuffer(v).reshape(-1, width) for b in batches for v in b.column("r").to_pylist())

    factors = staged(vectors.select("x").mapInArrow(first, "part long, r binary"), "factors")
    while (count := factors.count()) > FAN_IN:
        factors = staged(factors.repartition(-(-count // FAN_IN), "part").mapInArrow(again, "part long, r binary"), "factors")
    rows = [np.frombuffer(f["r"]).reshape(-1, width) for f in factors.orderBy("part").collect()]
    r = np.linalg.qr(np.concatenate(rows), mode="r")
    return np.concatenate([r, np.zeros((width - len(r), width))])


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum of ``(n x - sums)^2`` over the dimensions of each row."""
    rough = n * centred(x, n, sums)
    if (rough**2).sum(axis=1).max(initial=0) < 2.0**62 and max(map(abs, sums)) < 2**62 and np.abs(x).max(initial=0) * float(n) < 2.0**62:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    return ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Every usable vector's whitened coordinates, one row for each of the leading ``components``.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation`` (the exact sum of
    ``(n x - S)^2``, as a decimal, null beyond 38 digits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (largest distance of an entry of the whitened columns' covariance from the
    identity's, measured on the result).

    ``grid_vectors`` says which vectors are usable; repeated rows and ids count once each. A component along which the vectors do not
    vary can't be scaled and is left out, so a table of equal vectors, or none, gives no row.
    """
    spark = embeddings.sparkSession
    vectors = staged(grid_vectors(embeddings), "grid-vectors")
    n, sums = column_sums(vectors)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    empty = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], empty)
    r = triangular_factor(vectors, n, sums)
    squares, directions = singular_directions(r, components)
    total = float((r**2).sum())
    # Rounding alone leaves traces of this size where the vectors do not vary.
    varied = squares > total * (len(sums) * np.finfo(float).eps) ** 2 * n
    if not varied.any():
        return spark.createDataFrame([], empty)
    squares, directions = squares[varied], directions[:, varied]
    scaled = directions / np.sqrt(squares / n)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, ROWS) for at in range(0, len(whole), ROWS)):
                x = _rows(batch)
                white = centred(x, n, sums) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), pa.array(white.ravel()))
                exact = pa.array([str(d) for d in _deviations(x, n, sums)])
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), exact, lists], ["vec_id", "deviation", "white"])

    white = staged(vectors.mapInArrow(projected, f"vec_id {kind}, deviation string, white array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(squares)) for j in range(i, len(squares))]
    w = F.col("white")
    products = white.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(products, pairs))
    share = F.array(*[F.lit(float(s / total)) for s in squares])
    rows = white.select("vec_id", F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"), F.posexplode("white").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
