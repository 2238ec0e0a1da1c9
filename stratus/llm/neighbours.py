"""Approximate nearest neighbours by collision counting.

Every vector is projected on several random lines and kept in one sorted array for each. A query
opens a window around its own projection in every array and counts in how many of them a vector
falls. Vectors with enough collisions are verified by their true inner product. While the best found are not
within the search radius, the radius grows and the windows with it (virtual rehashing:
nothing is hashed again).

Vectors and queries are cut into blocks, and every pair of blocks is searched on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
GROWTH = 1.06


class CollisionIndex:
    """Sorted projections of one block of vectors.

    Vectors get one more component that makes all of them equally long; the nearest of those to a query are the ones with
    the largest inner products.
    """

    def __init__(self, vectors: np.ndarray, lines: int = 64, seed: int = 5):
        self.vectors = vectors
        length = np.linalg.norm(vectors, axis=1)
        self.length = length.max()
        padded = np.concatenate([vectors, np.sqrt(np.maximum(self.length**2 - length**2, 0))[:, None]], axis=1)
        self.lines = np.random.default_rng(seed).normal(size=(padded.shape[1], lines))
        places = (padded @ self.lines).T
        order = np.argsort(places, axis=1, kind="stable")
        # All arrays in one, each moved to a range of its own: one search finds a place in every array.
        self.reach = np.abs(places).max() + 1
        self.ranges = np.arange(lines) * 4 * self.reach
        self.sorted = (np.take_along_axis(places, order, axis=1) + self.ranges[:, None]).ravel()
        self.rank = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.rank, order, np.broadcast_to(np.arange(len(vectors), dtype=np.uint16), order.shape), axis=1)
        # Of a vector at distance r, a window of half-width r holds the projection with probability 0.683.
        self.enough = int(lines * 0.683 - np.sqrt(lines * 0.217))
        self.radius = self.length / 2
        self.shifted, self.inside = np.empty_like(self.rank), np.empty(self.rank.shape, bool)

    def search(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The verified vectors and their inner products; at least ``most`` (or all) are within the final radius."""
        size = np.linalg.norm(query)
        own = (query * (self.length / size)) @ self.lines[:-1]
        radius = self.radius  # where the query before suggests to start
        while True:
            ends = np.clip([own - radius, own + radius], -self.reach, self.reach) + self.ranges
            low, high = np.searchsorted(self.sorted, ends) - np.arange(len(own)) * len(self.vectors)
            wide = high - low
            # rank - low wraps around below the window, so one comparison tests both ends.
            np.subtract(self.rank, low.astype(np.uint16)[:, None], out=self.shifted)
            np.less(self.shifted, wide.astype(np.uint16)[:, None], out=self.inside)
            found = np.flatnonzero(self.inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= self.enough)
            if len(found) >= min(most, len(self.vectors)):
                score = self.vectors.take(found, axis=0) @ query
                kth = np.partition(score, -min(most, len(score)))[-min(most, len(score))]
                apart = np.sqrt(np.maximum(2 * self.length**2 - 2 * kth * self.length / size, 0))
                if apart <= radius or len(found) == len(self.vectors):
                    self.radius = radius / GROWTH if radius == self.radius else radius
                    return found, score
            radius *= GROWTH


def _usable(vector: str) -> Column:
    parts = F.col(vector)
    return (
        (F.size(parts) > 0)
        & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(parts, lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` vectors with the largest inner product for each query, nearest first.

    Both tables have ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``. A query never finds its own
    id. Vectors that are null, empty, all zero or hold a null or non-finite component take no part; of
    rows with the same id the smallest vector does. Only vectors of equal length are compared.
    """

    def clean(df: DataFrame) -> DataFrame:
        return (
            df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(_usable("embedding"))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding"))
        )

    def searched(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        width = key[2].as_py()
        out = []
        if rows.num_rows and asked.num_rows:
            ids, wanted = (t.column("vec_id").to_numpy() for t in (rows, asked))
            values, points = (t.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (rows, asked))
            order = np.argsort(ids, kind="stable")
            ids, index = ids[order], CollisionIndex(values[order])
            for q, point in zip(wanted, points):
                found, score = index.search(point, -(-(most + 1) // row_blocks) + 2)
                other = ids[found] != q
                found, score = found[other], score[other]
                if len(found) > most:
                    high = score >= np.partition(score, -most)[-most]
                    found, score = found[high], score[high]
                best = np.lexsort((ids[found], -score))[:most]
                # Summed alike for all vectors, so that equal vectors have equal scores.
                exact = (index.vectors[found[best]] * point).sum(axis=1)
                out.append((np.full(len(best), q), ids[found[best]], exact))
        a, b, c = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    rows, asked = clean(vectors), clean(queries)
    # Blocks are random, so each holds about its share of a query's neighbours.
    row_blocks, query_blocks = -(-vectors.count() * 5 // (4 * BLOCK_ROWS)) or 1, -(-queries.count() // QUERY_ROWS) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumn("i", block(row_blocks)).withColumn("j", every(query_blocks))
    right = asked.withColumn("j", block(query_blocks)).withColumn("i", every(row_blocks))
    found = left.groupBy("i", "j", "width").cogroup(right.groupBy("i", "j", "width")).applyInArrow(searched, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
