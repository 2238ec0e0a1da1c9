"""Ranked search for the documents that share the rarest and most repeated terms with each item.

A document is a vector of impacts, one for each term, and an item is a vector of term weights; the
score is their inner product. Documents are ordered by the length of their vectors and searched in
buckets of similar length. With the score to beat, the longest vector of a bucket tells by the
Cauchy-Schwarz inequality which of an item's terms can't lift a document above it by themselves:
documents that hold none of the other terms are never looked at, and a bucket with no such term is
skipped whole. For the rest, the coordinates at these terms and the length of what is left bound the
score from above. Documents that the bound lets through are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import small_batches, staged
from stratus.llm.terms import find_terms
from stratus.llm.words import slices

BUCKET = 4096
BLOCK_TERMS = 500_000
LONGEST = 0.98


@dataclass
class Items:
    """A block of items; the terms of item i are ``terms[first[i]:first[i + 1]]``, numbered as in ``vocabulary``."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray


@dataclass
class Best:
    """The best ``k`` documents of one item so far, and the score that a further one must reach."""

    k: int
    least: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    docs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, docs[good]])
        order = np.lexsort([docs, -scores])[: self.k]
        self.scores, self.docs = scores[order], docs[order]
        if len(order) == self.k:
            self.least = max(self.least, int(self.scores[-1]))


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """Items with their distinct terms, in blocks of about ``BLOCK_TERMS`` terms. Rows that share an id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = find_terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(found.owners())), pa.array(found.hashes().view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    pairs = items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term long")
    ids, terms = [], []

    def block() -> Items:
        vocabulary, numbers = np.unique(np.concatenate(terms), return_inverse=True)
        return Items(list(ids), vocabulary, numbers, np.append(0, np.cumsum([len(t) for t in terms])))

    for row in pairs.groupBy("item_id").agg(F.collect_set("term").alias("terms")).toLocalIterator():
        ids.append(row["item_id"])
        terms.append(np.array(row["terms"], np.int64).view(np.uint64))
        if sum(map(len, terms)) >= BLOCK_TERMS:
            yield block()
            ids, terms = [], []
    if ids:
        yield block()


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, the number of all terms ``n`` and the counts ``tf`` of those in the vocabulary, of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            found = find_terms(batch.column("text"))
            hashes = found.hashes()
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            pairs, tf = np.unique(found.owners()[hit] * len(known) + at[hit], return_counts=True)
            edges = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (pairs % len(known), tf)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.first)), *lists], ["doc_id", "n", "terms", "tf"])

    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(counted, "doc_id long, n long, terms array<int>, tf array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in a row, and where each list begins."""
    at = column.offsets.to_numpy()
    return column.values.to_numpy()[at[0] : at[-1]], at - at[0]


def impact_vectors(counts: DataFrame, weights: np.ndarray, docs: int, terms: int) -> DataFrame:
    """Impacts of each document's terms, and the length of the vector that the weights' square roots stretch."""
    shared = counts.sparkSession.sparkContext.broadcast(weights)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (term, at), (tf, _) = _flat(batch.column("terms")), _flat(batch.column("tf"))
            tf = tf.astype(np.int64)
            m = 50 + 50 * batch.column("n").to_numpy() * docs // terms
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, np.diff(at)))
            squares = np.append(0, np.cumsum(shared.value[term] * impact.astype(float) ** 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("terms"), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(impact)), pa.array(np.sqrt(squares[at[1:]] - squares[at[:-1]]))],
                ["doc_id", "terms", "impacts", "length"],
            )

    return counts.where("size(terms) > 0").mapInArrow(weighed, "doc_id long, terms array<int>, impacts array<long>, length double")


def search_bucket(items: Items, weights: np.ndarray, best: list[Best], bucket: pa.RecordBatch) -> int:
    """Add a bucket's documents to the items' best; returns how many were scored."""
    (term, at), (impact, _) = _flat(bucket.column("terms")), _flat(bucket.column("impacts"))
    ids, size = bucket.column("doc_id").to_numpy(), len(bucket)
    owner = np.repeat(np.arange(size), np.diff(at))
    by_term = np.argsort(term, kind="stable")
    edges = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
    holder = owner[by_term]
    stretch = np.sqrt(weights)
    value = stretch[term[by_term]] * impact[by_term]
    squares = np.bincount(owner, weights[term] * impact.astype(float) ** 2, size)
    longest, scored = math.sqrt(squares.max(initial=0)), 0
    slot = np.zeros(len(weights), np.int64)
    for i, top in enumerate(best):
        terms = items.terms[items.first[i] : items.first[i + 1]]
        held = edges[terms + 1] - edges[terms]
        terms = terms[np.argsort(-held, kind="stable")]
        # The commonest terms that together can't reach the score to beat, in any document of the bucket.
        reach = np.sqrt(np.cumsum(weights[terms])) * longest * (1 + 1e-9)
        rest = int(np.searchsorted(reach, top.least))
        rare = terms[rest:]
        if not len(rare):
            continue
        places = np.concatenate([np.arange(edges[t], edges[t + 1]) for t in rare])
        if not len(places):
            continue
        seen, v = holder[places], value[places]
        part = np.bincount(seen, v * np.repeat(stretch[rare], edges[rare + 1] - edges[rare]), size)
        left = np.sqrt(np.maximum(squares - np.bincount(seen, v * v, size), 0) + squares * 1e-12)
        bound = (part + math.sqrt(weights[terms[:rest]].sum()) * left) * (1 + 1e-9)
        survivors = np.flatnonzero((part > 0) & (bound >= top.least))
        if not len(survivors):
            continue
        counts = at[survivors + 1] - at[survivors]
        cells = np.repeat(at[survivors] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        slot[terms] = weights[terms]
        scores = np.add.reduceat(slot[term[cells]] * impact[cells], np.cumsum(counts) - counts)
        slot[terms] = 0
        top.add(scores, ids[survivors])
        scored += len(survivors)
    return scored


def search(vectors: DataFrame, items: Items, weights: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` documents of each item in every task, as ``item, doc_id, score``; ``least`` is the score that each must reach."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, least))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, least = shared.value
        best = [Best(k, int(s)) for s in least]
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                search_bucket(items, weights, best, batch.slice(at, BUCKET))
        found = np.repeat(np.arange(len(best)), [len(b.docs) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(np.concatenate([b.docs for b in best])), pa.array(np.concatenate([b.scores for b in best]))], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "terms", "impacts").mapInArrow(searched, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) with the highest score above 0 for each item (``item_id, text``), as ``item_id, rank, doc_id, score``.

    A document scores, for each of the item's distinct terms, the term's weight times
    ``1e9 tf / (1000 tf + 20 m)``, rounded down, where ``m`` is 50 plus 50 times the document's number
    of terms over the mean. The weight is ``1000 ln((2 N + 2) / (2 df + 1))``, rounded down, over the ``N`` documents
    with terms. Equal scores are ranked by ascending id.

    Null texts and texts without terms are found by nothing and find nothing. Items that share an id
    count as one with the terms of all; every row of ``docs`` is a document of its own, and one
    without an id is left out of the ranks. Other columns are not looked at. Items are
    searched in blocks of about ``BLOCK_TERMS`` terms, each against all documents.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = [_rank_block(docs, block, kind, k) for block in item_blocks(items)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def _rank_block(docs: DataFrame, items: Items, kind: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = staged(count_terms(docs, items.vocabulary), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(items.vocabulary), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    vectors = impact_vectors(counts.where("doc_id is not null"), weights, total[0], total[1])
    # The id parts vectors of equal length, so that many copies of a text don't meet in one task.
    ordered = staged(vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"), "doc_id"), "impact-vectors")
    # The longest vectors are searched first. Their scores are what all others must reach.
    cut = ordered.agg(F.percentile_approx("length", LONGEST, 1000)).first()[0] or 0.0
    first = staged(search(ordered.where(F.col("length") >= cut), items, weights, np.ones(len(items.ids)), k), "longest-searched")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = first.withColumn("rank", F.row_number().over(by_score))
    least = np.ones(len(items.ids), np.int64)
    for item, score in ranked.where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    found = first.unionByName(search(ordered.where(F.col("length") < cut), items, weights, least, k))
    ids = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {kind}")
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return best.join(F.broadcast(ids), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
