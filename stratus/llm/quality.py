"""Quality scores by a vote of the nearest labelled documents.

A text becomes a vector of hashed byte-triplet counts, weighted by rarity, and of the shares of
its triplets that are so and so frequent in it, which tell repetitive texts. The vector is
projected on the leading singular vectors of the labelled sample. Its cosine with every labelled
vector is computed in blocks, and the labels of the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import id_sample, small_batches
from stratus.llm.words import slices, text_bytes

TERMS = 4096
SPECTRUM = 13


@dataclass
class LabelledVectors:
    rarity: np.ndarray  # (TERMS,)
    axes: np.ndarray  # (TERMS + SPECTRUM, dimensions)
    vectors: np.ndarray  # (labelled texts, dimensions), unit length
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Hashed byte-triplet counts of whole texts, one row each."""
    data, at = text_bytes(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    if len(data) < 3:
        return out
    b = data.astype(np.uint32)
    term = ((b[:-2] * 0x10000 + b[1:-1] * 0x100 + b[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    for i, (a, e) in enumerate(zip(at.tolist(), at[1:].tolist())):
        if e - a >= 3:
            out[i] = np.bincount(term[a : e - 2], minlength=TERMS)
    return out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    terms = np.log1p(counts) * rarity
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    level = np.minimum(-np.log2(np.maximum(share, 1e-9)), SPECTRUM - 1).astype(np.int64) + np.arange(len(counts))[:, None] * SPECTRUM
    spectrum = np.bincount(level.ravel(), share.ravel(), len(counts) * SPECTRUM).reshape(-1, SPECTRUM).astype(np.float32)
    return np.concatenate([_unit(terms), _unit(spectrum)], axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _project(counts: np.ndarray, rarity: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _unit(_weighted(counts, rarity) @ axes)


def fit_vectors(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> LabelledVectors:
    """Learn term rarity and latent axes from labelled term counts."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = _weighted(counts, rarity)
    # The leading axes by subspace iteration, which needs no full decomposition.
    axes = np.random.default_rng(0).normal(size=(TERMS + SPECTRUM, dimensions)).astype(np.float32)
    for _ in range(8):
        axes = np.linalg.qr(weighted.T @ (weighted @ axes))[0]
    return LabelledVectors(rarity, axes, _project(counts, rarity, axes), labels.astype(np.float32))


def vote(model: LabelledVectors, counts: np.ndarray, neighbours: int = 15) -> np.ndarray:
    """Share of the similarity-weighted vote for label 1."""
    near = _project(counts, model.rarity, model.axes) @ model.vectors.T
    k = min(neighbours, near.shape[1])
    chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, chosen, axis=1), 1e-6) ** 4
    return (weight * model.labels[chosen]).sum(axis=1) / weight.sum(axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> LabelledVectors | None:
    """Learn from about ``sample_rows`` of the labels ``doc_id, label`` (0 or 1), chosen by the hash of their id.

    Null labels are left out, null texts count as empty; without any labelled document there is
    no model (None).
    """
    chosen = id_sample(labels.where("label is not null").select("doc_id", "label"), "doc_id", sample_rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = term_counts(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "label": batch.column("label").cast(pa.int32()), "counts": [row.astype(np.uint16 if row.max(initial=0) < 65536 else np.float32).tobytes() for row in counts]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInArrow(counted, "doc_id long, label int, counts binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    if not rows.num_rows:
        return None
    counts = np.stack([np.frombuffer(c, np.uint16 if len(c) == 2 * TERMS else np.float32).astype(np.float32) for c in rows.column("counts").to_pylist()])
    return fit_vectors(counts, rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: LabelledVectors | None, neighbours: int = 15) -> DataFrame:
    """Score every text: ``doc_id, score``, from 0 to 1, higher where label 1 is likelier.

    Null texts count as empty and are scored like any other. Without a model every score is 0.5.
    The labelled vectors sent to the tasks number about ``fit_quality``'s ``sample_rows``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes = vote(shared.value, term_counts(batch.column("text")), neighbours) if shared.value else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(votes, 0, 1), pa.float64())], ["doc_id", "score"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
