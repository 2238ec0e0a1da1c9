"""Locality-sensitive text digests from quartiles of byte-triplet counts.

Byte triplets from a small window sliding over a text are hashed into buckets. The digest holds, for every bucket, the quartile its count falls
in, and the text's length on a logarithmic scale. Similar texts have similar digests, which tell how alike they are on a bounded
scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import small_batches, staged
from stratus.llm.words import mix, slices

BUCKETS = 256
LENGTH_STEPS = 24
_A, _B, _C = (mix(np.arange(n, n + 256, dtype=np.uint64)).astype(np.uint8) for n in (1, 1001, 2001))


def digests(texts: list[bytes]) -> np.ndarray:
    """One row per text: a quartile (0 to 3) for each bucket, then the length step."""
    out = np.zeros((len(texts), BUCKETS + 1), np.uint8)
    for row, text in zip(out, texts):
        b = np.frombuffer(text, np.uint8)
        row[-1] = min(255, round(8 * np.log2(len(b) + 1)))
        if len(b) < 4:
            b = np.append(b, np.zeros(4 - len(b), np.uint8))
        first = _A[b[:-3]]
        counts = np.bincount(first ^ _B[b[1:-2]] ^ _C[b[2:-1]], minlength=BUCKETS)
        counts += np.bincount(~first ^ _B[b[1:-2]] ^ _C[b[3:]], minlength=BUCKETS)
        cuts = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
        row[:-1] = (counts > cuts[0]).view(np.uint8) + (counts > cuts[1]) + (counts > cuts[2])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling to 0 with the distance of quartiles and lengths, by row."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    apart = np.abs(a[:, :-1] - b[:, :-1]).sum(axis=1) + np.minimum(np.abs(a[:, -1] - b[:, -1]), LENGTH_STEPS)
    return 1 - apart / (3 * BUCKETS + LENGTH_STEPS)


def as_text(digest: np.ndarray) -> list[str]:
    """Digests as hexadecimal text: four buckets a byte, then the length step."""
    q = digest[:, :-1].reshape(len(digest), -1, 4)
    packed = q[..., 0] * 64 + q[..., 1] * 16 + q[..., 2] * 4 + q[..., 3]
    return [row.tobytes().hex() for row in np.concatenate([packed, digest[:, -1:]], axis=1).astype(np.uint8)]


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    changed = [edited(t, f).encode() for t, f in zip(texts, following)]
    chained = texts[1:] == following[:-1]
    all_own = digests([t.encode() for t in (texts + following[-1:] if chained else texts + following)])
    own, after = all_own[: len(texts)], all_own[1:] if chained else all_own[len(texts) :]
    new = digests(changed)
    return pa.RecordBatch.from_pydict({
        "doc_id": ids, "n_chars": pa.array(map(len, texts), pa.int64()), "edited_sha256": [sha256(c).hexdigest() for c in changed],
        "fingerprint": as_text(own), "edited_fingerprint": as_text(new), "near_edited": likeness(own, new), "near_next": likeness(own, after),
    })


def compare_edits(docs: DataFrame) -> DataFrame:
    """Digest every text, its edited text and the next document's, and compare them.

    The next document is the one with the next smaller ``doc_id``, after the last one the first; the edited
    text takes its last half from there. Rows with equal ids follow each other by text. Null texts count as
    empty, rows without ``doc_id`` are left out, a single row is its own next, an empty table gives no rows. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Rows are put in order by ranges of ids, so texts are moved once. Only the last row of a range
    needs a text from another range, and is finished afterwards.
    """

    def in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def edge(kind: str, doc_id: int, text: str) -> pa.RecordBatch:
            row = {n: pa.nulls(1, t) for n, t in zip(names, types)}
            return pa.RecordBatch.from_pydict(row | {"doc_id": pa.array([doc_id], pa.int64()), "part": pa.array([part], pa.int32()), "edge": [kind], "text": [text]})

        names = [f.split()[0] for f in _RESULT.split(", ")]
        types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[f.split()[1]] for f in _RESULT.split(", ")]
        for batch in slices(batches):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            if last is None:
                yield edge("first", ids[0], texts[0])
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            last = ids[-1], texts[-1]
            if len(ids) > 1:
                done = _compared(pa.array(ids[:-1], pa.int64()), texts[:-1], texts[1:])
                n = len(done)
                yield pa.RecordBatch.from_arrays([*done.columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())], [*names, "part", "edge", "text"])
        if last is not None:
            yield edge("last", *last)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                yield _compared(row.column("doc_id"), row.column("text").to_pylist(), row.column("following").to_pylist())

    ordered = (
        small_batches(docs).where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions(F.desc("doc_id"), "text")
    )
    found = staged(ordered.mapInArrow(in_range, f"{_RESULT}, part int, edge string, text string"), "text-digests")
    first = found.where("edge = 'first'").select("part", F.col("text").alias("following"))
    # One row for each range: which range holds the next smaller ids, the highest after the lowest.
    ranges = first.select(
        F.col("part").alias("of"),
        F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy())).alias("part"),
    )
    last = found.where("edge = 'last'").select("doc_id", "text", F.col("part").alias("of"))
    joined = last.join(ranges, "of").join(first, "part").select("doc_id", "text", "following")
    return found.where("edge is null").drop("part", "edge", "text").unionByName(joined.mapInArrow(across, _RESULT))
