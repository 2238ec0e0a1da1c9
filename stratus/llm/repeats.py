"""Removal of passages that repeat across documents, by seed and extend.

Every run of ``length`` words holds an anchor: the smallest hash among its short word runs.
Equal runs have equal anchors, so documents are first joined on their anchors. A document
is then extended from each anchor it shares, both ways, to all the runs that hold it, and the runs meet
by their hash. A run that starts in an earlier document goes; neighbouring runs make up the maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import small_batches
from stratus.llm.words import mix, runs, slices, sliding_min, text_bytes, word_hashes

SEED_WORDS = 10


def _text_key(words: np.ndarray) -> int:
    """Hash of a whole word sequence."""
    places = mix(np.arange(1, len(words) + 1, dtype=np.uint64))
    return int(mix(np.array([np.sum(mix(words ^ places)), len(words)], np.uint64)).astype(np.int64).sum())


def _anchors(words: np.ndarray, length: int) -> np.ndarray:
    """The anchor of every run of ``length`` words."""
    return sliding_min(runs(words, SEED_WORDS), length - SEED_WORDS + 1)


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(h).view(np.int64))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts in a document with a smaller ``doc_id``.

    Returns all columns and ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space. Runs are judged on the
    given texts, not on what is left of them. Null texts have no words, texts below ``length`` words stay whole.
    Rows with the same ``doc_id`` are one document: they do not repeat each other, and what is removed
    from one is removed at the same place of the other. Rows without ``doc_id`` are left out.
    """
    docs = small_batches(docs).drop("n_words", "n_removed", "kept").where("doc_id is not null")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = word_hashes(batch.column("text"))
            long = np.flatnonzero(w.counts >= length)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(long)), "text_key": pa.array([_text_key(w.hashes[w.of(i)]) for i in long], pa.int64())})

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct anchors by text. Those that two texts of a piece share are known to be shared (``place`` spreads them), and one row of them speaks for the piece."""
        for batch in slices(batches, limit=8 << 20):
            w, ids, texts = word_hashes(batch.column("text")), batch.column("doc_id").to_numpy(), {}
            for i in np.flatnonzero(w.counts >= length):
                key = _text_key(w.hashes[w.of(i)])
                if key not in texts or ids[i] < ids[texts[key]]:
                    texts[key] = i
            found = [np.unique(_anchors(w.hashes[w.of(i)], length)) for i in texts.values()]
            if not found:
                continue
            sizes = [len(f) for f in found]
            anchor = np.concatenate(found)
            doc = np.repeat(ids[list(texts.values())], sizes)
            key = np.repeat(np.array(list(texts), np.int64), sizes)
            order = np.argsort(anchor, kind="stable")
            anchor, doc, key = anchor[order], doc[order], key[order]
            new = np.append(True, anchor[1:] != anchor[:-1])
            shared = np.append(np.diff(np.flatnonzero(new)), len(new) - np.flatnonzero(new)[-1])[np.cumsum(new) - 1] > 1
            settled = shared & ~new
            place = np.where(settled, mix(anchor ^ doc.astype(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays([_signed(place), _signed(anchor), pa.array(doc), pa.array(key), pa.array(shared)], ["place", "anchor", "doc_id", "text_key", "shared"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors of two texts or more, from rows sorted by place and text."""
        open_ = None
        for batch in batches:
            t = batch if open_ is None else pa.Table.from_batches([open_, batch]).combine_chunks().to_batches()[0]
            place = t.column("place").to_numpy()
            cut = int(np.searchsorted(place, place[-1]))
            yield from _shared(t.slice(0, cut))
            # The last group may go on. One row of it is kept for the next batch; if the group is
            # already shared, its rows go out now, and that one row says so (it goes out twice).
            group = t.slice(cut)
            out = list(_shared(group))
            yield from out
            open_ = group.slice(0, 1).set_column(4, "shared", pa.array([any(map(len, out))]))
        if open_ is not None:
            yield from _shared(open_)

    def _shared(t: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not len(t):
            return
        place, key, known = (t.column(c).to_numpy(zero_copy_only=False) for c in ("place", "text_key", "shared"))
        group = np.cumsum(np.append(0, place[1:] != place[:-1]))
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        yes = (np.maximum.reduceat(key, first) != np.minimum.reduceat(key, first)) | np.maximum.reduceat(known.astype(np.int8), first).astype(bool)
        # Of copies of a text the one with the smallest id, sorted first, is enough.
        lead = np.append(True, (place[1:] != place[:-1]) | (key[1:] != key[:-1]))
        yield t.filter(pa.array(yes[group] & lead)).select(["doc_id", "anchor"])

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs around shared anchors. Of a run that several documents of a piece hold, all but the first document's are settled at once."""
        for batch in slices(batches, limit=4 << 20):
            w, ids, hashes, docs_, starts = word_hashes(batch.column("text")), batch.column("doc_id").to_numpy(), [], [], []
            for i, anchors in enumerate(batch.column("anchors")):
                own = w.hashes[w.of(i)]
                if len(own) < length:
                    continue
                at = np.flatnonzero(np.isin(_anchors(own, length).view(np.int64), anchors.values.to_numpy()))
                hashes.append(runs(own, length)[at])
                docs_.append(np.full(len(at), ids[i]))
                starts.append(at)
            if not hashes:
                continue
            run, doc, start = map(np.concatenate, (hashes, docs_, starts))
            if not len(run):
                continue
            order = np.lexsort((doc, run))
            run, doc, start = run[order], doc[order], start[order]
            first = np.maximum.accumulate(np.where(np.append(True, run[1:] != run[:-1]), np.arange(len(run)), 0))
            settled = doc > doc[first]
            place = np.where(settled, mix(run ^ doc.astype(np.uint64)), run)
            yield pa.RecordBatch.from_arrays([_signed(place), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(settled)], ["run", "doc_id", "start", "repeated"])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs that an earlier document holds, from rows sorted by run and document."""
        last_run = last_doc = None
        for batch in batches:
            run, doc = batch.column("run").to_numpy(), batch.column("doc_id").to_numpy()
            known = batch.column("repeated").to_numpy(zero_copy_only=False)
            first = np.maximum.accumulate(np.where(np.append(True, run[1:] != run[:-1]), np.arange(len(run)), 0))
            least = doc[first]
            if last_run == run[0]:
                least[first == 0] = last_doc
            last_run, last_doc = run[-1], least[-1]
            yield batch.filter(pa.array(known | (doc > least))).select(["doc_id", "start"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            copies, starts = batch.column("copy"), batch.column("starts")
            data, at = text_bytes(batch.column("text"))
            for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                words = data[a:b].tobytes().split()  # at exactly the six separators
                n_words.append(len(words))
                if copies[i].as_py():
                    words = []
                elif starts[i].is_valid:
                    edges = np.zeros(len(words) + length + 1, np.int32)
                    s = starts[i].values.to_numpy()
                    s = s[s + length <= len(words)]
                    np.add.at(edges, s, 1)
                    np.add.at(edges, s + length, -1)
                    words = list(compress(words, np.cumsum(edges)[: len(words)] == 0))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            rest = batch.select([c for c in batch.schema.names if c not in ("copy", "starts")])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], [*rest.schema.names, "n_words", "n_removed", "kept"])

    texts = docs.select("doc_id", "text")
    keys = texts.mapInArrow(keyed, "doc_id long, text_key long")
    first = keys.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copies = keys.join(first, "text_key").where("doc_id > first_id").select("doc_id", F.lit(True).alias("copy")).distinct()

    seeds = texts.mapInArrow(seeded, "place long, anchor long, doc_id long, text_key long, shared boolean")
    shared = (
        seeds.repartition("place").sortWithinPartitions("place", "text_key", "doc_id").mapInArrow(joined, "doc_id long, anchor long")
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    )
    found = texts.join(shared, "doc_id").mapInArrow(extended, "run long, doc_id long, start int, repeated boolean")
    repeats = (
        found.repartition("run").sortWithinPartitions("run", "doc_id").mapInArrow(judged, "doc_id long, start int")
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )
    marks = repeats.join(copies, "doc_id", "full")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema
    return docs.join(marks, "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False))).select(*docs.columns, "starts", "copy").mapInArrow(cut, schema)
