"""Byte-pair encoding through a table of distinct words, and decoding through the pieces of the ids.

Texts are split where a space stands between two other characters that are not white space. No token crosses such a
place, so the ids of a text are those of its words in a row. The word sequences of about
``BLOCK_BYTES`` of text form a block. The distinct words of all blocks meet by their hash, each is
encoded once, and its ids go back to the blocks that hold it, where they are put in place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.tables import small_batches
from stratus.llm.words import expand, hand_back, slices, squeeze, string_hashes, text_bytes

BLOCK_BYTES = 8 << 20
_BREAK = re.compile(r"(?<=\S)(?= \S)")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content; it travels to the tasks, which may not see the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, pa.DictionaryArray]]:
    """Blocks of whole texts: name, ids of the documents, first word of each text, words.

    A block is named after its partition, its number and its words, so that a block made again
    after a lost task is the same or, if the input changed meanwhile, does not match.
    """
    part, number, ids, counts, held, size = TaskContext.get().partitionId(), 0, [], [], [], 0

    def block():
        words = pa.concat_arrays(held).dictionary_encode()
        return f"{part}-{number}-{len(words)}-{len(words.dictionary)}", pa.concat_arrays(ids), np.cumsum([0, *counts]), words

    for piece in slices(batches):
        split = [_BREAK.split(t) if t else [] for t in piece.column("text").to_pylist()]
        ids.append(piece.column("doc_id"))
        counts += map(len, split)
        held.append(pa.array(list(chain.from_iterable(split)), pa.large_string()))
        size += piece.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield block()
            number, ids, counts, held, size = number + 1, [], [], [], 0
    if held:
        yield block()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, ids, first, words in _blocks(batches):
        yield _row(block=name, doc_ids=squeeze(ids.to_numpy()), counts=squeeze(np.diff(first)), places=squeeze(words.indices.to_numpy()))


def _row(**values: str | int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: [v] for k, v in values.items()})


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every text: ``doc_id, ids``.

    Equal to the tokenizers library's ids without added special tokens; a special token spelled
    out in a text gets its id. A null or empty text has no ids. Repeated rows each return, rows
    without ``doc_id`` are left out. ``docs``
    is read twice and must give the same rows in the same partitions, as stored tables do;
    otherwise the job fails.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words of every block, packed by the range of their hash."""
        for name, _, _, words in _blocks(batches):
            at = (string_hashes(words.dictionary) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(at, kind="stable")
            edges = np.searchsorted(at[order], np.arange(ranges + 1))
            for r, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
                if a < b:
                    data, ends = text_bytes(words.dictionary.take(pa.array(order[a:b])))
                    steps = np.diff(order[a:b], prepend=0).astype(np.int32)
                    yield _row(range=r, block=name, steps=squeeze(steps), lengths=squeeze(np.diff(ends).astype(np.int32)), letters=squeeze(data))

    def encoded(table: pa.Table) -> pa.Table:
        ids = encoded_once(table)
        hand_back()
        return ids

    def encoded_once(table: pa.Table) -> pa.Table:
        """Encode each distinct word of a range once, for all blocks."""
        lengths = [expand(x) for x in table.column("lengths").to_pylist()]
        letters = np.concatenate([expand(x, np.uint8) for x in table.column("letters").to_pylist()])
        ends = np.cumsum(np.concatenate([[0], *lengths]))
        words = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
        found = []
        for at in range(0, len(words.dictionary), 10_000):
            some = _tokenizer(tokenizer_json).encode_batch_fast(words.dictionary.slice(at, 10_000).to_pylist(), add_special_tokens=False)
            found += [np.array(e.ids, np.int32) for e in some]
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
        counts, flat, at = [], [], 0
        for n in map(len, lengths):
            own = ids.take(words.indices.slice(at, n))
            counts.append(squeeze(np.diff(own.offsets.to_numpy())))
            flat.append(squeeze(own.values.to_numpy()))
            at += n
        return table.select(["block", "steps"]).append_column("counts", pa.array(counts, pa.binary())).append_column("ids", pa.array(flat, pa.binary()))

    def placed(texts: pa.Table, words: pa.Table) -> pa.Table:
        if texts.num_rows != 1:
            raise RuntimeError("the documents changed between two reads")
        doc_ids, text_counts, places = (expand(texts.column(c)[0].as_py(), k) for c, k in (("doc_ids", np.int64), ("counts", np.int64), ("places", np.int32)))
        order, counts, flat = (
            np.concatenate([np.empty(0, np.int32), *(read(expand(x)) for x in words.column(c).to_pylist())])
            for c, read in (("steps", np.cumsum), ("counts", np.asarray), ("ids", np.asarray))
        )
        if len(order) != places.max(initial=-1) + 1:
            raise RuntimeError("the documents changed between two reads")
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(flat, pa.int32()))
        ids = ids.take(pa.array(np.argsort(order))).take(pa.array(places))
        ends = ids.offsets.to_numpy()[np.append(0, np.cumsum(text_counts))]
        del order, counts, flat, places
        hand_back()
        return pa.table({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(ends), ids.values)})

    given = small_batches(docs).where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = given.mapInArrow(_texts, "block string, doc_ids binary, counts binary, places binary")
    words = given.mapInArrow(worded, "range long, block string, steps binary, lengths binary, letters binary")
    ids = words.groupBy("range").applyInArrow(encoded, "block string, steps binary, counts binary, ids binary")
    return texts.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(placed, "doc_id long, ids array<int>")


def piece_table(tokenizer_json: str) -> pa.Array:
    """The bytes of every id. Byte-level vocabularies spell byte b as chr(b) where that is printable, the others as chr(256) on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ids = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(ids.values()) + 1)
    for piece, i in ids.items():
        pieces[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return pa.array(pieces, pa.large_binary())


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; bytes that are not UTF-8 become U+FFFD.

    The id-to-piece table has one entry for each id of the vocabulary and is broadcast.
    Null or empty ids give an empty text.
    """
    table = encoded.sparkSession.sparkContext.broadcast(piece_table(tokenizer_json))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = table.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = []
                for ids in some.column("ids"):
                    found = pieces.take(ids.values) if ids.is_valid and len(ids.values) else None
                    data = np.frombuffer(found.buffers()[2], np.uint8)[: pc.sum(pc.binary_length(found)).as_py()].tobytes() if found is not None else b""
                    texts.append(data.decode("utf-8", "replace"))
                yield some.append_column("decoded", pa.array(texts, pa.string()))
        hand_back()

    return encoded.mapInArrow(joined, encoded.select("*", F.lit("").alias("decoded")).schema)
