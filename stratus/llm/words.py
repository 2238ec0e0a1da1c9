"""Hashes of words and word runs, computed on whole Arrow batches with numpy.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All of those are single bytes in UTF-8, so words are found on the raw bytes.
Hashes are 64 bits wide and depend on the text alone, never on the batch it arrived in.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES_ANY_CASE = _BYTES.copy()
_BYTES_ANY_CASE[65:91] = _BYTES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Word hashes of several texts in a row; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def hand_back() -> None:
    """Return freed memory to the system: a Python worker lives on, idle, beside those of the next stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text, or a single longer one."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    if len(sizes):
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The pieces of a task's batches, with freed memory handed back after large batches and at the end."""
    for batch in batches:
        yield from pieces(batch, column, limit)
        if batch.nbytes > 4 * limit:
            hand_back()
    hand_back()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text begins (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, any_case: bool = False) -> Words:
    """Hash every word; ``any_case`` reads A-Z as a-z. Hashing takes 40 times a text's memory, so texts are hashed in slices."""
    parts = [_hashed(part.column("text"), any_case) for part in pieces(pa.record_batch([texts], ["text"]))]
    counts = np.concatenate([np.empty(0, np.int64), *(p.counts for p in parts)])
    return Words(np.concatenate([np.empty(0, np.uint64), *(p.hashes for p in parts)]), np.append(0, np.cumsum(counts)))


def _hashed(texts: pa.Array, any_case: bool) -> Words:
    data, offsets = text_bytes(texts)
    solid = _SOLID[data]
    begins = np.empty(len(data) + 1, bool)
    begins[:-1], begins[-1] = solid, False
    begins[1:-1] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    chars = data[solid]
    places = np.cumsum(solid) - 1
    firsts = places[starts]
    lengths = np.diff(firsts, append=len(chars))
    power = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    values = (_BYTES_ANY_CASE if any_case else _BYTES)[chars]
    values *= power[np.arange(len(chars)) - np.repeat(firsts, lengths)]
    return Words(mix(np.add.reduceat(values, firsts)), np.searchsorted(starts, offsets))


def runs(h: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive items: entry i covers items i to i + length - 1."""
    if len(h) < length:
        return np.empty(0, np.uint64)
    out, done, block, size = None, 0, h, 1
    while True:
        if length & size:
            part = block[done : done + len(h) - length + 1]
            out = part.copy() if out is None else mix(out * _BASE + part)
            done += size
        if size * 2 > length:
            return mix(out + np.uint64(length))
        block = mix(block[:-size] * _BASE + block[size:])
        size *= 2


def sliding_min(h: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive items."""
    block, size = h, 1
    while size * 2 <= length:
        block, size = np.minimum(block[:-size], block[size:]), size * 2
    rest = length - size
    return np.minimum(block[: len(block) - rest], block[rest:]) if rest else block


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash every string as a whole."""
    data, at = text_bytes(strings)
    lengths = np.diff(at)
    out = np.zeros(len(strings), np.uint64)
    if len(data):
        power = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
        values = _BYTES[data] * power[np.arange(len(data)) - np.repeat(at[:-1], lengths)]
        out[lengths > 0] = np.add.reduceat(values, at[:-1][lengths > 0])
    return mix(out)


def squeeze(values: np.ndarray) -> bytes:
    """A column of numbers as one small value, to shuffle many short items as one row.

    The numbers' first bytes come first, then their second bytes and so on, which compresses well.
    """
    if not len(values):
        return b""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def expand(value: bytes, kind: type = np.int32) -> np.ndarray:
    """The numbers that ``squeeze`` made ``value`` of."""
    if not value:
        return np.empty(0, kind)
    raw = np.frombuffer(pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
