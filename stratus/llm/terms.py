"""Terms of whole texts: runs of ASCII letters and digits and of any characters outside ASCII, A-Z read as a-z.

Every other ASCII character parts terms. Those are single bytes in UTF-8, so terms are found on the raw bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stratus.llm.words import mix, text_bytes

_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Terms:
    """Terms of several texts in a row; those of text i are numbers ``first[i]`` to ``first[i + 1] - 1``."""

    sums: np.ndarray  # running sum over the bytes of all terms, to hash any beginning of a term
    begin: np.ndarray  # where each term begins in it, and the end of the last one
    first: np.ndarray

    def hashes(self, length: int | None = None) -> np.ndarray:
        """64-bit hashes of the terms, or of their first ``length`` bytes. They depend on these bytes alone."""
        end = self.begin[1:] if length is None else np.minimum(self.begin[1:], self.begin[:-1] + length)
        return mix(self.sums[end] - self.sums[self.begin[:-1]] + np.uint64(length or 0))

    def owners(self) -> np.ndarray:
        """The text that each term belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_terms(texts: pa.Array) -> Terms:
    """The terms of all ``texts``; a null text has none."""
    data, offsets = text_bytes(texts)
    inside = _INSIDE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    chars = data[inside]
    begin = np.append((np.cumsum(inside) - 1)[starts], len(chars))
    lengths = np.diff(begin)
    # Each byte's value is weighted by a power of its place in the term.
    power = np.multiply.accumulate(np.full(int(lengths.max(initial=1)), _BASE))
    values = _VALUES[chars] * power[np.arange(len(chars)) - np.repeat(begin[:-1], lengths)]
    return Terms(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64)), begin, np.searchsorted(starts, offsets))
