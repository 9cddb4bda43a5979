"""Vectorised word hashing over Arrow text columns.

Texts stay in the Arrow buffer: a 256-entry table says which bytes belong to
words, and every word gets a 64-bit hash of its bytes (A-Z lower-cased) from
running polynomial sums. UTF-8 keeps every non-ASCII character in bytes above
0x7F, so byte tables can state any character class that differs in ASCII only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """A table that is True for word bytes, given inclusive ranges of separator bytes."""
    table = np.ones(256, bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Words end at spaces and at the control characters from tab to carriage return.
BETWEEN_SPACES = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of digits, letters and characters beyond ASCII.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


@lru_cache(maxsize=1)
def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse."""
    return _power_table(max(SLICE_BYTES * 4, 1 << n.bit_length()))


@dataclass
class Words:
    """Words of a few texts: hash, byte range in ``data``, and per text the range of its words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    offsets: np.ndarray  # and the bytes offsets[i]:offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Cut every text of a column into words."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    held = offsets[:-1][np.diff(offsets) > 0]
    first[held] |= inside[held]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] |= inside[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    return Words(data, hashes, starts, stops, np.searchsorted(starts, offsets), offsets)


def pieces(texts: pa.Array, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each, or one longer text."""
    if not len(texts):
        return []
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1).tolist(), len(texts)]
    return list(zip(cuts, cuts[1:]))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per text, and each text's bounds in them.

    A text with fewer words, but not none, has its whole sequence as its only shingle.
    Hashes of a text come out sorted.
    """
    n, counts = len(words.hashes), words.counts
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    place = np.arange(n) - np.repeat(words.bounds[:-1], counts)
    left = np.repeat(counts, counts) - place
    combined, factor = np.zeros(n, np.uint64), 1
    for k in range(size):
        factor = factor * _BASE & _MASK
        combined[: n - k] += np.where(left[: n - k] > k, words.hashes[k:] * np.uint64(factor), np.uint64(0))
    starts = (left >= size) | (place == 0)
    owner, values = words.owner[starts], mix(combined[starts] + np.uint64(size))
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
