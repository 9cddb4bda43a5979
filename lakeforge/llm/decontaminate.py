"""Find passages of benchmark items in documents with an FM-index per piece of the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.fm_index import FMIndex
from lakeforge.llm.words import ALPHANUMERIC, Words, pieces, words_of

SHARD_BYTES = 1 << 20
BLOCK_BYTES = 1 << 24
_SPANS = "array<struct<first:long,end:long,start_char:long,end_char:long>>"
_LEAKS = f"struct<n_words:long,spans:{_SPANS},items:array<string>>"


class Phrases:
    """The windows of benchmark items as rows of word numbers, and the items of each window."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        rows, owners = [np.empty((0, window), np.int64)], [np.empty(0, np.int64)]
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            if b > a:
                own = np.zeros(max(b - a, window), np.int64)
                own[-(b - a) :] = numbers[a:b] + 1
                rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
                owners.append(np.full(len(rows[-1]), i))
        self.rows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(1)
        order = np.argsort(which, kind="stable")
        self.items = np.concatenate(owners)[order]
        self.bounds = np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        self.ids = ids
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.vocabulary & np.uint64(0xFFFF)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for words that no item holds."""
        out = np.zeros(len(hashes), np.int64)
        some = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[some]), len(self.vocabulary) - 1)
        out[some] = np.where(self.vocabulary[at] == hashes[some], at + 1, 0)
        return out


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First words of all occurrences in a few documents, and their windows."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(phrases.rows) or not len(words.hashes):
        return none
    number = phrases.numbers(words.hashes)
    # Runs of known words that are long enough for the shortest window make up the indexed text.
    new = np.ones(len(number), bool)
    new[1:] = (number[1:] == 0) | (number[:-1] == 0)
    new[words.bounds[:-1][words.counts > 0]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(number)))
    good = (number[first] > 0) & (size >= phrases.lengths.min())
    first, size = first[good], size[good]
    if not len(first):
        return none
    begin = np.cumsum(size + 1) - size - 1
    origin = np.arange(int(size.sum() + len(size))) - np.repeat(begin - first, size + 1)
    text = number[np.minimum(origin, len(number) - 1)]
    text[begin + size] = 0
    index = FMIndex(text)
    which, low, high = index.search(phrases.rows)
    count = high - low
    rows = np.arange(int(count.sum())) + np.repeat(low - np.cumsum(count) + count, count)
    return origin[index.locate(rows)], np.repeat(which, count)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def _marker(phrases: Phrases):
    def mark(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for a, b in pieces(texts, SHARD_BYTES):
            words = words_of(texts.slice(a, b - a), ALPHANUMERIC)
            found = before.slice(a, b - a).to_pylist()
            place, window = _occurrences(words, phrases)
            owner = np.searchsorted(words.bounds, place, "right") - 1
            order = np.argsort(owner, kind="stable")
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if len(place) else None
            for group in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(place) else []:
                doc = int(owner[group[0]])
                base, zero, leak = int(words.bounds[doc]), int(chars[words.offsets[doc]]), found[doc]
                own = np.unique(np.stack([place[group], place[group] + phrases.lengths[window[group]]], 1), axis=0) - base
                leak["spans"] = [
                    {"first": x, "end": y, "start_char": int(chars[words.starts[base + x]]) - zero, "end_char": int(chars[words.ends[base + y - 1]]) - zero}
                    for x, y in _merged([*map(tuple, own.tolist()), *((s["first"], s["end"]) for s in leak["spans"])])
                ]
                held = np.concatenate([phrases.items[phrases.bounds[w] : phrases.bounds[w + 1]] for w in np.unique(window[group])])
                leak["items"] = sorted({*leak["items"], *(phrases.ids[i] for i in np.unique(held) if phrases.ids[i] is not None)})
            for leak, n in zip(found, words.counts.tolist()):
                leak["n_words"] = n
            out.append(pa.array(found, before.type))
        return pa.chunked_array(out, before.type).combine_chunks()

    return mark


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, into: str = "leaks") -> DataFrame:
    """Mark the words of documents that lie in a benchmark passage.

    ``docs`` has a ``text`` column, ``benchmark`` has ``item_id`` and ``text``.
    A passage is any ``window`` consecutive words of an item; an item with fewer
    words is one passage, one without words has none. Case of A-Z and everything
    between words are ignored. Returns ``docs`` with one more column ``into``
    (replaced if it exists): ``n_words``, ``spans`` (merged word ranges with
    their character ranges, ready for removal) and ``items`` (ids of the items
    found, as text). Null texts have no words. Items without an id mark words
    but are not named.

    Items are taken in blocks of bounded size, each of which goes to all tasks;
    every block only adds to the spans that the earlier ones found.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    docs = docs.withColumn(into, F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items")))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        mark = F.arrow_udf(_marker(Phrases([r[0] for r in rows], [r[1] for r in rows], window)), _LEAKS)
        docs = docs.withColumn(into, mark.asNondeterministic()("text", into))
    return docs
