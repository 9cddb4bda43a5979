"""Fuzzy line deduplication: SimHash, pigeonhole blocks, edit similarity, one line per group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.tables import stored
from lakeforge.llm.teams import links_within, with_blocks
from lakeforge.llm.words import ALPHANUMERIC, mix, pieces, powers, words_of

#: A line's words fall into five classes by their hash, and each class has a SimHash block of its own. A changed
#: word alters two blocks at most, so two lines that differ in one word have at least three equal blocks.
BLOCKS = 5
_PAIRS = list(combinations(range(BLOCKS), 2))
#: Two blocks are a key for finding candidates if they stand for at least so many different words, or for two words
#: and half of the line. Fewer words, such as "of" and "the", are shared by lines that have nothing else in common.
LEAST_WORDS = 3
#: Size of the filter that picks the lines whose texts are compared: 2**26 bits, 8 MB.
FILTER_BITS = 1 << 26
#: Before texts are compared, their runs of so many characters are counted, in so many kinds, if a team has enough texts.
RUN_LENGTHS = (2, 3)
RUN_KINDS = 512
LEAST_COUNTED = 32
#: Two texts are first aligned at common runs of so many characters, which may have moved by so many.
ANCHOR = 8
REACH = 32
#: After so many characters, a comparison looks whether it can stop.
COLUMNS = 16
_BLOCK_NAMES = [f"block{k}" for k in range(BLOCKS)]


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For pieces of a column: row, line number, line hash, and the words with their bounds per line."""
    for a, b in pieces(texts):
        words = words_of(texts.slice(a, b - a), ALPHANUMERIC)
        breaks = np.flatnonzero(words.data == 10) + 1
        starts = np.union1d(breaks, words.offsets[:-1][np.diff(words.offsets) > 0])
        starts = starts[starts < len(words.data)]
        bounds = np.searchsorted(words.starts, np.append(starts, len(words.data)))
        full = np.diff(bounds) > 0
        row = np.searchsorted(words.offsets, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, words.offsets[row])
        first, end = bounds[:-1][full], bounds[1:][full]
        if not len(first):
            continue
        up, down = powers(len(words.hashes))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[: len(words.hashes)])])
        line = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
        yield row[full] + a, number[full], line, first, end, words


def _blocks(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """SimHash blocks and numbers of different words, one row a line, of lines with ``sizes`` words each."""
    group = np.repeat(np.arange(len(sizes), dtype=np.uint64) * np.uint64(BLOCKS), sizes) + hashes % np.uint64(BLOCKS)
    # Repeated words count once, or the most common word would decide its block alone.
    different = np.sort(group << np.uint64(36) | hashes >> np.uint64(28))
    different = different[np.append(True, different[1:] != different[:-1])]
    group = (different >> np.uint64(36)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    held = np.diff(np.append(starts, len(group)))
    values = mix(different & np.uint64((1 << 36) - 1)).astype(np.uint32)
    # Eight bits are added at once, each in a byte of its own, which holds the sum of 255 words.
    bits = np.unpackbits(values.view(np.uint8)).view(np.uint64).reshape(-1, 4)
    parts = np.flatnonzero((np.arange(len(group)) - np.repeat(starts, held)) % 255 == 0)
    ones = np.add.reduceat(bits, parts, axis=0).view(np.uint8).astype(np.int32)
    if len(parts) > len(starts):
        ones = np.add.reduceat(ones, np.searchsorted(parts, starts), axis=0)
    blocks, counts = np.zeros(len(sizes) * BLOCKS, np.int32), np.zeros(len(sizes) * BLOCKS, np.int64)
    blocks[group[starts]] = np.packbits(2 * ones > held[:, None], axis=1).view(np.int32).ravel()
    counts[group[starts]] = held
    return blocks.reshape(-1, BLOCKS), counts.reshape(-1, BLOCKS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, number, line, first, end, words in _lines(batch.column("text")):
            blocks, counts = _blocks(words.hashes, end - first)
            least = np.clip((counts.sum(1) + 1) // 2, 2, LEAST_WORDS)
            keys = sum((counts[:, i] + counts[:, j] >= least).astype(np.int32) << k for k, (i, j) in enumerate(_PAIRS))
            places = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "version")]
            columns = [*places, pa.array(number), pa.array(line.view(np.int64)), *(pa.array(b) for b in blocks.T), pa.array(keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "line_no", "line", *_BLOCK_NAMES, "keys"])


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from every line to the first one with the same key; rows come sorted by key."""
    last_key, last_first = None, None
    for batch in batches:
        keys, lines = batch.column("key").to_numpy(), batch.column("line").to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        first = lines[starts]
        if keys[0] == last_key:
            first[0] = last_first
        last_key, last_first = keys[-1], first[-1]
        first = np.repeat(first, np.diff(np.append(starts, len(keys))))
        other = first != lines
        yield pa.RecordBatch.from_arrays([pa.array(lines[other]), pa.array(first[other])], ["a", "b"])


def _filter_of(wanted: DataFrame) -> np.ndarray:
    """Bits set at ``node`` XOR ``place`` of every row, of a fixed size however many rows there are."""
    bit = F.col("node").bitwiseXOR(F.col("place")).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = wanted.select(bit.alias("bit")).groupBy(F.expr("shiftright(bit, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
    found = words.toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits


def _line_texts(bits: Broadcast):
    """Normalised text of the lines that pass the filter, once a document."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            for row, _, line, first, end, words in _lines(batch.column("text")):
                line, place = line.view(np.int64), places[row]
                bit = (line ^ place) & (FILTER_BITS - 1)
                held = np.flatnonzero(bits.value[bit >> 6] >> (bit & 63) & 1)
                held = held[np.unique(np.stack([line[held], place[held]]), axis=1, return_index=True)[1]]
                found = [b" ".join(words.data[words.starts[w] : words.ends[w]].tobytes() for w in range(first[k], end[k])).lower() for k in held]
                yield pa.RecordBatch.from_arrays([pa.array(line[held]), pa.array(place[held]), pa.array(found, pa.binary())], ["node", "place", "payload"])

    return texts


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance; all cells of a column are bits of one integer.

    With ``most``, it may stop at any value above it once the distance is sure to exceed it.
    """
    if len(a) < len(b):
        a, b = b, a
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    full = (1 << len(a)) - 1
    up, down = full, 0
    for at in range(0, len(b), COLUMNS):
        part = b[at : at + COLUMNS]
        for c in part:
            same = places.get(c, 0)
            level = (((same & up) + up) ^ up) | same | down
            more, less = (down | full & ~(level | up)) << 1 | 1, (up & level) << 1
            up, down = (less | ~(level | more)) & full, more & level & full
        if most is not None:
            # Distances never fall along a diagonal, and this one ends in the result.
            column = at + len(part)
            held = (1 << column + len(a) - len(b)) - 1
            distance = column + (up & held).bit_count() - (down & held).bit_count()
            if distance > most:
                return distance
    return len(b) + up.bit_count() - down.bit_count()


def _gaps(a: str, b: str) -> list[tuple[str, str]]:
    """What is left of two texts between runs of characters that both have in the same order."""
    gaps, x, y = [], 0, 0
    for k in range(0, len(a) - ANCHOR + 1, ANCHOR):
        found = b.find(a[k : k + ANCHOR], y, y + k - x + ANCHOR + REACH)
        if found >= 0:
            if k > x or found > y:
                gaps.append((a[x:k], b[y:found]))
            x, y = k + ANCHOR, found + ANCHOR
    return [*gaps, (a[x:], b[y:])]


def similar(a: str, b: str, percent: int) -> bool:
    """Whether the edit distance leaves ``percent`` of the longer text; common ends are cut off first."""
    most = (100 - percent) * max(len(a), len(b)) // 100
    if abs(len(a) - len(b)) > most:
        return False
    start, short = 0, min(len(a), len(b))
    while start < short and a[start] == b[start]:
        start += 1
    end = 0
    while end < short - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if max(len(a), len(b)) <= most:
        return True
    # Editing only the gaps is one way from a to b, so the distance is no larger. If that is not enough, all is compared.
    gaps = _gaps(a, b)
    longest = sum(max(len(x), len(y)) for x, y in gaps)
    if longest <= most or 2 * longest <= len(a) and sum(edit_distance(x, y) for x, y in gaps) <= most:
        return True
    return edit_distance(a, b, most) <= most


def _run_counts(texts: list[str], length: int) -> np.ndarray:
    """How often each text has each run of ``length`` characters, by the run's hash; 255 stands for more."""
    counts = np.zeros((len(texts), RUN_KINDS), np.uint8)
    for at in range(0, len(texts), 256):
        part = texts[at : at + 256]
        codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) for t in part])
        places = np.arange(len(codes) - length + 1)
        row = np.searchsorted(ends, places, "right")
        inside = places + length <= ends[row]
        runs = np.zeros(len(places), np.uint64)
        for k in range(length):
            runs = mix(runs + codes[k : k + len(places)])
        kinds = row[inside] * RUN_KINDS + (runs[inside] % np.uint64(RUN_KINDS)).astype(np.int64)
        counts[at : at + 256] = np.minimum(np.bincount(kinds, minlength=len(part) * RUN_KINDS), 255).reshape(-1, RUN_KINDS)
    return counts


def edit_matcher(percent: int):
    """Compare texts by edit similarity.

    An edit changes at most n of a text's runs of n characters. In a large team,
    only texts that have enough runs in common are compared in full; no text
    within the edit distance is passed over.
    """

    def matcher(payloads: list[bytes]):
        texts = [p.decode("utf-8", "replace") for p in payloads]
        if len(texts) < LEAST_COUNTED:
            return lambda i: np.array([k for k, t in enumerate(texts) if similar(texts[i], t, percent)])
        sizes = np.array([len(t) for t in texts])
        counts = {n: _run_counts(texts, n) for n in RUN_LENGTHS}
        held = {n: c.sum(1, dtype=np.int64) for n, c in counts.items()}

        def linked(i: int) -> np.ndarray:
            most = (100 - percent) * np.maximum(sizes, sizes[i]) // 100
            near = np.flatnonzero(np.abs(sizes - sizes[i]) <= most)
            for n in RUN_LENGTHS:
                common = np.minimum(counts[n][near], counts[n][i]).sum(1, dtype=np.int64)
                near = near[np.maximum(held[n][near], held[n][i]) - common <= n * most[near]]
            return near[[similar(texts[i], texts[k], percent) for k in near]]

        return linked

    return matcher


def fuzzy_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Find lines that repeat, exactly or nearly, anywhere in ``docs`` (``doc_id``, ``text``).

    Lines are compared as their words (digits, letters and non-ASCII characters,
    A-Z in lower case); lines without words are never repeats. Two lines are
    linked if their edit similarity is at least ``percent``/100 and two blocks of
    their SimHashes are equal, directly or over other lines. That finds nearly all lines
    of ten words or more with one changed word and most with two, but misses about
    a third of shorter lines with a change and half of those with three; lines
    of one word repeat only exactly. Returns
    one row per document: ``doc_id``, ``version`` (a hash of its text), ``n_lines``
    with words, and ``repeats``, the sorted numbers (from 0) of lines to drop:
    all but the first of each group, in the order of document and line. Exact
    repeated rows count as one document. ``without_repeats`` applies it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    sketch = f"doc_id long, version long, line_no long, line long, {', '.join(f'{b} int' for b in _BLOCK_NAMES)}, keys int"
    lines = stored(docs.mapInArrow(_sketch, sketch).distinct(), "lines")
    first = F.min(F.struct("doc_id", "version", "line_no")).alias("first")
    kinds = stored(lines.groupBy("line", *_BLOCK_NAMES, "keys").agg(first), "line-kinds")
    keys = [F.when(F.col("keys").bitwiseAND(1 << k) != 0, F.xxhash64(_BLOCK_NAMES[i], _BLOCK_NAMES[j], F.lit(k))) for k, (i, j) in enumerate(_PAIRS)]
    keyed = kinds.select("line", F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    near = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_to_first, "a long, b long")
    team = connected_components(near).withColumnRenamed("node", "line")
    placed = stored(kinds.join(team, "line").select(F.col("line").alias("node"), "component", "first"), "line-teams")
    teams = with_blocks(placed.select("node", "component"))
    # Each line's text is taken from the first document that has it; the filter keeps other texts out of the join.
    place = F.xxhash64("doc_id", "version").alias("place")
    wanted = placed.select("node", "first.*").select("node", place)
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(wanted))
    texts = docs.select("text", place).mapInArrow(_line_texts(bits), "node long, place long, payload binary")
    found = texts.join(wanted, ["node", "place"], "left_semi").drop("place")
    links = links_within(found.join(teams, "node"), teams, edit_matcher(percent))
    groups = connected_components(links).withColumnRenamed("node", "line")
    grouped = kinds.select("line", "first").join(groups, "line")
    heads = grouped.groupBy("component").agg(F.min("first").alias("head"))
    heads = stored(grouped.join(heads, "component").select("line", "head"), "line-heads")
    named = kinds.join(heads, "line", "left").select("line", F.coalesce("head", "first").alias("head"))
    place = F.struct("doc_id", "version", "line_no")
    marked = lines.join(named, "line").select("doc_id", "version", F.when(place != F.col("head"), F.col("line_no")).alias("drop"))
    marked = marked.groupBy("doc_id", "version").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list("drop")).alias("repeats"))
    none = F.array().cast("array<long>")
    return docs.select("doc_id", "version").distinct().join(marked, ["doc_id", "version"], "left").select("doc_id", "version", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeats", none).alias("repeats"))


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``fuzzy_lines`` found taken out of ``text``."""
    found = repeats.where(F.size("repeats") > 0).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("repeats").alias("_repeats"))
    joined = docs.join(found, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("_repeats", k.cast("long")))
    return joined.withColumn("text", F.when(F.col("_id").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).select(docs.columns)
