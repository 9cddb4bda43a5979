"""Near-duplicate texts by an LSH forest over MinHash signatures.

Every text's shingle set gets a signature of one-byte MinHash values. Each tree
of the forest sorts all signatures with their bytes in another order. Texts that
stand side by side with a long common prefix are candidates: dense regions are
compared at great depth, sparse ones near the minimum. Candidates form groups,
and within a group full shingle sets decide which texts are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.tables import stored
from lakeforge.llm.teams import BLOCK_ROWS, Matcher, links_within, with_blocks
from lakeforge.llm.words import BETWEEN_SPACES, mix, pieces, shingles, words_of

SIGNATURE = 64
TREES = 20
LEAST_DEPTH = 4
NEIGHBOURS = 3

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ORDERS = [_rng.permutation(SIGNATURE) for _ in range(TREES)]


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One-byte MinHash values per set; sets must not be empty."""
    out = np.empty((len(bounds) - 1, SIGNATURE), np.uint8)
    folded = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    for k, factor in enumerate(_FACTORS):
        h = folded * factor
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        low = np.minimum.reduceat(h, bounds[:-1])
        out[:, k] = (low * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def _set_hash(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    return mix(np.add.reduceat(mix(values + np.uint64(1)), bounds[:-1]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                values, bounds = shingles(words_of(part.column("text"), BETWEEN_SPACES), size)
                counts = np.diff(bounds)
                full = counts > 0
                edges = np.append(bounds[:-1][full], bounds[-1])
                node, sketches = np.zeros(len(counts), np.int64), np.full(len(counts), None, object)
                if full.any():
                    node[full] = _set_hash(values, edges)
                    sketches[full] = [row.tobytes() for row in signatures(values, edges)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), pa.array(node, mask=~full), pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "node", "signature"])

    return sketch


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature once per tree, its bytes in the tree's order."""
    for batch in batches:
        if batch.num_rows:
            sketch = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            for tree, order in enumerate(_ORDERS):
                keys = [row.tobytes() for row in sketch[:, order]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), tree, np.int32)), pa.array(keys, pa.binary()), batch.column("node")], ["tree", "key", "node"])


def _neighbours(least_equal: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of near rows that share a prefix and enough of the rest of their signatures."""
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            tree, node = batch.column("tree").to_numpy(), batch.column("node").to_numpy()
            if tail is not None:
                keys, tree, node = np.concatenate([tail[0], keys]), np.concatenate([tail[1], tree]), np.concatenate([tail[2], node])
            pairs = []
            for gap in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
                near = np.flatnonzero((tree[gap:] == tree[:-gap]) & (keys[gap:, :LEAST_DEPTH] == keys[:-gap, :LEAST_DEPTH]).all(1))
                near = near[(keys[near + gap] == keys[near]).sum(1) >= least_equal]
                pairs.append((node[near], node[near + gap]))
            tail = keys[-NEIGHBOURS:], tree[-NEIGHBOURS:], node[-NEIGHBOURS:]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([p[k] for p in pairs])) for k in (0, 1)], ["a", "b"])

    return scan


def jaccard_matcher(percent: int) -> Matcher:
    """Compare sets of 64-bit hashes: linked from a Jaccard similarity of ``percent``/100 on."""

    def matcher(payloads: list[bytes]):
        sets = [np.frombuffer(x, np.uint64) for x in payloads]
        sizes = np.array([len(s) for s in sets])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)

        def linked(i: int) -> np.ndarray:
            mark = np.zeros(len(kinds), bool)
            mark[flat[bounds[i] : bounds[i + 1]]] = True
            common = np.add.reduceat(mark[flat], bounds[:-1], dtype=np.int64)
            return np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))

        return linked

    return matcher


def _set_maker(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full shingle sets of texts that still have the set they were sketched with."""
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                values, bounds = shingles(words_of(part.column("text"), BETWEEN_SPACES), size)
                full = np.diff(bounds) > 0
                if full.any():
                    part = part.filter(pa.array(full))
                    bounds = np.append(bounds[:-1][full], bounds[-1])
                    same = pa.array(_set_hash(values, bounds) == part.column("node").to_numpy())
                    packed = pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                    yield pa.RecordBatch.from_arrays([part.column("node"), part.column("team"), part.column("blocks"), packed], ["node", "team", "blocks", "payload"]).filter(same)

    return sets


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of near-duplicate texts.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Two
    texts are linked when their sets of distinct ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent``/100. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (true for that document). Texts that are
    null or have no words have no shingles and are linked with nothing. Rows
    with equal texts share their component, also when their doc_id repeats.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketcher(shingle_words), "doc_id long, n_shingles long, node long, signature binary"), "sketches")
    # Equal sets are compared once: their copies only share the outcome.
    kinds = stored(sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")), "kinds")
    forest = kinds.select("node", "signature").mapInArrow(_plant, "tree int, key binary, node long")
    forest = forest.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    least_equal = int(SIGNATURE * (percent / 100 - 0.25))
    teams = with_blocks(connected_components(forest.mapInArrow(_neighbours(least_equal), "a long, b long")), block_rows)
    wanted = teams.join(kinds.select("node", "doc_id"), "node")
    sets = docs.join(wanted, "doc_id").select("text", "node", "team", "blocks").mapInArrow(_set_maker(shingle_words), "node long, team long, blocks long, payload binary")
    links = links_within(sets, teams, jaccard_matcher(percent))
    named = kinds.select("node", "doc_id").join(connected_components(links), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    out = sketches.drop("signature").join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
