"""Near-duplicate vectors by product quantisation: inverted lists, residual codes and an exact rerank.

Vectors are scaled to length 1, so a least cosine is a greatest distance. Lists
and codes only rule pairs out, with bounds that hold for every vector, so the
quantisers may come from a sample and no pair is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import UnionFind, connected_components
from lakeforge.llm.tables import stored

SAMPLE = 8192
LISTS = 32
PARTS = 8
CODES = 64
BASE_ROWS = 4096
QUERY_ROWS = 8192


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0][:, None]
    return centres


class Quantiser:
    """Coarse centres, and a codebook for each part of what is left after subtracting them."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centres = _k_means(sample, LISTS)
        rest = sample - self.centres[self.nearest(sample)]
        self.cuts = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        self.books = [_k_means(rest[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.centres.T - (self.centres**2).sum(1) / 2).argmax(1)

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """For every vector, the lists that may hold another one within ``reach``.

        Such a list's side of the boundary to the vector's own list must come
        that near.
        """
        score = x @ self.centres.T - (self.centres**2).sum(1) / 2
        own = score.argmax(1)
        apart = np.linalg.norm(self.centres[own][:, None, :] - self.centres[None], axis=2)
        return score[np.arange(len(x)), own][:, None] - score <= reach * apart + 1e-6

    def encode(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each vector is from what its codes say."""
        rest = x - self.centres[lists]
        codes, missed = np.empty((len(x), len(self.books)), np.uint8), np.zeros(len(x))
        for k, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            codes[:, k] = (rest[:, a:b] @ book.T - (book**2).sum(1) / 2).argmax(1)
            missed += ((rest[:, a:b] - book[codes[:, k]]) ** 2).sum(1)
        return codes, np.sqrt(missed)

    def within(self, queries: np.ndarray, centre: int, codes: np.ndarray, missed: np.ndarray, reach: float) -> np.ndarray:
        """Pairs of queries and coded vectors that may be within ``reach``, from tables of distances to the codes."""
        rest = queries - self.centres[centre]
        far = np.zeros((len(queries), len(codes)))
        for k, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            table = ((rest[:, None, a:b] - book[None]) ** 2).sum(2)
            far += table[:, codes[:, k]]
        return np.argwhere(np.sqrt(far) <= reach + missed + 1e-6)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _router(quantiser: Quantiser, reach: float):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once per list to search; ``home`` marks the list that holds it."""
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                x = _unit(_matrix(part.column("vector")))
                row, at = np.nonzero(quantiser.probes(x, reach))
                rows = part.take(pa.array(row))
                home = quantiser.nearest(x)[row] == at
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(at.astype(np.int32)), pa.array(home)], [*part.schema.names, "list", "home"])

    return route


def _searcher(quantiser: Quantiser, least: float, reach: float):
    def search(table: pa.Table) -> pa.Table:
        """Link counts of the queries of one list, and the components of what was linked."""
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        x = _unit(_matrix(table.column("vector").combine_chunks()))
        base = table.column("as_base").to_numpy(zero_copy_only=False)
        held, asked = np.flatnonzero(base), np.flatnonzero(~base)
        links, sets = np.zeros(len(node), np.int64), UnionFind()
        if len(held) and len(asked):
            centre = int(table.column("list")[0].as_py())
            codes, missed = quantiser.encode(x[held], np.full(len(held), centre))
            for first in range(0, len(asked), 64):
                some = asked[first : first + 64]
                pairs = quantiser.within(x[some], centre, codes, missed, reach)
                q, y = some[pairs[:, 0]], held[pairs[:, 1]]
                good = np.concatenate([np.einsum("ij,ij->i", x[q[k : k + 65536]], x[y[k : k + 65536]]) for k in range(0, max(len(q), 1), 65536)]) >= least
                good &= node[q] != node[y]
                q, y = q[good], y[good]
                np.add.at(links, q, copies[y])
                for a, b in zip(node[q].tolist(), node[y].tolist()):
                    sets.union(a, b)
        root = np.array([sets.find(n) if n in sets.parent else n for n in node.tolist()], np.int64)
        return pa.table({"node": node, "links": links, "root": root})

    return search


def near_duplicate_vectors(vectors: DataFrame, key: str, vector: str, group: str, least: float = 0.98) -> DataFrame:
    """Groups of vectors with a cosine of at least ``least`` inside each ``group``.

    Returns one row per input row: the ``key`` (long), ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest key reachable over links)
    and ``kept`` (true for that row). Rows with a null group, or a vector that
    is null, empty, zero or has a null or non-finite component, are linked with
    nothing; nor are vectors of different lengths. Equal vectors are compared
    once and counted as often as they occur.
    """
    part = F.col("vector")
    finite = F.forall(part, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("group").isNotNull() & finite & F.exists(part, lambda v: v != 0)
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("kind", F.when(F.coalesce(usable, F.lit(False)), F.struct("group", "vector")))
    # The smallest key stands for all rows with the same vector.
    kinds = rows.where("kind IS NOT NULL").groupBy("kind").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    kinds = stored(kinds.select("node", "copies", "kind.group", "kind.vector", F.size("kind.vector").alias("width")), "vectors")
    found = None
    for width in sorted(r.width for r in kinds.select("width").distinct().collect()):
        same = _linked(kinds.where(F.col("width") == width).drop("width"), least)
        found = same if found is None else found.unionByName(same)
    if found is None:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    kinds = kinds.join(counts, "node").join(named, "node", "left").select(
        F.struct("group", "vector").alias("kind"), (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    out = rows.join(kinds, "kind", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
    return out.withColumn("kept", F.col(key) == F.col("component_id"))


def _copies(count: Column, rows: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(count / rows)).cast("int")


def _linked(kinds: DataFrame, least: float) -> DataFrame:
    """Links of vectors of one length: ``node``, ``links`` and ``root``, one row per list and block."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))
    sample = kinds.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toArrow()
    quantiser = Quantiser(_unit(_matrix(sample.column("vector").combine_chunks())))
    schema = f"node long, copies long, group {kinds.schema['group'].dataType.simpleString()}, vector array<double>, list int, home boolean"
    routed = kinds.mapInArrow(_router(quantiser, reach), schema)
    sizes = routed.groupBy("group", "list").agg(_copies(F.count_if("home"), BASE_ROWS).alias("bases"), _copies(F.count("*"), QUERY_ROWS).alias("asks"))
    routed = routed.join(sizes, ["group", "list"])
    # Large lists form a grid: each block of held vectors meets each block of queries once.
    base, ask = (F.pmod(F.xxhash64("node"), n).cast("int") for n in ("bases", "asks"))
    as_query = routed.withColumns({"ask": ask, "base": F.explode(F.sequence(F.lit(0), F.col("bases") - 1)), "as_base": F.lit(False)})
    as_base = routed.where("home").withColumns({"base": base, "ask": F.explode(F.sequence(F.lit(0), F.col("asks") - 1)), "as_base": F.lit(True)})
    cells = as_query.unionByName(as_base).groupBy("group", "list", "base", "ask")
    return cells.applyInArrow(_searcher(quantiser, least, reach), "node long, links long, root long")
