"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tables import stored


class UnionFind:
    """Disjoint sets over hashable nodes; the smallest member names its set."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        up = self.parent.setdefault(x, x)
        while up != self.parent[up]:
            self.parent[x] = up = self.parent[self.parent[up]]
        return up

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def stars(self) -> list[tuple[int, int]]:
        return [(x, r) for x in self.parent if (r := self.find(x)) != x]


def _contract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of a partition, a bounded number at a time, by stars of the same components."""
    sets, held = UnionFind(), 0
    for part in parts:
        for a, b in zip(part["a"].tolist(), part["b"].tolist()):
            sets.union(a, b)
        held += len(part)
        if held > 2_000_000:
            yield pd.DataFrame(sets.stars(), columns=["a", "b"], dtype="int64")
            sets, held = UnionFind(), 0
    yield pd.DataFrame(sets.stars(), columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``; their order, repeats and
    self-links do not matter. The component is its smallest node. Large-star
    and small-star steps alternate until every component is one star; each
    round is written to the shared folder. Nodes without links do not appear.
    """
    edges = stored(links.select("a", "b").where("a <> b").mapInPandas(_contract, "a long, b long").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
