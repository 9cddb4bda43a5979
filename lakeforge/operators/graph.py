"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import cut_lineage


def links_by_shared_key(keys: DataFrame, node: str, key: str) -> DataFrame:
    """Links (``a``, ``b``) from every record with a key to the smallest record with the same key.

    They connect the same records as all pairs would, with one row per record.
    """
    first = keys.groupBy(key).agg(F.min(node).alias("b"))
    return keys.join(first, key).select(F.col(node).alias("a"), "b").where("a <> b")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that a chain of links reaches, for every linked node.

    ``links`` has the columns ``a`` and ``b`` in any order; repeats do not
    matter. In each round every node's larger neighbours are linked to its
    smallest one, then its smaller neighbours, until all groups are stars. The
    number of rounds grows with the logarithm of the longest chain. Rounds are
    written to the checkpoint folder, so a lost executor repeats one at most.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        # A node is settled when it only points to a root, or is a root.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
        open_nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least")).where("up > 1 OR (up = 1 AND least = 0)")
        if open_nodes.isEmpty():
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(roots)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
