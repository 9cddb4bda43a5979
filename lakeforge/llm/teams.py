"""Exact links inside groups of candidates ("teams"), each group compared in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.tables import stored

#: From the payloads of some items, a function that gives the items linked with the i-th.
Matcher = Callable[[list[bytes]], Callable[[int], np.ndarray]]

BLOCK_ROWS = 4096
PROBES = 16
#: Items of other blocks that are compared with a block at once.
ASKED_ROWS = BLOCK_ROWS // 8


def labels_by_query(n: int, linked: Callable[[int], np.ndarray], asked: np.ndarray | None = None) -> np.ndarray:
    """Component label of ``n`` items, where ``linked(i)`` compares item i with all.

    Without ``asked``, all links count. Items inside the largest component need
    no comparison of their own: of two items in different components, at least
    one lies outside it and is compared with all. With ``asked``, exactly those
    items are compared with all.
    """
    label, done = np.arange(n), np.zeros(n, bool)
    while True:
        if asked is not None:
            rest = asked & ~done
        elif done.any():
            rest = ~done & (label != np.bincount(label).argmax())
        else:
            rest = ~done
        if not rest.any():
            return label
        i = int(rest.argmax())
        done[i] = True
        joined = np.zeros(n, bool)
        joined[label[linked(i)]] = joined[label[i]] = True
        label[joined[label]] = joined.argmax()


def _parts(asked: np.ndarray | None, x: int, y: int) -> list[np.ndarray]:
    """Rows x to y as they are compared at once: all, or those not ``asked`` with a limited number of the others."""
    rows = np.arange(x, y)
    if asked is None:
        return [rows]
    own, others = rows[~asked[x:y]], rows[asked[x:y]]
    return [np.concatenate([own, others[k : k + ASKED_ROWS]]) for k in range(0, len(others), ASKED_ROWS)]


def _verifier(matcher: Matcher):
    def verify(table: pa.Table) -> pa.Table:
        """Links from every item to the first one of its component, for each team in the table."""
        team, node = table.column("team").to_numpy(), table.column("node").to_numpy()
        order = np.lexsort((node, team))
        team, node = team[order], node[order]
        new = np.ones(len(node), bool)
        new[1:] = (team[1:] != team[:-1]) | (node[1:] != node[:-1])
        order, team, node = order[new], team[new], node[new]
        payloads = table.column("payload").take(pa.array(order)).to_pylist()
        asked = table.column("asked").to_numpy(zero_copy_only=False)[order] if "asked" in table.column_names else None
        links = [(node[:0], node[:0])]
        cuts = np.flatnonzero(np.append(True, team[1:] != team[:-1])).tolist()
        for x, y in zip(cuts, [*cuts[1:], len(team)]):
            if y - x == 1:
                continue
            for rows in _parts(asked, x, y):
                label = labels_by_query(len(rows), matcher([payloads[k] for k in rows]), None if asked is None else asked[rows])
                _, head, which = np.unique(label, return_index=True, return_inverse=True)
                first = head[which]
                apart = first != np.arange(len(rows))
                links.append((node[rows[apart]], node[rows[first[apart]]]))
        return pa.table({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})

    return verify


def with_blocks(teams: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add to ``node`` and ``component`` of candidates the columns ``team`` and ``blocks``, the number of tasks it needs."""
    sizes = teams.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    return stored(teams.join(sizes, "component").select("node", F.col("component").alias("team"), "blocks"), "teams")


def links_within(items: DataFrame, teams: DataFrame, matcher: Matcher) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the items of a team that belong together.

    ``items`` has ``node``, ``team``, ``blocks`` and the binary ``payload``;
    ``teams`` comes from ``with_blocks``. Repeated nodes count once. Teams of
    several blocks, which may hold a large part of all rows, are spread over as
    many tasks and then joined block by block.
    """
    bins = teams.count() // BLOCK_ROWS + 1
    # Small teams share tasks; a block of a large one is a task of its own.
    own = F.when(F.col("blocks") > 1, F.col("team"))
    part = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("node"), "blocks")).otherwise(F.pmod(F.xxhash64("team"), F.lit(bins)))
    placed = items.withColumns({"own": own, "part": part})
    # Comparing takes far longer than its few bytes suggest, so the number of tasks follows the rows.
    placed = placed.repartition(4 * bins, "own", "part")
    links = placed.groupBy("own", "part").applyInArrow(_verifier(matcher), "a long, b long")
    if teams.where("blocks > 1").isEmpty():
        return stored(links, "links")
    return _across_blocks(items.where("blocks > 1"), stored(links, "links"), matcher)


def _across_blocks(items: DataFrame, links: DataFrame, matcher: Matcher) -> DataFrame:
    """Add the links between the blocks of large teams.

    A few items of every block, then all that stay outside their team's largest
    component, are compared with all other blocks of the team; inside a block, all
    links are known already. Each item is sent at most once, and at the end no two
    components of a team have an unseen pair.
    """
    items = items.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    items = stored(items.groupBy("team", "blocks", "block", "node").agg(F.min("payload").alias("payload")), "large-teams")
    first = items.groupBy("team", "block").agg(F.min("node").alias("node"))
    tasks = first.count()
    sent = items.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(BLOCK_ROWS)) < PROBES).select("node")
    asked = sent = stored(sent.unionByName(first.select("node")).distinct(), "sent")
    while True:
        copies = items.join(asked, "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        copies = copies.where("other <> block").withColumn("block", F.col("other")).drop("other")
        rows = items.withColumn("asked", F.lit(False)).unionByName(copies.withColumn("asked", F.lit(True)))
        links = stored(links.unionByName(rows.repartition(8 * tasks, "team", "block").groupBy("team", "block").applyInArrow(_verifier(matcher), "a long, b long")), "links")
        found = items.select("team", "node").join(connected_components(links), "node", "left")
        found = found.withColumn("component", F.coalesce("component", "node"))
        sizes = found.groupBy("team", "component").count()
        largest = sizes.groupBy("team").agg(F.max(F.struct("count", "component")).alias("top")).select("team", F.col("top.component").alias("main"))
        outside = found.join(largest, "team").where("component <> main").select("node")
        asked = stored(outside.join(sent, "node", "left_anti"), "asked")
        if asked.isEmpty():
            return links
        sent = stored(sent.unionByName(asked), "sent")
