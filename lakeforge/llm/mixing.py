"""Mix sources to target weights along a tree, and draw whole documents up to each source's budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.tables import stored, unused_name


def token_count(text: Column) -> Column:
    """Tokens as parts between single blanks or line ends; 0 for null and empty texts."""
    blanks = F.length(text) - F.length(F.translate(text, " \n\r\t", ""))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("long")


#: Weights by level and value; the value None stands for all that are not named, whose weight is otherwise 1.
Weights = dict[str, dict[str | None, float]]


def _weight(level: str, weights: Weights) -> Column:
    given = weights.get(level, {})
    out = F.lit(float(given.get(None, 1.0)))
    for value, weight in given.items():
        if value is not None:
            out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def _shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Share ``budget`` of a parent among its children by ``weight``, none above its ``most``.

    What a full child cannot take goes to its siblings in proportion to their
    weights. Children are ordered by when they fill up; the first that does not
    fill sets the common rate.
    """
    near = Window.partitionBy(*parents).orderBy("fills_at", *[c for c in nodes.columns if c not in ("most", "weight", "budget")])
    group = Window.partitionBy(*parents)
    nodes = nodes.withColumn("fills_at", F.col("most") / F.col("weight"))
    taken = F.sum("most").over(near.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(near.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("rate", (F.col("budget") - F.coalesce(taken, F.lit(0))) / left)
    # Of children that fill up at the same rate, the first one's rate is the greatest.
    rate = -F.min(F.when(F.col("fills_at") > F.col("rate"), F.struct("fills_at", (-F.col("rate")).alias("down")))).over(group)["down"]
    share = F.coalesce(F.least(F.col("most").cast("double"), rate * F.col("weight")), F.col("most").cast("double"))
    return nodes.withColumn("budget", share).drop("fills_at", "rate", "most", "weight")


def leaf_budgets(sizes: DataFrame, levels: list[str], weights: Weights, share: float, epochs: int) -> DataFrame:
    """Token budget of every leaf from the tokens it has (``sizes``: the level columns and ``tokens``).

    The whole budget is ``share`` of all tokens. At every level a node's budget
    goes to its children by weight, up to the tokens below them
    times ``epochs``. So a shortage is made up by siblings first, and reaches
    the parent's siblings only when all of them are used up.
    """
    root = sizes.agg((F.sum("tokens") * share).alias("budget"))
    budgets = root.withColumn("root", F.lit(1))
    for depth, level in enumerate(levels):
        above = ["root", *levels[:depth]]
        nodes = sizes.withColumn("root", F.lit(1)).groupBy(*above, level).agg((F.sum("tokens") * epochs).alias("most")).withColumn("weight", _weight(level, weights))
        budgets = _shared_out(nodes.where("weight > 0 AND most > 0").join(budgets, above), above)
    return budgets.drop("root")


def mixed(docs: DataFrame, levels: list[str], weights: Weights, share: float = 1.0, epochs: int = 1, seed: int = 1) -> DataFrame:
    """Documents drawn so that their tokens follow target weights.

    ``docs`` has ``doc_id``, ``text`` and the ``levels``, from the root of the
    tree to its leaves; null is replaced by an empty name there for the choice.
    ``weights`` gives weights by level and value (see ``Weights``). Every leaf's documents are
    ordered anew by a seeded hash in each epoch, and the leaf's budget takes the
    epochs in turn: whole ones, then the beginning of the next, cut before the
    document that would exceed it. Returns the columns of ``docs`` and ``epoch``
    (from 0; replaced if it exists), one row for each time a document is drawn.
    Texts without tokens cost nothing and are drawn along with their neighbours.
    Equal rows with equal ids are drawn together.

    Only sums per leaf and hash range are shuffled, never texts.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels]
    rows = stored(docs.select("doc_id", *(v.alias(n) for n, v in zip(names, values)), token_count(F.col("text")).alias("tokens")), "mix-rows")
    sizes = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(sizes, names, {n: weights.get(c, {}) for n, c in zip(names, levels)}, share, epochs)
    budgets = budgets.join(sizes, names).withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    leaves = stored(budgets.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens"))).drop("budget", "tokens").coalesce(1), "mix-leaves")

    # A leaf's documents stand in the order of this hash in the epoch that its budget ends in.
    def place(whole: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), whole, "doc_id"), 1)

    ordered = rows.join(leaves, names).withColumn("place", place("whole")).withColumn("range", F.shiftrightunsigned("place", 53))
    sums = ordered.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("range")) - F.col("tokens")
    edge = sums.withColumn("before", before).where("before <= rest AND before + tokens > rest").select(*names, "range", "before")
    # Within the range where the budget ends, documents are added one by one.
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    stops = ordered.join(edge, [*names, "range"]).withColumn("upto", upto).where("upto > rest").groupBy(*names).agg(F.min("place").alias("stop"))
    # Stored in one file, this small table has a known size: Spark sends it to all tasks and leaves the texts in place.
    cuts = stored(leaves.join(stops, names, "left").coalesce(1), "mix-cuts")
    # The input may have columns of any name.
    own = {c: unused_name(docs, f"_{c}") for c in (*names, "whole", "stop", "times")}
    drawn = docs.withColumns({own[n]: v for n, v in zip(names, values)}).join(cuts.select(*(F.col(c).alias(own[c]) for c in (*names, "whole", "stop"))), [own[n] for n in names])
    times = F.col(own["whole"]) + F.when(F.col(own["stop"]).isNull() | (place(own["whole"]) < F.col(own["stop"])), 1).otherwise(0)
    drawn = drawn.withColumn(own["times"], F.least(times, F.lit(epochs)).cast("int")).where(F.col(own["times"]) > 0)
    drawn = drawn.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col(own["times"]) - 1)))
    return drawn.select(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"], "epoch")
