"""Exact quantiles per group without sorting a group's rows in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are first counted in ranges of 2 ** RANGE_BITS neighbours.
RANGE_BITS = 12


def exact_quantiles(rows: DataFrame, group: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group, the smallest value that at least so many percent of its rows do not exceed.

    ``value`` is a column of whole numbers without NULLs; ``percents`` names the
    results, for instance ``{"q1": 25}``. Rows are counted per value before
    anything is shuffled. Running counts over ranges of values then find the one
    range that holds a quantile, and only its values are looked at one by one. A
    task thus sees a group's ranges and never its rows.
    """
    counts = rows.groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count("*").alias("n"))
    ranges = counts.groupBy("g", F.shiftright("v", RANGE_BITS).alias("r")).agg(F.sum("n").alias("n"))
    ranges = ranges.withColumns({"upto": F.sum("n").over(Window.partitionBy("g").orderBy("r")), "total": F.sum("n").over(Window.partitionBy("g"))})
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items())))
    found = ranges.withColumn("w", wanted).select(F.col("g").alias("of"), F.col("r").alias("at"), (F.col("upto") - F.col("n")).alias("before"), "upto", "w.name", (F.col("total") * F.col("w.percent")).alias("least"))
    found = found.where("100 * upto >= least AND 100 * before < least")
    inside = counts.join(found, F.col("g").eqNullSafe(F.col("of")) & (F.shiftright("v", RANGE_BITS) == F.col("at")))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("g", "name").orderBy("v"))
    inside = inside.withColumn("reached", reached).where("100 * reached >= least")
    return inside.groupBy(F.col("g").alias(group)).agg(*(F.min(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in percents))
