"""Values that change from day to day: the state on a past day, and dated validity periods.

The window functions here see at most one row per key and day, so a key that
holds a large part of all facts does not fill a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_on_days(wanted: DataFrame, history: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """The state of ``history`` in force on every key and day of ``wanted``.

    In force is the row with the latest ``day`` on or before the wanted one.
    Both tables have the ``keys`` and ``day``; repeated rows count once, and of
    different rows of one day the greatest is taken. Returns one row per wanted
    key and day with the other columns of ``history``, NULL before its first
    row. NULL days are left out.
    """
    values = [c for c in history.columns if c not in (*keys, day)]
    known = history.select(*keys, day, F.struct(*values).alias("_state"), F.lit(False).alias("_wanted"))
    asked = wanted.select(*keys, day, F.lit(None).cast(known.schema["_state"].dataType).alias("_state"), F.lit(True).alias("_wanted"))
    points = known.unionByName(asked).where(F.col(day).isNotNull()).groupBy(*keys, day).agg(F.max("_state").alias("_state"), F.max("_wanted").alias("_wanted"))
    latest = F.last("_state", ignorenulls=True).over(Window.partitionBy(*keys).orderBy(day))
    return points.withColumn("_state", latest).where("_wanted").select(*keys, day, "_state.*")


def validity_periods(changes: DataFrame, keys: Sequence[str], day: str, attributes: Sequence[str]) -> DataFrame:
    """One row per period in which a key's ``attributes`` stayed the same.

    ``changes`` has at most one distinct row per key and ``day``. Returns the
    keys and attributes, ``valid_from``, ``valid_to`` (the day before the next
    period, NULL for the last), ``is_current``, and ``seen_days``, the days of
    the rows behind the period, from which it can be built again.
    """
    in_order = Window.partitionBy(*keys).orderBy(day)
    state = F.struct(*attributes)
    rows = changes.select(*keys, day, state.alias("_state")).distinct()
    opens = ~F.col("_state").eqNullSafe(F.lag("_state").over(in_order))
    numbered = rows.withColumn("_opens", opens).withColumn("_period", F.count_if("_opens").over(in_order))
    periods = numbered.groupBy(*keys, "_period").agg(F.max("_state").alias("_state"), F.min(day).alias("valid_from"), F.array_sort(F.collect_set(day)).alias("seen_days"))
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return periods.withColumn("_next", following).select(*keys, "_state.*", "valid_from", F.date_sub("_next", 1).alias("valid_to"), F.col("_next").isNull().alias("is_current"), "seen_days")
