"""Relational building blocks: deduplication, keep-best, lookups and unpivots.

Each operator is a plain ``DataFrame -> DataFrame`` function. They are written
so that a hot key (one key holding a large share of the rows) never lands in a
single task unreduced: per-key work uses aggregations, which Spark combines
map-side before the shuffle. Only :func:`latest_per_key` and :func:`exact_dedup`,
made for keys and rows with few copies, shuffle first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.layout import deal_out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, by_size: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on the key and ``order_col`` must be equal (copies), so the
    survivor is unambiguous. Rows are dealt out by key before they are sorted: a
    sort ahead of the shuffle would hold a whole input split, however large, and
    save little, as a key has few versions. A larger input is dealt to more
    tasks, unless ``by_size`` is false, which suits rows that come from a shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    dealt = deal_out(df, keys) if by_size else df.repartition(*keys)
    return dealt.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def best_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first row under ``ordering``.

    Implemented as ``min(struct(ordering..., row))`` so that it aggregates
    map-side; a key holding a third of the table is reduced in every partition
    before anything is shuffled. ``ordering`` entries must be ascending sort keys
    (use :func:`nulls_last_key`, :func:`desc_number_key` to build them).
    """
    payload = [c for c in df.columns]
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(ordering)], F.struct(*payload).alias("row"))
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select("_best.row.*")


def nulls_last_key(c: Column) -> list[Column]:
    """Ascending sort key with NULL after every value."""
    return [c.isNull(), c]


def desc_number_key(c: Column, nulls_lowest: bool = True) -> list[Column]:
    """Sort key for a descending numeric order; NULL sorts as the lowest value."""
    return [c.isNull() if nulls_lowest else c.isNotNull(), -c.cast("double")]


def exact_dedup(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows; NULL equals NULL.

    Rows are dealt out before they are compared, so no task holds the different
    rows of a whole input split, and to more tasks for a larger input. Fractions, which Spark normalises first, and
    nested values do not take part in the dealing.
    """
    plain = [f"`{name}`" for name, kind in df.dtypes if kind not in ("float", "double") and "<" not in kind]
    return (deal_out(df, plain) if plain else df).distinct()


def unpivot_rows(df: DataFrame, name_col: str, columns: dict[str, Sequence[Column]], value_names: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-column figures into one row per column.

    ``columns`` maps an output name to the figures (in ``value_names`` order)
    computed for it. The input is expected to be a single aggregated row.
    """
    rows = [
        F.struct(F.lit(name).alias(name_col), *[v.alias(n) for v, n in zip(vals, value_names)])
        for name, vals in columns.items()
    ]
    return df.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
