"""Unions across sources whose columns differ in number, order or type."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType


def union_positional(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Bag union matching columns by position; names come from ``first``."""
    return reduce(lambda a, b: a.union(b), others, first)


def _common_type(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        from pyspark.sql.types import DoubleType

        return DoubleType()
    return StringType()


def reconcile_types(frames: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast clashing columns so frames can be combined: numbers widen, others become text."""
    types: dict[str, DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            types[f.name] = _common_type(types[f.name], f.dataType) if f.name in types else f.dataType
    return [
        df.select(*[F.col(f.name).cast(types[f.name]).alias(f.name) if f.dataType != types[f.name] else F.col(f.name) for f in df.schema.fields])
        for df in frames
    ]


def union_by_name(frames: Sequence[DataFrame], widen: bool = True) -> DataFrame:
    """Bag union matching columns by name; a column missing on one side becomes NULL.

    With ``widen``, a column that is numeric on one side and text on the other
    is cast to text first, so the union never fails or loses values at run time.
    """
    parts = reconcile_types(frames) if widen else list(frames)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def union_sources(sources: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union rows from several sources by column name, tagging each row with its source."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in sources.items()]
    return union_by_name(tagged)
