"""Column-level operators: renaming, laying a schema over rows by position, constant tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ColumnClashError(ValueError):
    """A rename would give two columns the same name."""


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name every column by position (the frame must have exactly ``len(names)`` columns)."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename some columns; absent names are ignored, and a clash with a kept column is refused."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    result = [present.get(c, c) for c in df.columns]
    dupes = sorted({c for c in result if result.count(c) > 1})
    if dupes:
        raise ColumnClashError(f"renaming would duplicate column names: {', '.join(dupes)}")
    return df.withColumnsRenamed(present)


def apply_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Lay a target schema over the columns by position: rename and cast in one projection.

    Values that do not convert to the target type become NULL instead of failing.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if len(target.fields) > len(df.columns):
        raise ValueError(f"schema has {len(target.fields)} fields, the frame {len(df.columns)} columns")
    return df.select(
        *[F.col(c).try_cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    )


def tag_source(df: DataFrame, value: str, column: str = "srcsystem") -> DataFrame:
    """Add a constant column naming where the rows came from."""
    return df.withColumn(column, F.lit(value))
