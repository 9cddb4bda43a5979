"""Relational database sources and sinks over JDBC.

Connections and credentials always come from the caller. Reads can be split
into parallel range queries on a numeric column; a subquery can be pushed to
the database to extract, for example, one day's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to a database table (one connection per written partition)."""
    props = {"batchsize": str(batch_size), **properties}
    df.write.jdbc(url, table, mode="append", properties=props)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when bounds are given."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Run ``query`` in the database and read its result (e.g. one day's changes)."""
    return spark.read.jdbc(url, f"({query}) extract", properties=properties)


def read_relational(spark: SparkSession, table: str, url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """A relational table from a database when ``url`` is given, else from the session catalog."""
    if url:
        return read_table(spark, url, table, properties or {})
    return spark.table(table)
