"""Catalog tables: managed, partitioned, bucketed and external tables, and their loads.

Tables are data-source tables (``USING parquet`` / ``USING csv``), which work
with or without a Hive metastore. Partition overwrites that must keep the
partitions not being loaded run with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import session_conf


def save_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Create or replace a managed table, optionally one directory per partition value."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: str, fmt: str = "parquet") -> None:
    """``CREATE TABLE ... AS SELECT``: a new table from a query."""
    spark.sql(f"CREATE TABLE {name} USING {fmt} AS {query}")


def create_bucketed_table(spark: SparkSession, name: str, columns: str, key: str, buckets: int, fmt: str = "parquet") -> None:
    """Declare a table hashed into ``buckets`` buckets on ``key`` (created if absent)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    )


def insert_overwrite(spark: SparkSession, name: str, query: str) -> None:
    """Replace a table's rows with a query result, cast to the table's column types."""
    spark.sql(f"INSERT OVERWRITE TABLE {name} {query}")


def overwrite_partitions(spark: SparkSession, name: str, partition_col: str, query: str) -> None:
    """Replace only the partitions present in the query result; others keep their rows."""
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col}) {query}")


def append_partition(spark: SparkSession, name: str, partition_col: str, value: str, query: str) -> None:
    """Append rows to one partition (``INSERT INTO ... PARTITION (col = value)``)."""
    spark.sql(f"INSERT INTO TABLE {name} PARTITION ({partition_col} = '{value}') {query}")


def drop_partition(spark: SparkSession, name: str, partition_col: str, value: str) -> None:
    """Remove one partition before a reload (its files go for managed tables)."""
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_col} = '{value}')")
