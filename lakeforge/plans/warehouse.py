"""Warehouse table maintenance over the order and customer tables.

These jobs show the life cycle of catalog tables: create as select, bucketed
declarations loaded by overwrite, partitioned tables whose partitions are
dropped, appended and overwritten one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import unique_name
from lakeforge.sinks import catalog
from lakeforge.sources.tables import read_table

ORDER_COLUMNS = "o_orderkey, o_custkey, o_totalprice, o_orderdate, o_orderpriority"


def order_status_partition_reload(
    spark: SparkSession, data_dir: str, reload_status: str = "F", overwrite_status: str = "O", name: str | None = None
) -> DataFrame:
    """Orders in a table partitioned by status, with partitions reloaded individually.

    The table is saved partitioned by ``o_orderstatus``; partition
    ``reload_status`` is dropped and appended again from the source, and
    partition ``overwrite_status`` is replaced by a dynamic partition
    overwrite that leaves every other partition alone. The table read back
    holds every order once.
    """
    name = name or unique_name("orders_by_status")
    src = unique_name("orders_src")
    read_table(spark, data_dir, "orders").createOrReplaceTempView(src)
    catalog.save_table(spark.table(src), name, partition_by=["o_orderstatus"])
    catalog.drop_partition(spark, name, "o_orderstatus", reload_status)
    catalog.append_partition(
        spark, name, "o_orderstatus", reload_status,
        f"SELECT {ORDER_COLUMNS} FROM {src} WHERE o_orderstatus = '{reload_status}'",
    )
    catalog.overwrite_partitions(
        spark, name, "o_orderstatus",
        f"SELECT {ORDER_COLUMNS}, o_orderstatus FROM {src} WHERE o_orderstatus = '{overwrite_status}'",
    )
    return spark.table(name)


def segment_summary_tables(spark: SparkSession, data_dir: str, buckets: int = 4, name: str | None = None) -> DataFrame:
    """Customer counts and balances per market segment, via CTAS and a bucketed table.

    The summary is created as a table from a query, then loaded with
    ``INSERT OVERWRITE`` into a table declared with ``CLUSTERED BY`` on the
    segment. The bucketed table is returned.
    """
    name = name or unique_name("segment_summary")
    src = unique_name("customer_src")
    read_table(spark, data_dir, "customer").createOrReplaceTempView(src)
    catalog.create_table_as(
        spark,
        f"{name}_ctas",
        f"SELECT c_mktsegment AS segment, count(*) AS customers, "
        f"CAST(sum(CAST(c_acctbal AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS balance FROM {src} GROUP BY c_mktsegment",
    )
    catalog.create_bucketed_table(
        spark, name, "segment STRING, customers BIGINT, balance DECIMAL(38,2)", "segment", buckets
    )
    catalog.insert_overwrite(spark, name, f"SELECT segment, customers, balance FROM {name}_ctas")
    return spark.table(name)


ORDER_STATUS_PARTITION_RELOAD_SQL = f"SELECT {ORDER_COLUMNS}, o_orderstatus FROM orders"
SEGMENT_SUMMARY_TABLES_SQL = """
    SELECT c_mktsegment AS segment, count(*)::BIGINT AS customers,
           sum(c_acctbal::DECIMAL(18,2))::DECIMAL(38,2) AS balance
    FROM customer GROUP BY c_mktsegment
"""
