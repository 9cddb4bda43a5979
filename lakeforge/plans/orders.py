"""Order analytics over the star-schema tables (orders, customer, nation, lineitem)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources.tables import read_table


def nation_segment_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order date and exact order total per (nation, market segment).

    Orders without a customer key are dropped; orders whose customer or nation is
    missing still count, under a NULL nation or segment. Orders are first reduced
    to one row per customer (map-side combined, so a very active customer is not
    a hot spot), then joined to the customer and nation dimensions. Spark
    broadcasts either only when its measured size allows.
    """
    orders = read_table(spark, data_dir, "orders").where(F.col("o_custkey").isNotNull())
    per_customer = orders.groupBy("o_custkey").agg(
        F.max(F.col("o_orderdate").cast("date")).alias("last_order_date"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("amount"),
    )
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    with_customer = per_customer.join(customer, per_customer.o_custkey == customer.c_custkey, "left")
    enriched = with_customer.join(nation, with_customer.c_nationkey == nation.n_nationkey, "left")
    return enriched.groupBy(F.upper("n_name").alias("nation"), F.col("c_mktsegment").alias("segment")).agg(
        F.max("last_order_date").alias("last_order_date"),
        F.sum("amount").cast("double").alias("total_amount"),
    )


def order_qty_zeros_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, quantity codes (``floor(qty) % 5``) sorted ascending with zeros last.

    An order has a handful of lines, so collecting its codes is bounded by the
    order, not by the table. NULL quantities have no code; an order of only such
    lines keeps its row with an empty list.
    """
    li = read_table(spark, data_dir, "lineitem")
    codes = li.groupBy("l_orderkey").agg(
        F.collect_list((F.floor("l_quantity") % 5).cast("int")).alias("c")
    )
    return codes.select("l_orderkey", zeros_last(F.col("c")).alias("codes"))


def zeros_last(values):
    """Ascending order of the non-zero values followed by every zero."""
    return F.concat(
        F.array_sort(F.filter(values, lambda x: x != 0)),
        F.filter(values, lambda x: x == 0),
    )


NATION_SEGMENT_LAST_ORDER_SQL = """
    SELECT upper(n_name) AS nation, c_mktsegment AS segment,
           max(CAST(o_orderdate AS DATE)) AS last_order_date,
           CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    WHERE o_custkey IS NOT NULL
    GROUP BY 1, 2
"""
ORDER_QTY_ZEROS_LAST_SQL = """
    SELECT l_orderkey,
           list_concat(list_sort(list_filter(c, lambda x: x <> 0)), list_filter(c, lambda x: x = 0)) AS codes
    FROM (SELECT l_orderkey, coalesce(list((floor(l_quantity)::BIGINT % 5)::INT) FILTER (l_quantity IS NOT NULL), []) AS c
          FROM lineitem GROUP BY l_orderkey)
"""
