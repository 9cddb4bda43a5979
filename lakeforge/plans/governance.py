"""Personal data: which columns hold it, and releases in which nobody can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lakeforge.operators.relational import unpivot_rows
from lakeforge.plans.customers import current_customers
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

RAW_TABLES = ["txns", "cust_updates", "city_lookup", "cust_feed_lines", "quote_lines", "stock_feed_lines", "book_xml", "contact_profiles"]
# Patterns of each kind of personal data, found anywhere in a value. Only the
# characters next to the '@' are matched, so long texts without one stay cheap.
KINDS = {
    "phone": r"[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|[0-9]{10}",
    "id_number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "email": r"[^\s@]@[^\s@]+\.[^\s@]",
}


def tag_columns(table: DataFrame, name: str) -> DataFrame:
    """The kinds of personal data in every text column and list of texts of a table, in one pass over it.

    The scan is made from the table's schema, so a new column is covered at
    once. Returns one row per column and kind that occurs.
    """

    def holds(field, pattern: str) -> Column:
        column = F.col(f"`{field.name}`")
        return F.exists(column, lambda x: x.rlike(pattern)) if isinstance(field.dataType, ArrayType) else column.rlike(pattern)

    texts = [f for f in table.schema.fields if f.dataType == StringType() or (isinstance(f.dataType, ArrayType) and f.dataType.elementType == StringType())]
    scans = [(i, field, kind) for i, field in enumerate(texts) for kind in KINDS]
    figures = [F.count(F.col(f"`{f.name}`")).alias(f"filled_{i}") for i, f in enumerate(texts)]
    figures += [F.count_if(holds(f, KINDS[kind])).alias(f"{kind}_{i}") for i, f, kind in scans]
    if not figures:
        return table.sparkSession.createDataFrame([], "table_name string, column_name string, kind string, filled_rows long, matching_rows long, match_share double")
    counted = table.agg(*figures)
    rows = unpivot_rows(counted, "scan", {str(n): [F.col(f"filled_{i}"), F.col(f"{kind}_{i}"), F.lit(f.name), F.lit(kind)] for n, (i, f, kind) in enumerate(scans)}, ["filled_rows", "matching_rows", "column_name", "kind"])
    share = F.col("matching_rows") / F.col("filled_rows")
    return rows.where("matching_rows > 0").select(F.lit(name).alias("table_name"), "column_name", "kind", "filled_rows", "matching_rows", share.alias("match_share"))


def pii_column_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw tables that hold phone numbers, id numbers or e-mail addresses, with the share of their rows."""
    return reduce(DataFrame.unionByName, [tag_columns(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def release_groups(customers: DataFrame, k: int) -> DataFrame:
    """Customers with as much of ``city`` and ``age_from`` as at least ``k`` of them share.

    First both are kept where ``k`` customers share them, then among the rest
    only the age, then neither; ``released`` is false for those left over. Only
    counts per city and age decide, so no group passes through one task.
    """
    pairs = customers.groupBy(F.col("city").alias("_city"), F.col("age_from").alias("_age")).agg(F.count("*").alias("_both"))
    rare = F.when(F.col("_both") < k, F.col("_both")).otherwise(0)
    pairs = pairs.withColumn("_same_age", F.sum(rare).over(Window.partitionBy("_age")))
    left = pairs.where((F.col("_both") < k) & (F.col("_same_age") < k)).agg(F.sum("_both")).first()[0] or 0
    both, age = F.col("_both") >= k, F.col("_same_age") >= k
    rows = customers.join(pairs, F.col("city").eqNullSafe(F.col("_city")) & F.col("age_from").eqNullSafe(F.col("_age")))
    return rows.select(F.when(both, F.col("city")).alias("city"), F.when(both | age, F.col("age_from")).alias("age_from"), "transactamt", (both | age | F.lit(left >= k)).alias("released"))


def customer_anonymous_release(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Customer amounts for outside analysts, where every published city and age stands for at least ``k`` customers.

    Writes ``customers`` and ``held_back`` (how many were not released) under
    ``out_dir``. Nothing is published if a published pair is too rare.
    """
    out = out_dir or fresh_dir(spark, "anonymous")
    customers = current_customers(read_table(spark, data_dir, "cust_updates"))
    customers = customers.select(F.upper(F.trim("city")).alias("city"), (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"), "transactamt")
    rows = release_groups(customers, k)
    released = rows.where("released").drop("released")
    if not released.groupBy("city", "age_from").count().where(F.col("count") < k).isEmpty():
        raise ValueError(f"a published pair of city and age stands for fewer than {k} customers")
    rows.agg(F.count_if(~F.col("released")).alias("customers")).write.mode("overwrite").parquet(f"{out}/held_back")
    released.write.mode("overwrite").parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


CUSTOMER_ANONYMOUS_RELEASE_SQL = """
    WITH c AS (SELECT upper(trim(city, ' ')) AS city, (floor(age / 10) * 10)::INT AS age_from, transactamt
               FROM (SELECT * FROM cust_updates QUALIFY row_number() OVER (PARTITION BY custid ORDER BY upddt DESC) = 1)),
    a AS (SELECT *, count(*) OVER (PARTITION BY city, age_from) AS n1 FROM c),
    b AS (SELECT *, count(*) FILTER (WHERE n1 < 10) OVER (PARTITION BY age_from) AS n2 FROM a),
    d AS (SELECT *, count(*) FILTER (WHERE n1 < 10 AND n2 < 10) OVER () AS n3 FROM b)
    SELECT CASE WHEN n1 >= 10 THEN city END AS city, CASE WHEN n1 >= 10 OR n2 >= 10 THEN age_from END AS age_from, transactamt
    FROM d WHERE n1 >= 10 OR n2 >= 10 OR n3 >= 10
"""
