"""Star schema of sales: a fact table of current transactions with keys into customer, product and store dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import us_date
from lakeforge.operators.temporal import state_on_days
from lakeforge.plans.customer_history import TRACKED, merge_change_days, read_history
from lakeforge.plans.transactions import LATEST_TXNS_SQL, current_transactions
from lakeforge.session import fresh_dir
from lakeforge.sinks.files import read_parquet_or_empty
from lakeforge.sources.tables import read_table

FACT_COLUMNS = ["txnno", "txn_day", "customer_key", "product_key", "store_key", "amount"]


def _with_key(rows: DataFrame, dimension: DataFrame, key: str, columns: list[str], how: str) -> DataFrame:
    """Join ``rows`` with the keys of their members; NULL equals NULL."""
    members = dimension.select(key, *[F.col(c).alias(f"_of_{c}") for c in columns])
    same = F.lit(True)
    for c in columns:
        same &= rows[c].eqNullSafe(members[f"_of_{c}"])
    return rows.join(members, same, how).drop(*[f"_of_{c}" for c in columns])


def add_members(members: DataFrame, target: str, key: str, columns: list[str]) -> DataFrame:
    """Add the ``members`` that the dimension at ``target`` lacks and return the whole dimension.

    ``columns`` tell members apart. Known members keep their keys; new ones get
    keys above all stored ones, numbered in parallel and therefore with gaps.
    """
    spark = members.sparkSession
    schema = f"{key} bigint, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
    stored = read_parquet_or_empty(spark, target, schema)
    last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = _with_key(members.dropDuplicates(columns), stored, key, columns, "left_anti")
    new.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias(key), *members.columns).write.mode("append").parquet(target)
    return read_parquet_or_empty(spark, target, schema)


def load_sales_star(txns: DataFrame, changes: DataFrame, target: str) -> DataFrame:
    """Load transactions and customer changes into the star schema at ``target`` and return the facts.

    Customers are looked up by the version in force on the business date; row 0
    of their dimension stands for unknown ones. Loading again adds no members.
    """
    spark = txns.sparkSession
    merge_change_days(spark, f"{target}/customer_history", changes)
    versions = read_history(spark, f"{target}/customer_history").select("custid", "valid_from", *TRACKED)
    customers = add_members(versions, f"{target}/customers", "customer_key", ["custid", "valid_from"])
    if customers.where("customer_key = 0").isEmpty():
        unknown = spark.createDataFrame([(0, *[None] * len(versions.columns))], customers.schema)
        unknown.write.mode("append").parquet(f"{target}/customers")
    facts = current_transactions(txns).withColumn("txn_day", us_date(F.col("txndate")))
    products = add_members(facts.select("category", "product"), f"{target}/products", "product_key", ["category", "product"])
    stores = add_members(facts.select("city", "state"), f"{target}/stores", "store_key", ["city", "state"])
    # A late change can merge two versions, so only those still in the history are looked up.
    keyed = versions.join(customers.select("custid", "valid_from", "customer_key"), ["custid", "valid_from"])
    states = keyed.select(F.col("custid").alias("custno"), F.col("valid_from").alias("txn_day"), "customer_key")
    facts = facts.join(state_on_days(facts, states, ["custno"], "txn_day"), ["custno", "txn_day"], "left")
    facts = _with_key(facts.withColumn("customer_key", F.coalesce("customer_key", F.lit(0))), products, "product_key", ["category", "product"], "left")
    facts = _with_key(facts, stores, "store_key", ["city", "state"], "left").select(*FACT_COLUMNS)
    facts.write.mode("overwrite").parquet(f"{target}/sales")
    return spark.read.schema(facts.schema).parquet(f"{target}/sales")


def sales_star_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current transactions as facts with keys into customer, product and store dimensions, all written for reporting."""
    return load_sales_star(read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "cust_updates"), target or fresh_dir(spark, "sales-star"))


#: What the keys of every fact stand for; the customer by the day on which the version began.
SALES_STAR_MEMBERS_SQL = f"""
    WITH t AS (SELECT *, try_strptime(txndate, '%m-%d-%Y')::DATE AS txn_day FROM ({LATEST_TXNS_SQL})),
    r AS (SELECT DISTINCT custid, upddt, hash(firstname, lastname, city, age, createdt) AS state FROM cust_updates),
    o AS (SELECT *, row_number() OVER w = 1 OR state <> lag(state) OVER w AS opens FROM r WINDOW w AS (PARTITION BY custid ORDER BY upddt)),
    v AS (SELECT custid, upddt AS valid_from FROM o WHERE opens)
    SELECT txnno, txn_day, custid, valid_from, category, product, city, state, amount
    FROM t ASOF LEFT JOIN v ON t.custno = v.custid AND t.txn_day >= v.valid_from
"""
