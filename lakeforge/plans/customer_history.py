"""What customers looked like on a past day: dated history, and transactions enriched with it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.parsing import us_date
from lakeforge.operators.temporal import state_on_days, validity_periods
from lakeforge.plans.transactions import LATEST_TXNS_SQL, current_transactions
from lakeforge.session import cut_lineage, fresh_dir
from lakeforge.sources.tables import read_table

# Attributes whose change opens a new version; running amounts are left out.
TRACKED = ["firstname", "lastname", "city", "age", "createdt"]
HISTORY_COLUMNS = ["custid", *TRACKED, "valid_from", "valid_to", "is_current"]
_STORED_SCHEMA = (
    "custid bigint, firstname string, lastname string, city string, age int, createdt date, "
    "valid_from date, valid_to date, is_current boolean, seen_days array<date>, batch int"
)


def txn_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current transaction with its customer's city and age as they stood on the business date.

    States are looked up once per customer and day, so that a very active
    customer's transactions join by day and spread over many tasks.
    """
    txns = read_table(spark, data_dir, "txns").withColumn("txn_day", us_date(F.col("txndate")))
    changes = read_table(spark, data_dir, "cust_updates")
    states = changes.select(F.col("custid").alias("custno"), F.col("upddt").alias("txn_day"), F.col("city").alias("home_city"), "age")
    states = state_on_days(txns, states, ["custno"], "txn_day")
    current = current_transactions(txns).withColumn("txn_day", us_date(F.col("txndate")))
    same = F.lower(F.trim("city")) == F.lower(F.trim("home_city"))
    at_home = F.when(F.col("home_city").isNotNull(), F.coalesce(same, F.lit(False)))
    return current.join(states, ["custno", "txn_day"], "left").select("txnno", "custno", "txn_day", "amount", "city", "home_city", "age", at_home.alias("at_home"))


def _stored_history(spark: SparkSession, target: str) -> DataFrame:
    """The latest stored versions of every customer, with their batch; no rows before the first load."""
    try:
        stored = spark.read.schema(_STORED_SCHEMA).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED_SCHEMA)
    latest = F.max("batch").over(Window.partitionBy("custid"))
    return stored.withColumn("_latest", latest).where("batch = _latest").drop("_latest")


def merge_change_days(spark: SparkSession, target: str, changes: DataFrame) -> None:
    """Merge customer changes of any days, late ones included, into the history stored at ``target``.

    Only customers with a change day that the history has not seen are written
    again, as one new batch that replaces their earlier versions; a day loaded
    twice writes nothing. All versions of a customer are in one file, so a load
    that stopped midway is completed by running it again.
    """
    stored = _stored_history(spark, target)
    seen = stored.select("custid", F.explode("seen_days").alias("upddt"), *TRACKED)
    rows = changes.select("custid", "upddt", *TRACKED).distinct()
    fresh = cut_lineage(rows.join(seen.select("custid", "upddt"), ["custid", "upddt"], "left_anti"))
    if fresh.isEmpty():
        return
    last = stored.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    known = seen.join(fresh.select("custid").distinct(), "custid", "left_semi")
    versions = validity_periods(fresh.unionByName(known), ["custid"], "upddt", TRACKED)
    versions.withColumn("batch", F.lit(last + 1)).write.mode("append").partitionBy("batch").parquet(target)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """One row per customer and version."""
    return _stored_history(spark, target).select(*HISTORY_COLUMNS)


def cust_change_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Dated versions of every customer's attributes.

    The last day and one from the middle are held back from the first load and
    merged into the stored history afterwards, as a new and a late day.
    """
    out = target or fresh_dir(spark, "cust-history")
    changes = read_table(spark, data_dir, "cust_updates")
    first, last = changes.agg(F.min("upddt"), F.max("upddt")).first()
    if first is None:
        return read_history(spark, out)
    later = F.col("upddt").isin(last, first + (last - first) // 2)
    merge_change_days(spark, out, changes.where(~later))
    merge_change_days(spark, out, changes.where(later))
    return read_history(spark, out)


TXN_ENRICH_ASOF_SQL = f"""
    WITH t AS (SELECT *, try_strptime(txndate, '%m-%d-%Y')::DATE AS txn_day FROM ({LATEST_TXNS_SQL})),
    u AS (SELECT DISTINCT custid, upddt, city AS home_city, age FROM cust_updates)
    SELECT txnno, custno, txn_day, amount, t.city, home_city, u.age,
           lower(trim(t.city, ' ')) = lower(trim(home_city, ' ')) AS at_home
    FROM t ASOF LEFT JOIN u ON t.custno = u.custid AND t.txn_day >= u.upddt
"""
CUST_CHANGE_HISTORY_SQL = """
    WITH r AS (SELECT DISTINCT custid, upddt, firstname, lastname, city, age, createdt FROM cust_updates),
    o AS (SELECT *, row_number() OVER w = 1 OR firstname IS DISTINCT FROM lag(firstname) OVER w
                 OR lastname IS DISTINCT FROM lag(lastname) OVER w OR city IS DISTINCT FROM lag(city) OVER w
                 OR age IS DISTINCT FROM lag(age) OVER w OR createdt IS DISTINCT FROM lag(createdt) OVER w AS opens
          FROM r WINDOW w AS (PARTITION BY custid ORDER BY upddt)),
    v AS (SELECT *, lead(upddt) OVER (PARTITION BY custid ORDER BY upddt) AS following FROM o WHERE opens)
    SELECT custid, firstname, lastname, city, age, createdt, upddt AS valid_from,
           (following - INTERVAL 1 DAY)::DATE AS valid_to, following IS NULL AS is_current FROM v
"""
