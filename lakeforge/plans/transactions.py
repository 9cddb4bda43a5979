"""Store-transaction analytics over the ``txns`` table.

The table is dirty in known ways: re-sent files repeat rows exactly, corrections
repeat a ``txnno`` with a later ``load_ts``, dates arrive as ``MM-dd-yyyy`` text
(sometimes malformed), and one customer holds a large share of all rows. The
"current" view of the table keeps, per ``txnno``, the latest loaded version.

Aggregations that group on the skewed customer key are written so that Spark
combines them map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.parsing import money, money_sum, number_or_null, strict_integer, us_date, utc_date
from lakeforge.operators.layout import rows_per_partition
from lakeforge.operators.relational import exact_dedup, latest_per_key
from lakeforge.sources.tables import TXN_COLUMNS, read_table, table_path


def current_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txnno``: its latest loaded version (copies collapse)."""
    return latest_per_key(txns, ["txnno"], "load_ts").select(*TXN_COLUMNS)


def normalised_state(c: str = "state"):
    """Store state trimmed and upper-cased; NULL stays NULL (its own group)."""
    return F.upper(F.trim(F.col(c)))


def txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of transaction rows, repeats and corrections included."""
    return read_table(spark, data_dir, "txns").agg(F.count(F.lit(1)).alias("rows"))


def txn_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct customers that transacted (NULL ignored)."""
    return read_table(spark, data_dir, "txns").agg(F.count_distinct("custno").alias("customers"))


def txn_amount_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of all non-NULL amounts, repeats included."""
    t = read_table(spark, data_dir, "txns")
    return t.agg(
        F.sum("amount").alias("total"),
        F.count("amount").alias("n"),
    ).select("total", "n", (F.col("total") / F.nullif(F.col("n"), F.lit(0))).alias("mean"))


def txn_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction number: latest ``load_ts`` wins."""
    return current_transactions(read_table(spark, data_dir, "txns"))


def txn_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact repeated rows (re-sent files); corrections stay separate."""
    return exact_dedup(read_table(spark, data_dir, "txns"))


def txn_state_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales per (state, category): transactions, distinct customers, amount.

    The distinct-customer count is done in two aggregation steps, first per
    (state, category, customer) and then per (state, category), so that the hot
    customer is reduced map-side and no row is replicated for the distinct count.
    """
    cur = current_transactions(read_table(spark, data_dir, "txns"))
    per_cust = (
        cur.select(normalised_state().alias("state"), "category", "custno", money(F.col("amount")).alias("amt"))
        .groupBy("state", "category", "custno")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))
    )
    return per_cust.groupBy("state", "category").agg(
        F.sum("n").alias("txn_count"),
        F.count("custno").alias("customers"),
        F.sum("amt").cast("decimal(38,2)").alias("total_amount"),
    )


def txn_top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest current spend (ties to the smaller id)."""
    cur = current_transactions(read_table(spark, data_dir, "txns")).where(F.col("amount").isNotNull())
    totals = cur.groupBy("custno").agg(money_sum(F.col("amount")).alias("total_amount"))
    top = totals.orderBy(F.col("total_amount").desc(), F.col("custno").asc()).limit(k)
    # k rows only: numbering them needs no partitioning.
    w = Window.orderBy(F.col("total_amount").desc(), F.col("custno").asc())
    return top.select(F.row_number().over(w).alias("rank"), "custno", "total_amount")


def txn_rank_per_state(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per state as stored, the ``n`` current transactions with the largest amounts.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per state in every
    partition before the shuffle, so a dominant state costs no more than others.
    """
    cur = current_transactions(read_table(spark, data_dir, "txns"))
    w = Window.partitionBy("state").orderBy(F.col("amount").desc_nulls_last(), F.col("txnno").asc())
    return (
        cur.select("state", "txnno", "amount", F.row_number().over(w).alias("row_num"))
        .where(F.col("row_num") <= n)
        .select("state", "row_num", "txnno", "amount")
    )


def txn_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by (txnno, load_ts): a repeatable preview."""
    t = read_table(spark, data_dir, "txns")
    return t.orderBy("txnno", "load_ts").limit(n)


def txn_customer_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current spend per (customer, business day); invalid dates form the NULL day."""
    cur = current_transactions(read_table(spark, data_dir, "txns"))
    return cur.groupBy("custno", us_date(F.col("txndate")).alias("txn_day")).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum(F.col("amount")).alias("total_amount")
    )


def txn_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing more than a day after their business date, per landing day (UTC)."""
    t = read_table(spark, data_dir, "txns")
    d = t.select(us_date(F.col("txndate")).alias("day"), utc_date(F.col("load_ts")).alias("load_date"))
    late = d.where(F.col("day").isNotNull()).select(
        "load_date", F.datediff("load_date", "day").alias("lateness")
    ).where(F.col("lateness") > 1)
    return late.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lateness").cast("int").alias("max_lateness_days")
    )


def txn_spendby_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment kind trimmed and lower-cased (NULL or empty as 'unknown'), rows per kind."""
    t = read_table(spark, data_dir, "txns")
    kind = F.coalesce(F.nullif(F.lower(F.trim(F.col("spendby"))), F.lit("")), F.lit("unknown"))
    return t.groupBy(kind.alias("spendby")).agg(F.count(F.lit(1)).alias("rows"))


def txn_approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per state (HyperLogLog++), with exact row counts."""
    t = read_table(spark, data_dir, "txns")
    return t.groupBy("state").agg(
        F.approx_count_distinct("custno", rsd).alias("approx_customers"), F.count(F.lit(1)).alias("rows")
    )


def txn_category_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of amount per category, with exact counts."""
    t = read_table(spark, data_dir, "txns").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return t.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def txn_amount_summary(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, sample stddev, min and max of amounts, plus approximate quartiles."""
    t = read_table(spark, data_dir, "txns").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return t.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
        F.min("amount").alias("min"),
        q.alias("_q"),
        F.max("amount").alias("max"),
    ).select(
        "count", "mean", "stddev", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def txn_partition_counts(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Spread the table round-robin over ``partitions`` partitions and count rows in each."""
    return rows_per_partition(read_table(spark, data_dir, "txns").select("txnno"), partitions)


def state_rows_and_customers(txns: DataFrame) -> DataFrame:
    """Rows and distinct customers per state as stored (NULL is a group)."""
    per_cust = txns.groupBy("state", "custno").agg(F.count(F.lit(1)).alias("n"))
    return per_cust.groupBy("state").agg(F.sum("n").alias("rows"), F.count("custno").alias("customers"))


def txn_sql_on_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers per state, in SQL directly over the Parquet path."""
    path = table_path(data_dir, "txns").replace("`", "``")
    return spark.sql(
        f"""
        SELECT state, CAST(sum(n) AS BIGINT) AS rows, count(custno) AS customers
        FROM (SELECT state, custno, count(*) AS n FROM parquet.`{path}` GROUP BY state, custno)
        GROUP BY state
        """
    )


# DuckDB statements stating what the queries above return, used as tests.
LATEST_TXNS_SQL = """
    SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY txnno ORDER BY load_ts DESC) = 1
"""
TXN_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM txns"
TXN_DISTINCT_CUSTOMERS_SQL = "SELECT count(DISTINCT custno)::BIGINT AS customers FROM txns"
TXN_AMOUNT_MEAN_SQL = """
    SELECT sum(amount) AS total, count(amount)::BIGINT AS n, sum(amount) / nullif(count(amount), 0) AS mean FROM txns
"""
TXN_LATEST_VERSION_SQL = LATEST_TXNS_SQL
TXN_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM txns"
TXN_STATE_CATEGORY_TOTALS_SQL = f"""
    SELECT upper(trim(state)) AS state, category, count(*)::BIGINT AS txn_count,
           count(DISTINCT custno)::BIGINT AS customers,
           sum(amount::DECIMAL(18,2))::DECIMAL(38,2) AS total_amount
    FROM ({LATEST_TXNS_SQL}) GROUP BY 1, 2
"""
TXN_TOP_CUSTOMERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_amount DESC, custno)::INT AS rank, custno, total_amount
    FROM (SELECT custno, sum(amount::DECIMAL(18,2))::DECIMAL(38,2) AS total_amount
          FROM ({LATEST_TXNS_SQL}) WHERE amount IS NOT NULL GROUP BY custno)
    ORDER BY total_amount DESC, custno LIMIT 10
"""
TXN_RANK_PER_STATE_SQL = f"""
    SELECT state, row_num::INT AS row_num, txnno, amount FROM (
      SELECT state, txnno, amount,
             row_number() OVER (PARTITION BY state ORDER BY amount DESC NULLS LAST, txnno) AS row_num
      FROM ({LATEST_TXNS_SQL})) WHERE row_num <= 3
"""
TXN_PREVIEW_SQL = "SELECT * FROM txns ORDER BY txnno, load_ts LIMIT 20"
TXN_CUSTOMER_DAILY_SPEND_SQL = f"""
    SELECT custno, try_strptime(txndate, '%m-%d-%Y')::DATE AS txn_day, count(*)::BIGINT AS txn_count,
           sum(amount::DECIMAL(18,2))::DECIMAL(38,2) AS total_amount
    FROM ({LATEST_TXNS_SQL}) GROUP BY 1, 2
"""
TXN_LATE_ROWS_SQL = """
    SELECT load_date, count(*)::BIGINT AS late_rows, max(lateness)::INT AS max_lateness_days FROM (
      SELECT (timezone('UTC', load_ts))::DATE AS load_date,
             date_diff('day', try_strptime(txndate, '%m-%d-%Y')::DATE, (timezone('UTC', load_ts))::DATE) AS lateness
      FROM txns WHERE try_strptime(txndate, '%m-%d-%Y') IS NOT NULL)
    WHERE lateness > 1 GROUP BY 1
"""
TXN_SPENDBY_STANDARDISE_SQL = """
    SELECT coalesce(nullif(lower(trim(spendby, ' ')), ''), 'unknown') AS spendby, count(*)::BIGINT AS rows
    FROM txns GROUP BY 1
"""
TXN_SQL_ON_FILES_SQL = """
    SELECT state, count(*)::BIGINT AS rows, count(DISTINCT custno)::BIGINT AS customers FROM txns GROUP BY state
"""


def txn_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day of the current version: transactions corrected after landing and the net change.

    A transaction is corrected when a later-loaded version carries another
    amount than the first-loaded one. Versions are reduced per transaction
    with a grouped aggregate (first and last amount by load time), combined
    map-side; the net change is the exact sum of last minus first amounts.
    """
    t = read_table(spark, data_dir, "txns")
    per_txn = t.groupBy("txnno").agg(
        F.min_by("amount", "load_ts").alias("first_amount"),
        F.max_by("amount", "load_ts").alias("last_amount"),
        F.max_by("txndate", "load_ts").alias("txndate"),
    )
    corrected = per_txn.where(~F.col("first_amount").eqNullSafe(F.col("last_amount")))
    return corrected.groupBy(us_date(F.col("txndate")).alias("txn_day")).agg(
        F.count(F.lit(1)).alias("corrected_txns"),
        F.sum(money(F.col("last_amount")) - money(F.col("first_amount"))).cast("decimal(38,2)").alias("net_change"),
    )


def state_amounts_from_export(spark: SparkSession, path: str, threshold: float = 100.0) -> DataFrame:
    """From a wide headerless CSV export of transactions, fields 0, 3 and 7 typed by position.

    Only the three fields are projected, so the CSV reader parses no more
    than it needs. Quoted values may hold line breaks, so each file is one task.
    Empty or non-numeric text is NULL; rows whose amount is not above
    ``threshold`` (or is NULL) are dropped.
    """
    raw = spark.read.option("multiLine", True).csv(path)
    picked = raw.select(
        strict_integer(F.col("_c0"), "bigint").alias("txnno"),
        number_or_null(F.col("_c3"), "float", trim=False).alias("amount"),
        F.nullif(F.col("_c7"), F.lit("")).alias("state"),
    )
    return picked.where(F.col("amount") > F.lit(threshold))


TXN_STATE_AMOUNTS_SQL = "SELECT txnno, amount::FLOAT AS amount, nullif(state, '') AS state FROM txns WHERE amount::FLOAT > 100"
TXN_CORRECTION_REPORT_SQL = """
    WITH v AS (SELECT txnno, arg_min_null(amount, load_ts) AS first_amount, arg_max_null(amount, load_ts) AS last_amount,
                      arg_max_null(txndate, load_ts) AS txndate
               FROM txns GROUP BY txnno)
    SELECT try_strptime(txndate, '%m-%d-%Y')::DATE AS txn_day, count(*)::BIGINT AS corrected_txns,
           sum(last_amount::DECIMAL(18,2) - first_amount::DECIMAL(18,2))::DECIMAL(38,2) AS net_change
    FROM v WHERE first_amount IS DISTINCT FROM last_amount GROUP BY 1
"""
