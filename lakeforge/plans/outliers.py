"""Transactions with unusual amounts, set aside so that analysts work on clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import money
from lakeforge.operators.layout import shuffle_tasks
from lakeforge.operators.quantiles import exact_quantiles
from lakeforge.plans.transactions import LATEST_TXNS_SQL, current_transactions
from lakeforge.session import fresh_dir, session_conf
from lakeforge.sources.tables import TXN_COLUMNS, read_table


def split_outliers(txns: DataFrame, out_dir: str, width: int = 3) -> None:
    """Write current transactions to ``out_dir`` as two tables, ``part=outliers`` and ``part=clean``.

    A category's usual range reaches ``width`` times the distance between its
    exact quartiles beyond them. Amounts outside are outliers; those on a bound
    and NULL amounts are not. One job writes both tables, so every transaction
    is in exactly one. The ranges are stored first: Spark then sees that they are
    few and sends them to the transactions, which stay where they are.
    """
    cents = (money(F.col("amount")) * 100).cast("long")
    txns = txns.withColumn("_cents", cents)
    quartiles = exact_quantiles(txns.where("_cents IS NOT NULL"), "category", "_cents", {"q1": 25, "q3": 75})
    reach = (F.col("q3") - F.col("q1")) * width
    bounds = quartiles.select(F.col("category").alias("_of"), (F.col("q1") - reach).alias("_low"), (F.col("q3") + reach).alias("_high"))
    path = fresh_dir(txns.sparkSession, "usual-ranges")
    bounds.write.parquet(path)
    bounds = txns.sparkSession.read.schema(bounds.schema).parquet(path)
    split = txns.join(bounds, F.col("category").eqNullSafe(F.col("_of")), "left")
    outside = F.coalesce((F.col("_cents") < F.col("_low")) | (F.col("_cents") > F.col("_high")), F.lit(False))
    limits = [(F.col(c).cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias(n) for c, n in (("_low", "low_bound"), ("_high", "high_bound"))]
    parts = split.select(*TXN_COLUMNS, *limits, F.when(outside, "outliers").otherwise("clean").alias("part"))
    parts.write.mode("overwrite").partitionBy("part").parquet(out_dir)


def txn_amount_outliers(spark: SparkSession, data_dir: str, width: int = 3, out_dir: str | None = None) -> DataFrame:
    """Current transactions whose amount lies far outside the usual range of their category.

    All others are written beside them as the clean table; see :func:`split_outliers`.
    """
    out = out_dir or fresh_dir(spark, "txn-outliers")
    txns = read_table(spark, data_dir, "txns")
    current = current_transactions(txns)
    with session_conf(spark, spark__sql__shuffle__partitions=str(shuffle_tasks(txns))):  # a task sorts no more of a larger table
        split_outliers(current, out, width)
    found = spark.read.parquet(out).where("part = 'outliers'")
    return found.select("txnno", "custno", "category", F.col("amount").cast("decimal(38,2)").alias("amount"), "low_bound", "high_bound")


TXN_AMOUNT_OUTLIERS_SQL = f"""
    WITH t AS (SELECT txnno, custno, category, amount::DECIMAL(18,2) AS amount FROM ({LATEST_TXNS_SQL}) WHERE amount IS NOT NULL),
    r AS (SELECT *, count(*) OVER (PARTITION BY category ORDER BY amount) AS upto, count(*) OVER (PARTITION BY category) AS n FROM t),
    q AS (SELECT category, min(amount) FILTER (WHERE 4 * upto >= n) AS q1, min(amount) FILTER (WHERE 4 * upto >= 3 * n) AS q3
          FROM r GROUP BY category)
    SELECT txnno, custno, t.category, amount::DECIMAL(38,2) AS amount, (q1 - 3 * (q3 - q1))::DECIMAL(38,2) AS low_bound,
           (q3 + 3 * (q3 - q1))::DECIMAL(38,2) AS high_bound
    FROM t JOIN q ON t.category IS NOT DISTINCT FROM q.category
    WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)
"""
