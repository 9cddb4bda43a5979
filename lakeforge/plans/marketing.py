"""Customer segments and products bought together, from the current transactions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.parsing import money_sum, us_date
from lakeforge.plans.transactions import LATEST_TXNS_SQL, current_transactions
from lakeforge.session import cut_lineage, fresh_dir
from lakeforge.sources.tables import read_table

SEGMENTS = 5
# Starts of the clustering; the one with the least squared distances is kept.
SEEDS = (1, 2, 3)
# Products of a basket that are paired in one task.
BLOCK_PRODUCTS = 64


def spending_behaviour(txns: DataFrame) -> DataFrame:
    """Per customer: number of transactions, total amount, and days since the last purchase of anyone."""
    dated = txns.withColumn("day", us_date(F.col("txndate"))).where("amount IS NOT NULL AND day IS NOT NULL")
    spent = cut_lineage(dated.groupBy("custno").agg(F.count("*").alias("txn_count"), money_sum(F.col("amount")).alias("total_amount"), F.max("day").alias("day")))
    latest = spent.agg(F.max("day")).first()[0]
    return spent.withColumn("recency_days", F.datediff(F.lit(latest), "day")).drop("day")


def _features(behaviour: DataFrame) -> DataFrame:
    total = F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))
    return behaviour.withColumns({"_recency": F.col("recency_days").cast("double"), "_count": F.log("txn_count"), "_total": F.log1p(total)})


def learn_segments(behaviour: DataFrame) -> PipelineModel:
    """A model that scales a customer's behaviour and finds the nearest of five centres."""
    rows = _features(behaviour)
    prepare = [VectorAssembler(inputCols=["_recency", "_count", "_total"], outputCol="_raw"), StandardScaler(withMean=True, inputCol="_raw", outputCol="_scaled")]
    scaler = Pipeline(stages=prepare).fit(rows)
    scaled = scaler.transform(rows).select("_scaled").persist()
    fits = [KMeans(k=SEGMENTS, featuresCol="_scaled", predictionCol="segment", maxIter=100, tol=1e-6, seed=seed).fit(scaled) for seed in SEEDS]
    scaled.unpersist()
    return PipelineModel([*scaler.stages, min(fits, key=lambda m: m.summary.trainingCost)])


def assign_segments(model: PipelineModel, behaviour: DataFrame) -> DataFrame:
    """The segment of every customer, also of those that the model has not seen."""
    return model.transform(_features(behaviour)).select("custno", "txn_count", "total_amount", "recency_days", "segment")


def customer_spend_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five customer segments by spending; writes ``model`` and the table ``segments`` under ``out_dir``."""
    out = out_dir or fresh_dir(spark, "spend-segments")
    behaviour = spending_behaviour(current_transactions(read_table(spark, data_dir, "txns")))
    if behaviour.isEmpty():
        return behaviour.select("custno", "txn_count", "total_amount", "recency_days", F.lit(None).cast("int").alias("segment"))
    model = learn_segments(behaviour)
    model.write().overwrite().save(f"{out}/model")
    assign_segments(model, behaviour).write.mode("overwrite").parquet(f"{out}/segments")
    return spark.read.parquet(f"{out}/segments")


def product_pairs(baskets: DataFrame, basket: list[str], block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many baskets hold each pair of products: ``product_a``, ``product_b``, ``baskets``.

    ``baskets`` has one row per basket and distinct ``product``. The products of
    a large basket are dealt to blocks, and each two blocks meet in a task of
    their own, so no basket is paired in one task.
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy(*basket)) / block_products)
    dealt = baskets.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("product"), F.col("_blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    left = dealt.select(*basket, F.col("product").alias("product_a"), F.col("_own").alias("_row"), others.alias("_column"))
    right = dealt.select(*basket, F.col("product").alias("product_b"), others.alias("_row"), F.col("_own").alias("_column"))
    pairs = left.join(right, [*basket, "_row", "_column"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy on the same day: shared baskets, confidence both ways, and lift."""
    txns = current_transactions(read_table(spark, data_dir, "txns")).where("amount > 0")
    items = txns.select("custno", us_date(F.col("txndate")).alias("day"), "product").where("day IS NOT NULL").distinct()
    items = cut_lineage(items)
    total = items.select("custno", "day").distinct().count()
    single = items.groupBy("product").agg(F.count("*").cast("double").alias("n"))
    pairs = product_pairs(items, ["custno", "day"])
    pairs = pairs.join(single.toDF("product_a", "n_a"), "product_a").join(single.toDF("product_b", "n_b"), "product_b")
    return pairs.select(
        "product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("confidence_ab"), (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


SPENDING_BEHAVIOUR_SQL = f"""
    WITH t AS (SELECT custno, amount::DECIMAL(18,2) AS amount, try_strptime(txndate, '%m-%d-%Y')::DATE AS day FROM ({LATEST_TXNS_SQL})),
    v AS (SELECT * FROM t WHERE amount IS NOT NULL AND day IS NOT NULL)
    SELECT custno, count(*)::BIGINT AS txn_count, sum(amount)::DECIMAL(38,2) AS total_amount,
           date_diff('day', max(day), (SELECT max(day) FROM v))::INT AS recency_days FROM v GROUP BY custno
"""
PRODUCT_AFFINITY_PAIRS_SQL = f"""
    WITH i AS (SELECT DISTINCT custno, try_strptime(txndate, '%m-%d-%Y')::DATE AS day, product FROM ({LATEST_TXNS_SQL})
               WHERE amount > 0 AND try_strptime(txndate, '%m-%d-%Y') IS NOT NULL),
    s AS (SELECT product, count(*) AS n FROM i GROUP BY product),
    b AS (SELECT count(*) AS n FROM (SELECT DISTINCT custno, day FROM i)),
    p AS (SELECT x.product AS product_a, y.product AS product_b, count(*)::BIGINT AS baskets
          FROM i x JOIN i y ON x.custno = y.custno AND x.day = y.day AND x.product < y.product GROUP BY 1, 2)
    SELECT product_a, product_b, baskets, baskets / sa.n AS confidence_ab, baskets / sb.n AS confidence_ba,
           baskets::DOUBLE * b.n / (sa.n::DOUBLE * sb.n) AS lift
    FROM p JOIN s sa ON product_a = sa.product JOIN s sb ON product_b = sb.product, b
"""
