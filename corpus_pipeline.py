"""Prepare a training corpus from raw documents.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, sources are drawn to target weights, and what is
left is dealt out to shards. Every stage takes ``(spark, docs, data_dir)`` and
returns documents with the same columns, whatever their names; the last adds the
shard. Documents need ``doc_id``, ``text``, ``lang`` and ``source``. Null and empty
texts are clean, unlike all others, and free to draw, so they stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.decontaminate import find_leaks
from lakeforge.llm.minhash import near_duplicates
from lakeforge.llm.mixing import mixed
from lakeforge.llm.sharding import first_map, slot_loads, slot_of
from lakeforge.llm.tables import stored, unused_name
from lakeforge.llm.toxicity import toxicity_scorer

TOXIC_FROM = 0.3
SHARDS = 40
#: Target weights by language, None for all others; the mix takes this part of all tokens.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, None: 0.02}
MIX_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic under the labels of the data folder."""
    score = toxicity_scorer(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    name = unused_name(docs, "score")
    return docs.withColumn(name, score).where(F.col(name) < TOXIC_FROM).drop(name)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row repeats."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    name = unused_name(docs, "text_hash")
    rest = docs.join(copies, "doc_id", "left_anti").withColumn(name, F.xxhash64("text"))
    return rest.dropDuplicates(["doc_id", name]).drop(name)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    name = unused_name(docs, "leaks")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), into=name)
    return found.where(F.size(f"{name}.spans") == 0).drop(name)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the target weights of languages, evenly over their sources, none twice."""
    name = unused_name(docs, "kept_epoch")  # the mix replaces a column "epoch"
    drawn = mixed(docs.withColumnRenamed("epoch", name), ["lang", "source"], {"lang": LANGUAGE_WEIGHTS}, share=MIX_SHARE)
    return drawn.drop("epoch").withColumnRenamed(name, "epoch")


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``shard`` of every document; shards have near equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    slots = stored(first_map(slot_loads(docs.select(slot_of(F.col("doc_id")).alias("slot_id"), size.alias("size")), F.col("size")), SHARDS), "slot-map")
    slot, shard = unused_name(docs, "slot"), unused_name(docs, "dealt")
    slots = slots.select(F.col("slot_id").alias(slot), F.col("shard").alias(shard))
    dealt = docs.withColumn(slot, slot_of(F.col("doc_id"))).join(F.broadcast(slots), slot).drop(slot, "shard")
    return dealt.withColumnRenamed(shard, "shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
