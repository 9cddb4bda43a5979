"""Registered jobs: every operator applied to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.alignment import aligned_tokens
from lakeforge.llm.chat import perspectives
from lakeforge.llm.decontaminate import find_leaks
from lakeforge.llm.language import language_predictor
from lakeforge.llm.lines import fuzzy_lines
from lakeforge.llm.log_bilinear import log_probabilities
from lakeforge.llm.minhash import near_duplicates
from lakeforge.llm.mixing import mixed, token_count
from lakeforge.llm.packing import packed
from lakeforge.llm.sharding import assign_shards, first_map, slot_loads, slot_of
from lakeforge.llm.tables import stored
from lakeforge.llm.toxicity import toxicity_scorer
from lakeforge.llm.vectors import near_duplicate_vectors
from lakeforge.llm.whitening import whitened

SHARDS = 40
MIX_WEIGHTS = {"lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, None: 0.02}}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A repeatable part of the documents, from 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, sf_dir, "documents")
    predicted = language_predictor(docs.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, predicted.alias("p")).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    score = toxicity_scorer(docs, labels.where(_fold(4) != 2))
    scored = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a log-bilinear model learned from six sevenths of them."""
    docs = _table(spark, sf_dir, "documents")
    scored = log_probabilities(docs, docs.where(F.coalesce(_fold(7) != 2, F.lit(True))))
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by two-word shingles at a Jaccard similarity of 0.8."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and the items."""
    found = find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "leaks.n_words",
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("leaks.items")), 256).alias("items_sha256"),
        (F.size("leaks.spans") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of 40 shards of near equal bytes, by virtual slots and a stored slot map."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    docs = _table(spark, sf_dir, "documents").select("doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), slot_of(F.col("doc_id")).alias("slot_id"))
    loads = stored(slot_loads(docs, F.col("size")), "slot-loads")
    placed = assign_shards(docs, stored(first_map(loads, SHARDS), "slot-map"), loads)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "slot_id")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers, with the ranges to learn from."""
    return perspectives(_table(spark, sf_dir, "conversations"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn to target weights by domain, language and source, for 80 % of the corpus's tokens.

    Sources carry no domain of their own, so four domains are formed from their names.
    """
    docs = _table(spark, sf_dir, "documents").withColumn("domain", F.concat(F.lit("domain"), F.crc32(F.coalesce("source", F.lit(""))) % 4))
    drawn = mixed(docs, ["domain", "lang", "source"], MIX_WEIGHTS, share=0.8, epochs=2)
    return drawn.select("doc_id", "domain", "lang", "source", token_count(F.col("text")).alias("n_tokens"), "epoch")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", "label")


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    return fuzzy_lines(_table(spark, sf_dir, "documents"))


def _tokenizer_file(name: str) -> bytes:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names, read once for all executors."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer match on every document, to move token data between models."""
    return aligned_tokens(_table(spark, sf_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, each with the corpus's mixture of sources."""
    return packed(_table(spark, sf_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), end=1)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings along their 32 strongest components, with unit variance."""
    found = whitened(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
