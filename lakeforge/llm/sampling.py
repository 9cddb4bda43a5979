"""Bounded, repeatable samples of documents for fitting models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTS = 1 << 40


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Texts and labels of up to ``per_label`` documents for each value of ``label``.

    Documents are taken in the order of a hash of their id, so the choice is
    random but repeatable. Counts per label first narrow the hash range, so that
    only a few times the sample is ever ranked, however common a label is; texts
    then join the bounded set of ids.
    """
    known = labels.select("doc_id", label).where(f"doc_id IS NOT NULL AND {label} IS NOT NULL").withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)))
    sizes = known.groupBy(label).agg((F.lit(float(_PARTS)) * (3 * per_label + 100) / F.count("*")).alias("below"))
    near = known.join(F.broadcast(sizes), label).where("place <= below")
    order = Window.partitionBy(label).orderBy("place", "doc_id")
    chosen = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function that does not overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
