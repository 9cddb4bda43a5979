"""Data layout helpers: spreading small inputs, clustering for writes, partition counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A split is a piece of a compressed file; its rows take up many times its size in memory.
TASKS_PER_SPLIT = 8


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input read in fewer partitions than the cluster has cores.

    A large dataset already arrives in many splits and is returned untouched;
    a small one stored as a single block would otherwise run all its per-row
    work (tokenising, parsing) in one task. Only the partition count of the
    plan is inspected; nothing is executed.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def shuffle_tasks(scan: DataFrame) -> int:
    """Number of tasks for a shuffle of an input, growing with it.

    Spark's own number is fixed: a task's share of the rows, and the memory to
    sort it, would grow with the input. It stays the least. ``scan`` should not
    shuffle itself, as only the partition count of its plan is inspected.
    """
    usual = int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, TASKS_PER_SPLIT * scan.rdd.getNumPartitions())


def deal_out(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal the rows of an input out by ``keys``, to :func:`shuffle_tasks` tasks.

    Where Spark's own number is enough, Spark may still merge small shares.
    """
    tasks = shuffle_tasks(scan)
    enough = tasks == int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return scan.repartition(*keys) if enough else scan.repartition(tasks, *keys)


def rows_per_partition(df: DataFrame, partitions: int) -> DataFrame:
    """Redistribute round-robin into ``partitions`` partitions and count rows in each."""
    return (
        df.repartition(partitions)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
