"""Upserts into a stored table without a table format that supports MERGE.

The table is a Parquet folder of appended batches. A merge keeps the latest
version of every key among its changes, drops those that are no newer than what
is stored, and appends the rest as one batch; nothing stored is rewritten. A
batch replayed after a stop therefore finds its rows stored and writes nothing,
even if the first attempt had stored only some of them. Reading takes the latest
version of each key, which after a first merge or a compaction is every stored row.
As versions add up, :func:`compact` writes the current ones to a new folder, in its
own job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.operators.relational import latest_per_key

MERGE_COL = "_merge"


def _versions(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Every stored version; no rows when nothing has been merged yet."""
    try:
        stored = spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return stored.select(schema.fieldNames())


def _of_one_merge(versions: DataFrame) -> bool:
    """Whether one merge stored all versions, going by the folders of their files; no rows are read."""
    folders = {file.rsplit("/", 2)[1] for file in versions.inputFiles()}
    return len(folders) == 1 and folders.pop().startswith(f"{MERGE_COL}=")


def read_merged(spark: SparkSession, target: str, keys: Sequence[str], order_col: str, schema: StructType | str) -> DataFrame:
    """The current rows of the table: per key, the version with the greatest ``order_col``.

    A merge stores a key once, so the rows of a single merge are returned as they are, without a shuffle.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    versions = _versions(spark, target, schema)
    return versions if _of_one_merge(versions) else latest_per_key(versions, keys, order_col)


def merge_latest(spark: SparkSession, target: str, changes: DataFrame, keys: Sequence[str], order_col: str) -> None:
    """Upsert ``changes`` into the table at ``target``: per key, the greatest ``order_col`` wins.

    Of the stored table only the keys and ``order_col`` are read. NULL keys are
    one key, and a NULL ``order_col`` is older than every value.
    """
    stored = _versions(spark, target, changes.select(*keys, order_col).schema)
    stored = stored.toDF(*[f"_k{i}" for i in range(len(keys))], "_stored")
    latest = latest_per_key(changes, keys, order_col, by_size=False)
    known = F.col(order_col).isNull() | (F.col("_stored") >= F.col(order_col))
    for i, k in enumerate(keys):
        known = known & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    newer = latest.join(stored, known, "left_anti")
    newer.withColumn(MERGE_COL, F.lit(f"m-{uuid.uuid4().hex}")).write.mode("append").partitionBy(MERGE_COL).parquet(target)


def compact(spark: SparkSession, source: str, target: str, keys: Sequence[str], order_col: str, schema: StructType | str) -> None:
    """Write the current rows of the table at ``source`` as a new table at ``target``, ready for further merges."""
    current = read_merged(spark, source, keys, order_col, schema)
    current.withColumn(MERGE_COL, F.lit("compacted")).write.partitionBy(MERGE_COL).parquet(target)
