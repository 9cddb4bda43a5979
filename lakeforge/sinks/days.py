"""Loads of whole days into a table with one partition folder per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder name that Spark gives to the partition of NULL.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _replace_day(rows: DataFrame, target: str, column: str, day: date | None) -> None:
    rows.drop(column).write.mode("overwrite").parquet(f"{target}/{column}={_NULL_PARTITION if day is None else day}")


def _files(spark: SparkSession, target: str) -> set[str]:
    """Paths of the data files of a table; none when it does not exist."""
    try:
        return set(spark.read.schema("_ int").parquet(target).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def replace_days(rows: DataFrame, target: str, column: str, days: Sequence[date | None] | None = None) -> None:
    """Replace days of the table at ``target`` by the rows that have them in ``column``.

    Given ``days`` are loaded one at a time, each into its own folder; a day
    without rows ends up empty, and other days keep their files. ``None`` replaces
    every day in one job, with the rows rebalanced by day, so that a busy day is
    split and the others get few files; stored days that no longer have rows are
    then emptied. A load that stopped midway is repaired by running it again.
    """
    if days is not None:
        for day in days:
            _replace_day(rows.where(F.col(column).eqNullSafe(F.lit(day).cast("date"))), target, column, day)
        return
    before = _files(rows.sparkSession, target)
    overwrite = rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    overwrite.partitionBy(column).parquet(target)
    # Only days that the load did not have keep their files.
    kept = {file.rsplit(f"/{column}=", 1)[1].split("/")[0] for file in before & _files(rows.sparkSession, target)} if before else set()
    for day in sorted(kept):
        _replace_day(rows.where("false"), target, column, None if day == _NULL_PARTITION else date.fromisoformat(day))
