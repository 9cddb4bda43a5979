"""Market rows from several sources and formats combined into one table by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.unions import union_sources
from lakeforge.sinks.database import read_relational

MARKET_COLUMNS = ["excname", "stockname", "value", "source"]


def market_union(
    spark: SparkSession,
    db_table: str,
    json_path: str,
    jdbc_url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Union a relational quote table with JSON Lines feed rows by name, tagging each row's source.

    The relational table comes from a database when ``jdbc_url`` is given, or
    from the session catalog otherwise. Columns a source lacks are NULL.
    """
    db = read_relational(spark, db_table, jdbc_url, properties).select(
        "excname", "stockname", F.col("value").cast("double").alias("value")
    )
    feed = spark.read.schema("stockname string, value double").json(json_path)
    return union_sources({"database": db, "json": feed}).select(*MARKET_COLUMNS)
