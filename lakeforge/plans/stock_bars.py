"""Daily price bars from the hourly stock feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.parsing import PLAIN_NUMBER_TEXT
from lakeforge.plans.stock_feeds import feed_lines, value_of
from lakeforge.session import fresh_dir


def daily_bars(lines: DataFrame) -> DataFrame:
    """First, highest, lowest and last value per stock and day, and the close of its last earlier day.

    Quotes are in the order of file and line, whenever a file arrives. First and
    last values are aggregates, so a busy stock's quotes are never sorted.
    """
    headers = lines.where("line_no = 1").select("path", F.col("line").alias("header"))
    data = lines.where("line_no > 1 AND line <> ''").select("path", "line_no", F.split("line", "~", -1).alias("fields")).join(headers, "path")
    text = value_of("value")
    day = F.try_to_date(F.regexp_extract("path", r"^bse/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    quotes = data.select(value_of("stock").alias("stock"), day.alias("day"), F.when(text.rlike(PLAIN_NUMBER_TEXT), text.try_cast("double")).alias("value"), F.struct("path", "line_no").alias("at"))
    bars = quotes.where("stock IS NOT NULL AND value IS NOT NULL").groupBy("stock", "day").agg(
        F.count("*").alias("quotes"), F.min_by("value", "at").alias("open_value"), F.max("value").alias("high_value"), F.min("value").alias("low_value"), F.max_by("value", "at").alias("close_value")
    )
    return bars.withColumn("previous_close", F.lag("close_value").over(Window.partitionBy("stock").orderBy("day")))


def stock_daily_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One price bar per stock and day, written as a table that a rerun with late files replaces."""
    out = out_dir or fresh_dir(spark, "stock-bars")
    daily_bars(feed_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


STOCK_DAILY_BARS_SQL = r"""
    WITH h AS (SELECT path, string_split(line, '~') AS n FROM stock_feed_lines WHERE line_no = 1),
    d AS (SELECT path, line_no, string_split(line, '~') AS f FROM stock_feed_lines WHERE line_no > 1 AND line <> ''),
    q AS (SELECT path, line_no, nullif(f[list_position(n, 'stock')], '') AS stock, f[list_position(n, 'value')] AS v,
                 regexp_extract(path, '^bse/([0-9-]{10})/', 1)::DATE AS day FROM d JOIN h USING (path)),
    g AS (SELECT *, v::DOUBLE AS x FROM q WHERE stock IS NOT NULL AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')),
    b AS (SELECT stock, day, count(*)::BIGINT AS quotes, first(x ORDER BY path, line_no) AS open_value, max(x) AS high_value,
                 min(x) AS low_value, last(x ORDER BY path, line_no) AS close_value FROM g GROUP BY stock, day)
    SELECT *, lag(close_value) OVER (PARTITION BY stock ORDER BY day) AS previous_close FROM b
"""
