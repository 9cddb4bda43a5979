"""The daily load of landed feeds, and the drift of the stock feed's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import PLAIN_NUMBER_TEXT, is_integer_text
from lakeforge.plans import stock_feeds
from lakeforge.session import fresh_dir
from lakeforge.sources.feeds import Feed, load_feed
from lakeforge.sources.tables import read_table

CUSTOMERS = Feed(
    name="customers",
    columns=("id", "custfname", "custlname", "custage", "custprofession"),
    types=("int", "string", "string", "smallint", "string"),
    control="custage",
)
QUOTES = Feed(
    name="quotes",
    columns=("exchange", "stock", "rate"),
    types=("string", "string", "double"),
    control="rate",
    sep="~",
    quoted=False,
    header="exchange_name~stock_name~closing_rate",
)


def landing_feeds_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the customer and the quote feed through one loader; one audit row per feed and file."""
    out = out_dir or fresh_dir(spark, "landing")
    audits = [load_feed(read_table(spark, data_dir, table).select("path", "line"), feed, out) for table, feed in (("cust_feed_lines", CUSTOMERS), ("quote_lines", QUOTES))]
    return audits[0].unionByName(audits[1])


def column_drift(lines: DataFrame) -> DataFrame:
    """Every column that a header names: the files with it, how full it is, and the type that holds all its values.

    Values are counted per file and place first, so that only a few rows per
    file meet the headers.
    """
    named = lines.where("line_no = 1").select("path", F.posexplode(F.split("line", "~", -1)).alias("place", "column_name")).where("column_name <> ''")
    named = named.groupBy("path", "column_name").agg(F.min("place").alias("place"))
    data = lines.where("line_no > 1 AND line <> ''")
    value = F.col("value")
    filled = data.select("path", F.posexplode(F.split("line", "~", -1)).alias("place", "value")).where("value <> ''").groupBy("path", "place").agg(
        F.count("*").alias("filled"), F.count_if(is_integer_text(value)).alias("whole"), F.count_if(value.rlike(PLAIN_NUMBER_TEXT)).alias("numbers")
    )
    files = named.join(data.groupBy("path").agg(F.count("*").alias("n_rows")), "path", "left").join(filled, ["path", "place"], "left")
    totals = {"data_rows": "n_rows", "filled_rows": "filled", "_whole": "whole", "_numbers": "numbers"}
    report = files.groupBy("column_name").agg(
        F.count("*").alias("files"), F.min("path").alias("first_file"), F.max("path").alias("last_file"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()),
    )
    merged = F.when(F.col("filled_rows") == 0, "string").when(F.col("_whole") == F.col("filled_rows"), "int").when(F.col("_numbers") == F.col("filled_rows"), "double").otherwise("string")
    return report.select("column_name", "files", "first_file", "last_file", "data_rows", "filled_rows", merged.alias("merged_type"))


def stock_schema_drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the hourly stock feed's columns came and went, once its files are stored and both stores agree."""
    out = out_dir or fresh_dir(spark, "stock-store")
    stock_feeds.migrate_hourly(spark, data_dir, out)
    stock_feeds.check_stores(spark, out)
    return column_drift(stock_feeds.feed_lines(spark, data_dir))


LANDING_FEEDS_LOAD_SQL = r"""
    WITH q AS (SELECT path, line, string_split(line, '~') AS f FROM quote_lines WHERE line <> ''),
    qs AS (SELECT path, line = 'exchange_name~stock_name~closing_rate' AS head, trim(f[3], ' ') AS rate,
                  len(f) = 3 AND (trim(f[3], ' ') = '' OR regexp_full_match(trim(f[3], ' '), '-?[0-9]+(\.[0-9]+)?')) AS good FROM q),
    c AS (SELECT path, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM cust_feed_lines WHERE line <> ''),
    cs AS (SELECT path, trim(f[1], '"') AS id, trim(f[4], '"') AS age, len(f) AS n FROM c),
    cg AS (SELECT path, age, n = 5 AND (id = '' OR (regexp_full_match(id, '-?[0-9]+') AND try_cast(id AS INT) IS NOT NULL))
                  AND (age = '' OR (regexp_full_match(age, '-?[0-9]+') AND try_cast(age AS SMALLINT) IS NOT NULL)) AS good FROM cs)
    SELECT 'quotes' AS feed, path AS source_file, count(*) FILTER (WHERE head)::BIGINT AS header_lines,
           count(*) FILTER (WHERE good AND NOT head)::BIGINT AS loaded_rows,
           count(*) FILTER (WHERE NOT good AND NOT head)::BIGINT AS rejected_rows,
           sum(try_cast(rate AS DOUBLE)) FILTER (WHERE good AND NOT head) AS control_total FROM qs GROUP BY path
    UNION ALL
    SELECT 'customers', path, 0, count(*) FILTER (WHERE good), count(*) FILTER (WHERE NOT coalesce(good, false)),
           sum(try_cast(age AS DOUBLE)) FILTER (WHERE good) FROM cg GROUP BY path
"""
STOCK_SCHEMA_DRIFT_REPORT_SQL = r"""
    WITH h AS (SELECT path, string_split(line, '~') AS names FROM stock_feed_lines WHERE line_no = 1),
    n AS (SELECT path, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM h),
    d AS (SELECT path, string_split(line, '~') AS v FROM stock_feed_lines WHERE line_no > 1 AND line <> ''),
    r AS (SELECT n.path, column_name, nullif(v[place], '') AS x, v IS NOT NULL AS has_row FROM n LEFT JOIN d ON n.path = d.path)
    SELECT column_name, count(DISTINCT path)::BIGINT AS files, min(path) AS first_file, max(path) AS last_file,
           count(*) FILTER (WHERE has_row)::BIGINT AS data_rows, count(x)::BIGINT AS filled_rows,
           CASE WHEN count(x) = 0 THEN 'string'
                WHEN bool_and(x IS NULL OR (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INT) IS NOT NULL)) THEN 'int'
                WHEN bool_and(x IS NULL OR regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')) THEN 'double' ELSE 'string' END AS merged_type
    FROM r GROUP BY column_name
"""
