"""Stock quote files: scans, type inference, null handling, curation and publishing.

Quote files are ``~``-separated. Files named ``q*`` start with the header
``exchange_name~stock_name~closing_rate``; others have none. Lines equal to the
header text are skipped wherever a header is honoured, which works whatever
file a line comes from and needs no per-file state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import INTEGER_TEXT, DECIMAL_TEXT, field, number_or_null
from lakeforge.session import fresh_dir
from lakeforge.sources import landing
from lakeforge.sources.tables import read_table

QUOTE_HEADER = "exchange_name~stock_name~closing_rate"
QUOTE_COLUMNS = ["exchange_name", "stock_name", "closing_rate"]
CURATED_COLUMNS = ["exchange", "stock", "closerate", "numeric_closerate"]


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines")


def split_tilde(lines: DataFrame, names: Sequence[str], keep_header: bool = False) -> DataFrame:
    """Split non-empty lines on ``~`` into text fields (missing or empty fields NULL)."""
    rows = lines.where(F.col("line") != "")
    if not keep_header:
        rows = rows.where(F.col("line") != QUOTE_HEADER)
    parts = rows.select("path", F.split("line", "~", -1).alias("_f"))
    return parts.select(*[field(F.col("_f"), i).alias(n) for i, n in enumerate(names)], F.col("path").alias("source_file"))


def headerless_rows(lines: DataFrame) -> DataFrame:
    """Every non-empty line, header lines included, as raw text columns."""
    return split_tilde(lines, ["_c0", "_c1", "_c2"], keep_header=True)


def declared_rows(lines: DataFrame) -> DataFrame:
    """Rows under the declared schema: names from the schema, the rate as float."""
    rows = split_tilde(lines, QUOTE_COLUMNS)
    return rows.select(
        "exchange_name", "stock_name", number_or_null(F.col("closing_rate"), "float").alias("closing_rate")
    )


def quote_headerless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quote lines split on ``~`` into text columns, with the source file."""
    return headerless_rows(quote_lines(spark, data_dir))


def quote_declared_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quote rows under the declared schema (header lines skipped)."""
    return declared_rows(quote_lines(spark, data_dir))


def quote_min_rate_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest closing rate per stock name as written."""
    rows = declared_rows(quote_lines(spark, data_dir))
    return rows.groupBy("stock_name").agg(F.min("closing_rate").alias("min_rate"))


def quote_distinct_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exchange names as written (NULL included when present)."""
    return declared_rows(quote_lines(spark, data_dir)).select("exchange_name").distinct()


def quote_null_threshold(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Headerless rows with at least ``threshold`` non-NULL fields."""
    rows = headerless_rows(quote_lines(spark, data_dir)).select("_c0", "_c1", "_c2")
    if threshold > 3:
        return rows.where(F.lit(False))
    return rows.na.drop(thresh=threshold)


def quote_null_drop(
    spark: SparkSession, data_dir: str, how: str = "any", subset: Sequence[str] = ("stock_name", "closing_rate")
) -> DataFrame:
    """Declared rows without NULLs in any (or all) of ``subset``."""
    return declared_rows(quote_lines(spark, data_dir)).na.drop(how=how, subset=list(subset))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer int, double or string for each column of header-carrying quote files.

    A column is int when every non-empty trimmed value is a 32-bit integer,
    else double when every such value is a decimal number, else string; a
    column without values is string. Votes are counted with one aggregate per
    position, combined map-side.
    """
    name = F.regexp_extract("path", r"[^/]*$", 0)
    q = lines.where(name.startswith("q"))
    header = q.where(F.col("line_no") == 1).agg(F.min("line").alias("h")).select(
        F.posexplode(F.split("h", "~", -1)).alias("position", "column_name")
    )
    values = q.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        F.posexplode(F.split("line", "~", -1)).alias("position", "v")
    ).select("position", F.trim("v").alias("v")).where(F.col("v") != "")
    votes = values.groupBy("position").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~(F.col("v").rlike(INTEGER_TEXT) & F.col("v").try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(~F.col("v").rlike(DECIMAL_TEXT)).alias("not_num"),
    )
    typed = header.join(votes, "position", "left").select(
        F.col("position").cast("int"),
        "column_name",
        F.when(F.coalesce("n", F.lit(0)) == 0, "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_num") == 0, "double")
        .otherwise("string")
        .alias("inferred_type"),
    )
    return typed


def quote_rejected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows whose rate is missing or not a number, per file and rate text, for return to the source."""
    rows = split_tilde(quote_lines(spark, data_dir), QUOTE_COLUMNS)
    bad = rows.where(number_or_null(F.col("closing_rate"), "double").isNull())
    return bad.groupBy("source_file", F.col("closing_rate").alias("rate")).agg(F.count(F.lit(1)).alias("rows"))


def quote_cross_listed_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks (case ignored) quoted on more than one exchange, with the number of exchanges and rows."""
    rows = declared_rows(quote_lines(spark, data_dir)).where(
        F.col("stock_name").isNotNull() & F.col("exchange_name").isNotNull()
    )
    per_pair = rows.groupBy(F.lower("stock_name").alias("stock"), "exchange_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("stock")
        .agg(F.count(F.lit(1)).alias("exchanges"), F.sum("n").alias("rows"))
        .where(F.col("exchanges") > 1)
    )


def quote_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred name and type of each column of the quote files that carry a header."""
    return infer_column_types(quote_lines(spark, data_dir))


def curated_rows(lines: DataFrame, as_of=None) -> DataFrame:
    """Typed, normalised quote rows with the run date (``as_of``, default today) for reproducible reruns."""
    raw = split_tilde(lines, ["exchange", "stock", "rate"])
    rate = number_or_null(F.col("rate"), "decimal(10,2)")
    return raw.select(
        "exchange",
        F.lower("stock").alias("stock"),
        rate.alias("closerate"),
        rate.cast("int").alias("numeric_closerate"),
        (F.lit(as_of).cast("date") if as_of is not None else F.current_date()).alias("curdt"),
    )


def publish_final(spark: SparkSession, curated_path: str, final_path: str) -> DataFrame:
    """Second run: distinct complete curated rows, published for analysts."""
    curated = spark.read.parquet(curated_path)
    curated.distinct().na.drop(how="any").write.mode("errorifexists").parquet(final_path)
    return spark.read.parquet(final_path)


def quote_curate_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate quote files into a typed table, then publish distinct complete rows."""
    out = out_dir or fresh_dir(spark, "quotes")
    curated_rows(quote_lines(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/curated")
    return publish_final(spark, f"{out}/curated", f"{out}/final").select(*CURATED_COLUMNS)


def most_quoted_stock(curated: DataFrame) -> str | None:
    """The stock with the most quote rows (ties to the smaller name); one row to the driver."""
    top = curated.groupBy("stock").count().orderBy(F.col("count").desc(), F.col("stock").asc()).limit(1).collect()
    return top[0]["stock"] if top else None


def quote_stock_partition_read(
    spark: SparkSession, data_dir: str, stock: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Publish curated quotes partitioned by stock, then read one stock's partition.

    Reading filters on the partition column, so only that stock's directory is
    scanned. Without ``stock`` the most quoted stock is read.
    """
    out = out_dir or fresh_dir(spark, "quotes-by-stock")
    curated = curated_rows(quote_lines(spark, data_dir))
    curated.hint("rebalance", "stock").write.mode("errorifexists").partitionBy("stock").parquet(out)
    schema = "exchange string, closerate decimal(10,2), numeric_closerate int, curdt date, stock string"
    table = spark.read.schema(schema).parquet(out)
    s = (stock if stock is not None else most_quoted_stock(table)) or ""
    part = table.where(F.col("stock") == F.lower(F.lit(s)))
    return part.select(*CURATED_COLUMNS).distinct().na.drop(subset=["exchange", "closerate", "numeric_closerate"])


def scan_rows(lines: DataFrame) -> DataFrame:
    """Rows of a file scan: header text skipped, fields as text, with the source file."""
    return split_tilde(lines, QUOTE_COLUMNS)


def scan_directory(spark: SparkSession, root: str, directory: str = "quotes/a") -> DataFrame:
    """Quote files directly inside ``directory`` under the landing ``root``."""
    return scan_rows(landing.read_directory_lines(spark, root, directory))


def scan_glob(spark: SparkSession, root: str, pattern: str = "quotes/a/q*") -> DataFrame:
    """Quote files matching a file-name wildcard in one directory."""
    directory, _, name = pattern.rstrip("/").rpartition("/")
    lines = landing.read_lines(spark, root, [directory], name_filter=name)
    parent = F.regexp_replace(F.col("path"), r"/[^/]*$", "")
    return scan_rows(lines.where(parent == F.lit(directory.strip("/"))))


def scan_recursive(
    spark: SparkSession, root: str, roots: Sequence[str] = ("quotes/a",), name_filter: str = "q[1-2]_*.csv"
) -> DataFrame:
    """Quote files at any depth below each of ``roots`` whose names match ``name_filter``."""
    return scan_rows(landing.read_lines(spark, root, list(roots), recursive=True, name_filter=name_filter))


_DECLARED_SQL = """
    WITH r AS (SELECT path, string_split(line, '~') AS f FROM quote_lines
               WHERE line <> '' AND line <> 'exchange_name~stock_name~closing_rate')
    SELECT nullif(f[1], '') AS exchange_name, nullif(f[2], '') AS stock_name,
           CASE WHEN regexp_full_match(trim(f[3]), '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')
                THEN try_cast(trim(f[3]) AS FLOAT) END AS closing_rate,
           path AS source_file
    FROM r
"""
# DuckDB statements of the expected results, used as tests.
QUOTE_HEADERLESS_SCAN_SQL = """
    SELECT nullif(f[1], '') AS _c0, nullif(f[2], '') AS _c1, nullif(f[3], '') AS _c2, path AS source_file
    FROM (SELECT path, string_split(line, '~') AS f FROM quote_lines WHERE line <> '')
"""
QUOTE_DECLARED_SCHEMA_SCAN_SQL = f"SELECT exchange_name, stock_name, closing_rate FROM ({_DECLARED_SQL})"
QUOTE_MIN_RATE_BY_STOCK_SQL = f"SELECT stock_name, min(closing_rate) AS min_rate FROM ({_DECLARED_SQL}) GROUP BY 1"
QUOTE_DISTINCT_EXCHANGES_SQL = f"SELECT DISTINCT exchange_name FROM ({_DECLARED_SQL})"
QUOTE_NULL_THRESHOLD_SQL = f"""
    SELECT _c0, _c1, _c2 FROM ({QUOTE_HEADERLESS_SCAN_SQL})
    WHERE (_c0 IS NOT NULL)::INT + (_c1 IS NOT NULL)::INT + (_c2 IS NOT NULL)::INT >= 3
"""
QUOTE_NULL_DROP_SQL = f"""
    SELECT exchange_name, stock_name, closing_rate FROM ({_DECLARED_SQL})
    WHERE stock_name IS NOT NULL AND closing_rate IS NOT NULL
"""
QUOTE_CURATE_PUBLISH_SQL = """
    SELECT DISTINCT exchange, stock, closerate, numeric_closerate FROM (
      SELECT nullif(f[1], '') AS exchange, lower(nullif(f[2], '')) AS stock,
             CASE WHEN regexp_full_match(trim(f[3]), '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')
                  THEN try_cast(trim(f[3]) AS DECIMAL(10,2)) END AS closerate
      FROM (SELECT string_split(line, '~') AS f FROM quote_lines
            WHERE line <> '' AND line <> 'exchange_name~stock_name~closing_rate')),
      LATERAL (SELECT trunc(closerate)::INT AS numeric_closerate)
    WHERE exchange IS NOT NULL AND stock IS NOT NULL AND closerate IS NOT NULL
"""
QUOTE_REJECTED_RATES_SQL = f"""
    SELECT source_file, closing_rate AS rate, count(*)::BIGINT AS rows FROM (
      SELECT nullif(f[3], '') AS closing_rate, path AS source_file
      FROM (SELECT path, string_split(line, '~') AS f FROM quote_lines
            WHERE line <> '' AND line <> 'exchange_name~stock_name~closing_rate'))
    WHERE closing_rate IS NULL
       OR NOT regexp_full_match(trim(closing_rate), '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')
    GROUP BY 1, 2
"""
QUOTE_STOCK_PARTITION_READ_SQL = """
    WITH c AS (
      SELECT nullif(f[1], '') AS exchange, lower(nullif(f[2], '')) AS stock,
             CASE WHEN regexp_full_match(trim(f[3]), '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')
                  THEN try_cast(trim(f[3]) AS DECIMAL(10,2)) END AS closerate
      FROM (SELECT string_split(line, '~') AS f FROM quote_lines
            WHERE line <> '' AND line <> 'exchange_name~stock_name~closing_rate')),
    s AS (SELECT stock FROM c GROUP BY stock ORDER BY count(*) DESC, stock NULLS FIRST LIMIT 1)
    SELECT DISTINCT exchange, stock, closerate, trunc(closerate)::INT AS numeric_closerate FROM c
    WHERE stock = (SELECT stock FROM s) AND exchange IS NOT NULL AND closerate IS NOT NULL
"""
QUOTE_CROSS_LISTED_STOCKS_SQL = f"""
    SELECT lower(stock_name) AS stock, count(DISTINCT exchange_name)::BIGINT AS exchanges, count(*)::BIGINT AS rows
    FROM ({_DECLARED_SQL}) WHERE stock_name IS NOT NULL AND exchange_name IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT exchange_name) > 1
"""
QUOTE_INFER_TYPES_SQL = """
    WITH q AS (SELECT * FROM quote_lines WHERE regexp_matches(path, '(^|/)q[^/]*$')),
    h AS (SELECT string_split(min(line), '~') AS names FROM q WHERE line_no = 1),
    names AS (SELECT (generate_subscripts(names, 1) - 1) AS position, unnest(names) AS column_name FROM h),
    vals AS (SELECT (generate_subscripts(f, 1) - 1) AS position, trim(unnest(f)) AS v
             FROM (SELECT string_split(line, '~') AS f FROM q WHERE line_no > 1 AND line <> '')),
    votes AS (SELECT position, count(*) AS n,
                     count(*) FILTER (WHERE NOT (regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INTEGER) IS NOT NULL)) AS not_int,
                     count(*) FILTER (WHERE NOT regexp_full_match(v, '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')) AS not_num
              FROM vals WHERE v <> '' GROUP BY position)
    SELECT position::INT AS position, column_name,
           CASE WHEN coalesce(n, 0) = 0 THEN 'string' WHEN not_int = 0 THEN 'int' WHEN not_num = 0 THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM names LEFT JOIN votes USING (position)
"""
