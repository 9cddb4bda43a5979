"""Hourly stock feeds with drifting layouts: per-file headers, unions and schema evolution.

Every feed file starts with its own header line naming its ``~``-separated
columns. Values are matched to columns by each file's header, never by
position: one pass over the feed finds each file's header and layout, a second
joins them to the data lines by path.

Layouts seen in the feeds:

* A: ``stock~value~incr~maxrate~cat`` with numeric ``incr``
* B: ``stock~value~maxrate~minrate~dur_mth~incr``
* C: the layout of A with ``incr`` written as ``neg``/``pos``
* D: ``stock~value~incr~maxrate~ipo``

Columns that no layout here names are carried along as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.functions.parsing import field, number_or_null, strict_integer
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

STOCK_COLUMNS = ["stock", "value", "incr", "maxrate", "cat", "minrate", "dur_mth", "ipo"]
HEADER_A = "stock~value~incr~maxrate~cat"
HEADER_B = "stock~value~maxrate~minrate~dur_mth~incr"
HEADER_D = "stock~value~incr~maxrate~ipo"
DOUBLE_COLUMNS = ["value", "maxrate"]
INT_COLUMNS = ["minrate", "dur_mth", "ipo"]
# Columns that the stores add to those of the feed.
STORE_COLUMNS = ["source_file", "batch"]


class StoreMismatchError(RuntimeError):
    """The Parquet and the ORC store hold different rows."""


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_feed_lines")


def numeric_incr(c: Column) -> Column:
    return number_or_null(c, "double", trim=False)


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: ``path``, ``header``, and ``layout`` (A, B, C or D; NULL for others).

    A and C share a header; a file is C when any non-empty ``incr``, the third
    field, is not a number.
    """
    incr = field(F.split("line", "~", -1), HEADER_A.split("~").index("incr"))
    text_incr = (F.col("line_no") > 1) & incr.isNotNull() & numeric_incr(incr).isNull()
    files = lines.groupBy("path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"), F.count_if(text_incr).alias("_text_incr")
    )
    layout = (
        F.when((F.col("header") == HEADER_A) & (F.col("_text_incr") == 0), "A")
        .when(F.col("header") == HEADER_A, "C")
        .when(F.col("header") == HEADER_B, "B")
        .when(F.col("header") == HEADER_D, "D")
    )
    return files.where(F.col("header").isNotNull()).select("path", "header", layout.alias("layout"))


def value_of(name: str) -> Column:
    """The value of a named column in a line's ``fields``, by its file's ``header``; empty text is NULL."""
    place = F.array_position(F.split("header", "~", -1), name).cast("int")
    return field(F.col("fields"), place - 1)


def lines_with_layout(lines: DataFrame) -> DataFrame:
    """Data lines as ``path``, ``header``, ``layout`` and their ``fields`` in the order of the line."""
    data = lines.where(F.col("line_no") > 1).select("path", F.split("line", "~", -1).alias("fields"))
    return data.join(file_layouts(lines), "path")


def rows_by_header(lines: DataFrame) -> DataFrame:
    """Data lines with their layout and one text column per known name (NULL where the file lacks it)."""
    return lines_with_layout(lines).select("*", *[value_of(c).alias(c) for c in STOCK_COLUMNS])


def typed(rows: DataFrame, columns: list[str], text_incr: bool) -> DataFrame:
    """Columns typed by name: doubles, ints, and ``incr`` as text or double; others stay text."""
    out = []
    for c in columns:
        if c in DOUBLE_COLUMNS:
            out.append(number_or_null(F.col(c), "double", trim=False).alias(c))
        elif c in INT_COLUMNS:
            out.append(strict_integer(F.col(c), "int").alias(c))
        elif c == "incr":
            out.append((F.col(c) if text_incr else numeric_incr(F.col(c))).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return rows.select(*out)


def layout_rows(spark: SparkSession, data_dir: str, *layouts: str) -> DataFrame:
    return rows_by_header(feed_lines(spark, data_dir)).where(F.col("layout").isin(*layouts))


def stock_feed_union_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts A and B stacked by position; A is padded with an empty sixth value."""
    first = [field(F.col("fields"), i).alias(c) for i, c in enumerate(HEADER_A.split("~"))]
    pad = F.when(F.col("layout") == "A", "").otherwise(field(F.col("fields"), len(first)))
    return layout_rows(spark, data_dir, "A", "B").select(*first, pad.alias("pad"))


def stock_feed_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts A and B combined by column name, numeric columns typed."""
    return typed(layout_rows(spark, data_dir, "A", "B"), [c for c in STOCK_COLUMNS if c != "ipo"], text_incr=False)


def stock_feed_union_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts C and B by name; ``incr`` is text on one side, so it is kept as text."""
    return typed(layout_rows(spark, data_dir, "C", "B"), [c for c in STOCK_COLUMNS if c != "ipo"], text_incr=True)


def stock_feed_layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: its header, its layout (A, B, C, D or NULL) and its number of data lines."""
    rows = rows_by_header(feed_lines(spark, data_dir))
    return rows.groupBy(F.col("path").alias("source_file"), "header", "layout").agg(
        F.count(F.lit(1)).alias("data_lines")
    )


def feed_columns(lines: DataFrame) -> list[str]:
    """The known columns, then every other column that a header names, in order of name."""
    headers = lines.where(F.col("line_no") == 1).select(F.explode(F.split("line", "~", -1)).alias("name"))
    named = {r["name"] for r in headers.distinct().collect()}
    return STOCK_COLUMNS + sorted(named - {"", *STOCK_COLUMNS})


def _write_batches(batches: DataFrame, store: str, fmt: str) -> None:
    writer = batches.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").format(fmt).save(store)


def append_hourly_batches(lines: DataFrame, store: str, fmt: str = "parquet") -> StructType:
    """Append one batch per feed file to a columnar store, all values kept as text.

    A batch is a partition named by a hash of the file's path, written with
    dynamic overwrite: a file loaded again replaces its own batch and nothing
    else. A later run may bring columns that earlier batches lack; a merged-schema
    read reconciles them. A feed column gets the prefix ``feed_`` when the store
    has its name already, in whatever case. Returns the schema of what was written.
    """
    values, taken = [], set(STORE_COLUMNS)
    for c in feed_columns(lines):
        name = c
        while name.lower() in taken:
            name = f"feed_{name}"
        taken.add(name.lower())
        values.append(value_of(c).alias(name))
    file = [F.col("path").alias("source_file"), F.sha2("path", 256).alias("batch")]
    batches = lines_with_layout(lines).select(*values, *file)
    _write_batches(batches, store, fmt)
    return batches.schema


def read_store(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """Read every batch of a store as one table whose schema is the union of all batches."""
    return spark.read.option("mergeSchema", True).format(fmt).load(store).drop("batch")


def migrate_hourly(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Convert every feed file into Parquet and ORC stores, one batch per file.

    Lines meet their headers once; the ORC store copies the Parquet store's new batches.
    """
    lines = feed_lines(spark, data_dir)
    schema = append_hourly_batches(lines, f"{out_dir}/parquet", "parquet")
    loaded = lines.select(F.sha2("path", 256).alias("batch")).distinct()
    stored = spark.read.schema(schema).parquet(f"{out_dir}/parquet").join(loaded, "batch", "left_semi")
    _write_batches(stored.select(*(F.col(f"`{c}`") for c in schema.fieldNames())), f"{out_dir}/orc", "orc")


def stock_hourly_migrate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The Parquet store read back after every hourly file is appended."""
    out = out_dir or fresh_dir(spark, "stock-store")
    migrate_hourly(spark, data_dir, out)
    return read_store(spark, f"{out}/parquet")


def evolve_types(store: DataFrame) -> DataFrame:
    """The merged store with numeric columns typed by name; ``incr`` and columns without a known type stay text."""
    others = [c for c in store.columns if c not in (*STOCK_COLUMNS, "source_file")]
    return typed(store, STOCK_COLUMNS + others, text_incr=True)


def _digest(rows: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes."""
    hashes = F.xxhash64(*[F.coalesce(f"`{c}`", F.lit("\0")) for c in sorted(rows.columns)])
    return tuple(rows.agg(F.count("*"), F.sum(hashes.cast("decimal(38,0)"))).first())


def check_stores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The Parquet store as one table, once both stores are found to hold the same rows."""
    stored = read_store(spark, f"{out_dir}/parquet")
    if _digest(stored) != _digest(read_store(spark, f"{out_dir}/orc", "orc")):
        raise StoreMismatchError(f"the Parquet and ORC stores under {out_dir} differ")
    return stored


def stock_daily_evolve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All hourly batches as one table with reconciled types, once both stores are found to hold the same rows."""
    out = out_dir or fresh_dir(spark, "stock-store")
    migrate_hourly(spark, data_dir, out)
    return evolve_types(check_stores(spark, out))


_ROWS_SQL = """
    WITH h AS (SELECT path, line AS header, string_split(line, '~') AS n FROM stock_feed_lines WHERE line_no = 1),
    d AS (SELECT path, string_split(line, '~') AS v FROM stock_feed_lines WHERE line_no > 1),
    r AS (SELECT path, header, {cols} FROM d JOIN h USING (path)),
    f AS (SELECT path, count(*) FILTER (WHERE incr IS NOT NULL AND NOT regexp_full_match(incr,
                 '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?')) AS t FROM r GROUP BY path),
    rows AS (SELECT r.*, CASE WHEN header = 'stock~value~incr~maxrate~cat' AND t = 0 THEN 'A'
                              WHEN header = 'stock~value~incr~maxrate~cat' THEN 'C'
                              WHEN header = 'stock~value~maxrate~minrate~dur_mth~incr' THEN 'B'
                              WHEN header = 'stock~value~incr~maxrate~ipo' THEN 'D' END AS layout
             FROM r JOIN f USING (path))
""".format(cols=", ".join(f"nullif(v[list_position(n, '{c}')], '') AS {c}" for c in STOCK_COLUMNS))
_NUM = "CASE WHEN regexp_full_match({c}, '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?') THEN try_cast({c} AS DOUBLE) END"
_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS INTEGER) END"
# DuckDB statements of the expected results, used as tests.
STOCK_FEED_UNION_POSITIONAL_SQL = _ROWS_SQL + """
    SELECT stock, value, incr, maxrate, cat, '' AS pad FROM rows WHERE layout = 'A'
    UNION ALL SELECT stock, value, maxrate, minrate, dur_mth, incr FROM rows WHERE layout = 'B'
"""
STOCK_FEED_UNION_BY_NAME_SQL = _ROWS_SQL + f"""
    SELECT stock, {_NUM.format(c='value')} AS value, {_NUM.format(c='incr')} AS incr, {_NUM.format(c='maxrate')} AS maxrate,
           CASE WHEN layout = 'A' THEN cat END AS cat,
           CASE WHEN layout = 'B' THEN {_INT.format(c='minrate')} END AS minrate,
           CASE WHEN layout = 'B' THEN {_INT.format(c='dur_mth')} END AS dur_mth
    FROM rows WHERE layout IN ('A', 'B')
"""
STOCK_FEED_UNION_WIDEN_SQL = _ROWS_SQL + f"""
    SELECT stock, {_NUM.format(c='value')} AS value, incr, {_NUM.format(c='maxrate')} AS maxrate,
           CASE WHEN layout = 'C' THEN cat END AS cat,
           CASE WHEN layout = 'B' THEN {_INT.format(c='minrate')} END AS minrate,
           CASE WHEN layout = 'B' THEN {_INT.format(c='dur_mth')} END AS dur_mth
    FROM rows WHERE layout IN ('C', 'B')
"""
STOCK_HOURLY_MIGRATE_SQL = _ROWS_SQL + """
    SELECT stock, value, incr, maxrate, cat, minrate, dur_mth, ipo, path AS source_file FROM rows
"""
STOCK_DAILY_EVOLVE_SQL = _ROWS_SQL + f"""
    SELECT stock, {_NUM.format(c='value')} AS value, incr, {_NUM.format(c='maxrate')} AS maxrate, cat,
           {_INT.format(c='minrate')} AS minrate, {_INT.format(c='dur_mth')} AS dur_mth, {_INT.format(c='ipo')} AS ipo
    FROM rows
"""
STOCK_FEED_LAYOUT_INVENTORY_SQL = _ROWS_SQL + """
    SELECT path AS source_file, header, layout, count(*)::BIGINT AS data_lines FROM rows GROUP BY 1, 2, 3
"""
