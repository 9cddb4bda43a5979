"""A reusable loader for delimited text files, over Spark's CSV source.

It covers headerless scans with any delimiter (all columns text), header
rows, declared and inferred schemas, parse modes with a corrupt-record
column, and file selection by directory, wildcard, recursive walk and
file-name filter. Declared schemas are the default advice: inference costs an
extra pass over the data and turns a column to text on a single odd value.

For inputs where malformed rows must be judged independently of the columns a
query later selects, read lines and parse them with column expressions
instead (see :mod:`lakeforge.sources.customer_feed`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def load_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    header: bool = False,
    schema: str | None = None,
    infer_schema: bool = False,
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
    recursive: bool = False,
    name_filter: str | None = None,
) -> DataFrame:
    """Read delimited files into a DataFrame.

    ``schema`` (a DDL string) names and types the columns and overrides any
    header names; with ``corrupt_column`` it must also declare that string
    column, which then holds the raw text of malformed rows.
    """
    mode = mode.upper()
    if mode not in PARSE_MODES:
        raise ValueError(f"parse mode must be one of {PARSE_MODES}, not {mode!r}")
    reader = spark.read.option("sep", sep).option("header", header).option("mode", mode)
    if schema:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)
