"""Reader for the headerless, comma-separated customer feed.

A feed line is ``id,custfname,custlname,custage,custprofession``. Double quotes
enclose a field that may hold a comma; fields are not trimmed; an empty field
is NULL. A line is *accepted* when it has exactly five fields, its id is empty
or a 32-bit integer and its age is empty or a 16-bit integer; every other
non-empty line (trailers included) is *malformed*. Empty lines are ignored.

The reader works on lines (a DataFrame with a ``line`` column, from landed
files or from a table of lines) and decides well-formedness from the whole
line, so which rows are malformed never depends on which columns are selected
later, unlike the CSV reader's parse modes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.parsing import field, is_integer_text, split_quoted, strict_integer

FEED_COLUMNS = ["id", "custfname", "custlname", "custage", "custprofession"]
FEED_SCHEMA = "id int, custfname string, custlname string, custage smallint, custprofession string"


def parse_feed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every non-empty line.

    Returns the five typed columns (a field that is missing or not a valid value
    of its type is NULL), ``raw_id`` (the first field as text, quotes removed,
    empty as NULL), ``malformed``, the raw ``line`` and any other input columns
    (such as the file path) unchanged.
    """
    carried = [c for c in lines.columns if c not in (line_col, "line", *FEED_COLUMNS, "raw_id", "malformed")]
    split = lines.where(F.col(line_col) != "").select(
        *carried, F.col(line_col).alias("line"), split_quoted(F.col(line_col)).alias("_f")
    )
    f = F.col("_f")
    raw_id, raw_age = field(f, 0), field(f, 3)
    well_formed = (
        (F.size(f) == 5)
        & (raw_id.isNull() | is_integer_text(raw_id, "int"))
        & (raw_age.isNull() | is_integer_text(raw_age, "smallint"))
    )
    return split.select(
        strict_integer(raw_id, "int").alias("id"),
        field(f, 1).alias("custfname"),
        field(f, 2).alias("custlname"),
        strict_integer(raw_age, "smallint").alias("custage"),
        field(f, 4).alias("custprofession"),
        raw_id.alias("raw_id"),
        (~well_formed).alias("malformed"),
        "line",
        *carried,
    )


def permissive(parsed: DataFrame) -> DataFrame:
    """Every non-empty line as a typed row; unreadable or missing fields are NULL."""
    return parsed.select(*FEED_COLUMNS)


def accepted(parsed: DataFrame) -> DataFrame:
    """Typed rows of the well-formed lines only (repeats kept)."""
    return parsed.where(~F.col("malformed")).select(*FEED_COLUMNS)


def rejected_lines(parsed: DataFrame, *carried: str) -> DataFrame:
    """Raw text of the malformed lines, unchanged, as ``value`` (plus any carried columns, such as the file)."""
    return parsed.where(F.col("malformed")).select(F.col("line").alias("value"), *carried)


def with_corrupt_column(parsed: DataFrame, name: str = "corrupt_data") -> DataFrame:
    """Typed rows plus the raw text of malformed lines in an extra column."""
    return parsed.select(*FEED_COLUMNS, F.when(F.col("malformed"), F.col("line")).alias(name))


def fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Typed rows, but any malformed line makes the job fail with an error.

    The check is a filter evaluated on every line, so it fires whatever
    columns are selected or counted afterwards.
    """
    guard: Column = F.assert_true(~F.col("malformed"), F.concat(F.lit("malformed feed line: "), F.col("line")))
    return parsed.where(guard.isNull()).select(*FEED_COLUMNS)
