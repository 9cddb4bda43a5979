"""One loader for delimited feeds, each described by a few settings.

A feed's lines come as a table (``path``, ``line``). Every non-empty line is a
header, a row or a reject, decided from the whole line. The loader writes all
of them in one pass, as a table with a partition for each outcome.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.parsing import PLAIN_NUMBER_TEXT, field, is_integer_text, narrowest_type, split_quoted
from lakeforge.operators.columns import apply_schema, rename_all

OUTCOMES = ("header", "loaded", "rejected")


@dataclass(frozen=True)
class Feed:
    """How to read a feed.

    ``columns`` name the target's columns by position, whatever a header says.
    ``types`` are theirs; without them they are inferred from the rows, which
    takes a second pass. ``header`` is the line that opens a file and may occur
    anywhere. With ``strict``, the first malformed line stops the load.
    ``control`` is the column whose sum is reported to the sender.
    """

    name: str
    columns: tuple[str, ...]
    types: tuple[str, ...] | None
    control: str
    sep: str = ","
    quoted: bool = True
    header: str | None = None
    strict: bool = False


def _readable(value: Column, data_type: str) -> Column:
    """Whether a field is empty or a value of its type. Numbers with a fraction may have spaces around them."""
    if data_type == "string":
        return F.lit(True)
    if data_type == "double":
        text = F.trim(value)
        return value.isNull() | (text == "") | text.rlike(PLAIN_NUMBER_TEXT)
    return value.isNull() | is_integer_text(value, data_type)


def _split(lines: DataFrame, feed: Feed) -> DataFrame:
    line = F.col("line")
    fields = split_quoted(line, feed.sep) if feed.quoted else F.split(line, re.escape(feed.sep), -1)
    return lines.where("line <> ''").select(F.col("path").alias("source_file"), "line", fields.alias("fields"))


def inferred_types(lines: DataFrame, feed: Feed) -> tuple[str, ...]:
    """The narrowest type of every column over all lines with the right number of fields."""
    rows = _split(lines, feed).where((F.size("fields") == len(feed.columns)) & ~F.col("line").eqNullSafe(feed.header))
    return tuple(rows.agg(*(narrowest_type(field(F.col("fields"), i)).alias(f"t{i}") for i in range(len(feed.columns)))).first())


def parse(lines: DataFrame, feed: Feed) -> DataFrame:
    """Every non-empty line: the target's columns, ``source_file``, ``line`` (of rejects) and ``outcome``."""
    types = feed.types or inferred_types(lines, feed)
    values = [field(F.col("fields"), i) for i in range(len(types))]
    good = F.size("fields") == len(types)
    for value, data_type in zip(values, types):
        good = good & _readable(value, data_type)
    outcome = F.when(F.col("line").eqNullSafe(feed.header), "header").when(good, "loaded").otherwise("rejected")
    parsed = _split(lines, feed).withColumn("outcome", outcome)
    if feed.strict:
        parsed = parsed.where(F.assert_true(F.col("outcome") != "rejected", F.concat(F.lit(f"malformed line in feed {feed.name}: "), "line")).isNull())
    row = F.col("outcome") == "loaded"
    by_place = parsed.select(*(F.when(row, v) for v in values), "source_file", F.when(F.col("outcome") == "rejected", F.col("line")), "outcome")
    names = [*feed.columns, "source_file", "line", "outcome"]
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, [*types, "string", "string", "string"]))
    return apply_schema(rename_all(by_place, names), schema)


def load_feed(lines: DataFrame, feed: Feed, out_dir: str) -> DataFrame:
    """Load a feed and return its audit, one row per file.

    Under ``out_dir`` come ``<feed>`` (all lines, by outcome) and
    ``<feed>_rejects`` (the malformed lines as text, unchanged).
    """
    spark, target = lines.sparkSession, f"{out_dir}/{feed.name}"
    parse(lines, feed).write.mode("errorifexists").partitionBy("outcome").parquet(target)
    stored = spark.read.parquet(target)
    stored.where("outcome = 'rejected'").select("line").write.mode("errorifexists").text(f"{target}_rejects")
    counts = [F.count_if(F.col("outcome") == o).alias(n) for o, n in zip(OUTCOMES, ("header_lines", "loaded_rows", "rejected_rows"))]
    audit = stored.groupBy("source_file").agg(*counts, F.sum(F.col(feed.control).cast("double")).alias("control_total"))
    return audit.select(F.lit(feed.name).alias("feed"), "*")


def loaded_rows(lines: DataFrame, feed: Feed, out_dir: str) -> DataFrame:
    """The typed table of a loaded feed."""
    return lines.sparkSession.read.parquet(f"{out_dir}/{feed.name}").where("outcome = 'loaded'").select(*feed.columns)
