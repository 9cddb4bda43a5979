"""File sinks: delimited text, JSON Lines, ORC and Parquet, with safe defaults.

Writers fail when the target exists unless a mode is given, write timestamps
with microseconds so text exports read back unchanged, and refuse record
separators that can occur inside a JSON record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.session import session_conf

# Timestamp text with microseconds and offset, so text exports round-trip exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# NULL is written as an empty unquoted field and empty text as "". On read, the
# parser reports an unquoted empty field as this marker (turned into NULL) and
# "" as empty text, so both survive the round trip.
_READ_NULL_MARKER = "\u0000"
#: Delimited files whose values may hold line breaks are read by one task each, so none gets more rows.
ROWS_PER_FILE = 500_000


class JsonSeparatorError(ValueError):
    """The record separator could occur inside a JSON record."""


def check_json_separator(sep: str) -> None:
    """Accept only separators made of control characters, which JSON text never holds unescaped."""
    if not sep or any(ord(ch) >= 0x20 for ch in sep):
        raise JsonSeparatorError(f"record separator {sep!r} can occur inside a JSON record")


def folder_value(c: Column) -> Column:
    """Text as the value of a partition folder: empty text, which folders cannot tell from NULL, gets a backslash."""
    return F.when((c == "") | c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)


def value_of_folder(c: Column) -> Column:
    """The text that :func:`folder_value` stored. Filters on it still select folders."""
    return F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True, sep: str = ",", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Delimited text with a header; fields holding the separator or a quote are quoted.

    No file gets more than ``rows_per_file`` rows; 0 sets no limit.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("maxRecordsPerFile", rows_per_file)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Read delimited text written by :func:`write_csv` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("nullValue", _READ_NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("multiLine", True)  # values may hold line breaks
        .csv(path)
    )


def write_json(df: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """JSON Lines, optionally compressed (``gzip``, ``zstd``, ...)."""
    w = df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT)
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST").json(path)


def write_single_file_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small result as exactly one delimited file with a header.

    ``repartition(1)`` adds a shuffle so the work before it stays parallel and
    only the final, small result is gathered into the one writing task.
    """
    write_csv(df.repartition(1), path, mode, rows_per_file=0)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with a declared schema; an output never written reads as no rows.

    Only the declared columns are returned (partition columns of the folder are dropped).
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.select(*StructType.fromDDL(schema).fieldNames())


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], tasks: int | None = None) -> None:
    """Write Parquet files that are sorted over all files: each takes up where the one before ends.

    Spark samples the keys and deals rows to files by range, so no task sorts
    the whole table. The keys should tell rows apart; a value with very many
    rows would otherwise stay in one file. ``tasks`` is the number of shuffle
    tasks, for instance :func:`~lakeforge.operators.layout.shuffle_tasks` of the
    input, so that a task sorts no more of a larger table.
    """
    settings = {"spark__sql__shuffle__partitions": str(tasks)} if tasks else {}
    with session_conf(df.sparkSession, **settings):
        df.orderBy(*keys).write.mode("overwrite").parquet(path)
