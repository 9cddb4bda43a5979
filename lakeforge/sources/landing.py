"""Reading landed text files as lines, with file selection by folder, wildcard or name filter.

Landed files are plain text. A scan returns one row per line with ``path``,
the file's path relative to the landing root, so jobs can report where each
row came from and treat each file by its own header. Selection options map to
Spark's file-source options: a directory (files directly inside it), a
wildcard, a recursive walk and a file-name filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a scanned file relative to the landing ``root`` folder.

    Spark reports paths in URL form; they are decoded, so a space stays a space.
    """
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    marker = root.rstrip("/") + "/"
    if "://" in marker:
        marker = marker.split("://", 1)[1]
    return F.substr(file_path, F.instr(file_path, marker) + F.lit(len(marker)))


def read_lines(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    recursive: bool = False,
    name_filter: str | None = None,
) -> DataFrame:
    """Lines of the selected files under ``root`` as (path, line).

    ``paths`` are relative to ``root`` and may hold wildcards. With
    ``recursive`` every file below each path is read; ``name_filter`` keeps only
    files whose name matches the wildcard.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    full = [f"{root.rstrip('/')}/{p.strip('/')}" for p in paths]
    return reader.text(full).select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("line")
    )


def read_directory_lines(spark: SparkSession, root: str, directory: str) -> DataFrame:
    """Lines of the files directly inside ``directory`` (not its subdirectories)."""
    d = directory.strip("/")
    lines = read_lines(spark, root, [d])
    parent = F.regexp_replace(F.col("path"), r"/[^/]*$", "")
    return lines.where(parent == F.lit(d))


def read_whole_files(spark: SparkSession, root: str, paths: Sequence[str], recursive: bool = True) -> DataFrame:
    """One row per file: (path, value) with the whole text, for per-file headers and line numbers."""
    reader = spark.read.option("recursiveFileLookup", recursive)
    full = [f"{root.rstrip('/')}/{p.strip('/')}" for p in paths]
    return reader.text(full, wholetext=True).select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"), "value"
    )
