"""Customer-change jobs: lookups, summaries, day loads, master upserts and exports."""

from __future__ import annotations

import glob
import os

import pytest

from lakeforge.operators.merge import compact, merge_latest, read_merged


def files_of(folder) -> set[str]:
    return set(glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_merge_appends_only_newer_rows(spark, tmp_path):
    # Versions made up for the test, with a NULL key and a NULL order.
    master, schema = str(tmp_path / "m"), "k int, at int, v string"

    def merge(*rows):
        merge_latest(spark, master, spark.createDataFrame(rows, schema), ["k"], "at")
        return sorted((tuple(r) for r in read_merged(spark, master, ["k"], "at", schema).collect()), key=str)

    assert merge((1, 1, "a"), (2, None, "b"), (None, 1, "c")) == [(1, 1, "a"), (2, None, "b"), (None, 1, "c")]
    before = files_of(master)
    assert merge((1, 0, "old"), (1, 2, "new"), (2, 1, "e"), (None, 1, "c")) == [(1, 2, "new"), (2, 1, "e"), (None, 1, "c")]
    assert before < files_of(master)
    assert spark.read.parquet(master).count() == 5


def test_a_table_of_one_merge_is_read_without_a_shuffle(spark, tmp_path):
    # Versions made up for the test: repeated keys, equal copies, a NULL key and a NULL order.
    rows, schema = [(1, 1, "a"), (1, 2, "b"), (2, None, "c"), (2, None, "c"), (None, 1, "d"), (None, 3, "e")], "k int, at int, v string"
    first, compacted = str(tmp_path / "first"), str(tmp_path / "compacted")

    def read(table):
        found = read_merged(spark, table, ["k"], "at", schema)
        return sorted((tuple(r) for r in found.collect()), key=str), "Exchange" in found._jdf.queryExecution().executedPlan().toString()

    merge_latest(spark, first, spark.createDataFrame(rows, schema), ["k"], "at")
    assert read(first) == ([(1, 2, "b"), (2, None, "c"), (None, 3, "e")], False)
    merge_latest(spark, first, spark.createDataFrame([(1, 3, "f"), (None, 4, "g")], schema), ["k"], "at")
    current = [(1, 3, "f"), (2, None, "c"), (None, 4, "g")]
    assert read(first) == (current, True)
    compact(spark, first, compacted, ["k"], "at", schema)
    assert read(compacted) == (current, False)
