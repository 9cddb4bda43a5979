"""Generic operators: unions that reconcile types, keep-latest."""

from __future__ import annotations

from lakeforge.operators.relational import latest_per_key
from lakeforge.operators.unions import union_by_name, union_positional, union_sources


def test_union_widens_clashing_types(spark):
    a = spark.createDataFrame([("x", 1, 2.5)], "k string, n int, v double")
    b = spark.createDataFrame([("y", "neg", 3)], "k string, n string, w bigint")
    out = union_by_name([a, b])
    assert dict(out.dtypes) == {"k": "string", "n": "string", "v": "double", "w": "bigint"}
    assert sorted(tuple(r) for r in out.collect()) == [("x", "1", 2.5, None), ("y", "neg", None, 3)]


def test_union_positional_and_sources(spark):
    a = spark.createDataFrame([("a", "1")], "p string, q string")
    b = spark.createDataFrame([("b", "2")], "q string, p string")
    assert [tuple(r) for r in union_positional(a, b).collect()] == [("a", "1"), ("b", "2")]
    tagged = union_sources({"one": a, "two": b})
    assert sorted(tuple(r) for r in tagged.collect()) == [("2", "b", "two"), ("a", "1", "one")]


def test_latest_per_key_with_copies(spark):
    # Versions made up for the test: a re-sent copy and a later correction.
    rows = [(1, 10, "a"), (1, 10, "a"), (1, 20, "b"), (2, 5, "c")]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "ts").collect())
    assert got == [(1, 20, "b"), (2, 5, "c")]
