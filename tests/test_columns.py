"""Column operators."""

from __future__ import annotations

import pytest

from lakeforge.operators import columns as co


def test_rename_refuses_clash(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    assert co.rename(df, {"name": "fname", "missing": "x"}).columns == ["id", "fname"]
    with pytest.raises(co.ColumnClashError):
        co.rename(df, {"name": "id"})


def test_apply_schema_by_position(spark):
    # Rows made up for the test: text fields from a headerless file, one bad number.
    df = spark.createDataFrame([("1", "Ada", "55"), ("2", "Bo", "x")], "_c0 string, _c1 string, _c2 string")
    out = co.apply_schema(df, "id int, name string, sal int").collect()
    assert [tuple(r) for r in out] == [(1, "Ada", 55), (2, "Bo", None)]
    assert co.rename_all(df, ["a", "b", "c"]).columns == ["a", "b", "c"]


def test_python_function_registered_for_sql(spark):
    from lakeforge.functions.udfs import register_python_upper, register_sql_upper

    df = spark.createDataFrame([("writer",), (None,), ("Pilot",)], "p string")
    df.createOrReplaceTempView("profs")
    py_fn, sql_fn = register_python_upper(spark), register_sql_upper(spark)
    got = spark.sql(f"SELECT {py_fn}(p) AS a, {sql_fn}(p) AS b, upper(p) AS c FROM profs").collect()
    assert all(r["a"] == r["b"] == r["c"] for r in got)
    kept = spark.sql(f"SELECT p FROM profs WHERE {py_fn}(p) = 'WRITER'").collect()
    assert [r["p"] for r in kept] == ["writer"]
