"""Catalog table life cycle and the reusable delimited loader."""

from __future__ import annotations

import pytest

from lakeforge.plans import warehouse as wh
from lakeforge.sources.delimited import load_delimited
from tests.compare import assert_same_bag


@pytest.mark.parametrize(
    "fn,sql",
    [(wh.order_status_partition_reload, wh.ORDER_STATUS_PARTITION_RELOAD_SQL), (wh.segment_summary_tables, wh.SEGMENT_SUMMARY_TABLES_SQL)],
    ids=["order_status_partition_reload", "segment_summary_tables"],
)
def test_matches_duckdb(spark, small_dir, fn, sql):
    assert_same_bag(fn(spark, small_dir), small_dir, sql)


def test_partition_ops_keep_other_partitions(spark, small_dir):
    wh.order_status_partition_reload(spark, small_dir, name="orders_status_t")
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS orders_status_t").collect()}
    assert {"o_orderstatus=F", "o_orderstatus=O"} <= parts


def test_bucketed_declaration(spark, small_dir):
    wh.segment_summary_tables(spark, small_dir, 4, name="seg_t")
    info = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED seg_t").collect()}
    assert info.get("Num Buckets") == "4"


def test_loader_modes(spark, tmp_path):
    # Delimited lines made up for the test: a good row, a bad age and a short row.
    path = tmp_path / "in.csv"
    path.write_text("id,name,age\n1,Ada,55\n2,Bo,x\n3,Cy\n")
    schema = "id int, name string, age int"
    assert load_delimited(spark, str(path), header=True, schema=schema).count() == 3
    dropped = load_delimited(spark, str(path), header=True, schema=schema, mode="dropmalformed")
    assert [r["id"] for r in dropped.collect()] == [1]
    bad = load_delimited(spark, str(path), header=True, schema=schema + ", bad string", corrupt_column="bad")
    assert sorted(r["bad"] for r in bad.collect() if r["bad"]) == ["2,Bo,x", "3,Cy"]
    inferred = load_delimited(spark, str(path), header=True, infer_schema=True)
    assert inferred.schema["age"].dataType.simpleString() == "string"
    with pytest.raises(Exception):
        load_delimited(spark, str(path), header=True, schema=schema, mode="failfast").collect()
