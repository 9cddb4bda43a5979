"""Per-file headers, layout unions and schema evolution of the stock feeds."""

from __future__ import annotations

import os

import pytest

from lakeforge.plans import stock_feeds as sf
from lakeforge.sources.tables import read_table
from tests.compare import assert_same_bag, spark_rows

CASES = [
    (sf.stock_feed_union_positional, sf.STOCK_FEED_UNION_POSITIONAL_SQL),
    (sf.stock_feed_union_by_name, sf.STOCK_FEED_UNION_BY_NAME_SQL),
    (sf.stock_feed_union_widen, sf.STOCK_FEED_UNION_WIDEN_SQL),
    (sf.stock_hourly_migrate, sf.STOCK_HOURLY_MIGRATE_SQL),
    (sf.stock_daily_evolve, sf.STOCK_DAILY_EVOLVE_SQL),
    (sf.stock_feed_layout_inventory, sf.STOCK_FEED_LAYOUT_INVENTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small_dir, fn, sql):
    assert_same_bag(fn(spark, small_dir), small_dir, sql)


def test_store_is_mergeable_and_rerun_safe(spark, small_dir, tmp_path):
    out = str(tmp_path / "store")
    sf.migrate_hourly(spark, small_dir, out)
    pq = sf.read_store(spark, f"{out}/parquet")
    orc = sf.read_store(spark, f"{out}/orc", "orc")
    assert set(sf.STOCK_COLUMNS) <= set(pq.columns)
    assert spark_rows(sf.evolve_types(pq)) == spark_rows(sf.evolve_types(orc))
    # One batch directory per feed file.
    files = read_table(spark, small_dir, "stock_feed_lines").select("path").distinct().count()
    assert len([d for d in os.listdir(f"{out}/parquet") if d.startswith("batch=")]) == files
    before = pq.count()
    # Rerunning one file's batch replaces it and leaves the others alone.
    lines = read_table(spark, small_dir, "stock_feed_lines")
    first = lines.select("path").orderBy("path").first()["path"]
    sf.append_hourly_batches(lines.where(lines.path == first), f"{out}/parquet")
    assert sf.read_store(spark, f"{out}/parquet").count() == before


def test_files_of_similar_paths_and_new_columns_are_kept(spark, tmp_path):
    # Feed lines made up for the test: paths that differ in one sign, unknown columns, one named like a store column.
    rows = [
        ("f/a/x", 1, "stock~value"), ("f/a/x", 2, "AAA~1"),
        ("f/a_x", 1, "stock~volume~batch~cat.no"), ("f/a_x", 2, "BBB~77~9~"), ("f/a_x", 3, "CCC"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    lines.write.parquet(str(tmp_path / "stock_feed_lines.parquet"))
    got = sf.stock_daily_evolve(spark, str(tmp_path), str(tmp_path / "store"))
    assert set(got.columns) == {*sf.STOCK_COLUMNS, "feed_batch", "cat.no", "volume"}
    found = {(r["stock"], r["value"], r["volume"], r["feed_batch"]) for r in got.collect()}
    assert found == {("AAA", 1.0, None, None), ("BBB", None, "77", "9"), ("CCC", None, None, None)}


def test_unions_read_the_feed_twice_at_most(spark, small_dir):
    for union in (sf.stock_feed_union_positional, sf.stock_feed_union_by_name, sf.stock_feed_union_widen):
        plan = union(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") <= 2
