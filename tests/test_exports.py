"""Round trips of transaction exports and the effects of writer settings."""

from __future__ import annotations

import glob
import gzip
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.parsing import us_date
from lakeforge.plans import exports as ex
from lakeforge.sinks import files
from lakeforge.sinks.days import replace_days
from tests.compare import assert_same_bag

CASES = [
    (ex.txn_export_csv, ex.TXNS_SQL),
    (ex.txn_export_json_gzip, ex.TXNS_SQL),
    (ex.txn_export_orc_parquet, ex.TXN_EXPORT_ORC_PARQUET_SQL),
    (ex.txn_write_modes, ex.TXNS_TWICE_SQL),
    (ex.txn_partitioned_export, ex.TXN_PARTITIONED_EXPORT_SQL),
    (ex.state_summary_single_file, ex.STATE_SUMMARY_SQL),
    (ex.txn_insert_into_table, ex.TXNS_TWICE_SQL),
    (ex.txn_daily_reload, ex.TXN_DAILY_RELOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tiny_dir, fn, sql):
    assert_same_bag(fn(spark, tiny_dir), tiny_dir, sql)


def test_gzip_files(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "j")
    ex.txn_export_json_gzip(spark, tiny_dir, out)
    parts = glob.glob(f"{out}/part-*")
    assert parts and all(p.endswith(".json.gz") for p in parts)
    with gzip.open(parts[0], "rt") as fh:
        fh.readline()


def test_single_file(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "s")
    ex.state_summary_single_file(spark, tiny_dir, out)
    assert len(glob.glob(f"{out}/part-*")) == 1


def test_csv_refuses_existing_folder(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "c")
    ex.txn_export_csv(spark, tiny_dir, out)
    with pytest.raises(Exception):
        ex.txn_export_csv(spark, tiny_dir, out)


def test_category_directories_and_pruning(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "p")
    df = ex.txn_partitioned_export(spark, tiny_dir, out)
    cats = {r[0] for r in spark.read.parquet(f"{tiny_dir}/txns.parquet").select("category").distinct().collect()}
    assert len([d for d in os.listdir(out) if d.startswith("category=")]) == len(cats)
    one = sorted(cats)[0]
    plan = df.where(df.category == one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_daily_reload_partitions(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "d")
    ex.load_txn_days(spark, tiny_dir, out)
    dirs = [d for d in os.listdir(out) if d.startswith("txn_day=")]
    assert "txn_day=__HIVE_DEFAULT_PARTITION__" in dirs
    first = sorted(d for d in dirs if "HIVE" not in d)[0]
    before = sorted(os.listdir(os.path.join(out, first)))
    ex.load_txn_days(spark, tiny_dir, out, [None])
    assert sorted(os.listdir(os.path.join(out, first))) == before
    assert_same_bag(ex.read_txn_days(spark, out), tiny_dir, ex.TXN_DAILY_RELOAD_SQL)


def test_a_load_stopped_midway_is_repaired_by_a_rerun(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "d")
    ex.load_txn_days(spark, tiny_dir, out)
    rows = ex.read_txn_days(spark, out)
    last = rows.agg(F.max("txn_day")).first()[0]
    source = spark.read.parquet(f"{tiny_dir}/txns.parquet").withColumn("txn_day", us_date(F.col("txndate")))
    top = source.where(F.col("txn_day") == last).agg(F.max("txnno")).first()[0]
    fails = source.withColumn("city", F.when(F.col("txnno") == top, F.raise_error(F.lit("stopped"))).otherwise(F.col("city")))
    with pytest.raises(Exception, match="stopped"):
        replace_days(fails, out, "txn_day", [last])
    ex.load_txn_days(spark, tiny_dir, out, [last])
    assert_same_bag(ex.read_txn_days(spark, out), tiny_dir, ex.TXN_DAILY_RELOAD_SQL)


def test_a_day_load_filters_the_scan(spark, tiny_dir, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(ex, "replace_days", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    ex.load_txn_days(spark, tiny_dir, str(tmp_path), [date(2026, 1, 2), date(2026, 1, 3)])
    assert "PushedFilters: [In(txndate, [01-02-2026,01-03-2026])]" in plans[0]


def test_partitioned_export_keeps_odd_categories(spark, tmp_path):
    names = ["", None, "\\", "\\x", "a/b=c", " ", "Toys"]
    spark.createDataFrame([(i, c) for i, c in enumerate(names)], "txnno long, category string").selectExpr(
        "txnno", "'01-02-2026' AS txndate", "1L AS custno", "1.5D AS amount", "category", "'p' AS product", "'c' AS city", "'s' AS state", "'cash' AS spendby", "timestamp'2026-01-02' AS load_ts"
    ).write.parquet(str(tmp_path / "txns.parquet"))
    found = ex.txn_partitioned_export(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.txnno: r.category for r in found.collect()} == dict(enumerate(names))
    assert [r.txnno for r in found.where("category = ''").collect()] == [0]


def test_delimited_files_have_limited_rows(spark, tmp_path):
    rows = spark.range(250).selectExpr("id", "'a\\nb' AS text").coalesce(1)
    files.write_csv(rows, str(tmp_path / "out"), rows_per_file=100)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert files.read_csv(spark, str(tmp_path / "out"), "id long, text string").exceptAll(rows).isEmpty()
