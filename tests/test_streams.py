"""Streaming jobs: results equal the batch definitions; restarts neither repeat nor skip."""

from __future__ import annotations

import os

import pytest

from lakeforge.plans import streams as st
from lakeforge.plans.transactions import LATEST_TXNS_SQL, TXN_EXACT_DEDUP_SQL
from lakeforge.streaming import jobs
from tests.compare import assert_same_bag

CASES = [
    (st.txn_stream_state_totals, st.TXN_STREAM_STATE_TOTALS_SQL),
    (st.txn_stream_dedup, TXN_EXACT_DEDUP_SQL),
    (st.txn_stream_upsert, LATEST_TXNS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tiny_dir, fn, sql):
    assert_same_bag(fn(spark, tiny_dir), tiny_dir, sql)


def landing_batches(spark, tiny_dir, folder, parts):
    """Split the table into files by load time, as if they had landed one after another."""
    t = spark.read.parquet(f"{tiny_dir}/txns.parquet")
    t.repartitionByRange(parts, "load_ts").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_restart_counts_each_row_once(spark, tiny_dir, tmp_path):
    src, land = str(tmp_path / "src"), str(tmp_path / "land")
    files = landing_batches(spark, tiny_dir, src, 4)
    os.makedirs(land)
    ck, tgt = str(tmp_path / "ck"), str(tmp_path / "tgt")
    for i, f in enumerate(files):
        os.link(os.path.join(src, f), os.path.join(land, f))
        if i in (1, 3):
            jobs.running_state_totals(spark, land, tgt, ck)
            jobs.upsert_stream(spark, land, str(tmp_path / "up"), str(tmp_path / "ck2"))
            jobs.dedup_stream(spark, land, str(tmp_path / "dd"), str(tmp_path / "ck3"))
    assert_same_bag(jobs.running_state_totals(spark, land, tgt, ck), tiny_dir, st.TXN_STREAM_STATE_TOTALS_SQL)
    assert_same_bag(jobs.upsert_stream(spark, land, str(tmp_path / "up"), str(tmp_path / "ck2")), tiny_dir, LATEST_TXNS_SQL)
    assert_same_bag(jobs.dedup_stream(spark, land, str(tmp_path / "dd"), str(tmp_path / "ck3")), tiny_dir, TXN_EXACT_DEDUP_SQL)


def test_empty_landing_gives_empty_results(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    out = str(tmp_path / "o")
    assert jobs.running_state_totals(spark, str(land), f"{out}/t", f"{out}/c1").count() == 0
    assert jobs.upsert_stream(spark, str(land), f"{out}/u", f"{out}/c2").count() == 0
    assert jobs.dedup_stream(spark, str(land), f"{out}/d", f"{out}/c3").count() == 0


def test_streams_read_a_table_of_part_files_in_any_order(spark, small_dir, tmp_path):
    from lakeforge.streaming import jobs
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{small_dir}/txns.parquet")
    rows.repartition(4, F.xxhash64("txnno")).write.parquet(str(tmp_path / "txns.parquet"))
    passed = jobs.dedup_stream(spark, str(tmp_path / "txns.parquet"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert passed.count() == rows.select("txnno", "load_ts").distinct().count()
