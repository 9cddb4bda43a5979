"""Shuffles of larger inputs have more tasks, so that the memory of one does not grow with the input."""

from __future__ import annotations

import glob

import pytest

from lakeforge.operators.layout import TASKS_PER_SPLIT
from lakeforge.operators.relational import exact_dedup, latest_per_key
from lakeforge.plans import outliers
from lakeforge.session import session_conf
from lakeforge.streaming import jobs

USUAL = 8  # shuffle partitions of the test session


@pytest.fixture
def many_splits(spark):
    """Small files read in many splits, as large ones are; small shuffle shares stay apart."""
    settings = {"spark__sql__files__maxPartitionBytes": "64k", "spark__sql__files__openCostInBytes": "0", "spark__sql__adaptive__coalescePartitions__enabled": "false"}
    with session_conf(spark, **settings):
        yield


def test_versions_and_copies_are_dealt_to_more_tasks(spark):
    rows = spark.range(0, 600, 1, 6).selectExpr("id % 200 AS k", "id AS at")
    latest = latest_per_key(rows, ["k"], "at")
    assert latest.rdd.getNumPartitions() == exact_dedup(rows).rdd.getNumPartitions() == 6 * TASKS_PER_SPLIT
    assert {tuple(r) for r in latest.collect()} == {(k, 400 + k) for k in range(200)}


def test_unusual_amounts_are_set_aside_by_more_tasks(spark, small_dir, tmp_path, many_splits):
    outliers.txn_amount_outliers(spark, small_dir, out_dir=str(tmp_path / "out"))
    assert len(glob.glob(f"{tmp_path}/out/part=clean/*.parquet")) > 2 * USUAL


def test_landed_transactions_are_merged_by_more_tasks(spark, small_dir, tmp_path, many_splits):
    jobs.upsert_stream(spark, f"{small_dir}/txns.parquet", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert len(glob.glob(f"{tmp_path}/out/*/*.parquet")) > 2 * USUAL
