"""Transaction and order queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import orders, transactions as tx
from tests.compare import assert_same_bag, duckdb_rows

CASES = [
    (tx.txn_count, tx.TXN_COUNT_SQL),
    (tx.txn_distinct_customers, tx.TXN_DISTINCT_CUSTOMERS_SQL),
    (tx.txn_amount_mean, tx.TXN_AMOUNT_MEAN_SQL),
    (tx.txn_latest_version, tx.TXN_LATEST_VERSION_SQL),
    (tx.txn_exact_dedup, tx.TXN_EXACT_DEDUP_SQL),
    (tx.txn_state_category_totals, tx.TXN_STATE_CATEGORY_TOTALS_SQL),
    (tx.txn_top_customers, tx.TXN_TOP_CUSTOMERS_SQL),
    (tx.txn_rank_per_state, tx.TXN_RANK_PER_STATE_SQL),
    (tx.txn_preview, tx.TXN_PREVIEW_SQL),
    (tx.txn_customer_daily_spend, tx.TXN_CUSTOMER_DAILY_SPEND_SQL),
    (tx.txn_late_rows, tx.TXN_LATE_ROWS_SQL),
    (tx.txn_spendby_standardise, tx.TXN_SPENDBY_STANDARDISE_SQL),
    (tx.txn_sql_on_files, tx.TXN_SQL_ON_FILES_SQL),
    (tx.txn_correction_report, tx.TXN_CORRECTION_REPORT_SQL),
    (orders.nation_segment_last_order, orders.NATION_SEGMENT_LAST_ORDER_SQL),
    (orders.order_qty_zeros_last, orders.ORDER_QTY_ZEROS_LAST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small_dir, fn, sql):
    assert_same_bag(fn(spark, small_dir), small_dir, sql)


def test_approx_distinct_within_bounds(spark, small_dir):
    got = {r["state"]: (r["approx_customers"], r["rows"]) for r in tx.txn_approx_distinct_customers(spark, small_dir).collect()}
    exact = duckdb_rows(small_dir, "SELECT state, count(DISTINCT custno) AS c, count(*) AS n FROM txns GROUP BY state")
    for state, c, n in exact.itertuples(index=False, name=None):
        key = None if state != state else state
        approx, rows = got[key]
        assert rows == n
        assert abs(approx - c) <= (2 if c <= 100 else 0.05 * c)


def test_quantiles_within_rank_error(spark, small_dir):
    res = tx.txn_category_amount_quantiles(spark, small_dir).collect()
    pdf = duckdb_rows(small_dir, "SELECT category, amount FROM txns WHERE amount IS NOT NULL")
    for r in res:
        vals = sorted(pdf[pdf.category == r["category"]].amount)
        m = len(vals)
        assert r["n"] == m
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            import math
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * m + 1


def test_partition_counts_cover_table(spark, small_dir):
    res = tx.txn_partition_counts(spark, small_dir, 8).collect()
    assert all(0 <= r["partition_id"] < 8 for r in res)
    assert sum(r["rows"] for r in res) == tx.txn_count(spark, small_dir).first()["rows"]


def test_rank_per_state_pre_limits_before_shuffle(spark, small_dir):
    plan = tx.txn_rank_per_state(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_state_amounts_from_export(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "wide")
    spark.read.parquet(f"{tiny_dir}/txns.parquet").write.csv(path)
    assert_same_bag(tx.state_amounts_from_export(spark, path, 100.0), tiny_dir, tx.TXN_STATE_AMOUNTS_SQL)


def test_zeros_last_literal(spark):
    df = spark.createDataFrame([([3, 0, -1, 0, 2],)], "a array<int>")
    assert df.select(orders.zeros_last(F.col("a")).alias("z")).first()["z"] == [-1, 2, 3, 0, 0]


def test_amount_summary(spark, small_dir):
    import math

    r = tx.txn_amount_summary(spark, small_dir).first()
    pdf = duckdb_rows(small_dir, "SELECT amount FROM txns WHERE amount IS NOT NULL")
    vals = sorted(pdf.amount)
    n = len(vals)
    exact = duckdb_rows(small_dir, "SELECT count(amount) c, avg(amount) m, stddev_samp(amount) s, min(amount) lo, max(amount) hi FROM txns").iloc[0]
    assert r["count"] == exact.c and r["min"] == exact.lo and r["max"] == exact.hi
    assert abs(r["mean"] - exact.m) < 1e-9 and abs(r["stddev"] - exact.s) < 1e-9
    for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_state_amounts_of_values_with_line_breaks(spark, tmp_path):
    rows = [(1, "a", 2, 150.0, "c", "two\nlines", "x", "Ohio"), (2, "a", 2, 99.0, "c", "p", "x", "Iowa")]
    spark.createDataFrame(rows, "a long, b string, c long, d double, e string, f string, g string, h string").write.csv(str(tmp_path / "csv"))
    assert [tuple(r) for r in tx.state_amounts_from_export(spark, str(tmp_path / "csv")).collect()] == [(1, 150.0, "Ohio")]
