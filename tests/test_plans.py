"""Plan shape checks: native evaluation, pushed filters and pruned columns."""

from __future__ import annotations

import pytest

from lakeforge.plans import documents, orders, transactions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, tiny_dir):
    plan = plan_of(orders.nation_segment_last_order(spark, tiny_dir))
    assert "ReadSchema: struct<o_custkey:bigint,o_totalprice:double,o_orderdate:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(o_custkey)]" in plan


def test_skewed_customer_is_combined_before_shuffle(spark, tiny_dir):
    plan = plan_of(transactions.txn_state_category_totals(spark, tiny_dir))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "Expand" not in plan  # no row replication for the distinct count


def test_latest_version_limits_before_shuffle(spark, tiny_dir):
    plan = plan_of(transactions.txn_latest_version(spark, tiny_dir))
    # Dealt out by key first: one limit, in the stage that follows the only shuffle.
    assert "WindowGroupLimit" in plan and "Partial" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("WindowGroupLimit")


def test_versions_and_copies_are_dealt_out_before_they_are_held(spark, tiny_dir):
    plan = plan_of(transactions.txn_latest_version(spark, tiny_dir))
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("WindowGroupLimit")
    plan = plan_of(transactions.txn_exact_dedup(spark, tiny_dir))
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("HashAggregate")
    assert plan.count("Exchange") == 1


def test_document_files_are_read_as_binary_content(spark, tmp_path):
    (tmp_path / "7.txt").write_bytes("é\r\nb\n".encode())
    (tmp_path / "8.txt").write_bytes(b"")
    lines = documents.read_document_files(spark, str(tmp_path))
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [(7, 1, "é", 1), (7, 2, "b", 1)]
    assert "binaryfile" in plan_of(lines).lower()


def test_word_count_combines_before_shuffle(spark, tiny_dir):
    plan = plan_of(documents.doc_word_count(spark, tiny_dir))
    assert "partial_count" in plan
