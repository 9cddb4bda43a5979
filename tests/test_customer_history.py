"""Past states, validity periods and exact quantiles. Hand-made rows are invented for the tests."""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta

import pytest

from lakeforge.operators.quantiles import exact_quantiles
from lakeforge.operators.temporal import state_on_days
from lakeforge.plans import customer_history, outliers
from lakeforge.plans.transactions import LATEST_TXNS_SQL
from tests.compare import assert_same_bag

CHANGES = "custid long, firstname string, lastname string, city string, age int, createdt date, transactamt int, upddt date"
DAY = date(2026, 1, 1)


def _changes(spark, rows):
    return spark.createDataFrame([(c, "A", None, city, age, DAY, amount, DAY + timedelta(d)) for c, d, city, age, amount in rows], CHANGES)


def test_enrich_asof(spark, small_dir):
    assert_same_bag(customer_history.txn_enrich_asof(spark, small_dir), small_dir, customer_history.TXN_ENRICH_ASOF_SQL)


def test_change_history(spark, small_dir):
    assert_same_bag(customer_history.cust_change_history(spark, small_dir), small_dir, customer_history.CUST_CHANGE_HISTORY_SQL)


def test_state_on_days_takes_the_latest_row_on_or_before(spark):
    history = spark.createDataFrame([(1, DAY, "a"), (1, DAY, "a"), (1, DAY + timedelta(3), None), (2, DAY, "z")], "k long, day date, city string")
    wanted = spark.createDataFrame([(1, DAY + timedelta(d)) for d in (-1, 0, 2, 3, 9)] + [(1, None), (3, DAY)], "k long, day date")
    found = {(r.k, r.day): r.city for r in state_on_days(wanted, history, ["k"], "day").collect()}
    assert found == {(1, DAY + timedelta(d)): c for d, c in ((-1, None), (0, "a"), (2, "a"), (3, None), (9, None))} | {(3, DAY): None}


def test_late_and_repeated_days_change_nothing(spark, tmp_path):
    rows = [(1, 0, "Ulm", 30, 5), (1, 4, "Ulm", 30, 9), (1, 2, "Bonn", 30, 7), (2, 1, None, None, 1), (2, 3, None, None, 2), (3, 5, "Kiel", 9, 0)]
    expected = None
    for k, order in enumerate(itertools.islice(itertools.permutations(rows), 0, None, 240)):
        target = str(tmp_path / str(k))
        for part in (order[:2], order[2:], order[1:3]):
            customer_history.merge_change_days(spark, target, _changes(spark, part))
        found = sorted(tuple(r) for r in customer_history.read_history(spark, target).select("custid", "city", "valid_from", "valid_to", "is_current").collect())
        expected = expected or found
        assert found == expected
    day = [DAY + timedelta(d) for d in range(6)]
    assert expected[:3] == [(1, "Bonn", day[2], day[3], False), (1, "Ulm", day[0], day[1], False), (1, "Ulm", day[4], None, True)]
    assert expected[3:] == [(2, None, day[1], None, True), (3, "Kiel", day[5], None, True)]


def test_outliers_and_clean_rows_are_all_transactions(spark, small_dir, tmp_path):
    found = outliers.txn_amount_outliers(spark, small_dir, out_dir=str(tmp_path / "t"))
    assert_same_bag(found, small_dir, outliers.TXN_AMOUNT_OUTLIERS_SQL)
    assert found.count() > 0
    both = spark.read.parquet(str(tmp_path / "t")).select("txnno", "amount", "category", "load_ts")
    assert_same_bag(both, small_dir, f"SELECT txnno, amount, category, load_ts FROM ({LATEST_TXNS_SQL})")


@pytest.mark.parametrize("spread", [3, 10**6])
def test_exact_quantiles_match_sorted_values(spark, spread):
    rng = random.Random(spread)
    groups = {g: [rng.randint(-spread, spread) for _ in range(n)] for g, n in (("a", 400), ("b", 1), (None, 7))}
    rows = [(g, v) for g, values in groups.items() for v in values]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", {"low": 25, "mid": 50, "high": 75}).collect()

    def smallest(values, percent):
        return next(v for i, v in enumerate(sorted(values)) if 100 * (i + 1) >= percent * len(values))

    assert {tuple(r) for r in found} == {(g, *(smallest(v, p) for p in (25, 50, 75))) for g, v in groups.items()}
