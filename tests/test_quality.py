"""Declared quality rules. Hand-made rows are invented for the tests."""

from __future__ import annotations

import os

import pytest

from lakeforge.plans import quality
from lakeforge.plans.quality import Rule
from tests.compare import assert_same_bag


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_quality_suite(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no folder {folder}")
    assert_same_bag(quality.raw_quality_suite(spark, data), data, quality.RAW_QUALITY_SUITE_SQL)


@pytest.fixture
def small_tables(spark, tmp_path):
    people = [(1, "Rome", "02-29-2024"), (1, "rome", "02-30-2024"), (2, "", None), (None, None, "x"), (None, "Rome", "12-31-2023")]
    spark.createDataFrame(people, "id int, city string, day string").write.parquet(f"{tmp_path}/people.parquet")
    spark.createDataFrame([("Rome",), ("Rome",), (None,)], "name string").write.parquet(f"{tmp_path}/cities.parquet")
    return str(tmp_path)


def test_failing_rows_name_their_rules(spark, small_tables):
    rules = [Rule("filled", "people", "*"), Rule("unique", "people", "id"), Rule("known", "people", "city", ("cities", "name")), Rule("date", "people", "day")]
    report = quality.check_tables(spark, small_tables, rules, f"{small_tables}/failed")
    assert {tuple(r) for r in report.collect()} == {
        ("filled", "people", "id", 5, 2), ("filled", "people", "city", 5, 1), ("filled", "people", "day", 5, 1),
        ("unique", "people", "id", 3, 2), ("known", "people", "city", 4, 2), ("date", "people", "day", 4, 2),
    }
    rows = {(r.id, r.city): {tuple(f) for f in r[quality.FAILURES]} for r in spark.read.parquet(f"{small_tables}/failed/people").collect()}
    assert rows == {
        (1, "Rome"): {("unique", "id")}, (1, "rome"): {("unique", "id"), ("known", "city"), ("date", "day")},
        (2, ""): {("known", "city"), ("filled", "day")}, (None, None): {("filled", "id"), ("filled", "city"), ("date", "day")},
        (None, "Rome"): {("filled", "id")},
    }


def test_mandatory_rules_stop_the_load(spark, small_tables):
    with pytest.raises(quality.QualityError, match="people.id is not unique in 2 rows"):
        quality.check_tables(spark, small_tables, [Rule("unique", "people", "id", mandatory=True)], f"{small_tables}/failed")
    assert spark.read.parquet(f"{small_tables}/failed/people").count() == 2
    passed = quality.check_tables(spark, small_tables, [Rule("filled", "cities", "name"), Rule("unique", "people", "city")], f"{small_tables}/other")
    assert passed.count() == 2
