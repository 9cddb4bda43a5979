"""Feed loads, schema drift, personal data tags and published tables. Hand-made rows are invented for the tests."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from lakeforge.functions.udfs import register_age_group
from lakeforge.plans import governance, landing, stock_bars
from lakeforge.sources import feeds
from tests.compare import assert_same_bag, duckdb_rows

LINES = "path string, line_no int, line string"


def test_feed_settings(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "x|y"), ("f", 2, "1| 2.5 "), ("f", 3, ""), ("f", 4, "7|"), ("g", 1, "3|1e5"), ("g", 2, "4")], LINES)
    feed = feeds.Feed("t", ("n", "amount"), ("int", "double"), "amount", sep="|", quoted=False, header="x|y")
    audit = {tuple(r) for r in feeds.load_feed(lines, feed, str(tmp_path / "a")).collect()}
    assert audit == {("t", "f", 1, 2, 0, 2.5), ("t", "g", 0, 0, 2, None)}
    assert sorted(tuple(r) for r in feeds.loaded_rows(lines, feed, str(tmp_path / "a")).collect()) == [(1, 2.5), (7, None)]
    with pytest.raises(Exception, match="malformed line in feed t"):
        feeds.load_feed(lines, replace(feed, strict=True), str(tmp_path / "b"))
    assert feeds.inferred_types(lines.where("path = 'f'"), feed) == ("int", "string")
    inferred = feeds.parse(lines.where("line <> '1| 2.5 '"), replace(feed, types=None))
    assert dict(inferred.dtypes)["n"] == "int" and dict(inferred.dtypes)["amount"] == "string"


def test_stock_schema_drift_report(spark, small_dir):
    assert_same_bag(landing.stock_schema_drift_report(spark, small_dir), small_dir, landing.STOCK_SCHEMA_DRIFT_REPORT_SQL)


def test_drift_of_new_columns(spark):
    rows = [("a", 1, "s~New~new"), ("a", 2, "x~3~"), ("a", 3, "y~3000000000"), ("a", 4, ""), ("b", 1, "new"), ("c", 1, "New~q.r"), ("c", 2, "-1.5~1.")]
    found = {r.column_name: tuple(r)[1:] for r in landing.column_drift(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {
        "s": (1, "a", "a", 2, 2, "string"), "New": (2, "a", "c", 3, 3, "double"), "new": (2, "a", "b", 2, 0, "string"), "q.r": (1, "c", "c", 1, 1, "string"),
    }


def test_pii_column_tagging(spark, small_dir):
    found = {(r.table_name, r.column_name, r.kind): (r.filled_rows, r.matching_rows) for r in governance.pii_column_tagging(spark, small_dir).collect()}
    patterns = {
        "phone": r"[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|[0-9]{10}", "id_number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}", "email": r"[^\s@]+@[^\s@]+\.[^\s@]+",
    }
    expected = {}
    for table in governance.RAW_TABLES:
        for column, values in duckdb_rows(small_dir, f"SELECT * FROM {table}").items():
            values = [v for v in values if isinstance(v, str) or hasattr(v, "tolist") and v.dtype == object]
            for kind, pattern in patterns.items():
                n = sum(any(re.search(pattern, x, re.ASCII) for x in ([v] if isinstance(v, str) else v) if x is not None) for v in values)
                if n:
                    expected[table, column, kind] = (len(values), n)
    assert found == expected and len(found) > 3


def test_age_groups_in_sql(spark):
    name = register_age_group(spark)
    found = spark.sql(f"SELECT {name}(a) FROM VALUES (12), (13), (18), (19), (NULL) AS t(a)").collect()
    assert [r[0] for r in found] == ["childrens", "teen", "teen", "adults", None]


def test_stock_daily_bars(spark, small_dir):
    assert_same_bag(stock_bars.stock_daily_bars(spark, small_dir), small_dir, stock_bars.STOCK_DAILY_BARS_SQL)


def test_customer_anonymous_release(spark, small_dir, tmp_path):
    found = governance.customer_anonymous_release(spark, small_dir, out_dir=str(tmp_path / "out"))
    assert_same_bag(found, small_dir, governance.CUSTOMER_ANONYMOUS_RELEASE_SQL)
    assert found.where("city IS NULL").count() and not found.groupBy("city", "age_from").count().where("count < 10").count()
    customers = spark.read.parquet(f"{small_dir}/cust_updates.parquet").select("custid").distinct().count()
    assert spark.read.parquet(str(tmp_path / "out" / "held_back")).first()[0] + found.count() == customers


def test_the_rarest_customers_are_held_back(spark):
    rows = [("A", 20, 1)] * 3 + [("B", 20, 2), ("C", 20, 3), ("D", 20, 4), ("E", 50, 5), (None, None, 6)]
    found = governance.release_groups(spark.createDataFrame(rows, "city string, age_from int, transactamt int"), 3).collect()
    assert sorted((r.transactamt, r.city, r.age_from, r.released) for r in found) == [
        *[(1, "A", 20, True)] * 3, *((n, None, 20, True) for n in (2, 3, 4)), (5, None, None, False), (6, None, None, False),
    ]
