"""Quote file scans, type inference, null handling and publishing."""

from __future__ import annotations

import fnmatch
import os
import re

import pandas as pd
import pytest

from lakeforge.plans import quotes as qt
from tests.compare import assert_same_bag, duckdb_rows
from tests.landing_files import write_line_files

CASES = [
    (qt.quote_headerless_scan, qt.QUOTE_HEADERLESS_SCAN_SQL),
    (qt.quote_declared_schema_scan, qt.QUOTE_DECLARED_SCHEMA_SCAN_SQL),
    (qt.quote_min_rate_by_stock, qt.QUOTE_MIN_RATE_BY_STOCK_SQL),
    (qt.quote_distinct_exchanges, qt.QUOTE_DISTINCT_EXCHANGES_SQL),
    (qt.quote_null_threshold, qt.QUOTE_NULL_THRESHOLD_SQL),
    (qt.quote_null_drop, qt.QUOTE_NULL_DROP_SQL),
    (qt.quote_curate_publish, qt.QUOTE_CURATE_PUBLISH_SQL),
    (qt.quote_rejected_rates, qt.QUOTE_REJECTED_RATES_SQL),
    (qt.quote_stock_partition_read, qt.QUOTE_STOCK_PARTITION_READ_SQL),
    (qt.quote_cross_listed_stocks, qt.QUOTE_CROSS_LISTED_STOCKS_SQL),
    (qt.quote_infer_types, qt.QUOTE_INFER_TYPES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small_dir, fn, sql):
    assert_same_bag(fn(spark, small_dir), small_dir, sql)


def test_infer_types(spark, small_dir):
    got = [(r["position"], r["column_name"], r["inferred_type"]) for r in qt.quote_infer_types(spark, small_dir).orderBy("position").collect()]
    assert got == [(0, "exchange_name", "string"), (1, "stock_name", "string"), (2, "closing_rate", "string")]


def test_infer_types_numeric(spark):
    # Quote lines made up for the test.
    lines = spark.createDataFrame(
        [("q/q1.csv", 1, "a~b~c"), ("q/q1.csv", 2, "1~ 2.5 ~"), ("q/q1.csv", 3, "2~3~"), ("q/r1.csv", 1, "x~y~z")],
        "path string, line_no int, line string",
    )
    got = [r["inferred_type"] for r in qt.infer_column_types(lines).orderBy("position").collect()]
    assert got == ["int", "double", "string"]


@pytest.fixture(scope="module")
def landed(small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    lines = pd.read_parquet(os.path.join(small_dir, "quote_lines.parquet"))
    write_line_files(lines, root)
    return root, lines


def expected_rows(lines: pd.DataFrame, keep) -> list[tuple]:
    out = []
    for r in lines.itertuples(index=False):
        if not keep(r.path) or r.line == "" or r.line == qt.QUOTE_HEADER:
            continue
        f = r.line.split("~")
        get = lambda i: (f[i] if i < len(f) and f[i] != "" else None)
        out.append((get(0), get(1), get(2), r.path))
    return sorted(out, key=str)


def got_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("exchange_name", "stock_name", "closing_rate", "source_file").collect()), key=str)


def test_directory_scan(spark, landed):
    root, lines = landed
    keep = lambda p: os.path.dirname(p) == "quotes/a"
    assert got_rows(qt.scan_directory(spark, root, "quotes/a")) == expected_rows(lines, keep)


def test_glob_scan(spark, landed):
    root, lines = landed
    keep = lambda p: os.path.dirname(p) == "quotes/a" and fnmatch.fnmatch(os.path.basename(p), "q*")
    assert got_rows(qt.scan_glob(spark, root, "quotes/a/q*")) == expected_rows(lines, keep)


def test_recursive_and_multi_root_scan(spark, landed):
    root, lines = landed
    name_ok = lambda p: fnmatch.fnmatch(os.path.basename(p), "q[1-2]_*.csv")
    keep_a = lambda p: p.startswith("quotes/a/") and name_ok(p)
    assert got_rows(qt.scan_recursive(spark, root, ["quotes/a"])) == expected_rows(lines, keep_a)
    keep_ab = lambda p: (p.startswith("quotes/a/") or p.startswith("quotes/b/")) and name_ok(p)
    assert got_rows(qt.scan_recursive(spark, root, ["quotes/a", "quotes/b"])) == expected_rows(lines, keep_ab)


def test_partition_read_prunes(spark, small_dir, tmp_path):
    out = str(tmp_path / "by-stock")
    df = qt.quote_stock_partition_read(spark, small_dir, "ABK", out)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stock" in plan and "abk" in plan
    expected = duckdb_rows(small_dir, qt.QUOTE_CURATE_PUBLISH_SQL + " AND stock = 'abk'")
    assert df.count() == len(expected)
    assert os.path.isdir(os.path.join(out, "stock=abk"))


def python_inferred_types(lines: pd.DataFrame) -> list[tuple]:
    q = lines[lines.path.map(lambda p: os.path.basename(p).startswith("q"))]
    names = q[q.line_no == 1].line.min().split("~")
    out = []
    for i, name in enumerate(names):
        vals = [f[i].strip() for f in (x.split("~") for x in q[(q.line_no > 1) & (q.line != "")].line) if i < len(f)]
        vals = [v for v in vals if v != ""]

        def is_int(v):
            return re.fullmatch(r"-?[0-9]+", v) is not None and -(2**31) <= int(v) < 2**31

        def is_num(v):
            return re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", v) is not None

        kind = "string" if not vals else "int" if all(map(is_int, vals)) else "double" if all(map(is_num, vals)) else "string"
        out.append((i, name, kind))
    return out


def test_infer_types_match_python(spark, small_dir):
    lines = pd.read_parquet(os.path.join(small_dir, "quote_lines.parquet"))
    got = [tuple(r) for r in qt.quote_infer_types(spark, small_dir).orderBy("position").collect()]
    assert got == python_inferred_types(lines)
