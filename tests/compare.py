"""Bag comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "txns", "cust_updates", "city_lookup", "cust_feed_lines", "quote_lines", "stock_feed_lines", "book_xml",
    "contact_profiles", "documents", "orders", "customer", "nation", "lineitem", "part", "supplier", "region",
]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return sorted(
        (tuple(_norm(x) for x in r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def assert_same_bag(df, data_dir: str, sql: str) -> None:
    expected = rows_of(duckdb_rows(data_dir, sql))
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"first difference: {g} != {e}"
