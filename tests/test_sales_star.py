"""Star schema of sales: keys stand for the right members and stay the same."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import sales_star
from lakeforge.sources.tables import read_table
from tests.compare import assert_same_bag, spark_rows

DIMENSIONS = {"customers": "customer_key", "products": "product_key", "stores": "store_key"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_star_load(spark, data_root, tmp_path, folder):
    data, out = os.path.join(data_root, folder), str(tmp_path / "star")
    if not os.path.isdir(data):
        pytest.skip(f"no folder {folder}")
    # Part of the data first, so that the second load meets known and new members.
    txns, changes = read_table(spark, data, "txns"), read_table(spark, data, "cust_updates")
    sales_star.load_sales_star(txns.where("txnno % 3 = 0"), changes.where(F.dayofmonth("upddt") > 9), out)
    early = {name: set(spark_rows(spark.read.parquet(f"{out}/{name}"))) for name in DIMENSIONS}
    first = spark_rows(sales_star.sales_star_load(spark, data, out))
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in DIMENSIONS}
    rows = {name: spark_rows(table) for name, table in tables.items()}
    for name, key in DIMENSIONS.items():
        assert early[name] <= set(rows[name])
        assert tables[name].select(key).distinct().count() == len(rows[name])
    assert tables["customers"].where("customer_key = 0 AND custid IS NULL").count() == 1
    found = spark.read.parquet(f"{out}/sales")
    for name, key in DIMENSIONS.items():
        found = found.join(tables[name], key)
    members = found.select("txnno", "txn_day", "custid", "valid_from", "category", "product", tables["stores"]["city"], "state", "amount")
    assert_same_bag(members, data, sales_star.SALES_STAR_MEMBERS_SQL)
    assert spark_rows(sales_star.sales_star_load(spark, data, out)) == first
    assert {name: spark_rows(spark.read.parquet(f"{out}/{name}")) for name in DIMENSIONS} == rows
