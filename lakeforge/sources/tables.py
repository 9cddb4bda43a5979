"""Readers for the workload's raw tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


TXN_COLUMNS = [
    "txnno", "txndate", "custno", "amount", "category", "product", "city", "state", "spendby", "load_ts",
]
TXN_SCHEMA = (
    "txnno bigint, txndate string, custno bigint, amount double, category string, product string, "
    "city string, state string, spendby string, load_ts timestamp"
)
CUST_UPDATE_COLUMNS = ["custid", "firstname", "lastname", "city", "age", "createdt", "transactamt", "upddt"]
CUST_UPDATE_SCHEMA = (
    "custid bigint, firstname string, lastname string, city string, age int, createdt date, "
    "transactamt int, upddt date"
)
