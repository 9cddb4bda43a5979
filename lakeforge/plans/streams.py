"""Streaming jobs over the transaction table, run to completion over what has landed.

Each run gets a fresh sink and checkpoint folder under the shared work root.
The transaction table's files are the stream source, taken a file at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import fresh_dir
from lakeforge.sources.tables import table_path
from lakeforge.streaming import jobs


def txn_stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running transaction counts and amounts per state and business day."""
    out = fresh_dir(spark, "txn-stream-totals")
    return jobs.running_state_totals(spark, table_path(data_dir, "txns"), f"{out}/totals", f"{out}/checkpoint")


def txn_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing transactions with re-sent copies dropped, each distinct row passed once."""
    out = fresh_dir(spark, "txn-stream-dedup")
    return jobs.dedup_stream(spark, table_path(data_dir, "txns"), f"{out}/passed", f"{out}/checkpoint")


def txn_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing transactions merged into a table of current versions."""
    out = fresh_dir(spark, "txn-stream-upsert")
    return jobs.upsert_stream(spark, table_path(data_dir, "txns"), f"{out}/current", f"{out}/checkpoint")


TXN_STREAM_STATE_TOTALS_SQL = """
    SELECT upper(trim(state)) AS state, try_strptime(txndate, '%m-%d-%Y')::DATE AS txn_day, count(*)::BIGINT AS txn_count,
           sum(amount::DECIMAL(18,2))::DECIMAL(38,2) AS total_amount
    FROM txns GROUP BY 1, 2
"""
