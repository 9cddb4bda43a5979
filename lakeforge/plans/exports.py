"""Publishing transactions: file formats, write modes, partitioned and single-file exports, tables.

Every export writes to a fresh folder (or a caller-given one) and returns the
data read back, so a caller can check the round trip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import us_date
from lakeforge.plans.transactions import state_rows_and_customers
from lakeforge.session import fresh_dir, unique_name
from lakeforge.sinks import files
from lakeforge.sinks.days import replace_days
from lakeforge.sources.tables import TXN_COLUMNS, TXN_SCHEMA, read_table


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txns")


def txn_export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Transactions as comma-separated files with a header; read back with the table schema."""
    out = path or fresh_dir(spark, "txns-csv")
    files.write_csv(_txns(spark, data_dir), out)
    return files.read_csv(spark, out, TXN_SCHEMA)


def txn_export_json_gzip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Transactions as gzip-compressed JSON Lines; read back with the table schema."""
    out = path or fresh_dir(spark, "txns-json")
    files.write_json(_txns(spark, data_dir), out, compression="gzip")
    return files.read_json(spark, out, TXN_SCHEMA)


def txn_export_orc_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions converted to ORC and to Parquet; both copies read back and stacked."""
    out = out_dir or fresh_dir(spark, "txns-columnar")
    t = _txns(spark, data_dir)
    t.write.mode("errorifexists").orc(f"{out}/orc")
    t.write.mode("errorifexists").parquet(f"{out}/parquet")
    orc = spark.read.orc(f"{out}/orc").withColumn("source", F.lit("orc"))
    pq = spark.read.parquet(f"{out}/parquet").withColumn("source", F.lit("parquet"))
    return orc.unionByName(pq)


def txn_write_modes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Default (fail if exists), append and overwrite on one Parquet target.

    Sequence: write; write again in the default mode, which must fail and leave
    the target as it was; append; overwrite; append. The target ends with every
    row twice.
    """
    out = path or fresh_dir(spark, "txns-modes")
    t = _txns(spark, data_dir)
    t.write.parquet(out)
    try:
        t.write.parquet(out)
    except AnalysisException:
        pass
    else:
        raise RuntimeError("the default write mode did not refuse an existing target")
    t.write.mode("append").parquet(out)
    t.write.mode("overwrite").parquet(out)
    t.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def txn_partitioned_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Transactions as Parquet with one directory per category; read back with category restored.

    The category is declared as text on read, so values keep their exact form
    (no type inference from directory names); filters on it prune directories.
    """
    out = path or fresh_dir(spark, "txns-by-category")
    rows = _txns(spark, data_dir).withColumn("category", files.folder_value(F.col("category")))
    rows.hint("rebalance", "category").write.mode("errorifexists").partitionBy("category").parquet(out)
    data_cols = [c for c in TXN_COLUMNS if c != "category"]
    schema = ", ".join(f"{c} {t}" for c, t in _txn_types().items() if c != "category") + ", category string"
    return spark.read.schema(schema).parquet(out).select(*data_cols, files.value_of_folder(F.col("category")).alias("category"))


def _txn_types() -> dict[str, str]:
    return dict(part.strip().split(" ", 1) for part in TXN_SCHEMA.split(","))


def state_summary_single_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The per-state summary computed in parallel, exported as exactly one CSV file."""
    out = path or fresh_dir(spark, "state-summary")
    files.write_single_file_csv(state_rows_and_customers(_txns(spark, data_dir)), out)
    return files.read_csv(spark, out, "state string, rows bigint, customers bigint")


def txn_insert_into_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Insert into an existing empty catalog table by position: overwrite, then append."""
    name = name or unique_name("txns_loaded")
    spark.sql(f"CREATE TABLE {name} ({TXN_SCHEMA}) USING parquet")
    target_cols = spark.table(name).columns
    aligned = _txns(spark, data_dir).select(*target_cols)
    aligned.write.insertInto(name, overwrite=True)
    aligned.write.insertInto(name, overwrite=False)
    return spark.table(name)


def load_txn_days(spark: SparkSession, data_dir: str, target: str, days: list | None = None) -> None:
    """Replace whole business days (``txn_day``) of a day-partitioned transaction table.

    ``days=None`` loads every day, unparsable dates included as the NULL day. For
    given days the scan filters on the date as written, which Parquet can use.
    """
    t = _txns(spark, data_dir)
    if days is not None and None not in days:
        t = t.where(F.col("txndate").isin([f"{d:%m-%d}-{d.year:04}" for d in days]))
    replace_days(t.withColumn("txn_day", us_date(F.col("txndate"))), target, "txn_day", days)


def read_txn_days(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TXN_SCHEMA + ", txn_day date").parquet(target).select(*TXN_COLUMNS, "txn_day")


def txn_daily_reload(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Day-partitioned load of all transactions, then a restarted reload of the latest day."""
    out = target or fresh_dir(spark, "txns-by-day")
    load_txn_days(spark, data_dir, out)
    last = _txns(spark, data_dir).agg(F.max(us_date(F.col("txndate")))).first()[0]
    load_txn_days(spark, data_dir, out, [last])
    return read_txn_days(spark, out)


TXNS_SQL = "SELECT * FROM txns"
TXNS_TWICE_SQL = "SELECT * FROM txns UNION ALL SELECT * FROM txns"
TXN_EXPORT_ORC_PARQUET_SQL = "SELECT *, 'orc' AS source FROM txns UNION ALL SELECT *, 'parquet' FROM txns"
TXN_PARTITIONED_EXPORT_SQL = """
    SELECT txnno, txndate, custno, amount, product, city, state, spendby, load_ts, category FROM txns
"""
TXN_DAILY_RELOAD_SQL = "SELECT *, try_strptime(txndate, '%m-%d-%Y')::DATE AS txn_day FROM txns"
STATE_SUMMARY_SQL = """
    SELECT state, count(*)::BIGINT AS rows, count(DISTINCT custno)::BIGINT AS customers FROM txns GROUP BY state
"""
