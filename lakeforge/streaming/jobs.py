"""Structured Streaming jobs: running totals, de-duplication, upserts and file ingestion.

Every job keeps its progress in a checkpoint folder, so a restart after a stop
resumes where it left off: each source file is taken once, state survives, and
sinks are either exactly-once file sinks or idempotent per-batch writes keyed
by the micro-batch id. Jobs run with ``availableNow`` triggers here, which
process everything that has landed and stop; the same plans run continuously
with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import money, us_date
from lakeforge.operators.layout import shuffle_tasks
from lakeforge.operators.merge import merge_latest, read_merged
from lakeforge.plans.stock_feeds import STOCK_COLUMNS
from lakeforge.session import session_conf
from lakeforge.sources import customer_feed as feed
from lakeforge.sources.landing import relative_path
from lakeforge.sinks.files import read_parquet_or_empty
from lakeforge.sources.tables import TXN_COLUMNS, TXN_SCHEMA

BATCH_COL = "_batch"
#: Landed feed files are small and many, so a micro-batch takes as many as have this size together.
BATCH_BYTES = 1 << 30


def transaction_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Transactions landing as Parquet files in ``source``, a folder or a single file.

    All files that have landed make one micro-batch, unless ``files_per_batch``
    limits it. A stream takes a single file only through a pattern, and a pattern
    that fits one name also takes a folder of that name.
    """
    reader = spark.readStream.schema(TXN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = source.rstrip("/")
    return reader.parquet(source if "*" in source else f"{source[:-1]}[{source[-1]}]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def running_state_totals(
    spark: SparkSession, source: str, target: str, checkpoint: str, state_partitions: int = 32
) -> DataFrame:
    """Running count and amount per (state, business day); the merged totals table.

    The aggregation emits the groups a micro-batch changed (update mode); each
    batch upserts them into the totals table, replacing earlier values. No
    watermark is used, so no row is ever discarded for lateness; the state is
    one entry per (state, day), which stays small however many rows land, so a
    fixed number of state partitions (taken when the query first starts and
    kept in its checkpoint) suffices; rows are combined before they reach it.
    """
    rows = transaction_stream(spark, source)
    totals = rows.groupBy(
        F.upper(F.trim("state")).alias("state"), us_date(F.col("txndate")).alias("txn_day")
    ).agg(F.count(F.lit(1)).alias("txn_count"), F.sum(money(F.col("amount"))).cast("decimal(38,2)").alias("total_amount"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, target, batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), ["state", "txn_day"], BATCH_COL)

    with session_conf(spark, spark__sql__shuffle__partitions=str(state_partitions)):
        q = (
            totals.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    _run(q)
    schema = f"state string, txn_day date, txn_count bigint, total_amount decimal(38,2), {BATCH_COL} bigint"
    return read_merged(spark, target, ["state", "txn_day"], BATCH_COL, schema).drop(BATCH_COL)


def dedup_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, watermark: str | None = None
) -> DataFrame:
    """Pass each distinct (txnno, load_ts) row once to an append-only Parquet sink.

    Copies share ``load_ts``. Every key is remembered, so rows may land in any
    order. A ``watermark`` bounds that memory on an endless stream, but drops
    rows that land later than it allows: give one only where rows are known to
    land in about ``load_ts`` order.
    """
    rows = transaction_stream(spark, source)
    if watermark:
        rows = rows.withWatermark("load_ts", watermark)
    passed = rows.dropDuplicates(["txnno", "load_ts"])
    q = (
        passed.writeStream.outputMode("append").format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(q)
    return read_parquet_or_empty(spark, target, TXN_SCHEMA)


def upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Merge every micro-batch into a table holding the latest version of each transaction."""
    rows = transaction_stream(spark, source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # However much has landed, no task of the merge holds more.
        with session_conf(batch.sparkSession, spark__sql__shuffle__partitions=str(shuffle_tasks(batch))):
            merge_latest(batch.sparkSession, target, batch, ["txnno"], "load_ts")

    q = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return read_merged(spark, target, ["txnno"], "load_ts", TXN_SCHEMA)


def header_matched_rows(files: DataFrame, root: str) -> DataFrame:
    """Rows of whole feed files (``value``), each matched to its own header line."""
    lines = F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
    per_file = files.select(
        relative_path(F.col("_metadata.file_path"), root).alias("source_file"),
        F.split(F.get(lines, 0), "~", -1).alias("_n"),
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("_data"),
    )
    data = per_file.select("source_file", "_n", F.explode("_data").alias("_l")).withColumn(
        "_v", F.split("_l", "~", -1)
    )
    cols = [
        F.nullif(F.get(F.col("_v"), F.array_position(F.col("_n"), c).cast("int") - 1), F.lit("")).alias(c)
        for c in STOCK_COLUMNS
    ]
    return data.select(*cols, "source_file")


def ingest_feed_files(spark: SparkSession, landing: str, target: str, checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Pick up stock feed files as they land and append their rows, each read with its own header."""
    files = (
        spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes).load(landing)
    )
    rows = header_matched_rows(files, landing)
    q = (
        rows.writeStream.outputMode("append").format("parquet")
        .option("path", target).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(q)
    schema = ", ".join(f"{c} string" for c in (*STOCK_COLUMNS, "source_file"))
    return read_parquet_or_empty(spark, target, schema)


def quarantine_feed_files(
    spark: SparkSession, landing: str, accepted_dir: str, quarantine_dir: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Split arriving customer feed files into accepted typed rows and quarantined raw lines.

    Quarantined lines keep their text unchanged and name the file they came
    from, so rejects can be returned to the source file by file.

    Each micro-batch writes its two outputs into partitions named by the batch
    id with dynamic overwrite, so a batch replayed after a restart replaces its
    own output instead of adding to it.
    """
    lines = (
        spark.readStream.format("text").option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes).load(landing)
        .select(F.col("value").alias("line"), relative_path(F.col("_metadata.file_path"), landing).alias("source_file"))
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_feed_lines(batch).withColumn(BATCH_COL, F.lit(batch_id)).persist()
        try:
            writer_opts = {"partitionOverwriteMode": "dynamic"}
            feed.accepted(parsed).withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite").options(
                **writer_opts
            ).partitionBy(BATCH_COL).parquet(accepted_dir)
            feed.rejected_lines(parsed, "source_file").withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite").options(
                **writer_opts
            ).partitionBy(BATCH_COL).parquet(quarantine_dir)
        finally:
            parsed.unpersist()

    q = lines.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return read_parquet_or_empty(spark, accepted_dir, feed.FEED_SCHEMA)
