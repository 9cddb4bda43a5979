"""Shards by virtual slots: records hash into many fixed slots, and a stored map gives each slot's shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a record; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, size: Column) -> DataFrame:
    """Bytes and rows per virtual slot (column ``slot_id``)."""
    return records.groupBy("slot_id").agg(F.sum(size).alias("bytes"), F.count("*").alias("n_rows"))


def _placed(slots: DataFrame, shards: int) -> DataFrame:
    """Shards of slots (``slot_id``, ``bytes``, ``shard``); those without a shard are placed.

    The largest go first, each to the shard with the fewest bytes so far. There
    are at most ``SLOTS`` slots, whatever the number of records, so they fit
    into one row.
    """
    order = F.struct(F.col("shard").isNull().alias("later"), (-F.col("bytes")).alias("order"), "slot_id", "bytes", "shard")
    empty = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))

    def place(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        shard = F.coalesce(slot["shard"], lightest)
        loads = F.transform(state["loads"], lambda x, i: F.when(i == shard, x + slot["bytes"]).otherwise(x))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    row = slots.agg(F.array_sort(F.collect_list(order)).alias("slots"))
    row = row.select("slots", F.aggregate("slots", empty, place, lambda s: s["shards"]).alias("shards"))
    return row.select(F.explode(F.arrays_zip("slots", "shards")).alias("z")).select("z.slots.slot_id", F.col("z.shards").alias("shard"))


def first_map(loads: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the slot-to-shard map (``version``, ``slot_id``, ``shard``), with near equal bytes per shard."""
    return _placed(loads.withColumn("shard", F.lit(None).cast("int")), shards).select(F.lit(1).alias("version"), "slot_id", "shard")


def rebalanced_map(current: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a map, for new loads or another number of shards.

    Every shard keeps slots up to its equal part of all bytes. Only the rest,
    slots of removed shards and new slots move; all other records stay put.
    """
    known = loads.join(current.select("slot_id", "shard"), "slot_id", "left")
    filled = F.expr("sum(bytes) OVER (PARTITION BY shard ORDER BY bytes DESC, slot_id ROWS UNBOUNDED PRECEDING)")
    equal = F.expr("sum(bytes) OVER ()") / shards
    stays = (F.col("shard") < shards) & (filled <= equal)
    known = known.withColumn("stays", stays).withColumn("shard", F.when(F.col("stays"), F.col("shard")))
    version = current.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
    return _placed(known, shards).join(F.broadcast(version)).select("version", "slot_id", "shard")


def assign_shards(records: DataFrame, slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place`` (gapless from 0 within the shard) to records with ``slot_id`` and ``doc_id``.

    Records are numbered within their slot; the slots' row counts give the rest,
    so no shard has to pass through one task.
    """
    before = F.expr("sum(n_rows) OVER (PARTITION BY shard ORDER BY slot_id ROWS UNBOUNDED PRECEDING) - n_rows")
    starts = slot_map.join(loads, "slot_id").select("slot_id", "shard", before.alias("before"))
    within = F.expr("row_number() OVER (PARTITION BY slot_id ORDER BY doc_id) - 1")
    return records.withColumn("place", within).join(F.broadcast(starts), "slot_id").withColumn("place", (F.col("place") + F.col("before")).cast("long")).drop("before")
