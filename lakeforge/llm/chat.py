"""Dialogues of several speakers, rendered once from the view of each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256


def _header(role: Column, name: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.when(name.isNotNull(), F.concat(F.lit(" name="), name)).otherwise(F.lit("")), F.lit("|>\n"))


def perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every conversation once for each speaker.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. In
    a speaker's rendering their turns are the assistant's, all other speakers
    are users with their names, and system turns stay. Returns ``conv_id``,
    ``part``, ``speaker``, ``n_turns``, the rendered ``text``, ``repeated`` and
    ``learn``: the character ranges [start, end) of the speaker's own words and
    end marks, the only ones to learn from.

    Long conversations continue in further parts of ``turns_per_part`` turns, and
    every speaker gets all of them. A part begins with the system turns of earlier
    parts, ``repeated`` characters long; without these, a speaker's parts join to
    the whole dialogue. Turns are in the order of ``turn``,
    repeated numbers by speaker and text. Null texts are empty; null speakers
    are users named ``unknown`` without a view of their own. Turns without
    ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("content"))
    place = F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY turn, speaker, content)")
    rows = rows.withColumn("place", place).withColumn("part", F.floor((F.col("place") - 1) / turns_per_part).cast("int"))
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "content"))).alias("said"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    system = parts.select("conv_id", "part", F.filter("said", lambda t: t["speaker"] == "system").alias("system"))
    system = system.select("conv_id", "part", F.flatten(F.collect_list("system").over(earlier)).alias("before"))
    speakers = rows.where("speaker <> 'system'").select("conv_id", "speaker").distinct()
    views = parts.join(system, ["conv_id", "part"]).join(speakers, "conv_id")

    def message(turn: Column) -> Column:
        own = turn["speaker"].eqNullSafe(F.col("speaker"))
        system = turn["speaker"].eqNullSafe(F.lit("system"))
        role = F.when(own, "assistant").when(system, "system").otherwise("user")
        name = F.when(~own & ~system, F.coalesce(turn["speaker"], F.lit("unknown")))
        return F.struct(_header(role, name).alias("head"), F.concat(turn["content"], F.lit("<|end|>\n")).alias("body"), own.alias("own"))

    def joined(messages: Column) -> Column:
        return F.concat_ws("", F.transform(messages, lambda m: F.concat(m["head"], m["body"])))

    def measure(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(state["learn"], span)).otherwise(state["learn"]).alias("learn"))

    views = views.select("conv_id", "part", "speaker", F.transform("said", message).alias("messages"), joined(F.transform("before", message)).alias("head"))
    start = F.struct(F.length("head").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))
    return views.select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").alias("n_turns"),
        F.concat("head", joined(F.col("messages"))).alias("text"),
        F.length("head").alias("repeated"),
        F.aggregate("messages", start, measure, lambda s: s["learn"]).alias("learn"),
    )
