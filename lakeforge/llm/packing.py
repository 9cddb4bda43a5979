"""Packing of documents into fixed windows of tokens, mixed to target proportions by deficit round-robin.

Every source is a queue of documents. In each round a queue earns its share of
one window, and a document leaves the queue in the round in which what the queue
has earned covers it; what is left over counts in later rounds. A document's
round thus follows from the tokens queued up to its end, so that running sums,
split over partitions, carry the deficits through the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tables import stored
from lakeforge.llm.tokens import WordTable, byte_bpe
from lakeforge.llm.words import pieces

#: Rounds whose documents are lined up in one task: about as many windows of tokens.
ROUNDS = 4096


def _tokenizer(file: bytes, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compressed little-endian token ids of every document, with the end token."""
        for batch in batches:
            for x, y in pieces(batch.column("text"), 1 << 21):
                part = batch.slice(x, y - x)
                words = WordTable(part.column("text"))
                lists = words.spread(words.encode(byte_bpe(file, special=True)))
                ids, cuts = pc.list_flatten(lists).to_numpy().astype("<u4"), lists.offsets.to_numpy()
                held = [pa.compress(np.append(ids[a:b], np.uint32(end)).tobytes(), "zstd", asbytes=True) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("queue"), pa.array(np.diff(cuts) + 1), pa.array(held, pa.binary())], ["doc_id", "queue", "n_tokens", "ids"])

    return run


def served_rounds(lengths: DataFrame, window: int, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Add to ``key``, ``queue`` and ``n_tokens`` the ``round`` in which each document is served.

    A queue's weight is its part of every window; without one it is its part of
    all tokens, so that no queue runs dry before the others. Keys, from
    ``monotonically_increasing_id``, give the order within a queue.
    """
    if any(not w > 0 for w in (weights or {}).values()):
        raise ValueError("weights must be above 0")
    lengths = lengths.withColumn("part", F.shiftright("key", 33))
    parts = lengths.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.withColumn("before", F.expr("sum(n) OVER (PARTITION BY queue ORDER BY part ROWS UNBOUNDED PRECEDING) - n"))
    totals = parts.groupBy("queue").agg(F.sum("n").alias("total"))
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    share = F.col("total") / F.expr("sum(total) OVER ()")
    weight = F.coalesce(F.try_element_at(given, F.col("queue").cast("string")), share) if weights else share
    totals = totals.withColumn("weight", weight).select(F.col("queue").alias("of"), (F.col("weight") / F.expr("sum(weight) OVER ()") * window).alias("quantum"))
    parts = parts.join(totals, F.col("queue").eqNullSafe(F.col("of"))).select("of", F.col("part").alias("p"), "before", "quantum")
    queued = lengths.withColumn("queued", F.expr("sum(n_tokens) OVER (PARTITION BY queue, part ORDER BY key ROWS UNBOUNDED PRECEDING)"))
    queued = queued.join(parts, F.col("queue").eqNullSafe(F.col("of")) & (F.col("part") == F.col("p")))
    return queued.select("key", "queue", "n_tokens", F.ceil((F.col("before") + F.col("queued")) / F.col("quantum")).alias("round"))


def line_up(served: DataFrame) -> DataFrame:
    """``key`` and ``position``, the number of tokens before each document when rounds follow each other."""
    served = served.withColumn("block", F.floor(F.col("round") / ROUNDS))
    blocks = served.groupBy("block").agg(F.sum("n_tokens").alias("n"))
    blocks = blocks.select("block", F.expr("sum(n) OVER (ORDER BY block ROWS UNBOUNDED PRECEDING) - n").alias("before"))
    within = F.expr("sum(n_tokens) OVER (PARTITION BY block ORDER BY round, queue, key ROWS UNBOUNDED PRECEDING) - n_tokens")
    return served.withColumn("within", within).join(blocks, "block").select("key", (F.col("before") + F.col("within")).alias("position"))


def _cutter(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut every document where a window ends."""
        for batch in batches:
            at, n = batch.column("position").to_numpy(), batch.column("n_tokens").to_numpy()
            first, last = at // window, (at + n - 1) // window
            row = np.repeat(np.arange(len(n)), last - first + 1)
            sequence = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            start = np.maximum(sequence * window, at[row]) - at[row]
            end = np.minimum((sequence + 1) * window, (at + n)[row]) - at[row]
            checks, held = np.empty(len(row), np.int64), -1
            for k, (i, a, b) in enumerate(zip(row.tolist(), start.tolist(), end.tolist())):
                if i != held:
                    ids, held = memoryview(pa.decompress(batch.column("ids")[i].as_buffer(), int(n[i]) * 4, "zstd")), i
                checks[k] = zlib.crc32(ids[4 * a : 4 * b])
            columns = [start, end - start, checks, n[row], sequence, at[row] + start - sequence * window]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return run


def packed(docs: DataFrame, tokenizer: bytes, end: int, window: int = 2048, queue: str = "source", weights: Mapping[str, float] | None = None) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens; only the last sequence may be shorter.

    ``docs`` has ``doc_id``, ``text`` and the ``queue`` column; other columns are
    ignored. ``tokenizer`` is the JSON file of a byte-level tokenizer, whose
    special tokens are recognised in texts; the id ``end`` closes each document.
    ``weights`` are target parts of the tokens by queue; see
    :func:`served_rounds`. As long as a queue lasts, its part of any run of
    windows is off by one document at most.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``doc_tokens`` (with the end), ``sequence_id`` and
    ``offset`` in the sequence. Null and empty texts have the end only. Null is
    a queue of its own, and rows with the same id are separate documents.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col(queue).cast("string").alias("queue"))
    rows = rows.mapInArrow(_tokenizer(tokenizer, end), "doc_id long, queue string, n_tokens long, ids binary")
    rows = stored(rows.withColumn("key", F.monotonically_increasing_id()), "token-ids")
    places = line_up(served_rounds(rows.select("key", "queue", "n_tokens"), window, weights))
    placed = rows.join(places, "key").select("doc_id", "n_tokens", "ids", "position")
    return placed.mapInArrow(_cutter(window), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
