"""Alignment of two tokenizers: which of their tokens cover the same text, and how often in the corpus.

Token lists are flattened to Arrow columns. Segmented running sums of token
lengths give each token's end, and a hash join on text and end finds where both
tokenizers end a token. These places cut a text into groups, and all pairs of
tokens inside a group are linked. No group crosses the end of a word, so each
distinct word of a batch is aligned once and a second join counts its links for
the documents that hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tables import stored
from lakeforge.llm.tokens import WordTable, byte_bpe, list_array, piece_bpe
from lakeforge.llm.words import pieces

#: Bytes of text that are aligned at a time.
SLICE_BYTES = 1 << 21
#: At most so many pairs, the most frequent ones, are sent to every executor; all others are joined.
MOST_BROADCAST = 1 << 19


def _placed(tokens: pa.LargeListArray, sizes: pa.Array) -> pa.Table:
    """One row per token: its text and id, the byte of the text where it ends, and its place among all tokens."""
    text, token = pc.list_parent_indices(tokens), pc.list_flatten(tokens)
    total = pc.cumulative_sum(sizes.take(token).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(tokens.offsets[:-1])
    return pa.table({"text": text, "token": token, "end": pc.subtract(total, before.take(text)), "place": pa.array(np.arange(len(token)))})


def _grouped(tokens: pa.Table, last: pa.ChunkedArray) -> pa.Table:
    """Number each token's group, given the places of the last tokens of all groups, and count tokens that repeat in a row."""
    closes = np.zeros(len(tokens), np.int64)
    closes[last.to_numpy()] = 1
    group, token = np.cumsum(closes) - closes, tokens["token"].to_numpy()
    new = np.ones(len(tokens), bool)
    new[1:] = (group[1:] != group[:-1]) | (token[1:] != token[:-1])
    runs = tokens.select(["text", "token"]).append_column("group", pa.array(group)).filter(pa.array(new))
    return runs.append_column("times", pa.array(np.diff(np.flatnonzero(np.append(new, True)))))


def align(a: pa.LargeListArray, b: pa.LargeListArray, a_sizes: pa.Array, b_sizes: pa.Array) -> tuple[pa.Table, pa.Table]:
    """Groups of tokens that end together, and the links inside them.

    ``a`` and ``b`` hold the ids of the same texts, ``a_sizes`` and ``b_sizes``
    the bytes of each id, which must spell the same texts. The first table has a row per group, in order: its
    text, and the places of its last tokens among all of ``a`` and of ``b``. The
    second has text, ``token``, ``token_b`` and ``links``; pairs may repeat in
    it. An id that repeats in a row is counted before it is paired, so that long
    runs of one character stay small.
    """
    a, b = _placed(a, a_sizes), _placed(b, b_sizes)
    ends = a.drop(["token"]).join(b.drop(["token"]), ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    a, b = _grouped(a, ends["place"]), _grouped(b, ends["place_b"])
    links = a.join(b.drop(["text"]), "group", join_type="inner", right_suffix="_b", use_threads=False)
    return ends.sort_by("place"), links.append_column("links", pc.multiply(links["times"], links["times_b"])).select(["text", "token", "token_b", "links"])


def _without(tokens: pa.LargeListArray, dropped: np.ndarray) -> pa.LargeListArray:
    """The same lists, but empty where ``dropped`` is true."""
    sizes = pc.list_value_length(tokens).to_numpy()
    return list_array(np.append(0, np.cumsum(sizes * ~dropped)), pc.list_flatten(tokens).filter(pa.array(np.repeat(~dropped, sizes))))


def _listed(tokens: pa.LargeListArray, group_ends: pa.ChunkedArray, entries: int) -> pa.Array:
    """The decimal ids of every group, with commas."""
    names = pa.array(map(str, range(entries)))
    return pc.binary_join(list_array(np.append(0, group_ends.to_numpy() + 1), names.take(pc.list_flatten(tokens))), ",")


def _aligner(first: bytes, second: bytes):
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizers = byte_bpe(first), piece_bpe(second)
        entries = [pa.array(t.token_bytes, pa.binary()) for t in tokenizers]
        texts = batch.column("text")
        words = WordTable(pc.binary_join_element_wise("", texts, " ", null_handling="emit_null"))
        ids = [words.encode(t) for t in tokenizers]
        # Texts that the tokens do not give back byte by byte have none; nor have null and empty ones.
        spelled = [pc.binary_join(list_array(t.offsets, e.take(pc.list_flatten(t))), b"") for t, e in zip(ids, entries)]
        changed = pc.or_(*(pc.not_equal(s.cast(pa.large_binary()), words.distinct.cast(pa.large_binary())) for s in spelled)).to_numpy(zero_copy_only=False)
        keep = (pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0) & (words.sums(changed.astype(int)) == 0)
        a, b = (_without(t, changed) for t in ids)
        ends, links = align(a, b, *(pc.binary_length(e) for e in entries))

        every_word = np.arange(len(words.distinct) + 1)
        bounds = np.searchsorted(ends["text"].to_numpy(), every_word)
        groups = pc.binary_join_element_wise(_listed(a, ends["place"], len(entries[0])), _listed(b, ends["place_b"], len(entries[1])), "|")
        lines = pc.binary_join(list_array(words.bounds, pc.binary_join(list_array(bounds, groups), ";").take(pa.array(words.which))), ";")
        digests = [hashlib.sha256(x).hexdigest() if k else "" for x, k in zip(lines.cast(pa.large_binary()).to_pylist(), keep)]

        held = pa.table({"doc": np.repeat(np.arange(len(texts)), np.diff(words.bounds)), "text": words.which.astype(np.int64)}).filter(pa.array(np.repeat(keep, np.diff(words.bounds))))
        held = held.group_by(["doc", "text"], use_threads=False).aggregate([([], "count_all")]).join(links, "text", join_type="inner", use_threads=False)
        held = held.append_column("n", pc.multiply(held["count_all"], held["links"])).group_by(["doc", "token", "token_b"], use_threads=False).aggregate([("n", "sum")]).sort_by("doc")
        per_doc = np.searchsorted(held["doc"].to_numpy(), np.arange(len(texts) + 1))
        pairs = pa.StructArray.from_arrays([held["token"].combine_chunks(), held["token_b"].combine_chunks(), held["n_sum"].combine_chunks()], ["a", "b", "links"])
        sizes = [pc.list_value_length(a).to_numpy(), pc.list_value_length(b).to_numpy(), np.diff(bounds)]
        columns = [*(pa.array(words.sums(x) * keep) for x in sizes), pa.array(digests), pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), pairs)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in pieces(batch.column("text"), SLICE_BYTES):
                yield rows(batch.slice(x, y - x))

    return run


def aligned_tokens(docs: DataFrame, first: bytes, second: bytes, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """How the tokens of two tokenizers match in each document, weighed by the whole corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``first``
    is the JSON file of a byte-level tokenizer, which reads a space before each
    text, ``second`` the model file of a sentence-piece tokenizer, which adds
    one itself. Returns one row per input row: the tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups' ids, empty
    without tokens), ``n_best`` (links to a partner that shares the most
    documents with the first token, ties included) and ``count_sum`` (over the
    links, the documents of the corpus that hold the pair). Texts that are null
    or empty, or that a tokenizer changes, have no tokens. Repeated ids are
    separate documents.

    A pair's count grows with the corpus, and some pairs occur in almost every
    document. So the most frequent pairs, of which there are at most
    ``most_broadcast``, are looked up in every task; the others join by a shuffle.
    """
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<struct<a: int, b: int, links: long>>"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligner(first, second), schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = rows.select("row", F.explode("pairs").alias("p")).select("row", "p.*")

    counts = stored(pairs.groupBy("a", "b").agg(F.count("*").alias("docs")), "pair-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = stored(counts.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "pairs")
    level = F.floor(F.log2("docs")).cast("int")
    least, found = 0, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        found += r["count"]
        if found > most_broadcast:
            least = r.level + 1
            break

    def sums(looked_up: DataFrame) -> DataFrame:
        return looked_up.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum"), F.sum("links").alias("n_links"))

    totals = sums(pairs.join(F.broadcast(counts.where(level >= least)), ["a", "b"]))
    if least:
        totals = totals.unionByName(sums(pairs.join(counts.where(level < least).hint("merge"), ["a", "b"])))
        totals = totals.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum", "n_links")))
    out = rows.drop("pairs").join(totals, "row", "left")
    return out.select("doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
