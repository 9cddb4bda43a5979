"""Text jobs over documents: word counts, top words, vowel-initial words, line lengths.

Tokens are produced with native ``split``/``explode`` and counted with a
grouped aggregate, which Spark combines map-side, so very frequent words (the
empty token, "the") are reduced in every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.parsing import split_lines
from lakeforge.operators.layout import spread
from lakeforge.sources.tables import read_table

# Lower-case ASCII vowels that make a word count as vowel-initial.
VOWELS = ["a", "e", "i", "o", "u"]


def tokens_of_lines(text) -> F.Column:
    """Space-separated tokens over all lines of a text; empty tokens are kept.

    Splitting every line at single spaces gives the same tokens as one split of
    the whole text at a space or a line end (a CR LF pair counting as one), which
    avoids building a nested array per document.
    """
    return F.split(text, r" |\r\n|\r|\n", -1)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every token, case-sensitive, across all documents.

    Callers pass documents spread over the cluster (see
    :func:`lakeforge.operators.layout.spread`) so tokenising runs in parallel.
    """
    words = docs.select(F.explode(tokens_of_lines(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def doc_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each space-separated word occurs across all document lines."""
    return word_counts(spread(read_table(spark, data_dir, "documents").select("text")))


def top_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words (ties to the smaller word by code point), ranked."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    # k rows only: numbering them needs no partitioning.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def doc_top5_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent words of the word count, empty word included."""
    return top_words(doc_word_count(spark, data_dir), 5)


def doc_vowel_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, tokens starting with a lower-case ASCII vowel, and all tokens."""
    docs = spread(read_table(spark, data_dir, "documents")).select("doc_id", F.split("text", " ", -1).alias("t"))
    vowel = F.filter(F.col("t"), lambda w: F.substring(w, 1, 1).isin(VOWELS))
    return docs.select(
        "doc_id", F.size(vowel).cast("int").alias("vowel_words"), F.size("t").cast("int").alias("words")
    )


def document_lines(files: DataFrame, doc_id_col: str = "doc_id", text_col: str = "value") -> DataFrame:
    """One row per line of each whole-file text: doc id, 1-based line number, line, length."""
    return files.select(doc_id_col, F.posexplode(split_lines(F.col(text_col))).alias("pos", "line")).select(
        doc_id_col,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        F.length("line").cast("int").alias("chars"),
    )


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one text file per document (``<doc_id>.txt``) and split it into lines.

    Each file is read whole so that line numbers are exact; a document is one
    file, so a task holds at most one document's text at a time. Small files
    are opened several times faster as binary content than by the text reader.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select(
        F.regexp_extract("path", r"/(\d+)\.txt$", 1).cast("bigint").alias("doc_id"), F.col("content").cast("string").alias("value")
    )
    return document_lines(files)


DOC_WORD_COUNT_SQL = """
    SELECT word, count(*)::BIGINT AS n FROM (
      SELECT unnest(string_split(line, ' ')) AS word FROM (
        SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM documents))
    GROUP BY word
"""
DOC_TOP5_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM ({DOC_WORD_COUNT_SQL})
    ORDER BY n DESC, word LIMIT 5
"""
DOC_VOWEL_WORDS_SQL = """
    SELECT doc_id,
           len(list_filter(string_split(text, ' '), lambda w: left(w, 1) IN ('a','e','i','o','u')))::INT AS vowel_words,
           len(string_split(text, ' '))::INT AS words
    FROM documents
"""
