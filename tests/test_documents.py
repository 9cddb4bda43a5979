"""Word counts, top words, vowel-initial words and line lengths."""

from __future__ import annotations

import pytest

from lakeforge.plans import documents as dc
from tests.compare import assert_same_bag

CASES = [
    (dc.doc_word_count, dc.DOC_WORD_COUNT_SQL),
    (dc.doc_top5_words, dc.DOC_TOP5_WORDS_SQL),
    (dc.doc_vowel_words, dc.DOC_VOWEL_WORDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small_dir, fn, sql):
    assert_same_bag(fn(spark, small_dir), small_dir, sql)


def test_word_count_literal(spark):
    # Text made up for the test: double spaces, a line edge, case and tabs.
    docs = spark.createDataFrame([(1, "The the  cat\nthe\tcat "), (2, "The")], "doc_id long, text string")
    got = {r["word"]: r["n"] for r in dc.word_counts(docs).collect()}
    assert got == {"The": 2, "the": 1, "": 2, "cat": 1, "the\tcat": 1}


def test_line_lengths_from_files(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "7.txt").write_text("ab\ncdé\r\n\rlast\n", encoding="utf-8")
    (folder / "8.txt").write_text("one line", encoding="utf-8")
    rows = sorted((r["doc_id"], r["line_no"], r["line"], r["chars"]) for r in dc.read_document_files(spark, str(folder)).collect())
    assert rows == [(7, 1, "ab", 2), (7, 2, "cdé", 3), (7, 3, "", 0), (7, 4, "last", 4), (8, 1, "one line", 8)]
