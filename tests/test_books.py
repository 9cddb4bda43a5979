"""XML catalogue parsing against a plain-Python parse of the same files."""

from __future__ import annotations

import datetime
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd

from lakeforge.plans import books as bk


def python_books(xml_texts):
    rows = []
    for text in xml_texts:
        for m in re.finditer(r"<book\b[^>]*>.*?</book>", text, re.S):
            e = ET.fromstring(m.group(0))

            def t(tag):
                node = e.find(tag)
                v = (node.text or "").strip() if node is not None else ""
                return v or None

            author = t("author")
            price = t("price")
            try:
                price = float(price) if price is not None else None
            except ValueError:
                price = None
            d = t("publish_date")
            try:
                d = datetime.date.fromisoformat(d) if d and re.fullmatch(r"\d{4}-\d{2}-\d{2}", d) else None
            except ValueError:
                d = None
            desc = t("description")
            desc = re.sub(r"[ \t\n\x0b\f\r]+", " ", desc) if desc is not None else None
            parts = author.split(",") if author is not None else None
            rows.append((
                (e.get("id") or "").strip() or None, author, t("title"), t("genre"), price, d, desc,
                parts[0] if parts else None, parts[1] if parts and len(parts) > 1 else None,
            ))
    return sorted(rows, key=str)


def test_books_match_python_parse(spark, small_dir):
    texts = pd.read_parquet(os.path.join(small_dir, "book_xml.parquet"))["xml"].tolist()
    got = sorted((tuple(r) for r in bk.book_catalog_clean(spark, small_dir, "books_test").collect()), key=str)
    assert got == python_books(texts)
    assert spark.sql("SELECT count(*) FROM books_test").first()[0] == len(got)


def test_truncated_file(spark):
    # Catalogue text made up for the test; the second book is cut off.
    xml = '<catalog><book id=" b1 "><author>Last, First, Jr</author><price>N/A</price>' \
          '<description>a\n\tb  c &amp; d</description></book><book id="b2"><author>X'
    files = spark.createDataFrame([("f.xml", xml)], "path string, xml string")
    elements = bk.book_elements(files)
    rows = bk.parse_books(elements).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["price"], r["description"], r["FirstName"], r["LastName"]) == ("b1", None, "a b c & d", "Last", " First")
    assert bk.incomplete_elements(elements).first()["incomplete"] == 1


def test_incomplete_matches_duckdb(spark, small_dir):
    from tests.compare import assert_same_bag

    assert_same_bag(bk.book_catalog_incomplete(spark, small_dir), small_dir, bk.BOOK_CATALOG_INCOMPLETE_SQL)


def test_read_whole_catalog_files(spark, tmp_path):
    from lakeforge.sources.landing import read_whole_files

    # Catalogue text made up for the test.
    folder = tmp_path / "catalog" / "day1"
    folder.mkdir(parents=True)
    (folder / "books_1.xml").write_text(
        '<catalog><book id="b1"><author>A, B</author><price>1.50</price></book>'
        '<book id="b2"><author>C</author></book></catalog>',
        encoding="utf-8",
    )
    whole = read_whole_files(spark, str(tmp_path), ["catalog"]).collect()
    assert [r["path"] for r in whole] == ["catalog/day1/books_1.xml"]
    files = whole[0]
    parsed = bk.parse_books(bk.book_elements(spark.createDataFrame([(files["path"], files["value"])], "path string, xml string")))
    assert parsed.count() == 2


def test_self_closing_book_leaves_the_next_one(spark):
    # Catalogue text made up for the test.
    files = spark.createDataFrame([("f", '<catalog><book id="1"/><book id="2"><price>2</price></book></catalog>')], "path string, xml string")
    assert {r["id"] for r in bk.parse_books(bk.book_elements(files)).collect()} == {"1", "2"}


def test_price_changes_match_python(spark, small_dir):
    texts = pd.read_parquet(os.path.join(small_dir, "book_xml.parquet"))
    seen = {}
    for path, text in texts.itertuples(index=False, name=None):
        for r in python_books([text]):
            if r[0] is not None and r[4] is not None:
                seen.setdefault(r[0], {}).setdefault(r[4], set()).add(path)
    expected = sorted((i, p, len(f)) for i, ps in seen.items() if len(ps) > 1 for p, f in ps.items())
    got = sorted(tuple(r) for r in bk.book_price_changes(spark, small_dir).collect())
    assert got == expected


def test_prices_are_plain_numbers(spark):
    prices = {"NaN": None, "12d": None, "Infinity": None, " 3.50 ": 3.5, "-1": -1.0}
    books = "".join(f"<book id='{i}'><price>{p}</price></book>" for i, p in enumerate(prices)).replace("'", '"')
    files = spark.createDataFrame([("f", f"<catalog>{books}</catalog>")], "path string, xml string")
    found = bk.parse_books(bk.book_elements(files)).collect()
    assert {int(r.id): r.price for r in found} == dict(enumerate(prices.values()))
