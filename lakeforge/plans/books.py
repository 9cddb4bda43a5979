"""XML book catalogues: one row per complete book element, cleaned and exposed as a view.

Catalogue files hold a ``<catalog>`` root with repeated ``<book id="...">``
elements. Complete elements are cut out of each file's text with a regular
expression and parsed with Spark's built-in XML parser, so a truncated file
loses only its cut-off element, and files are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.parsing import number_or_null
from lakeforge.operators.layout import spread
from lakeforge.sources.tables import read_table

BOOK_SCHEMA = (
    "_id string, author string, title string, genre string, price string, publish_date string, description string"
)
# A complete book element: one that closes itself, or from its opening tag to its closing tag.
BOOK_ELEMENT = r"(?s)<book(?:\s[^>]*)?/>|<book(?:\s[^>]*)?>.*?</book>"
BOOK_COLUMNS = ["id", "author", "title", "genre", "price", "publish_date", "description", "FirstName", "LastName"]


def book_elements(files: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Complete ``<book>`` elements of every file, with the count of opened ones."""
    return files.select(
        "path",
        F.regexp_extract_all(F.col(xml_col), F.lit(BOOK_ELEMENT), 0).alias("books"),
        F.size(F.regexp_extract_all(F.col(xml_col), F.lit(r"<book\b"), 0)).alias("opened"),
    )


def clean_text(c: Column) -> Column:
    """Trimmed text with empty values as NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def parse_books(elements: DataFrame, with_path: bool = False) -> DataFrame:
    """Parse elements into typed, cleaned book rows (optionally with the file path)."""
    parsed = elements.select("path", F.explode("books").alias("b")).select(
        "path", F.from_xml("b", BOOK_SCHEMA, {"ignoreSurroundingSpaces": "true"}).alias("x")
    )
    x = {c: clean_text(F.col(f"x.{c}")) for c in ["_id", "author", "title", "genre", "price", "publish_date", "description"]}
    author = x["author"]
    pieces = F.split(author, ",", -1)
    return parsed.select(
        x["_id"].alias("id"),
        author.alias("author"),
        x["title"].alias("title"),
        x["genre"].alias("genre"),
        number_or_null(x["price"]).alias("price"),
        F.when(x["publish_date"].rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(x["publish_date"], "yyyy-MM-dd")).alias(
            "publish_date"
        ),
        F.regexp_replace(x["description"], r"\s+", " ").alias("description"),
        F.get(pieces, 0).alias("FirstName"),
        F.get(pieces, 1).alias("LastName"),
        *(["path"] if with_path else []),
    )


def incomplete_elements(elements: DataFrame) -> DataFrame:
    """Files with book elements cut off by truncation, and how many were lost."""
    return elements.select("path", (F.col("opened") - F.size("books")).alias("incomplete")).where("incomplete > 0")


def book_catalog_clean(spark: SparkSession, data_dir: str, view: str = "books") -> DataFrame:
    """Cleaned book rows of every catalogue file, registered as a temporary view."""
    books = parse_books(book_elements(spread(read_table(spark, data_dir, "book_xml"))))
    books.createOrReplaceTempView(view)
    return spark.table(view)


def book_catalog_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue files whose last book elements were cut off, with the number lost, for quarantine."""
    return incomplete_elements(book_elements(spread(read_table(spark, data_dir, "book_xml"))))


def book_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books listed with different prices in different catalogue files: one row per (id, price).

    Prices are counted per book first, so a book copied into many files costs
    one aggregate row per distinct price; the per-book window then spans only
    those few rows.
    """
    books = parse_books(book_elements(spread(read_table(spark, data_dir, "book_xml"))), with_path=True)
    per_price = (
        books.where(F.col("id").isNotNull() & F.col("price").isNotNull())
        .groupBy("id", "price")
        .agg(F.count_distinct("path").alias("files"))
    )
    prices = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return per_price.withColumn("_prices", prices).where("_prices > 1").drop("_prices")


BOOK_CATALOG_INCOMPLETE_SQL = """
    SELECT path, (len(regexp_extract_all(xml, '<book\\b'))
                  - len(regexp_extract_all(xml, '(?s)<book\\b[^>]*>.*?</book>')))::INT AS incomplete
    FROM book_xml
    WHERE len(regexp_extract_all(xml, '<book\\b')) > len(regexp_extract_all(xml, '(?s)<book\\b[^>]*>.*?</book>'))
"""
