"""Column expressions that parse raw text into typed values.

All of these are native Spark expressions, so they run inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A separator followed by a field that is either double-quoted (a doubled quote
# stands for one quote inside) or any run of characters up to the next separator.
# The line is matched with one separator put in front, so that no match is empty.
# Possessive repeats keep the matcher from using stack for every character of a long field.
_QUOTED_FIELD = r'{sep}("[^"]*+(?:""[^"]*+)*+"|[^{sep}]*)'

# Whole-number text: optional leading minus, ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal-number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

# Plain number text: optional leading minus, digits, optionally a point and digits.
PLAIN_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

US_DATE_FORMAT = "MM-dd-yyyy"


def split_quoted(line: Column, sep: str = ",") -> Column:
    """Split a delimited line into its fields, honouring double-quoted fields.

    Fields are not trimmed. Enclosing quotes are removed and a doubled quote
    inside a quoted field becomes one quote. An empty line gives one empty field.
    """
    pattern = _QUOTED_FIELD.format(sep=sep)
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def field(fields: Column, i: int) -> Column:
    """The ``i``-th field (0-based); NULL when missing or empty."""
    return F.nullif(F.get(fields, i), F.lit(""))


def is_integer_text(c: Column, spark_type: str = "int") -> Column:
    """True when ``c`` is whole-number text that fits ``spark_type``; NULL stays NULL."""
    return c.rlike(INTEGER_TEXT) & c.try_cast(spark_type).isNotNull()


def strict_integer(c: Column, spark_type: str = "int") -> Column:
    """Whole-number text to ``spark_type``; anything else (spaces, letters, overflow) is NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(spark_type))


def number_or_null(c: Column, spark_type: str = "double", trim: bool = True) -> Column:
    """Decimal-number text (optionally trimmed) to ``spark_type``; other text is NULL."""
    t = F.trim(c) if trim else c
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(spark_type))


def us_date(c: Column) -> Column:
    """Parse ``MM-dd-yyyy`` text strictly; malformed or impossible dates give NULL."""
    return F.try_to_date(c, US_DATE_FORMAT)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def money(c: Column) -> Column:
    """Amount as an exact two-decimal number, so sums do not depend on order."""
    return c.cast("decimal(18,2)")


def money_sum(c: Column) -> Column:
    """Exact sum of amounts at two decimals, NULL when no value is present."""
    return F.sum(money(c)).cast("decimal(38,2)")


def split_lines(text: Column) -> Column:
    """Lines of a text, ending at \\n, \\r\\n or \\r; a final line end adds no empty line."""
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\r|\n", -1)
    )


def narrowest_type(c: Column) -> Column:
    """Aggregate: the type that holds all texts of a column, ``int``, ``double`` or ``string``; no text gives ``string``."""
    return (
        F.when(F.count(c) == 0, "string")
        .when(F.count_if(~is_integer_text(c)) == 0, "int")
        .when(F.count_if(~c.rlike(PLAIN_NUMBER_TEXT)) == 0, "double")
        .otherwise("string")
    )
