"""Declared quality rules for raw tables: rows that break them, a report, and a stop for rules that must hold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.parsing import us_date
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

FAILURES = "_failures"


@dataclass(frozen=True)
class Rule:
    """One check of a column.

    ``filled``: no NULL. ``unique``: no other row has the value. ``known``: the
    value occurs in ``reference``, a table and its column. ``date``: the text is
    a valid MM-dd-yyyy date. All but ``filled`` pass over NULL. The column ``*``
    stands for every column. A ``mandatory`` rule stops the load when a row fails.
    """

    kind: str
    table: str
    column: str
    reference: tuple[str, str] | None = None
    mandatory: bool = False


class QualityError(ValueError):
    """A mandatory rule failed."""


RAW_TABLE_RULES = (
    Rule("filled", "txns", "*"),
    Rule("filled", "cust_updates", "*"),
    Rule("filled", "contact_profiles", "*"),
    Rule("unique", "txns", "txnno"),
    Rule("unique", "contact_profiles", "profile_id"),
    Rule("known", "txns", "custno", ("cust_updates", "custid")),
    Rule("known", "contact_profiles", "custid", ("cust_updates", "custid")),
    Rule("known", "txns", "city", ("city_lookup", "city")),
    Rule("known", "cust_updates", "city", ("city_lookup", "city")),
    Rule("date", "txns", "txndate"),
)


def _failing_values(rows: DataFrame, rule: Rule, data_dir: str) -> DataFrame:
    """The distinct values of a column that fail a rule about other rows."""
    values = rows.select(F.col(rule.column).alias("_value")).where("_value IS NOT NULL").groupBy("_value").count()
    if rule.kind == "unique":
        return values.where("count > 1").select("_value")
    table, column = rule.reference
    known = read_table(rows.sparkSession, data_dir, table).select(F.col(column).alias("_value"))
    return values.select("_value").join(known, "_value", "left_anti")


def with_failures(rows: DataFrame, rules: Sequence[Rule], data_dir: str) -> DataFrame:
    """``rows`` with the column ``_failures``, the rule and column of every rule that a row breaks.

    Rules about other rows are decided once per distinct value, and only values
    that fail are joined back, so a frequent value costs no more than a rare one.
    They are stored first: Spark then knows their size and sends a short list to
    the rows instead of shuffling all rows once for every rule.
    """
    found, marks = rows, []
    for k, rule in enumerate(rules):
        value = F.col(rule.column)
        if rule.kind == "filled":
            fails = value.isNull()
        elif rule.kind == "date":
            fails = value.isNotNull() & us_date(value).isNull()
        elif rule.kind in ("unique", "known"):
            values = fresh_dir(rows.sparkSession, "failing-values")
            failing = _failing_values(rows, rule, data_dir).select(F.col("_value").alias(f"_bad{k}"))
            failing.write.parquet(values)
            bad = rows.sparkSession.read.schema(failing.schema).parquet(values)
            found = found.join(bad, value == F.col(f"_bad{k}"), "left")
            fails = F.col(f"_bad{k}").isNotNull()
        else:
            raise ValueError(f"unknown kind of rule: {rule.kind}")
        marks.append(F.when(fails, F.struct(F.lit(rule.kind).alias("rule"), F.lit(rule.column).alias("column_name"))))
    return found.select(*rows.columns, F.array_compact(F.array(*marks)).alias(FAILURES))


def check_tables(spark: SparkSession, data_dir: str, rules: Sequence[Rule], out_dir: str) -> DataFrame:
    """Check tables against ``rules`` and report rows checked and failed, one row per rule and column.

    Failing rows are written to ``out_dir/<table>`` with the rules they break.
    Raises :class:`QualityError`, after writing them, if a mandatory rule fails.
    """
    reports = []
    for table in dict.fromkeys(r.table for r in rules):
        rows = read_table(spark, data_dir, table)
        own = [Rule(r.kind, table, c, r.reference, r.mandatory) for r in rules if r.table == table for c in (rows.columns if r.column == "*" else [r.column])]
        failing = with_failures(rows, own, data_dir).where(F.size(FAILURES) > 0)
        failing.write.mode("overwrite").parquet(f"{out_dir}/{table}")
        checked = [F.count(F.lit(1) if r.kind == "filled" else F.col(r.column)) for r in own]
        lines = [F.struct(F.lit(r.kind).alias("rule"), F.lit(r.column).alias("column_name"), F.lit(r.mandatory).alias("mandatory"), n.alias("checked_rows")) for r, n in zip(own, checked)]
        report = rows.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))
        failed = spark.read.schema(failing.schema).parquet(f"{out_dir}/{table}").select(F.inline(FAILURES)).groupBy("rule", "column_name").agg(F.count("*").alias("failed_rows"))
        reports.append(report.join(failed, ["rule", "column_name"], "left").withColumn("table_name", F.lit(table)))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    report = report.withColumn("failed_rows", F.coalesce("failed_rows", F.lit(0)))
    if any(r.mandatory for r in rules):
        broken = report.where("mandatory AND failed_rows > 0").collect()
        if broken:
            raise QualityError("; ".join(f"{r.table_name}.{r.column_name} is not {r.rule} in {r.failed_rows} rows" for r in broken))
    return report.select("rule", "table_name", "column_name", "checked_rows", "failed_rows")


def raw_quality_suite(spark: SparkSession, data_dir: str, rules: Sequence[Rule] = RAW_TABLE_RULES, out_dir: str | None = None) -> DataFrame:
    """How many rows of the raw tables break each declared rule; the rows themselves are written for repair."""
    return check_tables(spark, data_dir, rules, out_dir or fresh_dir(spark, "quality-failures"))


def _filled_sql(table: str) -> str:
    return f"""SELECT 'filled' AS rule, '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS checked_rows, failed_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE failed_rows)"""


def _unique_sql(table: str, column: str) -> str:
    return f"""SELECT 'unique', '{table}', '{column}', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""


def _known_sql(table: str, column: str, other: str, key: str) -> str:
    return f"""SELECT 'known', '{table}', '{column}', count({column}),
    count({column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) FROM {table}"""


RAW_QUALITY_SUITE_SQL = "\nUNION ALL ".join([
    _filled_sql("txns"), _filled_sql("cust_updates"), _filled_sql("contact_profiles"),
    _unique_sql("txns", "txnno"), _unique_sql("contact_profiles", "profile_id"),
    _known_sql("txns", "custno", "cust_updates", "custid"), _known_sql("contact_profiles", "custid", "cust_updates", "custid"),
    _known_sql("txns", "city", "city_lookup", "city"), _known_sql("cust_updates", "city", "city_lookup", "city"),
    "SELECT 'date', 'txns', 'txndate', count(txndate), count(txndate) FILTER (WHERE try_strptime(txndate, '%m-%d-%Y') IS NULL) FROM txns",
])
