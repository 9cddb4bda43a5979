"""Property tests: column expressions against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.functions import privacy as pv
from lakeforge.functions.parsing import split_quoted
from lakeforge.operators.relational import best_per_key, desc_number_key, nulls_last_key
from lakeforge.sources import customer_feed as feed

EXAMPLES = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def python_fields(line: str) -> list[str]:
    """Plain-Python split with the csv module (quote doubling, commas inside quotes)."""
    return next(csv.reader(io.StringIO(line))) if line else [""]


field_text = st.text(alphabet="ab ,\"1", max_size=6)


def quoted(s: str) -> str:
    return '"' + s.replace('"', '""') + '"'


lines = st.lists(
    st.one_of(st.text(alphabet="ab 1-x", max_size=5), field_text.map(quoted)), min_size=1, max_size=6
).map(",".join)


@EXAMPLES
@given(st.lists(lines, min_size=1, max_size=40))
def test_split_matches_csv_module(spark, batch):
    df = spark.createDataFrame([(x,) for x in batch], "line string")
    got = [r["f"] for r in df.select(split_quoted(F.col("line")).alias("f")).collect()]
    assert got == [python_fields(x) for x in batch]


@EXAMPLES
@given(st.lists(lines, min_size=1, max_size=40))
def test_accepted_plus_rejected_is_everything(spark, batch):
    parsed = feed.parse_feed_lines(spark.createDataFrame([(x,) for x in batch], "line string"))
    non_empty = sum(1 for x in batch if x != "")
    assert feed.accepted(parsed).count() + feed.rejected_lines(parsed).count() == non_empty


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(-5, 90)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B"])),
    ),
    min_size=1,
    max_size=60,
)


def python_best(data):
    out = {}
    for k, age, name in data:
        key = (age is None, -(age or 0), name is None, name or "")
        if k not in out or key < out[k][0]:
            out[k] = (key, (k, age, name))
    return sorted((v[1] for v in out.values()), key=str)


@EXAMPLES
@given(rows, st.integers(1, 5))
def test_best_per_key_is_partition_independent(spark, data, parts):
    df = spark.createDataFrame(data, "k int, age int, name string").repartition(parts)
    order = [*desc_number_key(F.col("age")), *nulls_last_key(F.col("name"))]
    best = best_per_key(df, ["k"], order)
    got = sorted((tuple(r) for r in best.collect()), key=str)
    assert got == python_best(data)
    again = sorted((tuple(r) for r in best_per_key(best, ["k"], order).collect()), key=str)
    assert again == got


def python_phone_matches(note: str) -> list[str]:
    return re.findall(r"[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|[0-9]{10}", note)


def python_email_local(v: str) -> str:
    at = v.find("@")
    if at >= 3:
        return v[0] + "*" * (at - 2) + v[at - 1:]
    return "*" * len(v)


@EXAMPLES
@given(st.lists(st.text(alphabet="5- .@ab1x", max_size=24), min_size=1, max_size=40))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    res = df.select(
        pv.extract_phones(F.col("v")).alias("p"),
        pv.mask_email_local(F.col("v")).alias("e"),
        pv.mask_phone(F.col("v")).alias("m"),
        pv.mask_positional(F.col("v")).alias("n"),
    ).collect()
    for v, r in zip(values, res):
        assert r["p"] == python_phone_matches(v)
        assert r["e"] == python_email_local(v)
        assert len(r["m"]) == len(v) and len(r["n"]) == len(v)
        assert r["m"] == (v[0] + "*" * (len(v) - 2) + v[-1] if len(v) >= 3 else "*" * len(v))
        assert r["n"] == (v[:2] + "*" * (len(v) - 4) + v[-2:] if len(v) >= 5 else "*" * len(v))


def python_lines(text: str) -> list[str]:
    """Plain-Python line split: \\n, \\r\\n or \\r end a line; a final line end adds no line."""
    if text == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))


@EXAMPLES
@given(st.lists(st.text(alphabet="ab \r\n", max_size=12), min_size=1, max_size=40))
def test_line_split_matches_python(spark, texts):
    from lakeforge.functions.parsing import split_lines

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["l"] for r in df.select(split_lines(F.col("t")).alias("l")).collect()]
    assert got == [python_lines(t) for t in texts]


@EXAMPLES
@given(st.lists(st.text(alphabet="ab \r\n", max_size=12), min_size=1, max_size=40))
def test_tokens_match_line_by_line_split(spark, texts):
    from lakeforge.plans.documents import tokens_of_lines

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["w"] for r in df.select(tokens_of_lines(F.col("t")).alias("w")).collect()]
    expected = [[w for line in re.split(r"\r\n|\r|\n", t) for w in line.split(" ")] for t in texts]
    assert got == expected


def python_email_domain(v: str) -> str:
    at = v.find("@")
    rel = v.find(".", at + 1) if at >= 0 else -1
    if at >= 3 and rel >= 0 and rel - at - 1 >= 3:
        return v[0] + "*" * (at - 2) + "*" * (rel - at - 4) + v[rel - 3:]
    return "*" * len(v)


@EXAMPLES
@given(st.lists(st.text(alphabet="ab.@1-", max_size=16), min_size=1, max_size=40))
def test_domain_mask_and_ids_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    res = df.select(
        pv.mask_email_domain(F.col("v")).alias("d"),
        pv.looks_like_ssn(F.col("v")).alias("s"),
        pv.contains_ssn(F.col("v")).alias("c"),
        pv.is_plausible_email(F.col("v")).alias("e"),
    ).collect()
    for v, r in zip(values, res):
        assert r["d"] == python_email_domain(v)
        assert r["s"] == (re.match(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", v) is not None)
        assert r["c"] == (re.search(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", v) is not None)
        assert r["e"] == (re.fullmatch(r"[^@]+@[^@]*\.[^@]*", v, re.S) is not None)


def python_int(v):
    if v is None or re.fullmatch(r"-?[0-9]+", v) is None:
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def python_number(v):
    if v is None:
        return None
    t = v.strip(" ")
    return float(t) if re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", t) else None


@EXAMPLES
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0129-+. eEx\n", max_size=12)), min_size=1, max_size=40))
def test_number_parsing_matches_python(spark, values):
    from lakeforge.functions.parsing import number_or_null, strict_integer

    df = spark.createDataFrame([(v,) for v in values], "v string")
    res = df.select(strict_integer(F.col("v")).alias("i"), number_or_null(F.col("v")).alias("d")).collect()
    for v, r in zip(values, res):
        assert r["i"] == python_int(v)
        expected = python_number(v)
        if expected is None or r["d"] is None:
            assert r["d"] is None and expected is None
        else:
            assert r["d"] == expected or abs(r["d"] - expected) <= 1e-9 * max(1.0, abs(expected))


header_names = st.lists(st.sampled_from(["stock", "value", "incr", "maxrate", "cat", "minrate", "dur_mth", "ipo"]), min_size=1, max_size=8, unique=True)
feed_files = st.lists(
    st.tuples(header_names, st.lists(st.lists(st.text(alphabet="ab1.", max_size=3), max_size=9), max_size=5)),
    min_size=1,
    max_size=6,
)


@EXAMPLES
@given(feed_files)
def test_values_follow_each_files_header(spark, files):
    from lakeforge.plans.stock_feeds import STOCK_COLUMNS, rows_by_header

    lines, expected = [], []
    for i, (names, rows) in enumerate(files):
        path = f"bse/d/h{i}.csv"
        lines.append((path, 1, "~".join(names)))
        for j, values in enumerate(rows):
            lines.append((path, j + 2, "~".join(values)))
            by_name = {n: (values[k] if k < len(values) and values[k] != "" else None) for k, n in enumerate(names)}
            expected.append((path, *[by_name.get(c) for c in STOCK_COLUMNS]))
    df = spark.createDataFrame(lines, "path string, line_no int, line string")
    got = [(r["path"], *[r[c] for c in STOCK_COLUMNS]) for r in rows_by_header(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def python_feed_row(line: str):
    fields = python_fields(line)

    def f(i):
        return fields[i] if i < len(fields) and fields[i] != "" else None

    def as_int(v, lo, hi):
        if v is None or re.fullmatch(r"-?[0-9]+", v) is None:
            return None
        n = int(v)
        return n if lo <= n <= hi else None

    rid, age = f(0), f(3)
    id_ok = rid is None or as_int(rid, -(2**31), 2**31 - 1) is not None
    age_ok = age is None or as_int(age, -(2**15), 2**15 - 1) is not None
    typed = (as_int(rid, -(2**31), 2**31 - 1), f(1), f(2), as_int(age, -(2**15), 2**15 - 1), f(4))
    return typed, not (len(fields) == 5 and id_ok and age_ok)


feed_field = st.one_of(st.text(alphabet="0123456789-x", max_size=11), st.text(alphabet="ab ,", max_size=4).map(quoted))
feed_lines = st.lists(feed_field, min_size=1, max_size=7).map(",".join)


@EXAMPLES
@given(st.lists(feed_lines, min_size=1, max_size=40))
def test_feed_rows_match_python(spark, batch):
    parsed = feed.parse_feed_lines(spark.createDataFrame([(x,) for x in batch], "line string"))
    got = sorted(((tuple(r[c] for c in feed.FEED_COLUMNS), r["malformed"]) for r in parsed.collect()), key=str)
    expected = sorted((python_feed_row(x) for x in batch if x != ""), key=str)
    assert got == expected


@EXAMPLES
@given(st.lists(st.lists(st.integers(-4, 4), max_size=12), min_size=1, max_size=30))
def test_zeros_last_matches_python(spark, arrays):
    from lakeforge.plans.orders import zeros_last

    df = spark.createDataFrame([(a,) for a in arrays], "a array<int>")
    got = [r["z"] for r in df.select(zeros_last(F.col("a")).alias("z")).collect()]
    assert got == [sorted(x for x in a if x != 0) + [0] * a.count(0) for a in arrays]


@EXAMPLES
@given(st.lists(st.text(alphabet="aÅé😀 -", max_size=10), min_size=1, max_size=40), st.integers(0, 3), st.integers(0, 3))
def test_positional_mask_counts_code_points(spark, values, lead, trail):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["m"] for r in df.select(pv.mask_positional(F.col("v"), lead, trail).alias("m")).collect()]
    expected = [
        (v[:lead] + "*" * (len(v) - lead - trail) + (v[len(v) - trail:] if trail else "")) if len(v) >= lead + trail + 1 else "*" * len(v)
        for v in values
    ]
    assert got == expected


@EXAMPLES
@given(st.lists(st.text(alphabet="ab~ 1.", max_size=12), min_size=1, max_size=40))
def test_quote_split_matches_python(spark, batch):
    from lakeforge.plans.quotes import QUOTE_HEADER, headerless_rows, split_tilde

    lines = spark.createDataFrame([("q/f.csv", i + 1, x) for i, x in enumerate(batch)], "path string, line_no int, line string")

    def fields(x, n):
        f = x.split("~")
        return tuple(f[i] if i < len(f) and f[i] != "" else None for i in range(n))

    got = sorted((tuple(r) for r in headerless_rows(lines).select("_c0", "_c1", "_c2").collect()), key=str)
    assert got == sorted((fields(x, 3) for x in batch if x != ""), key=str)
    kept = split_tilde(lines, ["a", "b"]).count()
    assert kept == sum(1 for x in batch if x not in ("", QUOTE_HEADER))
