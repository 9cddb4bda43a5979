"""Personal-data detection and masking over contact profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.functions import privacy as pv
from lakeforge.plans import contacts as ct
from tests.compare import assert_same_bag

CASES = [
    (ct.pii_mask_publish, ct.PII_MASK_PUBLISH_SQL),
    (ct.profile_ssn_detect, ct.PROFILE_SSN_DETECT_SQL),
    (ct.profile_phone_mask, ct.PROFILE_PHONE_MASK_SQL),
    (ct.profile_email_domain_mask, ct.PROFILE_EMAIL_DOMAIN_MASK_SQL),
    (ct.note_phone_extract, ct.NOTE_PHONE_EXTRACT_SQL),
    (ct.profile_email_local_mask, ct.PROFILE_EMAIL_LOCAL_MASK_SQL),
    (ct.profile_ssn_conditional_mask, ct.PROFILE_SSN_CONDITIONAL_MASK_SQL),
    (ct.profile_name_positional_mask, ct.PROFILE_NAME_POSITIONAL_MASK_SQL),
    (ct.contact_pii_inventory, ct.CONTACT_PII_INVENTORY_SQL),
    (ct.profile_languages_explode, ct.PROFILE_LANGUAGES_EXPLODE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small_dir, fn, sql):
    assert_same_bag(fn(spark, small_dir), small_dir, sql)


# The e-mail addresses, phones and names below are made up for the tests.


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,expected",
    [("sample@example.com", "s****e@example.com"), ("ab@x.com", "********"), ("nope", "****"), (None, None), ("", "")],
)
def test_email_local(spark, value, expected):
    assert one(spark, pv.mask_email_local, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("sample@example.com", "s********ple.com"),
        ("john.doe@example.com", "j**********ple.com"),
        ("abc@de.com", "**********"),
        ("abcd@", "*****"),
    ],
)
def test_email_domain(spark, value, expected):
    assert one(spark, pv.mask_email_domain, value) == expected


@pytest.mark.parametrize("value,expected", [("555-123-4567", "5**********7"), ("55", "**"), ("5", "*"), ("", ""), ("abc", "a*c")])
def test_phone(spark, value, expected):
    assert one(spark, pv.mask_phone, value) == expected


@pytest.mark.parametrize("value,expected", [("sample", "sa**le"), ("Ånika Velo", "Ån******lo"), ("abcd", "****"), ("abcde", "ab*de")])
def test_name(spark, value, expected):
    assert one(spark, pv.mask_positional, value) == expected


def test_phone_extraction_rules(spark):
    # Made-up note text for the test.
    note = "call 555-123-4567, 555 123 4567, 555-123 4567 or order 123456789012"
    got = one(spark, pv.extract_phones, note)
    assert got == ["555-123-4567", "555 123 4567", "1234567890"]


def test_ssn_rules(spark):
    for value, flag in [("915-80-5998", True), ("900-09-63496x", True), ("924400724", False), ("none", False), (None, False)]:
        assert one(spark, pv.looks_like_ssn, value) is flag


def test_props_scan(spark, small_dir):
    rows = {r["profile_id"]: r for r in ct.profile_props_json_scan(spark, small_dir).collect()}
    src = {r["profile_id"]: r["props"] for r in spark.read.parquet(f"{small_dir}/contact_profiles.parquet").collect()}
    for pid, text in src.items():
        r = rows[pid]
        if text is None:
            assert r["corrupt_record"] is None and r["tier"] is None
        elif r["corrupt_record"] is not None:
            assert r["corrupt_record"] == text and r["visits"] is None
    assert any(r["corrupt_record"] for r in rows.values())


def test_props_upsert(spark):
    # Property texts made up for the test, including a repeated key and a cut-off object.
    df = spark.createDataFrame(
        [(1, '{"tier": "gold", "visits": 3}'), (2, '{"visits": 5, "visits": 6}'), (3, '{"tier": null}'), (4, '{"tier": "go'), (5, None)],
        "profile_id long, props string",
    )
    m = ct.props_map(F.col("props"))
    out = {
        r["profile_id"]: r
        for r in df.select("profile_id", F.try_element_at(m, F.lit("tier")).alias("tier_before"),
                           ct.upsert_map(m, {"source": "crm", "tier": "member"}, "tier").alias("p")).collect()
    }
    assert out[1]["tier_before"] == "gold" and out[1]["p"] == {"tier": "gold", "visits": "3"}
    assert out[2]["p"] == {"visits": "6", "source": "crm", "tier": "member"}
    assert out[3]["p"] == {"source": "crm", "tier": "member"}
    assert out[4]["p"] == {"source": "crm", "tier": "member"}


@pytest.mark.parametrize("text", ['{"tier":"gold"} x', '{"tier":"a"} {"tier":"b"}', "{'tier':'a'}", '{"tier":NaN}', "5", "null", '[{"tier":"a"}]', "", '{"a":1},{"b":2}', '{}, "end":1} x'])
def test_text_that_is_not_one_object_is_corrupt(spark, text):
    # Property texts made up for the test.
    df = spark.createDataFrame([(1, text)], "profile_id long, props string")
    assert tuple(ct.typed_properties(df).first()) == (1, None, None, None, None, text)
    assert df.select(ct.props_map(F.col("props"))).first()[0] == {}


def test_numbers_keep_their_text(spark):
    df = spark.createDataFrame([('{"a": 1.10, "b": 1e3, "c": true, "d": {"x": 1.5}}',)], "props string")
    assert df.select(ct.props_map(F.col("props"))).first()[0] == {"a": "1.10", "b": "1e3", "c": "true", "d": '{"x": 1.5}'}


def test_languages_explode(spark, small_dir):
    res = ct.profile_languages_explode(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/contact_profiles.parquet").selectExpr(
        "sum(CASE WHEN languages IS NULL OR size(languages) = 0 THEN 1 ELSE size(languages) END)"
    ).first()[0]
    assert res.count() == total


def python_props(text):
    """Plain-Python reading of the property text: (typed fields, corrupt text, string map)."""
    import json

    if text is None:
        return (None, None, None, None), None, {}
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None), text, {}

    def typed(key, kinds):
        v = obj.get(key)
        return v if isinstance(v, kinds) and not (isinstance(v, bool) and bool not in kinds) else None

    fields = (typed("tier", (str,)), typed("visits", (int,)), typed("opt_in", (bool,)), typed("eye", (str,)))
    as_text = {k: (v if v is None or isinstance(v, str) else json.dumps(v)) for k, v in obj.items()}
    return fields, None, as_text


def test_props_scan_and_upsert_match_python(spark, small_dir):
    import pandas as pd

    src = pd.read_parquet(f"{small_dir}/contact_profiles.parquet")[["profile_id", "props"]]
    scan = {r["profile_id"]: r for r in ct.profile_props_json_scan(spark, small_dir).collect()}
    upsert = {r["profile_id"]: r for r in ct.profile_props_upsert(spark, small_dir).collect()}
    for pid, text in src.itertuples(index=False, name=None):
        text = None if text is None or text != text else text
        fields, corrupt, as_text = python_props(text)
        r = scan[pid]
        assert (r["tier"], r["visits"], r["opt_in"], r["eye"]) == fields
        assert r["corrupt_record"] == corrupt
        u = upsert[pid]
        assert u["tier_before"] == as_text.get("tier")
        expected = dict(as_text)
        if expected.get("tier") is None:
            expected.update({"source": "crm", "tier": "member"})
        assert u["props_after"] == expected


def test_published_files_hold_no_clear_values(spark, small_dir, tmp_path):
    out = str(tmp_path / "masked")
    ct.pii_mask_publish(spark, small_dir, out)
    src = spark.read.parquet(f"{small_dir}/contact_profiles.parquet")
    published = spark.read.parquet(out)
    for c in ("phone", "email"):
        clear = src.where(F.length(c) >= 3).select(F.col(c).alias("v"))
        assert clear.join(published.select(F.col(c).alias("v")), "v").count() == 0
    ssn = src.where(F.col("ssn").rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}")).select(F.col("ssn").alias("v"))
    assert ssn.join(published.select(F.col("ssn").alias("v")), "v").count() == 0


def test_props_of_another_type_are_null(spark):
    # Property texts made up for the test.
    df = spark.createDataFrame(
        [(1, '{"tier": 5, "visits": "7", "opt_in": "yes", "eye": {"c": 1}}'), (2, '{"tier": "a", "tier": "b", "visits": 3}')],
        "profile_id long, props string",
    )
    rows = {r["profile_id"]: r for r in ct.typed_properties(df).collect()}
    assert (rows[1]["tier"], rows[1]["visits"], rows[1]["opt_in"], rows[1]["eye"]) == (None, None, None, None)
    assert rows[1]["corrupt_record"] is None
    assert (rows[2]["tier"], rows[2]["visits"]) == ("b", 3)
