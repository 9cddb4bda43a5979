"""Personal-data jobs over contact profiles: detection, masking, JSON properties, lists.

Every rule is a native column expression (see :mod:`lakeforge.functions.privacy`),
so whole tables are scanned and masked without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import privacy as pv
from lakeforge.functions.udfs import normalise_json_object
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

# Typed properties carried in the JSON ``props`` text: name and the JSON type each must have.
PROPS_TYPES = {"tier": "string", "visits": "bigint", "opt_in": "boolean", "eye": "string"}
# JSON value kinds, as reported for a variant value, that match each property type.
_VARIANT_KIND = {"string": "STRING", "bigint": "BIGINT", "boolean": "BOOLEAN"}
_WRAPPED_PROPS = f"props struct<{', '.join(f'{k}: variant' for k in PROPS_TYPES)}>, end int"
# Spark's JSON parser also takes single quotes and NaN unless told otherwise.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_profiles")


def masked_profiles(profiles: DataFrame) -> DataFrame:
    """The publishable masked copy: phone, e-mail, id number and name hidden."""
    return profiles.select(
        "profile_id",
        "custid",
        pv.mask_positional(F.col("full_name"), 2, 2).alias("full_name"),
        pv.mask_phone(F.col("phone")).alias("phone"),
        pv.mask_email_local(F.col("email")).alias("email"),
        pv.mask_conditional(F.col("ssn"), pv.looks_like_ssn(F.col("ssn"))).alias("ssn"),
    )


def pii_mask_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the masked copy of the contact profiles and return it read back.

    Only masked columns are selected before the write, so no unmasked value of
    these columns reaches the published files.
    """
    out = target or fresh_dir(spark, "masked-profiles")
    masked_profiles(_profiles(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def note_phone_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phone number found in the free-text notes, one row per match."""
    p = _profiles(spark, data_dir).where(F.col("note").isNotNull())
    return p.select("profile_id", F.posexplode(pv.extract_phones(F.col("note"))).alias("pos", "phone"))


def profile_ssn_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose id-number field starts with a 3-2-4 digit identifier."""
    return _profiles(spark, data_dir).select("profile_id", pv.looks_like_ssn(F.col("ssn")).alias("is_ssn"))


def profile_ssn_conditional_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the whole id-number value where it looks like a 3-2-4 identifier."""
    ssn = F.col("ssn")
    return _profiles(spark, data_dir).select(
        "profile_id", pv.mask_conditional(ssn, pv.looks_like_ssn(ssn)).alias("ssn_masked")
    )


def profile_phone_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone values with only the first and last characters kept."""
    return _profiles(spark, data_dir).select("profile_id", pv.mask_phone(F.col("phone")).alias("phone_masked"))


def profile_email_local_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses with the inside of the local part masked."""
    return _profiles(spark, data_dir).select("profile_id", pv.mask_email_local(F.col("email")).alias("email_masked"))


def profile_email_domain_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses with the local part, '@' and most of the domain label masked."""
    return _profiles(spark, data_dir).select("profile_id", pv.mask_email_domain(F.col("email")).alias("email_masked"))


def profile_name_positional_mask(spark: SparkSession, data_dir: str, lead: int = 2, trail: int = 2) -> DataFrame:
    """Names with ``lead`` leading and ``trail`` trailing characters kept."""
    return _profiles(spark, data_dir).select(
        "profile_id", pv.mask_positional(F.col("full_name"), lead, trail).alias("name_masked")
    )


def contact_pii_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, which kinds of personal data it holds, for a privacy review."""
    p = _profiles(spark, data_dir)
    return p.select(
        "profile_id",
        F.coalesce(F.size(pv.extract_phones(F.col("note"))), F.lit(0)).cast("int").alias("note_phones"),
        pv.looks_like_ssn(F.col("ssn")).alias("ssn_like"),
        pv.contains_ssn(F.col("note")).alias("note_ssn_like"),
        pv.is_plausible_email(F.col("email")).alias("email_ok"),
    )


def typed_properties(profiles: DataFrame) -> DataFrame:
    """Typed properties parsed from the JSON ``props`` text, with unparsable text captured.

    Text is corrupt when it is not one JSON object; its typed fields are NULL.
    For a repeated key the last occurrence wins. Each property is read as a
    variant first, so a value of another JSON type (a number where text is
    expected, say) becomes NULL instead of being converted.
    """
    props = F.col("props")
    # Text goes on after the object unless it also parses with something around it.
    wrapped = F.from_json(F.concat(F.lit('{"props":'), props, F.lit(',"end":1}')), _WRAPPED_PROPS, _STRICT_JSON)
    listed = F.from_json(F.concat(F.lit("["), props, F.lit("]")), "array<string>", _STRICT_JSON)
    is_one = F.coalesce((wrapped["end"] == 1) & (F.size(listed) == 1), F.lit(False))
    is_object = is_one & F.json_object_keys(props).isNotNull()
    parsed = wrapped["props"]
    fields = []
    for key, kind in PROPS_TYPES.items():
        value = parsed[key]
        typed = F.when(F.schema_of_variant(value) == _VARIANT_KIND[kind], F.try_variant_get(value, "$", kind))
        fields.append(F.when(is_object, typed).alias(key))
    return profiles.select(
        "profile_id", *fields, F.when(props.isNotNull() & ~is_object, props).alias("corrupt_record")
    )


def profile_props_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tier, visits, opt-in and eye colour of every profile, with unparsable text captured."""
    return typed_properties(_profiles(spark, data_dir))


def profile_languages_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per spoken language; profiles without languages keep one NULL row."""
    p = _profiles(spark, data_dir)
    langs = F.col("languages")
    return p.select(
        "profile_id",
        F.posexplode_outer(langs).alias("pos", "language"),
        F.when(langs.isNotNull(), F.size(langs)).cast("int").alias("language_count"),
    ).select("profile_id", F.col("pos").cast("int"), "language", "language_count")


def upsert_map(m, updates: dict[str, str], only_if_absent: str | None = None):
    """Overwrite or add keys of a map column; each key appears once.

    With ``only_if_absent`` the upserts apply only where that key is absent or NULL.
    """
    new = F.create_map(*[x for k, v in updates.items() for x in (F.lit(k), F.lit(v))])
    keys = list(updates)
    merged = F.map_concat(F.map_filter(m, lambda k, _: ~k.isin(keys)), new)
    if only_if_absent is None:
        return merged
    return F.when(F.try_element_at(m, F.lit(only_if_absent)).isNull(), merged).otherwise(m)


def props_map(text):
    """JSON object text as a string map (last repeated key wins); NULL or bad text gives an empty map."""
    parsed = F.from_json(normalise_json_object(text), "map<string,string>")
    return F.coalesce(parsed, F.create_map().cast("map<string,string>"))


def profile_props_upsert(
    spark: SparkSession,
    data_dir: str,
    lookup_key: str = "tier",
    upserts: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``tier``, then set source='crm' and tier='member' where tier is absent or NULL."""
    upserts = upserts or {"source": "crm", "tier": "member"}
    p = _profiles(spark, data_dir)
    m = props_map(F.col("props"))
    with_map = p.select("profile_id", m.alias("m"))
    return with_map.select(
        "profile_id",
        F.try_element_at("m", F.lit(lookup_key)).alias("tier_before"),
        upsert_map(F.col("m"), upserts, only_if_absent=lookup_key).alias("props_after"),
    )


PII_MASK_PUBLISH_SQL = """
    SELECT profile_id, custid,
      CASE WHEN full_name IS NULL THEN NULL WHEN length(full_name) >= 5
           THEN left(full_name, 2) || repeat('*', length(full_name) - 4) || right(full_name, 2)
           ELSE repeat('*', length(full_name)) END AS full_name,
      CASE WHEN phone IS NULL THEN NULL WHEN length(phone) >= 3
           THEN left(phone, 1) || repeat('*', length(phone) - 2) || right(phone, 1)
           ELSE repeat('*', length(phone)) END AS phone,
      CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') - 1 >= 3
           THEN left(email, 1) || repeat('*', strpos(email, '@') - 3) || substr(email, strpos(email, '@') - 1)
           ELSE repeat('*', length(email)) END AS email,
      CASE WHEN regexp_matches(ssn, '^[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN repeat('*', length(ssn)) ELSE ssn END AS ssn
    FROM contact_profiles
"""
PROFILE_SSN_DETECT_SQL = """
    SELECT profile_id, coalesce(regexp_matches(ssn, '^[0-9]{3}-[0-9]{2}-[0-9]{4}'), false) AS is_ssn FROM contact_profiles
"""
PROFILE_PHONE_MASK_SQL = """
    SELECT profile_id, CASE WHEN phone IS NULL THEN NULL WHEN length(phone) >= 3
           THEN left(phone, 1) || repeat('*', length(phone) - 2) || right(phone, 1)
           ELSE repeat('*', length(phone)) END AS phone_masked FROM contact_profiles
"""
PROFILE_EMAIL_DOMAIN_MASK_SQL = """
    SELECT profile_id, CASE WHEN email IS NULL THEN NULL
      WHEN atp >= 3 AND dotp > 0 AND dotp - atp - 1 >= 3
      THEN left(email, 1) || repeat('*', atp - 2) || repeat('*', greatest(dotp - atp - 4, 0)) || substr(email, dotp - 2)
      ELSE repeat('*', length(email)) END AS email_masked
    FROM (SELECT *, strpos(email, '@') - 1 AS atp,
                 CASE WHEN strpos(substr(email, strpos(email, '@') + 1), '.') > 0
                      THEN strpos(email, '@') + strpos(substr(email, strpos(email, '@') + 1), '.') - 1
                      ELSE -1 END AS dotp
          FROM contact_profiles)
"""
NOTE_PHONE_EXTRACT_SQL = """
    SELECT profile_id, (pos - 1)::INT AS pos, phone FROM (
      SELECT profile_id, unnest(m) AS phone, generate_subscripts(m, 1) AS pos FROM (
        SELECT profile_id, regexp_extract_all(note, '([0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|[0-9]{10})', 1) AS m
        FROM contact_profiles WHERE note IS NOT NULL))
"""
PROFILE_EMAIL_LOCAL_MASK_SQL = """
    SELECT profile_id, CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') - 1 >= 3
           THEN left(email, 1) || repeat('*', strpos(email, '@') - 3) || substr(email, strpos(email, '@') - 1)
           ELSE repeat('*', length(email)) END AS email_masked FROM contact_profiles
"""
PROFILE_SSN_CONDITIONAL_MASK_SQL = """
    SELECT profile_id, CASE WHEN regexp_matches(ssn, '^[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN repeat('*', length(ssn))
                            ELSE ssn END AS ssn_masked FROM contact_profiles
"""
PROFILE_NAME_POSITIONAL_MASK_SQL = """
    SELECT profile_id, CASE WHEN full_name IS NULL THEN NULL WHEN length(full_name) >= 5
           THEN left(full_name, 2) || repeat('*', length(full_name) - 4) || right(full_name, 2)
           ELSE repeat('*', length(full_name)) END AS name_masked FROM contact_profiles
"""
CONTACT_PII_INVENTORY_SQL = """
    SELECT profile_id,
           coalesce(len(regexp_extract_all(note, '([0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|[0-9]{10})', 1)), 0)::INT AS note_phones,
           coalesce(regexp_matches(ssn, '^[0-9]{3}-[0-9]{2}-[0-9]{4}'), false) AS ssn_like,
           coalesce(regexp_matches(note, '[0-9]{3}-[0-9]{2}-[0-9]{4}'), false) AS note_ssn_like,
           coalesce(regexp_matches(email, '^[^@]+@[^@]*\\.[^@]*$'), false) AS email_ok
    FROM contact_profiles
"""
PROFILE_LANGUAGES_EXPLODE_SQL = """
    SELECT profile_id, (generate_subscripts(languages, 1) - 1)::INT AS pos, unnest(languages) AS language,
           len(languages)::INT AS language_count
    FROM contact_profiles WHERE len(languages) > 0
    UNION ALL
    SELECT profile_id, NULL, NULL, len(languages)::INT FROM contact_profiles WHERE languages IS NULL OR len(languages) = 0
"""
