"""Contact records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.privacy import is_plausible_email
from lakeforge.operators.graph import connected_groups, links_by_shared_key
from lakeforge.sources.tables import read_table


def email_key(email: Column) -> Column:
    """The address without surrounding spaces and in lower case; NULL when it cannot be one."""
    key = F.lower(F.trim(email))
    return F.when(is_plausible_email(key), key)


def phone_key(phone: Column) -> Column:
    """The ten digits of a phone number, whatever its punctuation and country code 1; NULL otherwise."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    digits = F.when(F.length(digits) == 11, F.regexp_replace(digits, "^1", "")).otherwise(digits)
    return F.when(F.length(digits) == 10, digits)


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every contact record: those that share a customer id, an e-mail or a phone, also through others.

    Records are linked to the first one with the same key, never to each other,
    so a key that very many records share stays cheap.
    """
    profiles = read_table(spark, data_dir, "contact_profiles")
    kinds = {"customer": F.col("custid").cast("string"), "email": email_key(F.col("email")), "phone": phone_key(F.col("phone"))}
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds.items()))
    keys = profiles.select("profile_id", F.explode(found).alias("key")).where("key.value IS NOT NULL")
    groups = connected_groups(links_by_shared_key(keys, "profile_id", "key")).withColumnRenamed("node", "profile_id")
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    grouped = profiles.select("profile_id").join(groups.join(sizes, "group"), "profile_id", "left")
    return grouped.select("profile_id", F.coalesce("group", "profile_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
