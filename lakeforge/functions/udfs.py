"""Functions made callable from SQL.

The preferred form is a SQL function whose body is a built-in expression: it
is inlined into the plan and stays inside generated code. A vectorised Python
form is kept for logic that has no built-in equivalent; it exchanges Arrow
batches with the Python worker instead of single rows, and passes NULL
through instead of failing on it.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SQL_UPPER_NAME = "upper_text"
PY_UPPER_NAME = "upper_text_py"
AGE_GROUP_NAME = "age_group"


def register_sql_upper(spark: SparkSession, name: str = SQL_UPPER_NAME) -> str:
    """Register ``name(s)`` = ``upper(s)`` as a session SQL function; returns the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN upper(s)")
    return name


def register_age_group(spark: SparkSession, name: str = AGE_GROUP_NAME) -> str:
    """Register ``name(age)`` as a session SQL function: 'childrens' below 13, 'teen' to 18, else 'adults'; returns the name."""
    body = "CASE WHEN age < 13 THEN 'childrens' WHEN age <= 18 THEN 'teen' WHEN age > 18 THEN 'adults' END"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) RETURNS STRING RETURN {body}")
    return name


@F.pandas_udf(StringType())
def upper_text_vectorised(s: pd.Series) -> pd.Series:
    """Upper-case a batch of strings; NULL stays NULL."""
    return s.str.upper()


def register_python_upper(spark: SparkSession, name: str = PY_UPPER_NAME) -> str:
    """Register the vectorised Python upper-caser for SQL; returns the name."""
    spark.udf.register(name, upper_text_vectorised)
    return name


def _not_json(text):
    raise ValueError(f"{text} is not JSON")


def _normalise_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=_not_json)  # 1.10 stays 1.10
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    if any(isinstance(v, (dict, list)) for v in value.values()):
        value |= {k: v for k, v in json.loads(text).items() if isinstance(v, (dict, list))}
    return json.dumps({k: v if v is None or isinstance(v, str) else json.dumps(v) for k, v in value.items()})


@F.pandas_udf(StringType())
def normalise_json_object(s: pd.Series) -> pd.Series:
    """Rewrite JSON object text with each key once (last occurrence wins).

    Values become strings (numbers and booleans as their JSON text, JSON null
    stays null). Text that is not one JSON object becomes NULL. Spark's map
    parser rejects repeated keys, so this small vectorised step runs first.
    """
    return s.map(_normalise_object)
