"""Profiles delivered as JSON text: typed loading and age filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from corvid.tables import read_table

# Fields read from each profile; any JSON value is kept as its text so that
# numbers and numeric strings can both be recognised.
PROFILE_FIELDS = "name STRING, age STRING"

# Name in the element that is put after each profile to see where the profile ends.
_LAST = "corvid-end"

# A decimal number, optionally signed, with an optional fraction and exponent.
_NUMBER = r"\A\s*-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def parse_profiles(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Rows whose body is a JSON object, with ``name`` and the numeric ``age`` (or NULL)."""
    body = F.trim(F.col(body_col), F.lit(" \t\r\n"))
    # In a list with a known last element, the body must be one whole object: any text after it would
    # end the list early, add elements or break it.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"name":"{_LAST}"}}]')),
                         f"array<struct<{PROFILE_FIELDS.replace(' STRING', ':STRING')}>>", {"allowSingleQuotes": "false"})
    whole = body.startswith("{") & (F.size(listed) == 2) & (F.get(listed, F.lit(1))["name"] == _LAST)
    parsed = F.when(whole, F.get(listed, F.lit(0)))
    out = df.select("line_id", parsed.alias("p")).where(F.col("p").isNotNull())
    age_text = F.col("p.age")
    age = F.when(age_text.rlike(_NUMBER), F.trim(age_text).cast("double"))
    return out.select("line_id", F.col("p.name").alias("name"), age.alias("age"))


def people_over_age(df: DataFrame, min_age: float = 21, body_col: str = "body") -> DataFrame:
    """line_id and name of profiles whose age is a number strictly above ``min_age``."""
    return parse_profiles(df, body_col).where(F.col("age") > min_age).select("line_id", "name")


def read_json_lines(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON Lines files with a schema inferred from the data; malformed lines are kept in
    ``_corrupt_record`` rather than failing the load.

    Inference reads the files once before the load; on large inputs a
    ``sampling_ratio`` below 1 infers from a fraction of the lines (a field seen
    only outside the sample is then left out of the schema).
    """
    return (spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("samplingRatio", str(sampling_ratio))
            .json(path))


def infer_body_schema(df: DataFrame, body_col: str = "body"):
    """The schema Spark infers from a column of JSON texts, read on the executors."""
    found = df.select(F.call_function("schema_of_variant_agg", F.try_parse_json(body_col))).first()[0]
    return _parse_datatype_string(found.replace("OBJECT<", "STRUCT<"))


def schema_report(df: DataFrame) -> str:
    """The schema found, as one DDL-like line for logs."""
    return df.schema.simpleString()


def profiles_over_age_job(spark: SparkSession, root: str, min_age: float = 21) -> DataFrame:
    """Names of the profiles whose age exceeds ``min_age``."""
    return people_over_age(read_table(spark, root, "profile_json"), min_age)


PROFILES_OVER_AGE_SQL = r"""
WITH b AS (SELECT line_id, trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS body FROM profile_json),
j AS (SELECT line_id, body::JSON AS j FROM b WHERE starts_with(body, '{') AND json_valid(body)),
a AS (SELECT line_id, j->>'$.name' AS name, json_type(j, '$.age') AS t, j->>'$.age' AS age_text FROM j)
SELECT line_id, name FROM a
WHERE (t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       OR (t = 'VARCHAR' AND regexp_full_match(age_text, '\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
  AND TRY_CAST(trim(age_text) AS DOUBLE) > 21
"""
