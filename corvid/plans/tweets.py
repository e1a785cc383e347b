"""Tweets delivered as CSV files, merged into one complete row per tweet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.files import read_csv_declared

# Times are read as text, so that neither a format nor the session's time zone changes them.
CSV_SCHEMA = "tweet_id BIGINT, created_at STRING, country STRING, location STRING, text STRING"


def merge_deliveries(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: in every other column the greatest value delivered, NULL if there was none.

    Deliveries of one row may lack different columns. Texts compare by code point. The maxima are taken before
    the shuffle, so a row delivered very often costs no more than others.
    """
    return df.groupBy(key).agg(*[F.max(name).alias(name) for name in df.columns if name != key])


def tweets_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tweets of all CSV files at ``path`` (header; quoted values may hold line breaks), one row each."""
    rows = read_csv_declared(spark, path, CSV_SCHEMA, multi_line=True)
    return merge_deliveries(rows.withColumn("created_at", F.col("created_at").cast("timestamp_ntz")), "tweet_id")


TWEET_CSV_TO_TABLE_SQL = """
SELECT tweet_id, max(created_at) AS created_at, max(country) AS country, max(location) AS location, max(text) AS text
FROM tweets GROUP BY tweet_id
"""
