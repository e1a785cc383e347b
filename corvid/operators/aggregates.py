"""Aggregation building blocks that stay correct and balanced when one key is hot.

Counts and sums never gather values: Spark's partial aggregation combines them
inside each task before the shuffle, so a key holding a third of all rows still
sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of sub-keys a hot key is spread over before recombining.
DEFAULT_SALTS = 11


def salted_count(df: DataFrame, key: str, salt_source: Column, salts: int = DEFAULT_SALTS,
                 out: str = "count") -> DataFrame:
    """Rows per ``key``, counted first per (key, sub-key) and then recombined.

    The sub-key is a hash of ``salt_source`` (a row id), so it is the same on a
    re-run after a lost executor and the recombined totals never change. The
    sub-keys leave no trace in the output.
    """
    salt = F.pmod(F.xxhash64(salt_source), F.lit(salts)).alias("__salt")
    partial = df.groupBy(F.col(key), salt).agg(F.count(F.lit(1)).alias("__n"))
    return partial.groupBy(key).agg(F.sum("__n").cast("bigint").alias(out))


def with_group_count(groups: DataFrame, counted: str, out: str = "groups") -> DataFrame:
    """Add the number of rows of ``groups`` to every row, as a scalar subquery.

    ``counted`` names a positive column that ``groups`` computes (e.g. a group
    size). Summing ``counted > 0`` gives the row count while still reading that
    column, which keeps the subquery's plan identical to the main one, so Spark
    reuses the same shuffle instead of reading the input twice. The count is
    inlined as a constant; no row moves to a single partition.
    """
    rows = F.sum((F.col(counted) > 0).cast("long"))
    return groups.withColumn(out, F.coalesce(groups.select(rows).scalar(), F.lit(0)))


def partition_sums(df: DataFrame, value: str, out: str = "subtotal") -> DataFrame:
    """One subtotal of ``value`` per input partition, keyed by the partition id."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.sum(value).alias(out), F.count(F.lit(1)).alias("rows"))


def numeric_summary(df: DataFrame, value: str) -> DataFrame:
    """n, total, min, max and mean of the non-null values of one column, in one pass."""
    v = F.col(value)
    return df.agg(
        F.count(v).alias("n"),
        F.sum(v).cast("double").alias("total"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
        F.avg(v).cast("double").alias("mean"),
    )
