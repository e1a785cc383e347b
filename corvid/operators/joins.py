"""Equi-joins on one key column.

Which side is broadcast is left to Spark, which measures sizes and revises its
choice while the query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_join(left: DataFrame, right: DataFrame, key: str, how: str,
               null_safe: bool = False) -> DataFrame:
    """Equi-join on one key column kept once in the output.

    With ``null_safe`` a NULL key matches a NULL key, as pair-RDD joins do;
    by default NULL never matches, as in SQL. For ``full`` joins the key is
    the value of whichever side is present.
    """
    if not null_safe:
        return left.join(right, on=key, how=how)
    l_key, r_key = f"__l_{key}", f"__r_{key}"
    lhs = left.withColumnRenamed(key, l_key)
    rhs = right.withColumnRenamed(key, r_key)
    joined = lhs.join(rhs, lhs[l_key].eqNullSafe(rhs[r_key]), how)
    key_col = F.coalesce(F.col(l_key), F.col(r_key)) if how in ("full", "outer", "full_outer") \
        else F.col(r_key) if how in ("right", "right_outer") else F.col(l_key)
    rest = [c for c in joined.columns if c not in (l_key, r_key)]
    return joined.select(key_col.alias(key), *rest)
