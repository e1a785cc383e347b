"""Relational basics over the order tables: visit counts joined to user names and one-pass
numeric summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.aggregates import numeric_summary
from corvid.operators.joins import keyed_join
from corvid.tables import read_table

def visits_per_user(orders: DataFrame, priority: str = "1-URGENT") -> DataFrame:
    """Orders of one priority per customer: (user_id, visits)."""
    return (orders.where(F.col("o_orderpriority") == priority)
            .groupBy(F.col("o_custkey").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("visits")))


def users_with_balance(customers: DataFrame) -> DataFrame:
    """Customers with a positive balance: (user_id, name)."""
    return customers.where(F.col("c_acctbal") > 0).select(
        F.col("c_custkey").alias("user_id"), F.col("c_name").alias("name"))


def visits_join(orders: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Visit counts joined to user names; NULL keys never match."""
    joined = keyed_join(visits_per_user(orders), users_with_balance(customers), "user_id", how)
    return joined.select("user_id", "visits", "name")


def visits_join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    """Visit counts with user names, for users on both sides."""
    return visits_join(read_table(spark, root, "orders"), read_table(spark, root, "customer"), "inner")


def visits_join_left_job(spark: SparkSession, root: str) -> DataFrame:
    """Visit counts with user names where known."""
    return visits_join(read_table(spark, root, "orders"), read_table(spark, root, "customer"), "left")


def visits_join_right_job(spark: SparkSession, root: str) -> DataFrame:
    """Users with their visit counts where any."""
    return visits_join(read_table(spark, root, "orders"), read_table(spark, root, "customer"), "right")


def visits_join_full_job(spark: SparkSession, root: str) -> DataFrame:
    """Visit counts and users, unmatched rows of both sides kept."""
    return visits_join(read_table(spark, root, "orders"), read_table(spark, root, "customer"), "full")


def value_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, extremes and mean of the event values."""
    return numeric_summary(read_table(spark, root, "events"), "value")


# ---------------------------------------------------------------- SQL statements of the results

_VISITS_CTE = """
v AS (SELECT o_custkey AS user_id, count(*) AS visits FROM orders
      WHERE o_orderpriority = '1-URGENT' GROUP BY o_custkey),
u AS (SELECT c_custkey AS user_id, c_name AS name FROM customer WHERE c_acctbal > 0)
"""

VISITS_JOIN_INNER_SQL = "WITH " + _VISITS_CTE + \
    "SELECT v.user_id, v.visits, u.name FROM v JOIN u ON v.user_id = u.user_id"
VISITS_JOIN_LEFT_SQL = "WITH " + _VISITS_CTE + \
    "SELECT v.user_id, v.visits, u.name FROM v LEFT JOIN u ON v.user_id = u.user_id"
VISITS_JOIN_RIGHT_SQL = "WITH " + _VISITS_CTE + \
    "SELECT u.user_id, v.visits, u.name FROM v RIGHT JOIN u ON v.user_id = u.user_id"
VISITS_JOIN_FULL_SQL = "WITH " + _VISITS_CTE + \
    "SELECT coalesce(v.user_id, u.user_id) AS user_id, v.visits, u.name FROM v FULL JOIN u ON v.user_id = u.user_id"

VALUE_SUMMARY_SQL = """
SELECT count(value) AS n, CAST(sum(value) AS DOUBLE) AS total, min(value) AS min, max(value) AS max,
       avg(value) AS mean FROM events
"""
