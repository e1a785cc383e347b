"""Latest-row selection per group, in its two meanings.

* ``rows_at_group_max``: every row whose order value equals its group's maximum
  (ties kept, groups with a NULL key dropped, as an inner join drops them).
* ``first_row_per_group``: exactly one newest row per group (NULL keys form
  groups of their own), ties broken by a column so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import materialize


def group_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The greatest ``value`` per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def rows_at_group_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows carrying their group's greatest ``value``, ties included.

    The per-group maxima are one row per group. When they are small, Spark
    broadcasts them and filters the large input without shuffling it.
    """
    return df.join(group_max(df, keys, value), on=keys + [value], how="inner").select(*df.columns)


def newest_first_numbers(df: DataFrame, keys: list[str], order: str,
                         tie_break: str, out: str = "row_number") -> DataFrame:
    """Number each group's rows 1..n from the greatest ``order`` down; ties by ``tie_break``."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order), F.asc(tie_break))
    return df.withColumn(out, F.row_number().over(w))


# Rows one numbering task may hold before its (group, order value) is split further.
ROWS_PER_NUMBERING_TASK = 2_000_000

# Rows up to which a whole group is numbered by one task.
ROWS_PER_WHOLE_GROUP = 100_000


def spread_row_numbers(df: DataFrame, keys: list[str], order: str, tie_break: str,
                       out: str = "row_number",
                       rows_per_task: int = ROWS_PER_NUMBERING_TASK) -> DataFrame:
    """``newest_first_numbers`` without sorting a large group in one task.

    Groups of at most ``ROWS_PER_WHOLE_GROUP`` rows (and ``rows_per_task``) are numbered whole, after one shuffle of
    their rows. The few larger ones are found by counting, which moves one partial count per group and task, and
    are spread over several tasks. Keys are compared as structs, so NULL keys form groups of their own. Rows
    tied on ``order`` receive consecutive numbers; the numbering is deterministic across reruns.
    """
    group, most = F.struct(*keys), min(rows_per_task, ROWS_PER_WHOLE_GROUP)
    large = materialize(df.groupBy(*keys).agg(F.count("*").alias("__n")).where(F.col("__n") > most).select(group.alias("__large")))
    small_groups = df.join(large, group == F.col("__large"), "left_anti")
    large_groups = df.join(large, group == F.col("__large"), "left_semi")
    return newest_first_numbers(small_groups, keys, order, tie_break, out).unionByName(
        _bucketed_row_numbers(large_groups, keys, order, tie_break, out, rows_per_task))


def _bucketed_row_numbers(df: DataFrame, keys: list[str], order: str, tie_break: str, out: str,
                          rows_per_task: int) -> DataFrame:
    """``newest_first_numbers`` for large groups, each dealt over its order values and buckets.

    1. Each (group, order value) is counted (partial aggregation) and given
       ``ceil(rows / rows_per_task)`` buckets; rows pick a bucket by a hash of
       ``tie_break``, so every (group, order value, bucket) holds at most about
       ``rows_per_task`` rows, however hot the group.
    2. Bucket sizes are counted with partial aggregation, so only small
       partial counts move; their prefix sums, newest first, give each
       bucket's first number.
    3. Rows are shuffled once, on the bucket key, and numbered inside their
       bucket. The bucket offsets join them on that same key, so only the
       small offsets table moves to meet the rows.

    Keys are compared as structs, so NULL keys form groups of their own and the
    partitioning survives the join.
    """
    value = F.struct(*[F.col(c) for c in keys + [order]])
    sizes = materialize(df.groupBy(value.alias("__v")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task)).cast("long").alias("__k")))
    tagged = (df.withColumn("__v", value)
              .join(sizes, "__v")
              .withColumn("__b", F.pmod(F.xxhash64(F.col(tie_break)), F.col("__k")))
              .withColumn("__g", F.struct(F.col("__v"), F.col("__b"))))
    counts = tagged.groupBy("__g", *keys, order, "__b").agg(F.count(F.lit(1)).alias("__n"))
    local = tagged.withColumn(
        "__r", F.row_number().over(Window.partitionBy("__g").orderBy(F.asc(tie_break))))
    before = Window.partitionBy(*keys).orderBy(F.desc(order), F.asc("__b")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("__g", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    number = (F.col("__off") + F.col("__r")).cast("int")
    return local.join(offsets, "__g").select(*df.columns, number.alias(out))


def first_row_per_group(df: DataFrame, keys: list[str], order: str, tie_break: str) -> DataFrame:
    """One row per group with the greatest ``order``.

    Filtering on ``row_number() = 1`` lets the optimizer insert a per-task group
    limit before the shuffle, so only one candidate per group and task moves.
    """
    numbered = newest_first_numbers(df, keys, order, tie_break, "__rn")
    return numbered.where(F.col("__rn") == 1).drop("__rn")


def net_of(total: Column, *minus: Column) -> Column:
    """total minus every other column; NULL if any operand is NULL."""
    out = total
    for m in minus:
        out = out - m
    return out
