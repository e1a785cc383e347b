"""Values and groups that depend on the row before, for groups too large for one task.

A long group is never sorted as a whole. Its order is cut into ranges, each range is worked on by
itself, and one small row per range is enough to join them again at their borders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions that one range of a numbered group spans.
POSITIONS_PER_RANGE = 100_000


def latest_above(df: DataFrame, key: str, position: str, tie_break: str, value: Column, out: str,
                 span: int = POSITIONS_PER_RANGE) -> DataFrame:
    """Add the nearest non-NULL ``value`` at or above each row of its ``key``, by ``position`` and ``tie_break``.

    Rows are shuffled by key and range of ``span`` positions. The last value of each range then
    reaches the ranges below it, for their rows above the first value of their own.
    """
    ranged = df.withColumn("__range", F.floor(F.col(position) / span)).withColumn("__value", value)
    place = F.struct(position, tie_break)
    ends = ranged.where(F.col("__value").isNotNull()).groupBy(key, "__range").agg(F.max_by("__value", place).alias("__last"))
    below = Window.partitionBy(key).orderBy("__range")
    # A range's own end is what the next ranges that have one, and those without between them, start with.
    starts = ranged.select(key, "__range").distinct().join(ends, [key, "__range"], "left").select(
        key, "__range", F.last("__last", ignorenulls=True).over(
            below.rowsBetween(Window.unboundedPreceding, -1)).alias("__carried"))
    inside = Window.partitionBy(key, "__range").orderBy(position, tie_break).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("__own", F.last("__value", ignorenulls=True).over(inside)).join(starts, [key, "__range"])
            .select(*df.columns, F.coalesce("__own", "__carried").alias(out)))


def time_sessions(df: DataFrame, key: str, time: str, gap: timedelta) -> DataFrame:
    """Add ``started_at``, the first time of each row's session.

    A session of a ``key`` ends where the next ``time`` (a timestamp without zone) is more than ``gap`` later.
    Times in the same slot of ``gap`` length always share a session, so each key and slot is first reduced to its
    first and last time. Only these are put in order: however many rows a key has, they are no more than
    the slots of the time it covers.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be longer than zero")
    slot = F.window(time, f"{gap // timedelta(microseconds=1)} microseconds").getField("start")
    slotted = df.withColumn("__slot", slot)
    slots = slotted.groupBy(key, "__slot").agg(F.min(time).alias("__first"), F.max(time).alias("__last"))
    order = Window.partitionBy(key).orderBy("__slot")
    before = F.lag("__last").over(order)
    opened = slots.withColumn("__opens", F.when(before.isNull() | (F.col("__first") > before + F.lit(gap)), F.col("__first")))
    sessions = opened.select(key, "__slot", F.last("__opens", ignorenulls=True).over(order).alias("started_at"))
    return slotted.join(sessions, [key, "__slot"]).drop("__slot")
