"""Quantiles of a numeric column, exact or within a stated rank error.

``approximate_quantiles`` uses Spark's mergeable quantile sketch
(``percentile_approx``): memory per task is bounded by the accuracy, not by
the data. ``exact_quantiles`` selects the value at rank ceil(p*N) without
sending all values to one task: values are reduced to (value, count) pairs,
dealt into ordered buckets, bucket totals give each bucket's rank offset, and a running sum inside each bucket finds the rows that hold the
target ranks.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import materialize

DEFAULT_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.95)

# Parts that exact quantiles deal the distinct values into.
BUCKETS = 256

MIN_ACCURACY = 10_000
MAX_ACCURACY = 2_147_483_647


def _probabilities_frame(df: DataFrame, probs) -> DataFrame:
    return df.sparkSession.createDataFrame([(float(p),) for p in probs], "probability double")


def approximate_quantiles(df: DataFrame, value: str, probs=DEFAULT_PROBABILITIES,
                          relative_error: float = 0.0001, out: str | None = None) -> DataFrame:
    """One row per probability with a value whose rank is within ``relative_error * N``."""
    out = out or value
    if relative_error <= 0:
        return exact_quantiles(df, value, probs, out=out)
    # The sketch's nominal error 1/accuracy is not met at very coarse settings,
    # so the accuracy never drops below Spark's default; a tighter answer still
    # lies within any looser bound asked for.
    accuracy = min(MAX_ACCURACY, max(MIN_ACCURACY, math.ceil(4.0 / relative_error)))
    est = df.agg(F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("q"))
    # With no non-null input the sketch returns NULL; keep one NULL per probability.
    values = F.coalesce(F.col("q").cast("array<double>"),
                        F.array_repeat(F.lit(None).cast("double"), len(probs)))
    zipped = est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("probability"),
        values.alias(out))))
    return zipped.select(F.col("probability"), F.col(out))


def exact_quantiles(df: DataFrame, value: str, probs=DEFAULT_PROBABILITIES,
                    buckets: int = BUCKETS, out: str | None = None) -> DataFrame:
    """One row per probability p: the value at 1-based rank ceil(p*N) of the non-null values.

    Empty input gives NULL values. The distinct values are written once with their counts. The buckets'
    limits come from one pass of the quantile sketch over them, so buckets hold about as many distinct values
    each, even where a few values make up most rows.
    """
    out = out or value
    counted = materialize(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__c")))
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    limits = sorted(set(counted.agg(F.percentile_approx(value, shares, MIN_ACCURACY)).first()[0] or []))
    kind = df.schema[value].dataType
    # The number of limits below a value, found by position in the sorted list.
    above = F.array_position(F.transform(F.array(*[F.lit(x).cast(kind) for x in limits]),
                                         lambda x: x >= F.col(value)), True) if limits else F.lit(1)
    ranged = counted.withColumn("__b", above.cast("int")).withColumn(
        "__b", F.when(F.col("__b") == 0, len(limits) + 1).otherwise(F.col("__b")))
    totals = ranged.groupBy("__b").agg(F.sum("__c").alias("__bc"))
    # Bucket offsets: at most ``buckets`` rows, so a window over all of them is small.
    offsets = totals.select(
        "__b",
        F.coalesce(F.sum("__bc").over(Window.orderBy("__b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__bc").over(Window.partitionBy()).alias("__n"),
    )
    within = Window.partitionBy("__b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.join(F.broadcast(offsets), "__b")
              .withColumn("__cum", F.col("__off") + F.sum("__c").over(within)))
    targets = F.array(*[
        F.struct(F.lit(float(p)).alias("probability"),
                 F.ceil(F.lit(Decimal(str(p))) * F.col("__n")).alias("rank"))
        for p in probs])
    hits = ranked.select(
        F.col(value).cast("double").alias(out),
        F.explode(F.filter(targets, lambda t: (t["rank"] > F.col("__cum") - F.col("__c"))
                           & (t["rank"] <= F.col("__cum")))).alias("__t"),
    ).select(F.col("__t.probability").alias("probability"), F.col(out))
    wanted = F.broadcast(_probabilities_frame(df, probs))
    return wanted.join(hits, "probability", "left").select("probability", out)
