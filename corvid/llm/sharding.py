"""Sharding by rendezvous hashing.

Every shard draws a score from the record's key and the highest score wins, so a
record's shard depends on its key and the shards alone. A new shard only takes
records it wins itself; all others stay where they are. Everything is a column
expression: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.llm.words import free_names
from corvid.session import materialize
from corvid.tables import read_table

# Parts each shard is numbered in. With 8 shards and 10**11 rows a part holds about 3 million.
PARTS = 4096


def _score(keys: Sequence[Column], shard: int, weight: float) -> Column:
    """-weight / ln(u) for a uniform u in (0, 1) drawn from the key and the shard."""
    draw = F.xxhash64(F.lit(shard), *keys)
    u = (F.shiftrightunsigned(draw, 12).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.lit(-float(weight)) / F.log(u)


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record with these key columns.

    Shards get records in proportion to their weights. Appending a weight moves
    only the records that the new shard wins. A NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scored = [F.struct(_score(keys, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    best = F.greatest(*scored) if len(scored) > 1 else scored[0]
    return best.getField("shard")


def number_within(df: DataFrame, group: str, order: str, slot: str = "slot", parts: int = PARTS) -> DataFrame:
    """Number the rows of each value of ``group`` from 0 without gaps.

    Rows are dealt by their position over ``parts`` parts of each group, each part is
    numbered by itself and shifted by the sizes of the parts before it. No task
    sorts a whole group, whatever keys repeat. The shifts are at most groups x
    ``parts`` rows, which bounds what is broadcast. ``df`` is written once first,
    so that positions stay the same when a lost task runs again.
    """
    part, place, rows, value, at, shift = free_names([*df.columns, slot], "_part", "_place", "_rows", "_group", "_at", "_shift")
    kept = materialize(df.withColumn(part, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (kept.groupBy(group, part).agg(F.count("*").alias(rows))
              .select(F.col(group).alias(value), F.col(part).alias(at), F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(shift)))
    number = F.row_number().over(Window.partitionBy(group, part).orderBy(order)) - 1
    return (kept.withColumn(place, number)
            .join(F.broadcast(shifts), F.col(group).eqNullSafe(F.col(value)) & (F.col(part) == F.col(at)))
            .withColumn(slot, F.col(shift) + F.col(place))
            .drop(part, place, value, at, shift))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Deal all documents over equal shards by document id, with a gapless place in each.

    ``grown_shard`` is the shard after adding one more. A NULL text has size 1 and the
    checksum of no bytes. Only sizes and checksums are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard([F.col("doc_id")], [1.0] * shards).alias("shard"),
        rendezvous_shard([F.col("doc_id")], [1.0] * (shards + 1)).alias("grown_shard"))
    return number_within(dealt, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
