"""Connected components of a graph of links, found by joins over the whole cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every node of ``links`` (a, b); a component is named by its smallest id.

    Each round turns the neighbours of every node towards the smallest one, first among
    larger neighbours, then among smaller ones, until every component is a star; long
    chains shrink by a constant factor a round. Edges stay distributed and each round
    is written to the shared folder. Only minima are gathered per node, so a node
    with very many links needs no more memory than others.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        turned = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        lowest = turned.groupBy("a").agg(F.min("b").alias("low"))
        moved = turned.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("edge")).select("edge.*")
        edges = materialize(moved.where("a > b").distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct())
