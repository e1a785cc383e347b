"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments and each segment is indexed by its value. A query looks up
segments at growing distance from its own. After all segments up to number ``j`` were tried
at distance ``s``, every code within ``segments * s + j`` bits of the query has been met, so
the search ends as soon as the k-th best distance is no larger than that.

Rows stay where they are stored: each task indexes its own rows a block at a time and
returns only the best of them for each query, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corvid.session import materialize
from corvid.tables import read_table

BITS = 64
# Codes one index holds, and query codes sent to the tasks at once (1.6 MB).
ROW_BLOCK = 1 << 18
QUERY_BLOCK = 200_000
PROBES = 1 << 20


@lru_cache(maxsize=None)
def _masks(bits: int, distance: int) -> np.ndarray:
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), distance)], np.uint64)


class SegmentIndex:
    """Distinct codes of a block of rows, with the lowest ``k`` ids of each."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, k: int):
        order = np.lexsort((ids, codes))
        self.codes, first, count = np.unique(codes[order], return_index=True, return_counts=True)
        self.ids, self.first, self.count = ids[order], first, np.minimum(count, k)
        number = max(1, min(BITS, round(BITS / max(1.0, np.log2(len(self.codes) or 1)))))
        edges = np.linspace(0, BITS, number + 1).astype(int)
        self.segments = []
        for low, high in zip(edges[:-1], edges[1:]):
            values = self.values(self.codes, int(low), int(high - low))
            order = np.argsort(values, kind="stable")
            self.segments.append((int(low), int(high - low), order, values[order]))

    @staticmethod
    def values(codes: np.ndarray, low: int, bits: int) -> np.ndarray:
        return (codes >> np.uint64(low)) & np.uint64((1 << bits) - 1 if bits < 64 else (1 << 64) - 1)

    def near(self, queries: np.ndarray, segment: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, code) whose values of a segment differ in ``distance`` bits and that no
        earlier look-up has met."""
        low, bits, order, values = self.segments[segment]
        masks = _masks(bits, distance)
        own = self.values(queries, low, bits)
        width = max(1, PROBES // max(1, len(queries)))
        for at in range(0, len(masks), width):
            probes = (own[:, None] ^ masks[None, at:at + width]).ravel()
            start = np.searchsorted(values, probes, "left")
            size = np.searchsorted(values, probes, "right") - start
            hit = np.flatnonzero(size)
            for part in np.array_split(hit, 1 + int(size.sum()) // (4 * PROBES)):
                n = size[part]
                query = np.repeat(part // len(masks[at:at + width]), n)
                code = order[np.repeat(start[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                differ = queries[query] ^ self.codes[code]
                new = np.ones(len(query), bool)
                for other, (l, b, _, _) in enumerate(self.segments):
                    if other != segment:
                        apart = np.bitwise_count(self.values(differ, l, b))
                        new &= apart > distance if other < segment else apart >= distance
                yield query[new], code[new]


class Best:
    """The ``k`` nearest ids of each query so far; equal distances are ranked by id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.distance = np.full((len(queries), k), BITS + 1, np.int64)
        self.ids = np.zeros((len(queries), k), np.int64)

    def add(self, index: SegmentIndex, query: np.ndarray, code: np.ndarray) -> None:
        distance = np.bitwise_count(self.queries[query] ^ index.codes[code]).astype(np.int64)
        useful = distance <= self.distance[query, -1]
        query, code, distance = query[useful], code[useful], distance[useful]
        n = index.count[code]
        ids = index.ids[np.repeat(index.first[code] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        changed = np.unique(query)
        all_query = np.concatenate([np.repeat(query, n), np.repeat(changed, self.k)])
        all_distance = np.concatenate([np.repeat(distance, n), self.distance[changed].ravel()])
        all_ids = np.concatenate([ids, self.ids[changed].ravel()])
        order = np.lexsort((all_ids, all_distance, all_query))
        first = np.searchsorted(all_query[order], changed)
        best = order[first[:, None] + np.arange(self.k)]
        self.distance[changed], self.ids[changed] = all_distance[best], all_ids[best]

    def search(self, index: SegmentIndex) -> None:
        """Take in all codes of an index that may be among the nearest."""
        open_, count = np.arange(len(self.queries)), len(index.segments)
        for distance in range(BITS + 1):
            for segment in range(count):
                if not len(open_):
                    return
                bits = index.segments[segment][1]
                if distance <= bits:
                    for query, code in index.near(self.queries[open_], segment, distance):
                        self.add(index, open_[query], code)
                open_ = open_[self.distance[open_, -1] > count * distance + segment]


def _search(batches: Iterator[pa.RecordBatch], queries, k: int, block: int) -> Iterator[pa.RecordBatch]:
    best, waiting, size = Best(queries.value, k), [], 0

    def take_in() -> None:
        table = pa.Table.from_batches(waiting)
        best.search(SegmentIndex(table.column("code").to_numpy().view(np.uint64), table.column("id").to_numpy(), k))

    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= block:
            take_in()
            waiting, size = [], 0
    if size:
        take_in()
    query, rank = np.nonzero(best.distance <= BITS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(best.queries[query].view(np.int64)), pa.array(best.ids[query, rank]), pa.array(best.distance[query, rank])],
        ["query_code", "id", "distance"])


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int = 10, block: int = ROW_BLOCK,
                  query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows nearest to each query: (query_id, rank, id, distance), by Hamming distance, then id.

    Both inputs have columns ``id`` and ``code`` (a long of 64 bits). Rows without id or code
    take no part. A query that is itself among the rows is found too. With fewer than ``k``
    rows all are returned. Equal query codes are searched once. Queries go to the tasks in
    portions of ``query_block`` codes, so what is sent at once stays small.
    """
    spark = rows.sparkSession
    rows = materialize(rows.where("id is not null and code is not null").select("id", "code"))
    queries = queries.where("id is not null and code is not null").select(F.col("id").alias("query_id"), "code")
    codes = materialize(queries.select("code").distinct())
    portions = max(1, -(-codes.count() // query_block))
    found = None
    for portion in range(portions):
        own = codes.where(F.pmod(F.xxhash64("code"), F.lit(portions)) == portion).orderBy("code").toArrow()
        shared = spark.sparkContext.broadcast(own.column("code").to_numpy().view(np.uint64))
        part = rows.mapInArrow(partial(_search, queries=shared, k=k, block=block), "query_code long, id long, distance long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_code").orderBy("distance", "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return queries.join(best, F.col("code") == F.col("query_code")).select("query_id", "rank", "id", "distance")


def sign_code(vector: str, size: int = BITS) -> Column:
    """One bit for the sign of each of up to 64 components; NULL for vectors of another size."""
    code = F.expr(f"aggregate(transform(`{vector}`, (x, i) -> if(x > 0, shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b)")
    return F.when(F.size(vector) == size, code)


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten nearest sign codes for every hundredth embedding, among all embeddings."""
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(rows.where("id % 100 = 0"), rows, k).select(
        F.col("query_id"), "rank", F.col("id").alias("vec_id"), "distance")
