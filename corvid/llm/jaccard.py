"""Near-duplicate join on word n-grams: all links of a chosen Jaccard similarity or more.

The similarity of two texts is the overlap of their sets of word n-grams. Overlaps are
counted by a blocked sparse matrix product: within a block of documents, the incidence
matrix of documents by n-grams is multiplied by its own transpose a slice of columns at
a time, and pairs whose counts cannot reach the similarity for their sizes are discarded.

Blocks hold only documents that may be linked. Two sets as similar as asked differ in few
n-grams, at most ``d``. When the n-grams are dealt by hash into more than ``d`` parts, at
least one part is the same in both sets. Documents therefore meet where they share a whole
part, which unrelated texts with a common passage hardly ever do, and no link is lost.

A document may meet several groups. It is first compared in one of them only, its home, together with the
document that the group is named after, its center. A home larger than a block is dealt over several, with the center
in each. A second comparison covers the pairs that are left. Two documents need no other comparison if links
join them already, or if they have the same home, which compares them. In each group the largest such part
is set apart, and only the documents outside it meet the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import components
from corvid.llm.words import NOT_SPACE, Block, blocks, bundles, flat, mix, window_hashes, word_hashes
from corvid.session import materialize
from corvid.tables import read_table

# Documents of one part of a block. A product covers one part or two, which takes about 150 MB;
# smaller parts would send each document of a large group to more products.
BLOCK_DOCUMENTS = 1024
COLUMN_SLICE = 2048
# Signatures that one task compares at once (about 60 MB).
GROUP_SIGNATURES = 500_000


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The sorted set of hashes of ``n`` consecutive words; fewer words are one n-gram, none are none."""
    if 0 < len(hashes) < n:
        return mix(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, n))


def _sets(block: Block, n: int) -> Iterator[np.ndarray]:
    hashes = word_hashes(block)
    for a, b in zip(block.bounds[:-1], block.bounds[1:]):
        yield grams(hashes[a:b], n)


@lru_cache(maxsize=4)
def _classes(percent: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Size classes: the first size of each, the most n-grams in which two linked sets can differ
    when the larger one is in the class, and into how many parts their n-grams are dealt."""
    first, most, parts = [1], [], []
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, first[-1] * 4 // 3))
        most.append(2 * (first[-1] - 1) * (100 - percent) // (100 + percent))
        count = most[-1] + 1
        for _ in range(3 if most[-1] else 0):  # as many more as may stay empty
            empty = count * np.exp(-first[-2] * percent / 100 / count)
            count = min(2 * most[-1] + 2, most[-1] + 1 + int(np.ceil(empty + 2 * np.sqrt(empty))))
        parts.append(count)
    return np.array(first, np.int64), most, parts


def signatures(grams_: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share at least one when their Jaccard similarity is ``percent`` or more."""
    size, out = len(grams_), []
    if not size:
        return np.zeros(0, np.uint64)
    first, differences, counts = _classes(percent)
    own = int(np.searchsorted(first, size, "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams_ + np.uint64(1)), dtype=np.uint64)])
    for kind in range(own, int(np.searchsorted(first, size * 100 // percent, "right"))):
        most, parts = differences[kind], counts[kind]
        edges = np.searchsorted(grams_ >> np.uint64(11), np.arange(parts + 1, dtype=np.float64) * (2.0 ** 53 / parts))
        edges[-1] = size
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        tag = np.uint64(kind << 48)
        out.append(mix(sums[edges[filled + 1]] - sums[edges[filled]] + mix(filled.astype(np.uint64) + tag)))
        if parts - len(filled) >= parts - most:
            # So many parts are empty that the shared ones may all be: meet on the lowest n-grams instead.
            out.append(mix(grams_[:size * (100 - percent) // 100 + 1] ^ mix(tag + np.uint64(1 << 47))))
    return np.unique(np.concatenate(out))


def _describe(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1), NOT_SPACE):
            sizes, keys, found = [], [], []
            for own in _sets(block, n):
                sizes.append(len(own))
                keys.append([int(mix(own + np.uint64(i)).sum(dtype=np.uint64)) for i in (3, 5)] if len(own) else [0, 0])
                found.append(signatures(own, percent).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
            key = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(sizes, pa.int64()), pa.array(key[:, 0]),
                 pa.array(key[:, 1]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))],
                ["id", "size", "key", "key2", "signatures"])


def _signature_bundles(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """One row for each group of signatures in a batch; texts with equal sets send theirs once."""
    for batch in batches:
        _, own = np.unique(batch.column(0).to_numpy(), return_index=True)
        batch = batch.take(pa.array(own))
        mark = batch.column(1).flatten().to_numpy()
        if len(mark):
            key = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            yield bundles(mark % groups, {"mark": mark, "key": key})


def _meetings(table: pa.Table) -> pa.Table:
    """Pairs (lowest key, key) of the sets that share a signature."""
    mark, key = flat(table, "mark", "key")
    order = np.lexsort((key, mark))
    mark, key = mark[order], key[order]
    new = np.append(True, mark[1:] != mark[:-1])[:len(mark)]
    hub = key[np.maximum.accumulate(np.where(new, np.arange(len(mark)), 0))]
    other = np.flatnonzero(hub != key)
    pairs = np.unique(np.stack([hub[other], key[other]], 1), axis=0)
    return pa.table({"hub": np.append(pairs[:, 0], np.unique(pairs[:, 0])), "key": np.append(pairs[:, 1], np.unique(pairs[:, 0]))})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets shares, by multiplying slices of their incidence matrix."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    columns, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[at] > 1
    rows, at = rows[keep], shared[at[keep]]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.int32)
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, COLUMN_SLICE):
        a, b = np.searchsorted(at, [first, first + COLUMN_SLICE])
        part = np.zeros((len(sets), COLUMN_SLICE), np.float32)
        part[rows[a:b], at[a:b] - first] = 1
        np.add(total, part @ part.T, out=total, casting="unsafe")
    return total


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among the sets that connect what all links connect."""
    size = np.array([len(s) for s in sets])
    common = overlaps(sets)
    todo, links = set(range(1, len(sets))), []
    reached = [0] if sets else []
    while reached:
        for at in reached:
            linked = 100 * common[at].astype(np.int64) >= percent * (size[at] + size - common[at])
            new = [int(i) for i in np.flatnonzero(linked) if i in todo]
            todo.difference_update(new)
            reached += new
            links += [(int(ids[at]), int(ids[i])) for i in new]
        reached = [todo.pop()] if todo else []
    return links


def _block_links(table: pa.Table, n: int, percent: int) -> pa.Table:
    """Links (a, b) that connect what the texts of one block connect."""
    sets = [s for block in blocks(table.column("text"), NOT_SPACE) for s in _sets(block, n)]
    links = spanning_links(table.column("id").to_numpy(), sets, percent)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _home_cells(members: DataFrame, homes: DataFrame, block: int) -> DataFrame:
    """Places (hub, cell, id): each document in its home, and the center of a home in all cells of it."""
    guests = homes.where("not central").select(F.col("home").alias("hub"), "id")
    sizes = guests.groupBy("hub").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    placed = guests.join(sizes, "hub").select("hub", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("cell"), "id")
    centers = members.where("central").join(sizes, "hub").select(
        "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("cell"), "id")
    return placed.union(centers)


def _open_cells(members: DataFrame, homes: DataFrame, joined: DataFrame, block: int) -> DataFrame:
    """Places (hub, cell, id) where the documents of a group meet that neither links nor a common home have brought together."""
    known = homes.select("id", "home").join(joined, "id", "left").select("id", "home", F.coalesce("component_id", "id").alias("component"))
    named = materialize(members.join(known, "id"))
    part = lambda rows, kind, label: rows.select("hub", F.lit(kind).alias("kind"), F.col(label).alias("label"))
    parts = part(named, "joined", "component").union(part(named, "home", "home")).union(
        part(named.where("central and home <> hub"), "home", "hub")).groupBy("hub", "kind", "label").agg(F.count("*").alias("rows"))
    # A home of several blocks has not compared all of its own documents yet.
    done = (F.col("kind") == "joined") | (F.col("label") != F.col("hub")) | (F.col("rows") <= block + 1)
    groups = (parts.groupBy("hub").agg(F.max(F.when(done, F.struct("rows", "kind", "label"))).alias("apart"),
                                       F.sum(F.when(F.col("kind") == "joined", F.col("rows"))).alias("rows"))
              .where("apart.rows < rows")
              .select("hub", "apart", F.ceil((F.col("rows") - F.col("apart.rows")) / block).cast("int").alias("across"),
                      F.ceil(F.col("rows") / block).cast("int").alias("down")))
    inside = F.when(F.col("apart.kind") == "joined", F.col("component") == F.col("apart.label")).otherwise(
        (F.col("home") == F.col("apart.label")) | F.col("central") & (F.col("hub") == F.col("apart.label")))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    row, column = (F.pmod(F.xxhash64(F.lit(i), "id"), count).cast("int") for i, count in enumerate(("across", "down")))
    theirs = F.transform(every("across"), lambda i: i * F.col("down") + column)
    ours = F.transform(every("down"), lambda j: row * F.col("down") + j)
    return named.join(groups, "hub").select(
        "hub", F.explode(F.when(inside, theirs).otherwise(F.array_union(ours, theirs))).alias("cell"), "id")


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two texts are linked when the Jaccard similarity of their sets of ``n`` consecutive
    words is ``percent`` or more; ``component_id`` is the smallest id that links reach.
    Words are separated by white space, with A-Z lower-cased. A text of fewer words has
    its whole sequence as one element; empty and NULL texts have none and no links. Rows
    without an id keep a NULL component and link nothing. Ids should be unique: of several different texts
    with one id, only one is compared.

    Texts with equal sets are joined first and only one of them goes on. Documents that
    share a part are compared in blocks of about ``block``, or twice as many where some of a large group are
    not joined with the others, so a large group is spread over many tasks.
    """
    docs = docs.select("doc_id", "text")
    described = materialize(docs.mapInArrow(
        partial(_describe, n=n, percent=percent), "id long, size long, key long, key2 long, signatures array<long>"))
    classes = (described.where("size > 0 and id is not null").groupBy("key", "key2")
               .agg(F.min("id").alias("first")))
    marks = described.where("id is not null").select("key", "signatures")
    groups = 1 + (marks.agg(F.sum(F.size("signatures"))).first()[0] or 0) // GROUP_SIGNATURES
    meetings = (marks.mapInArrow(partial(_signature_bundles, groups=groups), "group long, mark array<long>, key array<long>")
                .groupBy("group").applyInArrow(lambda table: _meetings(table), "hub long, key long").distinct())
    members = materialize(meetings.join(classes, "key").select(
        "hub", F.col("first").alias("id"), (F.col("hub") == F.col("key")).alias("central")).distinct())
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    texts = docs.join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"])

    def compared(cells: DataFrame) -> DataFrame:
        return materialize(cells.join(texts, F.col("id") == F.col("doc_id")).select("hub", "cell", "id", "text")
                           .groupBy("hub", "cell").applyInArrow(lambda table: _block_links(table, n, percent), "a long, b long"))

    homes = materialize(members.groupBy("id").agg(F.min(F.struct("hub", "central")).alias("first")).select(
        "id", F.col("first.hub").alias("home"), "first.central"))
    reached = components(compared(_home_cells(members, homes, block)))
    more = compared(_open_cells(members, homes, reached, block))
    if not more.isEmpty():
        reached = components(reached.toDF("a", "b").union(more))
    return (described.join(classes, ["key", "key2"], "left")
            .join(reached.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.coalesce("component_id", "first")).otherwise(F.col("id")).alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word sets, similarity 0.9 or more."""
    return similar_groups(read_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near duplicates.

    Rows that share an id, or have none, are told apart by their text: equal ones are one document, of which a single
    row stays, and different ones are documents of their own. Texts without words are never near duplicates.
    """
    repeated = materialize(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null").select("doc_id"))
    if repeated.isEmpty():
        return docs.join(_copies(docs, n, percent), "doc_id", "left_anti")
    own, again, name = "__doc_id", "__repeated", F.xxhash64(F.lit("text"), "doc_id", "text")
    marks = repeated.select(F.col("doc_id").alias(own), F.lit(True).alias(again))
    named = docs.join(marks, docs["doc_id"].eqNullSafe(marks[own]), "left").withColumn(
        own, F.when(F.col(again), name).otherwise(docs["doc_id"]))
    kept = named.join(_copies(named.select(F.col(own).alias("doc_id"), "text"), n, percent).withColumnRenamed("doc_id", own), own, "left_anti")
    once = kept.where(again).dropDuplicates([own])
    return kept.where(F.col(again).isNull()).unionByName(once).select(*docs.columns)


def _copies(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The ids of all near duplicates but the one with the smallest id in each group."""
    return similar_groups(docs, n, percent).where("component_id < doc_id").select("doc_id")
