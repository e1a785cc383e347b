"""Remove passages that already occurred earlier in the corpus.

A passage repeats when ``WIDTH`` consecutive words stand somewhere before. The words
that follow every position form a suffix, and suffixes that agree on ``WIDTH`` words
share a node of that depth in the corpus's suffix tree. The tree is built in parts that
fit a task's memory: suffixes are dealt by prefixes of variable length, first by a short
prefix (an anchor), and only those whose short prefix occurs again are followed to the
full depth.

Not every suffix needs an anchor of its own. Of the short prefixes inside a window of
``WIDTH`` words the one with the lowest hash stands for the window, so equal windows
always have equal anchors and about one word in seven is an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import NOT_SPACE, Block, blocks, bundles, flat, window_hashes, word_hashes
from corvid.tables import read_table

WIDTH = 20
PREFIX = 8
# Text whose suffixes form one group; its largest arrays take about 100 MB.
GROUP_BYTES = 32 << 20


def _anchors(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor position of every window in a block, and the hashes of words and short prefixes."""
    hashes = word_hashes(block)
    prefixes = window_hashes(hashes, PREFIX)
    sizes = np.diff(block.bounds)
    last = np.repeat(block.bounds[1:] - width, sizes)
    starts = np.flatnonzero(np.arange(len(hashes)) <= last)
    if not len(starts):
        return starts, starts, hashes, prefixes
    bits = np.uint64(max(1, len(hashes).bit_length()))
    lowest = (prefixes >> bits << bits) | np.arange(len(prefixes), dtype=np.uint64)
    span, reach = width - PREFIX + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return starts, (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), hashes, prefixes


def _again(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it occurs more than once, and whether it does so for the first time."""
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    more = ~new | ~np.append(new[1:], True)[:len(key)]
    repeated, first = np.zeros(len(key), bool), np.zeros(len(key), bool)
    repeated[order], first[order] = more, new
    return repeated, first


def _anchor_bundles(batches: Iterator[pa.RecordBatch], width: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Anchors by group. Those seen to repeat within the batch are settled (group below 0), and only
    one of them goes on to its group, so a very common passage sends one row a batch."""
    for batch in batches:
        ids, found = batch.column(0).to_numpy(), []
        for block in blocks(batch.column(1), NOT_SPACE, lower=False):
            _, anchors, _, prefixes = _anchors(block, width)
            at = np.unique(anchors)
            text = np.searchsorted(block.bounds, at, "right") - 1
            found.append((prefixes[at].view(np.int64), ids[block.first + text], (at - block.bounds[text]).astype(np.int32)))
        if found and sum(len(f[0]) for f in found):
            mark, doc, place = (np.concatenate(c) for c in zip(*found))
            repeated, first = _again(mark)
            settled = -1 - (doc[repeated] % groups)
            yield bundles(np.concatenate([mark[first] % groups, settled]), {
                "mark": np.concatenate([mark[first], mark[repeated]]), "doc": np.concatenate([doc[first], doc[repeated]]),
                "place": np.concatenate([place[first], place[repeated]])})


def _repeated_anchors(key: tuple, table: pa.Table) -> pa.Table:
    mark, doc, place = flat(table, "mark", "doc", "place")
    keep = _again(mark)[0] if key[0].as_py() >= 0 else slice(None)
    return pa.table({"doc_id": doc[keep], "place": place[keep]})


def _later(value: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows also start earlier: in a document with a smaller id, or further up in the same one."""
    order = np.lexsort((place, doc, value))
    value, doc, place = value[order], doc[order], place[order]
    new = np.append(True, value[1:] != value[:-1])[:len(value)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(value)), 0))
    later = np.zeros(len(value), bool)
    later[order] = (doc != doc[first]) | (place != place[first])
    return later


def _runs(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first place and length of each run of consecutive windows."""
    cut = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1))[:len(doc)])
    return doc[cut], place[cut], np.diff(np.append(cut, len(doc))).astype(np.int32)


def _window_bundles(batches: Iterator[pa.RecordBatch], width: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Windows with repeated anchors by group; repeats within the batch are settled here."""
    for batch in batches:
        ids, found = batch.column(0).fill_null(0).to_numpy(), []
        places = batch.column(2)
        for block in blocks(batch.column(1), NOT_SPACE, lower=False):
            own = places.slice(block.first, len(block))
            marked = np.zeros(len(block.starts) + 1, bool)
            marked[np.repeat(block.bounds[:-1], own.value_lengths().fill_null(0).to_numpy()) + own.flatten().to_numpy()] = True
            starts, anchors, hashes, prefixes = _anchors(block, width)
            keep = marked[anchors]
            starts, anchors = starts[keep], anchors[keep]
            text = np.searchsorted(block.bounds, starts, "right") - 1
            found.append((window_hashes(hashes, width)[starts].view(np.int64), ids[block.first + text],
                          (starts - block.bounds[text]).astype(np.int32), prefixes[anchors].view(np.int64) % groups))
        if found and sum(len(f[0]) for f in found):
            value, doc, place, group = (np.concatenate(c) for c in zip(*found))
            later = _later(value, doc, place)
            group = np.where(later, -1 - (doc % groups), group)
            yield bundles(group, {"value": value, "doc": doc, "place": place})


def _repeated_windows(key: tuple, table: pa.Table, width: int) -> pa.Table:
    value, doc, place = flat(table, "value", "doc", "place")
    if key[0].as_py() >= 0:
        later = _later(value, doc, place)
        doc, place = doc[later], place[later]
    order = np.lexsort((place, doc))
    doc, first, length = _runs(doc[order], place[order])
    return pa.table({"doc_id": doc, "first": first, "last": (first + length + (width - 1)).astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, removed, kept = [], [], []
        for text, runs in zip(batch.column(1), batch.column(2).to_pylist()):
            own = text.as_buffer().to_pybytes().split() if text.is_valid else []
            keep = np.ones(len(own), bool)
            for run in runs or ():
                keep[run["first"]:run["last"]] = False
            words.append(len(own))
            removed.append(len(own) - int(keep.sum()))
            kept.append(b" ".join(compress(own, keep.tolist()) if removed[-1] else own).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, width: int = WIDTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``docs`` (doc_id, text).

    Every word is removed that lies in ``width`` consecutive words whose sequence also
    starts earlier: in a document with a smaller id or further up in the same one. Repeats
    are judged on the given texts, not on what is left of them. ``kept`` joins the other
    words by one space. Words are separated by white space and compared unchanged. NULL and
    empty texts have no words. Rows without an id are kept whole and ignored elsewhere;
    rows that repeat an id count as one place.
    """
    if width < PREFIX:
        raise ValueError(f"width must be at least {PREFIX}")
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // group_bytes
    named = docs.where("doc_id is not null")
    anchors = (named.mapInArrow(partial(_anchor_bundles, width=width, groups=groups),
                                "group long, mark array<long>, doc array<long>, place array<int>")
               .groupBy("group").applyInArrow(lambda key, table: _repeated_anchors(key, table), "doc_id long, place int")
               .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    # Both joins with the texts are left joins on the same rows, so one shuffle of the texts serves both.
    runs = (docs.join(anchors, "doc_id", "left")
            .mapInArrow(partial(_window_bundles, width=width, groups=groups),
                        "group long, value array<long>, doc array<long>, place array<int>")
            .groupBy("group").applyInArrow(lambda key, table: _repeated_windows(key, table, width),
                                           "doc_id long, first int, last int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    return docs.join(runs, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occurred earlier."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
