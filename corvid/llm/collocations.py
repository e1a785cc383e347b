"""Phrases whose words stand together more often than chance, found by dynamic itemset counting.

Texts are written once as plain words and dealt into shards, which are scanned one after the other, again and
again. The first scans count single words only. As soon as both subphrases of a phrase (without its last
and without its first word) have reached the threshold, the phrase is counted too, whatever its length, from the
next shard on and for exactly one full cycle over the shards. So long phrases need few passes, and
phrases with a rare part are never counted.

These counts are kept by a hash of the phrase in a table of fixed size, which every scan can hold in memory.
Phrases that share an entry can only lift its count, so every frequent phrase is found. One last scan then
counts the phrases that were found by their text, which gives the exact counts. Each of its tasks reads many files and
sends a phrase once, as frequent phrases stand in nearly every file. On corpora of very many words
the table should grow (``entries``): a crowded one finds too many phrases and leaves more to the last scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.words import Block, blocks, hash_word, mix, word_hashes
from corvid.session import materialize, scratch_path
from corvid.tables import read_table

LONGEST = 5
THRESHOLD = 100
TOP = 2000
SHARDS = 4
ENTRIES = 1 << 25
# Parts in which the table of counts is summed, and tables that one task sums at a time.
TABLE_PARTS = 64
FAN = 64
SCAN_BYTES = 4 << 20
# Splits of the texts that one task of the last scan reads at most.
TASK_SPLITS = 64
# Rows of phrases that a task adds up in memory.
HELD_PHRASES = 1_000_000
NO_LANGUAGE = "und"
_NEVER = 255
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)
_WORD = (_BYTES != 32) & (_BYTES != 10)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Lower-cased (A-Z) words with one space between them and a line end between pieces.

    Words stand between spaces and tabs; the signs ``.,;:!?`` and line ends part a text into pieces.
    """
    lined = F.regexp_replace(F.translate(text, _UPPER, _LOWER), r"[.,;:!?\n\x0B\f\r][ \t.,;:!?\n\x0B\f\r]*", "\n")
    return F.regexp_replace(lined, r"[ \t]+", " ")


def _phrase_hashes(block: Block, salts: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For lengths 1 to ``longest``, hashes of the phrases that start at each word (across pieces as well)."""
    words = word_hashes(block)
    found = mix(words + salts)
    yield 1, found
    for length in range(2, longest + 1):
        found = mix(found[:-1] * _STEP + words[length - 1:]) if len(found) > 1 else found[:0]
        yield length, found


def _phrases(batches: Iterator[pa.RecordBatch], since: np.ndarray, longest: int) -> Iterator[tuple]:
    """``(block, languages, owner, length, hashes, entries, start)`` for each block of texts and length: the phrase at
    each word, its table entry, and the step from which it is counted (``_NEVER``: not at all, or no phrase)."""
    mask = np.uint64(len(since) - 1)
    for batch in batches:
        names, numbers = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
        # Mixed once more than words are, as words can be names of languages.
        salts = mix(np.array([hash_word(name) if name else 0 for name in names], np.uint64) + _STEP)
        for block in blocks(batch.column(1), _WORD, lower=False, size=SCAN_BYTES):
            owner = np.repeat(numbers[block.first:block.first + len(block)], np.diff(block.bounds))
            # Each word's piece: a new one starts with each text and after each line end.
            fresh = np.zeros(len(owner) + 1, bool)
            fresh[1:] = block.data[np.minimum(block.ends, len(block.data) - 1)] == 10
            fresh[block.bounds] = True
            piece, shorter = np.cumsum(fresh[:-1]), None
            for length, hashes in _phrase_hashes(block, salts[owner], longest):
                entries = (hashes & mask).astype(np.int64)
                if shorter is None:
                    start = np.zeros(len(entries), np.uint8)
                else:
                    start, n = np.maximum(shorter[:-1], shorter[1:]), len(entries)
                    start[piece[:n] != piece[length - 1:length - 1 + n]] = _NEVER
                shorter = since[entries]
                yield block, names, owner, length, hashes, entries, start


@lru_cache(maxsize=1)
def _table(shared) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(shared.value), np.uint8)


def _scan(batches: Iterator[pa.RecordBatch], shared, step: int, shards: int, longest: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are due in this step, by entry and up to the threshold, in compressed parts."""
    since = _table(shared)
    counts = np.zeros(len(since), np.min_scalar_type(2 * threshold))
    for *_, entries, start in _phrases(batches, since, longest):
        due = entries[(start <= step) & (start.astype(np.int16) + shards > step)]
        found, times = np.unique(due, return_counts=True)
        counts[found] = np.minimum(counts[found] + np.minimum(times, threshold), threshold)
    parts = [(i, zstandard.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(counts, TABLE_PARTS)) if part.any()]
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], ["part", "counts"])


def _add_tables(key: tuple, table: pa.Table, threshold: int) -> pa.Table:
    kind = np.min_scalar_type(2 * threshold)
    total = 0
    for counts in table.column("counts"):
        total = np.minimum(np.frombuffer(zstandard.decompress(counts.as_py()), kind) + total, threshold).astype(kind)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "team": pa.array([key[1].as_py()], pa.int64()),
                     "counts": [zstandard.compress(total.tobytes(), 1)]})


def _step_counts(texts: DataFrame, shared, step: int, shards: int, longest: int, threshold: int, entries: int) -> np.ndarray:
    """The summed counts of one scan. No task sums more than ``FAN`` tables at a time."""
    counts = texts.mapInArrow(partial(_scan, shared=shared, step=step, shards=shards, longest=longest, threshold=threshold),
                              "part long, counts binary").withColumn("team", F.spark_partition_id().cast("long"))
    teams = texts.rdd.getNumPartitions()
    while True:
        teams = -(-teams // FAN)
        counts = counts.withColumn("team", F.pmod("team", F.lit(max(1, teams)))).groupBy("part", "team").applyInArrow(
            lambda key, table: _add_tables(key, table, threshold), "part long, team long, counts binary")
        if teams <= 1:
            break
    kind = np.min_scalar_type(2 * threshold)
    total = np.zeros((TABLE_PARTS, entries // TABLE_PARTS), kind)
    for row in counts.select("part", "counts").collect():
        total[row.part] = np.frombuffer(zstandard.decompress(row.counts), kind)
    return total.reshape(-1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` with one row for each phrase of the task, or several where a task holds very many phrases."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > HELD_PHRASES:
            held = _sum_equal(held)
            rows = sum(map(len, held))
            if rows > HELD_PHRASES // 2:
                yield from held
                held, rows = [], 0
    yield from _sum_equal(held)


def _sum_equal(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not batches:
        return []
    total = pa.Table.from_batches(batches).group_by(["lang", "length", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return total.rename_columns(["lang", "length", "phrase", "n"]).cast(batches[0].schema).to_batches(1 << 16)


def _count_by_text(batches: Iterator[pa.RecordBatch], shared, longest: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    since = _table(shared)
    for block, names, owner, length, hashes, entries, start in _phrases(batches, since, longest):
        if length == 1:
            totals = np.bincount(owner, minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(list(names), pa.string()), pa.array([0] * len(names), pa.int32()),
                                              pa.array([""] * len(names)), pa.array(totals, pa.int64())], schema=schema)
        words = np.flatnonzero((start != _NEVER) & (since[entries] != _NEVER))
        if not len(words):
            continue
        _, first, times = np.unique(hashes[words], return_index=True, return_counts=True)
        first = words[first]
        starts, sizes = block.starts[first], block.ends[first + length - 1] - block.starts[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        phrases = pa.Array.from_buffers(pa.large_string(), len(first), [
            None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(block.data[_ranges(starts, sizes)].tobytes())])
        yield pa.RecordBatch.from_arrays([pa.array(list(names[owner[first]]), pa.string()), pa.array([length] * len(first), pa.int32()),
                                          phrases.cast(pa.string()), pa.array(times, pa.int64())], schema=schema)


def _in_large_tasks(texts: DataFrame) -> DataFrame:
    """``texts`` in one task for each core, or in more where a task would read over ``TASK_SPLITS`` splits."""
    splits = texts.rdd.getNumPartitions()
    return texts.coalesce(max(1, texts.sparkSession.sparkContext.defaultParallelism, -(-splits // TASK_SPLITS)))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, threshold: int = THRESHOLD, shards: int = SHARDS,
                  entries: int = ENTRIES) -> DataFrame:
    """``(lang, length, phrase, n)``: how often each phrase of up to ``longest`` words stands in the texts of ``docs``
    (lang, text; other columns are ignored), for those that occur ``threshold`` times or more in their language.

    Phrases do not cross the signs that part a text (see ``plain_words``); overlapping ones all count. A row of length 0 holds the
    number of all words of a language. A NULL language is ``und``; NULL and empty texts hold no words. Repeated
    rows all count.
    """
    if not 1 <= threshold < 1 << 31 or shards * longest >= _NEVER:
        raise ValueError("threshold, shards or longest out of range")
    spark = docs.sparkSession
    path = scratch_path(spark, "plain-words")
    docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), plain_words(F.col("text")).alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")
                ).where("text <> ''").write.partitionBy("shard").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)

    since, total = np.full(entries, _NEVER, np.uint8), 0
    step, last_start = 0, 0
    while step < last_start + shards:
        shared = spark.sparkContext.broadcast(zstandard.compress(since.tobytes(), 1))
        shard = texts.where(F.col("shard") == step % shards).select("lang", "text")
        total = np.minimum(_step_counts(shard, shared, step, shards, longest, threshold, entries) + total, threshold)
        total = total.astype(np.min_scalar_type(2 * threshold))
        reached = (total >= threshold) & (since == _NEVER)
        step += 1
        if reached.any():
            since[reached] = last_start = step
    shared = spark.sparkContext.broadcast(zstandard.compress(since.tobytes(), 1))
    schema = pa.schema([("lang", pa.string()), ("length", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])
    found = _in_large_tasks(texts.select("lang", "text")).mapInArrow(
        lambda batches: _added_up(_count_by_text(batches, shared, longest, schema)), "lang string, length int, phrase string, n long")
    return found.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= threshold) | (F.col("length") == 0))


def collocations(docs: DataFrame, longest: int = LONGEST, threshold: int = THRESHOLD, top: int = TOP,
                 covered: int = 100, **counting) -> DataFrame:
    """The ``top`` phrases of two words or more in each language of ``docs``, best first.

    A phrase is cut in two where that makes it least surprising; its score is 1000 times its count ``a`` over the count
    that chance would give it, from the counts ``l`` and ``r`` of both parts and the number ``n`` of all words.
    Phrases inside a longer one that has at least ``covered`` percent of their occurrences are left out. Ties go to
    the more frequent phrase, then by its UTF-8 bytes.
    """
    counts = materialize(phrase_counts(docs, longest, threshold, **counting))
    words = F.split("phrase", " ")
    listed = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = listed.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"), "words", "length").select(
        "lang", "phrase", "a", "cut", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
        F.concat_ws(" ", F.slice("words", F.col("cut") + 1, F.col("length") - F.col("cut"))).alias("right"))
    parts = counts.where("length between 1 and " + str(longest - 1))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(counts.where("length = 0").select("lang", F.col("n").alias("n")), "lang"))
    score = F.expr("cast(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0)) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = scored.select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "cut", "l", "r").alias("part")).groupBy(
        "lang", "phrase", "a", "n").agg(F.min("part").alias("part"))
    inner = listed.where("length > 2").select("lang", "a", F.explode(F.array(
        F.concat_ws(" ", F.slice("words", F.lit(1), F.col("length") - 1)),
        F.concat_ws(" ", F.slice("words", F.lit(2), F.col("length") - 1)))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("part.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "part.l", "part.r", "n", "part.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best collocations of each language among all documents."""
    return collocations(read_table(spark, root, "documents"))
