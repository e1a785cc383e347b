"""Find benchmark questions in documents.

All benchmark texts are cut into windows of consecutive words, and one
Aho-Corasick automaton over word numbers finds every window in one pass over a
document. Hits are mapped back to characters of the original text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import blocks, free_names, hash_word, split_words, word_hashes
from corvid.session import materialize
from corvid.tables import read_table

WINDOW = 13
# Windows one automaton holds (about 300 MB). A larger benchmark takes several passes.
AUTOMATON_WINDOWS = 200_000


def item_windows(text: str | None, window: int = WINDOW) -> set[str]:
    """The word windows of one benchmark text; a shorter text is one window, one without words none."""
    words = split_words(text)
    return {" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} - {""}


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(item or "", w) for item, text in zip(*(c.to_pylist() for c in batch.columns))
                for w in sorted(item_windows(text, window))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["item", "words"])


class Matcher:
    """Automaton over the numbers of the windows' words."""

    def __init__(self, windows: list[tuple[str, list[str]]]):
        words = sorted({w for text, _ in windows for w in text.split(" ")})
        known = sorted((hash_word(w), w) for w in words)
        self.hashes = np.array([h for h, _ in known], np.uint64)
        number = {w: i + 1 for i, (_, w) in enumerate(known)}
        self.shortest = min((text.count(" ") + 1 for text, _ in windows), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for text, items in windows:
            key = tuple(number[w] for w in text.split(" "))
            self.automaton.add_word(key, (len(key), items))
        self.automaton.make_automaton()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words of no window."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window, and the items whose windows occur."""
        hit, items = np.zeros(len(numbers) + 1, np.int64), set()
        known = np.flatnonzero(np.diff(np.concatenate([[0], (numbers > 0).view(np.int8), [0]])))
        for a, b in known.reshape(-1, 2):  # runs of known words; no window crosses another word
            if b - a >= self.shortest:
                for end, (length, names) in self.automaton.iter(tuple(numbers[a:b].tolist())):
                    hit[a + end + 1 - length] += 1
                    hit[a + end + 1] -= 1
                    items.update(names)
        return np.cumsum(hit[:-1]) > 0, items


@lru_cache(maxsize=1)
def _matcher(shared) -> Matcher:
    return Matcher(shared.value)


def _scan(batches: Iterator[pa.RecordBatch], text: str, shared, names: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    matcher = _matcher(shared)
    for batch in batches:
        n_words, n_hit, items, spans = [], [], [], []
        again = names[0] in batch.schema.names
        earlier = batch.column(names[3]).to_pylist() if again else [None] * len(batch)
        for block in blocks(batch.column(text)):
            numbers = matcher.numbers(word_hashes(block))
            for i in range(len(block)):
                a, b = block.bounds[i], block.bounds[i + 1]
                hit, own = matcher.find(numbers[a:b])
                for span in earlier[block.first + i] or ():
                    hit[span["first"]:span["last"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).reshape(-1, 2)
                raw, base = block.text(i) if len(edges) else b"", block.offsets[i]
                chars = lambda at: len(raw[:at - base].decode())
                spans.append([{"first": int(x), "last": int(y), "start": chars(block.starts[a + x]),
                               "end": chars(block.ends[a + y - 1])} for x, y in edges])
                n_words.append(int(b - a))
                n_hit.append(int(hit.sum()))
                items.append(sorted(own))
        if again:
            items = [sorted({*x, *y}) for x, y in zip(batch.column(names[2]).to_pylist(), items)]
        found = dict(zip(names, (n_words, n_hit, items, spans)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[f.name], f.type) if f.name in found else batch.column(f.name) for f in schema], schema=schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                   limit: int = AUTOMATON_WINDOWS, into: str = "found") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, items and spans of its text.

    ``n_hit`` counts the words inside any occurrence of a window of ``benchmark``
    (item_id, text), ``items`` are the ids, as sorted strings, whose windows occur,
    and ``spans`` the character ranges hit. A NULL text has no words; an item
    without an id is named ''. Words are runs of letters, digits and characters
    outside ASCII, with A-Z lower-cased.

    Windows go to the executors in portions of about ``limit``, so a benchmark of
    any size keeps each automaton small; each portion adds its hits to the last one's. Its result is
    written before the next one starts, so a task holds one automaton at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    spark = docs.sparkSession
    windows = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        partial(_window_rows, window=window), "item string, words string").distinct()
    portions = max(1, -(-windows.count() // limit))
    columns = docs.columns
    names = free_names(columns, "_n_words", "_n_hit", "_items", "_spans")
    kinds = ("long", "long", "array<string>", "array<struct<first:int,last:int,start:int,end:int>>")
    schema = StructType([*docs.schema, *(StructField(n, _parse_datatype_string(k)) for n, k in zip(names, kinds))])
    found = docs
    for portion in range(portions):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(portions)) == portion).collect()
        items = defaultdict(list)
        for item, words in rows:
            items[words].append(item)
        if not items and portions > 1:
            continue
        shared = spark.sparkContext.broadcast(sorted(items.items()) or [("\n", [])])
        found = (found if found is docs else materialize(found)).mapInArrow(
            partial(_scan, text=text, shared=shared, names=names, schema=to_arrow_schema(schema)), schema)
    return found.select(*(F.col(f"`{c}`") for c in columns if c != into), F.struct(
        F.col(names[0]).alias("n_words"), F.col(names[1]).alias("n_hit"), F.col(names[2]).alias("items"),
        F.transform(names[3], lambda s: F.struct(s["start"], s["end"])).alias("spans")).alias(into))


def contaminated(found: str = "found"):
    """True where at least a twentieth of a text's words lie in benchmark windows."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (20 * hit >= words)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = find_benchmark(read_table(spark, root, "documents").select("doc_id", "text"),
                           read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), F.col("found.spans").alias("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones."""
    (found,) = free_names(docs.columns, "_found")
    return find_benchmark(docs, benchmark, into=found).where(~contaminated(found)).drop(found)
