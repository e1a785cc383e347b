"""Pack documents into training sequences by their length histogram, without padding.

Shortest-pack-first: lengths are placed longest first, each into the sequences that hold the
fewest tokens so far. Only the histogram is packed, not the documents: sequences that hold
the same lengths form a pattern with a count, and placing a length moves a part of that count to
a new pattern. A pattern is a range of sequence numbers, so a document finds its place by its
rank among the documents of its length.

There are exactly as many sequences as the tokens fill. A length that fits nowhere whole is cut at
the room of the shortest sequence, and its rest is placed later as a shorter length. What does not
fill a whole sequence goes into sequences whose sizes are powers of two.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.subwords import ByteTokenizer, parts, tokenizer_file
from corvid.session import materialize
from corvid.tables import read_table

CAPACITY = 1024
END_ID = 0
# Words whose ids a Python worker remembers (some 120 MB).
REMEMBERED_WORDS = 500_000
_TOKENS = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, task_rank long"
_PLACES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def place_lengths(histogram: dict[int, int], capacity: int) -> dict[tuple[int, int], list[tuple]]:
    """Where the pieces of each length go, by their rank from 0.

    Maps (length, start) to ``(first rank, end rank, part length, first sequence, offset)`` in order of ranks:
    pieces of that length with these ranks have a part from ``start`` on, which lies at ``offset`` in
    consecutive sequences. Takes time and memory by the number of patterns, not of pieces.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError("lengths must lie between 1 and the capacity")
    total = sum(length * count for length, count in histogram.items())
    full, rest = divmod(total, capacity)
    patterns: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, first: int, end: int, offset: int) -> None:
        if room and end > first:
            if not patterns[room]:
                heappush(rooms, -room)
            patterns[room].append((first, end, offset))

    put(capacity, 0, full, 0)
    for bit in range(rest.bit_length()):
        if rest >> bit & 1:
            put(1 << bit, full, full + 1, 0)
            full += 1
    waiting: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    for length, count in histogram.items():
        if count:
            waiting[length].append((length, 0, 0, count))
    placed: dict[tuple[int, int], list[tuple]] = defaultdict(list)
    for need in range(capacity, 0, -1):
        for length, start, rank, last in waiting.pop(need, ()):
            while rank < last:
                room = -rooms[0]
                first, end, offset = patterns[room].pop()
                if not patterns[room]:
                    heappop(rooms)
                count, part = min(last - rank, end - first), min(need, room)
                placed[length, start].append((rank, rank + count, part, first, offset))
                put(room - part, first, first + count, offset + part)
                put(room, first + count, end, offset)
                if part < need:
                    waiting[need - part].append((length, start + part, rank, rank + count))
                rank += count
    return {key: sorted(found) for key, found in placed.items()}


@lru_cache(maxsize=1)
def _tokenizer(shared) -> ByteTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteTokenizer(shared.value, specials=True)


def _tokenize(batches: Iterator[pa.RecordBatch], shared, capacity: int, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizer, end = _tokenizer(shared), end_id.to_bytes(4, "little")
    first_words: dict[str, bytes] = {}
    later_words: dict[str, bytes] = {}
    ranks = [0] * (capacity + 1)
    task = TaskContext.get().partitionId()
    for batch in batches:
        names, texts = batch.column(0).to_pylist(), batch.column(1)
        for at in range(0, len(texts), 512):
            split = [parts(text or "") for text in texts[at:at + 512].to_pylist()]
            if len(first_words) + len(later_words) > REMEMBERED_WORDS:
                first_words.clear()
                later_words.clear()
            first_words.update(tokenizer.encode({words[0] for words in split}.difference(first_words), ""))
            later_words.update(tokenizer.encode(set().union(*[words[1:] for words in split]).difference(later_words)))
            rows = []
            for name, words in zip(names[at:], split):
                ids = b"".join([first_words[words[0]], *map(later_words.__getitem__, words[1:]), end])
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    length = len(piece) // 4
                    rows.append((name, start // 4, length, len(ids) // 4, piece, task, ranks[length]))
                    ranks[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _place(batches: Iterator[pa.RecordBatch], shared, with_ids: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    placed = shared.value
    firsts = {key: [found[0] for found in ranges] for key, ranges in placed.items()}
    for batch in batches:
        rows = []
        for name, start, length, doc_tokens, ids, rank in zip(*[column.to_pylist() for column in batch.columns]):
            at = 0
            while at < length:
                low, _, size, sequence, offset = placed[length, at][bisect_right(firsts[length, at], rank) - 1]
                part = ids[4 * at:4 * (at + size)]
                rows.append((name, start + at, size, zlib.crc32(part), doc_tokens, sequence + rank - low, offset)
                            + (memoryview(part).cast("i").tolist(),) * with_ids)
                at += size
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = True) -> DataFrame:
    """The place of every token of ``docs`` (doc_id, text; other columns are ignored) in training sequences.

    One row per piece: its document, ``start`` (tokens of the document before it), ``length``,
    checksum, sequence and offset there, and with ``with_ids`` its token ids. ``end_id`` closes each
    document, so a NULL or empty text is one token. Repeated rows and ids are documents of their own. All
    sequences hold ``capacity`` tokens, but for at most one of each smaller power of two.
    ``capacity`` must be a power of two itself.

    Tokens are written once to the shared folder. Of the documents only the histogram of piece lengths,
    ``capacity`` numbers at most, reaches the submitting process.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    context = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as file:
        shared = context.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                        ("ids", pa.binary()), ("task", pa.int32()), ("task_rank", pa.int64())])
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(
        partial(_tokenize, shared=shared, capacity=capacity, end_id=end_id, schema=schema), _TOKENS))

    counts = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("earlier") + F.col("task_rank")).alias("rank"))
    places = context.broadcast(place_lengths(histogram, capacity))
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                       + [("ids", pa.list_(pa.int32()))] * with_ids)
    return ranked.mapInArrow(partial(_place, shared=places, with_ids=with_ids, schema=schema),
                             _PLACES + ", ids array<int>" * with_ids)


def documents_in_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), with_ids=False)
