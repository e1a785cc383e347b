"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized once, longer ones are cut at the sequence length, and the
pieces go into sequences by best-fit decreasing: each piece, longest first, goes to
the open sequence with the least room that still takes it. A segment tree over the
remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import NOT_SPACE, blocks, free_names
from corvid.session import materialize
from corvid.tables import read_table

CAPACITY = 2048
# Pieces that one task packs together; about one sequence in a thousand stays part-empty for it.
GROUP_PIECES = 8192
# Words whose tokens a Python worker remembers (some 150 MB).
REMEMBERED_WORDS = 600_000
END_ID = 0
# ASCII punctuation, but no apostrophe, after a letter or digit at the end of a word.
_TAIL = re.compile(rb"(?<=[A-Za-z0-9])[!-&(-/:-@\[-`{-~]+\Z")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered, which is several times faster
    than encoding whole texts and gives the same ids.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words, so that a worker's next task has it."""
        self.known = {b"": b""}

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``. Punctuation after a word never joins it, and case does not
        matter, so the tokenizer only sees lower-case words without it."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.forget()
            new = words
        plain = [word for word in new if word.isalnum()]
        stems, tails = [word.lower() for word in plain], []
        for word in new.difference(plain):
            tail = None if b"<|" in word else _TAIL.search(word)
            plain.append(word)
            stems.append(word[:tail.start()].lower() if tail else word)
            tails.append(tail[0] if tail else b"")
        self._encode(set(stems).union(tails).difference(self.known))
        ids, first = self.known, len(stems) - len(tails)
        ids.update(zip(plain[:first], map(ids.__getitem__, stems[:first])))
        for word, stem, tail in zip(plain[first:], stems[first:], tails):
            if tail:
                ids[word] = ids[stem] + ids[tail]

    def _encode(self, parts: set[bytes]) -> None:
        """Plain words are encoded many at a time: each ends with the one token that closes a word."""
        plain, other = [], []
        for part in parts:
            text = part.decode()
            (plain if text.isalpha() else other).append((part, text))
        lines = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        coded = self.tokenizer.encode_batch_fast([" ".join([text for _, text in line]) for line in lines], add_special_tokens=False)
        for line, code in zip(lines, coded):
            ids = np.array(code.ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(line):  # some letters turn into several words in lower case
                other += line
                continue
            data, at = ids.tobytes(), 0
            for (part, _), end in zip(line, (4 * ends).tolist()):
                self.known[part], at = data[at:end], end
        for (part, _), code in zip(other, self.tokenizer.encode_batch_fast([text for _, text in other], add_special_tokens=False)):
            self.known[part] = np.array(code.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        split = [t.split() for t in texts]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(shared) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(shared.value)


def _pieces(batches: Iterator[pa.RecordBatch], shared, capacity: int, end_id: int, with_ids: bool,
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizer, end = _tokenizer(shared), end_id.to_bytes(4, "little")
    for batch in batches:
        names = batch.column(0).to_pylist()
        for block in blocks(batch.column(1), NOT_SPACE, lower=False):
            rows, parts = [], []
            for i, ids in enumerate(tokenizer.encode([block.text(i) for i in range(len(block))])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((names[block.first + i], piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    parts.append(part)
            columns = [pa.array(column, f.type) for column, f in zip(zip(*rows), schema)]
            if with_ids:
                edges = np.concatenate([[0], np.cumsum([r[3] for r in rows])])
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
    tokenizer.forget()


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every text in ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a definition file that the submitting process can
    read. ``end_id`` closes each document. A NULL text is empty: one piece that holds
    ``end_id`` alone. ``start`` counts the document's tokens before the piece.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, shared=shared, capacity=capacity, end_id=end_id, with_ids=with_ids, schema=schema),
        PIECES + ", ids array<int>" * with_ids)


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that tells which capacities occur."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = room + self.size
        self.used[at] = bool(self.bins[room])
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def put(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        if len(self.bins[room]) == 1:
            self._mark(room)

    def take(self, need: int) -> tuple[int, int] | None:
        """The bin with the least room of at least ``need``, and its room."""
        at = need + self.size
        if not self.used[at]:
            while at > 1 and (at & 1 or not self.used[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.used[2 * at] else 2 * at + 1
        room = at - self.size
        number = self.bins[room].pop()
        if not self.bins[room]:
            self._mark(room)
        return number, room


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each length, packed by best-fit decreasing."""
    open_bins, placed, count = OpenBins(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if not 0 < lengths[i] <= capacity:
            raise ValueError("lengths must lie between 1 and the capacity")
        found = open_bins.take(lengths[i])
        if found is None:
            found, count = (count, capacity), count + 1
        number, room = found
        placed[i] = number, capacity - room
        open_bins.put(number, room - lengths[i])
    return placed


def _pack(key: tuple, table: pa.Table, group: str, capacity: int) -> pa.Table:
    placed = best_fit(table.column("length").to_pylist(), capacity)
    first = key[0].as_py() << 32
    return (table.drop_columns([group])
            .append_column("sequence_id", pa.array([first + b for b, _ in placed], pa.int64()))
            .append_column("offset", pa.array([o for _, o in placed], pa.int64())))


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any columns with ``length``) with the sequence each one goes to and its offset there.

    Full pieces are sequences of their own. The others are dealt by position into groups
    of about ``group``, each packed by one task, so neither repeated documents nor the
    size of the corpus makes a group grow. ``pieces`` is written once first, so that
    positions stay the same when a lost task runs again.
    """
    row, dealt = free_names(pieces.columns, "_row", "_group")
    kept = materialize(pieces.withColumn(row, F.monotonically_increasing_id()))
    short = kept.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group))
    full = kept.where(F.col("length") >= capacity).withColumn("sequence_id", -1 - F.col(row)).withColumn(
        "offset", F.lit(0).cast("long"))
    packed = (short.withColumn(dealt, F.pmod(F.xxhash64(row), F.lit(groups)).cast("long"))
              .groupBy(dealt).applyInArrow(lambda key, table: _pack(key, table, dealt, capacity), full.schema))
    return packed.unionByName(full).drop(row)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer definition in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    pieces = tokenized_pieces(read_table(spark, root, "documents"), tokenizer or tokenizer_file(), with_ids=False)
    return pack(pieces)
