"""Align the tokens of two tokenizers and count which tokens end together.

Both tokenizers see a space and the text. Where a token of each ends at the same byte, the
tokens before form a group, and the two that end there are linked. For every pair of linked
tokens the whole corpus is counted, which tells how usual each link of a document is.

The counting is external: documents are read in slices, and the records (pair, document) of a
slice are written as compressed runs in order of side B, then side A, then document, split by the leading
digits of side B. A heap merges the runs' pair counts, at most ``FAN`` runs at a time; as all partners of
a B token follow each other, its highest count is known when they have passed. The runs are then read once more
in the same order and every count goes back to the documents that hold the pair.

The merged counts are small at any corpus size: linked tokens end together, so the shorter one's bytes end the
longer one's, and there are no more pairs than bytes in both vocabularies.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.subwords import ByteTokenizer, parts, tokenizer_file
from corvid.session import materialize
from corvid.tables import read_table

SLICE_CHARS = 8_000_000
# Runs that one task merges at a time.
FAN = 64
# Ids of side B that share their digits above these bits are counted together.
RADIX_BITS = 11
# Words that a Python worker remembers (some 150 MB).
REMEMBERED_WORDS = 400_000
_SLICE = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digest array<string>, "
          "runs array<struct<radix: int, run: binary>>, pairs binary, holders binary, docs binary, times binary")
_LINKS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
_LONGS = pa.list_(pa.int64())
_SLICE_ARROW = pa.schema([
    ("doc_id", _LONGS), ("n_a", _LONGS), ("n_b", _LONGS), ("n_groups", _LONGS), ("digest", pa.list_(pa.string())),
    ("runs", pa.list_(pa.struct([("radix", pa.int32()), ("run", pa.binary())]))),
    ("pairs", pa.binary()), ("holders", pa.binary()), ("docs", pa.binary()), ("times", pa.binary())])


class Aligner:
    """Groups and links of words, by a byte-level definition (A) and a piece model (B)."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        self.a = ByteTokenizer(definition, specials=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: set[str]) -> None:
        """Remember ``(links, groups, A tokens, B tokens)`` of each word with a space before it, or None
        where a tokenizer changes its bytes."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        a_bytes = self.a.token_bytes
        coded = list(self.a.encode(new))
        for (word, a), b in zip(coded, self.b.encode([word for word, _ in coded], num_threads=1)):
            a, b = memoryview(a).cast("I").tolist(), b if word else [self.space]
            data, a_parts, b_parts = (" " + word).encode(), [a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            self.known[word] = _align(a, b, a_parts, b_parts) if b"".join(a_parts) == data == b"".join(b_parts) else None

    def align(self, text: str | None) -> tuple[bytes, int, int, str]:
        """``(links, A tokens, B tokens, SHA-256 of the groups)``; no tokens where a tokenizer changes the text."""
        found = [self.known[word] for word in parts(text)] if text else []
        if not found or None in found:
            return b"", 0, 0, ""
        links, groups, n_a, n_b = zip(*found)
        return b"".join(links), sum(n_a), sum(n_b), hashlib.sha256(b";".join(groups)).hexdigest()


def _align(a: list[int], b: list[int], a_parts: list[bytes], b_parts: list[bytes]) -> tuple[bytes, bytes, int, int]:
    links, groups = [], []
    i = j = first_i = first_j = a_end = b_end = 0
    while i < len(a) or j < len(b):
        if a_end <= b_end:
            a_end += len(a_parts[i])
            i += 1
        else:
            b_end += len(b_parts[j])
            j += 1
        if a_end == b_end:
            links.append(b[j - 1] << 32 | a[i - 1])
            groups.append(",".join(map(str, a[first_i:i])) + "|" + ",".join(map(str, b[first_j:j])))
            first_i, first_j = i, j
    return np.array(links, "<i8").tobytes(), ";".join(groups).encode(), len(a), len(b)


@lru_cache(maxsize=1)
def _aligner(shared) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(*shared.value)


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _expand(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _slice(rows: list[tuple]) -> pa.RecordBatch:
    """One row for the documents ``(doc_id, links, n_a, n_b, digest)`` with their runs."""
    names, links, n_a, n_b, digests = zip(*rows)
    sizes = np.array([len(x) // 8 for x in links], np.int64)
    pairs = np.frombuffer(b"".join(links), "<i8")
    docs = np.repeat(np.arange(len(rows), dtype=np.uint32), sizes)
    order = np.argsort(pairs, kind="stable")
    pairs, docs = pairs[order], docs[order]
    new_pair = np.diff(pairs, prepend=-1) != 0
    first = np.flatnonzero(new_pair | (np.diff(docs.astype(np.int64), prepend=-1) != 0))
    times = np.diff(np.append(first, len(pairs)))
    edges = np.flatnonzero(new_pair)
    distinct, counts = pairs[edges], np.diff(np.append(edges, len(pairs)))
    holders = np.diff(np.append(np.searchsorted(first, edges), len(first)))
    digits = distinct >> (32 + RADIX_BITS)
    runs = [{"radix": int(digit), "run": _squeeze(np.stack([distinct[digits == digit], counts[digits == digit]], 1))}
            for digit in np.unique(digits)]
    return pa.RecordBatch.from_arrays([pa.array([value], kind.type) for value, kind in zip(
        [names, n_a, n_b, sizes.tolist(), digests, runs, _squeeze(distinct), _squeeze(holders.astype("<u4")),
         _squeeze(docs[first]), _squeeze(times.astype("<u4"))], _SLICE_ARROW)], schema=_SLICE_ARROW)


def _slices(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    aligner, rows, chars = _aligner(shared), [], 0
    for batch in batches:
        names, texts = batch.column(0).to_pylist(), batch.column(1)
        for at in range(0, len(texts), 256):
            block = texts[at:at + 256].to_pylist()
            aligner.learn(set(chain.from_iterable(parts(text) for text in block if text)))
            rows += [(name, *aligner.align(text)) for name, text in zip(names[at:], block)]
            chars += sum(len(text or "") for text in block)
            if chars >= SLICE_CHARS:
                yield _slice(rows)
                rows, chars = [], 0
    if rows:
        yield _slice(rows)


def _records(run: bytes) -> Iterator[list[int]]:
    """The ``[pair, count]`` records of a run, decompressed bit by bit."""
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while data := reader.read(1 << 16):
            data += reader.read(-len(data) % 16)
            yield from np.frombuffer(data, "<i8").reshape(-1, 2).tolist()


def merged(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair of the sorted ``runs`` with its summed count, in order, by a heap over the runs."""
    for pair, records in groupby(merge(*map(_records, runs)), itemgetter(0)):
        yield pair, sum(count for _, count in records)


def _merge_runs(key: tuple, table: pa.Table) -> pa.Table:
    records = np.array(list(merged(table.column("run").to_pylist())), "<i8")
    return pa.table({"radix": [key[0].as_py()], "part": [key[1].as_py()], "run": [_squeeze(records)]},
                    schema=pa.schema([("radix", pa.int32()), ("part", pa.int64()), ("run", pa.binary())]))


def pair_counts(slices: DataFrame) -> np.ndarray:
    """``[pair, count, 1 if the count is the highest of the pair's B token]`` of all pairs, in order."""
    runs = slices.select(F.xxhash64("pairs", "docs", F.monotonically_increasing_id()).alias("part"), F.inline("runs"))
    groups = max(1, slices.count())
    while True:
        groups = -(-groups // FAN)
        runs = runs.select("radix", F.pmod("part", F.lit(groups)).cast("long").alias("part"), "run").groupBy(
            "radix", "part").applyInArrow(_merge_runs, "radix int, part long, run binary")
        if groups == 1:
            break
    rows, last = [], sorted(runs.select("radix", "run").collect())
    for _, partners in groupby(chain.from_iterable(_records(r.run) for r in last), lambda record: record[0] >> 32):
        partners = list(partners)
        highest = max(count for _, count in partners)
        rows += [(pair, count, count == highest) for pair, count in partners]
    return np.array(rows, np.int64).reshape(-1, 3)


def _give_back(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = shared.value.T
    for batch in batches:
        for row in batch.to_pylist():
            at = np.searchsorted(pairs, _expand(row["pairs"], "<i8"))
            holders, docs, times = (_expand(row[name], "<u4") for name in ("holders", "docs", "times"))
            at, times = np.repeat(at, holders), times.astype(np.int64)
            n_best, count_sum = np.zeros((2, len(row["doc_id"])), np.int64)
            np.add.at(n_best, docs, best[at] * times)
            np.add.at(count_sum, docs, counts[at] * times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_id"], pa.int64()), *[pa.array(row[name], pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_groups")],
                 pa.array(n_best), pa.array(count_sum), pa.array(row["digest"], pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of both tokenizers meet in each text of ``docs`` (doc_id, text; other columns are ignored).

    Per row: tokens of each side, groups, links, links whose pair is the most frequent one of its B token, the sum of
    the links' counts over the corpus, and a checksum of the groups. NULL and empty texts have no tokens, nor
    have texts that a tokenizer does not give back byte by byte. Repeated rows and ids each count.

    Slices are written once to the shared folder, so a lost executor costs no more than its tasks.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as definition, open(piece_model, "rb") as model:
        shared = context.broadcast((definition.read(), model.read()))
    slices = materialize(docs.select("doc_id", "text").mapInArrow(partial(_slices, shared=shared), _SLICE))
    counts = context.broadcast(pair_counts(slices))
    return slices.drop("runs").mapInArrow(partial(_give_back, shared=counts), _LINKS)


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The alignment of every document's tokens by the tokenizers in ``folder``, by default TOKENIZER_DIR."""
    return aligned_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder),
                          tokenizer_file("piece_bpe_32k.model", folder))
