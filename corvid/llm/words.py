"""Words of Arrow text columns: byte positions and 64-bit hashes, found with numpy.

Operators that look at every word of a corpus read the UTF-8 buffer of an Arrow
column directly, about a megabyte at a time, so no Python string is made per word.
NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Word bytes of lower-cased text: digits, letters and every byte outside ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
# Word bytes when words are separated by white space only.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


@dataclass
class Block:
    """Consecutive texts of a column. ``starts`` and ``ends`` are the byte positions of all
    words in ``data``; the words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array, kind: np.ndarray = ALPHANUMERIC, lower: bool = True,
           size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column`` in order, in blocks of about ``size`` bytes (a longer text is a
    block of its own)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], kind, lower)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool) -> Block:
    if lower:
        data = LOWER[data]
    inside = kind[data]
    filled = offsets[1:] > offsets[:-1]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Block(first, data, offsets, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = np.atleast_1d(x)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(block: Block) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial of its bytes, from running sums over stretches of about a
    megabyte, so that a very long text needs little more memory than a short one."""
    hashes = np.empty(len(block.starts), np.uint64)
    first = 0
    while first < len(hashes):
        base = block.starts[first]
        last = max(first + 1, int(np.searchsorted(block.ends, base + BLOCK_BYTES, "right")))
        hashes[first:last] = _stretch_hashes(block.data[base:block.ends[last - 1]], block.starts[first:last] - base,
                                             block.ends[first:last] - base)
        first = last
    return hashes


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    n = len(data)
    up, down = _powers(1 << max(20, (n - 1).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive word hashes, by the position of the first one."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    n = len(hashes) - width + 1
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        total += hashes[i:i + n] * factor
    return mix(total)


def hash_word(word: str) -> int:
    """The hash that ``word_hashes`` gives to one lower-case word."""
    data = np.frombuffer(word.encode(), np.uint8)
    block = Block(0, data, np.array([0, len(data)]), np.array([0]), np.array([len(data)]), np.array([0, 1]))
    return int(word_hashes(block)[0])


def split_words(text: str | None) -> list[str]:
    """Lower-cased (A-Z) alphanumeric words of one text, for short reference texts."""
    (block,) = blocks(pa.array([text or ""]))
    return [block.data[a:b].tobytes().decode() for a, b in zip(block.starts, block.ends)]


def bundles(group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per group with the values of each column as a list."""
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    offsets = pa.array(np.append(first, len(group)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), *lists], ["group", *columns])


def flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of list columns without their rows."""
    return [table.column(n).combine_chunks().flatten().to_numpy() for n in names]


def free_names(columns: list[str], *names: str) -> list[str]:
    """``names``, with underscores put before those that ``columns`` already has in any case."""
    taken = {c.lower() for c in columns}
    return [next(n for n in ("_" * i + name for i in range(len(taken) + 1)) if n.lower() not in taken) for name in names]
