"""A table function that counts substrings over ordered rows of text."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql.functions import udtf


@udtf(returnType="owner string, part bigint, substring string, count bigint, ends string")
class CountSubstrings:
    """Count every stretch of ``k`` letters of ``alphabet`` in rows that continue each other.

    Takes a table of ``(owner, part, piece string, opens boolean)``, partitioned by owner and part and ordered by the
    caller; a row that ``opens`` starts a new text with its piece. The last output row of a partition has no substring: its
    ``ends`` holds what the owner's next parts need to count the substrings across their borders.
    """

    def __init__(self):
        self.texts, self.k, self.alphabet, self.name = [[]], 0, "", None

    def eval(self, row, k: int, alphabet: str):
        if not self.k:
            self.k, self.alphabet, self.name = k, alphabet, (row["owner"], row["part"])
        if row["opens"]:
            self.texts.append([])
        self.texts[-1].append(row["piece"])

    def terminate(self):
        if not self.k:
            return
        texts = ["".join(pieces) for pieces in self.texts]
        for substring, count in count_substrings(texts, self.k, self.alphabet).items():
            yield *self.name, substring, count, None
        keep = self.k - 1
        if len(texts) == 1 and len(texts[0]) <= keep:
            yield *self.name, None, None, texts[0]
        else:
            # A line end is in no alphabet, so nothing is counted across it.
            yield *self.name, None, None, texts[0][:keep] + "\n" + texts[-1][max(0, len(texts[-1]) - keep):]


def count_substrings(texts: list[str], k: int, alphabet: str) -> dict[str, int]:
    """How often each stretch of ``k`` letters of ``alphabet`` (ASCII) stands in the texts, overlaps included."""
    data = np.frombuffer("\n".join(texts).encode("ascii", "replace"), np.uint8)
    digits = np.full(256, len(alphabet), np.uint64)
    digits[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    if len(data) < k:
        return {}
    if len(alphabet) ** k >= 1 << 63:
        text = data.tobytes().decode()
        return Counter(part for i in range(len(text) - k + 1) if set(part := text[i:i + k]) <= set(alphabet))
    letters, n = digits[data], len(data) - k + 1
    foreign = np.concatenate([[0], np.cumsum(letters == len(alphabet))])
    codes = np.zeros(n, np.uint64)
    for i in range(k):
        codes = codes * np.uint64(len(alphabet)) + letters[i:i + n]
    found, counts = np.unique(codes[foreign[k:] == foreign[:n]], return_counts=True)
    names = np.zeros((len(found), k), np.uint8)
    for i in range(k - 1, -1, -1):
        found, last = np.divmod(found, np.uint64(len(alphabet)))
        names[:, i] = np.frombuffer(alphabet.encode(), np.uint8)[last.astype(np.int64)]
    return {name.tobytes().decode(): count for name, count in zip(names, counts.tolist())}
