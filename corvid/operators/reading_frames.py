"""Open reading frames: stretches of a nucleotide sequence that may code for a protein."""

from __future__ import annotations

import numpy as np

BASES = "TCAG"
# Amino acids of the standard genetic code for TTT, TTC, TTA, TTG, TCT ... GGG; * ends a protein.
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"

_FOREIGN = len(AMINO_ACIDS)
_LETTERS = np.frombuffer((AMINO_ACIDS + "?").encode(), np.uint8)
_START = AMINO_ACIDS.index("M")
_DIGITS = np.full(256, 255, np.uint8)
_DIGITS[np.frombuffer(BASES.encode(), np.uint8)] = np.arange(4)


def _triplets(text: str, reverse: bool) -> np.ndarray:
    """The number of the triplet at each position, of the opposite strand if ``reverse``."""
    digits = _DIGITS[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
    if reverse:
        digits = np.where(digits < 4, digits ^ 2, 255)[::-1]
    if len(digits) < 3:
        return np.zeros(0, np.uint8)
    parts = digits[:-2], digits[1:-1], digits[2:]
    known = (parts[0] < 4) & (parts[1] < 4) & (parts[2] < 4)
    return np.where(known, (parts[0] & 3) * 16 + (parts[1] & 3) * 4 + (parts[2] & 3), _FOREIGN)


def _ends(triplets: np.ndarray) -> np.ndarray:
    """True where a frame cannot go on: at a stop or at letters other than the four bases."""
    return (triplets == _FOREIGN) | (_LETTERS[triplets] == ord("*"))


def find_frames(text: str, shortest: int, borders: list[int], across: bool) -> list[tuple[str, int, int, str]]:
    """(strand, first, last, protein) of the open reading frames of ``text``, positions from 0.

    A frame starts with ATG, ends with the next stop in step with it and has ``shortest`` letters or more; of those
    with the same stop only the longest counts. It depends on the text from the stop before it to its own. Where that text
    touches both sides of one of ``borders``, the frame is returned only if ``across``, and all others only if not.
    """
    found = []
    for strand in "+-":
        triplets = _triplets(text, strand == "-")
        edges = np.sort(np.array([len(text) - b if strand == "-" else b for b in borders], np.int64))
        for step in range(3):
            own = triplets[step::3]
            ends, starts = np.flatnonzero(_ends(own)), np.flatnonzero(own == _START)
            if not len(ends) or not len(starts):
                continue
            before = np.concatenate([[-1], ends[:-1]])
            start = np.append(starts, len(own))[np.searchsorted(starts, before, "right")]
            low, high = np.where(before < 0, -1, 3 * before + step), 3 * ends + step + 3
            crossed = np.searchsorted(edges, high, "left") > np.searchsorted(edges, low, "right")
            good = (own[ends] != _FOREIGN) & (3 * (ends - start + 1) >= max(shortest, 6)) & (crossed == across)
            for a, b in zip(start[good].tolist(), ends[good].tolist()):
                first, last = 3 * a + step, 3 * b + step + 2
                if strand == "-":
                    first, last = len(text) - 1 - last, len(text) - 1 - first
                found.append((strand, first, last, _LETTERS[own[a:b]].tobytes().decode()))
    return found


def border_pieces(text: str) -> tuple[int, int] | None:
    """How much of the start of ``text``, and from where on its end, frames across its borders can depend on.

    NULL where they may run through the whole text.
    """
    head, tail = 0, len(text)
    for reverse in (False, True):
        ends = np.flatnonzero(_ends(_triplets(text, reverse)))
        for step in range(3):
            own = ends[ends % 3 == step]
            if not len(own):
                return None
            first, last = int(own[0]), int(own[-1])
            if reverse:
                first, last = len(text) - 3 - last, len(text) - 3 - first
            head, tail = max(head, first + 3), min(tail, last)
    return head, tail
