"""Token ids of whole texts, with each distinct word encoded only once.

Neither byte-level nor piece tokenizers join a letter or sign with a space that follows it.
A text can therefore be cut before such spaces, and the ids of its parts, one after
the other, are the ids of the text. Remembering parts makes this several times faster than
encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

# A space after a character that no tokenizer takes for white space.
_CUT = re.compile(" (?<=[!-~¡-ᙿ、-퟿] )")


def parts(text: str) -> list[str]:
    """``text`` without the spaces it is cut at."""
    return _CUT.split(text)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer definition in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# How byte-level tokenizers split texts before they join bytes.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable characters
    of Latin-1 stand for themselves, the others for letters from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Little-endian 32-bit ids by a byte-level tokenizer's definition (JSON text).

    With ``specials`` the names of special tokens in a text give these tokens;
    otherwise they are plain text.
    """

    def __init__(self, definition: str, specials: bool):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not specials
        letters = byte_letters()
        self.token_bytes = {i: bytes(map(letters.__getitem__, token))
                            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if letters.keys() >= set(token)}
        merges = [m if isinstance(m, str) else " ".join(m) for m in json.loads(definition)["model"]["merges"]]
        made = [self.tokenizer.token_to_id(m.replace(" ", "")) for m in merges]
        if made != sorted(made):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        specials_named = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {data: i for i, data in self.token_bytes.items() if self.tokenizer.id_to_token(i) not in specials_named}
        self.fast = tiktoken.Encoding("words", pat_str=_WORD, mergeable_ranks=ranks, special_tokens={})
        self.line_end = self.tokenizer.token_to_id("Ċ")

    def encode(self, texts: Iterable[str], before: str = " ") -> Iterator[tuple[str, bytes]]:
        """Each text with the ids of ``before + text``, in any order.

        Short words without white space go through a faster library with the same merges, many at a
        time, one a line: line ends are tokens of their own there.
        """
        plain, other = [], []
        for text in texts:
            (plain if 0 < len(text) < 200 and text.isprintable() and " " not in text and "<|" not in text else other).append(text)
        for at in range(0, len(plain), 500):
            line = plain[at:at + 500]
            ids = np.array(self.fast.encode_ordinary("\n".join([before + text for text in line])), "<u4")
            ends = np.append(np.flatnonzero(ids == self.line_end), len(ids)).tolist()
            data, at = ids.tobytes(), 0
            for text, end in zip(line, ends, strict=True):
                yield text, data[at:4 * end]
                at = 4 * end + 4
        for text, code in zip(other, self.tokenizer.encode_batch_fast([before + text for text in other], add_special_tokens=False)):
            yield text, np.array(code.ids, "<u4").tobytes()
