"""Find license wording in documents by matching template markup.

A template is license text with optional and replaceable regions. It is compiled
to an automaton over words that accepts a passage only when all mandatory wording
stands there exactly; optional regions may be missing and a replaceable region may
hold any words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.words import blocks, hash_word, split_words, word_hashes
from corvid.tables import read_table

# Phrases that name a license by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# <<var>> stands for any words of the licensor's own, <<beginOptional>> ... <<endOptional>> for
# wording that may be missing.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files <<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var>> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
<<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of <<var>> nor the names of
<<beginOptional>>its<<endOptional>> contributors may be used to endorse or promote products derived from this software
without specific prior written permission.<<endOptional>> THIS SOFTWARE IS PROVIDED BY <<var>> "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
_APACHE = """
Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License")<<endOptional>><<beginOptional>>; you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http<<beginOptional>>s<<endOptional>>://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations under the
License.<<endOptional>>"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0<<beginOptional>>. If a copy of the MPL was
not distributed with this file, You can obtain one at <<var>> mozilla.org/MPL/2.0<<endOptional>>"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""
_GPL = """ the <<beginOptional>>terms of the<<endOptional>> GNU {name} Public License<<beginOptional>> as published by
the Free Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version {version}<<beginOptional>> of the
License<<endOptional>><<beginOptional>>, or (at your option) any later version<<endOptional>><<beginOptional>>. This <<var>>
is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details<<endOptional>>"""
# Label, name, version and date of each license of the family.
_GNU = (
    ("gpl-2", "General", "2", "June 1991"), ("gpl-3", "General", "3", "29 June 2007"),
    ("lgpl-2.1", "Lesser General", "2.1", "February 1999"), ("lgpl-3", "Lesser General", "3", "29 June 2007"),
    ("agpl-3", "Affero General", "3", "19 November 2007"),
)
_CREATIVE_COMMONS = """
Licensed under <<beginOptional>>a<<endOptional>><<beginOptional>>the<<endOptional>> <<beginOptional>>terms of the<<endOptional>>
Creative Commons Attribution {terms} {versions} <<beginOptional>>International<<endOptional>>
<<beginOptional>>Unported<<endOptional>> <<beginOptional>>Generic<<endOptional>> <<beginOptional>>Public<<endOptional>> License"""
_VERSIONS = "".join(f"<<beginOptional>>{v}<<endOptional>>" for v in ("4.0", "3.0", "2.5", "2.0", "1.0"))
_NON_COMMERCIAL = ("NonCommercial", "Non-Commercial")
_SHARE_ALIKE = ("ShareAlike", "Share-Alike")
_NO_DERIVATIVES = ("NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivs", "No Derivative Works")
# The terms of each Creative Commons license in the spellings in use.
_TERMS = {
    "cc-by": [()], "cc-by-nc": [_NON_COMMERCIAL], "cc-by-sa": [_SHARE_ALIKE], "cc-by-nd": [_NO_DERIVATIVES],
    "cc-by-nc-sa": [_NON_COMMERCIAL, _SHARE_ALIKE], "cc-by-nc-nd": [_NON_COMMERCIAL, _NO_DERIVATIVES],
}

# Identifiers that stand behind SPDX-License-Identifier, with the labels used here.
_IDENTIFIERS = (
    ("mit", "MIT"), ("isc", "ISC"), ("bsd", "BSD-2-Clause"), ("bsd", "BSD-3-Clause"), ("apache-2", "Apache-2.0"), ("mpl-2", "MPL-2.0"),
    ("unlicense", "Unlicense"), ("gpl-2", "GPL-2.0"), ("gpl-3", "GPL-3.0"), ("lgpl-2.1", "LGPL-2.1"), ("lgpl-3", "LGPL-3.0"),
    ("agpl-3", "AGPL-3.0"), *((label, f"{label}-{version}") for label in _TERMS for version in ("4.0", "3.0")),
)

# Whole license texts, headings and notices. A notice may end where it has named its license.
TEMPLATES = (
    ("mit", _MIT), ("isc", _ISC), ("bsd", _BSD), ("apache-2", _APACHE), ("mpl-2", _MPL), ("unlicense", _UNLICENSE),
    *((label, begin + _GPL.format(name=name, version=version)) for label, name, version, _ in _GNU for begin in (
        "Licensed under", "free software: you can redistribute it and/or modify it under")),
    *((label, f"GNU {name} Public License, Version {version}, {date}") for label, name, version, date in _GNU),
    *((label, f"GNU {name} Public License v{version}{rest}") for label, name, version, _ in _GNU
      for rest in (("",) if "." in version else ("", ".0"))),
    *((label, f"SPDX-License-Identifier: {identifier}") for label, identifier in _IDENTIFIERS),
    *((label, f"{label} {version}") for label in _TERMS for version in ("4.0", "3.0", "2.5", "2.0")),
    *((label, _CREATIVE_COMMONS.format(terms=" ".join(terms), versions=_VERSIONS)) for label, parts in _TERMS.items()
      for terms in product(*filter(None, parts))),
)
SCHEMA = "n_words long, places array<struct<kind:string,label:string,first:int,last:int>>"


@dataclass
class Automaton:
    """Positions of a template's words (NULL word: any) and which may follow each other."""

    words: list[str | None] = field(default_factory=list)
    first: set[int] = field(default_factory=set)
    follow: list[set[int]] = field(default_factory=list)
    last: set[int] = field(default_factory=set)
    _empty: bool = True

    def add(self, word: str | None) -> "Automaton":
        self.words.append(word)
        self.follow.append(set())
        here = {len(self.words) - 1}
        return Automaton(self.words, here, self.follow, here, False)

    def then(self, other: "Automaton") -> "Automaton":
        for at in self.last:
            self.follow[at] |= other.first
        return Automaton(self.words, self.first | other.first if self._empty else self.first, self.follow,
                         self.last | other.last if other._empty else other.last, self._empty and other._empty)

    def maybe(self) -> "Automaton":
        return Automaton(self.words, self.first, self.follow, self.last, True)


def compile_template(markup: str) -> Automaton:
    """The word automaton of a template. Unbalanced regions, or a template whose wording may be
    missing altogether, raise ``ValueError``."""
    base = Automaton()
    stack = [Automaton(base.words, set(), base.follow, set(), True)]
    for part in re.split(r"(<<.*?>>)", markup):
        if part == "<<beginOptional>>":
            stack.append(Automaton(base.words, set(), base.follow, set(), True))
        elif part == "<<endOptional>>":
            if len(stack) < 2:
                raise ValueError("an optional region ends that never began")
            region = stack.pop().maybe()
            stack[-1] = stack[-1].then(region)
        elif re.match(r"<<var\b", part):
            region = base.add(None).maybe()
            stack[-1] = stack[-1].then(region.then(region))
        elif part.startswith("<<"):
            raise ValueError(f"unknown markup {part}")
        else:
            for word in split_words(part):
                stack[-1] = stack[-1].then(base.add(word))
    if len(stack) != 1 or stack[0]._empty or any(base.words[i] is None for i in stack[0].first):
        raise ValueError("a template needs balanced regions and must begin with wording of its own")
    return stack[0]


class Scanner:
    """Several templates over one numbering of their words."""

    def __init__(self, templates: tuple[tuple[str, str, str], ...]):
        compiled = [(kind, label, compile_template(markup)) for kind, label, markup in templates]
        known = sorted({(hash_word(w), w) for _, _, a in compiled for w in a.words if w})
        self.hashes = np.array([h for h, _ in known], np.uint64)
        number = {w: i + 1 for i, (_, w) in enumerate(known)} | {None: None}
        self.templates = [(kind, label, [number[w] for w in a.words], a) for kind, label, a in compiled]
        self.starts: dict[int, list[int]] = {}
        for i, (_, _, symbols, a) in enumerate(self.templates):
            for symbol in {symbols[p] for p in a.first}:
                self.starts.setdefault(symbol, []).append(i)
        self.begins = np.zeros(len(known) + 1, bool)
        self.begins[list(self.starts)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def find(self, numbers: np.ndarray) -> list[tuple[str, str, int, int]]:
        """(kind, label, first word, end) of the longest match from every place a template starts at.

        Where two matches of one template meet at the same word of it, which takes a replaceable or optional region,
        the one that started later goes on. A text is thus read at most once per template.
        """
        begins: dict[int, list[int]] = {}
        for at in np.flatnonzero(self.begins[numbers]).tolist():
            for i in self.starts[int(numbers[at])]:
                begins.setdefault(i, []).append(at)
        return [(*self.templates[i][:2], first, end) for i, places in begins.items()
                for first, end in self._matches(numbers, places, *self.templates[i][2:])]

    @staticmethod
    def _matches(numbers: np.ndarray, places: list[int], symbols: list[int | None], a: Automaton) -> list[tuple[int, int]]:
        ends: dict[int, int] = {}
        active: dict[int, int] = {}
        coming, i = iter([*places, len(numbers)]), 0
        start = next(coming)
        while active or start < len(numbers):
            i = i if active else start
            if i == len(numbers):
                break
            if i == start:
                active.update(dict.fromkeys(a.first, i))
                start = next(coming)
            word, before, active = numbers[i], active, {}
            i += 1
            for p, first in before.items():
                if symbols[p] is None or symbols[p] == word:
                    if p in a.last:
                        ends[first] = i
                    for q in a.follow[p]:
                        active[q] = max(first, active.get(q, first))
        return list(ends.items())


@lru_cache(maxsize=4)
def _scanner(templates: tuple[tuple[str, str, str], ...]) -> Scanner:
    return Scanner(templates)


def _scan(batches: Iterator[pa.RecordBatch], templates, text: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    scanner = _scanner(templates)
    for batch in batches:
        found = []
        for block in blocks(batch.column(text)):
            numbers = scanner.numbers(word_hashes(block))
            for a, b in zip(block.bounds[:-1], block.bounds[1:]):
                found.append({"n_words": int(b - a), "places": [
                    {"kind": k, "label": n, "first": x, "last": y} for k, n, x, y in scanner.find(numbers[a:b])]})
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, f.type) if f.name == schema.names[-1] else batch.column(f.name) for f in schema], schema=schema)


def find_licenses(docs: DataFrame, text: str = "text", phrases=PHRASES, templates=TEMPLATES,
                  into: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``into``: the number of words and every place of license wording.

    A place has a kind (``phrase`` or ``template``), a label and its word range. Words
    are runs of letters, digits and characters outside ASCII, with A-Z lower-cased; a
    NULL text has none. Places may overlap.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    schema = StructType([f for f in docs.schema if f.name != into] + [StructField(into, _parse_datatype_string(SCHEMA))])
    all_templates = tuple(("phrase", *p) for p in phrases) + tuple(("template", *t) for t in templates)
    return docs.mapInArrow(partial(_scan, templates=all_templates, text=text, schema=to_arrow_schema(schema)), schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document.

    ``score`` is the share of a document's words that lie in license wording: near 1 for a
    license text, near 0 for prose with a notice.
    """
    found = find_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("licenses.places", lambda p: p["kind"] == "phrase")
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "licenses.places", lambda p: F.sequence(p["first"], p["last"] - 1)))))
    return found.select(
        "doc_id", "licenses.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["first"])).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.col("licenses.places")).alias("labels"),
        (covered / F.greatest("licenses.n_words", F.lit(1))).alias("score"), F.col("licenses.places").alias("places"))
