"""License notices in documents, matched by templates with optional and replaceable parts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, slices, words_of

# Short notices, word for word, by the label they give.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Templates.  Text between <<optional>> and <<end>> may be missing; <<var PATTERN>>
# stands for one word that fits the pattern, <<var PATTERN*N>> for up to N of them.
# A label with several templates has a name for each after a slash.
_GNU_HEADER = """<<optional>><<optional>>This program is<<end>> <<optional>>This library is<<end>> free software
        <<optional>>you can<<end>> <<optional>>you may<<end>><<end>>
        redistribute it and/or modify it under the terms <<optional>>and conditions<<end>> of
        <<optional>>version <<var [0-9]+*2>> of<<end>> the GNU {name} <<optional>>version <<var [0-9]+*2>><<end>>
        <<optional>>as published by the Free Software Foundation<<end>>
        <<optional>><<optional>>either<<end>> version <<var [0-9]+*2>> <<optional>>of the License<<end>><<end>>
        <<optional>>or (at your option) any later version<<end>>
        <<optional>><<var .+*8>> distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.<<end>>
        <<optional>>You should have received a copy of the GNU {name} along with <<var .+*8>>
        <<optional>>If not, see <<var https?>> www.gnu.org/licenses<<end>>
        <<optional>>if not, write to the Free Software Foundation, Inc. <<optional>><<var .+*14>> USA<<end>><<end>><<end>>"""
_GNU_NOTICE = """<<optional>>This work is<<end>> licensed under the <<optional>>terms of the<<end>> GNU {name}
        <<optional>>as published by the Free Software Foundation<<end>> <<optional>>either<<end>> version <<var [0-9]+*2>>"""
_GNU_NAMES = {
    "gpl": "General Public License",
    "lgpl": "<<var lesser|library>> General Public License",
    "agpl": "Affero General Public License",
}

TEMPLATES = {
    "gpl": """<<optional>>This work is<<end>> licensed under the <<optional>>terms of the<<end>> GNU General Public License
        <<optional>>as published by the Free Software Foundation<<end>> <<optional>>either<<end>> version <<var [0-9]+>>""",
    "cc-by-nc": "licensed under <<optional>>a Creative Commons<<end>> CC BY NC <<var [0-9]+>> <<var [0-9]+>>",
    "apache-2": """licensed under the Apache License Version 2 <<optional>>0<<end>>
        <<optional>>the License you may not use this file except in compliance with the License<<end>>""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial
        portions of the Software. <<optional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND<<end>>""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    **{f"{label}/header": _GNU_HEADER.format(name=name) for label, name in _GNU_NAMES.items()},
    **{f"{label}/notice": _GNU_NOTICE.format(name=name) for label, name in _GNU_NAMES.items() if label != "gpl"},
    "bsd": """<<optional>>Copyright (c) <<var .+*24>> All rights reserved.<<end>>
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: <<optional>><<var [0-9a-z]>><<end>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.
        <<optional>><<var [0-9a-z]>><<end>> Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.
        <<optional>><<optional>><<var [0-9a-z]>><<end>> All advertising materials mentioning features or use of this software
        must display the following acknowledgement: This product includes software developed by <<var .+*24>><<end>>
        <<optional>><<optional>><<var [0-9a-z]>><<end>> Neither the <<var names?>> <<var .+*32>> may be used to endorse or
        promote products derived from this software without specific prior written permission.<<end>>
        <<optional>><<optional>><<var [0-9a-z]>><<end>> The <<var names?>> <<var .+*32>> may not be used to endorse or promote
        products derived from this software without specific prior written permission.<<end>>
        <<optional>>THIS SOFTWARE IS PROVIDED BY <<var .+*24>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
        SHALL <<var .+*24>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
        (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
        DAMAGE.<<end>>""",
    "mpl/2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, <<var v|version>> 2.0.
        <<optional>>If a copy of the MPL was not distributed with this file, You can obtain one at
        <<var https?>> <<optional>>www<<end>> mozilla.org/MPL/2.0/<<end>>""",
    "mpl/1.1 header": """The contents of this file are subject to the Mozilla Public License Version <<var [0-9]+>> <<var [0-9]+>>
        <<optional>>(the "License"); you may not use this file except in compliance with the License.<<end>>
        <<optional>>You may obtain a copy of the License at <<var https?>> www.mozilla.org/MPL/<<end>>
        <<optional>>Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND,
        either express or implied. See the License for the specific language governing rights and limitations under the
        License.<<end>> <<optional>>The Original Code is <<var .+*24>><<end>>
        <<optional>>The Initial Developer of the Original Code is <<var .+*24>><<end>>
        <<optional>>Portions created by <<var .+*24>> Copyright (C) <<var .+*24>> All Rights Reserved.<<end>>""",
    "unlicense": """This is free and unencumbered software released into the public domain.
        <<optional>>Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.<<end>>
        <<optional>>In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
        copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large
        and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
        perpetuity of all present and future rights to this software under copyright law.<<end>>
        <<optional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<end>>
        <<optional>>For more information, please refer to <<var https?>> unlicense.org<<end>>""",
}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_MARK = re.compile(r"<<(optional|end|var (.+?)(?:\*(\d+))?)>>")
_FILTER_BITS = 20
_PAIR = np.uint64(0x9FB21C651E98DF25)


def _words(text: str) -> list[bytes]:
    return [w.lower() for w in _WORD.findall(text.encode())]


def whole_texts() -> dict[str, str]:
    """Templates for the full texts of long licenses.

    The title and the paragraph after it must stand there; every later paragraph
    may be missing, so a text that is cut off or altered counts up to that point.
    """
    found = {}
    for file in files("strata.llm").joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            title, second, *others = (p for p in re.split(r"\n\s*\n", file.read_text("utf-8")) if _words(p))
            rest = "".join(f"<<optional>>{p}<<end>>" for p in others)
            found[f"{file.name.split('-')[0]}/{file.name}"] = f"{title} {second} {rest}"
    return found


class TokenAutomaton:
    """A template as states over words: an edge takes a word or a pattern, a skip takes nothing."""

    def __init__(self, template: str):
        self.edges: list[dict[bytes | re.Pattern, int]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened, at = [], 0
        for mark in _MARK.finditer(template):
            self._fixed(template[at:mark.start()])
            at = mark.end()
            if mark[1] == "optional":
                opened.append(self._end())
            elif mark[1] == "end":
                self.skips[opened.pop()].add(self._end())
            else:
                first = self._end()
                for _ in range(int(mark[3] or 1)):
                    self._add(re.compile(mark[2].encode()))
                self.skips_from(first + 1)
        self._fixed(template[at:])
        if opened:
            raise ValueError("an optional part has no end")

    def _end(self) -> int:
        return len(self.edges) - 1

    def _add(self, edge: bytes | re.Pattern) -> None:
        self.edges[-1][edge] = len(self.edges)
        self.edges.append({})
        self.skips.append(set())

    def _fixed(self, text: str) -> None:
        for word in _words(text):
            self._add(word)

    def skips_from(self, state: int) -> None:
        """Let a repeated pattern end after any of its words."""
        for earlier in range(state, self._end()):
            self.skips[earlier].add(self._end())

    def reached(self, states: set[int]) -> set[int]:
        """``states`` with all that they may skip to."""
        new = states
        while new:
            new = {s for state in new for s in self.skips[state]} - states
            states = states | new
        return states

    def openings(self) -> set[tuple[bytes, bytes]]:
        """The pairs of words that a match can begin with."""
        pairs = set()
        for state in self.reached({0}):
            for word, after in self.edges[state].items():
                for second in self.reached({after}):
                    pairs.update((word, w) for w in self.edges[second])
        if any(isinstance(w, re.Pattern) for pair in pairs for w in pair) or not pairs:
            raise ValueError("a template begins with two fixed words")
        return pairs

    def match(self, words: Iterable[bytes]) -> int:
        """How many of the first ``words`` the longest match takes; 0 if there is none."""
        states, longest = self.reached({0}), 0
        for n, word in enumerate(words, 1):
            states = self.reached({after for state in states for edge, after in self.edges[state].items()
                                   if (edge == word if isinstance(edge, bytes) else edge.fullmatch(word))})
            if not states:
                break
            if self._end() in states:
                longest = n
        return longest

    def longest(self) -> int:
        return self._end()


def license_notices(docs: DataFrame, keep: list[str], text_column: str = "text", phrases: dict[str, str] = PHRASES,
                    templates: dict[str, str] | None = None) -> DataFrame:
    """Where each document's text has a license notice.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    A place counts when all mandatory words of a phrase or template stand there
    one after the other, with nothing between them but what the template allows.
    ``templates`` are ``TEMPLATES`` and ``whole_texts()`` unless given.

    Columns: ``kept`` (a struct of the columns in ``keep``), ``n_words`` and
    ``places``: ``label``, ``phrase`` (whether a phrase, not a template, fits),
    ``start`` and ``end`` in words, sorted.  NULL texts have no words.
    """
    automata = [(label, True, TokenAutomaton(text)) for label, text in phrases.items()]
    templates = TEMPLATES | whole_texts() if templates is None else templates
    automata += [(name.split("/")[0], False, TokenAutomaton(text)) for name, text in templates.items()]
    starts: dict[tuple[bytes, bytes], list] = {}
    for automaton in automata:
        for pair in automaton[2].openings():
            starts.setdefault(pair, []).append(automaton)
    known = words_of(pa.array([b" ".join(pair) for pair in starts], pa.binary()), PUNCTUATION, fold_case=True).hash

    def slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return ((first * _PAIR + second) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = np.zeros(1 << _FILTER_BITS, bool)
        opening[slots(known[::2], known[1::2])] = True
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), PUNCTUATION, fold_case=True)
            places: list[list[dict]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(opening[slots(words.hash[:-1], words.hash[1:])]).tolist():
                text = int(np.searchsorted(words.first, i, "right")) - 1
                begin, end = int(words.first[text]), int(words.first[text + 1])
                if i + 1 == end:
                    continue
                pair = words.text(i).lower(), words.text(i + 1).lower()
                for label, phrase, automaton in starts.get(pair, ()):
                    ahead = (words.text(k).lower() for k in range(i, min(end, i + automaton.longest())))
                    if n := automaton.match(ahead):
                        places[text].append({"label": label, "phrase": phrase, "start": i - begin, "end": i - begin + n})
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), pa.array(np.diff(words.first), pa.int64()), pa.array(places, _PLACES)],
                ["kept", "n_words", "places"])

    texts = docs.select(F.struct(*keep).alias("kept"), F.col(text_column).alias("text"))
    kept = texts.schema["kept"].dataType.simpleString()
    return texts.mapInArrow(search, f"kept {kept}, n_words long, "
                                    "places array<struct<label: string, phrase: boolean, start: long, end: long>>")


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))
