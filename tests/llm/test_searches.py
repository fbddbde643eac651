"""Benchmark passages, license notices, secrets and toxicity."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import benchmark, licenses, secrets, toxicity

from .texts import documents, odd_texts


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [100_000, 20])
def test_leaks_match_brute_force(spark, block_words):
    r = random.Random(4)
    texts = odd_texts()
    items = [(i, " ".join(r.choices(["the", "of", "Été", "x1", "run", "End"], k=r.choice([0, 3, 7, 12, 30])))) for i in range(12)]
    items += [(None, "naïve x1 the run"), (3, None), (99, texts[6][1][200:330])]
    texts += [(300 + n, f"some words, {t.upper() if n % 2 else t}; and more") for n, (_, t) in enumerate(items) if t]
    found = benchmark.leaked_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                      ["doc_id"], block_words=block_words).collect()
    expected = Counter()
    for i, text in texts:
        own, hit, seen = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    seen.add(item)
        expected[i, len(own), len(hit), tuple(sorted(seen - {None}))] += 1
    assert Counter((x.kept.doc_id, x.n_words, sum(s.end - s.start for s in x.spans), tuple(x["items"])) for x in found) == expected


def test_leaks_are_cut_out_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    clean = "Nothing here is shared with it, " * 5
    docs = documents(spark, [(1, f"{clean}({passage}), {clean}"), (2, clean), (3, passage), (4, None), (5, "")])
    left = benchmark.without_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert {x.doc_id: x.text for x in left.collect()} == {1: f"{clean}(), {clean}", 2: clean, 4: None, 5: ""}
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark.without_leaks(docs, none).count() == 5


def test_template_parts():
    fits = licenses.TokenAutomaton("granted under <<optional>>the terms of<<end>> license <<var [0-9]+*2>> only").match
    assert fits(b"granted under license 2 only now".split()) == 5
    assert fits(b"granted under the terms of license 2 0 only".split()) == 9
    assert fits(b"granted under the license 2 only".split()) == 0
    assert fits(b"granted under license two only".split()) == 0
    with pytest.raises(ValueError):
        licenses.TokenAutomaton("a <<optional>> b")


def test_license_notices(spark):
    mit = re.sub("<<.*?>>", "", licenses.TEMPLATES["mit"])
    texts = [(1, "Released under the MIT License. Also under the mit-license!"), (2, "Licensed under CC BY-NC 4.0."),
             (3, "This work is licensed under the GNU General Public License, version 3."), (4, mit), (5, mit.replace("free", "for")),
             (6, "under the"), (7, "mit license"), (8, None)]
    found = {x.kept.doc_id: (x.n_words, [(p.label, p.phrase, p.start) for p in x.places])
             for x in licenses.license_notices(documents(spark, texts), ["doc_id"]).collect()}
    assert found[1] == (10, [("mit", True, 1), ("mit", True, 6)])
    assert sorted(found[2][1]) == [("cc-by-nc", False, 0), ("cc-by-nc", True, 2)]
    assert found[3][1] == [("gpl", False, 0), ("gpl", False, 3)]
    assert found[4][1] == [("mit", False, 0)] and found[5][1] == found[6][1] == found[7][1] == []
    assert found[8] == (0, [])


# Published notices; holders are made up for the test.
GNU_HEADER = """
 * This program is free software{colon} you can redistribute it and/or modify
 * it under the terms of the GNU {name} as published by
 * the Free Software Foundation{comma} either version {version} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name} for more details.
 *
 * You should have received a copy of the GNU {name}
 * along with this program{end}"""
STREET = """; if not, write to the Free Software Foundation, Inc.,
 * 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"""
BSD = """Copyright (c) 2019, Jo Doe and the Example Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
   in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
   from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
PUBLISHED = [
    ("gpl", GNU_HEADER.format(name="General Public License", colon=":", comma=",", version=3,
                              end=".  If not, see <https://www.gnu.org/licenses/>.")),
    ("gpl", GNU_HEADER.format(name="General Public License", colon=";", comma=";", version=2, end=STREET)),
    ("lgpl", GNU_HEADER.format(name="Lesser General Public License", colon=";", comma=";", version="2.1", end=STREET)
     .replace("program", "library")),
    ("agpl", GNU_HEADER.format(name="Affero General Public License", colon=":", comma=",", version=3,
                               end=".  If not, see <https://www.gnu.org/licenses/>.")),
    ("bsd", BSD), ("bsd", BSD.replace(BSD[BSD.index("3. Neither"):BSD.index("THIS SOFTWARE IS")], "")),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]


def test_published_notices_and_whole_texts(spark):
    whole = [(name.split("/")[0], text) for name, text in sorted(licenses.whole_texts().items())]
    assert [label for label, _ in whole] == ["gpl", "gpl", "gpl", "lgpl", "lgpl", "lgpl", "mpl", "mpl"]
    # As published: an address in place of each replaceable part.
    whole = [(label, re.sub("<<(optional|end)>>", " ", re.sub("<<var .*?>>", "https", text))) for label, text in whole]
    texts = PUBLISHED + whole
    found = {x.kept.doc_id: x for x in licenses.license_notices(documents(spark, [(i, t) for i, (_, t) in enumerate(texts)]),
                                                                ["doc_id"]).collect()}
    for i, (label, text) in enumerate(texts):
        longest = max(found[i].places, key=lambda p: p.end - p.start)
        assert (longest.label, longest.start, longest.end) == (label, 0, found[i].n_words), text[:200]
    assert all({p.label for p in found[i].places} == {label} for i, (label, _) in enumerate(PUBLISHED))


def test_altered_conditions_are_no_license(spark):
    # Conditions changed for the test: each takes a mandatory "not" or clause away.
    forbidding = BSD.replace("Neither the name", "The name").replace("may be used to endorse", "may not be used to endorse")
    texts = [BSD, forbidding, BSD.replace("Neither the name", "The name"), BSD.replace("Redistributions in binary form must", "Binaries may")]
    found = {x.kept.doc_id: x for x in licenses.license_notices(documents(spark, [*enumerate(texts)]), ["doc_id"]).collect()}
    reach = [max((p.end - p.start for p in found[i].places if p.label == "bsd"), default=0) / found[i].n_words for i in range(4)]
    assert reach[:2] == [1, 1] and 0 < reach[2] < 0.7 and reach[3] == 0


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    own, copied = "q7Zx91LmKp02VbNc44Ty", "example0KEY1for2docs3"
    texts = [(1, f'é PASSWORD = "{own}" and token=ab secret=token :abcdefgh'), (2, "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15),
             (3, "0123456789abcdef01234567"), (None, None), (3, ""), *((10 + i, f"see {copied}") for i in range(9))]
    found = secrets.secret_spans(documents(spark, texts)).collect()
    spans = {x.doc_id: [(s.kind, s.start, s.end) for s in x.spans] for x in found if x.spans}
    assert spans == {1: [("assign", 2, 34), ("live", 14, 34)], 2: [("access", 0, 20)], 3: [("hex", 0, 24), ("live", 0, 24)]}
    assert len(found) == len(texts)
    assert [x.n_copied for x in found if (x.doc_id or 0) >= 10] == [1] * 9


def test_owners_of_every_value_are_counted(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "EXAMPLE9" * 2
    rows = [(i, "password=changeme1", f"s{i}") for i in range(5)]
    rows += [(10, "password: 'tr0ub4dor' ", "s1"), (11, "passwd=tr0ub4dor", "s1"), (12, f"{key} api_key={key}", "s2"), (13, key, None)]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    judged = {x.doc_id: [(s.kind, s.copied, s.repositories, s.owners) for s in x.judged if s.kind != "live"] for x in found}
    assert judged == {**{i: [("assign", True, 5, 5)] for i in range(5)}, 10: [("assign", False, 2, 1)], 11: [("assign", False, 2, 1)],
                      12: [("access", False, 2, 2), ("assign", False, 2, 2), ("access", False, 2, 2)], 13: [("access", False, 2, 2)]}
    assert all([s.kind for s in x.spans] == ["assign"] and x.n_copied == 1 for x in found if x.doc_id < 5)
    assert all(x.n_copied == 0 for x in found if x.doc_id >= 10)


def test_links_paths_and_names_are_no_credentials(spark):
    # All links and credentials here are made up for the test.
    key, mixed = "q7Zx91LmKp02VbNc44Ty", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    clean = ["See example.org/2024/05/how-to-cook-rice for more.", "https://www.example.org/2024/05/12/ten-ways-to-cook-rice/",
             "2024/05/how-to-cook-rice-in-10-minutes", "/usr/lib/python3/site-packages/utf8/base64/x86_64/mp3",
             "a state-of-the-art-2024-washing-machine", "getElementById2fromTheDocument", f"https://example.org/watch/{key}/1?list={key}",
             f"(example.org:8080/{key})", "IMG_20240512_123456789_Holiday"]
    held = [(f"uses {key} here", 5), (f"{mixed}.", 0), (f"https://{key}@example.org/how-to", 8),
            (f"https://example.org/map?v=3&key={key}", 32), (f"example.org/a-b {key}", 16)]
    texts = clean + [t for t, _ in held]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {x.doc_id: [(s.kind, s.start) for s in x.judged if s.kind == "live"] for x in secrets.secret_spans(docs).collect()}
    assert {t: found[i] for i, t in enumerate(texts)} == {**{t: [] for t in clean}, **{t: [("live", at)] for t, at in held}}


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(5)
    texts, labels = [], []
    for i in range(1500):
        toxic = r.random() < 0.3
        own = [f"w{r.randrange(300)}" for _ in range(r.randrange(5, 60))] + ["vile", "fool"] * toxic
        r.shuffle(own)
        texts.append((i, " ".join(own)))
        labels.append((i, int(toxic)))
    docs = documents(spark, [*texts, (None, None), (7, "")])
    label = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.trained_weights(docs, label, F.col("doc_id") % 5 != 0)
    assert len(model[0]) < 100
    scores = {x.doc_id: x.score for x in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()}
    held = [(scores[i] >= 0.5) == bool(y) for i, y in labels if i % 5 == 0]
    assert sum(held) / len(held) > 0.95 and 0 <= scores[None] < 0.5
    assert toxicity.without_toxic(docs, label.limit(0)).count() == docs.count()
