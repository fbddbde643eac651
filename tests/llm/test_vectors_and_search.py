"""Near vectors, ranked search and token alignment against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import alignment, jobs, search, vectors
from strata.llm.words import ranges
from strata.sources.shared import stored
from tests.conftest import data_dir

from .test_copies import components
from .texts import documents, odd_texts

ITEM_SCHEMA = "item_id long, text string, rank int"


def plain_links(rows: list[tuple], least: float) -> Counter:
    """(id, links, smallest reachable id) of every row, by comparing all pairs."""
    usable = {n: np.array(v) / np.abs(v).max() for n, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {(a, b) for a in usable for b in usable if a != b
            and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= least}
    label = components([*range(len(rows))], lambda a, b: (a, b) in near)
    ids = {c: min((i for n, (i, _) in enumerate(rows) if label[n] == c and i is not None), default=None) for c in label.values()}
    return Counter((i, sum((n, m) in near for m in usable), ids[label[n]]) for n, (i, _) in enumerate(rows))


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TREE_SIZE", 40)
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 8))
    found = [(centres[k % 12] + r.normal(size=8) * spread).tolist() for k in range(150) for spread in ((0.05, 0.3, 1.0)[k % 3],)]
    # Made up for the test: vectors without a direction, repeated rows and ids, and extreme lengths.
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [None, *[1.0] * 7], [math.inf, *[1.0] * 7], found[0], found[0], [x * 1e200 for x in found[0]]]
    rows = [(i, v) for i, v in enumerate(found)] + [(500 + i, v) for i, v in enumerate(odd)] + [(None, found[3]), (7, found[7]), (None, [-1.0] * 8)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, node int, part string")
    got = vectors.near_vectors(df).collect()
    assert Counter((x.vec_id, x.n_links, x.component_id) for x in got) == plain_links(rows, 0.9)
    assert len({x.component_id for x in got if x.component_id is not None}) + 1 == sum(x.kept for x in got)
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_tight_and_loose_groups_give_all_links():
    r = np.random.default_rng(2)
    base = vectors.unit(r.normal(size=(1, 16)))
    found = vectors.unit(np.concatenate([base + r.normal(size=(300, 16)) * 0.02, base + r.normal(size=(500, 16)) * 0.09, r.normal(size=(100, 16))]))
    trees, names = [], []
    for part in np.array_split(r.permutation(len(found)), 3):
        order, levels = vectors.CoverTree.order(found[part])
        trees.append(vectors.CoverTree(found[part][order], levels))
        names.append(part[order])
        assert all((reach <= radius + 1e-6).all() for reach, radius in zip(trees[-1].reach, vectors._RADII))
    walk = vectors.Traversal(trees, 0.9)
    for i in range(3):
        for k in range(i, 3):
            walk.compare(i, k)
    assert np.array_equal(walk.links, (found @ found.T >= 0.9).sum(1)[np.concatenate(names)] - 1)


def plain_ranking(texts: list[tuple], items: list[tuple], top: int) -> Counter:
    def terms(text: str | None) -> list[str]:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    split = [(i, Counter(terms(t))) for i, t in texts]
    total = sum(c.total() for _, c in split)
    count = sum(bool(c) for _, c in split)
    held = Counter(t for _, c in split for t in c)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in held.items()}
    out = Counter()
    for item, text in items:
        scores = []
        for i, c in split:
            m = 25 + 75 * c.total() * count // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores += [(-score, i is None, i)] if score > 0 else []
        out.update((item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1))
    return out


@pytest.mark.parametrize("item_terms", [1 << 20, 30])
def test_ranked_documents_match_full_scoring(spark, item_terms):
    r = random.Random(4)
    words = ["the", "of", "Été", "naïve", "x1", "b", "end", "ß", "日本", "run", *(f"w{i}" for i in range(60))]
    texts = odd_texts() + [(100 + i, " ".join(r.choices(words, k=r.randrange(1, 120)))) for i in range(400)]
    texts += [(900, "z" * 3000), (901, "z" * 2999 + "y")]
    items = [(1, "the end of the naïve run"), (2, None), (3, "unheard, of!"), (3, "W1 w2 w3 w1"), (None, "日本 ß"), (5, " ".join(words)), (6, "z" * 3000)]
    wanted = spark.createDataFrame([(*x, 1) for x in items], ITEM_SCHEMA)
    found = search.best_documents(documents(spark, texts), wanted, top=7, item_terms=item_terms).collect()
    assert Counter(map(tuple, found)) == plain_ranking(texts, items, 7)
    assert search.best_documents(documents(spark, texts).limit(0), wanted).count() == 0
    assert search.best_documents(documents(spark, texts), wanted.limit(0)).count() == 0


def test_search_opens_few_intervals():
    r = np.random.default_rng(3)
    n = 5000
    shares = r.integers(1, 1000, n)
    shares[[17, 3000]] = 900_000, 800_000
    index = search.BlockIndex(n, np.zeros(n, np.int64), np.arange(n), shares)
    items = search.Items([1], [b"a"], np.zeros(1, np.uint64), np.zeros(1, np.int64), np.array([0, 1]), np.zeros(1, np.int64), np.ones(1, np.int64))
    best = search.Best(1, 2)
    scored = search.search(index, items, np.array([5]), np.arange(n), np.zeros(n, bool), best)
    assert best.doc.tolist() == [17, 3000] and scored < n / 4


class PlainAlignment:
    """Encodes whole texts and walks through both lists of tokens side by side."""

    def __init__(self):
        folder = Path(os.environ["TOKENIZER_DIR"])
        self.files = (folder / jobs.BYTE_LEVEL).read_text(), (folder / jobs.PIECES).read_bytes()
        self.a = Tokenizer.from_str(self.files[0])
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=self.files[1])

    def tokens(self, text: str) -> tuple[list, list]:
        """(id, end in bytes) of all tokens; none where B doesn't spell the text as it is."""
        whole = " " + text
        found = self.a.encode(whole, add_special_tokens=False)
        letters = np.cumsum([0, *(len(c.encode()) for c in whole)]).tolist()
        pieces = [self.b.id_to_piece(i) for i in self.b.encode(text)]
        spelled = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if b"".join(spelled) != whole.encode():
            return [], []
        ends = np.cumsum([*map(len, spelled)]).tolist()
        return self._byte_ends(found, letters), [*zip(self.b.encode(text), ends)]

    def _byte_ends(self, found, letters: list[int]) -> list:
        # A token that ends inside a character has the character's end for its offset, so count bytes of the token itself.
        out, end = [], 0
        for i, token in zip(found.ids, found.tokens):
            end += len(token)  # one printable character stands for each byte
            out.append((i, end))
        assert end == letters[-1]
        return out

    def __call__(self, texts: list[tuple]) -> Counter:
        links, rows = Counter(), []
        for i, text in texts:
            a, b = self.tokens(text) if text else ([], [])
            own, groups, x, y, group = [], [], 0, 0, ([], [])
            while x < len(a):
                own.append((a[x][0], b[y][0]))
                end_a, end_b = a[x][1], b[y][1]
                if end_a <= end_b:
                    group[0].append(str(a[x][0]))
                    x += 1
                if end_b <= end_a:
                    group[1].append(str(b[y][0]))
                    y += 1
                if end_a == end_b:
                    groups.append("|".join(map(",".join, group)))
                    group = ([], [])
            links.update(own)
            rows.append((i, len(a), len(b), groups, own))
        most = Counter()
        for (_, b), n in links.items():
            most[b] = max(most[b], n)
        return Counter((i, n_a, n_b, len(groups), len(own), sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own),
                        hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, own in rows)


def test_wide_rows_are_stored_in_small_groups(spark):
    wide = spark.range(0, 48, 1, 1).select(F.randstr(F.lit(1 << 20), F.lit(7)).cast("binary").alias("links"))
    file = unquote(urlparse(stored(wide, "wide", alignment._WIDE_ROWS).inputFiles()[0]).path)
    groups = pq.ParquetFile(file).metadata
    assert groups.num_rows == 48
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 24 << 20


def test_alignment_matches_whole_texts(spark):
    plain = PlainAlignment()
    texts = odd_texts() + [(200 + n, t) for n, t in enumerate([
        "a  b", "a ", " a", "   ", "x \n y\t\tz", "▁x and more", "can't <|endoftext|> <s> don't", "  　x  y", "🤷🏽‍♀️ né́e ", "\x00\x07"])]
    texts += spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").limit(60).collect()
    found = alignment.aligned(documents(spark, texts), *plain.files, block_bytes=20_000).collect()
    assert Counter(map(tuple, found)) == plain([tuple(t) for t in texts])
    assert alignment.aligned(documents(spark, texts).limit(0), *plain.files).count() == 0


def test_galloping_finds_the_first_value_not_less():
    r = np.random.default_rng(5)
    longer = np.sort(r.choice(10_000, 3000, replace=False))
    ends = np.sort(r.choice(longer[-1], 500))
    assert np.array_equal(alignment.galloped(ends, longer, np.zeros(500, np.int64)), np.searchsorted(longer, ends))
    assert ranges(np.array([4, 9]), np.array([3, 2])).tolist() == [4, 5, 6, 9, 10]


def test_jobs_return_their_columns(spark):
    root = data_dir("sf0.001")
    found = {job: job(spark, root) for job in (jobs.aligned_tokenizers, jobs.benchmark_matches, jobs.near_embeddings)}
    assert [df.columns for df in found.values()] == [
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
        ["item_id", "rank", "doc_id", "score"], ["vec_id", "n_links", "component_id", "kept"]]
    assert found[jobs.aligned_tokenizers].count() == spark.read.parquet(f"{root}/documents.parquet").count()
