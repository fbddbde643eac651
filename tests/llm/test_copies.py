"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from strata.llm import benchmark, exact, repeats, simhash

from .texts import documents, odd_texts


def test_copy_groups_match_texts(spark):
    rows = odd_texts()
    found = exact.copy_groups(documents(spark, rows), block_chars=100).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((i, best[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})


def test_blocks_that_share_a_digest_stay_apart(spark):
    rows = odd_texts()
    found = exact.copy_groups(documents(spark, rows), block_chars=50, digest=lambda b: F.length(b) % 3).collect()
    assert Counter((r.text_sha256, r.group_size) for r in found) == \
        Counter((hashlib.sha256((t or "").encode()).hexdigest(), Counter(x or "" for _, x in rows)[t or ""]) for _, t in rows)


def test_columns_with_unusual_names_pass_through(spark):
    docs = documents(spark, odd_texts()).withColumns({"_metadata": F.lit("m"), "a.b": F.lit("dot"), "c`d": F.lit("tick")})
    items = spark.createDataFrame([(1, "nothing of this stands in any document here at all")], "item_id long, text string")
    for left in (exact.without_copies(docs), simhash.without_near_copies(docs), benchmark.without_leaks(docs, items)):
        assert left.columns == docs.columns
        assert {tuple(r)[-3:] for r in left.collect()} == {("m", "dot", "tick")}


def test_without_copies_keeps_columns_and_one_row_each(spark):
    docs = documents(spark, odd_texts())
    left = exact.without_copies(docs)
    assert left.columns == docs.columns
    texts = [t or "" for (t,) in left.select("text").collect()]
    assert sorted(texts) == sorted({t or "" for _, t in odd_texts()})
    assert exact.without_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes: list, near) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_match_pairwise_comparison(spark):
    rows = odd_texts()
    long = rows[6][1]
    rows += [(100 + i, long.replace("naïve", f"naïve{i}", 1)) for i in range(8)]  # near copies made up for the test
    found = simhash.near_copies(documents(spark, rows)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    label = components(sorted({p for _, p in prints}), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {c: min((i for i, p in prints if label[p] == c and i is not None), default=None) for c in label.values()}
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == \
        Counter((i, f"{p:016x}", least[label[p]]) for i, p in prints)
    assert sum(r.kept for r in found) == len(least)
    assert simhash.without_near_copies(documents(spark, rows)).count() == len(least)
    assert simhash.near_copies(documents(spark, rows).limit(0)).count() == 0


def test_nearby_segments_share_a_codeword():
    segments = np.random.default_rng(1).integers(0, 1 << 22, 500)
    for bit in range(22):
        for a, b in zip(simhash.codeword_indices(segments), simhash.codeword_indices(segments ^ (1 << bit))):
            assert {*a[a >= 0]} & {*b[b >= 0]}


def test_large_buckets_give_the_links_of_pairwise_comparison():
    r = random.Random(2)
    base = r.getrandbits(64)
    prints = np.array(sorted({base ^ sum(1 << r.randrange(24) for _ in range(3)) for _ in range(900)} | {r.getrandbits(64) for _ in range(50)}),
                      np.uint64)
    keys, owners = simhash.bucket_keys(prints)
    order = np.lexsort((owners, keys))
    a, b = simhash.linked(keys[order], owners[order])
    assert np.unique(keys, return_counts=True)[1].max() > 256 and len(a) < len(prints)
    forest, direct = simhash.Forest(len(prints)), simhash.Forest(len(prints))
    forest.link(np.searchsorted(prints, a), np.searchsorted(prints, b))
    direct.link(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
    assert np.array_equal(forest.root, direct.root)


def plain_repeats(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {k for i in range(len(w) - window + 1) if times[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(3)
    texts = [None, "", "a " * 200, "a " * 120, "b " + "a " * 40 + "c", "a b " * 60]
    for alphabet in (2, 3, 200):
        source = [f"w{r.randrange(alphabet)}" for _ in range(900)]
        for _ in range(30):
            words = []
            for _ in range(r.randrange(1, 6)):
                at = r.randrange(850)
                words += source[at:at + r.randrange(1, 90)] + [f"w{r.randrange(alphabet)}" for _ in range(r.randrange(9))]
            texts.append("\n ".join(words))
    found = {x.doc_id: (x.n_words, x.n_removed, x.kept_text)
             for x in repeats.without_repeats(documents(spark, list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == plain_repeats(texts, 35)


def test_anchors_are_the_same_piece_by_piece():
    r = np.random.default_rng(4)
    names, owner = r.integers(0, 60, 3000).astype(np.uint64) << np.uint64(40), np.repeat([0, 1, 2], [1700, 20, 1280])

    def windows(most):
        return {(int(p), w) for p, a, b in zip(*repeats.anchored(names, owner, 35, most)) for w in range(a, b + 1)}
    assert len(windows(3000)) == 1700 + 1280 - 2 * 34
    assert windows(100) == windows(3000) == windows(35)


def test_long_words_that_differ_are_no_repeats(spark):
    # Made up for the test: the letters' pattern and its opposite, alike in any sum of powers modulo 2**64.
    odd = [bin(i).count("1") % 2 for i in range(4096)]
    words = ["".join("ab"[x ^ turned] for x in odd) for turned in (0, 1)]
    passage = [f"w{i}" for i in range(34)]
    texts = [" ".join([*passage[:20], word, *passage[20:]]) for word in words]
    found = repeats.without_repeats(documents(spark, [*enumerate(texts)])).collect()
    assert [x.n_removed for x in found] == [0, 0]


def test_repeats_of_odd_rows_and_no_rows(spark):
    rows = odd_texts()
    found = repeats.without_repeats(documents(spark, rows)).collect()
    expected = [(i, *e) for (i, _), e in zip(rows, plain_repeats([t for _, t in rows], 35))]
    assert Counter((x.doc_id, x.n_words, x.n_removed, x.kept_text) for x in found) == Counter(expected)
    assert repeats.without_repeats(documents(spark, rows).limit(0)).count() == 0
