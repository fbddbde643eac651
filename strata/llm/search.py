"""Ranked search: the documents that match each of many items best, without scoring them all."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, ranges, slices, words_of
from strata.sources.shared import stored

TOP = 10
ITEM_TERMS = 1 << 20  # terms of the items that are looked for at once
BLOCK_BYTES = 1 << 23
_SCORED = 64  # documents that are scored together once an interval is this short
_AT_ONCE = 8  # intervals of each item that are opened in a round
_CHECKED = 512  # a word this long is compared with a term, not only by hash and length

_INDEX = "ids array<long>, lengths array<long>, terms binary, docs binary, times binary, held array<struct<term: int, n: long>>"
_FOUND = "item int, score long, doc_id long"


class Items(NamedTuple):
    """Items as their distinct terms: item i has those from first[i] to first[i + 1]."""

    ids: list
    texts: list[bytes]   # the terms, each once
    hashes: np.ndarray   # of the terms, sorted
    number: np.ndarray   # the term of each hash
    first: np.ndarray
    terms: np.ndarray
    times: np.ndarray    # how often the item has the term


def _items(rows: list[tuple]) -> Items:
    words = words_of(pa.array([text for _, text in rows], pa.string()), PUNCTUATION, fold_case=True)
    split = words.first.tolist()
    counts = [Counter(words.text(k).lower() for k in range(s, e)) for s, e in zip(split, split[1:])]
    number = {text: n for n, text in enumerate(sorted(set().union(*counts)))}
    hashes = words_of(pa.array([*number], pa.binary()), PUNCTUATION).hash
    order = np.argsort(hashes, kind="stable")
    return Items([i for i, _ in rows], [*number], hashes[order], order, np.cumsum([0, *map(len, counts)]),
                 np.array([number[t] for c in counts for t in c], np.int64), np.array([n for c in counts for n in c.values()], np.int64))


def _item_blocks(items: DataFrame, id_column: str, text_column: str, most: int) -> Iterator[Items]:
    rows, held = [], 0
    for item, text in items.select(F.col(id_column).cast("long"), text_column).toLocalIterator():
        size = len(text or "") // 2 + 1
        if rows and held + size > most:
            yield _items(rows)
            rows, held = [], 0
        rows.append((item, text))
        held += size
    yield _items(rows)


def _postings(items: Items, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms per text; and term, text and times of what the items ask for, sorted."""
    words = words_of(texts, PUNCTUATION, fold_case=True)
    lengths = np.diff(words.first)
    if not len(items.texts) or not len(words.hash):
        return lengths, *(np.empty(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(items.hashes, words.hash), len(items.hashes) - 1)
    at = np.flatnonzero(items.hashes[place] == words.hash)
    term, size = items.number[place[at]], words.end[at] - words.start[at]
    same = size == np.array([*map(len, items.texts)])[term]
    same[[k for k in np.flatnonzero(same & (size >= _CHECKED)) if words.text(at[k]).lower() != items.texts[term[k]]]] = False
    key, times = np.unique(term[same] * len(texts) + words.owner()[at[same]], return_counts=True)
    return lengths, *np.divmod(key, len(texts)), times


class BlockIndex:
    """Posting lists of a block of documents with a sparse table of their maxima.

    Row k of the table has the largest of 2**k postings from each place on, so
    two entries give the maximum of any range.  An entry is the posting's share
    of the score and, below it, a shuffled number of the document: of equal
    shares the table names an arbitrary one, which keeps splits even.
    """

    def __init__(self, n_docs: int, terms: np.ndarray, docs: np.ndarray, shares: np.ndarray):
        self.n_docs, self.docs, self.shares = n_docs, docs, shares
        self.keys = terms * n_docs + docs
        self.doc_of = np.random.default_rng(0).permutation(n_docs)
        number = np.empty(n_docs, np.int64)
        number[self.doc_of] = np.arange(n_docs)
        longest = int(np.unique(terms, return_counts=True)[1].max(initial=1))
        self.table = np.empty((longest.bit_length(), len(docs)), np.int64)
        self.table[0] = shares * n_docs + number[docs]
        for k in range(1, len(self.table)):
            half, before = 1 << k - 1, self.table[k - 1]
            self.table[k] = before
            np.maximum(before[:-half], before[half:], out=self.table[k, :-half])

    def places(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each term's postings of the documents from low to high (exclusive) stand."""
        return np.searchsorted(self.keys, terms * self.n_docs + low), np.searchsorted(self.keys, terms * self.n_docs + high)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest share among the postings from start to end, and its document."""
        k = np.frexp((end - start).astype(float))[1] - 1
        return np.divmod(np.maximum(self.table[k, start], self.table[k, end - (1 << k)]), self.n_docs)


class Best:
    """The best documents of each item so far."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)  # what a document needs to get in
        self.item, self.score, self.doc = (np.empty(0, np.int64),) * 3
        self.unnamed = np.empty(0, bool)

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray, unnamed: np.ndarray) -> None:
        good = score >= self.least[item]
        item, score, doc, unnamed = (np.concatenate([old, new[good]]) for old, new in
                                     [(self.item, item), (self.score, score), (self.doc, doc), (self.unnamed, unnamed)])
        order = np.lexsort((doc, unnamed, -score, item))
        rank = _rank(item[order])
        order, last = order[rank < self.top], order[rank == self.top - 1]
        self.item, self.score, self.doc, self.unnamed = item[order], score[order], doc[order], unnamed[order]
        self.least[item[last]] = score[last]


def _rank(sorted_: np.ndarray) -> np.ndarray:
    """Places within each run of equal values."""
    return np.arange(len(sorted_)) - np.searchsorted(sorted_, sorted_)


def search(index: BlockIndex, items: Items, weights: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, best: Best) -> int:
    """Add the block's best documents of every item to ``best``; returns how many were scored.

    An item's documents are intervals, the most promising first.  The largest
    shares of its terms within an interval, summed, are more than any document
    there can score.  A long interval is split at the document that has the
    largest of them; a short one is scored.  What can't reach the last of the
    best so far is never opened.
    """
    size = np.diff(items.first)
    weight = weights[items.terms] * items.times

    def terms_of(item: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        own = ranges(items.first[item], size[item])
        interval = np.repeat(np.arange(len(item)), size[item])
        start, end = index.places(items.terms[own], low[interval], high[interval])
        some = end > start
        return interval[some], weight[own[some]], start[some], end[some]

    def bounded(item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        interval, factor, start, end = terms_of(item, low, high)
        share, number = index.largest(start, end)
        share *= factor
        bound, most, split = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
        np.add.at(bound, interval, share)
        np.maximum.at(most, interval, share)
        first = share == most[interval]
        split[interval[first]] = index.doc_of[number[first]]
        return np.column_stack([item, low, high, bound, split])

    item, scored = np.flatnonzero(size), 0
    left = bounded(item, np.zeros_like(item), np.full_like(item, index.n_docs))
    while len(left := left[left[:, 3] >= best.least[left[:, 0]]]):
        left = left[np.lexsort((-left[:, 3], left[:, 0]))]
        now = _rank(left[:, 0]) < _AT_ONCE
        opened, left = left[now], left[~now]
        short = opened[:, 2] - opened[:, 1] <= _SCORED
        item, low, high = opened[short, :3].T
        interval, factor, start, end = terms_of(item, low, high)
        posting, factor = ranges(start, end - start), np.repeat(factor, end - start)
        interval = np.repeat(interval, end - start)
        score = np.zeros((len(item), _SCORED), np.int64)
        np.add.at(score, (interval, index.docs[posting] - low[interval]), index.shares[posting] * factor)
        row, at = np.nonzero(score)
        scored += len(row)
        best.add(item[row], score[row, at], ids[low[row] + at], unnamed[low[row] + at])
        item, low, high, _, split = opened[~short].T
        parts = np.column_stack([np.tile(item, 3), np.concatenate([low, split, split + 1]), np.concatenate([split, split + 1, high])])
        left = np.concatenate([left, bounded(*parts[parts[:, 1] < parts[:, 2]].T)])
    return scored


def _indexer(items: Items):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            lengths, term, doc, times = _postings(items, batch.column("text"))
            held, n = np.unique(term, return_counts=True)
            held = pa.StructArray.from_arrays([pa.array(held, pa.int32()), pa.array(n)], ["term", "n"])
            packed = (pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in (term, doc, times))
            rows = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(rows, batch.column("id")), pa.ListArray.from_arrays(rows, pa.array(lengths)),
                                              *packed, pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)],
                                             ["ids", "lengths", "terms", "docs", "times", "held"])
    return index


def _searcher(items: Items, n_docs: int, n_terms: int, weights: np.ndarray, top: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), top)
        for batch in batches:
            for i in range(len(batch)):
                ids, lengths = batch.column("ids")[i].values, batch.column("lengths")[i].values.to_numpy()
                term, doc, times = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int32).astype(np.int64) for c in ("terms", "docs", "times"))
                # Documents of like length lie side by side, so that an interval's largest shares are close to all of its shares.
                order = np.argsort(lengths, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                sort = np.argsort(term * len(ids) + place[doc])
                term, doc, times = term[sort], place[doc[sort]], times[sort]
                measure = 25 + 75 * lengths[order] * n_docs // max(n_terms, 1)
                shares = 1_000_000_000 * times // (1000 * times + 8 * measure[doc])
                unnamed = ids.is_null().to_numpy(zero_copy_only=False)
                search(BlockIndex(len(ids), term, doc, shares), items, weights, ids.fill_null(0).to_numpy()[order], unnamed[order], best)
        yield pa.RecordBatch.from_arrays([pa.array(best.item, pa.int32()), pa.array(best.score), pa.array(best.doc, mask=best.unnamed)],
                                         ["item", "score", "doc_id"])
    return find


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "doc_id", text_column: str = "text",
                   item_id: str = "item_id", item_text: str = "text", item_terms: int = ITEM_TERMS) -> DataFrame:
    """The ``top`` documents that match each item's text best, ranked from 1.

    Terms are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    A term weighs more the fewer documents hold it; a document scores more the
    more often it has the term and the shorter it is.  Integer arithmetic gives
    the same scores wherever they are computed.  Documents without any term
    don't count; equal scores go by id, a NULL id last.  Every row of ``items``
    is ranked on its own, also if its id is NULL or repeats; a document in
    several rows can hold several ranks.

    One pass over the texts keeps the postings of the items' terms, the counts
    come from those, and each task then searches its blocks and reports ``top``
    documents per item.  Items are looked for in lots of ``item_terms`` terms,
    so memory doesn't grow with their number.

    Columns: ``item_id``, ``rank``, ``doc_id``, ``score``.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("binary").alias("text"))
    spark, found = docs.sparkSession, []
    for lot in _item_blocks(items, item_id, item_text, item_terms):
        index = stored(texts.mapInArrow(_indexer(lot), _INDEX), "postings")
        n_docs, n_terms = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(lot.texts), np.int64)
        for term, n in index.select(F.explode("held").alias("h")).groupBy("h.term").agg(F.sum("h.n")).toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        best = index.mapInArrow(_searcher(lot, n_docs, n_terms, weights, top), _FOUND)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ids = spark.createDataFrame([*enumerate(lot.ids)], "item int, item_id long")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(stored(ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score"), "found"))
    return found[0] if len(found) == 1 else spark.read.schema(found[0].schema).parquet(*(p for f in found for p in f.inputFiles()))
