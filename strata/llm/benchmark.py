"""Passages of benchmark items in training documents, found with a suffix automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row
from strata.llm.words import PUNCTUATION, Words, slices, words_of
from strata.sources.shared import stored

WINDOW = 10
AUTOMATON_WORDS = 100_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FILTER_BITS = 22
_PAIR = np.uint64(0x9FB21C651E98DF25)
_MATCHES = "row struct<file: long, at: long>, spans array<struct<start: long, end: long>>, items array<long>"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class ItemAutomaton:
    """The word sequences of all substrings of some items, as a generalised suffix automaton.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Items by the state that stands for one of their windows, and the lengths of those windows.
        self.ends: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            n = min(window, len(words))
            for end, (state, length) in enumerate(self.longest(words)):
                if n and length >= n and end + 1 >= n:
                    self.ends[self._suffix(state, n)][n].add(item)
        self.ends = {state: dict(found) for state, found in self.ends.items()}
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=0)
        self._prepare_filter([words for _, words in items])

    def _add(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of ``state``'s string with ``word`` added, which occurs already."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        twin = self._add(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = twin
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a string that ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def longest(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, the longest match that ends there: its state and length."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def windows(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """Every place where a window stands in ``words``: start, end, its items."""
        for end, (state, length) in enumerate(self.longest(words), 1):
            while state > 0:
                for n, items in self.ends.get(state, {}).items():
                    if n <= length:
                        yield end - n, end, items
                state = self.link[state]

    def _prepare_filter(self, items: list[list[bytes]]) -> None:
        """Bits for the words or, if every window has two, the word pairs of the items."""
        joined = words_of(pa.array([b" ".join(words) for words in items], pa.binary()), PUNCTUATION, fold_case=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._slots(joined.hash)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        if self.shortest > 1:
            hashes = hashes[:-1] * _PAIR + hashes[1:]
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def stretches(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words, long enough for a window, whose words (or pairs) all occur in items."""
        if not self.shortest or not len(hashes):
            return
        known = np.zeros(len(hashes) + 1, np.int8)
        slots = self._slots(hashes)
        known[1:len(slots) + 1] = self.seen[slots]
        step = np.diff(known, append=0)
        pairs = int(self.shortest > 1)
        start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1) + pairs
        long = end - start >= self.shortest
        yield from zip(start[long].tolist(), end[long].tolist())


def _automata(items: DataFrame, id_column: str, text_column: str, window: int, most: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of items, each of about ``most`` words at the most."""
    block, held = [], 0
    for item, text in items.select(id_column, text_column).toLocalIterator():
        words = _WORD.findall((text or "").encode().lower())
        if held and held + len(words) > most:
            yield ItemAutomaton(block, window)
            block, held = [], 0
        block.append((item, words))
        held += len(words)
    yield ItemAutomaton(block, window)


def _without(words: Words, text: int, hit: np.ndarray) -> str:
    """A text without its ``hit`` words and what stands between them."""
    first, at, parts = words.first[text], words.at[text], []
    for start, end in _runs(hit):
        parts.append(words.data[at:words.start[first + start]].tobytes())
        at = words.end[first + end - 1]
    return b"".join([*parts, words.data[at:words.at[text + 1]].tobytes()]).decode()


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [tuple(run) for run in edges.reshape(-1, 2).tolist()]


def _found(words: Words, automaton: ItemAutomaton) -> tuple[dict[int, np.ndarray], dict[int, set]]:
    """By text: its words inside windows, and the items of these windows."""
    hits, items = {}, defaultdict(set)
    for start, end in automaton.stretches(words.hash):
        text = int(np.searchsorted(words.first, start, "right")) - 1
        while start < end:  # a stretch may run on into the next texts
            stop = min(end, int(words.first[text + 1]))
            for a, b, found in automaton.windows([words.text(k).lower() for k in range(start, stop)]):
                hit = hits.setdefault(text, np.zeros(words.first[text + 1] - words.first[text], bool))
                offset = start - words.first[text]
                hit[offset + a:offset + b] = True
                items[text] |= found - {None}
            start, text = max(start, stop), text + 1
    return hits, items


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def leaked_passages(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW, text_column: str = "text",
                    item_id: str = "item_id", item_text: str = "text", block_words: int = AUTOMATON_WORDS) -> DataFrame:
    """What each document's text has of the benchmark ``items``.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    The items are taken in blocks of at most ``block_words`` words (or one longer
    item).  For each block, the documents are streamed once through its suffix
    automaton, wherever pairs of the items' words follow each other for long
    enough to hold a window, and what is found is stored.  So there is one
    automaton at a time, however many items there are.

    Columns: ``kept`` (a struct of the columns in ``keep``), ``n_words``,
    ``spans`` (runs of words inside windows, as start and end), ``items`` (ids
    of the items whose windows occur, sorted) and ``clean_text`` (the text
    without those words; NULL if nothing was found).  NULL texts have no words.
    Windows of items without an id count, but those items aren't listed.
    """
    docs = scanned(docs)
    texts = with_row(docs, quoted(text_column).alias("text"))
    blocks = [stored(texts.mapInArrow(_searcher(automaton), _MATCHES), "matches")
              for automaton in _automata(items, item_id, item_text, window, block_words)]
    matches = (reduce(DataFrame.unionAll, blocks).groupBy("row")
               .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")))
    whole = with_row(docs, F.struct(*map(quoted, keep)).alias("kept"), quoted(text_column).alias("text"))
    joined = whole.join(stored(matches, "matches"), "row", "left").select("kept", "text", "spans", "items")
    made = joined.select("kept", "text", F.lit(0).cast("long").alias("n_words"), "spans",
                         F.array_sort(F.array_distinct(F.coalesce("items", F.array().cast("array<long>")))).alias("items"),
                         F.lit(None).cast("string").alias("clean_text"))
    return made.mapInArrow(_cleaned, made.schema).drop("text")


def _searcher(automaton: ItemAutomaton):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hits, items = _found(words_of(batch.column("text"), PUNCTUATION, fold_case=True), automaton)
            spans = [[{"start": a, "end": b} for a, b in _runs(hit)] for hit in hits.values()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array([*hits], pa.int64())), pa.array(spans, _SPANS),
                 pa.array([sorted(items[text]) for text in hits], pa.list_(pa.int64()))], ["row", "spans", "items"])
    return search


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words, join the spans of all blocks and cut them out of the texts."""
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), PUNCTUATION, fold_case=True)
        spans, clean = batch.column("spans").to_pylist(), [None] * len(batch)
        for i, known in enumerate(spans):
            if known:
                hit = np.zeros(words.first[i + 1] - words.first[i], bool)
                for span in known:
                    hit[span["start"]:span["end"]] = True
                spans[i] = [{"start": a, "end": b} for a, b in _runs(hit)]
                clean[i] = _without(words, i, hit)
        made = {"n_words": np.diff(words.first), "spans": [s or [] for s in spans], "clean_text": clean}
        yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name)
                                          for f in batch.schema], schema=batch.schema)


def without_leaks(docs: DataFrame, items: DataFrame, most_coverage: float = 0.5, text_column: str = "text", **options) -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts.

    A document that has more than ``most_coverage`` of its words in such
    passages goes as a whole.  Other columns stay as they are.
    """
    found = leaked_passages(docs, items, docs.columns, text_column=text_column, **options)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    left = found.where(hit <= F.col("n_words") * most_coverage)
    return left.select(*(F.coalesce("clean_text", F.col("kept").getField(c)).alias(c) if c == text_column
                         else F.col("kept").getField(c).alias(c) for c in docs.columns))
