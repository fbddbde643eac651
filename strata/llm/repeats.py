"""Long passages that repeat within or across documents, found by anchors that equal windows share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row
from strata.llm.words import SPACES, mixed, range_hashes, slices, words_of
from strata.sources.shared import stored

WINDOW = 35
# A symbol's name and borders depend on no words further from its start than these.
_BEFORE, _AFTER = 4, 8
_RUN, _PAIR, _CHECK = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB), np.uint64(0x8EBC6AF09C88C6E3)
_PLACE_BITS = np.uint64(26)
_MOST_WORDS = 1 << 26
_ROW = "row struct<file: long, at: long>"


def symbols(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the symbols after a round on runs and one on pairs.

    Two equal words in a row get one name; a longer run, whose ends a window may
    not see, stays as it is.  Then one bit of each name splits the names in two
    halves, and a name of the first half joins a following one of the second.
    What becomes of a word depends on its neighbours alone, so equal passages
    get equal symbols but for their edges.
    """
    equal = np.zeros(len(names) + 1, bool)
    equal[1:-1] = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    twice = equal[1:-1] & ~equal[:-2] & ~equal[2:]
    at = np.flatnonzero(~np.append(False, twice)) if len(names) else np.empty(0, np.int64)
    named = names.copy()
    named[:-1][twice] = mixed(names[:-1][twice] * _RUN)
    named = named[at]
    right = (named >> np.uint64(63)).astype(bool)
    joined = ~right[:-1] & right[1:] & (owner[at[1:]] == owner[at[:-1]])
    named[:-1][joined] = mixed(named[:-1][joined] * _PAIR + named[1:][joined])
    left = ~np.append(False, joined) if len(at) else np.empty(0, bool)
    return at[left], named[left]


def anchored(names: np.ndarray, owner: np.ndarray, window: int, most: int = _MOST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least symbol inside each window: (its place, first and last window that has it).

    Only symbols that the window's own words determine count, so equal windows
    choose alike wherever they stand, and more than ``most`` words can be looked
    at piece by piece.
    """
    found = [_anchored(names[at:at + most], owner[at:at + most], window, at) for at in range(0, max(1, len(names)), most - window + 1)]
    return tuple(np.concatenate(column) for column in zip(*found))


def _anchored(names: np.ndarray, owner: np.ndarray, window: int, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(names)
    if n < window:
        return (np.empty(0, np.int64),) * 3
    at, symbol = symbols(names, owner)
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    least[at] = mixed(symbol) >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64)
    width, done = window - _BEFORE - _AFTER + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    starts = np.flatnonzero(owner[:n - window + 1] == owner[window - 1:])
    place = (least[starts + _BEFORE] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = starts[np.append(first[1:], len(starts)) - 1] if len(first) else starts
    return place[first] + offset, starts[first] + offset, last + offset


def _anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), SPACES)
            place, first, last = anchored(words.hash, words.owner(), window)
            text = np.searchsorted(words.first, place, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)),
                 pa.array(range_hashes(words.hash, place - _BEFORE, place + _AFTER).view(np.int64)),
                 pa.array(range_hashes(words.hash, first, last + window).view(np.int64)),
                 pa.array((first - words.first[text]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                ["row", "symbol", "span", "first", "n"])
    return find


def _windows(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), SPACES)
            probes = batch.column("probes")
            text = np.repeat(np.arange(len(batch)), probes.value_lengths().to_numpy())
            first, n, known = (c.to_numpy(zero_copy_only=False) for c in probes.flatten().flatten())
            probe = np.repeat(np.arange(len(n)), n)
            start = first[probe] + np.arange(len(probe)) - np.repeat(np.cumsum(n) - n, n)
            begin = start + words.first[text[probe]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text[probe])), pa.array(start.astype(np.int32)), pa.array(known[probe]),
                 pa.array(range_hashes(words.hash, begin, begin + window).view(np.int64)),
                 pa.array(range_hashes(mixed(words.hash ^ _CHECK), begin, begin + window).view(np.int64))],
                ["row", "start", "known", "hash", "check"])
    return find


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(words))
            if runs.is_valid:
                stays = np.ones(len(words), bool)
                for run in runs.as_py():
                    stays[run["start"]:run["end"]] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["row", "id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the passages of ``window`` words or more that stand elsewhere too.

    Words are parted by ASCII white space.  A word goes if a window of
    ``window`` words that covers it also starts at another place, in this
    document or any other.  All copies of a passage go.

    A task names runs and pairs of words by hashes, so all tasks agree on names
    without exchanging them, and keeps one symbol for each stretch of windows.
    Symbols that occur once in the corpus rule their windows out.  Where the
    whole stretch around a symbol occurs twice, all its windows do.  Only where
    stretches differ are single windows compared, each distinct stretch once.

    Columns: ``row``, the id, ``n_words``, ``n_removed`` and ``kept_text`` (the
    words that stay, with one space between).  NULL texts have no words.
    """
    docs = scanned(docs)
    texts = with_row(docs, F.col(text_column).cast("binary").alias("text"))
    anchors = stored(texts.mapInArrow(_anchors(window), f"{_ROW}, symbol long, span long, first int, n int"), "anchors")
    shared = stored(anchors.groupBy("symbol").agg(F.count("*").alias("times")).where("times > 1").select("symbol"), "symbols")
    anchors = stored(anchors.join(shared, "symbol"), "shared")

    spans = stored(anchors.groupBy("symbol", "span").agg(F.count("*").alias("times"), F.min(F.struct("row", "first", "n")).alias("one")), "spans")
    differing = stored(spans.groupBy("symbol").agg(F.count("*").alias("spans")).where("spans > 1").select("symbol"), "differing")
    probes = (spans.join(differing, "symbol").groupBy("one.row")
              .agg(F.collect_list(F.struct("one.first", "one.n", (F.col("times") > 1).alias("known"))).alias("probes")))
    windows = stored(texts.join(probes, "row").select("row", "text", "probes")
                     .mapInArrow(_windows(window), f"{_ROW}, start int, known boolean, hash long, check long"), "windows")
    twice = stored(windows.groupBy("hash", "check").agg(F.count("*").alias("times")).where("times > 1").drop("times"), "repeated")

    single = windows.where("not known").join(twice, ["hash", "check"]).select("row", "start", (F.col("start") + window).alias("end"))
    whole = (anchors.join(spans.where("times > 1").select("symbol", "span"), ["symbol", "span"])
             .select("row", F.col("first").alias("start"), (F.col("first") + F.col("n") + window - 1).alias("end")))
    runs = whole.union(single).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    texts = with_row(docs, F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return (texts.join(stored(runs, "runs"), "row", "left").select("row", "id", "text", "runs")
            .mapInArrow(_cleaned, f"{_ROW}, id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_column))
