"""How two tokenizers cut the same texts: shared borders, overlapping tokens, and which of them usually meet."""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import byte_alphabet, ranges, slices
from strata.sources.shared import stored

BLOCK_BYTES = 1 << 20
# A block is a row of a megabyte or more.  Parquet's writer counts bytes after every hundred rows
# at first, and its reader takes a whole row group at once, so both would hold hundreds of megabytes.
_WIDE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 4}
_SPACE = 0x20
# First bytes of characters that may be white space; no stretch begins before one.
_MAYBE_BLANK = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_DIGESTED = 1 << 16
# How byte-level tokenizers cut a text before they merge bytes.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BLOCK = ("ids array<long>, sizes array<array<long>>, digests array<string>, stretches binary, stretch_ends array<long>, "
          "links binary, link_ends array<long>, pairs array<long>, uses array<long>")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = f"id long, {', '.join(f'{m} long' for m in _MEASURES)}, n_best long, count_sum long, groups_sha256 string"


def galloped(ends: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``ends``, the first place from ``start`` on where ``longer`` isn't less.

    Steps double until they pass the value; a binary search between the last two
    places finishes.  All values take their steps side by side.
    """
    low, step = start - 1, np.ones(len(ends), np.int64)
    going = np.arange(len(ends))
    while len(going):
        going = going[longer[np.minimum(low[going] + step[going], len(longer) - 1)] < ends[going]]
        low[going] += step[going]
        step[going] *= 2
    high = np.minimum(low + step, len(longer) - 1)
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        less = longer[middle] < ends[open_]
        low[open_[less]], high[open_[~less]] = middle[less], middle[~less]
    return high


def overlaps(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last token of ``long`` that each token of ``short`` shares bytes with,
    and whether both lists have a border where it ends.  Both are lists of token ends."""
    last = galloped(short, long, start)
    common = long[last] == short
    return np.concatenate([[0], (last + common)[:-1]]), last, common


class TokenizerPair:
    """A byte-level tokenizer (A) and one of pieces that writes a space as U+2581 (B).

    Neither joins anything across a single space between two characters that are
    no white space, so a text's tokens are those of the stretches between such
    places.  A stretch that occurs many times is encoded once.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        read = json.loads(byte_level)
        special = {token["id"] for token in read["added_tokens"]}  # their strings in a text are ordinary text
        byte_of = byte_alphabet()
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in read["model"]["vocab"].items() if i not in special}
        self.a = Encoding("byte-level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[[*ranks.values()]] = [*map(len, ranks)]
        self.sizes_b = np.array([*map(len, self.bytes_b)])
        self.most = max(len(self.sizes_a), len(self.sizes_b))
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(self.most)]

    def encode_a(self, stretches: list[bytes]) -> np.ndarray:
        """Ids of all stretches, one after the other."""
        ids, start = [], 0
        # One that begins with two spaces would lose its border behind another.
        apart = [k for k, s in enumerate(stretches) if len(s) < 2 or _MAYBE_BLANK[s[1]]]
        for k in [*apart, len(stretches)]:
            ids += self.a.encode_ordinary(b"".join(stretches[start:k]).decode())
            ids += self.a.encode_ordinary(stretches[k].decode()) if k < len(stretches) else []
            start = k + 1
        return np.array(ids, np.int64)

    def encode_b(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches that B spells as they are, and which those are."""
        found = self.b.encode([s[1:].decode() for s in stretches], num_threads=1)  # adds the first space itself
        usable = np.ones(len(stretches), bool)
        if b"".join(self.bytes_b[i] for ids in found for i in ids) != b"".join(stretches):
            usable[:] = [b"".join(map(self.bytes_b.__getitem__, ids)) == s for ids, s in zip(found, stretches)]
        return np.array([i for ids, good in zip(found, usable) if good for i in ids], np.int64), usable


@functools.lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """One for all tasks of a Python worker; each new one would leave some memory behind."""
    return TokenizerPair(byte_level, pieces)


def _stretches(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The stretches of all texts, each text after a space, and the number of each text's."""
    data = np.frombuffer(b"".join(p for t in texts for p in (b" ", t)), np.uint8)
    at = np.cumsum([0, *(1 + len(t) for t in texts)])
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & ~_MAYBE_BLANK[data[2:]]
    cut[at] = True
    cut[at[:-1] + 1] = False
    borders = np.flatnonzero(cut)
    column = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)])
    return column, np.diff(np.searchsorted(borders, at))


def _width(count: int) -> type:
    """The type in which places among ``count`` things are held."""
    return np.uint16 if count <= 1 << 16 else np.int32


def _block(pair: TokenizerPair, ids: list[int | None], texts: list[bytes | None]) -> dict:
    """All that the texts of a block need but the corpus-wide counts, as one row of ``_BLOCK``."""
    count = np.bincount
    filled = np.flatnonzero([bool(t) for t in texts])
    column, per_text = _stretches([texts[i] for i in filled])
    coded = column.dictionary_encode()
    which, known = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    b, usable = pair.encode_b(known)
    place = np.cumsum(usable) - 1  # of a stretch among the usable ones
    known = known if usable.all() else [s for s, good in zip(known, usable) if good]
    a = pair.encode_a(known)
    size = np.array([*map(len, known)], np.int64)
    ends, end_a, end_b = np.cumsum(size), np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    a_drives = len(a) <= len(b)
    short, long = (end_a, end_b) if a_drives else (end_b, end_a)
    of_short, of_long = np.searchsorted(ends, short), np.searchsorted(ends, long)
    first, last, common = overlaps(short, long, np.searchsorted(of_long, np.arange(len(ends)))[of_short])
    times = last - first + 1
    driving, met = np.repeat(np.arange(len(short)), times), ranges(first, times)
    link_a, link_b = (a[driving], b[met]) if a_drives else (a[met], b[driving])
    pairs, link = np.unique(link_a << 32 | link_b, return_inverse=True)
    n_short, n_long = count(of_short, minlength=len(ends)), count(of_long, minlength=len(ends))
    n_links = count(of_short, times, len(ends)).astype(np.int64)
    sizes = np.column_stack([*((n_short, n_long) if a_drives else (n_long, n_short)), count(of_short, common, len(ends)), n_links])

    text_of = np.repeat(filled, per_text)
    good = count(text_of, ~usable[which], len(texts))[text_of] == 0
    text_of, stretch = text_of[good], place[which[good]]
    stretch_ends = np.cumsum(count(text_of, minlength=len(texts)))
    uses = count(link, np.repeat(count(stretch, minlength=len(ends)), n_links), len(pairs)).astype(np.int64)
    return {"ids": ids, "sizes": np.column_stack([count(text_of, s[stretch], len(texts)).astype(np.int64) for s in sizes.T]).tolist(),
            "digests": _digests(_written(pair, a, b, end_a, end_b, ends, short[common]), stretch, stretch_ends),
            "stretches": stretch.astype(_width(len(ends))).tobytes(), "stretch_ends": stretch_ends,
            "links": link.astype(_width(len(pairs))).tobytes(), "link_ends": np.cumsum(n_links), "pairs": pairs, "uses": uses}


def _written(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray,
             ends: np.ndarray, common: np.ndarray) -> list[bytes]:
    """Each stretch's groups as text: ids of A, a bar, ids of B, a semicolon."""
    to_a, to_b = (np.searchsorted(e, common, "right") for e in (end_a, end_b))
    n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    token = np.empty(len(a) + len(b), np.int64)
    token[np.arange(len(a)) + np.repeat(to_b - n_b, n_a)] = a
    token[np.arange(len(b)) + np.repeat(to_a, n_b)] = b
    token[to_a + to_b - n_b - 1] += pair.most
    token[to_a + to_b - 1] += 2 * pair.most
    parts = [*map(pair.written.__getitem__, token.tolist())]
    last = (to_a + to_b)[np.searchsorted(common, ends)].tolist()
    return [b"".join(parts[s:e]) for s, e in zip([0, *last], last)]


def _digests(written: list[bytes], stretch: np.ndarray, ends: np.ndarray) -> list[str]:
    found, start = [], 0
    for end in ends.tolist():
        digest = hashlib.sha256()
        for at in range(start, end, _DIGESTED):
            part = b"".join(map(written.__getitem__, stretch[at:min(end, at + _DIGESTED)].tolist()))
            digest.update(part if at + _DIGESTED < end else part[:-1])
        found.append(digest.hexdigest() if end > start else "")
        start = end
    return found


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block, with the corpus-wide counts of the pairs their links hold."""
    def summed(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]
        return np.diff(sums)

    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            numbers = {name: row[name].values.to_numpy() for name in ("stretch_ends", "link_ends")}
            link, stretch = (np.frombuffer(row[name].as_buffer(), _width(len(row[among].values)))
                             for name, among in (("links", "pairs"), ("stretches", "link_ends")))
            of_pair = {"n_best": np.empty(0, np.int64), "count_sum": np.empty(0, np.int64)}
            if row["judged"].is_valid:
                judged = row["judged"].values
                of_pair = {"n_best": judged.field("best").cast(pa.int64()).to_numpy(), "count_sum": judged.field("n").to_numpy()}
            sums = [summed(summed(values[link] if len(values) else np.zeros(len(link), np.int64), numbers["link_ends"])[stretch],
                           numbers["stretch_ends"]) for values in of_pair.values()]
            sizes = row["sizes"].values.flatten().to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([row["ids"].values, *(pa.array(c) for c in [*sizes.T, *sums]), row["digests"].values],
                                             ["id", *_MEASURES, *of_pair, "groups_sha256"])


def aligned(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text",
            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: how the tokens of two tokenizers match in its text.

    ``byte_level`` is the content of a tokenizer's JSON file (A), ``pieces`` that
    of a model file (B).  Both encode the text after a space.  The bytes where
    tokens of both end cut them into groups; an A and a B token that share bytes
    are linked.  How often two ids are linked in all documents together tells
    usual partners from chance ones.

    Columns: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    to the A id that this B id meets most often, ties included), ``count_sum`` (the
    links' corpus-wide counts, summed) and ``groups_sha256``.  A text that is NULL or
    empty, or that a tokenizer doesn't spell as it is, has no tokens: zeros
    and an empty digest.  Rows that repeat count each time; ids may be NULL.

    Documents are held in blocks of about ``block_bytes`` of text, and a block
    sends each pair of ids once, however many of its documents hold it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level, pieces)
        for batch in slices(batches, "text", block_bytes):
            row = _block(pair, batch.column("id").to_pylist(), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("binary").alias("text"))
    blocks = stored(texts.mapInArrow(encode, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "blocks", _WIDE_ROWS)
    used = F.arrays_zip("pairs", "uses")
    counts = stored(blocks.select(F.explode(used).alias("u")).groupBy(F.col("u.pairs").alias("pair")).agg(F.sum("u.uses").alias("n")), "pairs")
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1).alias("b")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    judged = counts.withColumn("b", b_id).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    back = (blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(judged, "pair")
            .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", "n", "best"))).alias("judged")))
    return blocks.join(stored(back, "judged"), "block", "left").mapInArrow(_scored, ALIGNED).withColumnRenamed("id", id_column)


_SCHEMA = pa.schema([(name, {"array<long>": pa.list_(pa.int64()), "array<array<long>>": pa.list_(pa.list_(pa.int64())),
                             "array<string>": pa.list_(pa.string()), "binary": pa.binary()}[kind])
                     for name, kind in (field.split() for field in _BLOCK.split(", "))])
