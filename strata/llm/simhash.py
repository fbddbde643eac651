"""Near copies of documents: SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row, without_rows
from strata.operators.components import connected_components
from strata.sources.shared import stored

SHINGLE, SEED = 3, 42
MOST_BITS = 2
_SEGMENTS = (0, 22), (22, 21), (43, 21)  # first bit and length
_COMPARED = 256


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is in more than half of the hashes of the word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


@functools.lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the 23-bit Golay code: the remainder of each 23-bit word's halves, the
    error that each remainder stands for, and the codewords 4 bits from it.

    Every word is within 3 bits of exactly one codeword.
    """
    generator = 0b110001110101

    def remainder(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= generator << bit - 11
        return x

    remainders = np.zeros((2, 4096), np.int64)
    for bit in range(23):
        half, at = divmod(bit, 12)
        remainders[half, 1 << at:2 << at] = remainders[half, :1 << at] ^ remainder(1 << bit)
    words = [m << 11 ^ remainder(m << 11) for m in range(4096)]
    light = [w for w in words if w.bit_count() == 7]
    errors, near = np.zeros(2048, np.int64), np.full((2048, 5), -1)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error
            if weight == 3:
                near[remainder(error)] = [w for w in light if w & error == error]
    return remainders, errors, near


def codeword_indices(segments: np.ndarray) -> np.ndarray:
    """Indices of codewords near each segment (-1: none more), six columns.
    Segments that differ in one bit have one in common."""
    remainders, errors, near = _golay()
    left = remainders[0, segments & 4095] ^ remainders[1, segments >> 12]
    word = segments ^ errors[left]
    others = near[left]
    return np.column_stack([word >> 11, np.where(others < 0, -1, (word[:, None] ^ others) >> 11)])


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the fingerprint of each.

    Of three segments, two bits of difference leave one untouched and the next
    one with one error at most, or the roles go round.  A key is one segment as
    it is and a codeword near the next one, so linked fingerprints share a key.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in _SEGMENTS]
    keys, owners = [], []
    for i, exact in enumerate(parts):
        index = codeword_indices(parts[(i + 1) % 3])
        key = np.int64(i) << 34 | exact[:, None] << 12 | index
        keys.append(key[index >= 0])
        owners.append(np.broadcast_to(prints[:, None], index.shape)[index >= 0])
    return np.concatenate(keys), np.concatenate(owners)


class Forest:
    """Groups of 0 to n - 1 that grow by links; each is named by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(self.root, b, a)
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def linked(keys: np.ndarray, prints: np.ndarray, most_bits: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``most_bits`` in each bucket, fewer than fingerprints.

    Rows come sorted by key, then fingerprint.  In a bucket of up to ``_COMPARED``
    the fingerprints are compared; in a larger one each looks up those it can
    become by changing bits, so the work grows with the rows, not their pairs.
    """
    nodes, at = np.unique(prints, return_inverse=True)
    forest = Forest(len(nodes))
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    size = np.diff(np.append(first, len(keys)))
    left = np.flatnonzero(np.repeat((size > 1) & (size <= _COMPARED), size))
    for step in range(1, _COMPARED):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        close = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= most_bits]
        forest.link(at[close], at[close + step])
    for start, n in zip(first[size > _COMPARED], size[size > _COMPARED]):
        own = prints[start:start + n]
        for flips in range(1, most_bits + 1):
            for bits in combinations(range(64), flips):
                changed = own ^ np.uint64(sum(1 << b for b in bits))
                place = np.minimum(np.searchsorted(own, changed), n - 1)
                same = np.flatnonzero(own[place] == changed)
                forest.link(at[start + same], at[start + place[same]])
    moved = forest.root != np.arange(len(nodes))
    return nodes[moved], nodes[forest.root[moved]]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.array(prints, np.uint64).view(np.int64))],
                                         [*batch.schema.names[:-1], "print"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, owners = bucket_keys(batch.column(0).to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners.view(np.int64))], ["key", "print"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def found(end: int) -> pa.RecordBatch:
        a, b = linked(keys[:end], prints[:end])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
        if end:
            yield found(end)
            keys, prints = keys[end:], prints[end:]
    yield found(len(keys))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the component it belongs to.

    Fingerprints link at ``MOST_BITS`` differing bits or fewer.  Only distinct
    fingerprints are bucketed and compared, so a group of exact copies counts
    once; a bucket gives the links of a tree, not all pairs.

    Columns: ``row``, the id, ``fingerprint`` (16 hex digits), ``component_id``
    (the smallest id that links lead to) and ``kept`` (true for that row only;
    of rows that repeat the id, for the first one).  A NULL id comes last, and
    names a component only if no member has an id.  Texts without words have
    fingerprint zero and link like any other.
    """
    texts = with_row(scanned(docs), F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(_fingerprints, "row struct<file: long, at: long>, id long, print long"), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    distinct = stored(rows.groupBy("print").agg(first), "distinct")
    keys = distinct.select("print").mapInArrow(_keys, "key long, print long")
    links = keys.repartition("key").sortWithinPartitions("key", F.expr("print < 0"), "print").mapInArrow(_links, "a long, b long")
    found = connected_components(links, "a", "b")
    member = stored(distinct.join(found.withColumnRenamed("node", "print"), "print", "left")
                    .withColumn("component", F.coalesce("component", "print")), "members")
    component = stored(member.groupBy("component").agg(F.min("first").alias("first")), "components")
    of_print = stored(member.drop("first").join(component, "component").select("print", "first"), "components")
    return (rows.join(of_print, "print")
            .select("row", F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.col("first.id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept")))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each component."""
    docs = scanned(docs)
    return without_rows(docs, near_copies(docs, id_column, text_column).where("not kept"))
