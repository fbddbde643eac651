"""Training sequences of fixed length, balanced by what attention over them costs."""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.words import PUNCTUATION, SPACES, byte_alphabet, ranges, slices

CAPACITY = 4096
GROUP_TOKENS = 1 << 22
_SLICE_BYTES = 1 << 22
# Of a word's bytes, the greatest kind tells whether it may be of small letters.
_SMALL, _FOREIGN, _OTHER = range(3)
_KIND = np.array([_FOREIGN if b >= 0x80 else _SMALL if b == 0x20 or chr(b).islower() else _OTHER for b in range(256)], np.uint8)
_STOPS = np.isin(np.arange(256), [*b",."])
_WORD_END = "</w>"
_ID_BYTES = 4

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequence_sizes(tokens: int, capacity: int) -> tuple[int, list[int]]:
    """How many full sequences ``tokens`` fill, and the sizes of those for the rest:
    powers of two, which batches of their own length take without padding."""
    full, rest = divmod(tokens, capacity)
    return full, [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balanced_pieces(lengths: list[int], capacity: int, width: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) for every piece.

    Attention over a piece of n tokens costs about n + n * n / (6 * width).
    Documents are taken longest first; each goes to the sequence that costs
    least so far and has room, and is cut where that is full.
    """
    full, rest = sequence_sizes(sum(lengths), capacity)
    open_ = [(0.0, s, capacity) for s in range(full)]
    later = [(0.0, full + i, size) for i, size in enumerate(rest)]
    used = [0] * (full + len(rest))
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            cost, sequence, room = heapq.heappop(open_) if open_ else later.pop(0)
            n = min(room, lengths[doc] - start)
            yield doc, start, n, sequence, used[sequence]
            used[sequence] += n
            start += n
            if room > n:
                left = (cost + n + n * n / (6 * width), sequence, room - n)
                heapq.heappush(open_, left) if sequence < full else later.insert(0, left)


class _Encoder:
    """Token ids of texts as little-endian bytes.

    The tokenizer never joins words across white space, so a text's ids are
    those of its words in a row, and each different word of some texts is encoded
    once.  Words of small letters, nearly all there are, skip splitting and
    normalising: their bytes are merged many words at once, a space standing for
    the end of a word.  Nothing is kept from one call to the next.
    """

    def __init__(self, tokenizer: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        read, byte_of = json.loads(tokenizer), byte_alphabet()
        special = {token["id"] for token in read["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token.removesuffix(_WORD_END))) + b" " * token.endswith(_WORD_END): i
                 for token, i in read["model"]["vocab"].items() if i not in special}
        self.letters = Encoding("letters", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(b" ") and len(token) > 1]] = True

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        words, per_text = _words(texts)
        coded = words.dictionary_encode()
        first, size, ids = self._encoded(coded.dictionary)
        word = coded.indices.to_numpy()
        found = ids[ranges(first[word], size[word])].tobytes()
        ends = (_ID_BYTES * np.cumsum([0, *size[word]])[np.cumsum([0, *per_text])]).tolist()
        return [found[start:end] for start, end in zip(ends, ends[1:])]

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin, how many they are, and the ids of all."""
        if not len(words):
            return (np.empty(0, np.int64),) * 3
        offsets, data = (np.frombuffer(words.buffers()[i], kind) for i, kind in ((1, np.int64), (2, np.uint8)))
        small = np.maximum.reduceat(_KIND[data[:offsets[len(words)]]], offsets[:len(words)])
        foreign = np.flatnonzero(small == _FOREIGN)
        small = small == _SMALL
        small[foreign] = [s.isalpha() and s == s.lower() and is_normalized("NFC", s)
                          for s in (w[:-1].decode() for w in words.take(pa.array(foreign)).to_pylist())]
        joined = b"".join(words.filter(pa.array(small)).to_pylist()).decode()
        ids = np.array(self.letters.encode_ordinary(joined), "<u4")
        other = self.tokenizer.encode_batch_fast([w[:-1].decode() for w in words.filter(pa.array(~small)).to_pylist()], add_special_tokens=False)
        size = np.empty(len(words), np.int64)
        size[small] = np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)
        size[~small] = [len(x.ids) for x in other]
        order = np.concatenate([np.flatnonzero(small), np.flatnonzero(~small)])
        first = np.empty(len(words), np.int64)
        first[order] = np.cumsum(size[order]) - size[order]
        return first, size, np.concatenate([ids, np.array([i for x in other for i in x.ids], "<u4")])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _Encoder:
    """One for all tasks of a Python worker; each new one would leave some memory behind."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return _Encoder(tokenizer)


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with a space behind it, and the number of each text's.

    A comma or full stop between a plain letter or digit and white space is a
    word of its own, as it is a token of its own.
    """
    # Folding A-Z first makes fewer words differ; it would turn other text into special tokens.
    texts = [(text if b"<|" in text else text.lower()) + b"\n" for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    blank = SPACES[data]
    after_blank = np.append(True, blank[:-1])
    stop = np.zeros(len(data), bool)
    stop[1:-1] = _STOPS[data[1:-1]] & ~PUNCTUATION[data[:-2]] & (data[:-2] < 0x80) & blank[2:]
    end = blank & ~after_blank
    copies = (~blank).astype(np.int64) + end + stop
    out = np.repeat(np.where(blank, np.uint8(0x20), data), copies)
    out[np.cumsum(copies)[stop] - 2] = 0x20
    offsets = np.append(0, np.flatnonzero(out == 0x20) + 1)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    per_text = np.add.reduceat(end.astype(np.int64) + stop, starts) if len(texts) else starts
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)]), per_text


def packed(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, width: int = 1024,
           group_tokens: int = GROUP_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents, laid out in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file; ``end_id`` ends
    each document.  Each task packs its documents in groups of about
    ``group_tokens`` tokens, so nothing is shuffled and a task holds one group
    at a time.  A group's sequences are all full, but for a last few whose
    lengths are powers of two.

    Columns as in ``PIECES``: ``ids`` holds the piece's tokens as little-endian
    unsigned 32-bit integers, ``start`` is its place in the document, ``offset``
    that in the sequence.  A NULL or empty text is one piece, ``end_id``.
    """
    end = end_id.to_bytes(_ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        sequence_id = TaskContext.get().partitionId() << 33
        names, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            lengths = [len(x) // _ID_BYTES for x in ids]
            pieces = [(names[d], start, n, ids[d][_ID_BYTES * start:_ID_BYTES * (start + n)], lengths[d], sequence_id + s, at)
                      for d, start, n, s, at in balanced_pieces(lengths, capacity, width)]
            sequence_id += 1 + max((p[5] - sequence_id for p in pieces), default=-1)
            for i in range(0, len(pieces), 4096):
                columns = zip(*pieces[i:i + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

        for batch in slices(batches, "text", _SLICE_BYTES):
            names += batch.column("id").to_pylist()
            found = encode([text or b"" for text in batch.column("text").to_pylist()])
            ids += [tokens + end for tokens in found]
            held += sum(map(len, found)) // _ID_BYTES
            if held >= group_tokens:
                yield from flush()
                names, ids, held = [], [], 0
        yield from flush()

    return (docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("binary").alias("text"))
            .mapInArrow(pack, PIECES))


_NAMES = [field.split()[0] for field in PIECES.split(", ")]
_TYPES = [pa.binary() if name == "ids" else pa.int64() for name in _NAMES]
