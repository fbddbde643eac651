"""Shards, packed sequences, archives and the whole pipeline."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import packing, shards, warc
from strata.llm.jobs import END_ID, tokenizer_json
from tests.conftest import data_dir

from .texts import documents, odd_texts


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = odd_texts() + [(1000 + i, "x" * (i % 97)) for i in range(500)]
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    found = shards.byte_shards(documents(spark, rows), 5, size).collect()
    assert Counter((x.doc_id, x.size) for x in found) == Counter((i, len((t or "").encode()) + 8) for i, t in rows)
    by = defaultdict(list)
    for x in found:
        by[x.shard].append(x)
    total, largest = sum(x.size for x in found), max(x.size for x in found)
    last = -1
    for shard in sorted(by):
        own = sorted(by[shard], key=lambda x: x.slot)
        assert [x.slot for x in own] == list(range(len(own)))
        ids = [-1 if x.doc_id is None else x.doc_id for x in own]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
        assert abs(sum(x.size for x in own) - total / 5) <= largest
    assert shards.byte_shards(documents(spark, rows).limit(0), 5, size).count() == 0


def test_sequences_hold_every_token_once(spark):
    rows = [*odd_texts(), (400, "<|ENDOFTEXT|> <|endoftext|> It's 2024…")]
    found = packing.packed(documents(spark, rows), tokenizer_json(), END_ID, capacity=256, group_tokens=5000).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json())
    expected, pieces, sequences = Counter(), defaultdict(list), defaultdict(list)
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        expected[i] += len(ids)
        pieces[i].append(struct.pack(f"<{len(ids)}I", *ids))
    got = Counter()
    for x in found:
        got[x.doc_id] += x.length
        assert any(p[4 * x.start:4 * (x.start + x.length)] == x.ids and len(p) == 4 * x.doc_tokens for p in pieces[x.doc_id])
        sequences[x.sequence_id].append((x.offset, x.length))
    assert got == expected
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end == 256 or end < 256 and end.bit_count() == 1


def test_costs_of_full_sequences_are_balanced():
    lengths = [100 + i * 7 % 900 for i in range(400)]
    cost = defaultdict(float)
    for _, _, n, sequence, _ in packing.balanced_pieces(lengths, 4096, 1024):
        cost[sequence] += n + n * n / 6144
    full = [cost[s] for s in range(sum(lengths) // 4096)]
    assert max(full) < 1.1 * min(full)


def test_archives_round_trip(spark, tmp_path):
    gap = "\r\n\r\n"
    payloads = ["<p>é</p>", "", None, f"a{gap}b{gap}", f"ends\r\n", "\r\n", f"{gap}{gap}", "<p>é</p>", "x" * 100_000]
    pages = [(i, f"http://a.example/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    pages += [(0, None, "<p>é</p>"), (0, None, "<p>é</p>"), (None, "u", "only"), (None, "u", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "archives"))
    records = warc.resolved_revisits(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    digest = lambda p: base64.b32encode(hashlib.sha1((p or "").encode()).digest()).decode()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in records) == \
        Counter((i, digest(p), len((p or "").encode())) for i, _, p in pages)
    first = {}
    for i, _, p in pages:
        first[digest(p)] = min(first.get(digest(p), 1e9), 1e9 if i is None else i)
    responses = [r for r in records if r.record_type == "response"]
    assert {digest(bytes(r.payload).decode()): r.page_id for r in responses} == {d: None if i == 1e9 else i for d, i in first.items()}
    assert len(responses) == len(first)
    assert all(r.refers_to == first[r.payload_digest] and r.payload is None for r in records if r.record_type == "revisit")


def test_altered_payloads_are_noticed(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "u", "<p>whole</p>")], "page_id long, url string, html string"), str(tmp_path / "good"))
    records = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "good").glob("*.gz"))
    # Corrupted on purpose for the test: one letter differs, and a length.
    for name, old, new in [("letter", b"whole", b"whale"), ("length", b"Content-Length: 12\r\n", b"Content-Length: 13\r\n")]:
        assert records.count(old) == 1
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt.gz").write_bytes(gzip.compress(records.replace(old, new)))
        with pytest.raises(Exception, match="is not what its headers say"):
            warc.read_archives(spark, str(tmp_path / name)).drop("payload").collect()


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert left.schema.names == docs.schema.names and 0.7 * before < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
