"""Corpus jobs over the tables in a folder, one function of (spark, root) each."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (alignment, benchmark, exact, licenses, packing, repeats, search, secrets, shards, simhash, toxicity, vectors,
                        warc)
from strata.session import checkpoint_dir
from strata.sources.shared import stored

TOKENIZER, END_ID = "word_bpe_49k.json", 2
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


def _joined(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of identical texts, and whether it is the one that stays."""
    return exact.copy_groups(_table(spark, root, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = benchmark.leaked_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("kept.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _joined(F.array_sort(F.col("items").cast("array<string>"))).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous shards of equal bytes, with each document's slot in its shard."""
    text = F.coalesce("text", F.lit(""))
    cut = shards.byte_shards(_table(spark, root, "documents"), SHARDS, F.octet_length(text) + 8,
                             keep={"text_crc32": F.crc32(text)})
    return cut.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's tokens."""
    return (packing.packed(_table(spark, root, "documents"), tokenizer_json(), END_ID)
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and the smallest document that near copies lead to."""
    return simhash.near_copies(_table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them never trains the model."""
    def held_out(doc_id: Column) -> Column:
        return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0

    docs = _table(spark, root, "documents")
    model = toxicity.trained_weights(docs, _table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License notices per document: where, which, and how much of the text they make up."""
    found = licenses.license_notices(_table(spark, root, "documents"), ["doc_id"])
    base = F.filter("places", lambda p: p["phrase"])
    starts = F.transform(base, lambda p: p["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    longest = F.array_max(F.transform("places", lambda p: p["end"] - p["start"]))
    return found.select("kept.doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(longest / F.col("n_words"), F.lit(0.0)).alias("score"))


def secret_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Likely credentials per document, those that few owners hold told from copied examples.

    ``verdicts`` has every one as kind:start:end:verdict:repositories:owners.
    """
    found = secrets.secret_spans(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "live")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column, *more: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"], *(f(s) for f in more))), ",")

    verdicts = listed(F.col("judged"), lambda s: F.when(s["copied"], "copied").otherwise("own"),
                      lambda s: s["repositories"], lambda s: s["owners"])

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count("live").alias("n_live"), "n_copied", verdicts.alias("verdicts"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages without repeated payloads, and list the records as read back."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, root, "pages"), path)
    records = stored(warc.read_archives(spark, path).drop("payload"), "records")
    return warc.resolved_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages that occur elsewhere, and what is left."""
    left = repeats.without_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return alignment.aligned(_table(spark, root, "documents"), (folder / BYTE_LEVEL).read_text(), (folder / PIECES).read_bytes())


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's near copies and the group that they form."""
    return vectors.near_vectors(_table(spark, root, "embeddings"))
