"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, root) and works on all documents that
the stage before it kept.  Its result is stored before the next one starts, so a
stop costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import benchmark, exact, packing, simhash, toxicity
from strata.llm.jobs import END_ID, tokenizer_json
from strata.sources.shared import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't take for toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints lead to each other."""
    return simhash.without_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark; those made up of them go."""
    left = benchmark.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens, laid out in training sequences."""
    return packing.packed(docs, tokenizer_json(), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
