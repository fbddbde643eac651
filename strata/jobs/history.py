"""Customer type-2 history kept as a stored table and merged per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import store
from strata.plans import customers as CU
from strata.sources.buckets import BucketedTable, hashed

HISTORY_BUCKETS = 64


def _history(spark: SparkSession) -> BucketedTable:
    return BucketedTable(store(spark), "gold", "customer_history", CU.SCD2_SCHEMA, hashed(F.col("cst_id"), HISTORY_BUCKETS), HISTORY_BUCKETS)


def build_customer_history(spark: SparkSession, delivery: DataFrame) -> DataFrame:
    """Start the stored history from a first customer delivery."""
    return _history(spark).replace(CU.customer_scd2_history(delivery))


def merge_customer_delivery(spark: SparkSession, delivery: DataFrame) -> DataFrame:
    """Merge a later delivery into the stored history: new versions added,
    earlier current versions closed.  Only the buckets of its customers are
    written; merging the same delivery again changes nothing."""
    history = _history(spark)
    history.merge(delivery.where("cst_id is not null"), CU.merge_customer_history)
    return history.read()
