"""Structured Streaming jobs over delivered sales delta files.

Delivered files land in a folder; a file stream source picks up each new
file once, and the query's checkpoint records which files were committed,
so a restarted query resumes after the last committed file and never loads
one twice.  Sinks are exactly-once: the Parquet file sink commits through
its own log, and ``foreachBatch`` sinks write each micro-batch to a folder
named by its batch id, overwriting it if the batch is replayed.

Every query runs with ``availableNow``: it processes what has landed and
stops, which is how a scheduled incremental job is run; the same query with
a processing-time trigger runs continuously.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import feed as FD
from strata.plans.silver import cleanse_sales_values
from strata.sources import contracts as C

FEED_STRUCT = ", ".join(f"{c} {t}" for c, t in C.FEED_SCHEMA.items())


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 128) -> DataFrame:
    """The delivered feed files as a stream (schema fixed, never inferred).

    ``files_per_batch`` bounds a micro-batch; results do not depend on it."""
    return (spark.readStream.schema(FEED_STRUCT).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def feed_row_is_valid() -> F.Column:
    """Rows that satisfy the feed schema: the delivery metadata is present.

    Content is not judged here: a change code other than I, U or D is kept in
    the history (it counts as none of the three downstream)."""
    filled = F.lit(True)
    for c in ("feed_seq", "extract_file", "extracted_at", "change_type"):
        filled = filled & F.col(c).isNotNull()
    return filled


def finished(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_feed_history(spark: SparkSession, landing: str, history: str, quarantine: str,
                        checkpoints: str) -> None:
    """Append every delivered feed row, unchanged, to an append-only history
    (Parquet file sink, exactly once); rows failing the feed schema go to a
    quarantine sink instead."""
    stream = read_feed_stream(spark, landing)
    ok = feed_row_is_valid()
    good = (stream.where(ok).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoints}/history")
            .trigger(availableNow=True).start(history))
    bad = (stream.where(~ok | ok.isNull()).withColumn("reason", F.lit("feed schema"))
           .writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", f"{checkpoints}/quarantine")
           .trigger(availableNow=True).start(quarantine))
    finished(good)
    finished(bad)


def feed_file_summary(history: DataFrame) -> DataFrame:
    """What each delivered file added to the history."""
    return history.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.min("feed_seq").alias("first_seq"),
        F.max("feed_seq").alias("last_seq"), F.max("extracted_at").alias("max_extracted_at"))


def merge_feed_stream(spark: SparkSession, landing: str, checkpoint: str, merge: Callable[[DataFrame], None],
                      files_per_batch: int = 128) -> None:
    """Hand every micro-batch of delivered feed rows to ``merge``.

    A batch that was cut short comes again after a restart, so ``merge`` has to
    give the same result when it sees rows twice."""
    stream = read_feed_stream(spark, landing, files_per_batch)
    finished(stream.writeStream.foreachBatch(lambda batch, _: merge(batch)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def quick_corrections_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, within: _dt.timedelta,
                             files_per_batch: int = 128) -> None:
    """Pairs of feed rows of one order line, the second changing what the first sent
    at most ``within`` later, appended to ``sink`` as soon as both have arrived.

    A join of the stream with itself.  Both sides stay in its state, as either
    row of a pair may arrive first and however late."""
    first, second = (FD.sent_changes(read_feed_stream(spark, landing, files_per_batch), side) for side in ("first", "second"))
    pairs = FD.quick_corrections(first, second, within)
    finished(pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))


def daily_change_counts_stream(spark: SparkSession, landing: str, partials: str, checkpoint: str) -> None:
    """Per micro-batch, rows per (day window, change code, line key), appended
    to a partial-count log; late rows land in their own day because the
    window comes from ``extracted_at``.  The stream itself keeps no state."""
    raw = read_feed_stream(spark, landing).select("extracted_at", "change_type", "sls_ord_num", "sls_prd_key")

    def write(batch: DataFrame, batch_id: int) -> None:
        agg = (batch.groupBy(F.window("extracted_at", "1 day").start.cast("timestamp_ntz").alias("window_start"),
                             FD.change_code().alias("change_type"),
                             F.upper(F.trim("sls_ord_num")).alias("ord_key"),
                             F.upper(F.trim("sls_prd_key")).alias("prd_key"))
               .agg(F.count(F.lit(1)).alias("rows")))
        agg.write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")

    q = (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    finished(q)


def daily_change_counts(partials: DataFrame) -> DataFrame:
    per_key = partials.groupBy("window_start", "change_type", "ord_key", "prd_key").agg(
        F.sum("rows").alias("rows"))
    return per_key.groupBy("window_start", "change_type").agg(
        F.sum("rows").cast("bigint").alias("change_rows"),
        F.count(F.lit(1)).alias("distinct_lines"))


def windowed_revenue_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            delay: str = "6 hours", window: str = "1 hour") -> None:
    """Hourly revenue by extraction time with a watermark.

    Windows are emitted once the watermark (latest extraction time seen minus
    ``delay``) passes their end; rows older than the watermark are dropped,
    as the stream's progress metrics report.  Revenue is the repaired sales
    amount of inserted and updated lines.
    """
    stream = read_feed_stream(spark, landing).where(FD.change_code().isin("I", "U"))
    # Watermarks need a zoned timestamp: extraction times are read as UTC.
    repaired = cleanse_sales_values(stream).withColumn(
        "__event_time", F.to_utc_timestamp(F.col("extracted_at").cast("timestamp"), "UTC"))
    agg = (repaired.withWatermark("__event_time", delay)
           .groupBy(F.window("__event_time", window).alias("w"))
           .agg(F.sum("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                F.sum("sls_quantity").cast("bigint").alias("units"))
           .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                   F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                   "revenue", "lines", "units"))
    q = (agg.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    finished(q)
