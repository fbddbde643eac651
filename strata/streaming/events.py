"""The event stream, kept as an append-only log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.streaming.feed import finished

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def append_events(spark: SparkSession, landing: str, log: str, checkpoint: str, files_per_batch: int = 128) -> DataFrame:
    """Append the events of newly landed files to the log, each file once; returns the log."""
    stream = (spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing))
    finished(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(log))
    return spark.read.schema(EVENTS).parquet(log)
