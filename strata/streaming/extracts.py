"""Incremental loading of delivered CSV extract files, as a stream.

Each delivered file lands as one file of physical lines; the stream takes
whole files per micro-batch, parses them with the batch parser
(``strata.sources.extracts``) and appends valid records to the Bronze
tables, invalid ones to a quarantine log and one count row per file to a
load log.  Each output folder is named by the batch id and overwritten on a
replay, and the stream checkpoint records committed files, so a restart
neither loads a file twice nor skips one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import contracts as C
from strata.sources.extracts import assemble_records, extract_contract, invalid_rows, parse_tables, valid_rows
from strata.streaming.feed import finished

LINES_STRUCT = "line_id bigint, file_name string, line_no int, line string"


def load_extract_stream(spark: SparkSession, landing: str, state: str, files_per_batch: int = 4) -> None:
    """Append every newly delivered extract file to its Bronze table once."""
    stream = (spark.readStream.schema(LINES_STRUCT).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing))

    def load(batch: DataFrame, batch_id: int) -> None:
        records_path = f"{state}/records/batch_id={batch_id}"
        assemble_records(batch).write.mode("overwrite").parquet(records_path)
        parsed = parse_tables(spark.read.parquet(records_path))
        # Valid rows, quarantined rows and per-file counts of every table are
        # written concurrently (one Spark job each, each folder named by the
        # batch id so a replayed batch overwrites its own output).
        writes = []
        for c in C.BRONZE_TABLES:
            p = parsed[c.name]
            writes.append((valid_rows(p, c), f"{state}/bronze/{c.name}/batch_id={batch_id}"))
            writes.append((invalid_rows(p).withColumn("table_name", F.lit(c.name)),
                           f"{state}/quarantine/{c.name}/batch_id={batch_id}"))
        counts = _union([parsed[c.name].groupBy("file_name").agg(
            F.count_if("is_valid").alias("valid_records"),
            F.count_if(~F.col("is_valid")).alias("invalid_records"))
            for c in C.BRONZE_TABLES])
        per_file = batch.select("file_name").distinct().join(counts, "file_name", "left").select(
            "file_name", extract_contract(F.col("file_name")).alias("target_table"),
            F.coalesce("valid_records", F.lit(0).cast("bigint")).alias("valid_records"),
            F.coalesce("invalid_records", F.lit(0).cast("bigint")).alias("invalid_records"))
        writes.append((per_file, f"{state}/file_counts/batch_id={batch_id}"))
        with ThreadPoolExecutor(max_workers=8) as pool:
            for f in [pool.submit(lambda d, path: d.write.mode("overwrite").parquet(path), d, path)
                      for d, path in writes]:
                f.result()

    q = (stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{state}/_checkpoint")
         .trigger(availableNow=True).start())
    finished(q)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_counts(spark: SparkSession, state: str) -> DataFrame:
    """Valid and invalid records per loaded file."""
    return spark.read.parquet(f"{state}/file_counts").groupBy("file_name").agg(
        F.max("target_table").alias("target_table"),
        F.sum("valid_records").cast("bigint").alias("valid_records"),
        F.sum("invalid_records").cast("bigint").alias("invalid_records"))
