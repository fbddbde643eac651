"""Sources and sinks: table contracts, extract parsing and layered storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
