"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import checkpoint_dir


def stored(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    Cuts the lineage: what follows is planned from the real sizes, and a lost
    executor costs no more than the tasks that read its part again.  ``options`` are
    those of Spark's Parquet writer.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
