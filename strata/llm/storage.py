"""Identities for the rows of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.shared import stored


def scanned(df: DataFrame) -> DataFrame:
    """``df`` if it is a plain scan of stored files, else a stored copy of it.

    Rows of the result can be told apart with :func:`with_row`.
    """
    plan = df._jdf.queryExecution().analyzed()
    if plan.children().isEmpty() and df.inputFiles():
        return df
    return stored(df, "rows")


def with_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of a scanned ``df`` with ``row``, an identity that no other row has.

    It is the row's place in its stored file, so it stays the same however
    often the table is read.  Ids in the data may be NULL or repeat; this one
    doesn't.
    """
    place = df.metadataColumn("_metadata")  # also where the data has a column of that name
    row = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    return df.select(row.alias("row"), *columns)


def without_rows(df: DataFrame, dropped: DataFrame) -> DataFrame:
    """A scanned ``df`` without the rows whose identities ``dropped`` holds in ``row``."""
    whole = with_row(df, F.struct("*").alias("whole"))
    return whole.join(dropped.select("row"), "row", "left_anti").select("whole.*")
