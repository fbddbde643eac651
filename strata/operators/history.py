"""Window operators: deduplication and version histories.

Every window carries a total order (the remaining columns break ties), so a
rerun picks the same survivor whatever the partitioning.  The
``row_number() == 1`` shape lets Spark apply a partial group limit before
the shuffle, so a hot key sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import match_key

_RN = "__row_number"


def key_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Comparison form of each key: text through :func:`match_key`."""
    types = dict(df.dtypes)
    return [match_key(k) if types[k] == "string" else F.col(k) for k in keys]


def tiebreak(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """All other columns in schema order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]


def first_per_group(df: DataFrame, partition: Sequence[Column], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key; NULL loses."""
    return first_per_group(df, key_columns(df, keys),
                           [F.col(order_col).desc_nulls_last(), *tiebreak(df, [order_col])])


def keep_one(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one (repeatable) row per key."""
    return first_per_group(df, key_columns(df, keys), tiebreak(df))


def close_validity(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """End each version the day before the next one starts.

    Versions are ordered by ``start`` (NULL first); the last version, or one
    followed by a NULL start, keeps its own ``end``.
    """
    w = Window.partitionBy(*key_columns(df, keys)).orderBy(
        F.col(start).asc_nulls_first(), *tiebreak(df, [start]))
    return df.withColumn(end, F.coalesce(F.date_sub(F.lead(start).over(w), 1), F.col(end)))


def previous_value(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                   out: str) -> DataFrame:
    """Value of the preceding row per key, ordered by ``order_col`` (NULL first)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(
        F.col(order_col).asc_nulls_first(), *tiebreak(df, [order_col]))
    return df.withColumn(out, F.lag(value).over(w))
