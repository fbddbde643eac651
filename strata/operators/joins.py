"""The as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_time: str, right_time: str, right_cols: Sequence[str]) -> DataFrame:
    """Attach to each left row the right row with the same key and the latest
    ``right_time`` not after ``left_time``; NULL columns when none qualifies.

    The right side (a version history: few rows per key) is turned into
    validity intervals ``[right_time, next right_time)`` per key, ties on
    time keeping one row.  The as-of join then becomes a left equi-join on
    the key with a range condition, which matches each left row to at most one
    interval.  The left side is never windowed or grouped, so a hot key on it
    is split by adaptive skew-join handling like any other equi-join, and
    every left row is kept.
    """
    key_t = [right_key, right_time]
    r = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
    r = (r.withColumn("__rn", F.row_number().over(
            Window.partitionBy(*key_t).orderBy(*[F.col(c).asc_nulls_last()
                                                 for c in r.columns if c not in key_t])))
          .where("__rn = 1"))
    r = r.withColumn("__until", F.lead(right_time).over(
        Window.partitionBy(right_key).orderBy(right_time)))
    r = r.select(F.col(right_key).alias("__rk"), F.col(right_time).alias("__rt"), "__until",
                 *[F.col(c).alias(f"__r_{c}") for c in right_cols])
    t = F.col(left_time)
    cond = ((F.col(left_key) == F.col("__rk")) & (F.col("__rt") <= t)
            & (F.col("__until").isNull() | (t < F.col("__until"))))
    out = left.join(r, cond, "left")
    return out.select(*[left[c] for c in left.columns],
                      *[F.col(f"__r_{c}").alias(c) for c in right_cols])
