"""Running totals and ranks without funnelling a whole table into one task.

A window with no partition (or a partition as large as the table) runs in a
single task.  :func:`running_sum` instead range-partitions the rows on the
ordering, sums within each range partition, and adds the totals of the
earlier partitions (a table with one row per partition, which is small and
bounded by the partition count; the join with it is planned from its size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_PID = "__pid"


def range_partitioned(df: DataFrame, sort_cols: Sequence, n: int) -> DataFrame:
    """Rows range-partitioned on ``sort_cols`` into ``n`` partitions, each
    tagged with its partition id, and checkpointed.

    The checkpoint (to the session's shared checkpoint folder) fixes which
    row sits in which partition, so every later use of the partition ids
    agrees, even when the optimizer plans those uses as separate scans.
    """
    checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(n, *sort_cols)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint())


def running_sum_in_parts(parts: DataFrame, order_cols: Sequence[str], value: Column, out: str,
                         group_cols: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """:func:`running_sum` over rows already produced by
    :func:`range_partitioned` on ``(*group_cols, *order_cols)``; the partition
    id column is kept, so several running sums can share one partitioning."""
    cols = [c for c in parts.columns]
    parts = parts.withColumn("__v", value.cast("bigint"))
    local_w = (Window.partitionBy(_PID, *group_cols)
               .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = parts.withColumn("__local", F.sum("__v").over(local_w))
    gnames = [f"__g{i}" for i in range(len(group_cols))]
    totals = local.groupBy(_PID, *group_cols).agg(F.sum("__v").alias("__total"))
    off_w = (Window.partitionBy(*group_cols).orderBy(_PID)
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(F.col(_PID).alias("__opid"),
                            *[F.col(g).alias(a) for g, a in zip(group_cols, gnames)],
                            F.coalesce(F.sum("__total").over(off_w), F.lit(0)).alias("__offset"))
    cond = F.col(_PID) == F.col("__opid")
    for g, a in zip(group_cols, gnames):
        cond = cond & F.col(g).eqNullSafe(F.col(a))
    total = F.col("__local") + F.col("__offset")
    if not inclusive:
        total = total - F.col("__v")
    return local.join(offsets, cond, "inner").select(*cols, total.alias(out))


def running_sum(df: DataFrame, order_cols: Sequence[str], value: Column, out: str,
                group_cols: Sequence[str] = (), inclusive: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before (and, when
    ``inclusive``, including) each row, per ``group_cols``, in ``order_cols``
    order.  ``order_cols`` must give a total order within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*group_cols, *order_cols]
    parts = range_partitioned(df, [F.col(c).asc_nulls_first() for c in sort_cols], n)
    out_df = running_sum_in_parts(parts, order_cols, value, out, group_cols, inclusive)
    return out_df.drop(_PID)


def count_strictly_below(df: DataFrame, value_col: str, out: str, descending: bool = False) -> DataFrame:
    """Per row, how many rows have a strictly smaller ``value_col`` (strictly
    greater when ``descending``).  Works on the distinct values, so equal
    values get equal counts."""
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__n"))
    order_val = F.col(value_col)
    keyed = hist.withColumn("__ord", -order_val if descending else order_val)
    below = running_sum(keyed, ["__ord"], F.col("__n"), out, inclusive=False).drop("__ord", "__n")
    return df.join(below, value_col, "inner")
