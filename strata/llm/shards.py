"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row
from strata.sources.shared import stored

# monotonically_increasing_id() holds the partition above this bit, the row below.
_ROW_BITS = 33


def byte_shards(docs: DataFrame, shards: int, size: Column, id_column: str = "doc_id",
                keep: dict[str, Column] | None = None) -> DataFrame:
    """Cut ``docs``, ordered by id, into ``shards`` runs of nearly equal total ``size``.

    The documents are range-partitioned by id.  The totals of the partitions,
    one row for each, give every partition its start in bytes and rows; a
    running sum inside each partition gives every document its own.  A document
    goes to the shard in which its middle byte falls, so a shard is off its
    share by one document at most.

    Columns: the id, ``size``, those of ``keep``, ``shard`` (from 0) and
    ``slot`` (place in the shard, gapless from 0).  NULL ids come first; rows
    of equal ids follow each other as stored.  No rows give no shards; of fewer
    rows than shards, some shards stay empty.
    """
    keep = keep or {}
    order = ["id", "row"]
    rows = with_row(scanned(docs), F.col(id_column).alias("id"), size.cast("long").alias("size"),
                    *(c.alias(name) for name, c in keep.items()))
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", _ROW_BITS)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(part.alias("part")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("part", F.sum("bytes").over(Window.partitionBy()).alias("total"),
                           F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))

    inside = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    cut = stored(placed.withColumn("part", part).join(F.broadcast(starts), "part")
                 .withColumn("middle", 2 * (F.col("bytes_before") + F.sum("size").over(inside)) - F.col("size"))
                 .withColumn("shard", F.expr(f"int(least({shards - 1}, middle * {shards} div (2 * total)))"))
                 .withColumn("rank", F.col("rows_before") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)), "shards")
    first = cut.groupBy("shard").agg(F.min("rank").alias("first"))
    return (cut.join(F.broadcast(first), "shard")
            .select(F.col("id").alias(id_column), "size", *keep, "shard", (F.col("rank") - F.col("first")).alias("slot")))
