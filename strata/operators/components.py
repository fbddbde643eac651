"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.shared import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Links with the least neighbour of their node.  The least ones are stored,
    so the join can split the links of a node that has very many."""
    least = stored(links.groupBy("node").agg(F.min("near").alias("least")), "least")
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``links``.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones.  Rounds grow
    with the logarithm of the longest chain, and the links never become more.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("near is not null")
    nodes = links.select("node").union(links.select("near")).distinct()
    links = stored(links.where("node <> near").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("near", "node"))
        links = stored(_to_least(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
                       .distinct(), "links")
        least = _to_least(links)
        links = stored(least.select("node", F.col("least").alias("near"))
                       .union(least.where("near <> least").select("near", "least")).distinct(), "links")
    return nodes.join(links, "node", "left").select("node", F.coalesce("near", "node").alias("component"))
