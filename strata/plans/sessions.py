"""Sessions: stretches of a user's events without a long pause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.shared import stored

GAP = dt.timedelta(minutes=30)


def _started(start: str, before: Column, gap: dt.timedelta, order) -> Column:
    """The start of the stretch that each row belongs to; ``before`` is when the row before it ended."""
    opens = before.isNull() | (F.col(start) > before + F.lit(gap))
    return F.max(F.when(opens, F.col(start))).over(order)


def user_sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per session: the user, first and last event, distinct events and purchases.

    Events belong together while each comes at most ``gap`` after the one before.
    Events without a user or time are left out; one delivered twice counts once.

    A user's days are cut into stretches apart from each other, then stretches
    that meet across midnight are joined.  So no task holds all events of a very
    busy user, only one row for each of its stretches.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_id", (F.upper(F.trim("event_type")) == "PURCHASE").alias("bought"), F.to_date("ts").alias("day"))
    day = Window.partitionBy("user_id", "day").orderBy("ts")
    cut = stored(known.withColumn("stretch", _started("ts", F.lag("ts").over(day), gap, day)).drop("day"), "stretches")
    user = Window.partitionBy("user_id").orderBy("stretch")
    stretches = cut.groupBy("user_id", "stretch").agg(F.max("ts").alias("last"))
    joined = stretches.select("user_id", "stretch", _started("stretch", F.lag("last").over(user), gap, user).alias("session_start"))
    return (cut.join(joined, ["user_id", "stretch"]).groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"),
                 F.count_distinct(F.when(F.col("bought"), F.col("event_id"))).alias("purchases")))
