"""Jobs over the stream of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import sessions
from strata.streaming.events import append_events


def user_sessions(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Sessions of all events that have landed so far.

    Events are streamed into a log under ``state``, and sessions are cut from the
    whole log: an event that arrives late extends its session or joins two,
    however late it is."""
    return sessions.user_sessions(append_events(spark, landing, f"{state}/events", f"{state}/_checkpoint"))
