"""Quick corrections and sessions don't depend on arrival order, batches or restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.jobs import events as event_jobs
from strata.jobs import feed as feed_jobs
from strata.plans import feed as FD
from strata.plans.sessions import user_sessions
from strata.sources import read_table
from strata.streaming.events import EVENTS
from tests.conftest import data_dir
from tests.test_streaming import rows


def test_corrections_that_arrive_in_any_order(spark, tmp_path):
    # Made up for the test: the rows' changes, but all of them of four order lines.
    line = F.concat(F.lit(" so"), F.pmod("feed_seq", F.lit(4)).cast("string"))
    feed = read_table(spark, data_dir("sf0.001"), "crm_sales_feed").withColumns({"sls_ord_num": line, "sls_prd_key": F.lit("P1")})
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    later = F.pmod(F.xxhash64("feed_seq"), F.lit(2)) == 0      # about half of all pairs are split over both runs
    feed.where(F.col("feed_seq") > 300).where(later).repartition(3).write.mode("append").parquet(landing)
    feed_jobs.feed_quick_corrections(spark, landing, state, files_per_batch=1)
    feed.where((F.col("feed_seq") <= 300) | ~later).repartition(2).write.mode("append").parquet(landing)
    found = feed_jobs.feed_quick_corrections(spark, landing, state, files_per_batch=2)
    sides = (FD.sent_changes(feed, side) for side in ("first", "second"))
    whole = FD.quick_corrections(*sides, feed_jobs.CORRECTION_TIME)
    assert whole.count() > 10
    assert rows(found) == rows(whole)


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_a_late_event_joins_two_sessions_across_midnight(spark, tmp_path):
    # Events made up for the test.
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    first = [(1, at(0), 7, "view"), (2, at(30), 7, " Purchase"), (3, at(90), 7, "purchase"), (3, at(90), 7, "purchase"),
             (4, at(90.01), 8, "view"), (5, at(120.02), 8, "view"), (6, None, 7, "view"), (7, at(5), None, "view")]
    spark.createDataFrame(first, EVENTS).write.mode("append").parquet(landing)
    alone = event_jobs.user_sessions(spark, landing, state)
    assert rows(alone) == [(7, at(0), at(30), 2, 1), (7, at(90), at(90), 1, 1), (8, at(90.01), at(90.01), 1, 0), (8, at(120.02), at(120.02), 1, 0)]
    spark.createDataFrame([(9, at(60), 7, None), (2, at(30), 7, "purchase")], EVENTS).write.mode("append").parquet(landing)
    joined = event_jobs.user_sessions(spark, landing, state)
    assert rows(joined.where("user_id = 7")) == [(7, at(0), at(90), 4, 2)]


def test_no_events_no_sessions(spark):
    assert user_sessions(spark.createDataFrame([], EVENTS)).isEmpty()
