"""Streaming feed jobs agree with the batch reconstruction, across restarts."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strata.jobs import feed as jobs
from strata.jobs import gold
from strata.plans import feed as FD
from strata.sources import read_table
from tests.conftest import data_dir


def land(feed, landing, files):
    """Write the given delivery files of ``feed`` into ``landing`` (one folder each)."""
    (feed.where(F.col("extract_file").isin(files)).withColumn("__delivery", F.col("extract_file"))
         .repartition("__delivery").write.mode("append").partitionBy("__delivery").parquet(landing))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(spark):
    return read_table(spark, data_dir("sf0.001"), "crm_sales_feed")


@pytest.fixture(scope="module")
def files(feed):
    return sorted(r[0] for r in feed.select("extract_file").distinct().collect())


def test_stream_state_equals_batch_state_across_a_restart(spark, feed, files):
    tmp = tempfile.mkdtemp(prefix="feed-")
    landing, state = os.path.join(tmp, "landing"), os.path.join(tmp, "state")
    half = len(files) // 2
    land(feed, landing, files[:half])
    first = jobs.stream_feed_silver_sales(spark, landing, state)
    assert rows(first) == rows(FD.current_state(feed.where(F.col("extract_file").isin(files[:half]))))
    land(feed, landing, files[half:])            # later deliveries arrive; the query restarts
    final = jobs.stream_feed_silver_sales(spark, landing, state)
    assert rows(final) == rows(FD.current_state(feed))
    keys = final.select(F.upper("sls_ord_num").alias("o"), F.upper("sls_prd_key").alias("p"))
    assert keys.count() == keys.distinct().count()


def test_history_append_is_exactly_once(spark, feed, files):
    tmp = tempfile.mkdtemp(prefix="hist-")
    landing, state = os.path.join(tmp, "landing"), os.path.join(tmp, "state")
    land(feed, landing, files[:3])
    jobs.feed_append_bronze_sales(spark, landing, state)
    land(feed, landing, files[3:])
    out = jobs.feed_append_bronze_sales(spark, landing, state)
    again = jobs.feed_append_bronze_sales(spark, landing, state)   # nothing new: nothing added
    assert rows(out) == rows(again)
    assert out.agg(F.sum("feed_rows")).first()[0] == feed.count()
    exp = feed.groupBy("extract_file").agg(F.count(F.lit(1)), F.min("feed_seq"), F.max("feed_seq"),
                                           F.max("extracted_at"))
    assert rows(out) == rows(exp)


def test_daily_counts_match_batch(spark, feed, files):
    tmp = tempfile.mkdtemp(prefix="daily-")
    landing, state = os.path.join(tmp, "landing"), os.path.join(tmp, "state")
    land(feed, landing, files)
    out = jobs.feed_daily_change_counts(spark, landing, state)
    day = F.date_trunc("day", "extracted_at").cast("timestamp_ntz")
    exp = (feed.groupBy(day.alias("w"), FD.change_code().alias("c"))
               .agg(F.count(F.lit(1)), F.count_distinct(F.struct(F.upper(F.trim("sls_ord_num")),
                                                                  F.upper(F.trim("sls_prd_key"))))))
    assert rows(out) == rows(exp)


def test_state_as_of_equals_state_of_cut_feed(spark, feed):
    import datetime as dt
    t = dt.datetime(2024, 7, 1)
    got = FD.state_as_of(feed, t)
    exp = FD.current_state(feed.where(F.col("extracted_at") < F.lit(t))).drop("last_extracted_at")
    assert rows(got) == rows(exp)


def test_merging_again_or_in_another_order_gives_the_same_lines(spark, feed, files):
    from strata.plans.silver import silver_sales
    base = FD.unchanged_lines(silver_sales(read_table(spark, data_dir("sf0.001"), "crm_sales_details")))
    once = FD.merged_lines(base, feed)
    early, late = (feed.where(F.col("extract_file").isin(some)) for some in (files[::2], files[1::2]))
    for other in (FD.merged_lines(once, feed), FD.merged_lines(FD.merged_lines(base, late), early)):
        assert rows(once) == rows(other)


def test_category_sales_survive_restarts_and_repeats(spark, feed, files, tmp_path):
    root, state = data_dir("sf0.001"), str(tmp_path / "state")
    landing = str(tmp_path / "landing")
    merged = jobs.merge_feed_into_silver_sales(spark, root).cache()
    land(feed, landing, files[len(files) // 2:])   # the newer half first
    jobs.maintain_category_sales(spark, root, landing, state, files_per_batch=100)
    land(feed, landing, files[:len(files) // 2 + 5])   # the older ones late, and some again
    found = jobs.maintain_category_sales(spark, root, landing, state, files_per_batch=100)
    products = gold.dim_products(spark, root)
    assert rows(found) == rows(FD.category_sales(merged, products).select(*found.columns))
    assert found.agg(F.sum("lines")).first()[0] == merged.count()


def test_category_sales_leave_stored_lines_where_they_are(spark, feed, files, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        if "/category_sales/" in path:
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **options)

    land(feed, str(tmp_path / "landing"), files[:2])
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    jobs.maintain_category_sales(spark, data_dir("sf0.001"), str(tmp_path / "landing"), str(tmp_path / "state"))
    assert len(plans) == 2   # the Silver lines, then the delivered changes
    for plan in plans:
        shuffled_by = re.findall(r"(?<!Broadcast)Exchange \w+\((.*)", plan)
        assert shuffled_by and not [keys for keys in shuffled_by if "ord_num" in keys or "_key" in keys]
        assert plan.index("Exchange") < plan.index("HashAggregate") < plan.index("Window")


def test_watermark_windows_equal_batch_sums_when_nothing_is_late(spark, feed, files):
    from strata.plans.silver import cleanse_sales_values
    from strata.streaming import feed as SF
    tmp = tempfile.mkdtemp(prefix="wm-")
    landing, state = os.path.join(tmp, "landing"), os.path.join(tmp, "state")
    land(feed, landing, files)
    # Rows arrive at most 20 days late, so a 30-day watermark drops none of them.
    SF.windowed_revenue_stream(spark, landing, f"{state}/w", f"{state}/ck", delay="30 days")
    emitted = {r.window_start: (r.revenue, r.lines) for r in spark.read.parquet(f"{state}/w").collect()}
    batch = (cleanse_sales_values(feed.where(FD.change_code().isin("I", "U")))
             .groupBy(F.date_trunc("hour", "extracted_at").cast("timestamp_ntz").alias("w"))
             .agg(F.sum("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    expected = {r.w: (r.revenue, r.lines) for r in batch.collect()}
    assert emitted
    for start, value in emitted.items():
        assert expected[start] == value
