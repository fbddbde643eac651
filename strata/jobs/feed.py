"""Change-feed jobs: batch reconstructions and merges, and the streaming jobs.

The streaming jobs take the folder where delivery files land and a state
folder for their sinks and checkpoints; rerunning one over the same folders
resumes where it stopped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import as_of_literal
from strata.jobs.common import AS_OF, bronze, silver, store
from strata.jobs.gold import GOLD_LAYER
from strata.jobs.silver import SILVER_LAYER
from strata.plans import feed as FD
from strata.plans import gold as G
from strata.plans.silver import cleanse_sales_values, dedup_sales
from strata.sources import contracts as C
from strata.sources.buckets import BUCKET, BucketedTable, ClusteredTable, hashed
from strata.sources.shared import stored
from strata.sources.tables import TableStore
from strata.streaming import feed as SF

FEED = "crm_sales_feed"
MERGED_SALES_TABLE, CURRENT_SALES_TABLE = "crm_sales_merged", "crm_sales_current"
LINE_BUCKETS = 64
CATEGORY_SALES_SCHEMA = ("part int, order_month date, category string, revenue decimal(20,2), units bigint, lines bigint, "
                         "orders bigint")
SUMMED_LINES_SCHEMA = ("sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_sales decimal(10,2), sls_quantity int, "
                       "last_feed_seq bigint, last_extracted_at timestamp_ntz, deleted boolean, ord_key string")
CORRECTION_TIME = _dt.timedelta(days=7)
FIRST_CLOSE = _dt.date(2024, 2, 1)   # January 2024 is closed
STATE_AS_OF = _dt.datetime(2024, 7, 1, 0, 0, 0)


def sales_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """State of every fed sales line as it stood on 2024-07-01."""
    return FD.state_as_of(bronze(spark, root, FEED), STATE_AS_OF)


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows extracted before rows with a lower sequence number."""
    return FD.late_rows(bronze(spark, root, FEED))


def feed_key_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates, deletes and final state per fed sales line."""
    return FD.key_change_history(bronze(spark, root, FEED))


def sales_lines(st: TableStore, table: str, buckets: int = LINE_BUCKETS) -> BucketedTable:
    """Stored order lines; all lines of an order are in one bucket."""
    return BucketedTable(st, SILVER_LAYER, table, FD.LINES_SCHEMA, hashed(F.upper(F.trim("sls_ord_num")), buckets), buckets)


def lay_out_silver_sales(lines: BucketedTable, sales: DataFrame) -> None:
    """Store the Silver lines of raw ``sales``, shuffled once for their deduplication and the buckets."""
    silver = cleanse_sales_values(dedup_sales(lines.gathered(sales), BUCKET))
    lines.replace(FD.unchanged_lines(silver, BUCKET))


def merge_feed(lines: BucketedTable, feed: DataFrame) -> list[int]:
    """Merge feed rows into stored lines, replacing only the buckets they touch.

    Stored and new lines are shuffled once, to their buckets, and ranked and written there."""
    return lines.merge(FD.keyed_feed(feed).select(*feed.columns),
                       lambda old, new: FD.latest_lines(lines.gathered(old.unionByName(FD.sent_lines(new))), BUCKET))


def merge_feed_into_silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lay out Silver sales in order buckets, then merge the feed into them in
    place; the merged lines as Silver rows."""
    lines = sales_lines(store(spark), MERGED_SALES_TABLE)
    lay_out_silver_sales(lines, bronze(spark, root, C.SALES.name))
    merge_feed(lines, bronze(spark, root, FEED))
    return lines.read().where("not deleted").select(*FD.SALES_COLUMNS, as_of_literal(AS_OF).alias("dwh_date_loaded"))


HISTORY_TABLE = "crm_sales_feed_history"


def feed_append_bronze_sales(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Stream delivered feed files into the append-only Bronze history and
    report what each file added.  The history is also the catalog table
    ``bronze.crm_sales_feed_history`` (reads follow the sink's commit log)."""
    SF.append_feed_history(spark, landing, f"{state}/history", f"{state}/quarantine", f"{state}/_checkpoints")
    store(spark).register("bronze", HISTORY_TABLE, f"{state}/history")
    return SF.feed_file_summary(spark.table(f"bronze.{HISTORY_TABLE}"))


def stream_feed_silver_sales(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Stream delivered feed files into the current state of every line.

    Each micro-batch is merged into the stored lines under ``state``, so they are
    up to date while files arrive."""
    lines = sales_lines(TableStore(spark, state), CURRENT_SALES_TABLE)
    SF.merge_feed_stream(spark, landing, f"{state}/_checkpoint", lambda batch: merge_feed(lines, batch))
    return lines.read().where("not deleted").drop("deleted")


def maintain_category_sales(spark: SparkSession, root: str, landing: str, state: str, files_per_batch: int = 128) -> DataFrame:
    """Monthly sales per category, kept up to date while the feed streams in.

    The stored lines start from Silver sales.  A micro-batch adds its changes to
    them, then the summaries of the order buckets it touches are made anew from the
    latest change of each line.  Lines are stored by order, so only the changes are
    shuffled.  No order is in two buckets, so the summaries add up, distinct orders
    too.  A batch that comes again adds changes that are no later than those stored."""
    st = TableStore(spark, state)
    lines = ClusteredTable(st, SILVER_LAYER, "category_sales_lines", SUMMED_LINES_SCHEMA, "ord_key", LINE_BUCKETS)
    sums = BucketedTable(st, GOLD_LAYER, "category_sales", CATEGORY_SALES_SCHEMA, F.col("part"), LINE_BUCKETS)
    products = stored(G.dim_products(silver(spark, root, C.PRODUCTS.name), silver(spark, root, C.CATEGORIES.name))
                      .select("prd_key_clean", "cat"), "products")
    order = F.upper(F.trim("sls_ord_num"))

    def summarise(touched: list[int]) -> None:
        latest = FD.latest_lines(lines.read().where(F.col("part").isin(touched)), "ord_key").where("not deleted")
        sums.write(FD.category_sales(latest, products, by=("part",), within=("ord_key",)), touched)

    def merge(batch: DataFrame) -> None:
        changes = lines.placed(FD.keyed_feed(batch), order)
        lines.add(FD.sent_lines(changes, "part").withColumn("ord_key", order))
        summarise(sorted(r.part for r in changes.select("part").distinct().collect()))

    if not sums.exists():
        sales = dedup_sales(lines.placed(bronze(spark, root, C.SALES.name), order), "part")
        lines.start(FD.unchanged_lines(cleanse_sales_values(sales), "part").withColumn("ord_key", order))
        summarise([*range(LINE_BUCKETS)])
    SF.merge_feed_stream(spark, landing, f"{state}/_checkpoint", merge, files_per_batch)
    return sums.read().groupBy("order_month", "category").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), *(F.sum(c).alias(c) for c in ("units", "lines", "orders")))


def feed_quick_corrections(spark: SparkSession, landing: str, state: str, files_per_batch: int = 128) -> DataFrame:
    """Stream delivered feed files into the pairs of changes that correct or delete a
    line within a week."""
    SF.quick_corrections_stream(spark, landing, f"{state}/pairs", f"{state}/_checkpoint", CORRECTION_TIME, files_per_batch)
    return spark.read.parquet(f"{state}/pairs")


def revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as it was known at each month end of 2024, and what late and
    corrected lines changed since the month end before."""
    return FD.revenue_revisions(silver(spark, root, C.SALES.name), bronze(spark, root, FEED), FIRST_CLOSE, 12)


def feed_daily_change_counts(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Stream delivered feed files into daily change counts."""
    SF.daily_change_counts_stream(spark, landing, f"{state}/partials", f"{state}/_checkpoint")
    return SF.daily_change_counts(spark.read.parquet(f"{state}/partials"))


def feed_windowed_revenue_watermark(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Stream delivered feed files into closed hourly revenue windows."""
    SF.windowed_revenue_stream(spark, landing, f"{state}/windows", f"{state}/_checkpoint")
    return spark.read.parquet(f"{state}/windows")
