"""The incremental sales change feed: deciding changes, current state and merge.

A feed row names an order line by (order number, product key), trimmed and
compared ignoring case.  For each line the *deciding* change is its row with
the latest extraction time, then the highest sequence number; arrival order
never matters, so late rows are handled by construction.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_yyyymmdd
from strata.operators.ranking import range_partitioned
from strata.plans.silver import SILVER_SCHEMAS, cleanse_sales_values
from strata.sources import contracts as C

SALES_COLUMNS = [c for c, _ in C.SALES.columns]


def line_key(df: DataFrame) -> DataFrame:
    """Add the comparison key of an order line."""
    return df.withColumns({"__ord_key": F.upper(F.trim("sls_ord_num")),
                           "__prd_key": F.upper(F.trim("sls_prd_key"))})


def change_code() -> Column:
    return F.upper(F.trim("change_type"))


def keyed_feed(feed: DataFrame) -> DataFrame:
    return line_key(feed.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()))


def deciding_changes(feed: DataFrame) -> DataFrame:
    """One row per line key: its deciding change (latest extracted_at, then
    highest feed_seq).  ``max_by`` over a struct is an aggregation, so partial
    aggregation reduces a much-changed line before the shuffle."""
    k = keyed_feed(feed)
    payload = F.struct(*[F.col(c) for c in k.columns])
    order = F.struct("extracted_at", "feed_seq")
    return (k.groupBy("__ord_key", "__prd_key").agg(F.max_by(payload, order).alias("__d"))
            .select("__d.*"))


# Stored order lines: the cleansed columns, and of a line that the feed has
# changed, the change that decided it.  Deleted lines stay, marked, so that a
# change that arrives late can't bring them back.
LINES_SCHEMA = ", ".join([*(f"{c} {t}" for c, t in SILVER_SCHEMAS[C.SALES.name].items() if c in SALES_COLUMNS),
                          "last_feed_seq bigint", "last_extracted_at timestamp_ntz", "deleted boolean"])


def decided_lines(feed: DataFrame) -> DataFrame:
    """The deciding change of every line in the feed, cleansed, as in ``LINES_SCHEMA``."""
    return sent_lines(deciding_changes(feed))


def sent_lines(feed: DataFrame, *by: str) -> DataFrame:
    """What each feed row makes of its line, cleansed, as in ``LINES_SCHEMA``, then ``by``."""
    schema = SILVER_SCHEMAS[C.SALES.name]
    return cleanse_sales_values(feed).select(
        *(F.col(c).cast(schema[c]).alias(c) for c in SALES_COLUMNS), F.col("feed_seq").alias("last_feed_seq"),
        F.col("extracted_at").alias("last_extracted_at"), (change_code() == "D").alias("deleted"), *by)


def merged_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored lines after feed rows: the latest change of a line takes the place
    of all that is stored of it.  Applying rows again, or in another order,
    gives the same lines."""
    return latest_lines(lines.unionByName(decided_lines(feed)))


def latest_lines(lines: DataFrame, *by: str) -> DataFrame:
    """The latest change of every line that has one, and all rows of the others.

    ``by`` are further columns that are equal where the order is; rows partitioned by
    them aren't shuffled."""
    both = line_key(lines)
    key = Window.partitionBy(*by, "__ord_key", "__prd_key")
    order = key.orderBy(F.desc_nulls_last("last_extracted_at"), F.desc_nulls_last("last_feed_seq"))
    return (both.withColumns({"__rank": F.row_number().over(order), "__changed": F.max("last_feed_seq").over(key).isNotNull()})
            .where("__rank = 1 or not __changed").select(*lines.columns))


def unchanged_lines(silver: DataFrame, *by: str) -> DataFrame:
    """Silver order lines that no feed has changed yet, as in ``LINES_SCHEMA``, then ``by``."""
    return silver.select(*SALES_COLUMNS, F.lit(None).cast("bigint").alias("last_feed_seq"),
                         F.lit(None).cast("timestamp_ntz").alias("last_extracted_at"), F.lit(False).alias("deleted"), *by)


def current_state(feed: DataFrame) -> DataFrame:
    """Current cleansed state of every line in the feed."""
    return decided_lines(feed).where("not deleted").drop("deleted")


def state_as_of(feed: DataFrame, as_of_time: _dt.datetime) -> DataFrame:
    """State of every line as it stood just before ``as_of_time``."""
    cut = feed.where(F.col("extracted_at") < F.lit(as_of_time).cast("timestamp_ntz"))
    return current_state(cut).drop("last_extracted_at")


def sent_changes(feed: DataFrame, side: str) -> DataFrame:
    """What each feed row says of its line: ``ord_key`` and ``prd_key``, and in
    columns that start with ``side`` its number, time, code and amount (a deleted
    line has none)."""
    amount = F.when(change_code() == "D", 0).otherwise(F.col("sls_sales")).cast("decimal(20,2)")
    return keyed_feed(cleanse_sales_values(feed)).select(
        F.col("__ord_key").alias(f"{side}_ord"), F.col("__prd_key").alias(f"{side}_prd"), F.col("feed_seq").alias(f"{side}_seq"),
        F.col("extracted_at").alias(f"{side}_at"), change_code().alias(f"{side}_code"), amount.alias(f"{side}_amount"))


def quick_corrections(first: DataFrame, second: DataFrame, within: _dt.timedelta) -> DataFrame:
    """Pairs of an insert or update and an update or delete of the same line that was
    extracted later, by ``within`` at most.  Takes two sides of :func:`sent_changes`."""
    same_line = (F.col("first_ord") == F.col("second_ord")) & (F.col("first_prd") == F.col("second_prd"))
    soon = (F.col("second_at") > F.col("first_at")) & (F.col("second_at") <= F.col("first_at") + F.lit(within))
    pairs = first.where(F.col("first_code").isin("I", "U")).join(second.where(F.col("second_code").isin("U", "D")), same_line & soon)
    return pairs.select("first_seq", "second_seq", F.col("second_code").alias("change_type"),
                        F.timestamp_diff("SECOND", "first_at", "second_at").alias("seconds_between"),
                        (F.col("second_amount") - F.col("first_amount")).cast("decimal(20,2)").alias("amount_change"))


def revenue_revisions(silver: DataFrame, feed: DataFrame, first: _dt.date, months: int) -> DataFrame:
    """Each month's revenue as it was known on ``first``, a month's first day, and on
    the first days of the ``months`` - 1 months after it.

    Only feed rows extracted before such a day are known on it.  ``revision`` is the
    change since the day before it in this list, NULL where the month wasn't over.

    A line's amount counts from the day on which it is known to the day on which a
    later change takes its place.  Adding it on the one and taking it off on the
    other gives all days in one pass, without a table of lines for each of them.
    """
    changes = keyed_feed(feed).withColumn("since", F.greatest(F.lit(0), F.months_between(
        F.trunc("extracted_at", "month"), F.lit(first)).cast("int") + 1)).where(F.col("since") < months)
    last = (changes.groupBy("__ord_key", "__prd_key", "since")
            .agg(F.max_by(F.struct(*feed.columns), F.struct("extracted_at", "feed_seq")).alias("change")))
    line = Window.partitionBy("__ord_key", "__prd_key").orderBy("since")
    sent = cleanse_sales_values(last.withColumn("until", F.lead("since").over(line)).select("since", "until", "change.*"))
    replaced = last.groupBy("__ord_key", "__prd_key").agg(F.min("since").alias("until"))
    columns = ["since", "until", "sls_order_dt", "sls_sales"]
    held = line_key(silver).join(replaced, ["__ord_key", "__prd_key"], "left").withColumn("since", F.lit(0)).select(columns)
    lines = held.union(sent.where(change_code() != "D").select(columns)).where("sls_order_dt is not null")

    both = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    steps = (lines.select(F.trunc("sls_order_dt", "month").alias("order_month"), "sls_sales", F.inline(both)).where("at is not null")
             .groupBy("order_month", "at").agg(F.sum(F.col("sls_sales") * F.col("sign")).alias("revenue"), F.sum("sign").alias("lines")))
    # From here on there is a row per month and day, not per line.
    known = (steps.withColumn("day", F.explode(F.sequence("at", F.lit(months - 1)))).groupBy("order_month", "day")
             .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("lines").alias("lines"))
             .withColumn("known_at", F.add_months(F.lit(first), F.col("day"))).where("order_month < known_at"))
    before = F.lag("revenue", 1, 0).over(Window.partitionBy("order_month").orderBy("day"))
    reported = (F.col("day") > 0) & (F.col("order_month") < F.add_months("known_at", -1))
    return (known.withColumn("revision", F.when(reported, F.col("revenue") - before).cast("decimal(20,2)")).where("lines > 0")
            .select("known_at", "order_month", "revenue", "lines", "revision"))


def category_sales(lines: DataFrame, products: DataFrame, by: tuple[str, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """Revenue, units, lines and orders per month, product category and ``by``.

    ``within`` are further columns that are equal where the order number is; lines
    partitioned by them aren't shuffled to tell orders apart."""
    category = products.select(F.col("prd_key_clean").alias("sls_prd_key"), F.col("cat").alias("category"))
    group = [*by, "order_month", "category"]
    orders = (lines.join(category, "sls_prd_key", "left").withColumn("order_month", F.trunc("sls_order_dt", "month"))
              .groupBy(*within, "sls_ord_num", *group)
              .agg(F.sum("sls_sales").alias("revenue"), F.sum("sls_quantity").alias("units"), F.count(F.lit(1)).alias("lines")))
    return orders.groupBy(*group).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").alias("lines"), F.count("sls_ord_num").alias("orders"))


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows extracted before some row with a lower sequence number.

    ``max extracted_at over lower sequence numbers`` is a running maximum in
    sequence order; it is computed per range of sequence numbers and then
    corrected with the maxima of the earlier ranges (a small table with one
    row per range), so no single task sees the whole feed.
    """
    spark = feed.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = range_partitioned(feed.select("feed_seq", "extract_file", "extracted_at", "sls_order_dt"),
                              ["feed_seq"], n)
    w = Window.partitionBy("__pid").orderBy("feed_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("__prev_max", F.max("extracted_at").over(w))
    tops = local.groupBy("__pid").agg(F.max("extracted_at").alias("__part_max"))
    earlier = tops.select(F.col("__pid").alias("__opid"), F.max("__part_max").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    joined = local.join(F.broadcast(earlier), F.col("__pid") == F.col("__opid"), "inner")
    prev_max = F.greatest("__prev_max", "__before")
    # Whole seconds between two zone-less times (no session time zone involved).
    lateness = F.timestamp_diff("SECOND", F.col("extracted_at"), prev_max)
    out = joined.withColumn("lateness_seconds", lateness.cast("bigint"))
    return out.where(F.col("lateness_seconds") > 0).select(
        "feed_seq", "extract_file", "extracted_at", "lateness_seconds",
        F.datediff(F.to_date("extracted_at"), parse_yyyymmdd("sls_order_dt")).alias("order_lag_days"))


def key_change_history(feed: DataFrame) -> DataFrame:
    """Per line key: inserts, updates, deletes, first and last extraction and
    whether the line is present or deleted."""
    k = keyed_feed(feed)
    code = change_code()
    order = F.struct("extracted_at", "feed_seq")
    agg = k.groupBy("__ord_key", "__prd_key").agg(
        F.count_if(code == "I").alias("inserts"),
        F.count_if(code == "U").alias("updates"),
        F.count_if(code == "D").alias("deletes"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.max_by(code, order).alias("__last_code"))
    return agg.select(
        F.col("__ord_key").alias("ord_key"), F.col("__prd_key").alias("prd_key"),
        "inserts", "updates", "deletes", "first_extracted_at", "last_extracted_at",
        F.when(F.col("__last_code") == "D", "deleted").otherwise("present").alias("final_state"))
