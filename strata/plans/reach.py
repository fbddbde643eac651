"""How many different customers were reached, from stored monthly sketches.

A summary row holds a product's lines in one month and a sketch of the customers
on them.  Sketches merge without counting a customer twice, so longer periods
and groups of products are answered from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.sources.buckets import BucketedTable
from strata.sources.shared import stored
from strata.sources.tables import TableStore

# 2**15 registers: a standard error of 0.6%, so 5% is never exceeded in practice.
REGISTER_BITS = 15
SUMMARY_SCHEMA = "order_month date, sls_prd_key string, lines bigint, customers binary"
_MONTHS = 12 * 10_000   # a bucket for each month of the years 0 to 9999


def reach_summaries(store: TableStore, layer: str, table: str = "customer_reach") -> BucketedTable:
    """The stored summaries, each month in a part of its own."""
    month = F.year("order_month") * 12 + F.month("order_month") - 1
    return BucketedTable(store, layer, table, SUMMARY_SCHEMA, month, _MONTHS)


def monthly_reach(sales: DataFrame) -> DataFrame:
    """Summary rows of order lines; those without a date or customer are left out."""
    return (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month"), "sls_prd_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("sls_cust_id", REGISTER_BITS).alias("customers")))


def add_months(summaries: BucketedTable, sales: DataFrame) -> list[int]:
    """Store the summaries of the months in ``sales``, which holds all lines of each.

    Other months are neither read nor written; a month that is there already is replaced."""
    return summaries.merge(stored(monthly_reach(sales), "reach"), lambda _, new: new)


def rebuild(summaries: BucketedTable, sales: DataFrame) -> None:
    """Store the summaries of all months in ``sales`` and empty the others."""
    new = stored(monthly_reach(sales), "reach")
    months = {r[0] for r in new.select(summaries.bucket).distinct().collect()}
    summaries.write(new, sorted(months | summaries.held()))


def customer_reach(summaries: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and estimated customers per month, quarter, year and overall, each by
    product, by category and in total.

    ``products`` is the product dimension.  A group's estimate is within a few
    percent of its distinct customers.
    """
    category = products.select(F.col("prd_key_clean").alias("sls_prd_key"), F.col("cat").alias("category"))
    periods = [*((p, F.trunc("order_month", p)) for p in ("month", "quarter", "year")), ("all", F.lit(None).cast("date"))]
    levels = [("product", F.col("sls_prd_key")), ("category", F.col("category")), ("all", F.lit(None).cast("string"))]
    period = F.explode(F.array(*(F.struct(F.lit(n).alias("period_type"), c.alias("period_start")) for n, c in periods)))
    level = F.explode(F.array(*(F.struct(F.lit(n).alias("product_level"), c.alias("product_group")) for n, c in levels)))
    by_period = summaries.join(category, "sls_prd_key", "left").withColumn("period", period)
    return (by_period.withColumn("level", level).select("period.*", "level.*", "lines", "customers")
            .groupBy("period_type", "period_start", "product_level", "product_group")
            .agg(F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")))
