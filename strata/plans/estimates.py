"""Estimates, samples, baskets and forecasts over the order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_start

REVENUE = "decimal(20,2)"


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and a HyperLogLog++ estimate of distinct customers per month.

    The sketches are merged from partial aggregates, so the hot account costs
    no more than any other customer."""
    df = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return df.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", rsd).alias("approx_customers"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order revenue per year.

    ``percentile_approx`` returns a value of the data whose rank error is at
    most ``1 / accuracy`` of the group size."""
    df = orders.where(F.col("order_date").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "order_year", "orders",
        *[F.col("__q")[i].cast(REVENUE).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys holding at least ``min_share`` of all lines, with their
    line counts (exact counts from partial aggregates: zero counting error)."""
    df = sales.where(F.col("sls_prd_key").isNotNull())
    n = df.count()   # one number: the line count N
    counts = df.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= F.lit(n * min_share))


def stratified_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 42,
                      stratum: str = "order_month") -> DataFrame:
    """A reproducible ``fraction`` of the lines of every order month, one at least.

    A line is kept when a hash of its whole content (and the seed) falls below
    the fraction, or is its month's least.  The same lines are drawn whatever
    the partitioning, and no month is gathered in one task.  Lines without an
    order date form their own stratum.
    """
    buckets = 1_000_000
    lines = (sales.withColumn("__hash", F.xxhash64(F.lit(seed), *sales.columns))
             .withColumn(stratum, month_start("sls_order_dt")))
    least = lines.groupBy(F.col(stratum).alias("__month")).agg(F.min("__hash").alias("__least"))
    drawn = F.pmod("__hash", F.lit(buckets)) < round(fraction * buckets)
    return (lines.join(F.broadcast(least), F.col(stratum).eqNullSafe(F.col("__month")))   # a row per month
            .where(drawn | (F.col("__hash") == F.col("__least"))).select(*sales.columns, stratum))


def basket_product_pairs(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    An order holds few products, so its pairs are listed and counted, each task
    adding up its own first.  A NULL key is no product.
    """
    baskets = (sales.where(F.col("sls_ord_num").isNotNull())
               .groupBy("sls_ord_num").agg(F.array_sort(F.collect_set("sls_prd_key")).alias("items")))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "prd_key_a"))
    pairs = firsts.select("prd_key_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("prd_key_b"))
    counted = pairs.groupBy("prd_key_a", "prd_key_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    total = sales.agg(F.count_distinct("sls_ord_num")).scalar()
    return counted.select("prd_key_a", "prd_key_b", "orders", (F.col("orders") / total).cast("double").alias("support"))


def monthly_demand_forecast(flat: DataFrame, first_month: dt.date, horizon: int = 3) -> DataFrame:
    """Units per product category for ``horizon`` months from ``first_month`` on.

    Per category, an ordinary least-squares trend is fitted to the units of all
    months before ``first_month`` (closed form from sums, so it is one
    aggregation), then scaled by the category's average seasonal factor for the
    target calendar month.  Orders dated later don't count, however far ahead a
    wrong date lies.  Forecasts are never negative.  The fit is checked by a
    hold-out test: forecasting the last months from the earlier ones.
    """
    last = F.add_months(F.lit(first_month), -1)
    m = (flat.where(F.col("order_date") < F.lit(first_month))
         .groupBy(F.col("cat").alias("category"), month_start("order_date").alias("month"))
         .agg(F.sum("quantity").cast("double").alias("units"))
         .withColumn("t", F.months_between("month", last).cast("int")))   # 0 for the last month, negative before
    fit = m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("units")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    season = (m.withColumn("__avg", F.avg("units").over(Window.partitionBy("category")))
              .where(F.col("__avg") > 0)
              .groupBy(F.col("category").alias("__scat"), F.month("month").alias("cal_month"))
              .agg(F.avg(F.col("units") / F.col("__avg")).alias("factor")))
    steps = fit.select("category", "slope", "intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("forecast_month", F.add_months(last, F.col("step")))
    out = steps.join(season, F.col("category").eqNullSafe(F.col("__scat"))
                     & (F.month("forecast_month") == F.col("cal_month")), "left")
    trend = F.col("intercept") + F.col("slope") * F.col("step")
    return out.select(
        "category", "forecast_month", "step",
        F.greatest(F.lit(0.0), trend * F.coalesce("factor", F.lit(1.0))).alias("forecast_units"),
        trend.alias("trend_units"))
