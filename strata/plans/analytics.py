"""Sales analytics over the Silver order lines and the flat Gold table.

Per-customer questions first reduce the lines to one row per (customer,
month) or (customer, date) with partial aggregation, so the hot account
shrinks before any shuffle, and only then use windows, whose partitions are
bounded by the calendar rather than by the data volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (month_start, pct, repaired_price, repaired_sales,
                              whole_years_between)
from strata.operators.ranking import count_strictly_below
from strata.session import checkpoint_dir

REVENUE = "decimal(20,2)"


def dated_customer_lines(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    df = sales.where(F.col("sls_cust_id").isNotNull())
    return (df.groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("revenue"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"))
        .withColumn("avg_order_value", F.try_divide(F.col("revenue"), F.col("orders")).cast("double")))


def monthly_revenue_running_total(sales: DataFrame) -> DataFrame:
    """Every month from the first to the last, with running and 3-month figures.

    The windows run over one row per calendar month (a span of months, not
    the data volume), after the lines were aggregated in parallel.
    """
    monthly = (sales.where(F.col("sls_order_dt").isNotNull())
               .groupBy(month_start("sls_order_dt").alias("order_month"))
               .agg(F.sum("sls_sales").alias("revenue")))
    span = monthly.agg(F.min("order_month").alias("lo"), F.max("order_month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("order_month"))
    filled = months.join(monthly, "order_month", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast(REVENUE)))
    w = Window.orderBy("order_month")
    return filled.select(
        "order_month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        F.avg("revenue").over(w.rowsBetween(-2, 0)).cast("double").alias("avg_3m"))


def revenue_rollup(flat: DataFrame) -> DataFrame:
    df = flat.select(F.col("cat").alias("category"), F.col("subcat").alias("subcategory"), "country",
                     "sales_amount", "quantity")
    return (df.rollup("category", "subcategory", "country")
            .agg(F.sum("sales_amount").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 (F.grouping("category") + F.grouping("subcategory") + F.grouping("country"))
                 .cast("int").alias("rollup_level"))
            .select("rollup_level", "category", "subcategory", "country", "revenue", "units"))


def top_per_group(df: DataFrame, group: str, measure: str, k: int, rank_col: str) -> DataFrame:
    """Rows ranked within ``group`` by ``measure`` descending, rank <= k, ties
    kept.  Spark applies the rank limit partially before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_products_per_category(months: DataFrame, k: int = 10) -> DataFrame:
    per = (months.where(F.col("prd_id").isNotNull())
           .groupBy(F.col("cat").alias("category"), "prd_id")
           .agg(F.max("prd_nm").alias("prd_nm"), F.sum("sales_amount").cast(REVENUE).alias("revenue")))
    return top_per_group(per, "category", "revenue", k, "revenue_rank") \
        .select("category", "prd_id", "prd_nm", "revenue", "revenue_rank")


def top_customers_per_country(flat: DataFrame, k: int = 5) -> DataFrame:
    per = (flat.where(F.col("cst_id").isNotNull()).groupBy("country", "cst_id")
           .agg(F.sum("sales_amount").alias("revenue"),
                F.count_distinct("sls_ord_num").alias("orders")))
    return top_per_group(per, "country", "revenue", k, "revenue_rank") \
        .select("country", "cst_id", "revenue", "orders", "revenue_rank")


def dormant_customers(sales: DataFrame, customers: DataFrame, reference: _dt.date,
                      idle_days: int = 365) -> DataFrame:
    per = (dated_customer_lines(sales).groupBy("sls_cust_id")
           .agg(F.max("sls_order_dt").alias("last_order"), F.sum("sls_sales").alias("lifetime_revenue")))
    ref = F.lit(reference)
    idle = per.where(F.datediff(ref, F.col("last_order")) > idle_days)     # more than a year ago
    keys = customers.select(F.col("cst_id").alias("sls_cust_id"), "cst_key")
    return idle.join(keys, "sls_cust_id", "left").select(
        "sls_cust_id", "last_order", F.datediff(ref, "last_order").alias("days_since"),
        "lifetime_revenue", "cst_key")


def category_share_by_country(flat: DataFrame) -> DataFrame:
    per = flat.groupBy("country", F.col("cat").alias("category")).agg(
        F.sum("sales_amount").alias("revenue"))
    # One row per (country, category): the country window is small.
    w = Window.partitionBy("country")
    return per.withColumn("country_revenue", F.sum("revenue").over(w).cast(REVENUE)) \
        .withColumn("share_pct", F.try_divide(F.col("revenue") * 100, F.col("country_revenue")).cast("double"))


def product_lifecycle(sales: DataFrame, products: DataFrame) -> DataFrame:
    per = (sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key")
           .agg(F.min("sls_order_dt").alias("first_sale"), F.max("sls_order_dt").alias("last_sale"),
                F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("revenue")))
    start = products.groupBy(F.col("prd_key_clean").alias("sls_prd_key")).agg(
        F.min("prd_start_dt").alias("catalogue_start"))
    return per.join(start, "sls_prd_key", "left").select(
        "sls_prd_key", "first_sale", "last_sale",
        (F.datediff("last_sale", "first_sale") + 1).alias("active_days"),
        "lines", "revenue", "catalogue_start")


def customer_profile_counts(dim_customers: DataFrame) -> DataFrame:
    return dim_customers.groupBy("country", "gender", "marital_status").agg(
        F.count(F.lit(1)).alias("customers"), F.count("birth_date").alias("with_birth_date"))


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, order month) with its revenue and the
    customer's first month; the window sees at most one row per month."""
    cm = (dated_customer_lines(sales)
          .groupBy("sls_cust_id", month_start("sls_order_dt").alias("order_month"))
          .agg(F.sum("sls_sales").alias("revenue")))
    return cm.withColumn("first_month", F.min("order_month").over(Window.partitionBy("sls_cust_id")))


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    cm = customer_months(sales)
    is_new = F.col("order_month") == F.col("first_month")
    zero = F.lit(0).cast(REVENUE)
    return cm.groupBy("order_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).cast(REVENUE).alias("new_revenue"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).cast(REVENUE).alias("returning_revenue"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    cm = customer_months(sales).withColumn(
        "month_offset", F.months_between("order_month", "first_month").cast("int"))
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        pct("active_customers", "cohort_size").alias("retention_pct"))


def customer_rfm(sales: DataFrame, reference: _dt.date) -> DataFrame:
    return dated_customer_lines(sales).groupBy("sls_cust_id").agg(
        F.datediff(F.lit(reference), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        F.sum("sls_sales").alias("monetary"))


def customer_rfm_scores(sales: DataFrame, reference: _dt.date) -> DataFrame:
    """Scores 1..5 from the share of customers strictly worse on each measure.

    The counts of strictly worse customers come from distributed running
    sums over the distinct values, never from a single-task global window.
    """
    # One row per customer, computed once and checkpointed (to the shared
    # checkpoint folder): the count and the three ranks all read it.
    checkpoint_dir(sales.sparkSession)
    rfm = customer_rfm(sales, reference).checkpoint()
    n = rfm.count()   # one number: the customer count N
    scored = count_strictly_below(rfm, "recency_days", "__wr", descending=True)
    scored = count_strictly_below(scored, "frequency", "__wf")
    scored = count_strictly_below(scored, "monetary", "__wm")

    def score(w):
        return (F.floor(F.col(w) * 5 / F.lit(max(n, 1))) + 1).cast("int")

    return scored.select(
        "sls_cust_id", "recency_days", "frequency", "monetary",
        score("__wr").alias("r_score"), score("__wf").alias("f_score"), score("__wm").alias("m_score"),
    ).withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                      F.col("m_score").cast("string")))


def order_gap_days(sales: DataFrame) -> DataFrame:
    days = dated_customer_lines(sales).select("sls_cust_id", "sls_order_dt").distinct()
    w = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    gaps = days.withColumn("gap", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(w)))
    per = gaps.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").cast("double").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.max_by("gap", "sls_order_dt").cast("int").alias("last_gap_days"))
    return per.where(F.col("order_days") >= 2)


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    df = sales.where(F.col("sls_order_dt").isNotNull())
    lead = F.datediff("sls_ship_dt", "sls_order_dt")
    return df.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(lead).cast("double").alias("avg_ship_days"),
        F.max(lead).cast("int").alias("max_ship_days"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(age) -> F.Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("Unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def age_band_revenue(flat: DataFrame) -> DataFrame:
    age = whole_years_between("birth_date", "order_date")
    return flat.groupBy(age_band(age).alias("age_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"),
        F.count_distinct("cst_id").alias("customers"))


PRODUCT_LINES = {"mountain": "Mountain", "road": "Road", "touring": "Touring", "other": "Other"}


def conditional_sums(df: DataFrame, group: list, key, cases: dict, measure: str) -> DataFrame:
    """Pivot by conditional sums: one column per case, 0 where none."""
    zero = F.lit(0).cast(REVENUE)
    return df.groupBy(*group).agg(*[
        F.coalesce(F.sum(F.when(key == value, F.col(measure))), zero).cast(REVENUE).alias(name)
        for name, value in cases.items()])


def product_line_mix_pivot(months: DataFrame) -> DataFrame:
    df = months.where(F.col("prd_id").isNotNull())
    out = conditional_sums(df, [F.col("cat").alias("category")], F.col("prd_line_desc"),
                           PRODUCT_LINES, "sales_amount")
    total = sum((F.col(c) for c in PRODUCT_LINES), F.lit(0).cast(REVENUE))
    return out.withColumn("total", total.cast("decimal(22,2)"))


def yearly_country_revenue_pivot(flat: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    year = F.year("order_date")
    df = flat.where(year.between(first_year, last_year))
    return conditional_sums(df, ["country"], year,
                            {f"y{y}": y for y in range(first_year, last_year + 1)}, "sales_amount")


def category_yoy_growth(months: DataFrame) -> DataFrame:
    per = (months.where(F.col("order_date").isNotNull())
           .groupBy(F.col("cat").alias("category"), F.year("order_date").alias("order_year"))
           .agg(F.sum("sales_amount").cast(REVENUE).alias("revenue")))
    prev = per.select(F.col("category").alias("__c"), (F.col("order_year") + 1).alias("__y"),
                      F.col("revenue").alias("prev_revenue"))
    joined = per.join(prev, per["category"].eqNullSafe(prev["__c"]) & (per["order_year"] == prev["__y"]), "left")
    return joined.select(
        "category", "order_year", "revenue", "prev_revenue",
        F.when(F.col("prev_revenue") != 0,
               pct(F.col("revenue") - F.col("prev_revenue"), "prev_revenue")).alias("growth_pct"))


def order_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        F.sum("sls_sales").alias("revenue"),
        F.min("sls_order_dt").alias("order_date"),
        F.count_distinct("sls_cust_id").alias("customers"))


def sales_amount_repairs(survivors: DataFrame) -> DataFrame:
    """Counts of each repair rule firing on raw (deduplicated) order lines."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    sales_bad = s.isNull() | (s <= 0)
    both = q.isNotNull() & p.isNotNull()
    price_bad = p.isNull() | (p == 0)
    can_divide = q.isNotNull() & (q != 0) & s.isNotNull()
    negative = (repaired_sales(s, q, p) < 0) | (repaired_price(s, q, p) < 0)
    return survivors.agg(
        F.count(F.lit(1)).alias("surviving_lines"),
        F.count_if(sales_bad & both).alias("sales_derived"),
        F.count_if(sales_bad & ~both).alias("sales_zeroed"),
        F.count_if(q.isNull() | (q < 0)).alias("quantity_zeroed"),
        F.count_if(price_bad & can_divide).alias("price_derived"),
        F.count_if(price_bad & ~can_divide).alias("price_zeroed"),
        F.count_if(p < 0).alias("price_negated"),
        F.count_if(negative).alias("negative_outputs"))


def sales_price_mismatch(sales: DataFrame) -> DataFrame:
    diff = F.col("sls_sales") - F.col("sls_quantity") * F.col("sls_price")
    mismatch = F.col("sls_sales") != F.col("sls_quantity") * F.col("sls_price")
    return sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(mismatch).alias("mismatched_lines"),
        F.coalesce(F.sum(F.when(mismatch, F.abs(diff))), F.lit(0)).cast("decimal(22,2)").alias("mismatch_amount"))


def date_order_violations(sales: DataFrame) -> DataFrame:
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    return sales.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(o.isNull()).alias("missing_order_date"),
        F.count_if(s < o).alias("ship_before_order"),
        F.count_if(d < s).alias("due_before_ship"),
        F.count_if(d < o).alias("due_before_order"))


def open_order_peaks(sales: DataFrame, last_day: _dt.date) -> DataFrame:
    """Per product, the most lines open on one day up to ``last_day``, the first
    such day, and how many are open on ``last_day``.

    A line opens on its order date and closes on its ship date.  Openings and
    closings are summed per product and day, so a running sum sees no more rows
    of a product than there are days, however well it sells.
    """
    opened, closed, last = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.lit(last_day)
    lines = sales.where((opened <= last) & (closed.isNull() | (closed > opened)))
    steps = F.array(F.struct(opened.alias("day"), F.lit(1).alias("step")), F.struct(closed.alias("day"), F.lit(-1).alias("step")))
    days = (lines.select("sls_prd_key", F.explode(steps).alias("s")).where(F.col("s.day") <= last)
            .groupBy("sls_prd_key", "s.day").agg(F.sum("s.step").alias("step")))
    so_far = Window.partitionBy("sls_prd_key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("open", F.sum("step").over(so_far)).groupBy("sls_prd_key")
            .agg(F.max("open").alias("peak_lines"), F.min_by("day", F.struct(-F.col("open"), "day")).alias("peak_date"),
                 F.sum("step").alias("open_lines")))
