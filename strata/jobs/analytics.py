"""Reporting jobs over the Silver and Gold results of the given tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.functions import erp_customer_key
from strata.jobs import common
from strata.jobs.common import REFERENCE_DATE, bronze
from strata.jobs.gold import dim_customers_from, product_months_from, sales_flat_from
from strata.operators.cleanse import split_product_key
from strata.plans import analytics as A
from strata.plans import customers as CU
from strata.plans import estimates as E
from strata.plans import integrity as I
from strata.plans import products as P
from strata.plans.silver import dedup_sales
from strata.sources import contracts as C


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue, units, first/last order and average order value per customer."""
    return A.customer_lifetime_value(common.sales(spark, root))


def monthly_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, running total and trailing three-month average."""
    return A.monthly_revenue_running_total(common.sales(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units by category, subcategory and country with subtotals."""
    return A.revenue_rollup(sales_flat_from(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-revenue products per category (ties kept)."""
    return A.top_products_per_category(product_months_from(spark, root))


def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Five highest-revenue customers per country (ties kept)."""
    return A.top_customers_per_country(sales_flat_from(spark, root))


def dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no order in the year before the reference date."""
    return A.dormant_customers(common.sales(spark, root), common.customers(spark, root), REFERENCE_DATE)


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of revenue within each country."""
    return A.category_share_by_country(sales_flat_from(spark, root))


def product_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale, active days, lines and revenue per product key."""
    return A.product_lifecycle(common.sales(spark, root), common.products(spark, root))


def customer_profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers by country, gender and marital status."""
    return A.customer_profile_counts(dim_customers_from(spark, root))


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of first-month buyers against returning ones."""
    return A.new_vs_returning_revenue(common.sales(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers of each first-purchase cohort k months later."""
    return A.customer_cohort_retention(common.sales(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5."""
    return A.customer_rfm_scores(common.sales(spark, root), REFERENCE_DATE)


def order_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Average, longest and last gap between a customer's order dates."""
    return A.order_gap_days(common.sales(spark, root))


def shipping_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Order-to-ship lead times and late shipments per order month."""
    return A.shipping_lead_times(common.sales(spark, root))


def age_band_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and customers by age band at the time of the order."""
    return A.age_band_revenue(sales_flat_from(spark, root))


def product_line_mix_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category with one column per product line."""
    return A.product_line_mix_pivot(product_months_from(spark, root))


def yearly_country_revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country with one column per year 2019-2024."""
    return A.yearly_country_revenue_pivot(sales_flat_from(spark, root))


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue growth per category."""
    return A.category_yoy_growth(product_months_from(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, revenue, date and customers per order."""
    return A.order_totals(common.sales(spark, root))


def sales_amount_repairs(spark: SparkSession, root: str) -> DataFrame:
    """How often each sales, quantity and price repair fires."""
    return A.sales_amount_repairs(dedup_sales(bronze(spark, root, C.SALES.name)))


def sales_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per order year, lines whose sales differ from quantity x price."""
    return A.sales_price_mismatch(common.sales(spark, root))


def date_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Lines with missing or out-of-sequence order, ship and due dates."""
    return A.date_order_violations(common.sales(spark, root))


def basket_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return E.basket_product_pairs(common.sales(spark, root))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return E.approx_distinct_customers_by_month(common.sales(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order revenue per year."""
    return E.approx_order_value_quantiles(A.order_totals(common.sales(spark, root)))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return E.frequent_products(common.sales(spark, root))


def stratified_sales_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of each order month's lines."""
    return E.stratified_sample(common.sales(spark, root))


def monthly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units forecast per category for the next three months."""
    return E.monthly_demand_forecast(product_months_from(spark, root), REFERENCE_DATE)


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments by recency, frequency and spend (k-means)."""
    return CU.customer_segments_kmeans(A.customer_rfm(common.sales(spark, root), REFERENCE_DATE))


SCORE_DATE = dt.date(2024, 10, 1)


def customer_return_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each customer was, on 2024-10-01, to order again within 90 days, and whether they did."""
    return CU.customer_return_scores(common.sales(spark, root), SCORE_DATE)


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed customers on no order line."""
    return I.customers_without_sales(common.customers(spark, root), bronze(spark, root, C.SALES.name))


def crm_erp_customer_match(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of CRM customers by the ERP extracts."""
    return I.crm_erp_customer_match(common.customers(spark, root), bronze(spark, root, C.DEMOGRAPHICS.name),
                                    bronze(spark, root, C.LOCATIONS.name))


def bronze_silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows split into NULL-key drops, dedup losses and Silver rows."""
    return reduce(DataFrame.unionByName,
                  [I.reconciliation(c.name, bronze(spark, root, c.name)) for c in C.BRONZE_TABLES])


def product_category_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Category prefixes without a category row and what they affect."""
    return I.product_category_gaps(common.products(spark, root), common.categories(spark, root),
                                   common.sales(spark, root))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed lines whose customer or product has no master row."""
    return I.orphan_sales(common.sales(spark, root), common.customers(spark, root), common.products(spark, root))


def gender_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose CRM gender contradicts the ERP gender."""
    return I.gender_conflicts(common.customers(spark, root), bronze(spark, root, C.DEMOGRAPHICS.name))


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw country spellings grouped by normalised form."""
    return I.country_name_variants(bronze(spark, root, C.LOCATIONS.name))


def product_validity_issues(spark: SparkSession, root: str) -> DataFrame:
    """Products whose cleansed history has inverted or missing periods."""
    return I.product_validity_issues(common.products(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Cost change between consecutive product versions."""
    return P.product_price_history(common.products(spark, root))


def product_version_as_of_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each dated order line with the product version in force that day."""
    return P.product_version_as_of_sale(common.sales(spark, root), common.products(spark, root))


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of customer attributes."""
    return CU.customer_scd2_history(bronze(spark, root, C.CUSTOMERS.name))


HISTORY_DAY = dt.date(2022, 1, 1)


def customer_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's cleansed attributes as they stood on 2022-01-01."""
    return CU.history_as_of(CU.customer_scd2_history(bronze(spark, root, C.CUSTOMERS.name)), HISTORY_DAY)


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids grouped into identities through shared keys."""
    return CU.customer_identity_resolution(spark, bronze(spark, root, C.CUSTOMERS.name),
                                           bronze(spark, root, C.DEMOGRAPHICS.name),
                                           bronze(spark, root, C.LOCATIONS.name))


def fuzzy_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer records that probably describe the same person."""
    return CU.fuzzy_duplicate_customers(bronze(spark, root, C.CUSTOMERS.name),
                                        bronze(spark, root, C.DEMOGRAPHICS.name))


def open_order_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Most order lines open on one day per product, and those open now."""
    return A.open_order_peaks(common.sales(spark, root), REFERENCE_DATE)


def column_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the undeclared Bronze tables refer to each other, and how fully."""
    tables = {c.name: bronze(spark, root, c.name) for c in C.BRONZE_TABLES}
    tables[C.PRODUCTS.name] = split_product_key(tables[C.PRODUCTS.name])
    tables[C.DEMOGRAPHICS.name] = tables[C.DEMOGRAPHICS.name].withColumn("cid", erp_customer_key("cid"))
    return I.column_references(tables)
