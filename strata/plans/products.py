"""Product version history: cost changes and the version in force at a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import pct
from strata.operators.history import previous_value
from strata.operators.joins import asof_join


def product_price_history(products: DataFrame) -> DataFrame:
    """Cost change between consecutive versions of each product key."""
    df = products.select("prd_id", "prd_key", "prd_start_dt", "prd_cost")
    df = previous_value(df, ["prd_key"], "prd_start_dt", "prd_cost", "previous_cost")
    change = (F.col("prd_cost") - F.col("previous_cost")).cast("decimal(11,2)")
    return df.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_cost", "previous_cost",
        change.alias("cost_change"),
        F.when(F.col("previous_cost") != 0, pct(change, "previous_cost")).alias("change_pct"))


def product_version_as_of_sale(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each dated order line with the product version in force on its order date."""
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select(
        "sls_ord_num", "sls_prd_key", F.col("sls_order_dt").alias("order_date"), "sls_price")
    versions = products.select("prd_key_clean", "prd_start_dt", "prd_id",
                               F.col("prd_cost").alias("version_cost"))
    joined = asof_join(lines, versions, "sls_prd_key", "prd_key_clean", "order_date", "prd_start_dt",
                       ["prd_id", "version_cost"])
    return joined.select("sls_ord_num", "sls_prd_key", "order_date", "prd_id", "version_cost", "sls_price",
                         (F.col("sls_price") - F.col("version_cost")).cast("decimal(11,2)").alias("margin"))
