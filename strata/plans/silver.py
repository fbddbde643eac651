"""Silver layer: one cleansed table per Bronze table.

Step order is part of the meaning: NULL keys are dropped first (a filter the
Parquet scan receives), duplicates are removed on the *raw* values, and only
the survivors are cleansed.  Each builder reads only its own Bronze table,
so the six loads are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.functions import (decode_gender, decode_marital_status, describe_product_line,
                              standardize_flag, standardize_gender)
from strata.operators.cleanse import (conform, decode_column, fill_defaults, null_future_dates,
                                      parse_int_dates, repair_amounts, require_not_null,
                                      split_product_key, stamp_load_time, strip_id_suffix_rule,
                                      trim_columns)
from strata.operators.history import close_validity, keep_latest, keep_one
from strata.sources import contracts as C

LOADED = ("dwh_date_loaded", "timestamp_ntz")

SILVER_SCHEMAS: dict[str, dict[str, str]] = {
    C.CUSTOMERS.name: dict(C.CUSTOMERS.columns + (LOADED,)),
    C.PRODUCTS.name: dict((
        ("prd_id", "bigint"), ("prd_key", "string"), ("cat_id", "string"),
        ("prd_key_clean", "string"), ("prd_nm", "string"), ("prd_cost", "decimal(10,2)"),
        ("prd_line", "string"), ("prd_line_desc", "string"), ("prd_start_dt", "date"),
        ("prd_end_dt", "date"), LOADED)),
    C.SALES.name: dict((
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "date"), ("sls_ship_dt", "date"), ("sls_due_dt", "date"),
        ("sls_sales", "decimal(10,2)"), ("sls_quantity", "int"), ("sls_price", "decimal(10,2)"),
        LOADED)),
    C.DEMOGRAPHICS.name: dict(C.DEMOGRAPHICS.columns + (LOADED,)),
    C.LOCATIONS.name: dict(C.LOCATIONS.columns + (LOADED,)),
    C.CATEGORIES.name: dict(C.CATEGORIES.columns + (LOADED,)),
}


def silver_customers(bronze: DataFrame, as_of=None) -> DataFrame:
    """Latest version per ``cst_id``, names trimmed, codes decoded."""
    df = require_not_null(bronze, ["cst_id"])
    df = keep_latest(df, ["cst_id"], "cst_create_date")
    df = trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = decode_column(df, "cst_marital_status", decode_marital_status)
    df = decode_column(df, "cst_gndr", decode_gender)
    return conform(stamp_load_time(df, as_of), SILVER_SCHEMAS[C.CUSTOMERS.name])


def silver_products(bronze: DataFrame, as_of=None) -> DataFrame:
    """One row per version id; category and product code split from the raw key,
    line decoded, end dates closed against the next version's start."""
    df = require_not_null(bronze, ["prd_id"])
    df = keep_latest(df, ["prd_id"], "prd_start_dt")
    df = close_validity(df, ["prd_key"], "prd_start_dt", "prd_end_dt")
    df = split_product_key(df, "prd_key")                     # from the raw, untrimmed key
    df = decode_column(df, "prd_line", describe_product_line, out="prd_line_desc")
    df = fill_defaults(df, {"prd_cost": 0})
    df = trim_columns(df, ["prd_key", "prd_nm", "prd_line"])
    return conform(stamp_load_time(df, as_of), SILVER_SCHEMAS[C.PRODUCTS.name])


def cleanse_sales_values(df: DataFrame) -> DataFrame:
    """Trim keys, parse the three dates and repair amounts from raw values."""
    df = trim_columns(df, ["sls_ord_num", "sls_prd_key"])
    df = parse_int_dates(df, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    return repair_amounts(df)


def dedup_sales(bronze: DataFrame, *by: str) -> DataFrame:
    """Raw order lines surviving the Silver deduplication (values not cleansed).

    ``by`` are further columns that are equal where the order number is; rows partitioned
    by them aren't shuffled."""
    df = require_not_null(bronze, ["sls_ord_num", "sls_prd_key"])
    return keep_latest(df, [*by, "sls_ord_num", "sls_prd_key"], "sls_order_dt")


def silver_sales(bronze: DataFrame, as_of=None) -> DataFrame:
    """Latest line per order number and product key, then cleansed."""
    df = cleanse_sales_values(dedup_sales(bronze))
    return conform(stamp_load_time(df, as_of), SILVER_SCHEMAS[C.SALES.name])


def silver_demographics(bronze: DataFrame, as_of=None) -> DataFrame:
    """Latest birth date per raw id, id prefix rule, future dates removed,
    gender standardised."""
    df = require_not_null(bronze, ["cid"])
    df = keep_latest(df, ["cid"], "bdate")
    df = strip_id_suffix_rule(df, "cid", "NAS", 3)
    df = null_future_dates(df, ["bdate"], as_of)
    df = decode_column(df, "gen", standardize_gender)
    return conform(stamp_load_time(df, as_of), SILVER_SCHEMAS[C.DEMOGRAPHICS.name])


def silver_locations(bronze: DataFrame, as_of=None) -> DataFrame:
    """One row per customer key that has a country; key and country trimmed."""
    df = require_not_null(bronze, ["cid", "cntry"])
    df = keep_one(df, ["cid"])
    df = trim_columns(df, ["cid", "cntry"])
    return conform(stamp_load_time(df, as_of), SILVER_SCHEMAS[C.LOCATIONS.name])


def silver_categories(bronze: DataFrame, as_of=None) -> DataFrame:
    """One row per category id, text trimmed, maintenance flag standardised."""
    df = require_not_null(bronze, ["id"])
    df = keep_one(df, ["id"])
    df = trim_columns(df, ["id", "cat", "subcat"])
    df = decode_column(df, "maintenance", standardize_flag)
    return conform(stamp_load_time(df, as_of), SILVER_SCHEMAS[C.CATEGORIES.name])


SILVER_BUILDERS = {
    C.CUSTOMERS.name: silver_customers,
    C.PRODUCTS.name: silver_products,
    C.SALES.name: silver_sales,
    C.DEMOGRAPHICS.name: silver_demographics,
    C.LOCATIONS.name: silver_locations,
    C.CATEGORIES.name: silver_categories,
}

# Columns whose NULLs a Silver load drops, per Bronze table.
SILVER_REQUIRED = {
    C.CUSTOMERS.name: ["cst_id"],
    C.PRODUCTS.name: ["prd_id"],
    C.SALES.name: ["sls_ord_num", "sls_prd_key"],
    C.DEMOGRAPHICS.name: ["cid"],
    C.LOCATIONS.name: ["cid", "cntry"],
    C.CATEGORIES.name: ["id"],
}

# The column whose greatest value a Silver load keeps per key (the columns above).
SILVER_LATEST = {
    C.CUSTOMERS.name: "cst_create_date",
    C.PRODUCTS.name: "prd_start_dt",
    C.SALES.name: "sls_order_dt",
    C.DEMOGRAPHICS.name: "bdate",
}
