"""Gold layer: a star schema over the Silver tables.

Dimensions carry one row per business id; the fact keeps every Silver order
line (unmatched lines get NULL keys), so joins never drop or repeat sales.
All dimensions are left to adaptive execution, which broadcasts what it measures
as small and splits the hot customer's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import as_of_date, erp_customer_key, normalized_key, standardize_gender
from strata.functions.dates import month_start
from strata.operators.history import first_per_group


def erp_by_customer_key(df: DataFrame, key_col: str = "cid", drop_nas: bool = True) -> DataFrame:
    """ERP rows with a normalised customer key (NULL keys dropped)."""
    key = erp_customer_key(key_col) if drop_nas else normalized_key(key_col)
    return df.where(F.col(key_col).isNotNull()).withColumn("__key", key)


def one_per_key(df: DataFrame, key: str, prefer: list[str]) -> DataFrame:
    """One repeatable row per key, preferring non-NULL ``prefer`` values."""
    order = [F.col(c).asc_nulls_last() for c in prefer] + \
            [F.col(c).asc_nulls_last() for c in df.columns if c not in prefer and c != key]
    return first_per_group(df, [F.col(key)], order)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  as_of=None) -> DataFrame:
    """One row per Silver customer with ERP birth date, gender fallback and country.

    ``demographics`` and ``locations`` are the raw ERP extracts; their ids are
    matched to ``cst_key`` after trimming, upper-casing and (demographics
    only) removing a leading NAS.
    """
    demo = one_per_key(erp_by_customer_key(demographics, drop_nas=True)
                       .select("__key", "gen", "bdate"), "__key", ["gen", "bdate"])
    loc = one_per_key(erp_by_customer_key(locations, drop_nas=False)
                      .select("__key", "cntry"), "__key", ["cntry"])
    c = customers.withColumn("__key", normalized_key("cst_key"))
    joined = (c.join(demo.select(F.col("__key"), F.col("gen").alias("__gen"), F.col("bdate").alias("__bdate")),
                     "__key", "left")
               .join(loc.select(F.col("__key"), F.col("cntry").alias("__cntry")), "__key", "left"))
    erp_gender = standardize_gender("__gen")
    return joined.select(
        "cst_id", "cst_key",
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != "Unknown", F.col("cst_gndr"))
         .otherwise(F.coalesce(erp_gender, F.lit("Unknown"))).alias("gender"),
        F.when(F.col("__bdate") <= as_of_date(as_of), F.col("__bdate")).alias("birth_date"),
        F.trim("__cntry").alias("country"),
    )


def current_products(products: DataFrame) -> DataFrame:
    """The version of each product with the latest start date."""
    return first_per_group(
        products, [F.col("prd_key_clean")],
        [F.col("prd_start_dt").desc_nulls_last()] +
        [F.col(c).asc_nulls_last() for c in products.columns if c not in ("prd_key_clean", "prd_start_dt")])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current version of each product with its category."""
    cats = one_per_key(categories.withColumn("__cat_key", normalized_key("id"))
                       .select("__cat_key", "cat", "subcat", "maintenance"), "__cat_key", [])
    joined = current_products(products).withColumn("__cat_key", normalized_key("cat_id")).join(cats, "__cat_key", "left")
    return joined.select("prd_key_clean", "prd_id", "prd_nm", "cat_id", "cat", "subcat", "maintenance",
                         "prd_cost", "prd_line_desc", "prd_start_dt")


def _fact_columns(df: DataFrame) -> list:
    return [F.col("sls_ord_num"), F.col("prd_id"), F.col("cst_id"),
            F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"),
            F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price")]


def _attach_dimensions(sales: DataFrame, customers: DataFrame, products: DataFrame,
                       customer_cols: list[str], product_cols: list[str]) -> DataFrame:
    c = customers.select(F.col("cst_id").alias("__cid"), *customer_cols)
    p = products.select(F.col("prd_key_clean").alias("__pkey"), "prd_id", *product_cols)
    # Lines without a customer match none; a hash in place of the id spreads them over the tasks.
    customer = F.coalesce(sales["sls_cust_id"], F.xxhash64(sales["sls_ord_num"], sales["sls_prd_key"]))
    # Hashing the dimensions, which have one row per key, leaves the lines unsorted: a task that
    # gets all lines of a large customer passes them on instead of holding them.
    return (sales.join(c.hint("shuffle_hash"), (customer == c["__cid"]) & sales["sls_cust_id"].isNotNull(), "left")
                 .withColumn("cst_id", F.col("__cid"))
                 .join(p.hint("shuffle_hash"), sales["sls_prd_key"] == p["__pkey"], "left"))


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per Silver order line with customer and product keys (NULL when
    the line's customer or product has no dimension row).

    Only the keys are needed, so Silver customers and current products will do
    in place of the dimensions."""
    return _attach_dimensions(sales, customers, products, [], []).select(*_fact_columns(sales))


FLAT_CUSTOMER_COLUMNS = ["first_name", "last_name", "gender", "birth_date", "country"]
FLAT_PRODUCT_COLUMNS = ["prd_nm", "cat", "subcat", "prd_line_desc"]


def sales_flat(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact line widened with its customer and product attributes.

    Built straight from the Silver lines: the joins that find the dimension
    keys also bring the attributes, so the fact is not joined twice.
    """
    df = _attach_dimensions(sales, customers, products, FLAT_CUSTOMER_COLUMNS, FLAT_PRODUCT_COLUMNS)
    return df.select("sls_ord_num", F.col("sls_order_dt").alias("order_date"),
                     F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
                     F.col("sls_price").alias("price"), "cst_id", *FLAT_CUSTOMER_COLUMNS,
                     "prd_id", *FLAT_PRODUCT_COLUMNS)


def product_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product and order month, with the product's attributes.

    For reports that need neither single lines nor customers.  Columns are named
    as in :func:`sales_flat`; ``order_date`` is the month's first day.  Lines are
    summed before the join, so it sees one row per product key and month.
    """
    months = sales.groupBy("sls_prd_key", month_start("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").alias("sales_amount"), F.sum("sls_quantity").alias("quantity"))
    p = products.select(F.col("prd_key_clean").alias("sls_prd_key"), "prd_id", *FLAT_PRODUCT_COLUMNS)
    return months.join(p, "sls_prd_key", "left").drop("sls_prd_key")


def widen_fact(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The flat table from a stored fact and stored dimensions (by their keys)."""
    c = customers.select(F.col("cst_id").alias("__cid"), *FLAT_CUSTOMER_COLUMNS)
    p = products.select(F.col("prd_id").alias("__pid"), *FLAT_PRODUCT_COLUMNS)
    df = (fact.join(c, fact["cst_id"] == c["__cid"], "left")
              .join(p, fact["prd_id"] == p["__pid"], "left"))
    return df.select("sls_ord_num", "order_date", "sales_amount", "quantity", "price", "cst_id",
                     *FLAT_CUSTOMER_COLUMNS, "prd_id", *FLAT_PRODUCT_COLUMNS)


def sales_summary(flat: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers per order month, category and country."""
    return (flat.groupBy(month_start("order_date").alias("order_month"),
                         F.col("cat").alias("category"), "country")
                .agg(F.sum("sales_amount").alias("revenue"),
                     F.sum("quantity").cast("bigint").alias("units"),
                     F.count_distinct("sls_ord_num").alias("orders"),
                     F.count_distinct("cst_id").alias("customers")))
