"""Gold jobs: dimensions, fact, flat and summary views, and their publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import common
from strata.jobs.common import AS_OF, bronze, store
from strata.jobs.silver import labelled_counts
from strata.plans import gold as G
from strata.plans import reach
from strata.sources import contracts as C

GOLD_LAYER = "gold"


def dim_customers_from(spark: SparkSession, root: str) -> DataFrame:
    return G.dim_customers(common.customers(spark, root), bronze(spark, root, C.DEMOGRAPHICS.name),
                           bronze(spark, root, C.LOCATIONS.name), AS_OF)


def dim_products_from(spark: SparkSession, root: str) -> DataFrame:
    return G.dim_products(common.products(spark, root), common.categories(spark, root))


def sales_flat_from(spark: SparkSession, root: str) -> DataFrame:
    return G.sales_flat(common.sales(spark, root), dim_customers_from(spark, root),
                        dim_products_from(spark, root))


def product_months_from(spark: SparkSession, root: str) -> DataFrame:
    return G.product_months(common.sales(spark, root), dim_products_from(spark, root))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: Silver customers enriched from the ERP extracts."""
    return dim_customers_from(spark, root)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: current version of each product with its category."""
    return dim_products_from(spark, root)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact with customer and product keys."""
    return G.fact_sales(common.sales(spark, root), common.customers(spark, root),
                        G.current_products(common.products(spark, root)))


def sales_flat(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines widened with customer and product attributes."""
    return sales_flat_from(spark, root)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, orders and customers per month, category and country."""
    return G.sales_summary(sales_flat_from(spark, root))


def customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Different customers per month, quarter, year and overall, by product, category
    and in total, from monthly summaries stored in the Gold layer."""
    summaries = reach.reach_summaries(store(spark), GOLD_LAYER)
    reach.rebuild(summaries, common.sales(spark, root))
    return reach.customer_reach(summaries.read(), dim_products_from(spark, root))


def publish_gold(spark: SparkSession, silver_tables: dict[str, DataFrame],
                 bronze_tables: dict[str, DataFrame], as_of=AS_OF,
                 layer: str = GOLD_LAYER) -> dict[str, DataFrame]:
    """Store the dimensions and the fact, then define the flat and summary
    views over the stored tables in the layer's catalog database.

    The customer dimension reads the raw ERP extracts (``bronze_tables``),
    whose ids it normalises itself."""
    st = store(spark)
    st.ensure_layer(layer)
    # The two dimensions are independent and written together; the fact reads
    # the stored dimensions.
    dims = st.replace_many([
        (G.dim_customers(silver_tables[C.CUSTOMERS.name], bronze_tables[C.DEMOGRAPHICS.name],
                         bronze_tables[C.LOCATIONS.name], as_of), layer, "dim_customers"),
        (G.dim_products(silver_tables[C.PRODUCTS.name], silver_tables[C.CATEGORIES.name]), layer, "dim_products"),
    ])
    dim_c, dim_p = dims["dim_customers"], dims["dim_products"]
    fact = st.replace(G.fact_sales(silver_tables[C.SALES.name], dim_c, dim_p), layer, "fact_sales")
    spark.sql(f"""CREATE OR REPLACE VIEW `{layer}`.sales_flat AS
        SELECT f.sls_ord_num, f.order_date, f.sales_amount, f.quantity, f.price, f.cst_id,
               c.first_name, c.last_name, c.gender, c.birth_date, c.country,
               f.prd_id, p.prd_nm, p.cat, p.subcat, p.prd_line_desc
        FROM `{layer}`.fact_sales f
        LEFT JOIN `{layer}`.dim_customers c ON f.cst_id = c.cst_id
        LEFT JOIN `{layer}`.dim_products p ON f.prd_id = p.prd_id""")
    spark.sql(f"""CREATE OR REPLACE VIEW `{layer}`.sales_summary AS
        SELECT trunc(order_date, 'MM') AS order_month, cat AS category, country,
               sum(sales_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
               count(DISTINCT sls_ord_num) AS orders, count(DISTINCT cst_id) AS customers
        FROM `{layer}`.sales_flat
        GROUP BY trunc(order_date, 'MM'), cat, country""")
    return {"dim_customers": dim_c, "dim_products": dim_p, "fact_sales": fact,
            "sales_flat": spark.table(f"`{layer}`.sales_flat"),
            "sales_summary": spark.table(f"`{layer}`.sales_summary")}


GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales", "sales_flat", "sales_summary")


def build_gold_layer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema from this input's Silver results; row counts."""
    bronze_tables = {c.name: bronze(spark, root, c.name) for c in C.BRONZE_TABLES}
    silver_tables = {c.name: common.silver(spark, root, c.name) for c in C.BRONZE_TABLES}
    gold = publish_gold(spark, silver_tables, bronze_tables)
    return labelled_counts([(n, gold[n]) for n in GOLD_OBJECTS], "object_name", "row_count")
