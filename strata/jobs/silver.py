"""Silver jobs: rebuild cleansed tables from Bronze and check the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import AS_OF, bronze, store
from strata.operators.quality import domain_conformance, row_counts
from strata.plans import silver as S
from strata.sources import contracts as C

SILVER_LAYER = "silver"


def _write_silver(spark: SparkSession, root: str, name: str, as_of=AS_OF) -> DataFrame:
    df = S.SILVER_BUILDERS[name](bronze(spark, root, name), as_of)
    return store(spark).replace(df, SILVER_LAYER, name)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the Silver customer table."""
    return _write_silver(spark, root, C.CUSTOMERS.name)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the Silver product-version table."""
    return _write_silver(spark, root, C.PRODUCTS.name)


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the Silver order-line table."""
    return _write_silver(spark, root, C.SALES.name)


def silver_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the Silver ERP demographics table."""
    return _write_silver(spark, root, C.DEMOGRAPHICS.name)


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the Silver ERP location table."""
    return _write_silver(spark, root, C.LOCATIONS.name)


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the Silver product category table."""
    return _write_silver(spark, root, C.CATEGORIES.name)


def labelled_counts(tables: list[tuple[str, DataFrame]], label_col: str, count_col: str) -> DataFrame:
    """One labelled row count per table, stacked (counts run as one Spark job)."""
    return row_counts(tables, label_col, count_col)


def refresh_silver(spark: SparkSession, bronze_tables: dict[str, DataFrame], as_of=AS_OF,
                   layer: str = SILVER_LAYER) -> dict[str, DataFrame]:
    """Rebuild all six Silver tables; each becomes current only once written."""
    st = store(spark)
    st.ensure_layer(layer)
    return st.replace_many([(S.SILVER_BUILDERS[c.name](bronze_tables[c.name], as_of), layer, c.name)
                            for c in C.BRONZE_TABLES])


def refresh_silver_layer(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the Silver layer and report each table's stored row count."""
    written = refresh_silver(spark, {c.name: bronze(spark, root, c.name) for c in C.BRONZE_TABLES})
    return labelled_counts([(c.label, written[c.name]) for c in C.BRONZE_TABLES],
                           "table_name", "silver_count")


def verify_silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids, rows and rows whose decoded codes are in the allowed sets."""
    df = S.silver_customers(bronze(spark, root, C.CUSTOMERS.name), AS_OF)
    return domain_conformance(df, "cst_id", {
        "standardized_marital_status": ("cst_marital_status", ["Single", "Married", "Unknown"]),
        "standardized_gender": ("cst_gndr", ["Male", "Female", "Unknown"]),
    }, check_type="DATA_QUALITY_VERIFICATION")
