"""Bronze quality jobs: key checks, completeness, value domains, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_yyyymmdd
from strata.functions.text import match_key
from strata.jobs.common import AS_OF, bronze
from strata.jobs.silver import SILVER_LAYER, labelled_counts, refresh_silver
from strata.operators import quality as Q
from strata.plans.silver import SILVER_BUILDERS
from strata.sources import contracts as C
from strata.sources.tables import catalog_created_at

CUSTOMER_NULL_COLUMNS = {
    "null_cst_id": "cst_id", "null_cst_key": "cst_key",
    "null_empty_firstname": "cst_firstname", "null_empty_lastname": "cst_lastname",
    "null_marital_status": "cst_marital_status", "null_gender": "cst_gndr",
    "null_create_date": "cst_create_date",
}


def _customers(spark, root):
    return bronze(spark, root, C.CUSTOMERS.name)


def customer_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids (NULL included) held by more than one row."""
    return Q.duplicate_keys(_customers(spark, root), ["cst_id"])


def customer_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows without a customer id, as one row (none when there are none)."""
    return Q.null_keys(_customers(spark, root), "cst_id")


def customer_key_issues(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated customer ids with their issue type."""
    return Q.key_issues(_customers(spark, root), "cst_id")


def customer_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per customer column; blank names count as missing."""
    return Q.completeness(_customers(spark, root), CUSTOMER_NULL_COLUMNS,
                          blank_is_missing=["cst_firstname", "cst_lastname"])


def customer_gender_values(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw gender code."""
    return Q.value_frequencies(_customers(spark, root), "cst_gndr", "GENDER_VALUES")


def customer_marital_values(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw marital status code."""
    return Q.value_frequencies(_customers(spark, root), "cst_marital_status", "MARITAL_STATUS_VALUES")


def customer_string_quality(spark: SparkSession, root: str) -> DataFrame:
    """Names with leading padding, and blank names."""
    return Q.string_quality(_customers(spark, root),
                            {"firstname": "cst_firstname", "lastname": "cst_lastname"})


def customer_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary with uniqueness and quality percentages."""
    return Q.quality_summary(_customers(spark, root), "cst_id", "cst_firstname")


def customer_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The whole customer assessment in one result: every check's rows as
    (check_name, metric, value, detail) so that one table holds them all.

    The checks share work: completeness, string quality and the summary are
    one aggregation over the table; duplicate keys, NULL keys and key issues
    all come from one grouping by customer id; the two value frequencies are
    one grouping each.  Four scans in all instead of eight.
    """
    cust = _customers(spark, root)

    def long_form(name: str, df: DataFrame, key_cols: list[str], metrics: list[str]) -> DataFrame:
        detail = (F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key_cols])
                  if key_cols else F.lit(None).cast("string"))
        return df.select(F.lit(name).alias("check_name"), detail.alias("detail"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ])).alias("m")).select("check_name", "m.metric", "m.value", "detail")

    # One aggregation for every one-row check, unpivoted in place.
    names = {"firstname": "cst_firstname", "lastname": "cst_lastname"}
    combined = Q.one_row_checks(cust, CUSTOMER_NULL_COLUMNS, ["cst_firstname", "cst_lastname"], names,
                                "cst_id", "cst_firstname")
    one_row = {"completeness": list(CUSTOMER_NULL_COLUMNS) + ["total_records"],
               "string_quality": [f"{p}_whitespace_issues" for p in names] + [f"empty_{p}" for p in names],
               "quality_summary": ["total_records", "unique_customers", "duplicate_records", "null_primary_keys",
                                   "incomplete_names", "data_uniqueness_pct", "data_quality_score_pct"]}
    no_detail = F.lit(None).cast("string")
    parts = [combined.select(F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value"), no_detail.alias("detail"))
        for check, metrics in one_row.items() for m in metrics])).alias("r")).select("r.*")]

    # One grouping by id for the three key checks, unpivoted in place.
    per_id = cust.groupBy("cst_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("cst_id").isNull() | (F.col("n") > 1))
    id_text = F.coalesce(F.col("cst_id").cast("string"), F.lit("NULL"))
    issue = F.when(F.col("cst_id").isNull(), "NULL_PRIMARY_KEY").otherwise("DUPLICATE_PRIMARY_KEY")
    n = F.col("n").cast("double")

    def check_row(check: str, metric: str, detail):
        return F.struct(F.lit(check).alias("check_name"), F.lit(metric).alias("metric"),
                        n.alias("value"), detail.alias("detail"))

    key_rows = F.array(
        F.when(F.col("n") > 1, check_row("duplicate_keys", "duplicate_count", id_text)),
        F.when(F.col("cst_id").isNull(), check_row("null_keys", "null_key_count", id_text)),
        check_row("key_issues", "record_count", F.concat_ws(",", id_text, issue)))
    parts.append(per_id.select(F.explode(key_rows).alias("r")).where(F.col("r").isNotNull()).select("r.*"))
    parts.append(long_form("gender_values", Q.value_frequencies(cust, "cst_gndr", "GENDER_VALUES"),
                           ["cst_gndr"], ["record_count"]))
    parts.append(long_form("marital_values", Q.value_frequencies(cust, "cst_marital_status", "MARITAL_STATUS_VALUES"),
                           ["cst_marital_status"], ["record_count"]))
    return reduce(DataFrame.unionByName, parts)


def bronze_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each Bronze table, labelled."""
    return labelled_counts([(c.label, bronze(spark, root, c.name)) for c in C.BRONZE_TABLES],
                           "TableName", "RecordCount")


def preview_customers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the Bronze customer table (a spot check)."""
    return Q.preview(_customers(spark, root), n)


def sales_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys held by several rows, with the number of exact repeats."""
    df = bronze(spark, root, C.SALES.name)
    per_row = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
                 .select(match_key("sls_ord_num").alias("ord_key"),
                         match_key("sls_prd_key").alias("prd_key"), "n"))
    return (per_row.groupBy("ord_key", "prd_key")
                   .agg(F.sum("n").cast("bigint").alias("line_count"),
                        F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("line_count") > 1)
                   .select("ord_key", "prd_key", "line_count",
                           (F.col("line_count") - F.col("distinct_rows")).alias("exact_repeats")))


def bronze_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks, padded and distinct values of every Bronze column."""
    return reduce(DataFrame.unionByName,
                  [Q.column_profile(bronze(spark, root, c.name), c.name) for c in C.BRONZE_TABLES])


def table_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Key quality of each Bronze table against its dedup key."""
    return reduce(DataFrame.unionByName,
                  [Q.key_scorecard(bronze(spark, root, c.name), c.name, list(c.dedup_key))
                   for c in C.BRONZE_TABLES])


def invalid_sales_dates(spark: SparkSession, root: str) -> DataFrame:
    """Missing, invalid and valid YYYYMMDD values of the three sales dates."""
    df = bronze(spark, root, C.SALES.name)
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    aggs = []
    for i, c in enumerate(cols):
        d = parse_yyyymmdd(c)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(c).isNotNull() & d.isNull()).alias(f"i{i}"),
                 F.count(d).alias(f"v{i}"), F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_values"),
        F.col(f"i{i}").alias("invalid_values"), F.col(f"v{i}").alias("valid_values"),
        F.col(f"lo{i}").alias("min_valid"), F.col(f"hi{i}").alias("max_valid"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def oversize_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Bronze text values longer than their declared length."""
    return reduce(DataFrame.unionByName, [
        Q.oversize_values(bronze(spark, root, c.name), c.name,
                          {col: c.max_length(col) for col in c.text_columns})
        for c in C.BRONZE_TABLES])


def layer_inventory(spark: SparkSession, layer: str) -> DataFrame:
    """The source tables that a layer's catalog database holds, by name, with
    creation time and row count.  Only reads the catalog; other jobs' tables in
    the layer are not listed."""
    names = sorted(c.name for c in C.BRONZE_TABLES if spark.catalog.tableExists(f"{layer}.{c.name}"))
    created = [(n, catalog_created_at(spark, f"`{layer}`.`{n}`")) for n in names]
    meta = spark.createDataFrame(created, "table_name string, created_at timestamp_ntz")
    if not names:
        return meta.withColumn("row_count", F.lit(0).cast("bigint"))
    counts = labelled_counts([(n, spark.table(f"`{layer}`.`{n}`")) for n in names], "table_name", "row_count")
    return meta.join(counts, "table_name").orderBy("table_name")


def silver_layer_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the Silver layer, then list its tables with creation time, row
    count and whether their columns are those that the cleansing declares."""
    refresh_silver(spark, {c.name: bronze(spark, root, c.name) for c in C.BRONZE_TABLES})
    declared = [(c.name, spark.table(f"`{SILVER_LAYER}`.`{c.name}`").dtypes
                 == SILVER_BUILDERS[c.name](spark.createDataFrame([], c.struct), AS_OF).dtypes) for c in C.BRONZE_TABLES]
    return (layer_inventory(spark, SILVER_LAYER)
            .join(spark.createDataFrame(declared, "table_name string, schema_as_declared boolean"), "table_name").orderBy("table_name"))
