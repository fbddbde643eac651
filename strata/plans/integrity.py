"""Cross-table checks: coverage, reconciliation and referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import erp_customer_key, normalized_key, standardize_gender
from strata.operators.history import key_columns
from strata.plans import silver as S
from strata.sources import contracts as C
from strata.sources.shared import stored


def customers_without_sales(customers: DataFrame, bronze_sales: DataFrame) -> DataFrame:
    """Silver customers whose id appears on no order line (an anti join)."""
    # Distinct ids first: partial aggregation shrinks the hot account before the shuffle.
    buyers = (bronze_sales.where(F.col("sls_cust_id").isNotNull())
              .select(F.col("sls_cust_id").alias("cst_id")).distinct())
    return customers.join(buyers, "cst_id", "left_anti").select("cst_id", "cst_key", "cst_create_date")


def crm_erp_customer_match(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Coverage of CRM customer keys by the two ERP extracts."""
    crm = customers.select(normalized_key("cst_key").alias("key"))
    crm_keys = crm.where(F.col("key").isNotNull()).distinct()

    def coverage(source: str, erp_keys: DataFrame) -> DataFrame:
        keys = erp_keys.where(F.col("key").isNotNull()).distinct()
        flagged = keys.join(crm_keys.withColumn("matched", F.lit(True)), "key", "left")
        lacking = crm.join(keys, "key", "left_anti")
        # One aggregation over both row kinds gives the whole summary row.
        rows = flagged.select(F.lit(True).alias("is_erp"), F.coalesce("matched", F.lit(False)).alias("matched")) \
            .unionByName(lacking.select(F.lit(False).alias("is_erp"), F.lit(False).alias("matched")))
        return rows.agg(
            F.count_if("is_erp").alias("erp_keys"),
            F.count_if(F.col("is_erp") & F.col("matched")).alias("matched_keys"),
            F.count_if(~F.col("is_erp")).alias("customers_without_erp"),
        ).select(F.lit(source).alias("source"), "erp_keys", "matched_keys",
                 (F.col("erp_keys") - F.col("matched_keys")).alias("unmatched_keys"), "customers_without_erp")

    return coverage("demographics", demographics.select(erp_customer_key("cid").alias("key"))).unionByName(
        coverage("location", locations.select(normalized_key("cid").alias("key"))))


def reconciliation(table: str, bronze: DataFrame) -> DataFrame:
    """Bronze rows split into NULL-key drops, dedup losses and Silver rows."""
    required = S.SILVER_REQUIRED[table]
    has_keys = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    keys = [c for c in C.BY_NAME[table].dedup_key]
    k = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(key_columns(bronze, keys))])
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~has_keys).alias("null_key_dropped"),
        F.count_distinct(F.when(has_keys, k)).alias("silver_rows"),
    ).select(F.lit(table).alias("table_name"), "bronze_rows", "null_key_dropped",
             (F.col("bronze_rows") - F.col("null_key_dropped") - F.col("silver_rows")).alias("dedup_dropped"),
             "silver_rows")


def product_category_gaps(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    cat_keys = categories.select(normalized_key("id").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    missing = (products.where(F.col("cat_id").isNotNull())
               .withColumn("__k", normalized_key("cat_id"))
               .join(cat_keys, "__k", "left_anti"))
    per_cat = missing.groupBy("cat_id").agg(F.count(F.lit(1)).alias("product_versions"),
                                            F.count_distinct("prd_key_clean").alias("products"))
    keys = missing.select("cat_id", "prd_key_clean").distinct()
    lines = (sales.join(keys, sales["sls_prd_key"] == keys["prd_key_clean"], "inner")
             .groupBy("cat_id").agg(F.count(F.lit(1)).alias("sales_lines")))
    return per_cat.join(lines, "cat_id", "left").select(
        "cat_id", "product_versions", "products",
        F.coalesce("sales_lines", F.lit(0).cast("bigint")).alias("sales_lines"))


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    cust = customers.select(F.col("cst_id").alias("__cid"), F.lit(True).alias("__has_c")).distinct()
    prods = products.select(F.col("prd_key_clean").alias("__pkey"), F.lit(True).alias("__has_p")).distinct()
    df = (sales.join(cust, sales["sls_cust_id"] == cust["__cid"], "left")
               .join(prods, sales["sls_prd_key"] == prods["__pkey"], "left"))
    missing_c = F.col("__has_c").isNull()
    missing_p = F.col("__has_p").isNull()
    return df.where(missing_c | missing_p).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        missing_c.alias("missing_customer"), missing_p.alias("missing_product"))


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    crm = (customers.where(F.col("cst_gndr").isin("Male", "Female"))
           .select("cst_id", F.col("cst_gndr").alias("crm_gender"), normalized_key("cst_key").alias("key")))
    erp = (demographics.where(F.col("cid").isNotNull())
           .select(erp_customer_key("cid").alias("key"), standardize_gender("gen").alias("erp_gender")))
    other = F.when(F.col("crm_gender") == "Male", "Female").otherwise("Male")
    per = crm.join(erp, "key", "inner").groupBy("cst_id", "crm_gender").agg(
        F.count_if(F.col("erp_gender") == other).alias("conflicting_rows"),
        F.count_if(F.col("erp_gender") == F.col("crm_gender")).alias("agreeing_rows"))
    return per.where(F.col("conflicting_rows") > 0)


def country_name_variants(locations: DataFrame) -> DataFrame:
    df = locations.where(F.col("cntry").isNotNull())
    norm = F.upper(F.trim(F.translate("cntry", "\r\n", "")))
    return df.groupBy(norm.alias("country_norm")).agg(
        F.count_distinct("cntry").alias("raw_variants"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(normalized_key("cid")).alias("customers"))


def product_validity_issues(products: DataFrame) -> DataFrame:
    s, e = F.col("prd_start_dt"), F.col("prd_end_dt")
    per = products.groupBy("prd_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(s.isNotNull() & e.isNotNull() & (e < s)).alias("inverted_versions"),
        F.count_if(e.isNull()).alias("open_versions"),
        F.count_if(s.isNull()).alias("missing_start"))
    return per.where((F.col("inverted_versions") + F.col("missing_start") > 0) | (F.col("open_versions") > 1))


def record_fates(parsed: DataFrame, table: str) -> DataFrame:
    """What became of each parsed record of one extract on its way to Silver.

    ``invalid``: it breaks the table's contract.  ``no_key``: Silver drops it for
    a NULL.  ``outdated``: another record of its key has a later date.
    ``current``: none has; tied records all are.  The latest dates are found by an
    aggregation and joined, so a key with many records isn't gathered in one task.
    """
    required, latest = S.SILVER_REQUIRED[table], S.SILVER_LATEST.get(table)
    no_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    known = F.when(~F.col("is_valid"), "invalid").when(no_key, "no_key")
    if latest:
        keys = [f"__key{i}" for i in range(len(required))]
        parsed = parsed.withColumns({k: F.when(known.isNull(), c) for k, c in zip(keys, key_columns(parsed, required))})
        newest = parsed.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.max(latest).alias("__newest"))
        parsed = parsed.join(newest, keys, "left")
        known = known.when(~F.col("__newest").eqNullSafe(F.col(latest)), "outdated")
    return parsed.select("file_name", F.col("first_line").cast("int").alias("line_no"),
                         F.lit(table).alias("target_table"), known.otherwise("current").alias("fate"))


def column_references(tables: dict[str, DataFrame], least_coverage: float = 0.9) -> DataFrame:
    """Pairs of columns, of one table or two, whose values refer to each other.

    Text and bigint columns are indexed together: each value, with the columns
    that hold it and in how many rows.  One pass over that index counts what
    every pair shares, so no two columns are joined.  A value has at most one entry
    per column there, however many rows repeat it.  Text compares trimmed and in
    upper case; NULL and blank values are ignored.
    """
    def values(name: str, df: DataFrame) -> DataFrame:
        kinds = [(c, t) for c, t in df.dtypes if t in ("string", "bigint")]
        cells = F.array(*(F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.lit(t).alias("kind"),
                                   (normalized_key(c) if t == "string" else F.col(c).cast("string")).alias("value")) for c, t in kinds))
        return df.select(F.explode(cells).alias("cell")).select("cell.*")

    held = (reduce(DataFrame.unionAll, [values(name, df) for name, df in tables.items()]).where("value <> ''")
            .groupBy("kind", "value", "table", "column").agg(F.count(F.lit(1)).alias("rows")))
    index = stored(held.groupBy("kind", "value").agg(F.collect_list(F.struct("table", "column", "rows")).alias("columns")), "values")
    column = F.struct("c.table", "c.column")
    sizes = index.select(F.explode("columns").alias("c")).groupBy(column.alias("of")).agg(
        F.sum("c.rows").alias("rows"), F.count(F.lit(1)).alias("values"))
    shared = (index.where(F.size("columns") > 1).select(F.explode("columns").alias("child"), "columns")
              .select("child", F.explode("columns").alias("c")).select("child", column.alias("parent"))
              .groupBy(F.struct("child.table", "child.column").alias("child"), "parent").agg(F.sum("child.rows").alias("matched_rows"))
              .where("child <> parent"))
    child, parent = sizes.select(F.col("of").alias("child"), "rows"), sizes.select(F.col("of").alias("parent"), "values")
    return (shared.join(child, "child").join(parent, "parent").where(F.col("matched_rows") / F.col("rows") >= least_coverage)
            .select(F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
                    F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
                    F.col("rows").alias("child_rows"), "matched_rows", (F.col("matched_rows") / F.col("rows")).alias("coverage"),
                    F.col("values").alias("parent_values")))
