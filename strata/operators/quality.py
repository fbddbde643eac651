"""Data-quality reports over whole tables.

Each report is a single aggregation (partial aggregates on every task, one
small final merge), so it scales with the table and never gathers rows on
the driver.  The reports accept any table; the customer presets in
``strata.jobs.quality`` fix the columns and labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import pct
from strata.functions.text import char_length, is_blank, is_padded, match_key
from strata.operators.history import key_columns


def row_counts(tables: Sequence[tuple[str, DataFrame]], label_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One labelled row count per table, stacked; the counts run as one Spark
    job (counts of Parquet tables read no column data)."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(label).alias(label_col), F.col(count_col)) for label, df in tables]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows (a spot check); ordered first when ``order_by`` is given,
    which makes the result repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def count_when(cond: Column) -> Column:
    """Conditional count that is NULL on an empty input (a SUM of 0/1)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "duplicate_count") -> DataFrame:
    """Keys occurring more than once, with their row count; NULL is a group too."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1))


def null_keys(df: DataFrame, key: str, count_col: str = "null_key_count") -> DataFrame:
    """The NULL-key group and its size; no row when there is none."""
    return (df.where(F.col(key).isNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_col)))


def key_issues(df: DataFrame, key: str) -> DataFrame:
    """NULL or repeated keys with ``record_count`` and ``issue_type``."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
              .where(F.col(key).isNull() | (F.col("record_count") > 1))
              .withColumn("issue_type", F.when(F.col(key).isNull(), F.lit("NULL_PRIMARY_KEY"))
                          .otherwise(F.lit("DUPLICATE_PRIMARY_KEY"))))


def completeness(df: DataFrame, columns: Mapping[str, str], blank_is_missing: Sequence[str],
                 check_type: str = "NULL_ANALYSIS") -> DataFrame:
    """One row with each column's missing count (``out name -> column``)."""
    aggs = []
    for out, c in columns.items():
        missing = F.col(c).isNull()
        if c in blank_is_missing:
            missing = missing | is_blank(c)
        aggs.append(count_when(missing).alias(out))
    aggs.append(F.count(F.lit(1)).alias("total_records"))
    return df.agg(*aggs).select(F.lit(check_type).alias("check_type"), "*")


def value_frequencies(df: DataFrame, col: str, check_type: str) -> DataFrame:
    """Rows per non-NULL value, values equal ignoring case and trailing spaces
    forming one group (any one spelling shown); most frequent first."""
    return (df.where(F.col(col).isNotNull())
              .groupBy(match_key(col).alias("__k"))
              .agg(F.min(col).alias(col), F.count(F.lit(1)).alias("record_count"))
              .select(F.lit(check_type).alias("check_type"), col, "record_count")
              .orderBy(F.desc("record_count"), F.asc(col)))


def string_quality(df: DataFrame, columns: Mapping[str, str], check_type: str = "STRING_QUALITY_ISSUES",
                   trailing: bool = False) -> DataFrame:
    """Per text column, padded values and blank values.

    ``columns`` maps a prefix to a column: ``<prefix>_whitespace_issues``
    counts values that differ from themselves trimmed when trailing spaces
    are ignored, that is values with leading padding before some non-space
    character (or, when ``trailing``, any value with padding at either end);
    ``empty_<prefix>`` counts blanks.
    """
    aggs = []
    for prefix, c in columns.items():
        padded = is_padded(c) if trailing else F.rtrim(c) != F.trim(c)
        aggs.append(count_when(F.col(c).isNotNull() & padded).alias(f"{prefix}_whitespace_issues"))
    for prefix, c in columns.items():
        aggs.append(count_when(F.col(c).isNotNull() & is_blank(c)).alias(f"empty_{prefix}"))
    return df.agg(*aggs).select(F.lit(check_type).alias("check_type"), "*")


def quality_summary(df: DataFrame, key: str, name_col: str, check_type: str = "QUALITY_SUMMARY") -> DataFrame:
    """Totals, distinct keys, duplicates, NULL keys, incomplete names and two
    percentages (uniqueness and overall score), rounded to 2 places."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(key).alias("unique_customers"),
        count_when(F.col(key).isNull()).alias("null_primary_keys"),
        count_when(F.col(name_col).isNull() | is_blank(name_col)).alias("incomplete_names"),
    )
    dup = F.col("total_records") - F.col("unique_customers")
    return agg.select(
        F.lit(check_type).alias("check_type"),
        "total_records", "unique_customers",
        dup.alias("duplicate_records"),
        "null_primary_keys", "incomplete_names",
        pct("unique_customers", "total_records").alias("data_uniqueness_pct"),
        pct(F.col("total_records") - F.col("null_primary_keys") - dup - F.col("incomplete_names"),
            "total_records").alias("data_quality_score_pct"),
    )


def one_row_checks(df: DataFrame, null_columns: Mapping[str, str], blank_is_missing: Sequence[str],
                   name_columns: Mapping[str, str], key: str, name_col: str) -> DataFrame:
    """Completeness, string quality and the quality summary as one aggregation
    (one scan), with the columns of all three reports."""
    aggs = []
    for out, c in null_columns.items():
        missing = F.col(c).isNull() | (is_blank(c) if c in blank_is_missing else F.lit(False))
        aggs.append(count_when(missing).alias(out))
    for prefix, c in name_columns.items():
        aggs.append(count_when(F.col(c).isNotNull() & (F.rtrim(c) != F.trim(c))).alias(f"{prefix}_whitespace_issues"))
    for prefix, c in name_columns.items():
        aggs.append(count_when(F.col(c).isNotNull() & is_blank(c)).alias(f"empty_{prefix}"))
    aggs += [F.count(F.lit(1)).alias("total_records"),
             F.count_distinct(key).alias("unique_customers"),
             count_when(F.col(key).isNull()).alias("null_primary_keys"),
             count_when(F.col(name_col).isNull() | is_blank(name_col)).alias("incomplete_names")]
    dup = F.col("total_records") - F.col("unique_customers")
    return df.agg(*aggs).select(
        "*", dup.alias("duplicate_records"),
        pct("unique_customers", "total_records").alias("data_uniqueness_pct"),
        pct(F.col("total_records") - F.col("null_primary_keys") - dup - F.col("incomplete_names"),
            "total_records").alias("data_quality_score_pct"))


def domain_conformance(df: DataFrame, key: str, domains: Mapping[str, tuple[str, Sequence[str]]],
                       check_type: str) -> DataFrame:
    """Distinct keys, rows, and rows whose value lies in each allowed set."""
    return df.agg(
        F.count_distinct(key).alias("unique_customers"),
        F.count(F.lit(1)).alias("total_records"),
        *[count_when(F.col(c).isin(list(vals))).alias(out) for out, (c, vals) in domains.items()],
    ).select(F.lit(check_type).alias("check_type"), "*")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blanks and padded values (text only) and exact
    distinct non-NULL values.

    The table is unpivoted to (column, value) and reduced by two aggregations,
    so every column's distinct count shares one shuffle instead of one
    expansion per column.
    """
    types = dict(df.dtypes)
    cols = df.columns
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(types[c] == "string").alias("is_text")) for c in cols])).alias("s")
    ).select("s.*")
    per_value = stacked.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    text = F.col("is_text")
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(text & v.isNotNull() & is_blank(v), F.col("n")).otherwise(0)).alias("blank_count"),
        F.sum(F.when(text & v.isNotNull() & is_padded(v), F.col("n")).otherwise(0)).alias("padded_count"),
        F.count(v).alias("distinct_count"),
    )
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    # An empty table has no values, but its columns are listed all the same.
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return every.join(out, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("total_rows", "null_count", "blank_count", "padded_count", "distinct_count")],
    ).orderBy(order[F.col("column_name")])


def key_scorecard(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """NULL keys, distinct keys, duplicates and exact repeats against a dedup key."""
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    k = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(key_columns(df, keys))])
    agg = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_when(key_null).alias("null_key_rows"),
        F.count_distinct(F.when(~key_null, k)).alias("distinct_keys"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "total_records",
        F.coalesce("null_key_rows", F.lit(0).cast("bigint")).alias("null_key_rows"),
        "distinct_keys",
        (F.col("total_records") - F.coalesce("null_key_rows", F.lit(0)) - F.col("distinct_keys"))
        .cast("bigint").alias("duplicate_rows"),
        (F.col("total_records") - F.col("distinct_rows")).alias("exact_repeat_rows"),
        pct("distinct_keys", "total_records").alias("key_quality_pct"),
    )


def oversize_values(df: DataFrame, table_name: str, max_lengths: Mapping[str, int]) -> DataFrame:
    """Per text column with at least one value longer than its declared length:
    the limit, how many values exceed it and the longest length found.

    One aggregation covers every column (a single scan); its one-row result is
    then unpivoted.
    """
    if not max_lengths:
        raise ValueError("no text columns")
    aggs = []
    for i, (c, limit) in enumerate(max_lengths.items()):
        length = char_length(c)
        aggs += [count_when(length > limit).alias(f"o{i}"), F.max(length).alias(f"l{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(limit).cast("int").alias("max_length"),
                              F.col(f"o{i}").alias("oversize_values"),
                              F.col(f"l{i}").cast("int").alias("longest"))
                     for i, (c, limit) in enumerate(max_lengths.items())])
    return (wide.select(F.explode(rows).alias("r"))
                .select(F.lit(table_name).alias("table_name"), "r.*")
                .where(F.col("oversize_values") > 0))
