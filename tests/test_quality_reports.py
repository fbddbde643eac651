"""Customer quality reports on seven made-up Bronze customer rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.jobs.quality import CUSTOMER_NULL_COLUMNS
from strata.operators import quality as Q
from strata.plans import silver as S
from strata.sources import contracts as C

ROWS = [
    (1, "K1", "Ana", "Roe", "S", "F", dt.date(2024, 1, 1)),
    (1, "K1", " Ana", "Roe ", "M", "F", dt.date(2024, 3, 1)),
    (1, "K1", "Ana", "Roe", "S", "F", None),
    (2, " K2", "Bo", "Li", "s", "M ", dt.date(2024, 1, 2)),
    (3, "K3", "  ", None, " S", None, dt.date(2024, 1, 3)),
    (None, "K4", None, None, None, None, None),
    (None, "K5", "Cy", "Oz", "M", "M", dt.date(2024, 1, 4)),
]
SCHEMA = ", ".join(f"{c} {t}" for c, t in C.CUSTOMERS.columns)


@pytest.fixture(scope="module")
def cust(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_duplicate_null_and_issue_keys(cust):
    assert rows(Q.duplicate_keys(cust, ["cst_id"])) == sorted([(1, 3), (None, 2)], key=repr)
    assert rows(Q.null_keys(cust, "cst_id")) == [(None, 2)]
    assert rows(Q.key_issues(cust, "cst_id")) == sorted(
        [(1, 3, "DUPLICATE_PRIMARY_KEY"), (None, 2, "NULL_PRIMARY_KEY")], key=repr)


def test_completeness(cust):
    out = Q.completeness(cust, CUSTOMER_NULL_COLUMNS, ["cst_firstname", "cst_lastname"])
    assert rows(out) == [("NULL_ANALYSIS", 2, 0, 2, 2, 1, 2, 2, 7)]


def test_value_frequencies(cust):
    assert [tuple(r) for r in Q.value_frequencies(cust, "cst_gndr", "GENDER_VALUES").collect()] == [
        ("GENDER_VALUES", "F", 3), ("GENDER_VALUES", "M", 2)]
    assert [tuple(r) for r in Q.value_frequencies(cust, "cst_marital_status", "MARITAL_STATUS_VALUES").collect()] == [
        ("MARITAL_STATUS_VALUES", "S", 3), ("MARITAL_STATUS_VALUES", "M", 2), ("MARITAL_STATUS_VALUES", " S", 1)]


def test_string_quality_and_summary(cust):
    out = Q.string_quality(cust, {"firstname": "cst_firstname", "lastname": "cst_lastname"})
    assert rows(out) == [("STRING_QUALITY_ISSUES", 1, 0, 1, 0)]
    summary = Q.quality_summary(cust, "cst_id", "cst_firstname")
    assert rows(summary) == [("QUALITY_SUMMARY", 7, 3, 4, 2, 2, 42.86, -14.29)]


def test_verification_after_silver(cust):
    silver = S.silver_customers(cust, dt.datetime(2025, 1, 1))
    out = Q.domain_conformance(silver, "cst_id", {
        "standardized_marital_status": ("cst_marital_status", ["Single", "Married", "Unknown"]),
        "standardized_gender": ("cst_gndr", ["Male", "Female", "Unknown"]),
    }, check_type="DATA_QUALITY_VERIFICATION")
    assert rows(out) == [("DATA_QUALITY_VERIFICATION", 3, 3, 3, 3)]


def test_empty_table_gives_null_sums_and_percentages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    summary = Q.quality_summary(empty, "cst_id", "cst_firstname").collect()[0]
    assert summary.total_records == 0 and summary.null_primary_keys is None
    assert summary.data_uniqueness_pct is None and summary.data_quality_score_pct is None
    comp = Q.completeness(empty, CUSTOMER_NULL_COLUMNS, ["cst_firstname"]).collect()[0]
    assert comp.total_records == 0 and comp.null_cst_id is None


def test_key_scorecard_counts_exact_repeats(spark):
    df = spark.createDataFrame([("A", 1), ("a ", 2), ("A", 1), (None, 3)], "k string, v int")
    r = Q.key_scorecard(df, "t", ["k"]).collect()[0]
    assert (r.total_records, r.null_key_rows, r.distinct_keys, r.duplicate_rows, r.exact_repeat_rows) == (4, 1, 1, 2, 1)
    assert r.key_quality_pct == 25.0


def test_combined_assessment_matches_the_single_reports(spark, tmp_path):
    from strata.jobs import quality
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "crm_cust_info.parquet"))
    got = {(r.check_name, r.metric, r.detail): r.value
           for r in quality.customer_quality_checks(spark, str(tmp_path)).collect()}
    assert got[("completeness", "null_cst_id", None)] == 2
    assert got[("completeness", "null_empty_firstname", None)] == 2
    assert got[("completeness", "total_records", None)] == 7
    assert got[("string_quality", "firstname_whitespace_issues", None)] == 1
    assert got[("quality_summary", "data_uniqueness_pct", None)] == 42.86
    assert got[("quality_summary", "data_quality_score_pct", None)] == -14.29
    assert got[("duplicate_keys", "duplicate_count", "1")] == 3
    assert got[("duplicate_keys", "duplicate_count", "NULL")] == 2
    assert got[("null_keys", "null_key_count", "NULL")] == 2
    assert got[("key_issues", "record_count", "NULL,NULL_PRIMARY_KEY")] == 2
    assert got[("key_issues", "record_count", "1,DUPLICATE_PRIMARY_KEY")] == 3
    assert got[("gender_values", "record_count", "F")] == 3
    assert got[("marital_values", "record_count", " S")] == 1
    assert len(got) == 8 + 4 + 7 + 2 + 1 + 2 + 2 + 3


def test_preview_returns_rows_of_the_table(spark, tmp_path):
    from strata.jobs import quality
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "crm_cust_info.parquet"))
    rows = [tuple(r) for r in quality.preview_customers(spark, str(tmp_path)).collect()]
    assert len(rows) == 5
    remaining = list(ROWS)
    for r in rows:
        remaining.remove(r)          # each returned row is a table row, used at most once


def test_inventories_list_source_tables_and_change_nothing(spark):
    from strata.jobs import quality
    from strata.jobs.common import store
    from tests.conftest import data_dir
    root, st = data_dir("sf0.001"), store(spark)
    for name in [c.name for c in C.BRONZE_TABLES]:
        st.register("delivered", name, f"{root}/{name}.parquet")
    st.register("delivered", "another", f"{root}/crm_cust_info.parquet")
    inv = quality.layer_inventory(spark, "delivered").collect()
    assert [r.table_name for r in inv] == sorted(c.name for c in C.BRONZE_TABLES)
    assert {r.table_name: r.row_count for r in inv} == {c.name: spark.read.parquet(f"{root}/{c.name}.parquet").count()
                                                        for c in C.BRONZE_TABLES}
    assert quality.layer_inventory(spark, "delivered").collect() == inv and all(r.created_at for r in inv)
    silver = quality.silver_layer_inventory(spark, root).collect()
    assert len(silver) == 6 and all(r.schema_as_declared and r.row_count for r in silver)


def test_a_refresh_with_other_columns_is_refused(spark):
    from strata.jobs.common import store
    st = store(spark)
    st.replace(spark.range(3), "checked", "t")
    with pytest.raises(ValueError):
        st.replace(spark.range(2).selectExpr("id", "1 AS more"), "checked", "t")
    assert st.read("checked", "t").count() == 3
    assert st.replace(spark.range(2).selectExpr("id", "1 AS more"), "checked", "t", change_columns=True).count() == 2


def test_profile_lists_the_columns_of_an_empty_table(spark):
    from strata.operators.quality import column_profile
    found = column_profile(spark.createDataFrame([], "a int, b string"), "t").collect()
    assert [tuple(r) for r in found] == [("t", "a", 0, 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0, 0)]


def test_percentages_are_rounded_once(spark):
    from strata.functions.money import pct
    rows = [(5001, 10001, 50.00), (1, 8, 12.5), (-1, 800, -0.13), (1, 800, 0.13), (1, 0, None), (None, 3, None), (0, 5, 0.0)]
    df = spark.createDataFrame(rows, "n int, d int, e double")
    assert all(r.p == r.e for r in df.select("e", pct("n", "d").alias("p")).collect())
