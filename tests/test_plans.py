"""Physical plans of the jobs: no per-row Python and no cross joins."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from strata.jobs import analytics, feed, gold, quality, silver
from tests.conftest import data_dir

# Jobs that build a plan from the raw tables without writing anything first.
LAZY_JOBS = {
    name: fn for module in (analytics, quality, feed, gold)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and name not in {"silver_layer_inventory", "merge_feed_into_silver_sales", "maintain_category_sales", "build_gold_layer",
                     "customer_identity_resolution", "customer_rfm_scores",
                     "customer_segments_kmeans", "approx_top_products", "late_feed_rows"}
}
LAZY_JOBS["verify_silver_customers"] = silver.verify_silver_customers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_plan_has_no_python_udf_or_cross_join(spark, name):
    plan = plan_text(LAZY_JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark):
    df = analytics.shipping_lead_times(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sls_ord_num), IsNotNull(sls_prd_key)]" in plan
    df2 = quality.customer_null_keys(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<cst_id:bigint>" in plan_text(df2)


def test_fact_reads_only_the_tables_that_hold_its_keys(spark):
    plan = plan_text(gold.fact_sales(spark, data_dir("sf0.001")))
    assert "crm_cust_info" in plan and "crm_prd_info" in plan
    assert "erp_" not in plan


@pytest.mark.parametrize("name", ["sales_flat", "revenue_rollup", "yearly_country_revenue_pivot", "age_band_revenue", "category_share_by_country"])
def test_lines_are_not_sorted_to_find_their_dimensions(spark, name):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as with dimensions too large to broadcast
    try:
        plan = plan_text(LAZY_JOBS[name](spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"ShuffledHashJoin \[(?:coalesce\(sls_cust_id|sls_prd_key)", plan)) == 2


def test_a_merge_shuffles_the_lines_once_for_each_write(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (plans.append(plan_text(self._df)), write(self, *a, **b))[1])
    feed.merge_feed_into_silver_sales(spark, data_dir("sf0.001"))
    assert [len(re.findall(r"(?<!Broadcast)Exchange ", plan)) for plan in plans] == [1, 1]
