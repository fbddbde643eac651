"""Customer reach from stored summaries, against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.jobs import common, gold
from strata.plans import reach
from strata.sources.tables import TableStore
from tests.conftest import data_dir
from tests.oracle import duck

EXACT = """
WITH l AS (SELECT s.*, p.cat FROM {sales} s LEFT JOIN {products} p ON p.prd_key_clean = s.sls_prd_key
           WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL)
SELECT t.period_type, CASE t.period_type WHEN 'all' THEN NULL ELSE CAST(date_trunc(t.period_type, sls_order_dt) AS DATE) END AS period_start,
       v.product_level, CASE v.product_level WHEN 'product' THEN sls_prd_key WHEN 'category' THEN cat END AS product_group,
       count(*) AS lines, count(DISTINCT sls_cust_id) AS customers
FROM l, (VALUES ('month'), ('quarter'), ('year'), ('all')) t(period_type), (VALUES ('product'), ('category'), ('all')) v(product_level)
GROUP BY ALL
"""


def groups(df):
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.select("period_type", "period_start", "product_level", "product_group",
                                                          "lines", "approx_customers").collect()}


def test_every_group_is_within_five_percent(spark, tmp_path):
    root = data_dir("sf0.01")
    common.sales(spark, root).write.parquet(f"{tmp_path}/sales")
    gold.dim_products(spark, root).write.parquet(f"{tmp_path}/products")
    exact = duck(root).execute(EXACT.format(sales=f"'{tmp_path}/sales/*.parquet'", products=f"'{tmp_path}/products/*.parquet'")).fetchall()
    found = groups(gold.customer_reach(spark, root))
    assert len(found) == len(exact)
    for *key, lines, customers in exact:
        assert found[tuple(key)][0] == lines
        assert abs(found[tuple(key)][1] - customers) <= max(1, 0.05 * customers)


def test_a_new_month_needs_only_its_own_lines(spark, tmp_path):
    root = data_dir("odd")
    sales, products = common.sales(spark, root).cache(), gold.dim_products(spark, root).cache()
    whole, grown = (reach.reach_summaries(TableStore(spark, f"{tmp_path}/{n}"), "gold") for n in ("whole", "grown"))
    reach.rebuild(whole, sales)
    old = F.col("sls_order_dt") < "2024-06-01"
    reach.add_months(grown, sales.where(old))
    kept = {r.file for r in grown.read().select(F.input_file_name().alias("file")).distinct().collect()}
    added = reach.add_months(grown, sales.where(~old))
    assert min(added) == 2024 * 12 + 5
    assert kept <= {r.file for r in grown.read().select(F.input_file_name().alias("file")).distinct().collect()}
    assert groups(reach.customer_reach(grown.read(), products)) == groups(reach.customer_reach(whole.read(), products))
    reach.rebuild(grown, sales.where(old))
    assert grown.read().where("order_month >= '2024-06-01'").isEmpty()
