"""Approximate, sampled, mined and learned results against exact or brute-force answers."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.jobs import analytics, common
from strata.jobs.gold import sales_flat_from
from strata.plans import analytics as A
from strata.plans import customers as CU
from strata.plans import estimates as E
from strata.sources import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sales(spark, sf001):
    df = common.sales(spark, sf001)
    return spark.createDataFrame(df.collect(), df.schema)   # fixed input for several checks


def test_approx_distinct_within_five_percent(spark, sales):
    got = {r.order_month: r for r in E.approx_distinct_customers_by_month(sales).collect()}
    exact = (sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
             .groupBy(F.trunc("sls_order_dt", "month").alias("m"))
             .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("sls_cust_id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.m]
        assert g.lines == r.lines
        assert abs(g.approx_customers - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_bound(spark, sales):
    orders = A.order_totals(sales).where("order_date IS NOT NULL")
    got = {r.order_year: r for r in E.approx_order_value_quantiles(A.order_totals(sales)).collect()}
    by_year = collections.defaultdict(list)
    for r in orders.select(F.year("order_date").alias("y"), "revenue").collect():
        by_year[r.y].append(r.revenue)
    for y, vals in by_year.items():
        vals.sort()
        n = len(vals)
        assert got[y].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[y], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_frequent_products_bounds(spark, sales):
    got = {r.sls_prd_key: r.approx_lines for r in E.frequent_products(sales).collect()}
    rows = sales.where("sls_prd_key IS NOT NULL").groupBy("sls_prd_key").count().collect()
    n = sum(r["count"] for r in rows)
    for r in rows:
        if r["count"] >= 0.01 * n:
            assert abs(got[r.sls_prd_key] - r["count"]) <= 0.001 * n
        if r["count"] < 0.009 * n:
            assert r.sls_prd_key not in got


def test_basket_pairs_match_brute_force(spark, sales):
    got = {(r.prd_key_a, r.prd_key_b): (r.orders, r.support) for r in E.basket_product_pairs(sales).collect()}
    baskets = collections.defaultdict(set)
    for r in sales.select("sls_ord_num", "sls_prd_key").collect():
        baskets[r.sls_ord_num].add(r.sls_prd_key)
    counts = collections.Counter()
    for items in baskets.values():
        items = sorted(i for i in items if i is not None)
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                counts[(items[i], items[j])] += 1
    exp = {k: v for k, v in counts.items() if v >= 5}
    assert {k: v[0] for k, v in got.items()} == exp
    for k, (n, s) in got.items():
        assert s == pytest.approx(n / len(baskets))


def test_sample_is_reproducible_and_covers_months(spark, sales):
    a = E.stratified_sample(sales)
    b = E.stratified_sample(sales.repartition(7))
    key = ["sls_ord_num", "sls_prd_key", "sls_sales", "sls_order_dt"]
    assert sorted(map(tuple, a.select(key).collect()), key=repr) == sorted(map(tuple, b.select(key).collect()), key=repr)
    months = sales.select(F.trunc("sls_order_dt", "month")).distinct()
    assert a.select("order_month").distinct().count() == months.count()
    total = sales.count()
    assert 0.005 * total < a.count() < 0.02 * total


def test_forecast_holds_out_better_than_zero(spark, sf001):
    flat = sales_flat_from(spark, sf001)
    cutoff = dt.date(2024, 10, 1)
    fc = E.monthly_demand_forecast(flat, cutoff, horizon=3)
    actual = (flat.where(F.col("order_date") >= F.lit(cutoff))
              .groupBy(F.col("cat").alias("a_cat"), F.trunc("order_date", "month").alias("a_month"))
              .agg(F.sum("quantity").alias("units")))
    joined = fc.join(actual, F.col("category").eqNullSafe(F.col("a_cat"))
                     & (F.col("forecast_month") == F.col("a_month"))).collect()
    assert joined
    err = sum(abs(r.forecast_units - r.units) for r in joined)
    naive = sum(abs(r.units) for r in joined)
    assert err < naive        # the forecast beats predicting nothing on held-out months
    assert all(r.forecast_units >= 0 for r in fc.collect())


def test_kmeans_segments_every_buyer(spark, sales):
    rfm = A.customer_rfm(sales, dt.date(2025, 1, 1))
    seg = CU.customer_segments_kmeans(rfm, k=4)
    assert seg.count() == rfm.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_identity_resolution_matches_union_find(spark):
    root = data_dir("odd")
    out = {r.cst_id: r for r in analytics.customer_identity_resolution(spark, root).collect()}
    cust = read_table(spark, root, "crm_cust_info").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = {r.cst_id for r in cust if r.cst_id is not None}
    for r in cust:
        if r.cst_id is not None and r.cst_key is not None:
            a, b = find(("id", r.cst_id)), find(("key", r.cst_key.strip(" ").upper()))
            if a != b:
                parent[a] = b
    groups = collections.defaultdict(set)
    for i in ids:
        groups[find(("id", i))].add(i)
    assert set(out) == ids
    for members in groups.values():
        for i in members:
            assert out[i].cluster_id == min(members) and out[i].cluster_size == len(members)
    # ERP rows reached by each identity: rows whose normalised id is one of its keys.
    keys_of = collections.defaultdict(set)
    for r in cust:
        if r.cst_id is not None and r.cst_key is not None:
            keys_of[find(("id", r.cst_id))].add(r.cst_key.strip(" ").upper())

    def norm_demo(cid):
        k = cid.strip(" ").upper()
        return k[3:] if k.startswith("NAS") else k

    demo = collections.Counter(norm_demo(r.cid) for r in read_table(spark, root, "erp_cust_demographics").collect()
                               if r.cid is not None)
    loc = collections.Counter(r.cid.strip(" ").upper() for r in read_table(spark, root, "erp_cust_location").collect()
                              if r.cid is not None)
    for i in ids:
        keys = keys_of.get(find(("id", i)), set())
        assert out[i].demographics_rows == sum(demo[k] for k in keys)
        assert out[i].location_rows == sum(loc[k] for k in keys)


def test_merged_history_equals_full_history(spark):
    root = data_dir("odd")
    cust = read_table(spark, root, "crm_cust_info")
    split = dt.date(2020, 12, 31)
    first = CU.customer_scd2_history(cust.where(F.col("cst_create_date") <= F.lit(split)))
    second = cust.where(F.col("cst_create_date") > F.lit(split))
    merged = CU.merge_customer_history(first, second)
    again = CU.merge_customer_history(merged, second)
    full = CU.customer_scd2_history(cust)
    key = ["cst_id", "valid_from", "valid_to", "is_current"]

    def rows(df):
        return sorted(map(tuple, df.select(key).collect()), key=repr)

    assert rows(merged) == rows(full) == rows(again)


def test_fuzzy_duplicates_group_records_with_equal_fingerprints(spark):
    # Made-up customers: two spellings of one person with one birth date, and a stranger.
    cust = spark.createDataFrame([
        (1, "CK1", "Jon", "Smith", "S", "M", dt.date(2020, 1, 1)),
        (2, "CK2", "John", "Smyth", "S", "M", dt.date(2021, 1, 1)),
        (3, "CK3", "Ann", "Lee", "M", "F", dt.date(2020, 1, 1)),
    ], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
       "cst_marital_status string, cst_gndr string, cst_create_date date")
    demo = spark.createDataFrame([("NASCK1", dt.date(1990, 5, 5), "M"), ("CK2", dt.date(1990, 5, 5), "M"),
                                  ("CK3", dt.date(1990, 5, 5), "F")], "cid string, bdate date, gen string")
    out = CU.fuzzy_duplicate_customers(cust, demo).collect()
    assert sorted((r.group_id, r.cst_id) for r in out) == [(1, 1), (1, 2)]


def test_history_as_of_picks_the_latest_version_not_after_the_day(spark):
    root = data_dir("odd")
    got = {r.cst_id: r.valid_from for r in analytics.customer_history_as_of(spark, root).collect()}
    day = analytics.HISTORY_DAY
    best = {}
    for r in read_table(spark, root, "crm_cust_info").collect():
        if r.cst_id is not None and r.cst_create_date is not None and r.cst_create_date <= day:
            best[r.cst_id] = max(best.get(r.cst_id, r.cst_create_date), r.cst_create_date)
    assert got == best


def test_dormant_boundary_is_more_than_365_days(spark):
    # Made-up lines: customer 1 last bought exactly 365 days before the reference date, 2 one day earlier.
    sales = spark.createDataFrame([
        ("O1", "P", 1, dt.date(2024, 1, 2), 10), ("O2", "P", 2, dt.date(2024, 1, 1), 20),
        ("O3", "P", 2, dt.date(2020, 1, 1), 5), ("O4", "P", None, dt.date(2019, 1, 1), 1),
    ], "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales int") \
        .withColumn("sls_sales", F.col("sls_sales").cast("decimal(10,2)"))
    customers = spark.createDataFrame([(2, "CK2")], "cst_id bigint, cst_key string")
    out = [tuple(r) for r in A.dormant_customers(sales, customers, dt.date(2025, 1, 1)).collect()]
    assert out == [(2, dt.date(2024, 1, 1), 366, 25, "CK2")]


def test_return_scores_learn_from_earlier_orders_only(spark):
    day = dt.date(2024, 10, 1)
    orders = [(f"{c}-{n}", c, day - dt.timedelta(days=200 - 3 * n if c % 2 else 190 + n))
              for c in range(1, 61) for n in range(65 if c % 2 else 3)]   # odd ids keep ordering, even ones stopped
    orders += [("A", 2, day - dt.timedelta(days=60)), ("B", None, day), ("C", 99, None), ("D", 98, day)]
    later = [("E", 4, day + dt.timedelta(days=89)), ("F", 6, day + dt.timedelta(days=90))]

    def scores(rows):
        sales = spark.createDataFrame(rows, "sls_ord_num string, sls_cust_id long, sls_order_dt date")
        return {r.sls_cust_id: r for r in CU.customer_return_scores(sales, day).collect()}

    before, after = scores(orders), scores(orders + later)
    assert set(before) == set(after) == set(range(1, 61))
    assert all(abs(before[c].score - after[c].score) < 1e-9 for c in before)
    assert {c for c in after if after[c].returned} == {4}
    assert min(before[c].score for c in before if c % 2) > max(before[c].score for c in before if not c % 2)
    assert {r.score for r in scores([("A", 1, day - dt.timedelta(days=5))]).values()} == {0.5}
