"""Hand-derived edge rows for the six Silver builders.

The rows are made up for these tests; each one exercises one rule
(dedup order, NULL keys, code matching that ignores case and trailing but
not leading spaces, date parsing, amount repairs, id prefix rule).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from strata.plans import silver as S
from strata.sources import contracts as C

AS_OF = dt.datetime(2025, 1, 1)


def d(s):
    return dt.date.fromisoformat(s) if s else None


def frame(spark, contract, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in contract.columns))


def strip_loaded(df):
    return sorted((tuple(r) for r in df.drop("dwh_date_loaded").collect()), key=repr)


def test_customers(spark):
    rows = [
        (1, "K1", "Ana", "Roe", "S", "F", d("2024-01-01")),
        (1, "K1", " Ana", "Roe ", "M", "F", d("2024-03-01")),
        (1, "K1", "Ana", "Roe", "S", "F", None),
        (2, " K2", "Bo", "Li", "s", "M ", d("2024-01-02")),
        (3, "K3", "  ", None, " S", None, d("2024-01-03")),
        (None, "K4", None, None, None, None, None),
        (None, "K5", "Cy", "Oz", "M", "M", d("2024-01-04")),
    ]
    out = S.silver_customers(frame(spark, C.CUSTOMERS, rows), AS_OF)
    assert strip_loaded(out) == sorted([
        (1, "K1", "Ana", "Roe", "Married", "Female", d("2024-03-01")),
        (2, " K2", "Bo", "Li", "Single", "Male", d("2024-01-02")),
        (3, "K3", "", None, "Unknown", "Unknown", d("2024-01-03")),
    ], key=repr)
    assert {r.dwh_date_loaded for r in out.collect()} == {AS_OF}


def test_products(spark):
    rows = [
        (1, "AA-BB-P-1", " Cap ", None, "M ", d("2021-01-01"), d("2019-01-01")),
        (2, "AA-BB-P-1", "Cap", D("5"), "r", d("2022-01-01"), None),
        (2, "AA-BB-P-1", "Cap", D("4"), "R", d("2021-06-01"), None),
        (3, "AA-CC-P-2", "Bag", D("7"), "S ", d("2021-01-01"), d("2019-01-01")),
        (4, " AA-CC-P-3", "Pin", D("1"), "T", d("2021-01-01"), None),
        (5, "AA", "Nut", D("1"), None, d("2021-01-01"), None),
        (None, "AA-BB-P-1", "Cap", D("9"), "M", d("2023-01-01"), None),
    ]
    out = S.silver_products(frame(spark, C.PRODUCTS, rows), AS_OF)
    assert strip_loaded(out) == sorted([
        (1, "AA-BB-P-1", "AA_BB", "P-1", "Cap", D("0.00"), "M", "Mountain", d("2021-01-01"), d("2021-12-31")),
        (2, "AA-BB-P-1", "AA_BB", "P-1", "Cap", D("5.00"), "r", "Road", d("2022-01-01"), None),
        (3, "AA-CC-P-2", "AA_CC", "P-2", "Bag", D("7.00"), "S", "Other", d("2021-01-01"), d("2019-01-01")),
        (4, "AA-CC-P-3", " AA_C", "-P-3", "Pin", D("1.00"), "T", "Touring", d("2021-01-01"), None),
        (5, "AA", "AA", "", "Nut", D("1.00"), None, "Other", d("2021-01-01"), None),
    ], key=repr)


def test_sales(spark):
    rows = [
        ("O1", "P", 1, 20240131, 0, 20230229, None, 2, D("10")),
        ("O2", "P", 1, 2024011, 20240229, -2020101, D("0"), 2, D("-10")),
        ("O3", "P", 1, None, None, 20240301, D("99"), 2, D("10")),
        ("O4", "P", 1, None, None, None, D("2.01"), 2, None),
        ("O5", "P", 1, None, None, None, D("-30"), 3, D("0")),
        ("O6", "P", 1, None, None, None, None, -2, D("5")),
        ("O7", "P", None, None, None, None, None, None, None),
        ("O8", "P", 1, None, None, None, D("10"), 0, None),
        ("O9", "P", 1, 20240101, None, None, D("1"), 1, D("1")),
        ("O9", "P", 1, 20241399, None, None, D("2"), 1, D("2")),
        (" O1", "P", 1, None, None, None, D("3"), 1, D("3")),
        ("O10", None, 1, None, None, None, D("1"), 1, D("1")),
    ]
    out = S.silver_sales(frame(spark, C.SALES, rows), AS_OF)
    m = D
    assert strip_loaded(out) == sorted([
        ("O1", "P", 1, d("2024-01-31"), None, None, m("20.00"), 2, m("10.00")),
        ("O2", "P", 1, None, d("2024-02-29"), None, m("-20.00"), 2, m("10.00")),
        ("O3", "P", 1, None, None, d("2024-03-01"), m("99.00"), 2, m("10.00")),
        ("O4", "P", 1, None, None, None, m("2.01"), 2, m("1.01")),
        ("O5", "P", 1, None, None, None, m("0.00"), 3, m("-10.00")),
        ("O6", "P", 1, None, None, None, m("-10.00"), 0, m("5.00")),
        ("O7", "P", None, None, None, None, m("0.00"), 0, m("0.00")),
        ("O8", "P", 1, None, None, None, m("10.00"), 0, m("0.00")),
        ("O9", "P", 1, None, None, None, m("2.00"), 1, m("2.00")),
        ("O1", "P", 1, None, None, None, m("3.00"), 1, m("3.00")),
    ], key=repr)


def test_dates_reject_wrong_lengths_and_impossible_days(spark):
    from strata.functions import parse_yyyymmdd
    vals = [20240131, 2024011, 0, -2020101, 20230229, 20241399, 30000101, None]
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    got = [r[0] for r in df.select(parse_yyyymmdd("x")).collect()]
    assert got == [d("2024-01-31"), None, None, None, None, None, d("3000-01-01"), None]


def test_demographics(spark):
    rows = [
        ("NASK1", d("1980-01-01"), "M \r"),
        ("ABCK2NAS", d("1981-01-01"), " female"),
        ("K3", d("1990-01-01"), "F"),
        ("K3", d("2050-01-01"), "\r"),
        ("K4", d("2025-01-01"), None),
        (None, d("1980-01-01"), "M"),
    ]
    out = S.silver_demographics(frame(spark, C.DEMOGRAPHICS, rows), AS_OF)
    assert strip_loaded(out) == sorted([
        ("NASK1", d("1980-01-01"), "Male"),
        ("K2NAS", d("1981-01-01"), "Female"),
        ("K3", None, "Unknown"),
        ("K4", d("2025-01-01"), "Unknown"),
    ], key=repr)


def test_locations(spark):
    rows = [(" K1", " DE "), ("K2", None), ("K3", "US"), ("K3", "France"), ("k3 ", "Chile"),
            ("K4", "  "), ("K5", "US\r")]
    out = S.silver_locations(frame(spark, C.LOCATIONS, rows), AS_OF)
    assert strip_loaded(out) == sorted([("K1", "DE"), ("K3", "France"), ("K4", ""), ("K5", "US\r")], key=repr)


def test_categories(spark):
    rows = [("AA_BB ", " Gear", "Caps ", " y"), ("AA_CC", "Gear", "Bags", "false"),
            ("AA_CC", "Gear", "Sacks", "1"), ("AA_DD", "Gear", "Pins", "Yes\r"), (None, "Gear", "Nuts", "No")]
    out = S.silver_categories(frame(spark, C.CATEGORIES, rows), AS_OF)
    assert strip_loaded(out) == sorted([
        ("AA_BB", "Gear", "Caps", "Yes"), ("AA_CC", "Gear", "Bags", "No"), ("AA_DD", "Gear", "Pins", "Unknown"),
    ], key=repr)


def test_result_survives_repartitioning(spark, sf001):
    from strata.sources import read_table
    raw = read_table(spark, sf001, C.SALES.name)
    a = strip_loaded(S.silver_sales(raw, AS_OF))
    b = strip_loaded(S.silver_sales(raw.repartition(13), AS_OF))
    assert a == b


def test_plan_has_one_shuffle_and_partial_limit(spark, sf001):
    from strata.sources import read_table
    plan = S.silver_sales(read_table(spark, sf001, C.SALES.name), AS_OF)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
