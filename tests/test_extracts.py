"""Record assembly and validation of delivered CSV lines.

The extract lines below are made up for the test: a quoted comma, a doubled
quote, a quoted line break spanning two lines, a non-numeric id, a short row,
a line holding only a CR, an extra field, empty fields and an impossible date.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.ranking import count_strictly_below, running_sum
from strata.plans.integrity import record_fates
from strata.sources import contracts as C
from strata.sources.csv_files import read_extract
from strata.sources.extracts import assemble_records, parse_tables, valid_rows

CUST = "d1/source_crm/cust_info.csv"
LINES = [
    "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r",
    "1,CK1,Ana,Roe,S,F,2024-01-01\r",
    '2,CK2,"Li, Bo","O""Neil",M,M,2024-01-02\r',
    '3,CK3,"multi\r',
    'line",X,S,F,2024-01-03\r',
    "abc,CK4,A,B,S,F,2024-01-04\r",
    "5,CK5,A,B\r",
    "\r",
    "6,CK6,A,B,S,F,2024-01-06,extra\r",
    "7,,,,,,\r",
    "8,CK8,A,B,S,F,2024-02-30",
]


def lines_frame(spark, files):
    rows, i = [], 0
    for name, lines in files.items():
        for n, line in enumerate(lines, start=1):
            i += 1
            rows.append((i, name, n, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_records_and_validation(spark):
    lines = lines_frame(spark, {CUST: LINES, "d1/source_erp/PX_CAT_G1V2.csv": ["id,cat,subcat,maintenance\r",
                                                                               "AC_BR,Acc,Racks,Yes\r"]})
    records = assemble_records(lines)
    parsed = parse_tables(records)
    cust = parsed[C.CUSTOMERS.name]
    valid = sorted((tuple(r) for r in valid_rows(cust, C.CUSTOMERS).collect()), key=repr)
    assert valid == sorted([
        (1, "CK1", "Ana", "Roe", "S", "F", dt.date(2024, 1, 1)),
        (2, "CK2", "Li, Bo", 'O"Neil', "M", "M", dt.date(2024, 1, 2)),
        (3, "CK3", "multi\r\nline", "X", "S", "F", dt.date(2024, 1, 3)),
        (7, None, None, None, None, None, None),
    ], key=repr)
    bad = {r.first_line: r.reason for r in cust.where("NOT is_valid").collect()}
    assert set(bad) == {6, 7, 8, 9, 11}
    assert bad[6] == "invalid cst_id" and bad[11] == "invalid cst_create_date"
    assert bad[7].startswith("expected 7 fields")
    cats = valid_rows(parsed[C.CATEGORIES.name], C.CATEGORIES).collect()
    assert [tuple(r) for r in cats] == [("AC_BR", "Acc", "Racks", "Yes")]


def test_unclosed_quote_is_quarantined_without_assembly(spark):
    body = ['9,CK9,"open,A,S,F,2024-01-01\r'] + ["x" * 100 + "\r"] * 50
    lines = lines_frame(spark, {CUST: LINES[:2] + body})
    cust = parse_tables(assemble_records(lines))[C.CUSTOMERS.name]
    out = {r.first_line: (r.is_valid, r.reason) for r in cust.collect()}
    assert out[2][0] is True
    assert out[3] == (False, "unclosed quote")


def test_a_valid_record_may_be_long(spark):
    lines = lines_frame(spark, {CUST: [LINES[0], "0" * 5000 + '7,CK7,"a\r', 'b",B,S,F,2024-01-01\r', "8,CK8,c,C,S,F,2024-01-01\r"]})
    found = valid_rows(parse_tables(assemble_records(lines))[C.CUSTOMERS.name], C.CUSTOMERS).collect()
    assert sorted((r.cst_id, r.cst_firstname) for r in found) == [(7, "a\r\nb"), (8, "c")]


def test_running_sum_matches_a_window(spark):
    rnd = random.Random(7)
    rows = [(g, i, rnd.randint(-3, 9)) for g in ("a", "b", "c") for i in range(rnd.randint(50, 400))]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = running_sum(df, ["o"], F.col("v"), "s", group_cols=["g"], partitions=5)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("s", F.sum("v").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    excl = running_sum(df, ["o"], F.col("v"), "s", group_cols=["g"], inclusive=False, partitions=3)
    exp2 = exp.withColumn("s", F.col("s") - F.col("v"))
    assert sorted(map(tuple, excl.collect())) == sorted(map(tuple, exp2.collect()))


def test_count_strictly_below_matches_brute_force(spark):
    vals = [5, 1, 5, 3, 9, 1, 1, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r.id: r.below for r in count_strictly_below(df, "v", "below").collect()}
    assert got == {i: sum(1 for w in vals if w < v) for i, v in enumerate(vals)}
    got_desc = {r.id: r.above for r in count_strictly_below(df, "v", "above", descending=True).collect()}
    assert got_desc == {i: sum(1 for w in vals if w > v) for i, v in enumerate(vals)}


def test_quarantine_summary_counts_each_invalid_record(spark):
    from strata.sources.extracts import quarantine
    from pyspark.sql import functions as F
    lines = lines_frame(spark, {CUST: LINES})
    q = quarantine(parse_tables(assemble_records(lines)))
    summary = {(r.reason): r.n for r in q.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(summary.values()) == 5
    assert summary["invalid cst_id"] == 1 and summary["invalid cst_create_date"] == 1


def test_empty_first_and_last_fields(spark):
    lines = lines_frame(spark, {CUST: [LINES[0], ",CK1,Ana,Roe,,F,2024-01-01\r", "2,CK2,,,,,\r", ',"",,,,,\r']})
    cust = parse_tables(assemble_records(lines))[C.CUSTOMERS.name]
    assert sorted((tuple(r) for r in valid_rows(cust, C.CUSTOMERS).collect()), key=repr) == sorted([
        (None, "CK1", "Ana", "Roe", None, "F", dt.date(2024, 1, 1)),
        (2, "CK2", None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ], key=repr)


def test_every_record_has_a_fate(spark):
    later = ["header\r", "1,CK1,Ana,Roe,M,F,2024-05-01\r", "1,CK1,Ana,Roe,S,F,2024-05-01\r", ",CK9,,,,,2024-01-01\r", "7,CK7,,,,,2023-01-01\r"]
    countries = "d1/source_erp/LOC_A101.csv"
    lines = lines_frame(spark, {CUST: LINES, "d2/source_crm/cust_info.csv": later, countries: ["cid,cntry", "A,", "A,US", "A,US"]})
    parsed = parse_tables(assemble_records(lines))
    fates = record_fates(parsed[C.CUSTOMERS.name], C.CUSTOMERS.name).collect()
    assert {(r.file_name[:2], r.line_no): r.fate for r in fates} == {
        ("d1", 2): "outdated", ("d1", 3): "current", ("d1", 4): "current", ("d1", 6): "invalid", ("d1", 7): "invalid",
        ("d1", 8): "invalid", ("d1", 9): "invalid", ("d1", 10): "outdated", ("d1", 11): "invalid",
        ("d2", 2): "current", ("d2", 3): "current", ("d2", 4): "no_key", ("d2", 5): "current"}
    assert len(fates) == 13
    places = record_fates(parsed[C.LOCATIONS.name], C.LOCATIONS.name).collect()
    assert sorted((r.line_no, r.fate) for r in places) == [(2, "no_key"), (3, "current"), (4, "current")]


def test_long_quoted_fields_are_judged_not_fatal(spark):
    long, doubled = "x" * 200_000, '""' * 100_000
    lines = lines_frame(spark, {CUST: [LINES[0], f'1,CK1,"{long}",B,S,F,2024-01-01', f'2,CK2,"{doubled}",B,S,F,2024-01-01', f"3,{long},A,B,S,F,2024-01-01",
                                       '4,CK4,"a"b,B,S,F,2024-01-01', "5,CK5,A,B,S,F,2024-01-01"]})
    found = {r.first_line: r.reason for r in parse_tables(assemble_records(lines))[C.CUSTOMERS.name].collect()}
    assert found == {2: "invalid cst_firstname", 3: "invalid cst_firstname", 4: "invalid cst_key", 5: "malformed quoting", 6: None}


def test_only_the_line_end_loses_its_carriage_return(spark):
    lines = lines_frame(spark, {"a/LOC_A101.csv": ["cid,cntry\r", "A,one\r\r", 'B,"two\r"\r', 'C,"three\r"', "D,four\r"]})
    found = valid_rows(parse_tables(assemble_records(lines))[C.LOCATIONS.name], C.LOCATIONS).collect()
    assert sorted(map(tuple, found)) == [("A", "one\r"), ("B", "two\r"), ("C", "three\r"), ("D", "four")]


def test_a_number_with_a_line_break_is_invalid(spark):
    lines = lines_frame(spark, {CUST: [LINES[0], '"12', '",CK1,A,B,S,F,2024-01-01', '"13",CK2,A,B,S,F,2024-01-01', '14,CK3,A,B,S,F,"2024-01-01', '"']})
    found = {r.first_line: r.reason for r in parse_tables(assemble_records(lines))[C.CUSTOMERS.name].collect()}
    assert found == {2: "invalid cst_id", 4: None, 5: "invalid cst_create_date"}


def test_files_keep_a_quoted_carriage_return(spark, tmp_path):
    (tmp_path / "LOC_A101.csv").write_bytes(b'cid,cntry\r\nA,one\r\nB,"two\r"\r\nC,"three"\r\n')
    found = read_extract(spark, str(tmp_path / "LOC_A101.csv"), C.LOCATIONS).select("cid", "cntry", "is_valid").collect()
    assert sorted(map(tuple, found)) == [("A", "one", True), ("B", "two\r", True), ("C", "three", True)]
