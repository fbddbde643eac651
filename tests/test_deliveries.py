"""Dated full extracts against a plain reading of the same files.

The branches, customers and faults below are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections import Counter, defaultdict

import pytest

from strata.jobs import loading
from strata.jobs.common import store
from strata.plans import deliveries
from strata.sources import contracts as C
from tests.conftest import data_dir
from tests.test_extracts import lines_frame

HEADER = ",".join(name for name, _ in C.CUSTOMERS.columns)


def delivered(seed: int = 1) -> dict[str, list[str]]:
    """Monthly customer extracts of three branches, some refused, corrected or repeated."""
    r, files = random.Random(seed), {}
    for branch in ("north", "south", "east"):
        people = {i: f"{i},CK{i},Ana,Roe,S,F,2024-01-01" for i in range(1, 9)}
        for month in range(1, 7):
            for i in r.sample(range(1, 13), 3):
                if people.pop(i, None) is None or r.random() < 0.4:
                    people[i] = f'{i},CK{i},"Li, {r.choice("AB")}",Roe,{r.choice("SM")},F,2024-0{month}-01'
            body = [*people.values(), r.choice([*people.values()]), "x,bad,,,,,", ",CK0,no id,,,,"]
            r.shuffle(body)
            folder = f"{branch}/2024-0{month}-01"
            if r.random() < 0.3:
                files[f"{folder}/1/source_crm/cust_info.csv"] = [HEADER, *body[:3]]
                files[f"{folder}/{r.choice([2, 10])}/source_crm/cust_info.csv"] = [HEADER.upper(), *body]
            else:
                files[f"{folder}/1/source_crm/cust_info.csv"] = [HEADER + ",extra" if r.random() < 0.2 else HEADER, *body]
                if r.random() < 0.3:
                    files[f"{folder}/2/source_crm/cust_info.csv"] = [HEADER.replace("cst_id,cst_key", "cst_key,cst_id"), *body]
    files["north/2024-07-01/1/source_erp/LOC_A101.csv"] = [" CID , Cntry", "A,US", "A,US"]
    return files


def usable(files: dict[str, list[str]]) -> dict[tuple, dict[dt.date, tuple[int, str]]]:
    found: dict[tuple, dict] = defaultdict(dict)
    for name, lines in files.items():
        branch, day, attempt, _, extract = name.split("/")
        contract = C.BY_FILE[extract]
        if [x.strip().lower() for x in next(csv.reader(lines[:1]))] == [c for c, _ in contract.columns]:
            own, day = found[branch, contract.name], dt.date.fromisoformat(day)
            own[day] = max(own.get(day, (0, "")), (int(attempt), name))
    return found


def plain_records(lines: list[str]) -> list[tuple]:
    rows = [[x or None for x in row] for row in csv.reader(io.StringIO("\n".join(lines[1:])))]
    return [(int(row[0]) if row[0] else None, *row[1:6], dt.date.fromisoformat(row[6]) if row[6] else None) for row in rows if row[0] != "x"]


def test_bronze_holds_what_is_in_force_in_any_order_of_arrival(spark):
    files = delivered()
    names = random.Random(5).sample([*files], len(files))
    for some in (names[:len(names) // 2], names, sorted(files)):
        here = {n: files[n] for n in some}
        report = {r.file_name: r for r in loading.load_dated_deliveries(spark, lines_frame(spark, here), "dated").collect()}
        newest = {key: days[max(days)][1] for key, days in usable(here).items()}
        found = Counter(map(tuple, store(spark).read("dated", C.CUSTOMERS.name).collect()))
        assert found == Counter(x for (_, table), n in newest.items() if table == C.CUSTOMERS.name for x in plain_records(here[n]))
        assert {n for n, r in report.items() if r.outcome == "in_force"} == {*newest.values()}
        assert report.keys() == here.keys()
    refused = [r for r in report.values() if r.outcome == "refused"]
    assert refused and all(r.valid_records is None and r.invalid_records is None for r in refused)
    whole = report[next(n for n in files if files[n][0] == HEADER and len(files[n]) > 4)]
    assert whole.invalid_records == 1 and whole.valid_records == len(files[whole.file_name]) - 2
    assert sorted(map(tuple, store(spark).read("dated", C.LOCATIONS.name).collect())) == [("A", "US"), ("A", "US")]
    assert not store(spark).exists("dated", C.PRODUCTS.name)


def test_a_failed_load_leaves_the_tables(spark, monkeypatch):
    lines = lines_frame(spark, delivered())
    loading.load_dated_deliveries(spark, lines, "kept")
    before = Counter(map(tuple, store(spark).read("kept", C.CUSTOMERS.name).collect()))
    monkeypatch.setattr(loading, "valid_rows", lambda df, c: df.selectExpr("raise_error('stopped for the test') as x"))
    with pytest.raises(Exception):
        loading.load_dated_deliveries(spark, lines, "kept")
    assert Counter(map(tuple, store(spark).read("kept", C.CUSTOMERS.name).collect())) == before


def test_customer_changes_match_sets_of_records(spark):
    files = delivered(3)
    table, parsed = loading._dated_records(lines_frame(spark, files))
    found = deliveries.customer_changes(parsed[C.CUSTOMERS.name].where("is_valid"), table).collect()
    expected = set()
    for (branch, name), days in usable(files).items():
        before: dict[int, set] = {}
        previous = None
        for day in sorted(days) if name == C.CUSTOMERS.name else []:
            now = defaultdict(set)
            for record in plain_records(files[days[day][1]]):
                now[record[0]].add(record)
            now.pop(None, None)
            for i in before.keys() | now.keys():
                if before.get(i) != now.get(i):
                    expected.add((branch, day, i, "I" if i not in before else "D" if i not in now else "U", previous))
            before, previous = now, day
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.change_type for r in found} == {"I", "D", "U"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inserts_minus_deletes_are_the_last_customers(spark, folder):
    root = data_dir(folder)
    balance = Counter()
    for r in loading.customer_delivery_changes(spark, root).collect():
        balance[r.branch] += {"I": 1, "D": -1, "U": 0}[r.change_type]
    files, parsed = loading._dated_records(loading.bronze(spark, root, loading.DATED_LINES))
    last = deliveries.with_outcome(files).where("outcome = 'in_force'")
    held = parsed[C.CUSTOMERS.name].where("is_valid and cst_id is not null").join(last, "file_name").select("branch", "cst_id").distinct()
    assert dict(balance) == {r["branch"]: r["count"] for r in held.groupBy("branch").count().collect()}
