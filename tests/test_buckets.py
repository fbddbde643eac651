"""Stored tables whose merges write only the buckets they touch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources.buckets import BucketedTable, ClusteredTable, hashed
from strata.sources.tables import TableStore


def upsert(stored, changes):
    kept = stored.join(changes, "id", "left_anti")
    return kept.unionByName(changes.where("v is not null"))


@pytest.fixture
def table(spark, tmp_path):
    made = BucketedTable(TableStore(spark, str(tmp_path)), "silver", "t", "id bigint, v string", hashed(F.col("id"), 8), 8)
    made.replace(spark.range(100).withColumn("v", F.lit("old")))
    return made


def files(table) -> dict[str, int]:
    return {f: f_.stat().st_mtime_ns for f in table.read().inputFiles() if (f_ := path_of(f))}


def path_of(uri: str):
    from pathlib import Path
    from urllib.parse import unquote, urlparse
    return Path(unquote(urlparse(uri).path))


def content(table) -> list:
    return sorted(map(tuple, table.read().collect()))


def test_a_merge_leaves_other_buckets_files(spark, table):
    before = files(table)
    changes = spark.createDataFrame([(3, "new"), (3000, "added")], "id bigint, v string")
    touched = table.merge(changes, upsert)
    after = files(table)
    assert 1 <= len(touched) <= 2
    kept = {f: t for f, t in before.items() if not any(f"__bucket={b}/" in f for b in touched)}
    assert len(kept) == 8 - len(touched) and kept.items() <= after.items()
    assert content(table) == sorted([(i, "new" if i == 3 else "old") for i in range(100)] + [(3000, "added")])
    merged = content(table)
    table.merge(changes, upsert)
    assert content(table) == merged
    assert table.merge(changes.limit(0), upsert) == []


def test_a_bucket_can_become_empty(spark, table):
    everything = spark.range(100).withColumn("v", F.lit(None).cast("string"))
    table.merge(everything, upsert)
    assert content(table) == [] and table.exists()
    table.merge(spark.createDataFrame([(1, "back")], "id bigint, v string"), upsert)
    assert content(table) == [(1, "back")]


def test_a_failed_merge_leaves_the_table(spark, table):
    before = content(table)
    changes = spark.createDataFrame([(3, "new")], "id bigint, v string")
    with pytest.raises(Exception, match="stopped"):
        table.merge(changes, lambda old, new: old.withColumn("v", F.raise_error(F.lit("stopped for the test")).cast("string")))
    with pytest.raises(ValueError, match="columns"):
        table.merge(changes, lambda old, new: old.withColumn("more", F.lit(1)))
    assert content(table) == before


def test_a_clustered_table_grows_and_is_grouped_in_place(spark, tmp_path):
    table = ClusteredTable(TableStore(spark, str(tmp_path)), "silver", "c", "id bigint, name string", "name", 4)
    rows = spark.range(100).withColumn("name", F.concat(F.lit("n"), F.col("id") % 20))
    with pytest.raises(FileNotFoundError, match="not started"):
        table.read()
    table.start(table.placed(rows.limit(0), F.col("name")))
    assert table.read().count() == 0
    table.start(table.placed(rows, F.col("name")))
    table.add(table.placed(rows.where("id < 10"), F.col("name")))
    found = table.read()
    assert sorted(r.id for r in found.collect()) == sorted([*range(100), *range(10)])
    assert len(found.inputFiles()) <= 8 and found.select("part").distinct().count() == 4
    counts = found.groupBy("name", "id").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sum(r["count"] for r in counts.collect()) == 110
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("rows_")]
