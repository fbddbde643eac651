"""The table store: a failed refresh leaves the previous version readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources.tables import TableStore


def test_failed_refresh_keeps_previous_version(spark, tmp_path):
    st = TableStore(spark, str(tmp_path / "warehouse"))
    first = spark.range(10).withColumn("v", F.col("id") * 2)
    st.replace(first, "silver", "t")
    failing = spark.range(100).withColumn(
        "v", F.when(F.col("id") == 77, F.raise_error(F.lit("write failed midway"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        st.replace(failing, "silver", "t")
    assert sorted(r.v for r in st.read("silver", "t").collect()) == [2 * i for i in range(10)]
    assert sorted(r.v for r in spark.table("silver.t").collect()) == [2 * i for i in range(10)]


def test_rerun_replaces_rows_instead_of_adding(spark, tmp_path):
    st = TableStore(spark, str(tmp_path / "warehouse"))
    df = spark.range(5)
    st.replace(df, "bronze", "t")
    st.replace(df, "bronze", "t")
    assert st.read("bronze", "t").count() == 5
    assert st.tables("bronze") == ["t"]
