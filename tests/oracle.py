"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "crm_sales_feed", "erp_cust_demographics",
          "erp_cust_location", "erp_product_categories", "raw_extract_lines", "events")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A double compared with a relative tolerance (sorted by its rounded value)."""

    def __eq__(self, other):
        return other is not None and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    def __hash__(self):
        return hash(round(self, 2))

    def __repr__(self):
        return f"{self:.2f}"


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else Approx(v)
    if isinstance(v, decimal.Decimal):
        return Approx(float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[list, list]:
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp = rows_of(expected.fetchall())
    got = rows_of(spark_df.select(*names).collect())
    return got, exp
