"""Shared helpers for the runnable jobs.

A job takes ``(spark, root)`` where ``root`` is the folder holding the raw
tables as ``<name>.parquet``; it reads what it needs, runs the plan on
Spark and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import silver as S
from strata.sources import contracts as C
from strata.sources import read_table
from strata.sources.tables import TableStore

# Load time stamped on Silver rows and the reporting date of the jobs.
AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)
REFERENCE_DATE = _dt.date(2025, 1, 1)


def bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def silver(spark: SparkSession, root: str, name: str, as_of=AS_OF) -> DataFrame:
    """Silver result for one table, computed from the Bronze table (lazy)."""
    return S.SILVER_BUILDERS[name](bronze(spark, root, name), as_of)


def customers(spark, root):
    return silver(spark, root, C.CUSTOMERS.name)


def products(spark, root):
    return silver(spark, root, C.PRODUCTS.name)


def sales(spark, root):
    return silver(spark, root, C.SALES.name)


def demographics(spark, root):
    return silver(spark, root, C.DEMOGRAPHICS.name)


def locations(spark, root):
    return silver(spark, root, C.LOCATIONS.name)


def categories(spark, root):
    return silver(spark, root, C.CATEGORIES.name)


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark)
