"""Row filters and cleansing projections over whole DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import as_of_date, as_of_literal, parse_yyyymmdd
from strata.functions.money import repaired_price, repaired_quantity, repaired_sales
from strata.functions.text import match_key, trim_spaces


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (blank strings pass).

    A plain filter, so Catalyst pushes it into the Parquet scan.
    """
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing spaces (not CR, LF or tabs)."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with constants, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in defaults.items()})


def null_future_dates(df: DataFrame, cols: Iterable[str], as_of=None) -> DataFrame:
    """Dates later than ``as_of`` (default: today) become NULL; today is kept."""
    limit = as_of_date(as_of)
    return df.withColumns({c: F.when(F.col(c) <= limit, F.col(c)) for c in cols})


def stamp_load_time(df: DataFrame, as_of=None, name: str = "dwh_date_loaded") -> DataFrame:
    """Add the load timestamp to every row."""
    return df.withColumn(name, as_of_literal(as_of))


def conform(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Order and cast columns to a target table schema (ANSI casts: overflow fails)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schema.items()])


def decode_column(df: DataFrame, col: str, decoder, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a column decoded by a code-table expression
    such as :func:`strata.functions.decode_gender`."""
    return df.withColumn(out or col, decoder(col))


def split_product_key(df: DataFrame, col: str = "prd_key") -> DataFrame:
    """Add ``cat_id`` (characters 1-5 of the raw key, ``-`` turned into ``_``)
    and ``prd_key_clean`` (character 7 on, ``''`` when shorter)."""
    return df.withColumns({
        "cat_id": F.translate(F.substring(col, 1, 5), "-", "_"),
        "prd_key_clean": F.substring(col, 7, 1 << 30),
    })


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``YYYYMMDD`` integers to dates (NULL unless eight digits and a real date)."""
    return df.withColumns({c: parse_yyyymmdd(c) for c in cols})


def repair_amounts(df: DataFrame, sales: str = "sls_sales", qty: str = "sls_quantity",
                   price: str = "sls_price") -> DataFrame:
    """Repair sales, quantity and price together; each rule reads the raw
    values, so the three are computed side by side, never chained."""
    return df.withColumns({
        sales: repaired_sales(sales, qty, price),
        qty: repaired_quantity(qty),
        price: repaired_price(sales, qty, price),
    })


def strip_id_suffix_rule(df: DataFrame, col: str, suffix: str = "NAS", n: int = 3) -> DataFrame:
    """When the id *ends* with ``suffix`` (ignoring case and trailing spaces),
    drop its first ``n`` characters; other ids stay as they are."""
    c = F.col(col)
    return df.withColumn(col, F.when(match_key(c).endswith(suffix), F.substring(c, n + 1, 1 << 30)).otherwise(c))
