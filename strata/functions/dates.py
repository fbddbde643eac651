"""Date expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, col


def parse_yyyymmdd(c: ColumnOrName) -> Column:
    """Integer ``YYYYMMDD`` to a date.

    NULL unless the decimal text has exactly eight characters and names a
    real calendar date: ``2024011``, ``0``, ``-2020101`` and ``20230229``
    give NULL, ``30000101`` is kept.
    """
    text = col(c).cast("string")
    return F.when(
        (F.length(text) == 8) & text.rlike("^[0-9]{8}$"),
        F.try_to_date(text, "yyyyMMdd"),
    )


def as_of_literal(as_of: _dt.datetime | str | None) -> Column:
    """Load-time literal as ``timestamp_ntz``; ``None`` means the current time."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: _dt.datetime | str | None) -> Column:
    return F.to_date(as_of_literal(as_of))


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(col(c), "month")


def whole_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Completed years from ``start`` to ``end`` (a birthday on ``end`` counts)."""
    s, e = col(start), col(end)
    years = F.year(e) - F.year(s)
    before_birthday = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return years - F.when(before_birthday, 1).otherwise(0)
