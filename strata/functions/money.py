"""Money and ratio expressions.

The three order-line repairs each read the *raw* sales, quantity and price,
so they must be evaluated side by side, never chained.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, col

MONEY = "decimal(10,2)"


def repaired_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Raw sales when positive, else quantity x price, else 0."""
    s, q, p = col(sales), col(qty), col(price)
    return F.when(s > 0, s).otherwise(F.coalesce(q * p, F.lit(0))).cast(MONEY)


def repaired_quantity(qty: ColumnOrName) -> Column:
    """NULL or negative quantity becomes 0."""
    q = col(qty)
    return F.when(q.isNull() | (q < 0), F.lit(0)).otherwise(q).cast("int")


def repaired_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Price NULL or 0: sales / quantity to the cent (half away from zero),
    or 0 when undefined; negative: its absolute value; else unchanged."""
    s, q, p = col(sales), col(qty), col(price)
    derived = F.when(q.isNotNull() & (q != 0) & s.isNotNull(), F.round(s / q, 2))
    return (F.when(p.isNull() | (p == 0), F.coalesce(derived, F.lit(0)))
            .when(p < 0, F.abs(p))
            .otherwise(p)).cast(MONEY)


def pct(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """``numerator / denominator x 100`` rounded half away from zero, as a double.

    Rounded once, by integer division: a quotient of limited digits that is
    rounded again would lift values just below a half.  NULL when the
    denominator is 0 or NULL.
    """
    n, d = (col(c).cast("decimal(28,6)") for c in (numerator, denominator))
    units = F.call_function("div", F.abs(n) * (2 * 100 * 10**scale) + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    return (F.signum(n) * F.signum(d) * units / 10**scale).cast("double")
