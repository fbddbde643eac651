"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job name>.sql`` file beside this module computes the same result as
the job of that name, over views named like the raw tables.  A file may read
the result of another file (``silver_sales`` for instance); such results are
supplied as common table expressions.  The tests run both and compare them.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Results other reference queries may read, in dependency order.
_SHARED = ("silver_customers", "silver_products", "silver_sales", "silver_categories",
           "dim_customers", "dim_products", "sales_flat", "merge_feed_into_silver_sales")


def _raw() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(_HERE.glob("*.sql"))}


def reference_sql() -> dict[str, str]:
    raw = _raw()

    def needs(body: str, name: str) -> set[str]:
        direct = {d for d in _SHARED if d != name and re.search(rf"\b{d}\b", body)}
        out = set(direct)
        for d in direct:
            out |= needs(raw[d], d)
        return out

    out = {}
    for name, body in raw.items():
        uses = [d for d in _SHARED if d in needs(body, name)]
        if uses:
            ctes = ",\n".join(f"{d} AS (\n{raw[d]}\n)" for d in uses)
            body = f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
        out[name] = body
    return out
