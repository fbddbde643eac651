"""strata: a layered (Bronze / Silver / Gold) warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are parsed into typed Bronze tables, profiled for
quality, cleansed into Silver tables (deduplicated, codes decoded, dates and
amounts repaired, version histories closed) and joined into a Gold star
schema with reporting views on top.

Every transformation is a ``DataFrame -> DataFrame`` function made of
built-in Spark expressions, so Catalyst can push filters and prune columns,
and whole-stage code generation covers the hot path.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
