"""Dated full extracts: which file of a branch is in force, and what changed between two of them.

A delivered file is named ``BRANCH/DATE/ATTEMPT/<extract>``.  It holds the full
state of one extract on that day; a higher attempt replaces a lower one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.contracts import BRONZE_TABLES, CUSTOMERS
from strata.sources.extracts import extract_contract, names_columns


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: what its name says, the table it feeds and
    whether it is refused, that is its first line doesn't name the table's columns."""
    part = F.split("file_name", "/")
    table = extract_contract(F.col("file_name"))
    named = reduce(lambda found, c: found.when(table == c.name, names_columns(F.col("line"), c)), BRONZE_TABLES, F.when(F.lit(False), False))
    header = F.max(F.when(F.col("line_no") == 1, F.coalesce(named, F.lit(False))))
    return lines.groupBy("file_name").agg(F.coalesce(~header, F.lit(True)).alias("refused")).select(
        "file_name", F.get(part, F.lit(0)).alias("branch"), F.try_to_date(F.get(part, F.lit(1)), "yyyy-MM-dd").alias("extract_date"),
        F.get(part, F.lit(2)).try_cast("int").alias("attempt"), table.alias("target_table"), "refused")


def with_outcome(files: DataFrame) -> DataFrame:
    """Adds ``outcome``: a branch's newest usable file of an extract is in force."""
    newest_first = Window.partitionBy("branch", "target_table", "refused").orderBy(
        F.desc_nulls_last("extract_date"), F.desc_nulls_last("attempt"), F.desc("file_name"))
    return files.withColumn("outcome", F.when(F.col("refused"), "refused")
                            .when(F.row_number().over(newest_first) == 1, "in_force").otherwise("superseded"))


def counting_deliveries(files: DataFrame) -> DataFrame:
    """The usable file with the highest attempt per branch, extract and date, with
    its place in the branch's order (``at``) and the date before it."""
    day = ["branch", "target_table", "extract_date"]
    last = F.max_by("file_name", F.struct(F.coalesce("attempt", F.lit(-1)), "file_name"))
    order = Window.partitionBy("branch", "target_table").orderBy("extract_date")
    return (files.where(~F.col("refused") & F.col("extract_date").isNotNull()).groupBy(*day).agg(last.alias("file_name"))
            .select("*", F.row_number().over(order).alias("at"), F.lag("extract_date").over(order).alias("previous_date"),
                    F.lead("extract_date").over(order).isNotNull().alias("has_next")))


def customer_changes(records: DataFrame, files: DataFrame) -> DataFrame:
    """Customers that appeared, vanished or changed between successive deliveries.

    ``records`` are valid customer records with their ``file_name``.  A record
    that a delivery has and its neighbour lacks is a change of its customer.
    Only distinct records and counts travel, so neither many repeats nor many
    versions of one customer gather in a task's memory.
    """
    columns = [name for name, _ in CUSTOMERS.columns]
    counting = counting_deliveries(files.where(F.col("target_table") == CUSTOMERS.name))
    held = (records.where(F.col("cst_id").isNotNull()).join(counting, "file_name")
            .select("branch", "at", "has_next", *columns).distinct())
    order = Window.partitionBy("branch", *columns).orderBy("at")
    held = held.select("branch", "at", "has_next", "cst_id", F.coalesce(F.lag("at").over(order), F.lit(-1)).alias("last"),
                       F.lead("at").over(order).alias("next"))
    zero, one = F.lit(0), F.lit(1)
    appeared = (F.col("last") < F.col("at") - 1).cast("int")
    now = held.select("branch", "cst_id", "at", one.alias("held"), appeared.alias("appeared"), zero.alias("vanished"))
    gone = held.where(F.col("has_next") & (F.col("next").isNull() | (F.col("next") > F.col("at") + 1))).select(
        "branch", "cst_id", (F.col("at") + 1).alias("at"), zero.alias("held"), zero.alias("appeared"), one.alias("vanished"))
    counts = now.unionAll(gone).groupBy("branch", "cst_id", "at").agg(*(F.sum(c).alias(c) for c in ("held", "appeared", "vanished")))
    change = (F.when(F.col("held") + F.col("vanished") == F.col("appeared"), "I").when(F.col("held") == 0, "D").otherwise("U"))
    return (counts.where("appeared + vanished > 0").join(counting.select("branch", "at", "extract_date", "previous_date"), ["branch", "at"])
            .select("branch", "extract_date", "cst_id", change.alias("change_type"), "previous_date"))
