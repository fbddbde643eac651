"""Delivered CSV extracts: records from physical lines, validation and typing.

Extracts arrive as files of physical lines (split on LF, so CRLF ends leave
a final CR).  A record ends at a line end unless a double-quoted field is
still open, in which case it continues on the next line.  Whether a line
starts a record depends on the quote parity of every earlier line of its
file, which is a running sum in line order; it is computed with
range-partitioned running sums (``strata.operators.ranking``), so even a
single huge file is spread over many tasks.

Fields are split with a CSV field pattern (``"..."`` with doubled quotes, or
a run without commas and quotes); empty fields are NULL.  A record is valid
when it has exactly the table's field count and every field parses as its
type and fits its declared length.  Invalid records are kept, with their
file, first line and reason, for quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import running_sum
from strata.session import checkpoint_dir
from strata.sources.contracts import BRONZE_TABLES, TableContract

# One field: a comma, then a quoted value (quotes doubled inside) or a run of
# characters without commas and quotes.  Records are matched with a comma in
# front, so every field match consumes its comma and none is empty.  What is
# matched is never given back, so that long fields need no deep stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def extract_contract(file_name: Column) -> Column:
    """Name of the Bronze table a delivered file feeds (by its file name)."""
    expr = None
    for c in BRONZE_TABLES:
        cond = file_name.endswith("/" + c.source_file) | (file_name == c.source_file)
        expr = F.when(cond, F.lit(c.name)) if expr is None else expr.when(cond, F.lit(c.name))
    return expr


def assemble_records(lines: DataFrame) -> DataFrame:
    """Physical lines (file_name, line_no, line) to logical records.

    Returns file_name, table_name, first_line, line_count, record (text with
    the inner line breaks restored and the final CR removed; NULL if a quote is
    never closed).  The header record (the one holding line 1) is dropped.

    Most records are one line and pass straight through; only lines of longer
    records are grouped.  An open quote takes the rest of its file, so those
    lines are counted but never gathered.
    """
    odd = (F.length("line") - F.length(F.translate("line", '"', ""))) % 2
    df = running_sum(lines.select("file_name", "line_no", "line").withColumn("__odd", odd), ["line_no"], F.col("__odd"),
                     "__open", group_cols=["file_name"], inclusive=False)
    alone = (F.col("__odd") == 0) & (F.col("__open") % 2 == 0)
    single = df.where(alone).select("file_name", F.col("line_no").alias("first_line"), F.lit(1).cast("bigint").alias("line_count"),
                                    F.col("line").alias("__text"))
    # Every second line with an odd number of quotes closes a record.
    parts = df.where(~alone).withColumn("__record", F.floor(F.col("__open") / 2))
    record = ["file_name", "__record"]
    found = parts.groupBy(*record).agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("line_count"),
                                       F.sum("__odd").alias("__odd"))
    closed = found.where("__odd = 2").select(*record)
    text = (parts.join(closed, record, "left_semi").groupBy(*record)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                          lambda s: s["line"]), "\n").alias("__text")))
    several = found.join(text, record, "left").select(*single.columns)
    return single.unionByName(several).where(F.col("first_line") != 1).select(
        "file_name", extract_contract(F.col("file_name")).alias("table_name"), "first_line", "line_count",
        F.regexp_replace("__text", r"\r\z", "").alias("record"))


def _unquote(raw: Column) -> Column:
    """Field text without its surrounding quotes, doubled quotes undone;
    empty fields are NULL."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(F.length(value) == 0, F.lit(None).cast("string")).otherwise(value)


def _type_check(value: Column, spark_type: str, max_len: int) -> tuple[Column, Column]:
    """(is valid, typed value) for one non-NULL field of a declared type."""
    if spark_type in ("int", "bigint"):
        typed = value.try_cast(spark_type)
        return value.rlike(r"^[+-]?[0-9]+\z") & typed.isNotNull(), typed
    if spark_type == "date":
        typed = F.try_to_date(value, "yyyy-MM-dd")
        return value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & typed.isNotNull(), typed
    if spark_type.startswith("decimal"):
        # At most 2 fraction digits and 10 digits in all (8 before the point).
        ok = value.rlike(r"^[+-]?[0-9]{1,8}(\.[0-9]{1,2})?\z")
        return ok, value.try_cast(spark_type)
    return F.length(value) <= max_len, value


def typed_fields(values: Column, contract: TableContract, reason: Column) -> tuple[list[Column], Column]:
    """A record's fields (an array of strings) as the table's columns, and why it
    is invalid: ``reason``, or the first field that breaks the contract."""
    typed = []
    for i, (name, t) in enumerate(contract.columns):
        v = F.get(values, i)
        ok, cast = _type_check(v, t, contract.max_length(name))
        reason = reason.when(v.isNotNull() & ~ok, F.lit(f"invalid {name}"))
        typed.append(F.when(v.isNotNull(), cast).cast(t).alias(name))
    return typed, reason


def fields_of(record: Column) -> Column:
    """A record's fields as they stand in the file, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), F.coalesce(record, F.lit(""))), F.lit(_FIELD), 1)


def names_columns(header: Column, contract: TableContract) -> Column:
    """Whether a header line names exactly the contract's columns in their order,
    ignoring case and spaces around the names."""
    line = F.regexp_replace(header, r"\r\z", "")
    raw = fields_of(line)
    names = F.transform(raw, lambda field: F.lower(F.trim(_unquote(field))))
    wanted = F.array(*(F.lit(name) for name, _ in contract.columns))
    return F.coalesce((F.array_join(raw, ",") == line) & (names == wanted), F.lit(False))


def parse_records(records: DataFrame, contract: TableContract) -> DataFrame:
    """Split, validate and type the records of one table.

    The fields are split once into an array and unquoted once with a
    higher-order function; every check then reads array elements, which
    keeps the generated code small.  Returns the table's typed columns plus
    file_name, first_line, is_valid and reason (NULL for valid records)."""
    n = len(contract.columns)
    df = records.where(F.col("table_name") == contract.name).select(
        "file_name", "first_line", "record",
        fields_of(F.col("record")).alias("__raw"))
    df = df.select("*", F.transform("__raw", _unquote).alias("__vals"),
                   (F.array_join("__raw", ",") == F.col("record")).alias("__well_formed"))
    reason = (F.when(F.col("record").isNull(), F.lit("unclosed quote"))
              .when(~F.col("__well_formed"), F.lit("malformed quoting"))
              .when(F.size("__vals") != n, F.concat(F.lit("expected %d fields, found " % n),
                                                    F.size("__vals").cast("string"))))
    typed, reason = typed_fields(F.col("__vals"), contract, reason)
    df = df.withColumn("reason", reason)
    return df.select(*typed, "file_name", "first_line", F.col("reason").isNull().alias("is_valid"), "reason")


def parse_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Parsed records per Bronze table, from assembled records."""
    return {c.name: parse_records(records, c) for c in BRONZE_TABLES}


def parse_extracts(lines: DataFrame) -> dict[str, DataFrame]:
    """Parsed records of every extract found in ``lines``, per Bronze table.

    The assembled records are checkpointed (to the shared checkpoint folder)
    once, since all six table parsers read them."""
    checkpoint_dir(lines.sparkSession)
    return parse_tables(assemble_records(lines).checkpoint())


def valid_rows(parsed: DataFrame, contract: TableContract) -> DataFrame:
    return parsed.where("is_valid").select(*[c for c, _ in contract.columns])


def invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_valid")).select(
        "file_name", F.col("first_line").alias("line_no"), "reason")


def quarantine(parsed: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        invalid_rows(df).withColumn("table_name", F.lit(name)) for name, df in parsed.items()])
