"""Loading jobs: delivered CSV lines to Bronze, and the end-to-end warehouse run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import AS_OF, bronze, store
from strata.jobs.gold import GOLD_LAYER, GOLD_OBJECTS, publish_gold
from strata.jobs.silver import SILVER_LAYER, labelled_counts, refresh_silver
from strata.plans import deliveries as D
from strata.plans import gold as G
from strata.plans.integrity import record_fates
from strata.sources import contracts as C
from strata.sources.csv_files import find_extracts, read_extract
from strata.sources.extracts import assemble_records, parse_extracts, parse_tables, quarantine, valid_rows
from strata.sources.shared import stored
from strata.streaming import extracts as SX

BRONZE_LAYER = "bronze"
QUARANTINE_TABLE = "_quarantine"
RECORDS_TABLE = "_records"
RAW_LINES = "raw_extract_lines"
DATED_LINES = "dated_extract_lines"


def load_bronze(spark: SparkSession, lines: DataFrame, layer: str = BRONZE_LAYER) -> dict[str, DataFrame]:
    """Parse delivered extract lines and replace the six Bronze tables.

    Invalid records go to the layer's quarantine table with file, line and
    reason.  Each table becomes current only once fully written, so a failed
    run leaves the previous tables readable, and a rerun writes the same rows.
    """
    st = store(spark)
    # Records are assembled once and staged, then each table parses them.
    records = st.replace(assemble_records(lines), layer, RECORDS_TABLE)
    parsed = parse_tables(records)
    st.ensure_layer(layer)
    written = st.replace_many([(quarantine(parsed), layer, QUARANTINE_TABLE)]
                              + [(valid_rows(parsed[c.name], c), layer, c.name) for c in C.BRONZE_TABLES], parallel=7)
    return {c.name: written[c.name] for c in C.BRONZE_TABLES}


def load_bronze_files(spark: SparkSession, source_dir: str, layer: str = BRONZE_LAYER,
                      multi_line: bool = True) -> DataFrame:
    """Load the delivered CSV extract files found under ``source_dir`` (by
    their file names) into the six Bronze tables with Spark's CSV source,
    replacing them; invalid records go to the quarantine table.  Returns each
    table's valid record count.

    Each extract is read and judged once; what is valid and what isn't are then
    two parts of one stored result, so no record can miss both.  A file goes to
    one task, as quoted values may hold line breaks; without such values,
    ``multi_line=False`` splits large files.  One huge file with them loads in
    parallel as lines through :func:`load_bronze`."""
    st = store(spark)
    files = find_extracts(spark, source_dir)
    tables, bad = {}, []
    for c in C.BRONZE_TABLES:
        if files[c.name]:
            parsed = stored(read_extract(spark, files[c.name], c, multi_line=multi_line), c.name)
        else:
            parsed = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in c.columns)).select(
                "*", F.lit(None).cast("string").alias("raw_record"), F.lit(True).alias("is_valid"),
                F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("file_name"))
        tables[c.name] = st.replace(parsed.where("is_valid").select(*[n for n, _ in c.columns]), layer, c.name)
        bad.append(parsed.where(~F.col("is_valid")).select(
            "file_name", F.lit(c.name).alias("table_name"), "reason", "raw_record"))
    st.replace(reduce(DataFrame.unionByName, bad), layer, QUARANTINE_TABLE)
    return labelled_counts([(c.label, tables[c.name]) for c in C.BRONZE_TABLES], "TableName", "RecordCount")


def load_bronze_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered extract lines into Bronze; valid records per table."""
    tables = load_bronze(spark, bronze(spark, root, RAW_LINES))
    return labelled_counts([(c.label, tables[c.name]) for c in C.BRONZE_TABLES], "TableName", "RecordCount")


def extract_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invalid delivered records per file, table and reason, with the first
    offending line, so deliveries can be corrected at the source."""
    parsed = parse_extracts(bronze(spark, root, RAW_LINES))
    return (quarantine(parsed).groupBy("file_name", "table_name", "reason")
            .agg(F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line")))


def trace_extract_records(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered record with its table and what became of it: invalid,
    dropped for a missing key, outdated by a later record, or current in Silver."""
    parsed = parse_extracts(bronze(spark, root, RAW_LINES))
    return reduce(DataFrame.unionByName, [record_fates(df, table) for table, df in parsed.items()])


def _dated_records(lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delivered files, and the parsed records of those that aren't refused, both stored."""
    files = stored(D.delivered_files(lines), "files")
    usable = lines.join(files.where(~F.col("refused")).select("file_name"), "file_name", "left_semi")
    return files, parse_tables(stored(assemble_records(usable), "records"))


def load_dated_deliveries(spark: SparkSession, lines: DataFrame, layer: str = BRONZE_LAYER) -> DataFrame:
    """Bring Bronze to the newest usable file that each branch delivered of each
    extract; one row per delivered file with what became of it.

    ``lines`` holds all files delivered so far, in any order.  What is in force
    follows from their names and headers alone, so a repeated load writes the
    same tables.  Extracts that no file names keep their tables.
    """
    st = store(spark)
    files, parsed = _dated_records(lines)
    files = D.with_outcome(files)
    in_force = files.where("outcome = 'in_force'").select("file_name")
    named = {r[0] for r in files.select("target_table").distinct().collect()}
    contracts = [c for c in C.BRONZE_TABLES if c.name in named]
    st.ensure_layer(layer)
    st.replace_many([(quarantine(parsed), layer, QUARANTINE_TABLE)]
                    + [(valid_rows(parsed[c.name].join(in_force, "file_name", "left_semi"), c), layer, c.name) for c in contracts])
    judged = reduce(DataFrame.unionByName, [parsed[c.name].select("file_name", "is_valid") for c in C.BRONZE_TABLES])
    counts = judged.groupBy("file_name").agg(F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid"))
    usable = F.col("outcome") != "refused"
    return files.join(counts, "file_name", "left").select(
        "file_name", "branch", "extract_date", "attempt", "target_table", "outcome",
        *(F.when(usable, F.coalesce(c, F.lit(0).cast("bigint"))).alias(f"{c}_records") for c in ("valid", "invalid")))


def load_dated_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Load the branches' dated full extracts; corrections replace, repeats add
    nothing, files with other columns are refused."""
    return load_dated_deliveries(spark, bronze(spark, root, DATED_LINES))


def customer_delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which customers each branch's successive full extracts added, dropped or changed."""
    files, parsed = _dated_records(bronze(spark, root, DATED_LINES))
    return D.customer_changes(parsed[C.CUSTOMERS.name].where("is_valid"), files)


def input_fingerprint(df: DataFrame) -> str:
    """Row count and an order-free hash of every row: the same input gives the
    same fingerprint however it is partitioned."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("h")).first()
    return f"{r.n}-{r.h & 0xFFFFFFFFFFFFFFFF:016x}"


def warehouse_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Bronze from the delivered lines, then Silver, then Gold; every table's rows.

    Each layer is read back from storage by the next, and each finished layer
    records the table versions it wrote under the input's fingerprint.  A run
    after a stop skips the layers that finished; a run after a complete one
    writes all layers anew."""
    st = store(spark)
    lines = bronze(spark, root, RAW_LINES)
    runs, attempt = f"warehouse_full_run/{input_fingerprint(lines)}", 0
    while st.finished_step(f"{runs}/{attempt}", GOLD_LAYER) is not None:
        attempt += 1
    run = f"{runs}/{attempt}"

    def layer(step: str, build, names) -> dict[str, DataFrame]:
        done = st.finished_step(run, step)
        if done is not None:
            return {name: spark.read.parquet(path) for name, path in done.items()}
        tables = build()
        st.record_step(run, step, {name: st.current_path(step, name) for name in names})
        return tables

    names = [c.name for c in C.BRONZE_TABLES]
    bronze_tables = layer(BRONZE_LAYER, lambda: load_bronze(spark, lines), names)
    silver_tables = layer(SILVER_LAYER, lambda: refresh_silver(spark, bronze_tables, AS_OF), names)
    published = ["dim_customers", "dim_products", "fact_sales"]
    gold_stored = layer(GOLD_LAYER, lambda: publish_gold(spark, silver_tables, bronze_tables, AS_OF), published)
    flat = G.widen_fact(gold_stored["fact_sales"], gold_stored["dim_customers"], gold_stored["dim_products"])
    gold = {**gold_stored, "sales_flat": flat, "sales_summary": G.sales_summary(flat)}
    parts = [(BRONZE_LAYER, c.name, bronze_tables[c.name]) for c in C.BRONZE_TABLES]
    parts += [(SILVER_LAYER, c.name, silver_tables[c.name]) for c in C.BRONZE_TABLES]
    parts += [(GOLD_LAYER, n, gold[n]) for n in GOLD_OBJECTS]
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer_name).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer_name, name, df in parts])


def incremental_extract_load(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Stream newly delivered extract files into the Bronze tables (append,
    once per file); valid and invalid records per file."""
    SX.load_extract_stream(spark, landing, state)
    return SX.file_counts(spark, state)
