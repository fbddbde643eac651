"""Delivered CSV extract files read with Spark's CSV source.

This is the load path for extracts that arrive as files on shared storage:
one header row, comma separated, fields quoted with ``"`` (doubled inside
quotes), CRLF or LF line ends, empty fields meaning NULL, padding kept.
Every record comes out as valid or with the reason why it isn't, so the
caller can load the one kind and quarantine the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.contracts import BRONZE_TABLES, TableContract
from strata.sources.extracts import typed_fields

CORRUPT = "_corrupt_record"


def read_extract(spark: SparkSession, paths: str | list[str], contract: TableContract,
                 multi_line: bool = True) -> DataFrame:
    """One extract's delivered files: typed columns, with ``is_valid``,
    ``reason`` and ``raw_record`` per record.

    Fields are read as text and checked like those of delivered lines, so a
    value that Spark would round or cut is invalid here too.  ``multi_line``
    lets quoted fields hold line breaks, one task reading a file; turned off,
    large files without such fields are split across tasks.  Lines end like the
    first one of their file; a carriage return within quotes is part of the value.
    """
    names = [name for name, _ in contract.columns]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, CORRUPT]])
    df = (spark.read.schema(schema)
          .option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", multi_line)
          .csv(paths if isinstance(paths, list) else [paths]))
    values = F.transform(F.array(*names), lambda v: F.when(F.length(v) > 0, v))
    df = df.select(values.alias("__vals"), CORRUPT, F.col("_metadata.file_path").alias("file_name"))
    typed, reason = typed_fields(F.col("__vals"), contract, F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record")))
    raw = F.coalesce(CORRUPT, F.array_join("__vals", ",", ""))
    return df.select(*typed, raw.alias("raw_record"), reason.isNull().alias("is_valid"), reason.alias("reason"), "file_name")


def find_extracts(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """Delivered extract files (or folders named like them) under
    ``source_dir``, per Bronze table, by their file names (a listing of
    file metadata, nothing is read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, list[str]] = {c.name: [] for c in BRONZE_TABLES}
    by_file = {c.source_file: c.name for c in BRONZE_TABLES}
    pending = [root]
    while pending:
        for status in fs.listStatus(pending.pop()):
            path = status.getPath()
            table = by_file.get(path.getName())
            if table is not None:
                found[table].append(path.toString())
            elif status.isDirectory():
                pending.append(path)
    return found
