"""Layered table storage: full refresh with a safe swap, and a layer catalog.

Each table lives under ``<root>/<layer>/<table>/`` as a series of Parquet
versions.  A refresh writes a *new* version directory; Spark's commit marks
it with ``_SUCCESS`` only when every task has succeeded, and readers always
open the newest committed version.  A failed or interrupted refresh
therefore leaves the previous version readable, and a rerun simply writes
another version.  The layer is also a database in the Spark catalog whose
tables point at the current versions, so SQL users can query
``silver.crm_cust_info`` directly.

Old versions are kept (they allow reading a table as it was); removing them
is left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import warehouse_dir

_SUCCESS = "_SUCCESS"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so any shared store works) --
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    # -- run manifests: which table versions a finished step produced --
    def record_step(self, run: str, step: str, tables: dict[str, str]) -> None:
        """Record that ``step`` of ``run`` finished, with the table versions it
        wrote (a tiny JSON table, committed by Spark like any other)."""
        rows = [(name, path) for name, path in tables.items()]
        (self.spark.createDataFrame(rows, "table_name string, path string").coalesce(1)
             .write.mode("overwrite").json(f"{self.root}/_runs/{run}/{step}"))

    def finished_step(self, run: str, step: str) -> dict[str, str] | None:
        """Table versions of a finished step, or ``None`` if it never finished."""
        path = f"{self.root}/_runs/{run}/{step}"
        if not self._exists(f"{path}/{_SUCCESS}"):
            return None
        return {r.table_name: r.path for r in self.spark.read.json(path).collect()}

    def _subdirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    # -- layout --
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def current_path(self, layer: str, table: str) -> str | None:
        base = self.table_path(layer, table)
        committed = [v for v in self._subdirs(base)
                     if v.startswith("v") and self._exists(f"{base}/{v}/{_SUCCESS}")]
        return f"{base}/{committed[-1]}" if committed else None

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def tables(self, layer: str) -> list[str]:
        return [t for t in self._subdirs(f"{self.root}/{layer}")
                if not t.startswith("_") and self.exists(layer, t)]

    # -- reads and writes --
    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, layer: str, table: str,
                partition_by: list[str] | None = None, change_columns: bool = False) -> DataFrame:
        """Replace the table's rows with ``df``; returns the stored table.

        The new version becomes current only after its write has committed.  A
        ``df`` whose columns differ in name, order or type from the stored ones
        is refused, unless ``change_columns`` asks for it.
        """
        if not table.startswith("_") and not change_columns and self.exists(layer, table):
            known = self.read(layer, table).dtypes
            if known != df.dtypes:
                raise ValueError(f"{layer}.{table} has the columns {known}, not {df.dtypes}")
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.table_path(layer, table)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if not table.startswith("_"):      # staging tables stay out of the catalog
            self.register(layer, table, target)
        return self.spark.read.parquet(target)

    def replace_many(self, items: list[tuple[DataFrame, str, str]], parallel: int = 6) -> dict[str, DataFrame]:
        """Replace several tables at once: each write is its own Spark job,
        submitted from its own thread, so small tables do not leave the cluster
        idle while they run one after another.  Each table still becomes
        current only once its own write has committed."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
            futures = {table: pool.submit(self.replace, df, layer, table) for df, layer, table in items}
            return {table: f.result() for table, f in futures.items()}

    # -- catalog --
    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def register(self, layer: str, table: str, path: str) -> None:
        """Point ``layer.table`` in the Spark catalog at ``path``."""
        self.ensure_layer(layer)
        name = f"`{layer}`.`{table}`"
        if self.spark.catalog.tableExists(f"{layer}.{table}"):
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def catalog_created_at(spark: SparkSession, qualified_name: str) -> _dt.datetime | None:
    """Creation time the catalog records for a table (driver-side metadata)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    for r in rows:
        if (r.col_name or "").strip() == "Created Time":
            text = (r.data_type or "").strip()
            for fmt in ("%a %b %d %H:%M:%S %Z %Y", "%a %b %d %H:%M:%S %Y"):
                try:
                    return _dt.datetime.strptime(text, fmt)
                except ValueError:
                    continue
    return None
