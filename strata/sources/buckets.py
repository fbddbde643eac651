"""Stored tables in hashed key buckets, of which a merge writes only those it touches.

Each write is a folder of its own, ``<layer>/<table>/<version>/``: the written rows in
``rows``, partitioned by bucket, and in ``buckets`` a short list that says which
version holds each bucket.  That list is written last, by a Spark job, so its
commit makes the version current as a whole; a write that fails before leaves
the table as it was.  Untouched buckets stay where they are.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import TableStore

BUCKET = "__bucket"


def hashed(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketedTable:
    """A table whose rows are in the bucket that ``bucket``, computed from their
    columns, names: 0 to ``buckets`` - 1.

    Both are fixed when the table is first written.  A bucket is written by one
    task, so there should be enough of them for the table.
    """

    def __init__(self, store: TableStore, layer: str, table: str, schema: str, bucket: Column, buckets: int):
        self.store, self.base = store, store.table_path(layer, table)
        self.schema, self.bucket, self.buckets = T.StructType.fromDDL(schema), bucket, buckets

    def _holders(self) -> dict[int, str]:
        """The version that holds each bucket, by the newest committed list."""
        for version in reversed(self.store._subdirs(self.base)):
            listed = f"{self.base}/{version}/buckets"
            if self.store._exists(f"{listed}/_SUCCESS"):
                return {r.bucket: r.version for r in self.store.spark.read.schema("bucket int, version string").json(listed).collect()}
        return {}

    def exists(self) -> bool:
        return bool(self._holders())

    def held(self) -> set[int]:
        """The buckets written so far."""
        return set(self._holders())

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        held = defaultdict(list)
        for bucket, version in self._holders().items():
            if only is None or bucket in only:
                held[version].append(bucket)
        read = self.store.spark.read.schema(T.StructType([*self.schema, T.StructField(BUCKET, T.IntegerType())]))
        parts = [read.parquet(f"{self.base}/{version}/rows").where(F.col(BUCKET).isin(own)).drop(BUCKET) for version, own in held.items()]
        return reduce(DataFrame.unionAll, parts) if parts else self.store.spark.createDataFrame([], self.schema)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket as a last column, each bucket in one partition.

        What then groups them by bucket and key needs no further shuffle, nor does :meth:`write`."""
        return rows.withColumn(BUCKET, self.bucket).repartitionById(self.buckets, F.col(BUCKET))

    def write(self, rows: DataFrame, touched: list[int]) -> None:
        """Make ``rows`` the whole content of the buckets in ``touched``.

        Rows that come with their bucket are taken to be :meth:`gathered`."""
        names, placed = self.schema.names, rows.columns[-1] == BUCKET
        if rows.columns != [*names, BUCKET][:len(names) + placed]:
            raise ValueError(f"{self.base} has the columns {names}, not {rows.columns}")
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        typed = rows.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in self.schema})
        if not placed:
            typed = typed.withColumn(BUCKET, self.bucket).repartition(max(1, len(touched)), BUCKET)
        typed.write.partitionBy(BUCKET).parquet(f"{self.base}/{version}/rows")
        holders = self._holders() | dict.fromkeys(touched, version)
        self.store.spark.createDataFrame([*holders.items()], "bucket int, version string").coalesce(1).write.json(f"{self.base}/{version}/buckets")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write all buckets anew."""
        self.write(rows, [*range(self.buckets)])
        return self.read()

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets that hold keys of ``changes`` by ``merged(their rows, changes)``.

        ``changes`` has the columns that the bucket is computed from.  ``merged`` keeps
        each row in its bucket.  Returns the buckets.
        """
        touched = sorted(r[0] for r in changes.select(self.bucket).distinct().collect())
        if touched:
            self.write(merged(self.read(touched), changes), touched)
        return touched


class ClusteredTable:
    """A stored table that only grows, and that Spark reads with the partitioning it was written in.

    What groups its rows by the column ``key``, and maybe by others, finds them in
    place and shuffles nothing.  The column ``part`` holds the bucket, from 0 to
    ``buckets`` - 1, so reading some buckets skips the files of the others.

    :meth:`start` writes a folder of its own, which is read once it is whole.  Rows
    are added to that folder; if this is cut short some may stay, so it must do no
    harm to add rows twice.

    Spark takes the partitioning from its catalog.  The entries are dropped at once:
    the folder stays the only record of what the table holds.
    """

    def __init__(self, store: TableStore, layer: str, table: str, schema: str, key: str, buckets: int):
        self.store, self.layer, self.table, self.key, self.buckets = store, layer, table, key, buckets
        self.schema = T.StructType.fromDDL(f"{schema}, part int")

    def placed(self, rows: DataFrame, key: Column) -> DataFrame:
        """``rows`` with ``part``, where ``key`` gives their key, each bucket in one partition."""
        return rows.withColumn("part", F.pmod(F.hash(key), F.lit(self.buckets))).repartitionById(self.buckets, F.col("part"))

    @contextmanager
    def _entry(self, path: str) -> Iterator[str]:
        spark = self.store.spark
        name = f"`{spark.catalog.currentDatabase()}`.`rows_{uuid.uuid4().hex}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")

    def _current(self) -> str:
        path = self.store.current_path(self.layer, self.table)
        if path is None:
            raise FileNotFoundError(f"{self.layer}.{self.table} was not started under {self.store.root}")
        return path

    def _write(self, rows: DataFrame, path: str) -> None:
        with self._entry(path) as name:
            rows.select(*self.schema.names).write.insertInto(name)

    def start(self, rows: DataFrame) -> None:
        """Make :meth:`placed` rows the whole content."""
        self._write(rows, f"{self.store.table_path(self.layer, self.table)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def add(self, rows: DataFrame) -> None:
        """Add :meth:`placed` rows to a table that was started."""
        self._write(rows, self._current())

    def read(self) -> DataFrame:
        with self._entry(self._current()) as name:
            return self.store.spark.table(name)
