"""Session settings and the shared storage locations a job writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI semantics (overflow is an error),
# adaptive execution that re-plans joins from measured sizes, coalesces small
# shuffle partitions towards a target size and splits skewed ones, UTC so that
# dates do not shift with the host zone, and RocksDB for streaming state (the
# current-state stream keeps one row per order line, which outgrows memory).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

WAREHOUSE_CONF = "strata.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which layers and their tables are stored.

    ``strata.warehouse.dir`` wins; otherwise Spark's own warehouse directory,
    which on a cluster points at shared storage.
    """
    root = _conf(spark, WAREHOUSE_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    if not root:
        raise ValueError("no warehouse directory configured")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints that cut long lineages.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder inside the warehouse (shared storage as well), never a
    machine-local temporary folder.
    """
    path = _conf(spark, "spark.checkpoint.dir")
    if not path:
        path = f"{warehouse_dir(spark)}/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path
