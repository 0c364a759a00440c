"""Session setup shared by every job.

Jobs pin the session time zone to UTC, because the tables hold UTC instants and every
date, hour and year the pipeline derives is a UTC one. Scratch output (stream checkpoints,
landed slices, lineage cuts) goes under the folder the cluster names in
``spark.checkpoint.dir``; only where that is unset do we set one, under the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings for a large cluster reading tens of terabytes: many initial shuffle partitions
# that AQE coalesces to ~256 MB each, skew splitting, larger scan splits, dimension
# broadcasts up to 64 MB, and streaming state in RocksDB on executor disk.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "flightmart", master: str | None = None,
                  shuffle_partitions: int | None = None, cluster: bool = False
                  ) -> SparkSession:
    """Create (or reuse) a session configured for the pipeline.

    AQE re-plans joins and coalesces shuffle partitions at run time; its skew-join rule splits
    the partitions of hot keys, such as the flight that carries a tenth of all bookings.
    ``cluster`` adds ``CLUSTER_CONF``; the cluster must also name a shared
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if cluster:
        for key, value in CLUSTER_CONF.items():
            builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours are derived in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf_get(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch output.

    Read from ``spark.checkpoint.dir``; when the session has none, one is set under the SQL
    warehouse, which a cluster keeps on shared storage.
    """
    root = _conf_get(spark, CHECKPOINT_KEY)
    if not root:
        warehouse = _conf_get(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/_flightmart_checkpoints"
        try:
            spark.conf.set(CHECKPOINT_KEY, root)
        except Exception:
            pass
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
