"""Session settings the jobs are tuned for.

``build_session`` only fills in settings the deployment has not set, so
cluster-wide configuration (executor sizes, ``spark.checkpoint.dir``,
shuffle partitions for the data size) always wins.
"""

from __future__ import annotations

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    # Re-plan at run time from real shuffle sizes: coalesce small partitions,
    # split skewed join partitions, switch to broadcast joins when a side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are read and truncated as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen positions, running counts) lives in RocksDB on local
    # disk with checkpointed changes, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Rankings checkpoint their sorted rows; let Spark delete those files once
    # the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session with the defaults above under any explicit ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    SparkContext._ensure_initialized()
    deployed = SparkConf()
    defaults = {k: v for k, v in DEFAULTS.items() if not deployed.contains(k)}
    for key, value in {**defaults, **settings}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
