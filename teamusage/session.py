"""A Spark session configured for the reporting jobs.

The settings lean on adaptive execution rather than fixed sizes: shuffles
start with many partitions and are coalesced to the advisory size at run
time, skewed join partitions are split, and joins switch to broadcast when
a side turns out small. Everything can be overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large extracts; values are Spark's documented options.
SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "teamusage", master: str | None = None,
                  **overrides: str) -> SparkSession:
    """A session with ``SCALE_CONF`` plus ``overrides``, given as a mapping
    of full option names: ``build_session(**{"spark.sql.shuffle.partitions": "800"})``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
