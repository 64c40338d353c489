"""Spark session setup."""

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tickloom

REQUIRED_SETTINGS = {
    # A JSON object with duplicate keys is still well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise a small cached batch keeps thousands of partitions and writes a file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Streaming queries plan and run the same few dozen stages in every micro-batch. These settings let
# them reuse generated code and build plans with fewer JVM calls. They can only be set at startup.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A compressed trade takes about ten bytes, so even a few megabytes are worth partitioning.
DEFAULT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required Spark settings. Parsers and writers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def register_pickle_by_value() -> None:
    """Pickle the library's NumPy helpers by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(tickloom)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a tuned SparkSession, leaving cluster selection and sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return configure(spark)
