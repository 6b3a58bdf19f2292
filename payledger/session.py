"""Spark session setup and tuning for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_PARTITION = 1_000_000
# Above this partition count, Spark reports average shuffle block sizes by default, hiding skew.
MAX_MEASURED_PARTITIONS = 2_000

# Streaming state keys never expire, so the state must stay off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE broadcasts small tables and splits skewed partitions without an extra pass.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows for a hot key are similar and compress well, so byte size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Output row counts arrive as listener events, which a full queue would drop on a busy cluster.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "500000",
    # Addresses are hex strings, so loading the ICU case mappings would only slow startup.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles more classes than the default cache holds, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `spark-submit`."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("payledger").config(map=settings).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether the session is configured to detect and split skewed join partitions."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(spark.conf.get(flag).lower() != "true" for flag in required_flags):
        return False
    measures_skew = (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return measures_skew or get_shuffle_partitions(spark) <= MAX_MEASURED_PARTITIONS


def estimate_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for caches and streaming state, which AQE cannot coalesce."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so a small one does not leave the cluster idle.

    Returns their results in order. Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
