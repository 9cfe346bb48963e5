"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "kerbside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration for the jobs.

    Set the master, memory and shuffle partition count through ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of task slots, or the shuffle partition count if higher under dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    This lets one job use the executors that another leaves idle between stages.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
