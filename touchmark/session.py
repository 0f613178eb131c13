"""Create a Spark session with the recommended configuration and run actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 32

RECOMMENDED_CONF = {
    # AQE uses runtime statistics to size shuffle partitions, choose broadcast joins and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed partitions is worthwhile even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join instead of a sort-merge join when every partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # IDs and timestamps compress well, so even a small shuffle is worth spreading across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Compress checkpoints and delete them once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Codegen produces several hundred classes per job, which loads and streams reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No job adds its own classes, so all streaming sessions can share one class loader and the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every join, sort and aggregate in a task allocates a full memory page, which is up to 64 MiB by default.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("touchmark").config(
        map={**RECOMMENDED_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, up to 32 at a time, and return their results in input order.

    If an action fails, the others still run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
