"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "hazecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The master, memory, shuffle partition count and ``spark.checkpoint.dir`` are left to the
    deployment. Job results do not depend on the session configuration.
    """
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL runs all tasks on the submitting machine."""
    return master == "local" or master.startswith(("local[", "local-cluster["))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that expands its input, which AQE would underestimate.

    This is one partition per core or, on a cluster, ``spark.sql.shuffle.partitions`` if that is larger.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark.sparkContext.master):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    This lets one action's low-parallelism stages overlap with another's high-parallelism stages. The
    threads inherit the caller's context, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
