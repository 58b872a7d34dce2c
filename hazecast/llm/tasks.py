"""Python worker utilities for managing memory and accessing the cluster's shared folder."""

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Both the JVM and the worker hold several off-heap copies of each batch. Spark reads the setting
    at query execution time, so it is not restored afterwards. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS, since workers outlive their tasks and may stay idle for a long time."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1).replace(" ", "%20"))
