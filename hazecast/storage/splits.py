"""Size input splits and shuffle partitions so that tasks on tables of very small rows fit in memory."""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from hazecast.storage.scratch import staged

# An hourly row takes about 6 bytes in Parquet but over 100 in a sort, so Spark's default 128 MB would need gigabytes.
MAX_SPLIT_BYTES = 16 * 2**20
# Sorting this many hourly rows takes about 170 MB, and Arrow's default row group size just fits.
MAX_TASK_ROWS = 2**20

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_MAX_RECORDS_PER_FILE_SETTING = "spark.sql.files.maxRecordsPerFile"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_SPLIT = 2
_MIN_SPLIT_BYTES = 2**20


def read_with_max_split_bytes(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    max_bytes: int = MAX_SPLIT_BYTES,
) -> DataFrame:
    """Read a batch or streaming DataFrame using ``read_fn``, with at most ``max_bytes`` of input per task.

    A scan resolves its split size at execution time from the session that opened the files. They are
    therefore opened in a cloned session and passed back through a view, leaving the caller's config unchanged.
    """
    reader_session = _clone_session(
        spark,
        {
            _MAX_PARTITION_BYTES_SETTING: _get_capped_size(
                spark, _MAX_PARTITION_BYTES_SETTING, max_bytes
            )
        },
    )
    return _transfer_to_session(read_fn(reader_session), spark)


def read_with_max_task_rows(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> tuple[DataFrame, list[int]]:
    """Read a table with at most ``MAX_TASK_ROWS`` rows per task, returning it and the initial split loads.

    A split's load is its row count divided by ``MAX_TASK_ROWS``, rounded up. If any load exceeds one, the
    table is re-read with smaller splits. Row groups are not splittable, so a table with oversized row
    groups is rewritten to the shared folder as small files.
    """
    scan = read_with_max_split_bytes(spark, read_fn)
    split_loads = _compute_split_loads(scan)
    if max(split_loads, default=1) == 1:
        return scan, split_loads
    # Target half-full splits to leave headroom for row groups that cross a split boundary.
    resplit_scan = read_with_max_split_bytes(
        spark, read_fn, max(MAX_SPLIT_BYTES // (2 * max(split_loads)), _MIN_SPLIT_BYTES)
    )
    return (
        resplit_scan
        if max(_compute_split_loads(resplit_scan)) == 1
        else _rewrite_as_small_files(scan)
    ), split_loads


def with_bounded_shuffle_partitions(
    scan: DataFrame, split_loads: Sequence[int]
) -> DataFrame:
    """Keep post-shuffle tasks small for a scan from ``read_with_max_task_rows``, regardless of table size.

    By default Spark shuffles into a fixed number of partitions and coalesces them up to 64 MB, which is
    millions of hourly rows. Both settings come from the session that runs the query, so the result and
    any DataFrame derived from it belong to a cloned session. To query it with SQL from the caller's
    session, register it as a global temp view.
    """
    spark = scan.sparkSession
    n_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        sum(max(load, _PARTITIONS_PER_SPLIT) for load in split_loads),
    )
    overrides = {
        _SHUFFLE_PARTITIONS_SETTING: n_partitions,
        _ADVISORY_PARTITION_SIZE_SETTING: _get_capped_size(
            spark, _ADVISORY_PARTITION_SIZE_SETTING
        ),
    }
    return _transfer_to_session(scan, _clone_session(spark, overrides))


def _compute_split_loads(scan: DataFrame) -> list[int]:
    """Return the load of each non-empty split. Only the files' row counts are read, not their columns."""
    # The lower 33 bits of the ID hold the row number within the partition.
    is_chunk_start = monotonically_increasing_id() % 2**33 % MAX_TASK_ROWS == 0
    return list(
        Counter(
            scan.select(spark_partition_id()).filter(is_chunk_start).collect()
        ).values()
    )


def _rewrite_as_small_files(scan: DataFrame) -> DataFrame:
    """Rewrite the scan so each task reads one small file. Unlike a wide shuffle, this never buffers a whole split."""
    overrides = {
        _MAX_RECORDS_PER_FILE_SETTING: MAX_TASK_ROWS,
        _OPEN_COST_SETTING: MAX_SPLIT_BYTES,
        _MAX_PARTITION_BYTES_SETTING: MAX_SPLIT_BYTES,
    }
    spark = scan.sparkSession
    return _transfer_to_session(
        staged(_transfer_to_session(scan, _clone_session(spark, overrides))), spark
    )


def _clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    settings = spark.conf.getAll
    cloned_session = spark.newSession()
    for name, value in (
        *(settings.items() - cloned_session.conf.getAll.items()),
        *overrides.items(),
    ):
        cloned_session.conf.set(name, value)
    return cloned_session


def _transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"scan_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_capped_size(
    spark: SparkSession, setting: str, max_bytes: int = MAX_SPLIT_BYTES
) -> int:
    return min(_parse_bytes(spark.conf.get(setting)), max_bytes)


def _parse_bytes(size: str) -> int:
    amount, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
