"""Tests that task count grows with the feed while task size stays bounded. All messages are synthetic."""

import shutil
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from hazecast.plans import feed
from hazecast.sources.feed import read_feed
from hazecast.storage.output import OutputFolder
from hazecast.storage.splits import MAX_SPLIT_BYTES
from hazecast.streaming.inbox import (
    REPLAY_BATCHES,
    run_available_now,
    build_merge_writer,
    replay_table,
)
from tests.support import (
    to_arrow_table,
    get_executed_plan,
    session_settings,
    measure_shuffle_sizes,
)

N_FILES = 12
HOURS_PER_FILE = 24
N_REPEATS = 2_200_000
# Simulate a large input: each file counts as a full split, and files far outnumber cores.
LARGE_FILES_CONF = {
    "spark.sql.files.openCostInBytes": str(MAX_SPLIT_BYTES),
    "spark.sql.files.minPartitionNum": "1",
}
# Use far too few shuffle partitions for the feed, and disable coalescing as if each were full.
FEW_SHUFFLE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory) -> str:
    table_dir = tmp_path_factory.mktemp("feed") / "hourly_cells.parquet"
    table_dir.mkdir()
    for i in range(N_FILES):
        base_row = {
            "received_at": datetime(2024, 1, 2),
            "station": f"Site {i}",
            "date_text": "2024-01-01",
        }
        rows = [
            base_row | {"cell_id": i * 100 + hour, "hour_text": str(hour + 1)}
            for hour in range(HOURS_PER_FILE)
        ]
        pq.write_table(
            to_arrow_table("hourly_cells", rows), table_dir / f"part-{i}.parquet"
        )
    return str(table_dir.parent)


@pytest.fixture(scope="module")
def repeated_feed_dir(feed_dir, tmp_path_factory) -> str:
    """Write the same day's messages to every file, so each task shuffles exactly one copy of that day."""
    table_dir = tmp_path_factory.mktemp("repeated") / "hourly_cells.parquet"
    table_dir.mkdir()
    for i in range(N_FILES):
        shutil.copy(
            f"{feed_dir}/hourly_cells.parquet/part-0.parquet",
            table_dir / f"part-{i}.parquet",
        )
    return str(table_dir.parent)


def write_feed_with_dense_file(feed_dir: str, data_dir, row_group_size: int) -> str:
    """Copy the feed and add a single-split file of duplicates for one hour. Its last row arrived first and is the only one with no reading."""
    table_dir = shutil.copytree(
        f"{feed_dir}/hourly_cells.parquet", data_dir / "hourly_cells.parquet"
    )
    base_row = {
        "received_at": datetime(2024, 1, 2),
        "station": "Busy",
        "date_text": "2024-01-01",
        "hour_text": "1",
    }
    id_offsets = np.arange(N_REPEATS)[::-1]
    duplicates = to_arrow_table(
        "hourly_cells", [base_row | {"aqhi_raw": "*"}, base_row | {"aqhi_raw": "3"}]
    ).take(np.sign(id_offsets))
    duplicates = duplicates.set_column(0, "cell_id", pa.array(10_000 + id_offsets))
    pq.write_table(
        duplicates, table_dir / "dense.parquet", row_group_size=row_group_size
    )
    return str(data_dir)


def max_partition_rows(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_large_feed_is_read_in_small_partitions_without_shuffle_or_conf_change(
    spark, feed_dir
):
    with session_settings(spark, LARGE_FILES_CONF):
        conf_before = spark.conf.getAll
        cells_df = read_feed(spark, feed_dir)
        assert cells_df.sparkSession is spark and spark.conf.getAll == conf_before
        assert max_partition_rows(
            cells_df
        ) == HOURS_PER_FILE and "Exchange" not in get_executed_plan(cells_df)
        assert cells_df.count() == N_FILES * HOURS_PER_FILE


def test_smaller_session_split_size_is_respected(spark, feed_dir):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert read_feed(spark, feed_dir).rdd.getNumPartitions() > N_FILES


def test_large_micro_batch_is_read_in_small_partitions(spark, feed_dir, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    max_partition_sizes = []
    with session_settings(spark, LARGE_FILES_CONF):
        cells_df = replay_table(output, feed_dir, "hourly_cells", "received_at")
        run_available_now(
            build_merge_writer(
                output,
                "sizes",
                cells_df,
                lambda batch_df: max_partition_sizes.append(
                    max_partition_rows(batch_df)
                ),
            )
        )
    assert max_partition_sizes == [HOURS_PER_FILE] * REPLAY_BATCHES


def test_large_deltas_are_not_sorted_in_single_task(spark, tmp_path):
    keyed_table = OutputFolder(spark, str(tmp_path)).keyed_table("hours", "1", ["id"])
    for _ in range(3):
        keyed_table.append(spark.range(HOURS_PER_FILE))
    with session_settings(spark, LARGE_FILES_CONF):
        assert measure_shuffle_sizes(spark, keyed_table.read().collect) == [
            3 * HOURS_PER_FILE
        ]
    assert keyed_table.read().count() == HOURS_PER_FILE


def test_stored_hours_are_shuffled_once_to_look_up_and_deduplicate_affected_days(
    spark, tmp_path
):
    keyed_table = OutputFolder(spark, str(tmp_path)).keyed_table(
        "hours", "1", ["day", "hour"]
    )
    hours_df = spark.range(240).selectExpr("nullif(id % 10, 0) AS day", "id AS hour")
    for aqhi in (1, 2):
        keyed_table.append(hours_df.withColumn("aqhi", lit(aqhi)))
    days_df = spark.range(5).selectExpr("nullif(id, 0) AS day")
    result_rows = []
    assert sorted(
        measure_shuffle_sizes(
            spark, lambda: result_rows.extend(keyed_table.rows_for(days_df).collect())
        )
    ) == [5, 480]
    assert sorted(result_rows, key=lambda row: row.hour) == [
        (i % 10 or None, i, 2) for i in range(240) if i % 10 < 5
    ]


def test_feed_summary_sorts_large_feed_per_split(spark, repeated_feed_dir):
    result_rows = []
    with session_settings(spark, LARGE_FILES_CONF):
        shuffle_sizes = measure_shuffle_sizes(
            spark,
            lambda: result_rows.extend(
                feed.feed_summary(spark, repeated_feed_dir).collect()
            ),
        )
    assert (
        shuffle_sizes[0] == N_FILES * HOURS_PER_FILE
        and [row.n_rows for row in result_rows] == [HOURS_PER_FILE] * 2
    )


def test_blank_day_hours_processes_large_feed_per_split(spark, repeated_feed_dir):
    with session_settings(spark, LARGE_FILES_CONF):
        blank_hours_df = feed.blank_day_hours(spark, repeated_feed_dir)
        assert measure_shuffle_sizes(spark, blank_hours_df.collect) == [
            N_FILES * HOURS_PER_FILE,
            HOURS_PER_FILE,
        ]
    assert blank_hours_df.count() == HOURS_PER_FILE


def test_feed_summary_shuffle_partitions_scale_with_feed_size(spark, feed_dir):
    with session_settings(spark, LARGE_FILES_CONF | FEW_SHUFFLE_PARTITIONS_CONF):
        conf_before = spark.conf.getAll
        hours_df = feed._read_deduplicated_messages(spark, feed_dir)
        assert (
            max_partition_rows(hours_df) <= HOURS_PER_FILE
            and spark.conf.getAll == conf_before
        )
        summary_df = feed.feed_summary(spark, feed_dir)
    assert summary_df.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    ) == str(MAX_SPLIT_BYTES)
    assert summary_df.filter("scope = 'all'").first().n_rows == N_FILES * HOURS_PER_FILE


def test_blank_day_hours_shuffle_partitions_scale_with_feed_size(spark, feed_dir):
    with session_settings(spark, LARGE_FILES_CONF | FEW_SHUFFLE_PARTITIONS_CONF):
        blank_hours_df = feed.blank_day_hours(spark, feed_dir)
        assert max_partition_rows(blank_hours_df) <= 3 * HOURS_PER_FILE
    assert blank_hours_df.count() == N_FILES * HOURS_PER_FILE


@pytest.mark.parametrize(
    ("group_rows", "is_copied"), [(100_000, False), (N_REPEATS, True)]
)
def test_rows_per_task_are_bounded_regardless_of_row_group_size(
    spark, feed_dir, tmp_path, group_rows, is_copied
):
    data_dir = write_feed_with_dense_file(feed_dir, tmp_path, group_rows)
    with session_settings(spark, LARGE_FILES_CONF):
        conf_before = spark.conf.getAll
        cells_df = read_feed(spark, data_dir)
        assert cells_df.sparkSession is spark and spark.conf.getAll == conf_before
    assert max_partition_rows(cells_df) <= 2**20
    assert cells_df.count() == N_FILES * HOURS_PER_FILE + N_REPEATS
    assert {data_dir not in path for path in cells_df.inputFiles()} == {is_copied}


def test_blank_day_hours_splits_large_row_group_across_tasks(spark, feed_dir, tmp_path):
    result_rows = []
    with session_settings(spark, LARGE_FILES_CONF | FEW_SHUFFLE_PARTITIONS_CONF):
        blank_hours_df = feed.blank_day_hours(
            spark, write_feed_with_dense_file(feed_dir, tmp_path, N_REPEATS)
        )
        shuffle_sizes = measure_shuffle_sizes(
            spark, lambda: result_rows.extend(blank_hours_df.collect())
        )
    # Each of the three tasks shuffles its own earliest message for the duplicated hour.
    assert shuffle_sizes == [N_FILES * HOURS_PER_FILE + 3, N_FILES * HOURS_PER_FILE + 1]
    assert blank_hours_df.rdd.getNumPartitions() == 2 * N_FILES + 3
    assert len(result_rows) == N_FILES * HOURS_PER_FILE + 1
    assert [row[2:] for row in result_rows if row.station == "Busy"] == [
        (1, 10_000, "*", True)
    ]
