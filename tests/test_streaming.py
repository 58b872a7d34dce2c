"""Tests that streaming results match batch results regardless of arrival order or mid-run failures."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazecast.sources.inputs import SCHEMAS
from hazecast.storage.output import OutputFolder
from hazecast.streaming.feed import LiveFeed
from hazecast.streaming.feed_sql import STREAM_DAILY_ROLLUP
from hazecast.streaming.forecasts import build_monitor_writer, stream_forecast_monitor
from hazecast.streaming.forecasts_sql import STREAM_FORECAST_MONITOR
from hazecast.streaming.inbox import run_available_now, read_inbox
from hazecast.streaming.reports import build_report_writer, stream_report_ingest
from tests.odd_rows import NOON, make_message, make_report_file, make_report_text
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    load_table,
    get_executed_plan,
    run_sql,
    session_settings,
    crash_at_commit,
    write_tables,
)


class StreamInputDir:
    """A streaming source directory for one input table, with one Parquet file per micro-batch."""

    def __init__(self, spark, folder: Path, table: str):
        self.folder = folder / f"{table}.parquet"
        self.table = table
        self.folder.mkdir()
        self.stream = read_inbox(
            spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )
        self.output = OutputFolder(spark, str(folder / "output"))

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            to_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def split_shuffled_rows(data_dir: str, table: str) -> tuple[list[dict], list[dict]]:
    rows = load_table(data_dir, table)
    random.Random(5).shuffle(rows)
    return rows[::2], rows[1::2]


def test_daily_rollup_recovers_from_crash_between_writes(spark, mixed_dir, tmp_path):
    source = StreamInputDir(spark, tmp_path, "hourly_cells")
    feed = LiveFeed(source.stream, source.output)
    first_batch, second_batch = split_shuffled_rows(mixed_dir, "hourly_cells")
    source.deliver(*first_batch)
    run_available_now(feed.daily())
    source.deliver(*second_batch, *first_batch[:50])
    with crash_at_commit("daily"), pytest.raises(StreamingQueryException):
        run_available_now(feed.daily())
    run_available_now(feed.daily())
    assert_same_rows(
        source.output.read("daily"), run_sql(mixed_dir, STREAM_DAILY_ROLLUP).to_pylist()
    )


def test_monitor_does_not_double_count_replayed_batch(spark, mixed_dir, tmp_path):
    source = StreamInputDir(spark, tmp_path, "forecast_log")
    for batch in split_shuffled_rows(mixed_dir, "forecast_log"):
        source.deliver(*batch)
    with crash_at_commit("monthly_scores", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_available_now(build_monitor_writer(source.stream, source.output))
    run_available_now(build_monitor_writer(source.stream, source.output))
    assert_same_rows(
        source.output.read("monthly_scores"),
        run_sql(mixed_dir, STREAM_FORECAST_MONITOR).to_pylist(),
    )


def test_multi_file_table_is_streamed_without_copying(spark, mixed_dir, tmp_path):
    source = StreamInputDir(spark, tmp_path, "forecast_log")
    log_rows = load_table(mixed_dir, "forecast_log")
    for start in range(4):
        source.deliver(*log_rows[start::4])
    result_df = stream_forecast_monitor(spark, str(tmp_path), str(source.output.path))
    assert_same_rows(result_df, run_sql(mixed_dir, STREAM_FORECAST_MONITOR).to_pylist())
    assert not (source.output.path / "inbox").exists()


def test_stream_started_with_single_file_picks_up_new_files(spark, mixed_dir, tmp_path):
    source = StreamInputDir(spark, tmp_path, "forecast_log")
    log_rows = load_table(mixed_dir, "forecast_log")
    source.deliver(*log_rows[::3])
    stream_forecast_monitor(spark, str(tmp_path), str(source.output.path))
    assert sorted(
        (source.output.path / "progress/monthly_scores/commits").child_names()
    ) == ["0", "1", "2"]
    for start in (1, 2):
        source.deliver(*log_rows[start::3])
    result_df = stream_forecast_monitor(spark, str(tmp_path), str(source.output.path))
    assert_same_rows(result_df, run_sql(mixed_dir, STREAM_FORECAST_MONITOR).to_pylist())

    pq.write_table(
        to_arrow_table("forecast_log", log_rows[:5]), source.folder / "0.parquet"
    )
    with pytest.raises(ValueError, match="began with other input"):
        stream_forecast_monitor(spark, str(tmp_path), str(source.output.path))


def test_alert_is_raised_immediately_and_updated_by_later_batches(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "hourly_cells")
    feed = LiveFeed(source.stream, source.output, partition_days=1)

    def ingest_and_get_alerts(*readings: tuple) -> list:
        source.deliver(
            *(
                make_message(cell_id, NOON, "Quay", "2025-01-01", hour, token)
                for cell_id, hour, token in readings
            )
        )
        run_available_now(feed.alerts(), feed.quarantine())
        return [row[2:] for row in source.output.read("alerts").collect()]

    assert ingest_and_get_alerts((1, "09", "6")) == []
    assert ingest_and_get_alerts((2, "10", "7*"), (3, "n/a", "9")) == [(10, 10, 1, 7)]
    assert ingest_and_get_alerts((4, "10", "8"), (5, "02", "10+")) == [(2, 10, 2, 11)]
    quarantine_df = spark.read.parquet(str(source.output.path / "quarantine/messages"))
    assert quarantine_df.select("cell_id", "hour_text", "reason").collect() == [
        (3, "n/a", "no_hour")
    ]


def test_report_stream_matches_reference_with_ansi_mode_disabled(
    spark, mixed_dir, brute_force
):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_same_rows(
            stream_report_ingest(spark, mixed_dir), brute_force.hourly_readings
        )


def test_preferred_report_supersedes_draft_and_restores_overridden_rows(
    spark, tmp_path
):
    source = StreamInputDir(spark, tmp_path, "report_files")

    def write_reports(*files: tuple) -> None:
        source.deliver(
            *(
                make_report_file(
                    *file[:3], make_report_text("Date,Hour,Quay", *file[3:])
                )
                for file in files
            )
        )

    def ingest_and_get_readings() -> set:
        run_available_now(build_report_writer(source.stream, source.output))
        return set(
            source.output.read("hourly")
            .select("obs_date", "hour_index", "aqhi")
            .collect()
        )

    january, june = date(2023, 1, 1), date(2023, 6, 1)
    write_reports(
        (
            1,
            "a",
            "202301_Draft.csv",
            ",05,1",
            "2023-01-01,01,1",
            ",02,1",
            "2023-06-01,01,1",
        ),
        (2, "b", "202302_Eng.csv", ",05,2", "2023-01-01,02,2"),
    )
    assert ingest_and_get_readings() == {
        (None, 5, 1),
        (january, 1, 1),
        (january, 2, 1),
        (june, 1, 1),
    }

    write_reports(
        (3, "a", "202301_Eng.csv", "2023-01-01,01,3"),
        (4, "b", "202302_Draft.csv", "2023-02-01,01,4"),
    )
    with crash_at_commit("files_in_use"), pytest.raises(StreamingQueryException):
        ingest_and_get_readings()
    assert ingest_and_get_readings() == {(None, 5, 2), (january, 1, 3), (january, 2, 2)}

    write_reports((5, "a", "202303_Eng.csv", "2023-03-01,01,too,wide"))
    assert len(ingest_and_get_readings()) == 3
    assert source.output.read("quarantine/reports").select("file_id").collect() == [
        (5,)
    ]


def count_latest_version_rows(output: OutputFolder, table_name: str) -> int:
    latest_version_dir = max(Path(str(output.path / table_name)).iterdir())
    return sum(
        pq.read_metadata(file).num_rows
        for file in latest_version_dir.rglob("*.parquet")
    )


def test_single_late_message_writes_one_row_per_table(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "hourly_cells")
    source.deliver(
        *(
            make_message(
                i + 1, NOON, f"Site {i // 24}", "2025-01-01", str(i % 24 + 1), "3"
            )
            for i in range(2400)
        )
    )
    run_available_now(LiveFeed(source.stream, source.output).daily())
    source.deliver(make_message(0, NOON, "Site 7", "2025-01-01", "5", "9"))
    run_available_now(LiveFeed(source.stream, source.output).daily())
    assert [
        count_latest_version_rows(source.output, name)
        for name in ("daily_details", "daily")
    ] == [1, 1]
    assert dict(
        source.output.read("daily").groupBy("daily_mean_aqhi").count().collect()
    ) == {3: 99, 3.25: 1}


def test_new_report_writes_only_rows_for_its_stations(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "report_files")
    for network_ids in (range(30), [30]):
        texts = {
            i: make_report_text(f"Date,Hour,Site {i}", "2023-01-01,01,3", ",02,4")
            for i in network_ids
        }
        source.deliver(
            *(
                make_report_file(i, f"network {i}", "202301_Eng.csv", text)
                for i, text in texts.items()
            )
        )
        run_available_now(build_report_writer(source.stream, source.output))
    assert (
        count_latest_version_rows(source.output, "hourly"),
        source.output.read("hourly").count(),
    ) == (2, 62)


def test_same_month_reports_from_multiple_batches_are_read_without_shuffle(
    spark, tmp_path
):
    texts = [
        make_report_text(f"Date,Hour,Site {i % 2}", f"2023-01-01,01,{i + 1}")
        for i in range(3)
    ]
    files = [
        make_report_file(i, f"network {i}", "202301_Eng.csv", text)
        | {"arrived_at": NOON.replace(hour=9 - i)}
        for i, text in enumerate(texts)
    ]
    hourly_df = stream_report_ingest(spark, write_tables(tmp_path, report_files=files))
    assert sorted(hourly_df.select("station", "aqhi").collect()) == [
        ("Site 0", 1),
        ("Site 1", 2),
    ]
    assert "Exchange" not in get_executed_plan(hourly_df)
