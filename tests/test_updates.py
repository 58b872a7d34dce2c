"""Tests that merges are idempotent and safe to retry after a failure."""

from datetime import date, timedelta

import pytest

from hazecast.domain import DAY_KEY, HOUR_KEY
from hazecast.plans.feed import ARRIVAL_ORDER
from hazecast.plans.updates import (
    daily_features_refresh,
    date_partitioned_table,
    upsert_corrections,
    merge_revisions,
    refresh_features,
)
from hazecast.plans.updates_sql import DAILY_FEATURES_REFRESH
from hazecast.sources.feed import get_valid_messages
from hazecast.sources.inputs import SCHEMAS
from hazecast.storage.output import OutputFolder
from tests.odd_rows import NOON, make_message
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    rows,
    run_sql,
    crash_at_commit,
    table,
    write_tables,
)


def messages(spark, *readings: tuple):
    """Build messages for the first hour of January days from (delay in minutes, station, day, token) tuples."""
    cells = [
        (
            delay_minutes * 1000 + i,
            NOON + timedelta(minutes=delay_minutes),
            station,
            f"2025-01-{day:02d}",
            "01",
            token,
        )
        for i, (delay_minutes, station, day, token) in enumerate(readings)
    ]
    return get_valid_messages(table(spark, SCHEMAS["hourly_cells"], cells))


def test_corrections_overwrite_readings_even_with_null(spark, tmp_path):
    hourly_table = date_partitioned_table(
        OutputFolder(spark, str(tmp_path)), "hourly", HOUR_KEY
    )
    upsert_corrections(
        hourly_table, messages(spark, (1, "Quay", 1, "3"), (1, "Quay", 2, "4"))
    )
    corrections_df = messages(spark, (2, "Quay", 1, "-"), (0, "Quay", 2, "9"))
    with crash_at_commit("hourly"), pytest.raises(SimulatedCrash):
        upsert_corrections(hourly_table, corrections_df)
    assert [row.aqhi for row in hourly_table.read().orderBy("obs_date").collect()] == [
        3,
        4,
    ]

    upsert_corrections(hourly_table, corrections_df)
    corrected_rows = rows(hourly_table.read().orderBy("obs_date"))
    upsert_corrections(hourly_table, corrections_df)
    assert [row["aqhi"] for row in corrected_rows] == [None, 4]
    assert_same_rows(hourly_table.read(), corrected_rows)


def test_late_reading_updates_its_day_previous_target_and_later_history_features(
    spark, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    hourly_table = date_partitioned_table(output, "hourly", HOUR_KEY, ARRIVAL_ORDER)
    features_table = date_partitioned_table(output, "features", DAY_KEY)
    readings = [
        (1, station, day, "3") for station in ("Quay", "Ridge") for day in range(1, 32)
    ]
    refresh_features(hourly_table, features_table, messages(spark, *readings))
    late_df = messages(spark, (0, "Quay", 15, "9"))
    with crash_at_commit("features"), pytest.raises(SimulatedCrash):
        refresh_features(hourly_table, features_table, late_df)
    assert features_table.read().filter("action = 'kept'").count() == len(readings)

    refresh_features(hourly_table, features_table, late_df)
    updated_df = (
        features_table.read().filter("action = 'updated'").select("station", "day")
    )
    assert sorted(updated_df.collect()) == [("Quay", day) for day in range(14, 30)]
    folders_before = features_table.live_folders()
    refresh_features(hourly_table, features_table, late_df)
    assert features_table.live_folders() == folders_before


def test_refresh_matches_clean_run_after_crash_following_each_commit(spark, tmp_path):
    on_time_rows = [
        make_message(day, NOON.replace(2025), "Quay", f"2025-01-{day:02d}", "01", "3")
        for day in range(1, 32)
        if day != 20
    ]
    late_rows = [
        make_message(40, NOON, "Quay", "2025-01-10", "02", "9"),
        make_message(41, NOON, "Quay", "2025-01-20", "01", "3"),
    ]
    data_dir = write_tables(tmp_path / "data", hourly_cells=on_time_rows + late_rows)
    output_dir = str(tmp_path / "output")
    for table_name in ("hourly", "daily_features") * 2:
        with crash_at_commit(table_name, after=True), pytest.raises(SimulatedCrash):
            daily_features_refresh(spark, data_dir, output_dir)
    refreshed_rows = rows(daily_features_refresh(spark, data_dir, output_dir))
    assert_same_rows(
        refreshed_rows, run_sql(data_dir, DAILY_FEATURES_REFRESH).to_pylist()
    )
    actions = {row["day"]: row["action"] for row in refreshed_rows}
    assert (actions[10], actions[20], actions[25]) == ("updated", "inserted", "kept")


def test_merge_revisions_is_idempotent(spark):
    schema = "kind string, entry_no int, obs_date date, value_text string"
    day = date(2026, 1, 1)
    existing_df = table(
        spark,
        f"{schema}, action string",
        [("rain", i, day, text, "kept") for i, text in enumerate("123")],
    )
    revisions_df = table(
        spark,
        schema,
        [("rain", 1, day, None), ("rain", 2, day, "3"), ("rain", 3, day, None)],
    )
    merged_df = merge_revisions(existing_df, revisions_df)
    expected = [("1", "kept"), (None, "updated"), ("3", "kept"), (None, "inserted")]
    assert (
        merged_df.orderBy("entry_no").select("value_text", "action").collect()
        == expected
    )
    assert_same_rows(merge_revisions(merged_df, revisions_df), merged_df)
