"""Tests for the jobs' side outputs and for resuming the staged study pipeline."""

import gzip
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hazecast import cli
from hazecast.domain import HISTORY_COLUMNS, LABEL, SPLIT_DATE, STUDY_PERIOD, Period
from hazecast.models.training import TrainingSettings
from hazecast.operators.columns import MissingColumnsError
from hazecast.plans import exploration, handover, reports, study
from hazecast.sources.inputs import table_path
from hazecast.storage import csv_files
from hazecast.storage.output import OutputFolder
from tests.brute_force import BruteForce, group, select_columns, non_null_values
from tests.odd_rows import (
    make_box_ring,
    feature,
    make_report_file,
    make_report_text,
    make_series_text,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    rows,
    crash_at_commit,
    write_tables,
)


def test_hourly_readings_writes_globally_sorted_table_and_ingest_reports(
    spark, mixed_dir, brute_force, tmp_path
):
    reports.hourly_readings(spark, mixed_dir, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    (folder,) = output.table("hourly").live_folders()
    stored = [
        row
        for file in sorted(Path(folder).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [
        (
            row["station"],
            row["obs_date"] is not None,
            row["obs_date"],
            row["hour_index"],
        )
        for row in stored
    ]
    assert sort_keys == sorted(sort_keys)

    log_by_status = group(brute_force.report_ingest_log, "status")
    assert_same_rows(
        output.read("reports/missing_months"),
        [
            select_columns(row, "folder", "yyyymm")
            for row in log_by_status["missing_file",]
        ],
    )
    assert output.read("quarantine/reports").count() == len(
        log_by_status["unreadable",]
    )


def test_daily_features_exports_four_tables_with_summaries(
    spark, mixed_dir, brute_force, tmp_path
):
    reports.daily_features(spark, mixed_dir, str(tmp_path))
    daily = brute_force.daily_features
    expected = {
        "hourly": brute_force.hourly_readings,
        "daily": daily,
        "model": [day for day in daily if day["target_next_day"] is not None],
        "strict": [
            day
            for day in daily
            if day["hourly_count"] == 24 and None not in day.values()
        ],
    }
    output = OutputFolder(spark, str(tmp_path))
    summaries = {row.table: row[1:] for row in output.read("reports/tables").collect()}
    for name, table in expected.items():
        assert_same_rows(output.read(name), table)
        dates = non_null_values(table, "obs_date")
        assert summaries[name] == (
            len(table),
            min(dates),
            max(dates),
            len(group(table, "station")),
        )


def assert_gzipped_with_bom_and_header(output: OutputFolder, name: str) -> None:
    (folder,) = output.table(name).live_folders()
    first_lines = {
        gzip.decompress(file.read_bytes()).partition(b"\n")[0]
        for file in Path(folder).glob("part-*")
    }
    assert first_lines == {",".join(output.read(name).columns).encode("utf-8-sig")}


def test_large_csv_exports_are_gzipped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_PLAIN_CELLS", 1000)
    csv_lines = [
        f"2023-01-{day:02d},{hour:02d},3"
        for day in range(1, 21)
        for hour in range(1, 25)
    ]
    files = [
        make_report_file(
            1, "a", "202301_Eng.csv", make_report_text("Date,Hour,Quay", *csv_lines)
        )
    ]
    reports.daily_features(
        spark, write_tables(tmp_path / "in", report_files=files), str(tmp_path / "out")
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert_gzipped_with_bom_and_header(output, "hourly")
    assert output.read("hourly").where(
        "station = 'Quay' AND aqhi = 3"
    ).distinct().count() == len(csv_lines)
    assert {file.suffix for file in (tmp_path / "out" / "daily").rglob("part-*")} == {
        ".csv"
    }


def test_model_table_profile_matches_numpy(spark, mixed_dir, brute_force):
    profile = {
        row["column_name"]: row
        for row in rows(reports.model_table_profile(spark, mixed_dir))
    }
    model_table = [
        day for day in brute_force.daily_features if day["target_next_day"] is not None
    ]
    assert len(profile) == 13
    for name, column_stats in profile.items():
        values = np.array(non_null_values(model_table, name), dtype=float)
        expected = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert tuple(column_stats.values())[1:] == pytest.approx(expected)


def test_exploration_report_writes_data_for_every_chart(spark, mixed_dir, tmp_path):
    profile = exploration.exploration_report(spark, mixed_dir, str(tmp_path))
    n_values = dict(profile.select("column_name", "n_values").collect())
    output = OutputFolder(spark, str(tmp_path))
    assert (
        dict(output.read("histograms").groupBy("column_name").sum("n_values").collect())
        == n_values
    )
    assert output.read("correlations").count() == 20 * 20
    assert output.read("box_stats").count() == 14 * 2
    assert output.read("text_columns").count() == 2
    assert output.read("reports/size").first().n_rows == n_values["rain_missing_flag"]
    for name in (
        "station_summary",
        "district_summary",
        "monthly_summary",
        "label_shares",
        "label_rate_by_flag",
    ):
        assert not output.read(name).isEmpty()


def test_study_profile_matches_model_ready_statistics(
    spark, mixed_dir, brute_force, tmp_path
):
    model_ready = pd.DataFrame(brute_force.raw_to_model_ready)
    profile = rows(study.raw_to_exploration_report(spark, mixed_dir, str(tmp_path)))
    assert (
        not OutputFolder(spark, str(tmp_path))
        .read("profile/reports/target_against_label")
        .first()
        .identical
    )
    assert len(profile) == 19
    for column_stats in profile:
        column = model_ready[column_stats["column_name"]].astype(float)
        n_values, *expected_stats = column.describe()
        label_corr = column.corr(model_ready[LABEL]) if column.nunique() > 1 else None
        assert tuple(column_stats.values())[1:] == pytest.approx(
            (n_values, len(model_ready) - n_values, *expected_stats, label_corr)
        )


def test_study_resumes_after_crash_without_rerunning_completed_stages(
    spark, mixed_dir, brute_force, tmp_path
):
    with crash_at_commit("master"), pytest.raises(SimulatedCrash):
        study.raw_to_model_ready(spark, mixed_dir, str(tmp_path))
    assert_same_rows(
        study.raw_to_model_ready(spark, mixed_dir, str(tmp_path)),
        brute_force.raw_to_model_ready,
    )
    audit = {
        row.check_name: row
        for row in study.master_merge_audit(spark, mixed_dir, str(tmp_path)).collect()
    }
    assert [path.parent.name for path in tmp_path.rglob("v000002")] == ["master"]

    assert {
        kind: audit[kind][2:] for kind in ("rain", "wind", "temp")
    } == brute_force.input_repeats
    assert audit["key"].n_distinct == len(
        group(brute_force.master_table, "obs_date", "district", "station")
    )
    quarantined = (
        OutputFolder(spark, str(tmp_path))
        .read("quarantine/wind_stations")
        .select("entry_no", "reason")
        .collect()
    )
    expected_failures = [
        row
        for row in brute_force.series_source_log
        if row["kind"] == "wind" and row["status"] != "ok"
    ]
    assert sorted(quarantined) == [
        (row["entry_no"], row["status"]) for row in expected_failures
    ]

    shorter_period = Period(STUDY_PERIOD.start, date(2025, 12, 31))
    assert not study.StudyPipeline(
        spark, mixed_dir, str(tmp_path), shorter_period
    ).output.is_finished("hourly")


def test_study_rejects_input_with_missing_column(spark, tmp_path):
    path = table_path(write_tables(tmp_path), "air_stations")
    pq.write_table(pq.read_table(path).drop_columns("latitude"), path)
    with pytest.raises(
        MissingColumnsError, match="air_stations lacks the columns latitude"
    ):
        study.master_table(spark, str(tmp_path))


def test_duplicate_station_names_are_counted_without_fan_out_and_overridden_station_joins_weather(
    spark, tmp_path
):
    csv_lines = [f"2023-01-0{day},01,3,10+" for day in (1, 2, 3)]
    duplicate_station = {
        "station_name": "Pier",
        "latitude": 0.5,
        "all_year_url": "wind",
    }
    data_dir = write_tables(
        tmp_path / "data",
        report_files=[
            make_report_file(
                1,
                "a",
                "202301_Eng.csv",
                make_report_text("Date,Hour,Quay,Unlisted", *csv_lines),
            )
        ],
        air_stations=[
            {
                "object_id": 1,
                "station_name": "Quay",
                "longitude": "0-30-0",
                "latitude": "0-30-0",
            }
        ],
        district_shapes=[
            {
                "feature_no": x,
                "feature": feature(f"Area {x}", [make_box_ring(x, 0, x + 1, 1)]),
            }
            for x in (0, 1)
        ],
        wind_stations=[
            {"entry_no": i, "longitude": i % 3 + 0.5, **duplicate_station}
            for i in range(200)
        ],
        series_files=[
            {
                "url": "wind",
                "body": make_series_text((2023, 1, 1, 12), (2023, 1, 2, 14)),
            }
        ],
    )
    output_dir = tmp_path / "output"
    expected = BruteForce(data_dir)
    output = OutputFolder(spark, str(output_dir))
    audit = {
        row.check_name: row[2:]
        for row in study.master_merge_audit(spark, data_dir, str(output_dir)).collect()
    }
    assert audit["wind"] == expected.input_repeats["wind"] == (80_000, 6, 79_994, 6)
    assert_same_rows(output.read("master"), expected.master_table)
    assert (
        output.read("wind_by_district").count() == 6
        and not (output_dir / "wind_daily").exists()
    )
    assert output.read("reports/unlocated_stations").collect() == [("Unlisted", 3)]

    (tmp_path / "overrides.csv").write_text("station,index_right\nUnlisted,1\n")
    options = [
        "--output",
        str(output_dir),
        "--overrides",
        str(tmp_path / "overrides.csv"),
        "--off-scale",
        "11",
    ]
    cli.main(["master_table", data_dir, *options])
    overridden_df = (
        output.read("master")
        .where("station = 'Unlisted'")
        .select("district", "daily_max_aqhi", "daily_mean_wspd")
    )
    assert sorted(overridden_df.collect()) == [("Area 1", 11, 12), ("Area 1", 11, 14)]
    recomputed = {path.parent.name for path in output_dir.rglob("v000002")}
    assert {"daily", "air_station_map", "master"} <= recomputed and not {
        "wind_by_district",
        "wind_station_map",
    } & recomputed


def test_hourly_audit_counts_per_station_and_lists_all_null_days(
    spark, mixed_dir, brute_force, tmp_path
):
    def compute_audit_stats(readings: list[dict]) -> tuple:
        dates = non_null_values(readings, "obs_date")
        daily_counts = [
            (len(day), len(non_null_values(day, "aqhi")))
            for day in group_by_station_day(readings)
        ]
        overall_counts = (
            len(readings),
            len(group(readings, "station")),
            len(readings) - len(non_null_values(readings, "aqhi")),
        )
        quality_counts = (
            sum(reading["has_asterisk"] for reading in readings),
            len(readings) - len(dates),
        )
        completeness_counts = (
            sum(day[index] == target for day in daily_counts)
            for index, target in ((0, 24), (1, 24), (1, 0))
        )
        return (
            *overall_counts,
            *quality_counts,
            min(dates, default=None),
            max(dates, default=None),
            len(daily_counts),
            *completeness_counts,
        )

    def group_by_station_day(readings: list[dict]) -> list[list[dict]]:
        return [
            day
            for (_, obs_date), day in group(readings, "station", "obs_date").items()
            if obs_date
        ]

    hourly = brute_force.hourly_readings
    expected = {
        ("station", station): compute_audit_stats(readings)
        for (station,), readings in group(hourly, "station").items()
    }
    audit = reports.report_hourly_audit(spark, mixed_dir, str(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in audit} == expected | {
        ("all", None): compute_audit_stats(hourly)
    }
    null_day_readings = [
        reading
        for day in group_by_station_day(hourly)
        if not non_null_values(day, "aqhi")
        for reading in day
    ]
    assert_same_rows(
        OutputFolder(spark, str(tmp_path)).read("blank_day_hours"), null_day_readings
    )


def test_handover_control_totals_match_reference_tables(spark, mixed_dir, brute_force):
    totals = group(
        rows(
            handover.study_csv_handover(
                spark, mixed_dir, settings=TrainingSettings(forest_trees=3)
            )
        ),
        "table_name",
    )
    days_with_history = [
        day
        for day in brute_force.raw_to_model_ready
        if None not in select_columns(day, *HISTORY_COLUMNS).values()
    ]
    test = [day for day in days_with_history if day["obs_date"] >= SPLIT_DATE]
    tables = {
        "located_days": brute_force.daily_features_with_district,
        "rain": brute_force.rainfall_daily,
        "wind": brute_force.wind_daily,
        "temp": brute_force.temperature_daily,
    }
    model_datasets = {
        "train": [day for day in days_with_history if day["obs_date"] < SPLIT_DATE],
        "test": test,
        "errors": test,
    }
    assert all(
        {total["column_name"] for total in totals[name,]} == set(table[0])
        for name, table in tables.items()
    )
    assert [len(totals[name,]) for name in model_datasets] == [27, 27, 30]
    for name, table in (tables | model_datasets).items():
        for total in totals[name,]:
            column, expected = total["column_name"], (len(table), 0, None, None)
            if column in table[0]:
                values = [
                    value for value in non_null_values(table, column) if value != ""
                ]
                aggregates = (
                    (len(set(values)), None)
                    if isinstance(values[0], str | date)
                    else (None, sum(values))
                )
                expected = (len(table), len(table) - len(values), *aggregates)
            assert tuple(total.values())[2:] == pytest.approx(expected)


def write_forty_day_station_report(folder: Path) -> str:
    csv_lines = [
        f"{date(2023, 1, 1) + timedelta(offset)},01,{8 if offset % 3 else 3}"
        for offset in range(40)
    ]
    report = make_report_file(
        1, "a", "202301_Eng.csv", make_report_text("Date,Hour,Quay", *csv_lines)
    )
    return write_tables(folder, report_files=[report])


def test_large_handover_is_gzipped_and_reports_control_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_PLAIN_CELLS", 100)
    data_dir = write_forty_day_station_report(tmp_path / "in")
    fast_settings = TrainingSettings(forest_trees=1, forest_depth=1)
    totals = handover.study_csv_handover(
        spark,
        data_dir,
        str(tmp_path),
        split_date=date(2023, 2, 1),
        settings=fast_settings,
    )
    output = OutputFolder(spark, str(tmp_path))
    for name in ("located_days", "train", "errors", "train_encoded", "test_predictors"):
        assert_gzipped_with_bom_and_header(output, f"handover/{name}")
    for name in ("master_csv", "model_ready_csv"):
        assert_gzipped_with_bom_and_header(output, name)
    row_counts = {row.table_name: row.n_rows for row in totals.collect() if row.n_rows}
    assert row_counts == {"located_days": 40, "train": 17, "test": 8, "errors": 8}
