"""Tests for the shuffle volume of daily weather series. All series are synthetic."""

from collections import Counter
from datetime import date, timedelta

import pytest

from hazecast.domain import STUDY_PERIOD
from hazecast.plans.nearest_weather import choose_donors
from hazecast.plans.updates import current_year_upsert
from hazecast.plans.weather import WeatherSeries
from hazecast.sources.series import TEMP_KIND
from tests.support import measure_shuffle_sizes, table, write_tables

STATION_NAMES = ("Quay", "Quay", "Peak", "Pier", None)
N_DAYS = 28


@pytest.fixture(scope="module")
def temperatures(spark, tmp_path_factory) -> WeatherSeries:
    entries, files = [], []
    for i, name in enumerate(STATION_NAMES):
        lines = "".join(f"2024,1,{day + 1},,,,,{i}\n" for day in range(N_DAYS))
        files.append(
            {"url": f"series {i}", "body": f"\n\n\nYear,Month,Day,,,,,Value\n{lines}"}
        )
        entries.append(
            {"entry_no": i, "station_name": name}
            | dict.fromkeys(TEMP_KIND.links.values(), f"series {i}")
        )
    data_dir = write_tables(
        tmp_path_factory.mktemp("weather"), temp_stations=entries, series_files=files
    )
    return WeatherSeries(spark, data_dir, [TEMP_KIND], STUDY_PERIOD)


def test_aligned_temperatures_are_reused_without_shuffle(spark, temperatures):
    assert measure_shuffle_sizes(spark, temperatures.days(TEMP_KIND).collect) == []
    assert temperatures.days(TEMP_KIND).count() == len(STATION_NAMES) * N_DAYS


def test_only_multi_district_stations_are_pre_aggregated(spark, temperatures):
    station_districts = [
        ("Quay", "North"),
        ("Quay", "South"),
        ("Peak", "North"),
        ("Pier", "North"),
    ]
    station_map_df = table(
        spark, "station_name string, district string", station_districts
    )
    days_df = temperatures.district_days(TEMP_KIND, station_map_df)
    result_rows = []
    shuffle_sizes = measure_shuffle_sizes(
        spark, lambda: result_rows.extend(days_df.collect()), broadcast_limit="10m"
    )
    assert sorted(shuffle_sizes)[-2] == N_DAYS
    expected = dict.fromkeys([("North", 0, 4), ("South", 0, 2), (None, 4, 1)], N_DAYS)
    assert (
        Counter((row.district, row.daily_mean_temp, row.n_rows) for row in result_rows)
        == expected
    )


def test_choose_donors_finds_near_and_far_stations_with_bounded_shuffle(spark):
    dates = [date(2024, 1, 1) + timedelta(i) for i in range(31)]
    donor_ranks = (0, 2, 10, 29)
    result_rows = []
    # Each station has one more day of measurements than the next closer one, and none covers the last day.
    measured_rows = [("rain", i, day) for i in range(30) for day in dates[: i + 1]]
    nearby_rows = [(1, "rain", i, float(i)) for i in range(30)]
    gap_rows = [(1, "rain", dates[i]) for i in (*donor_ranks, 30)]
    measured_df = table(
        spark, "kind string, entry_no bigint, obs_date date", measured_rows
    )
    nearby_df = table(
        spark,
        "index_right bigint, kind string, entry_no bigint, distance_km double",
        nearby_rows,
    )
    gaps_df = table(spark, "index_right bigint, kind string, obs_date date", gap_rows)
    shuffle_sizes = measure_shuffle_sizes(
        spark,
        lambda: result_rows.extend(
            choose_donors(gaps_df, nearby_df, measured_df).collect()
        ),
    )
    assert sum(shuffle_sizes) < 2 * len(measured_rows)
    assert sorted((row.obs_date, row.entry_no) for row in result_rows) == [
        (dates[i], i) for i in donor_ranks
    ]


def test_parsed_histories_are_written_without_shuffle(spark, tmp_path):
    lines = "".join(f"2024,1,{day + 1},,,,,1\n" for day in range(N_DAYS))
    files = [{"url": "series", "body": f"\n\n\nYear,Month,Day,,,,,Value\n{lines}"}]
    entries = [{"entry_no": i, "all_year_url": "series"} for i in range(5)]
    result_rows = []
    data_dir = write_tables(tmp_path, rain_stations=entries, series_files=files)
    assert (
        max(
            measure_shuffle_sizes(
                spark,
                lambda: result_rows.extend(
                    current_year_upsert(spark, data_dir).collect()
                ),
            )
        )
        < N_DAYS
    )
    assert len(result_rows) == len(entries) * N_DAYS
