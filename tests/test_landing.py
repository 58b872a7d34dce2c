"""Tests for ingesting downloaded files into input tables and running jobs on them from the CLI."""

import json
from datetime import date

import pytest

from hazecast.cli import build_parser, main
from hazecast.jobs import all_jobs
from hazecast.operators.columns import MissingColumnsError
from hazecast.plans import districts, weather
from hazecast.sources.inputs import read_table
from hazecast.sources.landing import scan_catalogue
from hazecast.storage.output import OutputFolder
from tests.odd_rows import (
    BOM,
    make_box_ring,
    feature,
    make_report_text,
    make_series_text,
)
from tests.support import table


@pytest.fixture(scope="module")
def landed_dir(spark, tmp_path_factory):
    # All stations, URLs and readings are synthetic.
    boundaries = [
        json.loads(feature(name, [make_box_ring(x, 0, x + 1, 1)]))
        for x, name in enumerate(["West", "東"])
    ]
    rain_catalogue = (
        " WeatherStationName_en,GeometryLongitude,GeometryLatitude,DailyTotalRainfall_AllYear_url\r\n"
        '"Pier, 東",1.5,0.5,https://example.invalid/a/pier.csv\r\n'
        "Hill,0.5,n/a,https://example.invalid/a/never_fetched.csv\r\n"
    )
    files = {
        "reports/north net/202301_Eng.csv": make_report_text(
            "Date,Hour,Quay,Lost", "2023-01-01,01,3,4", ",02,8*,"
        ).encode(),
        "reports/north net/202302_Eng.csv": make_report_text(
            "Date,Hour,Quay", "2023-02-01,01,7"
        ).encode(),
        "boundaries.json": json.dumps(
            {"type": "FeatureCollection", "features": boundaries}, indent=2
        ).encode(),
        "air_stations.csv": (
            BOM + "LATITUDE,StationName,LONGITUDE\n0-30-0,Quay,0-30-0\n"
        ).encode(),
        "rain_stations.csv": rain_catalogue.encode("big5"),
        "series/pier.csv": make_series_text((2023, 1, 1, "Trace")).encode(),
        "sheets/wind/handed over.csv": b"date,District,daily_mean_wspd\n2023-01-01,West,9\n",
        "hourly_cells/part.csv": (
            BOM
            + "station ,cell_id,received_at,date_text,hour_text,aqhi_raw\nQuay,1,2023-01-01 01:05:00,x,01,3*\n"
        ).encode(),
    }
    raw_dir = tmp_path_factory.mktemp("raw")
    data_dir = tmp_path_factory.mktemp("data")
    for name, content in files.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content)
    main(["land", str(raw_dir), str(data_dir)])
    return str(data_dir)


def test_joins_catalogues_boundaries_and_series(spark, landed_dir):
    rain_df = weather.rainfall_daily(spark, landed_dir)
    assert rain_df.select(
        "entry_no", "station_name", "rain_mm_imputed", "index_right", "district"
    ).collect() == [(1, "Pier, 東", 0.025, 1, "東")]


def test_casts_sheets_and_large_tables_to_schema_types(spark, landed_dir):
    assert weather.weather_sheet_load(spark, landed_dir).select(
        "kind", "daily_mean_wspd"
    ).collect() == [("wind", 9)]
    cell = read_table(spark, landed_dir, "hourly_cells").first()
    assert (cell.cell_id, cell.station, cell.received_at.minute, cell.hour_text) == (
        1,
        "Quay",
        5,
        "01",
    )


def test_overrides_assign_districts_to_uncatalogued_stations(spark, landed_dir):
    overrides_df = table(spark, "station string, index_right bigint", [("Lost", 1)])
    daily_df = districts.daily_features_with_district(
        spark, landed_dir, overrides=overrides_df
    )
    assert set(daily_df.select("station", "district").collect()) == {
        ("Quay", "West"),
        ("Lost", "東"),
    }


def test_rejects_catalogue_with_missing_coordinate_column(spark, tmp_path):
    (tmp_path / "air.csv").write_text("StationName,LONGITUDE\nQuay,1-2-3\n")
    with pytest.raises(MissingColumnsError, match="air.csv lacks the columns LATITUDE"):
        scan_catalogue(spark, str(tmp_path), "air_stations")


def test_cli_forwards_output_and_period_options(spark, landed_dir, tmp_path, capsys):
    main(
        ["daily_features", landed_dir, "--output", str(tmp_path), "--end", "2023-01-31"]
    )
    main(
        [
            "missing_report_months",
            landed_dir,
            "--output",
            str(tmp_path),
            "--end",
            "2023-03-01",
        ]
    )
    output = OutputFolder(spark, str(tmp_path))
    expected_date = date(2023, 1, 1)
    assert [row[:3] for row in output.read("daily").collect()] == [
        ("Lost", expected_date, 4),
        ("Quay", expected_date, 8),
    ]
    assert output.read("missing_report_months").first().missing_months == "202303"
    assert "Quay" in capsys.readouterr().out


def test_every_job_has_a_cli_command():
    parser = build_parser()
    assert [parser.parse_args([name, "data"]).command for name in all_jobs()] == list(
        all_jobs()
    )
