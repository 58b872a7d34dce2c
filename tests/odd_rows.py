"""Edge-case rows for every input table. All are synthetic, and many are deliberately malformed."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count

BOM = "\N{BYTE ORDER MARK}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NOON = datetime(2026, 5, 1, 12)
TOKENS = [
    "3",
    "5",
    "7",
    "9*",
    "10",
    "10+",
    "10+*",
    "",
    "-",
    "-*",
    "*",
    " 4 ",
    "3 *",
    "6.5",
    "nan",
    "2f",
    "7e0",
    "1e999",
]

# These rows are appended to the sample tables, so start well above the sample ids to avoid collisions.
_FIRST_ID = 10**12


def make_report_text(header: str, *lines: str, line_end: str = "\n") -> str:
    preamble = [
        "Hourly index",
        'An "open quote',
        "",
        "a, b, c, d, e, f, g, h",
        "note",
        "note",
        "\t\t",
    ]
    return line_end.join([*preamble, header, *lines])


def make_report_file(
    file_id: int, folder: str, file_name: str, text: str, encoding: str = "utf-8"
) -> dict:
    arrived_at = NOON + timedelta(minutes=file_id % 1000)
    path_fields = {"folder": folder, "file_name": file_name}
    return {
        "file_id": file_id,
        **path_fields,
        "arrived_at": arrived_at,
        "file_bytes": text.encode(encoding),
    }


def make_series_text(
    *daily_values: tuple, header: str = "Y,M,D,h,m,s,Zone,Value,Status"
) -> str:
    lines = [
        f"{year},{month},{day},,,,LT,{value},C"
        for year, month, day, value in daily_values
    ]
    return "\r\n".join(
        [
            BOM + "Somewhere",
            "",
            "Daily values",
            header,
            *lines,
            "",
            "*** not available",
            "",
        ]
    )


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(name: str | None, *polygons: list) -> str:
    geometry = None
    if len(polygons) == 1:
        geometry = {"coordinates": polygons[0], "type": "Polygon"}
    elif polygons:
        geometry = {"type": "MultiPolygon", "coordinates": polygons}
    properties = (
        {"地區號碼": name.strip()[0], "District": name, "地區": "東區"}
        if name
        else None
    )
    return json.dumps(
        {"type": "Feature", "geometry": geometry, "properties": properties}
    )


def make_message(
    cell_id: int, received_at: datetime, station, date_text, hour_text, aqhi_raw
) -> dict:
    fields = {
        "station": station,
        "date_text": date_text,
        "hour_text": hour_text,
        "aqhi_raw": aqhi_raw,
    }
    return {"cell_id": cell_id, "received_at": received_at, **fields}


def _report_files(rng: random.Random) -> list[dict]:
    march_lines = []
    for day in range(1, 21):
        march_lines += [
            f"{f'2023-03-{day:02d}' if hour == 1 else ''},{hour:02d},{rng.choice(TOKENS)},{rng.randint(1, 9)}"
            for hour in range(1, 5)
        ]
        march_lines.append(f", Daily Max ,{rng.choice(TOKENS)},9")
    malformed_lines = [
        "01,1,,2,3",
        "02,4, 2023-04-01 ,5,6",
        "Daily Max,9,2023-04-09,9,9",
        "",
        '3.0,"7*"',
        "02,8,2023-04-01,8,8",
        "25,1,2023-02-30,1,1",
        "4.5,2,2023-04-02,2,2",
        "-1,2,,2,2",
        "01,9,2023-03-20,9,9",
        "01,3,0001-01-01,3,3",
    ]
    single_hour_lines = ("2023-05-01,01,4",)
    files = [
        (
            "odd/a",
            "202303_Eng.csv",
            BOM + make_report_text("Date,Hour,Quay,Ridge", *march_lines, ""),
        ),
        (
            "odd/a",
            "202303_Draft.csv",
            make_report_text("Date,Hour,Draft only", "2023-03-01,01,9"),
        ),
        (
            "odd/a",
            "202304_Eng.csv",
            make_report_text(
                ' Hour,"A ""b"", c",Date\t, Quay,Quay',
                *malformed_lines,
                line_end="\r\n",
            ),
        ),
        (
            "odd/a",
            "b_202305_202306.csv",
            make_report_text("Date,Hour,東涌", *single_hour_lines),
            "big5",
        ),
        (
            "odd/a",
            "z202305.csv",
            make_report_text("Date,Hour,Later name", *single_hour_lines),
        ),
        (
            "odd/a",
            "202307_Eng.csv",
            make_report_text("Date,Hour,Too wide", *single_hour_lines, ",02,4,"),
        ),
        (
            "odd/a",
            "202307_Draft.csv",
            make_report_text("Date,Hour,Never used", *single_hour_lines),
        ),
        ("odd/a", "202308_Eng.csv", ""),
        (
            "odd/a",
            "202309_Eng.csv",
            make_report_text("date,Hour,Lower case", *single_hour_lines),
        ),
        (
            "odd/a",
            "202310_Eng.CSV",
            make_report_text("Date,Hour,€ 東", *single_hour_lines),
            "cp950",
        ),
        ("odd/a", "202311_Eng.csv", make_report_text("Date,Hour,No lines")),
        (
            "odd/B",
            "202303_Eng.csv",
            make_report_text("Date,Hour,Ridge,Écluse é", "2023-03-02,02,,5"),
            "latin1",
        ),
        ("odd/empty", "notes.txt", BOM + "\n\n"),
    ]
    return [
        make_report_file(file_id, *file)
        for file_id, file in enumerate(files, _FIRST_ID)
    ]


def _district_shapes() -> list[dict]:
    diamond_ring = [[60, 52], [62, 50], [64, 52], [62, 54], [60, 52]]
    features = [
        feature(
            "Holed ", [make_box_ring(50, 50, 54, 54), make_box_ring(51, 51, 52, 52)]
        ),
        feature(
            "Overlap",
            [make_box_ring(53, 53, 56, 56)],
            [make_box_ring(51.25, 51.25, 51.3125, 51.3125)],
        ),
        feature("Holed", [diamond_ring]),
        feature(None, [make_box_ring(-3, -3, -1, -1)]),
        feature("No shape"),
    ]
    return [
        {"feature_no": feature_no, "feature": geojson}
        for feature_no, geojson in enumerate(features, _FIRST_ID)
    ]


def _air_stations() -> list[dict]:
    stations = [
        ("Quay", "53-30-0", "53-30-0-9"),
        ("Quay", "50-30-0", " 50 - 30 - 0.5"),
        ("Quay", "51-30-0", "51-30-0"),
        ("Ridge", "62-0-0", "52-0-0"),
        (" 東涌", "62-0-0", "52-0-0"),
        ("On edge", "61-0-0", "51-0-0"),
        ("On vertex", "50-0-0", "54-0-0"),
        ("Enclave", "51-16-0", "51-16-0"),
        (None, "-50-30-0", "50-30"),
        ("", "50-30-0-x", None),
    ]
    addresses = [
        'a "b", c\\',
        " padded\t",
        "two\r\nlines\n",
        "",
        "#1\r",
        '\\"',
        '"',
        BOM,
        "null",
        None,
    ]
    return [
        {
            "object_id": object_id,
            "station_name": name,
            "address": address,
            "longitude": lon,
            "latitude": lat,
        }
        for object_id, (name, lon, lat), address in zip(
            count(_FIRST_ID), stations, addresses
        )
    ]


def _weather_tables(rng: random.Random) -> dict[str, list[dict]]:
    raw_values = [
        "Trace",
        " Tr ",
        "trace",
        "***",
        "",
        '"2.5"',
        "3.5#",
        "0",
        "-1",
        "12.5",
        "7",
        "1e1",
    ]

    def generate_march_rows() -> list[tuple]:
        return [
            (
                2023,
                rng.choice(["3", "03", "3.0"]),
                rng.randint(1, 20),
                rng.choice(raw_values),
            )
            for _ in range(40)
        ]

    bodies_by_url = {
        "a": make_series_text(
            *generate_march_rows(),
            (2022, 12, 31, 1),
            (2026, 4, 30, 2),
            (2026, 5, 1, 3),
            (2023, 2, 30, "***"),
        ),
        "b": make_series_text(
            *generate_march_rows(),
            (2026, 4, 30, " 2"),
            (2026, 5, 1, ""),
            (2023.5, 1, 1, 1),
        ),
        "c": make_series_text(*generate_march_rows()),
        "misdated": make_series_text(*generate_march_rows(), (10000, 1, 1, 4)),
        "narrow": "1\n2\n3\nY,M,D,Value\n2023,3,1,4",
        "wide": make_series_text((2023, 3, 1, "4,4")),
        "short": "only a title",
        "failed": None,
    }
    entries = [
        ("Misdated", 50.5, 50.5, "misdated", "a", "b"),
        ("Twin", 53.5, 53.5, "a", "b", "c"),
        ("Twin", 62.0, 52.5, "b", "c", "a"),
        ("Twin ", 50.5, 53.0, "c", "a", "misdated"),
        (None, 55.0, 55.0, "c", "c", "c"),
        ("Border", 54.0, 50.5, "a", None, "wide"),
        ("Nameless district", -2.0, -2.0, "a", "b", "c"),
        ("No position", math.nan, None, "b", "narrow", "unknown"),
        *(
            (f"Broken {url}", 50.5, 50.5, url, "a", "a")
            for url in (None, "wide", "short", "failed", "unknown")
        ),
    ]
    tables = {
        "series_files": [
            {"url": url, "fetched_at": NOON, "body": body}
            for url, body in bodies_by_url.items()
        ]
    }
    for kind in ("rain", "wind", "temp"):
        url_columns = (
            ("mean_url", "max_url", "min_url")
            if kind == "temp"
            else ("all_year_url", "current_year_url")
        )
        columns = ("entry_no", "station_name", "longitude", "latitude", *url_columns)
        tables[f"{kind}_stations"] = [
            dict(zip(columns, (entry_no, *entry)))
            for entry_no, entry in enumerate(entries, _FIRST_ID)
        ]
    return tables


def _weather_sheets() -> list[dict]:
    sheets = [
        (
            "rain",
            BOM
            + '"date", District ,rain_mm_imputed,note\r\n\r\n2023-01-01,"A,\r\n""B""", 1.5,"x\n\ny"\r\n,\r\n',
        ),
        (
            "wind",
            "\ndaily_mean_wspd,District,date,daily_mean_wspd,rain_mm_imputed\nnan,東區, 2023-01-02 ,2,3",
            "big5",
        ),
        (
            "wind",
            'date,District,daily_mean_wspd,WeatherStationName_en\n""\n2023-01-02, ,2f,5" gauge\n',
        ),
        ("wind", "date,District,daily_mean_wspd\n2023-02-30,A,1\n2023-01-01,A,1,\n"),
        ("wind", "date,District,daily_mean_wspd\n2023-2-3,Écluse é,1\n", "latin1"),
        ("temp", "date,District,daily_mean_temp,daily_max_temp\n2023-01-01,A,1,2\n"),
        ("temp", ""),
    ]
    return [
        {
            "sheet_id": sheet_id,
            "file_name": f"{sheet_id}.csv",
            "kind": kind,
            "file_bytes": text.encode(*encoding),
        }
        for sheet_id, (kind, text, *encoding) in enumerate(sheets, _FIRST_ID)
    ]


def _hourly_cells(rng: random.Random) -> list[dict]:
    stations = [
        "Quay",
        "Quay",
        f"{IDEOGRAPHIC_SPACE}Quay\t",
        "QUAY",
        "Ridge",
        "Ridge",
        " ",
        None,
    ]
    days = [f"2025-08-{day:02d}" for day in range(1, 25)] + [
        " 2025-09-30 ",
        "2025-02-30",
        "2025-8-1",
        "0000-01-01",
        None,
    ]
    hours = ["01", "2", "2.0", " 3", "24", "25", "1.5", "3000000000", "Daily Max", None]
    timestamps = [
        datetime(2025, 9, 5) + timedelta(microseconds=offset) for offset in (-1, 0, 1)
    ]
    cells = [
        make_message(
            cell_id,
            *map(rng.choice, (timestamps, stations, days, hours, [*TOKENS, None])),
        )
        for cell_id in range(_FIRST_ID, _FIRST_ID + 900)
    ]
    return cells + cells[:100]


def _station_days(rng: random.Random) -> list[dict]:
    def inject_missing(value):
        return rng.choices(
            [value, None, math.nan if isinstance(value, float) else None], [18, 1, 1]
        )[0]

    locations = [
        ("Quay", "Holed"),
        (" Quay", f"Holed{IDEOGRAPHIC_SPACE}"),
        ("Late", "New"),
        ("", ""),
        ("Lost", None),
        (None, "nan"),
    ]
    records = []
    for row_id in range(_FIRST_ID, _FIRST_ID + 400):
        station, district = rng.choice(locations)
        obs_date = date(2025, 9, 5) + timedelta(
            days=rng.randint(0 if station == "Late" else -60, 40)
        )
        nullable_fields = {
            "obs_date": obs_date,
            "daily_mean_aqhi": rng.uniform(1, 6),
            "hourly_count": 24,
            "rain_mm": rng.choice([0.0, 0.025, 80.5]),
            "rain_trace_flag": 0,
            "daily_mean_wspd": None if district == "New" else rng.uniform(0, 30),
            "daily_mean_temp": rng.uniform(-5, 30),
            "daily_max_temp": 31.0,
            "high_risk_next_day": rng.randint(0, 1),
        }
        max_aqhi = math.nan if row_id % 97 == 0 else float(rng.randint(1, 10))
        base_fields = {
            "row_id": row_id,
            "station": station,
            "district": district,
            "daily_max_aqhi": max_aqhi,
        }
        records.append(
            {
                **base_fields,
                **{
                    name: inject_missing(value)
                    for name, value in nullable_fields.items()
                },
            }
        )
    return records


def _forecast_log(rng: random.Random) -> list[dict]:
    choices_by_model = {
        "tied": (
            [0.0, 0.2, 0.3, 0.4, 0.5, 1.0, None, math.nan],
            [None, -2.0],
            [0, 1, None],
        ),
        "only negatives": ([0.1], [None], [0]),
        "only positives": ([0.9, 0.5], [None], [1]),
        "never right": ([0.9], [None], [0]),
        "constant margin": ([None], [3.0, math.nan], [0, 1]),
        "unjudged": ([0.7], [None], [None]),
    }
    forecasts = []
    for forecast_id in range(_FIRST_ID, _FIRST_ID + 300):
        model = rng.choice(list(choices_by_model))
        location_fields = {
            "station": rng.choice(["Quay", " Quay", "quay"]),
            "district": rng.choice(["Holed ", "", None]),
        }
        score_fields = dict(
            zip(
                ("prob", "margin", "outcome"),
                map(rng.choice, choices_by_model[model]),
                strict=True,
            )
        )
        time_fields = {
            "logged_at": NOON,
            "obs_date": date(rng.choice([2025, 2026]), rng.choice([2, 11]), 1),
        }
        forecasts.append(
            {
                "forecast_id": forecast_id,
                "model": model,
                **time_fields,
                **location_fields,
                **score_fields,
            }
        )
    return forecasts


def _catalogue_files() -> list[dict]:
    air_header = "StationName,LONGITUDE,LATITUDE"
    wind_header = "GeometryLatitude,GeometryLongitude,WeatherStationName_en,DailyMeanWindSpeed_AllYear_url"
    files = [
        (
            "air",
            f'{BOM} {air_header},ENGLISH_ADDRESS,StationName\r\n\r\n Quay ,114-30-0,22.5,"1 ""A"",\n\nB",x\n,\n'.encode(),
        ),
        ("air", f"{air_header},中文名稱\nQuay,,,東區".encode("big5")),
        ("air", f"{air_header}\nQuay,,,too wide".encode()),
        ("air", f"{air_header.lower()}\nQuay,,,too wide".encode()),
        ("air", f"{air_header}\n\n".encode()),
        ("wind", f"{wind_header}\n 22.5 ,114-0-0,Ridge,link\n22.5,nan,,".encode()),
        ("rain", f"{wind_header}\n22.5,114,Ridge,link".encode()),
        ("temp", b""),
    ]
    return [
        {
            "catalogue_id": _FIRST_ID + index,
            "folder": "odd",
            "kind": kind,
            "file_name": f"{index}.csv",
            "file_bytes": content,
        }
        for index, (kind, content) in enumerate(files)
    ]


def _boundary_files() -> list[dict]:
    feature_3d = feature(
        'Odd "]" ', [[[*position, 900] for position in make_box_ring(0, 0, 1, 2)]]
    )
    valid_body = f'{{"id": [1], "features": [{feature_3d},\n{feature(None)}, {feature_3d}, {{}}], "type": "FeatureCollection"}}'
    malformed_bodies = [
        valid_body[:-1],
        valid_body[: len(feature_3d) + 40],
        valid_body + "}",
        valid_body + " x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body + "]",
    ]
    non_geojson_bodies = [
        None,
        "",
        "null",
        "<html>",
        '{"error": {"features": [{}]}}',
        '{"features": {}}',
        "{'features': [{}]}",
    ]
    bodies = [
        f"{BOM} {valid_body}\n",
        '{"features": []}',
        '{"features": null}',
        valid_body.replace("[1]", "[1,]"),
        *malformed_bodies,
        *non_geojson_bodies,
    ]
    return [
        {
            "boundary_id": _FIRST_ID + index,
            "folder": "odd",
            "file_name": "x",
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    return {
        "report_files": _report_files(rng),
        "district_shapes": _district_shapes(),
        "air_stations": _air_stations(),
        **_weather_tables(rng),
        "weather_sheets": _weather_sheets(),
        "hourly_cells": _hourly_cells(rng),
        "station_days": _station_days(rng),
        "forecast_log": _forecast_log(rng),
        "catalogue_files": _catalogue_files(),
        "boundary_files": _boundary_files(),
    }
