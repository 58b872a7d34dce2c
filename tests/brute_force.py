"""Brute-force reference implementations of the raw-file jobs, in plain Python and independent of the library."""

import calendar
import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from functools import cached_property
from itertools import pairwise, product
from statistics import fmean, median

from tests.support import load_table

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 4, 30)
MONTHS = [f"{year}{month:02d}" for year in range(2023, 2027) for month in range(1, 13)][
    :40
]
DISTRICT_FIELDS = ("index_right", "district_no", "district")
NULL_PLACE = dict.fromkeys(DISTRICT_FIELDS)
TEMPERATURE_URL_COLUMNS = {
    "daily_mean_temp": "mean_url",
    "daily_max_temp": "max_url",
    "daily_min_temp": "min_url",
}
URL_COLUMNS_BY_KIND = {
    "rain": ["all_year_url"],
    "wind": ["all_year_url"],
    "temp": list(TEMPERATURE_URL_COLUMNS.values()),
}
WEATHER_STATION_HEADERS = {
    "station_name": "WeatherStationName_en",
    "name_zh": "WeatherStationName_uc",
    "lon": "GeometryLongitude",
    "lat": "GeometryLatitude",
}
CATALOGUE_HEADERS = {
    "air": dict(
        zip(
            (*WEATHER_STATION_HEADERS, "address"),
            "StationName 中文名稱 LONGITUDE LATITUDE ENGLISH_ADDRESS".split(),
            strict=True,
        )
    ),
    **{
        kind: WEATHER_STATION_HEADERS
        | {
            "all_year_url": f"Daily{name}_AllYear_url",
            "current_year_url": f"Daily{name}_CurrentYear_url",
        }
        for kind, name in {"rain": "TotalRainfall", "wind": "MeanWindSpeed"}.items()
    },
    "temp": WEATHER_STATION_HEADERS
    | {
        f"{stat}_url": f"Daily{name}Temperature_AllYear_url"
        for stat, name in {"max": "Maximum", "mean": "Mean", "min": "Minimum"}.items()
    },
}
WEATHER_COLUMNS_BY_KIND = {
    "rain": ["rain_mm_imputed", "rain_trace_flag", "rain_occurrence_flag"],
    "wind": ["daily_mean_wspd"],
    "temp": list(TEMPERATURE_URL_COLUMNS),
}


def trim(text):
    return None if text is None else text.strip()


def number(text):
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?",
        (text or "").strip(),
        re.ASCII | re.IGNORECASE,
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def whole(text):
    value = number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and -(2**31) <= value < 2**31
        else None
    )


def date_or_none(year, month, day):
    try:
        return date(year, month, day)
    except (TypeError, ValueError):
        return None


def parse_iso_date(text):
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", (text or "").strip(), re.ASCII)
    return date_or_none(*map(int, match.groups())) if match else None


def reading(token):
    return {
        "aqhi": number((token or "").replace("*", "")),
        "has_asterisk": "*" in (token or ""),
    }


def degrees(text):
    parts = [number(part) for part in (text or "").split("-")]
    return (
        parts[0] + parts[1] / 60 + parts[2] / 3600
        if len(parts) >= 3 and None not in parts
        else None
    )


def decode(content):
    for encoding in ("utf-8", "big5", "cp950", "latin1"):
        try:
            return encoding, content.decode(encoding)
        except UnicodeDecodeError:
            continue


def split_lines(text):
    lines = re.split(r"\r?\n", text.removeprefix("\N{BYTE ORDER MARK}"))
    return lines[:-1] if lines[-1] == "" else lines


def parse_csv_line(line):
    return next(csv.reader([line]))


def parse_padded_records(text, header_line):
    """Return the header and a list of (line number, fields) records padded to the header's width.

    ``None`` is returned in place of the list if any record has more fields than the header.
    """
    header, *records = [
        parse_csv_line(line) for line in split_lines(text)[header_line - 1 :]
    ] or [[]]
    if any(len(record) > len(header) for record in records):
        return header, None
    numbered = enumerate(records, header_line + 1)
    return header, [
        (line_no, record + [""] * (len(header) - len(record)))
        for line_no, record in numbered
        if record
    ]


def locate_point_in_ring(ring, x, y):
    """Classify a point as ``on``, ``in`` or ``out`` of a ring, using the winding number in exact arithmetic."""
    winding = 0
    for start, end in pairwise(ring):
        if min(start[1], end[1]) <= y <= max(start[1], end[1]):
            x1, y1, x2, y2, px, py = map(Fraction, (*start, *end, x, y))
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2):
                return "on"
            winding += (y1 <= py < y2 and cross > 0) - (y2 <= py < y1 and cross < 0)
    return "in" if winding % 2 else "out"


def polygon_contains(polygon, x, y):
    return locate_point_in_ring(polygon[0], x, y) == "in" and all(
        locate_point_in_ring(hole, x, y) == "out" for hole in polygon[1:]
    )


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def compute_daily_stats(hourly_rows):
    values = non_null_values(hourly_rows, "aqhi")
    return {
        "daily_max_aqhi": max(values, default=None),
        "daily_mean_aqhi": fmean(values) if values else None,
        "hourly_count": len(values),
        "starred_hours": sum(row["has_asterisk"] for row in hourly_rows),
    }


def compute_calendar_features(day, named=False):
    weekday = calendar.day_name[day.weekday()] if named else day.weekday()
    parts = {"obs_date": day, "year": day.year, "month": day.month, "day": day.day}
    return {**parts, "day_of_week": weekday, "is_weekend": int(day.weekday() >= 5)}


def parse_shape(index_right, feature):
    properties = feature.get("properties") or {}
    geometry = feature.get("geometry") or {}
    property_keys = {
        "district_no": "地區號碼",
        "district": "District",
        "district_zh": "地區",
    }
    district = {
        "index_right": index_right,
        **{column: properties.get(key) for column, key in property_keys.items()},
    }
    coordinates = geometry.get("coordinates", [])
    return (
        district,
        geometry.get("type"),
        [coordinates] if geometry.get("type") == "Polygon" else coordinates,
    )


def describe_shape(district, geometry_type, polygons):
    vertices = [vertex for polygon in polygons for ring in polygon for vertex in ring]
    row = {
        **district,
        "geometry_type": geometry_type,
        "n_polygons": len(polygons),
        "n_vertices": len(vertices),
    }
    for (axis, name), agg in product(enumerate(("lon", "lat")), (min, max)):
        row[f"{agg.__name__}_{name}"] = agg(
            (vertex[axis] for vertex in vertices), default=None
        )
    return {**row, "n_holes": sum(len(polygon) - 1 for polygon in polygons)}


def parse_named_records(text):
    """Parse CSV text into its trimmed column names, its records as dicts, and whether any record has extra fields."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    header, *records = [record for record in reader if record] or [[]]
    columns = [name.strip() for name in header]
    rows = [
        dict(reversed(list(zip(columns, record, strict=False)))) for record in records
    ]
    return columns, rows, any(len(record) > len(columns) for record in records)


def great_circle_km(*points):
    angles = [tuple(map(math.radians, point)) for point in points]
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lon, lat in angles
    ]
    return 2 * 6371 * math.asin(math.dist(*unit_vectors) / 2)


class BruteForce:
    """Expected output rows of each job for one data directory, exposed as an attribute named after the job."""

    def __init__(self, data_dir, overrides=None):
        self.data_dir = data_dir
        self.overrides = overrides or {}

    def table(self, name):
        return load_table(self.data_dir, name)

    @cached_property
    def report_decoding(self):
        result = []
        for file in self.table("report_files"):
            encoding, text = decode(file["file_bytes"])
            has_bom = text.startswith("\N{BYTE ORDER MARK}")
            lines = split_lines(text)
            stats = {
                "n_chars": len(text) - has_bom,
                "n_lines": len(lines),
                "header_line": (lines[7:] or [None])[0],
            }
            result.append(
                {
                    "file_id": file["file_id"],
                    "encoding": encoding,
                    "has_bom": has_bom,
                    **stats,
                }
            )
        return result

    @cached_property
    def readable_reports(self):
        """Parsed lines by file ID, each as (line number, date, hour, [(column number, station, field)])."""
        parsed = {}
        for file in self.table("report_files"):
            header, records = parse_padded_records(decode(file["file_bytes"])[1], 8)
            columns = [name.strip() for name in header]
            if records is not None and {"Date", "Hour"} <= set(columns):
                stations = [
                    (idx, name)
                    for idx, name in enumerate(columns)
                    if name not in ("Date", "Hour")
                ]
                date_idx, hour_idx = columns.index("Date"), columns.index("Hour")
                parsed[file["file_id"]] = [
                    (
                        line_no,
                        fields[date_idx],
                        fields[hour_idx],
                        [(idx + 1, name, fields[idx]) for idx, name in stations],
                    )
                    for line_no, fields in records
                ]
        return parsed

    @cached_property
    def report_cells(self):
        cells = []
        for file_id, lines in self.readable_reports.items():
            filled_date = None
            for line_no, date_text, hour_text, fields in lines:
                if (hour := whole(hour_text)) is not None:
                    filled_date = date_text or filled_date
                    line = {
                        "file_id": file_id,
                        "line_no": line_no,
                        "obs_date": parse_iso_date(filled_date),
                        "hour_index": hour,
                    }
                    cells += [
                        {
                            **line,
                            "column_no": column_no,
                            "station": name,
                            "aqhi_raw": raw or None,
                        }
                        for column_no, name, raw in fields
                    ]
        return cells

    @cached_property
    def single_report_rollup(self):
        keys = ("file_id", "station", "obs_date")
        cells = [
            {**cell, **reading(cell["aqhi_raw"])}
            for cell in self.report_cells
            if cell["obs_date"]
        ]
        return [
            {
                **select_columns(rows[0], *keys),
                "n_cells": len(rows),
                **compute_daily_stats(rows),
            }
            for rows in group(cells, *keys).values()
        ]

    @cached_property
    def report_summary_check(self):
        result = []
        for file_id, lines in self.readable_reports.items():
            readings_by_column = defaultdict(list)
            for line_no, _, hour_text, fields in lines:
                for column_no, station, raw in fields:
                    if whole(hour_text) is not None:
                        readings_by_column[column_no].append(reading(raw))
                    elif hour_text.strip() == "Daily Max":
                        stated_max = reading(raw)["aqhi"]
                        hourly_max = max(
                            non_null_values(
                                readings_by_column.pop(column_no, []), "aqhi"
                            ),
                            default=None,
                        )
                        cell_key = {
                            "file_id": file_id,
                            "line_no": line_no,
                            "column_no": column_no,
                            "station": station,
                        }
                        result += [
                            {
                                **cell_key,
                                "stated_max": stated_max,
                                "hourly_max": hourly_max,
                            }
                        ] * (stated_max != hourly_max)
        return result

    @cached_property
    def month_files(self):
        """Candidate files keyed and ordered by (month, folder), with the preferred file first in each list."""
        candidates = {}
        for month, ((folder,), files) in product(
            MONTHS, sorted(group(self.table("report_files"), "folder").items())
        ):
            files_by_name = {file["file_name"]: file for file in files}
            names = sorted(
                name
                for name in files_by_name
                if month in name and name.endswith(".csv")
            )
            names.sort(key=lambda name: name != f"{month}_Eng.csv")
            candidates[month, folder] = [files_by_name[name] for name in names]
        return candidates

    @cached_property
    def report_ingest_log(self):
        cells = group(self.report_cells, "file_id")
        log = []
        for (month, folder), files in self.month_files.items():
            entry = {
                "status": "missing_file",
                "file_name": None,
                "encoding": None,
                "n_rows": None,
            }
            if files:
                file = files[0]
                entry |= {
                    "status": "unreadable",
                    "file_name": file["file_name"],
                    "encoding": decode(file["file_bytes"])[0],
                }
                if file["file_id"] in self.readable_reports:
                    entry |= {"status": "ok", "n_rows": len(cells[(file["file_id"],)])}
            log.append(
                {"folder": folder, "yyyymm": month, "n_candidates": len(files), **entry}
            )
        return log

    @cached_property
    def missing_report_months(self):
        result = []
        for (folder,), entries in group(self.report_ingest_log, "folder").items():
            missing = [
                entry["yyyymm"]
                for entry in entries
                if entry["status"] == "missing_file"
            ]
            counts = {"n_found": len(MONTHS) - len(missing), "n_missing": len(missing)}
            result.append(
                {"folder": folder, **counts, "missing_months": ",".join(missing)}
            )
        return result

    @cached_property
    def hourly_readings(self):
        cells = group(self.report_cells, "file_id")
        readings_by_key = {}
        for (month, folder), files in self.month_files.items():
            for file in files[:1]:
                source = {
                    "folder": folder,
                    "source_file": file["file_name"],
                    "yyyymm": month,
                }
                for cell in sorted(
                    cells[(file["file_id"],)],
                    key=lambda cell: (cell["column_no"], cell["line_no"]),
                ):
                    key = select_columns(cell, "station", "obs_date", "hour_index")
                    readings_by_key.setdefault(
                        tuple(key.values()),
                        {**key, **reading(cell["aqhi_raw"]), **source},
                    )
        return list(readings_by_key.values())

    @property
    def stream_report_ingest(self):
        return self.hourly_readings

    @cached_property
    def daily_features(self):
        result = []
        for (station,), hourly_rows in group(
            (hour for hour in self.hourly_readings if hour["obs_date"]), "station"
        ).items():
            days = [
                {**compute_calendar_features(day), **compute_daily_stats(rows)}
                for (day,), rows in sorted(group(hourly_rows, "obs_date").items())
            ]
            daily_max = defaultdict(
                lambda: None, enumerate(day["daily_max_aqhi"] for day in days)
            )
            for idx, day in enumerate(days):
                row = {
                    "station": station,
                    **day,
                    **{f"lag{lag}_aqhi": daily_max[idx - lag] for lag in (1, 2, 3, 7)},
                }
                for size in (3, 7, 14):
                    window = [
                        daily_max[prev_idx] for prev_idx in range(idx - size, idx)
                    ]
                    row[f"rolling{size}_mean_aqhi"] = (
                        None if None in window else fmean(window)
                    )
                target = daily_max[idx + 1]
                label = None if target is None else int(target >= 7)
                result.append(
                    {**row, "target_next_day": target, "high_risk_next_day": label}
                )
        return result

    @cached_property
    def shapes(self):
        return [
            parse_shape(row["feature_no"], json.loads(row["feature"]))
            for row in self.table("district_shapes")
        ]

    @cached_property
    def district_table(self):
        return [describe_shape(*shape) for shape in self.shapes]

    @cached_property
    def boundary_landing(self):
        result = []
        null_row = dict.fromkeys(describe_shape(*parse_shape(None, {})))
        for file in self.table("boundary_files"):
            try:
                features = (
                    json.loads(file["body"].removeprefix("\N{BYTE ORDER MARK}"))[
                        "features"
                    ]
                    + []
                )
                status = "ok" if features else "no_features"
            except (AttributeError, KeyError, TypeError, ValueError):
                features, status = [], (
                    "absent" if file["body"] is None else "unreadable"
                )
            for row in [
                describe_shape(*parse_shape(*indexed_feature))
                for indexed_feature in enumerate(features)
            ] or [dict(null_row)]:
                row["feature_no"] = row.pop("index_right")
                result.append(
                    {
                        **select_columns(file, "boundary_id", "folder"),
                        "status": status,
                        **row,
                    }
                )
        return result

    @cached_property
    def catalogue_landing(self):
        result = []
        null_row = dict.fromkeys({"entry_no"}.union(*CATALOGUE_HEADERS.values()))
        for file in self.table("catalogue_files"):
            headers, (encoding, text) = CATALOGUE_HEADERS[file["kind"]], decode(
                file["file_bytes"]
            )
            csv_columns, records, has_extra_fields = parse_named_records(text)
            missing_columns = {
                column for column, name in headers.items() if name not in csv_columns
            }
            error_checks = {
                "bad_encoding": encoding != "utf-8",
                "missing_column": missing_columns
                - {"name_zh", "address", "current_year_url"},
                "bad_record": has_extra_fields,
                "no_records": not records,
            }
            status = next(
                (error for error, failed in error_checks.items() if failed), "ok"
            )
            row = {
                **select_columns(file, "catalogue_id", "folder", "kind"),
                "status": status,
                **null_row,
            }
            parse_coordinate = degrees if file["kind"] == "air" else number
            for entry_no, record in enumerate(records if status == "ok" else []):
                values = {
                    column: record.get(name) or None for column, name in headers.items()
                }
                result.append(
                    row
                    | values
                    | {"entry_no": entry_no}
                    | {axis: parse_coordinate(values[axis]) for axis in ("lon", "lat")}
                )
            result += [row] * (status != "ok")
        return result

    def places_of(self, x, y):
        matches = [
            district
            for (district, _, polygons), bbox in zip(
                self.shapes, self.district_table, strict=True
            )
            if polygons
            and x is not None
            and y is not None
            and bbox["min_lon"] <= x <= bbox["max_lon"]
            if any(polygon_contains(polygon, x, y) for polygon in polygons)
        ]
        return matches or [{**NULL_PLACE, "district_zh": None}]

    @cached_property
    def air_station_districts(self):
        result = []
        for station in self.table("air_stations"):
            lon, lat = degrees(station["longitude"]), degrees(station["latitude"])
            row = {
                **select_columns(station, "object_id", "station_name"),
                "lon": lon,
                "lat": lat,
            }
            result += [
                {**row, **select_columns(district, *DISTRICT_FIELDS)}
                for district in self.places_of(lon, lat)
            ]
        return result

    def entries(self, kind):
        return sorted(
            self.table(f"{kind}_stations"), key=lambda entry: entry["entry_no"]
        )

    @cached_property
    def weather_station_districts(self):
        result = []
        for kind in URL_COLUMNS_BY_KIND:
            for entry in self.entries(kind):
                x, y = entry["longitude"], entry["latitude"]
                point = (
                    None
                    if x is None or y is None or math.isnan(x + y)
                    else f"POINT ({x} {y})"
                )
                row = {
                    "kind": kind,
                    **select_columns(entry, "entry_no", "station_name"),
                    "geometry": point,
                }
                result += [{**row, **district} for district in self.places_of(x, y)]
        return result

    @cached_property
    def district_coverage(self):
        air_stations = [
            {**station, "kind": "air"} for station in self.air_station_districts
        ]
        stations = group(
            air_stations + self.weather_station_districts, "kind", "index_right"
        )
        result = []
        for district, _, _ in self.shapes:
            counts = {
                f"n_{kind}": len(stations[kind, district["index_right"]])
                for kind in ("air", *URL_COLUMNS_BY_KIND)
            }
            lacks_weather = counts["n_air"] > 0 and 0 in counts.values()
            result.append(
                {
                    **select_columns(district, "index_right", "district"),
                    **counts,
                    "lacks_weather": lacks_weather,
                }
            )
        return result

    @cached_property
    def places_by_station(self):
        distinct = [
            rows[0]
            for rows in group(
                self.air_station_districts, "station_name", *DISTRICT_FIELDS
            ).values()
        ]
        spatial_matches = {
            name: rows for (name,), rows in group(distinct, "station_name").items()
        }
        districts_by_index = group(self.district_table, "index_right")
        overridden = {
            station: districts_by_index[index_right,]
            for station, index_right in self.overrides.items()
        }
        return {
            name: [select_columns(district, *DISTRICT_FIELDS) for district in districts]
            for name, districts in (spatial_matches | overridden).items()
        }

    @cached_property
    def daily_features_with_district(self):
        districts = self.places_by_station
        return [
            {**day, **district}
            for day in self.daily_features
            for district in districts.get(day["station"], [NULL_PLACE])
        ]

    @cached_property
    def stream_district_peaks(self):
        enriched = []
        for cell in self.table("hourly_cells"):
            message = {
                "station": trim(cell["station"]),
                "obs_date": parse_iso_date(cell["date_text"]),
                **reading(cell["aqhi_raw"]),
            }
            if message["station"] and None not in (
                *message.values(),
                whole(cell["hour_text"]),
            ):
                districts = self.places_by_station.get(message["station"], [])
                enriched += [
                    {**message, **district}
                    for district in districts
                    if district["index_right"] is not None
                ]
        result = []
        for messages in group(enriched, "index_right", "obs_date").values():
            top = min(
                messages, key=lambda message: (-message["aqhi"], message["station"])
            )
            peak = {
                "peak_aqhi": top["aqhi"],
                "peak_station": top["station"],
                "n_stations": len(group(messages, "station")),
            }
            result.append(
                {**select_columns(top, "index_right", "obs_date", "district"), **peak}
            )
        return result

    @cached_property
    def series(self):
        """Parsed lines of each downloaded series by URL, or ``None`` for an unreadable series."""
        positions = {"year_text": 0, "month_text": 1, "day_text": 2, "value_text": 7}

        def parse_series(url, body):
            header, records = parse_padded_records(body, 4)
            if records is None or len(header) < 8:
                return None
            return [
                {
                    "url": url,
                    "line_no": line_no,
                    **{name: fields[idx] or None for name, idx in positions.items()},
                }
                for line_no, fields in records
            ]

        downloaded = (
            file for file in self.table("series_files") if file["body"] is not None
        )
        return {
            file["url"]: parse_series(file["url"], file["body"]) for file in downloaded
        }

    @cached_property
    def series_lines(self):
        return [line for lines in self.series.values() for line in lines or []]

    def dated_lines(self, url):
        """Return (line number, date or None if invalid, value text) for each line with integer date parts."""
        result = []
        for line in self.series.get(url) or []:
            parts = [
                whole(line[name]) for name in ("year_text", "month_text", "day_text")
            ]
            if None not in parts:
                result.append(
                    (line["line_no"], date_or_none(*parts), line["value_text"])
                )
        return result

    def status_of(self, kind, entry):
        urls = [entry[url_column] for url_column in URL_COLUMNS_BY_KIND[kind]]
        if None in urls:
            return "no_link"
        if any(url not in self.series for url in urls):
            return "absent"
        if any(self.series[url] is None for url in urls):
            return "unreadable"
        has_invalid_date = any(
            day is None and number(text) is not None
            for url in urls
            for _, day, text in self.dated_lines(url)
        )
        return "bad_date" if has_invalid_date and kind != "rain" else "ok"

    @cached_property
    def series_source_log(self):
        result = []
        for kind, url_columns in URL_COLUMNS_BY_KIND.items():
            for entry in self.entries(kind):
                status = self.status_of(kind, entry)
                n_lines = (
                    sum(
                        len(self.series[entry[url_column]])
                        for url_column in url_columns
                    )
                    if status == "ok"
                    else None
                )
                result.append(
                    {
                        "kind": kind,
                        **select_columns(entry, "entry_no", "station_name"),
                        "status": status,
                        "n_lines": n_lines,
                    }
                )
        return result

    def loadable(self, kind, join_key):
        """Yield each loadable entry with its station and district columns, once per match on ``join_key``."""
        districts = group(self.weather_station_districts, "kind", join_key)
        for entry in self.entries(kind):
            if self.status_of(kind, entry) == "ok":
                for district in (
                    [NULL_PLACE]
                    if entry[join_key] is None
                    else districts[kind, entry[join_key]]
                ):
                    yield entry, {
                        **select_columns(entry, "entry_no", "station_name"),
                        **select_columns(district, *DISTRICT_FIELDS),
                    }

    def lines_in_period(self, url):
        return [
            (line_no, day, text)
            for line_no, day, text in self.dated_lines(url)
            if day and FIRST_DAY <= day <= LAST_DAY
        ]

    @cached_property
    def rainfall_daily(self):
        result = []
        for entry, station in self.loadable("rain", "entry_no"):
            for line_no, day, text in self.lines_in_period(entry["all_year_url"]):
                is_trace = trim(text) in ("Trace", "Tr")
                amount = 0.025 if is_trace else number(text) or 0.0
                rain = {
                    "rain_mm_imputed": amount,
                    "rain_trace_flag": int(is_trace),
                    "rain_occurrence_flag": int(amount > 0),
                }
                result.append(
                    {
                        **station,
                        "line_no": line_no,
                        **compute_calendar_features(day, named=True),
                        **rain,
                    }
                )
        return result

    @cached_property
    def wind_daily(self):
        return [
            {
                **station,
                "line_no": line_no,
                **compute_calendar_features(day, named=True),
                "daily_mean_wspd": number(text),
            }
            for entry, station in self.loadable("wind", "station_name")
            for line_no, day, text in self.lines_in_period(entry["all_year_url"])
            if number(text) is not None
        ]

    @cached_property
    def temperature_daily(self):
        result = []
        for entry, station in self.loadable("temp", "station_name"):
            values_by_day = defaultdict(
                lambda: {name: [] for name in TEMPERATURE_URL_COLUMNS}
            )
            for name, url_column in TEMPERATURE_URL_COLUMNS.items():
                for _, day, text in self.lines_in_period(entry[url_column]):
                    if number(text) is not None:
                        values_by_day[day][name].append(number(text))
            for day, values in values_by_day.items():
                row = {**station, **compute_calendar_features(day, named=True)}
                result += [
                    {**row, **dict(zip(values, temps, strict=True))}
                    for temps in product(*values.values())
                ]
        return result

    @cached_property
    def district_days(self):
        """Weather rows grouped by kind, district and date, ordered by catalogue entry and line number."""
        tables = {
            "rain": self.rainfall_daily,
            "wind": self.wind_daily,
            "temp": self.temperature_daily,
        }
        rows_with_district = (
            {**row, "kind": kind, "district": row["district"].strip()}
            for kind, table in tables.items()
            for row in table
            if row["district"] is not None
        )
        return dict(group(rows_with_district, "kind", "district", "obs_date"))

    @cached_property
    def district_weather_sources(self):
        measures = {
            "rain": "rain_mm_imputed",
            "wind": "daily_mean_wspd",
            "temp": "daily_mean_temp",
        }
        result = []
        for (kind, _, _), rows in self.district_days.items():
            values = non_null_values(rows, measures[kind])
            stats = {
                "n_entries": len(group(rows, "entry_no")),
                "min_value": min(values),
                "max_value": max(values),
            }
            first = select_columns(
                rows[0], "kind", "district", "obs_date", "entry_no", "station_name"
            )
            result.append({**first, "chosen_value": values[0], **stats})
        return result

    @cached_property
    def master_table(self):
        result = []
        for day in self.daily_features_with_district:
            if day["target_next_day"] is not None:
                row = {
                    **day,
                    "target_next_day": int(day["target_next_day"]),
                    "district": trim(day["district"]),
                }
                for kind, columns in WEATHER_COLUMNS_BY_KIND.items():
                    first = self.district_days.get(
                        (kind, row["district"], row["obs_date"]), [{}]
                    )[0]
                    row |= {
                        column.removesuffix("_imputed"): first.get(column)
                        for column in columns
                    }
                result.append(row)
        return result

    @cached_property
    def input_repeats(self):
        """Counts of (rows, distinct district-days, duplicate rows, duplicated district-days) per weather kind."""
        result = {}
        for kind, table in {
            "rain": self.rainfall_daily,
            "wind": self.wind_daily,
            "temp": self.temperature_daily,
        }.items():
            key_counts = Counter(
                (trim(row["district"]), row["obs_date"]) for row in table
            ).values()
            result[kind] = (
                len(table),
                len(key_counts),
                len(table) - len(key_counts),
                sum(count > 1 for count in key_counts),
            )
        return result

    def entries_by_distance(self, district, kind):
        if district["min_lon"] is None:
            return []
        centre = [
            (district[f"min_{axis}"] + district[f"max_{axis}"]) / 2
            for axis in ("lon", "lat")
        ]
        points = [
            (entry, (entry["longitude"], entry["latitude"]))
            for entry in self.entries(kind)
        ]
        valid_points = [
            (entry, point)
            for entry, point in points
            if None not in point and abs(point[0]) <= 180 and abs(point[1]) <= 90
        ]
        distances = [
            (great_circle_km(centre, point), entry["entry_no"], entry["station_name"])
            for entry, point in valid_points
        ]
        return sorted(
            distances, key=lambda candidate: (round(candidate[0], 8), candidate[1])
        )

    @cached_property
    def nearest_weather_station(self):
        stations = group(self.weather_station_districts, "index_right", "kind")
        result = []
        for district, kind in product(self.district_table, URL_COLUMNS_BY_KIND):
            if not stations[district["index_right"], kind]:
                nearest = (
                    self.entries_by_distance(district, kind) or [(None, None, None)]
                )[0]
                nearest_fields = dict(
                    zip(
                        ("distance_km", "entry_no", "station_name"),
                        nearest,
                        strict=True,
                    )
                )
                result.append(
                    {
                        **select_columns(district, "index_right", "district"),
                        "kind": kind,
                        **nearest_fields,
                    }
                )
        return result

    @cached_property
    def nearest_weather_fill(self):
        tables = {
            "rain": self.rainfall_daily,
            "wind": self.wind_daily,
            "temp": self.temperature_daily,
        }
        result = [
            select_columns(day, "station", "obs_date", "index_right", "district")
            for day in self.master_table
        ]
        for kind, source_columns in WEATHER_COLUMNS_BY_KIND.items():
            observations = group(tables[kind], "entry_no", "obs_date")
            columns = [column.removesuffix("_imputed") for column in source_columns]
            candidates_by_district = {
                district["index_right"]: self.entries_by_distance(district, kind)
                for district in self.district_table
            }
            for day, row in zip(self.master_table, result, strict=True):
                row |= {
                    **select_columns(day, *columns),
                    f"{kind}_entry_no": None,
                    f"{kind}_km": None,
                }
                for km, entry_no, _ in candidates_by_district.get(
                    day["index_right"], []
                ):
                    if (
                        row[columns[0]] is None
                        and km <= 50
                        and (matches := observations[entry_no, day["obs_date"]])
                    ):
                        row |= dict(
                            zip(
                                columns,
                                map(matches[0].get, source_columns),
                                strict=True,
                            )
                        )
                        row |= {f"{kind}_entry_no": entry_no, f"{kind}_km": km}
        return result

    @cached_property
    def raw_to_model_ready(self):
        result = [dict(row) for row in self.master_table]
        for row in result:
            for kind, columns in {
                "rain": ["rain_mm"],
                "wind": ["daily_mean_wspd"],
                "temp": TEMPERATURE_URL_COLUMNS,
            }.items():
                row[f"{kind}_missing_flag"] = int(
                    any(row[column] is None for column in columns)
                )
            row |= {
                column: row[column] or 0
                for column in ("rain_mm", "rain_trace_flag", "rain_occurrence_flag")
            }
        for column, keys in product(
            ["daily_mean_wspd", *TEMPERATURE_URL_COLUMNS],
            [("district", "month"), ("month",), ()],
        ):
            for key, group_rows in group(result, *keys).items():
                if None not in key and (values := non_null_values(group_rows, column)):
                    group_median = median(values)
                    for row in group_rows:
                        row[column] = (
                            group_median if row[column] is None else row[column]
                        )
        return result

    @cached_property
    def current_year_upsert(self):
        result = []
        for kind in ("rain", "wind"):
            for entry in self.entries(kind):
                existing, incoming = (
                    {
                        day: trim(text)
                        for _, day, text in reversed(
                            self.dated_lines(entry[url_column])
                        )
                        if day
                    }
                    for url_column in ("all_year_url", "current_year_url")
                )
                for day, text in (existing | incoming).items():
                    action = (
                        "inserted"
                        if day not in existing
                        else "kept" if existing[day] == text else "updated"
                    )
                    key = {"kind": kind, "entry_no": entry["entry_no"], "obs_date": day}
                    result.append({**key, "value_text": text, "action": action})
        return result

    @cached_property
    def sheets(self):
        measures = {
            "rain": ["rain_mm_imputed"],
            "wind": ["daily_mean_wspd"],
            "temp": TEMPERATURE_URL_COLUMNS,
        }
        result = []
        for sheet in self.table("weather_sheets"):
            encoding, text = decode(sheet["file_bytes"])
            columns, records, has_extra_fields = parse_named_records(text)
            if not {"date", "District", *measures[sheet["kind"]]} <= set(columns):
                status = "missing_column"
            elif has_extra_fields:
                status = "bad_record"
            elif any(
                record.get("date") and not parse_iso_date(record["date"])
                for record in records
            ):
                status = "bad_date"
            else:
                status = "ok"
            result.append(
                {
                    **sheet,
                    "encoding": encoding,
                    "status": status,
                    "n_records": len(records),
                    "records": records,
                }
            )
        return result

    @cached_property
    def weather_sheet_check(self):
        return [
            select_columns(sheet, "sheet_id", "encoding", "status", "n_records")
            for sheet in self.sheets
        ]

    @cached_property
    def weather_sheet_load(self):
        return [
            {
                **select_columns(sheet, "sheet_id", "kind"),
                "record_no": record_no,
                "obs_date": parse_iso_date(record.get("date")),
                "station_name": trim(record.get("WeatherStationName_en")) or None,
                "district": trim(record.get("District")) or None,
                "rain_mm": number(record.get("rain_mm_imputed")),
                **{
                    name: number(record.get(name))
                    for name in ("daily_mean_wspd", *TEMPERATURE_URL_COLUMNS)
                },
            }
            for sheet in self.sheets
            if sheet["status"] == "ok"
            for record_no, record in enumerate(sheet["records"], 1)
        ]
