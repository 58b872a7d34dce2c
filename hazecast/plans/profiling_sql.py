"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``profiling``."""

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    HOUR_COUNT_COLUMNS,
    LABEL,
    RAIN_COLUMNS,
    WEATHER_MEASURES,
)
from hazecast.plans.gap_filling_sql import LABELLED_RECORDS, RECORDS
from hazecast.plans.terms_sql import format_each, trim_sql

_MEASURES = (*DAILY_AQHI_COLUMNS, *HOUR_COUNT_COLUMNS, *WEATHER_MEASURES)
_NUMERIC = (*_MEASURES, *RAIN_COLUMNS[1:], LABEL)
_TEXT_COLUMNS = {
    "station_days": ("station", "district"),
    "air_stations": (
        "station_name",
        "name_zh",
        "address",
        "station_type",
        "longitude",
        "latitude",
        "website",
    ),
}

_ROW_SELF_JOIN = "cells AS a JOIN cells AS b ON a.row_id IS NOT DISTINCT FROM b.row_id"
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
STATISTICS = f"avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, {_QUARTILES}, max(x) AS max_value"


def cells(source_sql: str, columns: tuple[str, ...]) -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and value ``x``, keeping nulls.

    An all-null row with no ``row_id`` is appended so that every column appears even if the input is empty.
    """
    return f"""
    SELECT row_id, {LABEL}, unnest([{format_each("'{0}'", columns)}]) AS column_name,
        unnest([{format_each("{0}::DOUBLE", columns)}]) AS x
    FROM (FROM ({source_sql}) UNION ALL BY NAME SELECT NULL AS row_id)"""


def _ranked_summary_sql(group_key: str, avg_exprs: str) -> str:
    return f"""
    SELECT {group_key}, count(*) AS n_obs, avg({LABEL}) AS positive_rate, {avg_exprs},
        row_number() OVER (ORDER BY count(*) DESC, {group_key}) AS size_rank,
        row_number() OVER (ORDER BY sum({LABEL}) / count(*) DESC, {group_key}) AS risk_rank
    FROM ({LABELLED_RECORDS}) WHERE {group_key} IS NOT NULL GROUP BY {group_key}"""


STATION_SUMMARY = _ranked_summary_sql(
    "station", format_each("avg({0}) AS avg_{0}", DAILY_AQHI_COLUMNS)
)

DISTRICT_SUMMARY = _ranked_summary_sql(
    "district",
    "avg(rain_mm) AS avg_rain_mm, avg(daily_mean_wspd) AS avg_wind, avg(daily_mean_temp) AS avg_temp",
)

MONTHLY_SUMMARY = f"""
SELECT month, count(*) AS n_obs, avg({LABEL}) AS positive_rate, avg(daily_mean_aqhi) AS avg_daily_mean_aqhi,
    avg(rain_mm) AS avg_rain_mm, avg(daily_mean_temp) AS avg_temp
FROM ({LABELLED_RECORDS}) WHERE month IS NOT NULL GROUP BY month"""

UNLOCATED_STATIONS = f"""
SELECT station, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, station) AS rank_no
FROM ({RECORDS}) WHERE district IS NULL AND station IS NOT NULL GROUP BY station"""

WEATHER_GAPS_BY_DISTRICT = f"""
SELECT district, count(*) AS n_rows, avg((rain_mm IS NULL)::INTEGER) AS rain_null_rate,
    avg((daily_mean_wspd IS NULL)::INTEGER) AS wind_null_rate, avg((daily_mean_temp IS NULL)::INTEGER) AS temp_null_rate
FROM ({RECORDS}) WHERE district IS NOT NULL GROUP BY district"""

DUPLICATE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
        n_rows - n_distinct AS n_duplicates, count(*) FILTER (n > 1) AS n_repeated_keys
    FROM (SELECT {key}, count(*) AS n FROM ({RECORDS}) GROUP BY ALL)"""
    for check_name, key in {
        "whole_row": "* EXCLUDE (row_id)",
        "date_district_station": "obs_date, district, station",
        "date_district": "obs_date, district",
    }.items()
)

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, typeof(any_value({name})) AS sql_type, count({name}) AS n_values, count(*) AS n_rows
    FROM records""" for name in ("row_id", "obs_date", "station", "district", *_NUMERIC)
)

NULL_PROFILE = f"""
WITH records AS ({RECORDS})
SELECT column_name,
    CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(sql_type) END AS data_type,
    n_values, n_rows - n_values AS n_null, n_null / nullif(n_rows, 0) AS null_rate,
    row_number() OVER (ORDER BY n_values, column_name)::INTEGER AS rank_no
FROM ({_COLUMN_COUNTS})"""

VALUE_SHARES = f"""
WITH records AS ({RECORDS})
SELECT column_name, value_text, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text NULLS LAST) AS rank_no
FROM (
    SELECT '{LABEL}' AS column_name, {LABEL}::VARCHAR AS value_text FROM records
    UNION ALL SELECT 'district', district FROM records WHERE district IS NOT NULL
    UNION ALL SELECT 'station', station FROM records WHERE station IS NOT NULL)
GROUP BY column_name, value_text"""

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(x) AS n_values, {STATISTICS} FROM ({cells(RECORDS, _MEASURES)}) GROUP BY ALL"""

DESCRIBE_TEXT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values,
        count(*) AS n_distinct, first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {trim_sql(column)} AS text, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL)"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)

IDENTICAL_COLUMNS = f"""
WITH cells AS ({cells(RECORDS, _NUMERIC)})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) FILTER (a.x = b.x) AS n_equal,
    count(*) FILTER (a.x <> b.x) AS n_different, count(a.row_id) - n_equal - n_different AS n_missing,
    n_equal = count(a.row_id) AS identical
FROM {_ROW_SELF_JOIN} WHERE a.column_name < b.column_name GROUP BY 1, 2"""

CORRELATION_MATRIX = f"""
WITH cells AS ({cells(RECORDS, (LABEL, *_MEASURES))})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
    CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
        THEN corr(a.x, b.x) END AS correlation
FROM {_ROW_SELF_JOIN} GROUP BY 1, 2"""

HISTOGRAMS = f"""
WITH cells AS (SELECT * FROM ({cells(RECORDS, _MEASURES)}) WHERE x IS NOT NULL),
ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INTEGER / 2 AS lo, max(x) + (min(x) = max(x))::INTEGER / 2 AS hi
    FROM cells GROUP BY ALL),
counts AS (
    SELECT column_name, least(floor(30 * (x - lo) / (hi - lo)) + 1, 30)::INTEGER AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_low, lo + bin_no * (hi - lo) / 30 AS bin_high,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(1, 31))::INTEGER AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)"""

BOX_STATS = f"""
WITH cells AS (SELECT * FROM ({cells(LABELLED_RECORDS, (*DAILY_AQHI_COLUMNS, *WEATHER_MEASURES))}) WHERE x IS NOT NULL),
boxes AS (
    SELECT column_name, {LABEL}, count(*) AS n_values, {_QUARTILES},
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM cells GROUP BY column_name, {LABEL})
SELECT column_name, {LABEL}, n_values, q1, median, q3,
    least(min(x) FILTER (x >= low_fence), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= high_fence), q3) AS whisker_high,
    count(*) FILTER (x < low_fence) AS n_low_outliers, count(*) FILTER (x > high_fence) AS n_high_outliers
FROM cells JOIN boxes USING (column_name, {LABEL}) GROUP BY 1, 2, 3, 4, 5, 6"""

EXTREME_STATION_DAYS = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, row_number() OVER (ORDER BY daily_mean_aqhi {direction}, row_id)::INTEGER AS rank_no,
        row_id, station, obs_date, daily_mean_aqhi
    FROM ({RECORDS}) WHERE daily_mean_aqhi IS NOT NULL QUALIFY rank_no <= 20"""
    for side, direction in {"top": "DESC", "bottom": "ASC"}.items()
)
