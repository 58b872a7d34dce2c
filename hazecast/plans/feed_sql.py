"""DuckDB SQL reference queries for the jobs in ``feed``."""

from hazecast.plans.terms_sql import (
    HISTORY_WINDOWS,
    WEEKDAY_FEATURES,
    format_each,
    parse_iso_date_sql,
    number,
    trim_sql,
    parse_int_sql,
)

_READING_COLUMNS = f"""
    {number("replace(aqhi_raw, '*', '')")} AS aqhi, coalesce(contains(aqhi_raw, '*'), false) AS has_asterisk"""

_TYPED_MESSAGES = f"""
SELECT cell_id, received_at, nullif({trim_sql("station")}, '') AS station, {parse_iso_date_sql("date_text")} AS obs_date,
    {parse_int_sql("hour_text")} AS hour_index, aqhi_raw, {_READING_COLUMNS}
FROM (SELECT DISTINCT * FROM hourly_cells)"""

VALID_MESSAGES = f"""
SELECT * FROM ({_TYPED_MESSAGES}) WHERE station IS NOT NULL AND obs_date IS NOT NULL AND hour_index IS NOT NULL"""

DAILY_AGGREGATES = """
    max(aqhi) AS daily_max_aqhi, avg(aqhi) AS daily_mean_aqhi, count(aqhi) AS hourly_count,
    count(*) FILTER (has_asterisk) AS starred_hours"""

_LABEL_AND_CALENDAR = f"""
    (target_next_day >= 7)::INTEGER AS high_risk_next_day, year(obs_date)::INTEGER AS year,
    month(obs_date)::INTEGER AS month, day(obs_date)::INTEGER AS day, {WEEKDAY_FEATURES}"""


def first_messages_sql(messages_sql: str = VALID_MESSAGES) -> str:
    """Build a query that keeps the earliest message per station and hour."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY station, obs_date, hour_index) AS n_messages FROM ({messages_sql})
    QUALIFY row_number() OVER (PARTITION BY station, obs_date, hour_index ORDER BY received_at, cell_id) = 1"""


def _daily_rollup_sql(messages_sql: str) -> str:
    return f"SELECT station, obs_date, {DAILY_AGGREGATES} FROM ({first_messages_sql(messages_sql)}) GROUP BY ALL"


def daily_features(messages_sql: str = VALID_MESSAGES) -> str:
    """Build a query that computes daily features from the given messages."""
    return f"""
    SELECT *, {HISTORY_WINDOWS},
        lead(daily_max_aqhi) OVER (PARTITION BY station ORDER BY obs_date) AS target_next_day, {_LABEL_AND_CALENDAR}
    FROM ({_daily_rollup_sql(messages_sql)})"""


FEED_CLEAN_CELLS = f"""
SELECT cell_id, station, obs_date, hour_index, aqhi, has_asterisk,
    CASE WHEN hour_index IS NULL THEN 'no_hour' WHEN obs_date IS NULL THEN 'no_date'
        WHEN station IS NULL THEN 'no_station' ELSE 'ok' END AS status
FROM ({_TYPED_MESSAGES})"""

FEED_HOURLY = f"""
SELECT station, obs_date, hour_index, aqhi, has_asterisk, cell_id, n_messages FROM ({first_messages_sql()})"""

FEED_DAILY_FEATURES = daily_features()

_DAYS_BACK = "FROM days AS other WHERE other.station = days.station AND days.obs_date - other.obs_date"
_CALENDAR_LAG = f"(SELECT other.daily_max_aqhi {_DAYS_BACK} = {{0}}) AS lag{{0}}_aqhi"
_CALENDAR_MEAN = f"""(
    SELECT CASE WHEN count(other.daily_max_aqhi) = {{0}} THEN avg(other.daily_max_aqhi) END
    {_DAYS_BACK} BETWEEN 1 AND {{0}}) AS rolling{{0}}_mean_aqhi"""

CALENDAR_DAILY_FEATURES = f"""
WITH days AS MATERIALIZED ({_daily_rollup_sql(VALID_MESSAGES)})
SELECT *, {_LABEL_AND_CALENDAR}
FROM (
    SELECT *, {format_each(_CALENDAR_LAG, [1, 2, 3, 7])}, {format_each(_CALENDAR_MEAN, [3, 7, 14])},
        (SELECT other.daily_max_aqhi {_DAYS_BACK} = -1) AS target_next_day
    FROM days)"""

STRICT_MODEL_ROWS = f"""
SELECT * FROM ({FEED_DAILY_FEATURES}) WHERE hourly_count = 24 AND COLUMNS('^(lag|rolling|target)') IS NOT NULL"""

COMPLETENESS_DISTRIBUTION = f"""
WITH days AS (SELECT count(*) AS n_rows, count(aqhi) AS n_readings FROM ({FEED_HOURLY}) GROUP BY station, obs_date)
SELECT 'rows' AS measure, n_rows AS n_hours, count(*) AS n_station_days FROM days GROUP BY n_rows
UNION ALL SELECT 'readings', n_readings, count(*) FROM days GROUP BY n_readings"""

FEED_SUMMARY = f"""
SELECT CASE WHEN station IS NULL THEN 'all' ELSE 'station' END AS scope, station,
    row_number() OVER (ORDER BY station NULLS FIRST) - 1 AS list_no, count(*) AS n_rows,
    count(DISTINCT station) AS n_stations, count(*) - count(aqhi) AS n_missing,
    count(*) FILTER (has_asterisk) AS n_starred, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM ({FEED_HOURLY}) GROUP BY ROLLUP (station)"""

TOKEN_CENSUS = f"""
SELECT aqhi_raw, n_cells, n_cells / sum(n_cells) OVER () AS share, {_READING_COLUMNS}
FROM (SELECT aqhi_raw, count(DISTINCT cell_id) AS n_cells FROM hourly_cells GROUP BY ALL)"""

BLANK_DAY_HOURS = f"""
SELECT station, obs_date, hour_index, cell_id, aqhi_raw, has_asterisk FROM ({first_messages_sql()})
QUALIFY count(aqhi) OVER (PARTITION BY station, obs_date) = 0"""

HISTORY_GAPS = f"""
SELECT station, obs_date AS date_before, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS date_after,
    (date_after - date_before - 1)::INTEGER AS days_missing
FROM (SELECT DISTINCT station, obs_date FROM ({VALID_MESSAGES})) QUALIFY days_missing > 0"""

OFF_SCALE_IMPACT = f"""
SELECT station, obs_date, count(*) FILTER (off_scale) AS off_scale_hours, max(aqhi) AS daily_max_aqhi,
    avg(aqhi) AS daily_mean_aqhi, avg(CASE WHEN off_scale THEN 11 ELSE aqhi END) AS mean_if_counted,
    count(*) FILTER (aqhi >= 7) = 0 AS high_risk_hidden
FROM (SELECT *, {trim_sql("replace(aqhi_raw, '*', '')")} = '10+' AS off_scale FROM ({first_messages_sql()}))
GROUP BY station, obs_date HAVING bool_or(off_scale)"""
