"""DuckDB SQL equivalents of the ``feed`` output tables after all input has been processed."""

from hazecast.plans.feed_sql import DAILY_AGGREGATES, VALID_MESSAGES, first_messages_sql
from hazecast.plans.terms_sql import trim_sql

STREAM_FEED_HOURLY = f"""
SELECT station, obs_date, hour_index, aqhi, has_asterisk, cell_id, received_at FROM ({first_messages_sql()})"""

STREAM_DAILY_ROLLUP = f"""
SELECT station, obs_date, count(*) AS n_hours, {DAILY_AGGREGATES} FROM ({first_messages_sql()}) GROUP BY ALL"""

STREAM_HIGH_RISK_ALERTS = f"""
SELECT station, obs_date, min(hour_index) AS first_hour, max(hour_index) AS last_hour,
    count(DISTINCT hour_index) AS n_hours, max(reading) AS peak_aqhi
FROM (
    SELECT *, CASE WHEN {trim_sql("replace(aqhi_raw, '*', '')")} = '10+' THEN 11 ELSE aqhi END AS reading
    FROM ({VALID_MESSAGES}))
WHERE reading >= 7 GROUP BY ALL"""
