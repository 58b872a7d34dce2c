"""DuckDB SQL equivalents of the feed jobs in ``updates``."""

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    HISTORY_COLUMNS,
    HOUR_COUNT_COLUMNS,
    LABEL,
    TARGET,
)
from hazecast.plans.feed_sql import VALID_MESSAGES, daily_features

_BEFORE_CUTOFF = "received_at < TIMESTAMP '2025-09-05'"
_UNCHANGED = " AND ".join(
    f"coalesce(abs(now.{name} - before.{name}) <= 1e-9, now.{name} IS NULL AND before.{name} IS NULL)"
    for name in (
        *DAILY_AQHI_COLUMNS,
        *HOUR_COUNT_COLUMNS,
        *HISTORY_COLUMNS,
        TARGET,
        LABEL,
    )
)

FEED_CORRECTIONS_UPSERT = f"""
SELECT station, obs_date, hour_index, aqhi, has_asterisk, cell_id,
    CASE WHEN bool_and({_BEFORE_CUTOFF}) OVER same_hour THEN 'kept'
        WHEN bool_or({_BEFORE_CUTOFF}) OVER same_hour THEN 'updated' ELSE 'inserted' END AS action
FROM ({VALID_MESSAGES})
WINDOW same_hour AS (PARTITION BY station, obs_date, hour_index)
QUALIFY row_number() OVER (same_hour ORDER BY received_at DESC, cell_id DESC) = 1"""

DAILY_FEATURES_REFRESH = f"""
SELECT now.*,
    CASE WHEN before.station IS NULL THEN 'inserted' WHEN {_UNCHANGED} THEN 'kept' ELSE 'updated' END AS action
FROM ({daily_features()}) AS now
LEFT JOIN ({daily_features(f"{VALID_MESSAGES} AND {_BEFORE_CUTOFF}")}) AS before
    ON now.station = before.station AND now.obs_date = before.obs_date"""
