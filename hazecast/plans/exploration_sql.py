"""DuckDB SQL reference query for the job in ``exploration``."""

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    HISTORY_COLUMNS,
    HOUR_COUNT_COLUMNS,
    LABEL,
    MISSING_FLAGS,
    WEATHER_MEASURES,
)
from hazecast.plans.datasets_sql import HISTORY_FEATURES
from hazecast.plans.gap_filling_sql import MODEL_READY_TABLE
from hazecast.plans.profiling_sql import STATISTICS, cells

_READY_WITH_HISTORY = f"""
SELECT * FROM ({MODEL_READY_TABLE})
LEFT JOIN (SELECT * EXCLUDE (station, obs_date, daily_max_aqhi) FROM ({HISTORY_FEATURES})) USING (row_id)"""

EXPLORATION_REPORT = f"""
SELECT column_name, count(x) AS n_values, count(row_id) - count(x) AS n_null, {STATISTICS},
    CASE WHEN min(x) < max(x) AND count(DISTINCT {LABEL}) FILTER (x IS NOT NULL) > 1
        THEN corr(x, {LABEL}) END AS label_corr
FROM ({cells(_READY_WITH_HISTORY, (*DAILY_AQHI_COLUMNS, *HISTORY_COLUMNS, *HOUR_COUNT_COLUMNS, *WEATHER_MEASURES, *MISSING_FLAGS))})
GROUP BY column_name"""
