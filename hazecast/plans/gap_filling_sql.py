"""DuckDB SQL reference queries for the jobs in ``gap_filling``."""

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    RAIN_COLUMNS,
    TEMPERATURE_COLUMNS,
    WEATHER_MEASURES,
    WIND_COLUMNS,
)
from hazecast.plans.terms_sql import format_each, trim_sql, without_nan

RECORDS = f"""
SELECT row_id, obs_date, {trim_sql("station")} AS station, {trim_sql("district")} AS district,
    month(obs_date)::INTEGER AS month,
    * EXCLUDE (row_id, obs_date, station, district)
        REPLACE ({", ".join(map(without_nan, (*DAILY_AQHI_COLUMNS, *WEATHER_MEASURES)))})
FROM station_days"""

LABELLED_RECORDS = f"SELECT * FROM ({RECORDS}) WHERE high_risk_next_day IS NOT NULL"

SPLIT = "CASE WHEN obs_date < DATE '2025-09-05' THEN 'train' ELSE 'test' END AS split"

_FLAGGED_RECORDS = f"""
SELECT *, (rain_mm IS NULL)::INTEGER AS rain_missing_flag, (daily_mean_wspd IS NULL)::INTEGER AS wind_missing_flag,
    (daily_mean_temp IS NULL OR daily_max_temp IS NULL OR daily_min_temp IS NULL)::INTEGER AS temp_missing_flag
FROM ({LABELLED_RECORDS})"""


def _impute_sql(query: str, fit_filter: str = "true") -> str:
    """Wrap the query in three median imputation steps, each applied to the output of the previous one."""
    steps = {
        "PARTITION BY district, month": "district IS NOT NULL AND month IS NOT NULL",
        "PARTITION BY month": "month IS NOT NULL",
        "": "true",
    }
    for partition_clause, key_filter in steps.items():
        median = f"median(CASE WHEN {fit_filter} AND {key_filter} THEN {{0}} END) OVER ({partition_clause})"
        query = f"SELECT * REPLACE ({format_each(f'coalesce({{0}}, {median}) AS {{0}}', (*WIND_COLUMNS, *TEMPERATURE_COLUMNS))}) FROM ({query})"
    return query


MODEL_READY_TABLE = f"SELECT * REPLACE ({format_each('coalesce({0}, 0) AS {0}', RAIN_COLUMNS)}) FROM ({_impute_sql(_FLAGGED_RECORDS)})"

TRAIN_ONLY_IMPUTATION = f"""
SELECT row_id, split, daily_mean_wspd, daily_mean_temp, daily_max_temp, daily_min_temp
FROM ({_impute_sql(f"SELECT *, {SPLIT} FROM ({LABELLED_RECORDS}) WHERE obs_date IS NOT NULL", "split = 'train'")})"""

_TEST_WEATHER_MASKED = f"""
SELECT * REPLACE ({format_each("CASE WHEN split = 'train' THEN {0} END AS {0}", (*WIND_COLUMNS, *TEMPERATURE_COLUMNS))})
FROM (
    SELECT *, {SPLIT}, {format_each("{0} AS observed_{0}", (*WIND_COLUMNS, *TEMPERATURE_COLUMNS))}
    FROM ({LABELLED_RECORDS}) WHERE obs_date IS NOT NULL)"""

IMPUTATION_BACKTEST = f"""
SELECT column_name, count(*) AS n_values, avg(miss) AS bias, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss * miss)) AS rms_error
FROM (
    SELECT {format_each("{0} - observed_{0} AS {0}", (*WIND_COLUMNS, *TEMPERATURE_COLUMNS))}
    FROM ({_impute_sql(_TEST_WEATHER_MASKED, "split = 'train'")}) WHERE split = 'test')
    UNPIVOT (miss FOR column_name IN ({", ".join((*WIND_COLUMNS, *TEMPERATURE_COLUMNS))}))
GROUP BY column_name"""

DISTRICT_MONTH_MEDIANS = f"""
SELECT row_id, district, month, daily_mean_wspd, wind_median, daily_mean_temp, temp_median
FROM ({RECORDS}) LEFT JOIN (
    SELECT district, month, median(daily_mean_wspd) AS wind_median, median(daily_mean_temp) AS temp_median
    FROM ({RECORDS}) GROUP BY ALL) USING (district, month)"""

MISSING_FLAG_RATES = f"""
SELECT CASE WHEN grouping(district) = 1 THEN 'all' ELSE 'district' END AS scope, district, count(*) AS n_rows,
    {format_each("avg({0}_missing_flag) AS {0}_missing_rate", ["rain", "wind", "temp"])}
FROM ({_FLAGGED_RECORDS}) GROUP BY ROLLUP (district) HAVING district IS NOT NULL OR grouping(district) = 1"""

RISK_BY_MISSING_FLAG = f"""
SELECT flag, flag_value, count(*) AS n_rows, avg(high_risk_next_day) AS positive_rate
FROM ({_FLAGGED_RECORDS}) UNPIVOT (flag_value FOR flag IN (rain_missing_flag, wind_missing_flag, temp_missing_flag))
GROUP BY ALL"""
