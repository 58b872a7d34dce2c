"""DuckDB SQL equivalent of the ``forecasts`` monitor output after all input has been processed."""

from hazecast.plans.forecasts_sql import CONFUSION_COUNTS, EVALUABLE_FORECASTS

STREAM_FORECAST_MONITOR = f"""
SELECT model, strftime(obs_date, '%Y%m') AS yyyymm, {CONFUSION_COUNTS},
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM ({EVALUABLE_FORECASTS}) GROUP BY model, yyyymm"""
