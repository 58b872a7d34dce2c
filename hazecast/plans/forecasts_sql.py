"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``forecasts``."""

from hazecast.plans.terms_sql import format_each, trim_sql, without_nan

_CLEAN_FORECAST_LOG = f"SELECT * REPLACE ({without_nan('prob')}, {without_nan('margin')}) FROM forecast_log"

EVALUABLE_FORECASTS = f"SELECT *, (prob >= 0.5)::INTEGER AS pred FROM ({_CLEAN_FORECAST_LOG}) WHERE outcome IS NOT NULL AND prob IS NOT NULL"

CONFUSION_COUNTS = """
    count(*) FILTER (outcome = 0 AND pred = 0) AS tn, count(*) FILTER (outcome = 0 AND pred = 1) AS fp,
    count(*) FILTER (outcome = 1 AND pred = 0) AS fn, count(*) FILTER (outcome = 1 AND pred = 1) AS tp"""

METRICS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# Round to nine places first so that floating-point error does not mask a tie in half-even rounding.
_ROUND_TEMPLATE = 'round_even(round("{0}" * 10000, 9), 0) / 10000 AS "{0}"'


def roc_auc_sql(score_expr: str, log_sql: str = _CLEAN_FORECAST_LOG) -> str:
    """Build a query that computes each model's ROC AUC using the rank-sum formula."""
    return f"""
    SELECT model, count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
        (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT model, outcome, rank() OVER (PARTITION BY model ORDER BY {score_expr})
            + (count(*) OVER (PARTITION BY model, {score_expr}) - 1) / 2 AS mid_rank
        FROM ({log_sql}) WHERE outcome IS NOT NULL AND {score_expr} IS NOT NULL)
    GROUP BY model"""


FORECAST_METRICS = f"SELECT model, {CONFUSION_COUNTS}, {METRICS} FROM ({EVALUABLE_FORECASTS}) GROUP BY model"

THRESHOLD_SWEEP = f"""
SELECT * REPLACE ({format_each(_ROUND_TEMPLATE, ["accuracy", "precision", "recall", "f1"])})
FROM (
    SELECT model, threshold, {CONFUSION_COUNTS}, {METRICS}
    FROM (
        SELECT * REPLACE ((prob >= threshold)::INTEGER AS pred)
        FROM (SELECT *, unnest([0.5, 0.4, 0.3, 0.2]::DOUBLE[]) AS threshold FROM ({EVALUABLE_FORECASTS})))
    GROUP BY model, threshold)"""

FORECAST_ROC_AUC = roc_auc_sql("coalesce(prob, margin)")

MODEL_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY recall DESC, f1 DESC, roc_auc DESC NULLS LAST, model)::INTEGER AS rank_no,
    rank_no = 1 AS is_best
FROM (
    SELECT model, {format_each(_ROUND_TEMPLATE, ["accuracy", "precision", "recall", "f1", "roc_auc"])}
    FROM ({FORECAST_METRICS}) JOIN ({roc_auc_sql("prob")}) USING (model))"""

PER_CLASS_REPORT = f"""
WITH classes AS (
    SELECT model, class, count(*) FILTER (outcome = class) AS n_actual, count(*) FILTER (pred = class) AS n_predicted,
        count(*) FILTER (outcome = class AND pred = class) AS n_hits,
        coalesce(n_hits / nullif(n_predicted, 0), 0) AS p, coalesce(n_hits / nullif(n_actual, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, avg((outcome = pred)::INTEGER) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({EVALUABLE_FORECASTS}))
    GROUP BY model, class HAVING n_actual + n_predicted > 0)
SELECT model, class::VARCHAR AS report_row, p AS precision, r AS recall, f AS f1, n_actual AS support, accuracy
FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(n_actual)::BIGINT, min(accuracy) FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', {format_each("sum({0} * n_actual) / sum(n_actual)", ["p", "r", "f"])},
    sum(n_actual)::BIGINT, min(accuracy)
FROM classes GROUP BY model"""

MARGIN_RESCALING = f"""
SELECT forecast_id, model,
    (margin - min(margin) OVER own) / (max(margin) OVER own - min(margin) OVER own + 1e-8) AS score,
    (score >= 0.5)::INTEGER AS pred
FROM ({_CLEAN_FORECAST_LOG}) WHERE prob IS NULL AND margin IS NOT NULL WINDOW own AS (PARTITION BY model)"""

FORECAST_ERRORS = f"""
SELECT forecast_id, model, obs_date, station, district, prob, outcome, pred,
    CASE WHEN outcome = pred THEN 'correct' WHEN outcome = 1 THEN 'false_negative'
        ELSE 'false_positive' END AS error_type
FROM ({EVALUABLE_FORECASTS})"""

ERROR_BREAKDOWN = f"""
WITH errors AS ({FORECAST_ERRORS}),
counts AS (
    SELECT model, dimension, group_value,
        {format_each("count(*) FILTER (error_type = '{0}') AS {0}", ["correct", "false_negative", "false_positive"])}
    FROM (
        SELECT model, error_type, 'month' AS dimension, strftime(obs_date, '%m') AS group_value FROM errors
        UNION ALL SELECT model, error_type, 'station', {trim_sql("station")} FROM errors
        UNION ALL SELECT model, error_type, 'district', {trim_sql("district")} FROM errors WHERE district IS NOT NULL)
    GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY model, dimension
    ORDER BY CASE WHEN dimension = 'month' THEN 0 ELSE false_negative END DESC, group_value) AS rank_no
FROM counts"""

FORECAST_CALIBRATION = f"""
SELECT model, least(floor(prob * 10) + 1, 10)::INTEGER AS bin_no, count(*) AS n_forecasts, avg(prob) AS mean_prob,
    avg(outcome) AS positive_rate, avg((prob - outcome) ^ 2) AS brier_score
FROM ({EVALUABLE_FORECASTS}) GROUP BY ALL"""

BEST_THRESHOLDS = f"""
SELECT model, threshold, tn, fp, fn, tp, {METRICS}
FROM (
    SELECT DISTINCT model, prob AS threshold,
        count(*) FILTER (outcome = 1) OVER alerted AS tp, count(*) FILTER (outcome = 0) OVER alerted AS fp,
        count(*) FILTER (outcome = 1) OVER own - tp AS fn, count(*) FILTER (outcome = 0) OVER own - fp AS tn
    FROM ({EVALUABLE_FORECASTS}) WINDOW own AS (PARTITION BY model), alerted AS (PARTITION BY model ORDER BY prob DESC))
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1"""
