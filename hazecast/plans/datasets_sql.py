"""DuckDB SQL reference queries for the jobs in ``datasets``."""

from hazecast.domain import LABEL, NUMERIC_PREDICTORS
from hazecast.plans.forecasts_sql import CONFUSION_COUNTS, METRICS, roc_auc_sql
from hazecast.plans.gap_filling_sql import MODEL_READY_TABLE, RECORDS, SPLIT
from hazecast.plans.terms_sql import HISTORY_WINDOWS, WEEKDAY_FEATURES, format_each

HISTORY_FEATURES = f"""
SELECT row_id, station, obs_date, daily_max_aqhi, {HISTORY_WINDOWS}, {WEEKDAY_FEATURES}
FROM (
    SELECT * FROM ({RECORDS}) WHERE station IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY station, obs_date))"""

MODEL_DATASETS = f"""
SELECT row_id, {SPLIT}, obs_date, station, district, {LABEL}, {", ".join(NUMERIC_PREDICTORS)}
FROM ({MODEL_READY_TABLE})
JOIN (SELECT * EXCLUDE (station, obs_date, daily_max_aqhi) FROM ({HISTORY_FEATURES})) USING (row_id)
WHERE COLUMNS('^(lag|rolling)') IS NOT NULL"""

SPLIT_SUMMARY = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT station) AS n_stations, count(*) FILTER ({LABEL} = 1) AS n_positive,
    n_positive / n_rows AS positive_rate, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM ({MODEL_DATASETS}) GROUP BY split"""

_LEVELS = """
SELECT predictor, level,
    CASE WHEN n_train = 0 THEN 'unseen'
        WHEN level = min(level) FILTER (n_train > 0) OVER (PARTITION BY predictor) THEN 'baseline'
        ELSE 'indicator' END AS status,
    CASE WHEN status = 'indicator' THEN predictor || '_' || level END AS feature, n_train, n_test
FROM (
    SELECT predictor, level, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM dataset UNPIVOT (level FOR predictor IN (district, station)) GROUP BY ALL)"""

ONE_HOT_LEVELS = f"WITH dataset AS ({MODEL_DATASETS}) {_LEVELS}"

FEATURE_MATRIX = f"""
WITH dataset AS ({MODEL_DATASETS}), levels AS ({_LEVELS})
SELECT row_id, split, {LABEL},
    {format_each("coalesce({0}::DOUBLE, median({0}::DOUBLE) FILTER (split = 'train') OVER (), 0) AS {0}", NUMERIC_PREDICTORS)},
    districts.feature AS district_feature, stations.feature AS station_feature
FROM dataset
LEFT JOIN levels AS districts ON districts.predictor = 'district' AND districts.level = district
LEFT JOIN levels AS stations ON stations.predictor = 'station' AND stations.level = station"""

BALANCED_WEIGHTS = f"""
SELECT row_id, {LABEL},
    count(*) OVER () / (count(DISTINCT {LABEL}) OVER () * count(*) OVER (PARTITION BY {LABEL})) AS weight
FROM ({MODEL_DATASETS}) WHERE split = 'train'"""

PERSISTENCE_BASELINE = f"""
WITH forecasts AS (
    SELECT split AS model, {LABEL} AS outcome, daily_max_aqhi, (daily_max_aqhi >= 7)::INTEGER AS pred
    FROM ({MODEL_DATASETS}) WHERE daily_max_aqhi IS NOT NULL)
SELECT model AS split, * EXCLUDE (model, n_positive, n_negative)
FROM (SELECT model, {CONFUSION_COUNTS}, {METRICS} FROM forecasts GROUP BY model)
JOIN ({roc_auc_sql("daily_max_aqhi", "FROM forecasts")}) USING (model)"""
