"""Tests that approximate jobs stay within their documented error bounds."""

import math
import random

from hazecast.operators import evaluation
from hazecast.plans import feed, forecasts, profiling
from hazecast.plans.feed_sql import VALID_MESSAGES
from hazecast.plans.forecasts_sql import EVALUABLE_FORECASTS
from hazecast.plans.gap_filling_sql import RECORDS
from tests.brute_force import group, non_null_values
from tests.support import area_under_roc, rows, run_sql, table


def test_district_quartiles_are_within_one_percent_rank_error(spark, mixed_dir):
    records_by_district = group(
        run_sql(mixed_dir, f"FROM ({RECORDS}) WHERE district IS NOT NULL").to_pylist(),
        "district",
    )
    expected = {
        (district, name): values
        for (district,), records in records_by_district.items()
        for name in ("daily_mean_aqhi", "rain_mm", "daily_mean_wspd", "daily_mean_temp")
        if (values := sorted(non_null_values(records, name)))
    }
    estimates = rows(profiling.approx_district_quartiles(spark, mixed_dir))
    assert len(estimates) == len(expected)
    for estimate in estimates:
        values = expected[estimate["district"], estimate["column_name"]]
        n = len(values)
        assert estimate["n_values"] == n
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n) + 1, n)
            assert values[min_rank - 1] <= estimate[name] <= values[max_rank - 1]


def test_feed_coverage_is_within_five_percent(spark, sample_dir):
    exact_counts = run_sql(
        sample_dir,
        f"""
        SELECT coalesce(strftime(obs_date, '%Y%m'), 'all') AS yyyymm, count(*) AS n_rows,
            count(DISTINCT station) AS n_stations, count(DISTINCT (station, obs_date)) AS n_station_days,
            count(DISTINCT (station, obs_date, hour_index)) AS n_station_hours
        FROM ({VALID_MESSAGES}) JOIN (SELECT cell_id FROM hourly_cells) USING (cell_id)
        GROUP BY ROLLUP (strftime(obs_date, '%Y%m'))""",
    ).to_pylist()
    estimates = {
        row["yyyymm"]: row for row in rows(feed.approx_feed_coverage(spark, sample_dir))
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["yyyymm"]]
        assert estimate["n_rows"] == expected["n_rows"]
        for name in ("n_stations", "n_station_days", "n_station_hours"):
            assert abs(estimate[name] - expected[name]) <= max(0.05 * expected[name], 2)


def test_monthly_roc_auc_is_within_error_bound(spark, mixed_dir):
    forecast_log = run_sql(
        mixed_dir,
        f"SELECT *, strftime(obs_date, '%Y%m') AS yyyymm FROM ({EVALUABLE_FORECASTS})",
    ).to_pylist()
    rows_by_model_month = group(forecast_log, "model", "yyyymm")
    estimates = rows(forecasts.approx_roc_auc(spark, mixed_dir))
    assert len(estimates) == len(rows_by_model_month)
    for estimate in estimates:
        group_rows = rows_by_model_month[estimate["model"], estimate["yyyymm"]]
        outcomes = non_null_values(group_rows, "outcome")
        assert (estimate["n_positive"], estimate["n_negative"]) == (
            outcomes.count(1),
            outcomes.count(0),
        )
        if len(set(outcomes)) < 2:
            assert estimate["roc_auc"] is None
        else:
            assert (
                abs(
                    estimate["roc_auc"]
                    - area_under_roc(outcomes, non_null_values(group_rows, "prob"))
                )
                <= 0.004
            )


def test_roc_auc_is_within_error_bound_for_tightly_clustered_scores(spark):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.1) for _ in range(120_000)]
    scores = [0.5 + 1e-9 * rng.gauss(label, 1) for label in labels]
    scored_df = table(
        spark,
        "model int, label int, prob double",
        zip([0] * len(labels), labels, scores, strict=True),
    )
    estimate = (
        evaluation.approx_roc_auc(scored_df, ["model"], "label", "prob").first().roc_auc
    )
    assert abs(estimate - area_under_roc(labels, scores)) <= 0.004
