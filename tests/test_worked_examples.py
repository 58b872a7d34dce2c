"""Tests that run jobs on small synthetic inputs and compare them with hand-computed results."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from hazecast.domain import LABEL, SPLIT_DATE
from hazecast.plans import datasets, feed, forecasts, gap_filling, profiling
from tests.odd_rows import NOON, make_message
from tests.support import write_tables

# (station, month, probability, outcome): two true positives, one false negative, one false positive, one true negative.
LABELED_FORECASTS = [
    ("Quay", 1, 0.9, 1),
    ("Quay", 1, 0.5, 1),
    (" Ridge", 2, 0.3, 1),
    ("Ridge", 2, 0.6, 0),
    ("Quay", 2, 0.1, 0),
]


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    labeled_rows = [
        {
            "model": "A",
            "station": station,
            "obs_date": date(2025, month, 1),
            "prob": prob,
            "outcome": outcome,
        }
        for station, month, prob, outcome in LABELED_FORECASTS
    ]
    margin_rows = [{"model": "B", "margin": margin} for margin in (-2.0, 0.0, 6.0)] + [
        {"model": "C", "margin": 5.0}
    ]
    log_rows = [
        {"forecast_id": i, **forecast}
        for i, forecast in enumerate(labeled_rows + margin_rows)
    ]
    return write_tables(tmp_path_factory.mktemp("log"), forecast_log=log_rows)


def write_station_days(data_dir, *days: dict) -> str:
    defaults = {
        "station": "Quay",
        "district": "Harbour",
        "obs_date": date(2025, 1, 1),
        LABEL: 0,
    }
    return write_tables(
        data_dir,
        station_days=[{"row_id": i, **defaults, **day} for i, day in enumerate(days)],
    )


def test_per_class_report(spark, log_dir):
    report = {
        row.report_row: row[2:]
        for row in forecasts.per_class_report(spark, log_dir).collect()
    }
    assert report == {
        "0": approx((1 / 2, 1 / 2, 1 / 2, 2, 0.6)),
        "1": approx((2 / 3, 2 / 3, 2 / 3, 3, 0.6)),
        "macro avg": approx((7 / 12, 7 / 12, 7 / 12, 5, 0.6)),
        "weighted avg": approx((0.6, 0.6, 0.6, 5, 0.6)),
    }


def test_best_thresholds(spark, log_dir):
    (best,) = forecasts.best_thresholds(spark, log_dir).collect()
    assert (best.threshold, best.tn, best.fp, best.fn, best.tp, best.f1) == approx(
        (0.3, 1, 1, 0, 3, 6 / 7)
    )


def test_forecast_calibration(spark, log_dir):
    bins = sorted(
        row[1:]
        for row in forecasts.forecast_calibration(spark, log_dir, bins=2).collect()
    )
    assert bins == [
        approx((1, 2, 0.2, 0.5, 0.25)),
        approx((2, 3, 2 / 3, 2 / 3, (0.01 + 0.25 + 0.36) / 3)),
    ]


def test_margin_rescaling(spark, log_dir):
    scores = forecasts.margin_rescaling(spark, log_dir).orderBy("forecast_id").collect()
    assert [row.score for row in scores] == approx([0, 0.25, 1, 0])
    assert [row.pred for row in scores] == [0, 0, 1, 0]


def test_error_breakdown(spark, log_dir):
    assert sorted(
        row[1:] for row in forecasts.error_breakdown(spark, log_dir).collect()
    ) == [
        ("month", "01", 2, 0, 0, 1),
        ("month", "02", 1, 1, 1, 2),
        ("station", "Quay", 3, 0, 0, 2),
        ("station", "Ridge", 0, 1, 1, 1),
    ]


def test_box_stats(spark, tmp_path):
    data_dir = write_station_days(
        tmp_path,
        *({"rain_mm": amount} for amount in (0.0, 10.0, 11.0, 12.0, 13.0, 40.0)),
    )
    (stats,) = profiling.box_stats(spark, data_dir).collect()
    assert (
        stats.q1,
        stats.median,
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
    ) == (10.25, 11.5, 12.75, 10, 13)
    assert (stats.n_values, stats.n_low_outliers, stats.n_high_outliers) == (6, 1, 1)


def test_imputation_backtest(spark, tmp_path):
    train_rows = ({"daily_mean_wspd": speed} for speed in (10.0, 14.0))
    test_rows = (
        {"daily_mean_wspd": speed, "obs_date": date(2026, 1, 1)}
        for speed in (9.0, 16.0, None)
    )
    (errors,) = gap_filling.imputation_backtest(
        spark, write_station_days(tmp_path, *train_rows, *test_rows)
    ).collect()
    assert errors[1:] == approx((2, -0.5, 3.5, math.sqrt(12.5)))


def test_persistence_baseline(spark, tmp_path):
    series = [(3.0, 0)] * 14 + [(8.0, 1), (7.0, 0), (4.0, 1), (4.0, 0), (2.0, 0)]
    days = (
        {
            "obs_date": SPLIT_DATE + timedelta(days=i - 14),
            "daily_max_aqhi": max_aqhi,
            LABEL: label,
        }
        for i, (max_aqhi, label) in enumerate(series)
    )
    (metrics,) = datasets.persistence_baseline(
        spark, write_station_days(tmp_path, *days)
    ).collect()
    assert (
        metrics.split,
        metrics.tn,
        metrics.fp,
        metrics.fn,
        metrics.tp,
        metrics.roc_auc,
    ) == ("test", 2, 1, 1, 1, 4.5 / 6)


def test_off_scale_impact(spark, tmp_path):
    readings = [
        ("01", "1", "4"),
        ("01", "2", "6"),
        ("01", "3", "10+"),
        ("02", "1", "9"),
        ("02", "2", "10+*"),
        ("03", "1", "5"),
    ]
    cells = [
        make_message(i, NOON, "Quay", f"2025-01-{day}", *rest)
        for i, (day, *rest) in enumerate(readings)
    ]
    days_df = feed.off_scale_impact(
        spark, write_tables(tmp_path, hourly_cells=cells)
    ).orderBy("obs_date")
    metrics_df = days_df.select(
        "off_scale_hours", "daily_mean_aqhi", "mean_if_counted", "high_risk_hidden"
    )
    assert metrics_df.collect() == [(1, 5, 7, True), (1, 9, 10, False)]
