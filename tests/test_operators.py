"""Tests for the generic operators against hand-computed results and NumPy."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from hazecast.operators import association, distributions, evaluation, quantiles
from hazecast.operators.columns import (
    MissingColumnsError,
    require_columns,
    strip_column_names,
)
from hazecast.operators.dedup import (
    keep_first_with_aggregates,
    keep_first,
    replace_by_key,
)
from hazecast.operators.imputation import MedianCascade
from hazecast.operators.ordering import top_and_bottom, with_rank, with_running_totals
from hazecast.operators.spatial import RegionGrid
from hazecast.operators.timeseries import (
    find_date_gaps,
    forward_fill,
    with_lags,
    with_rolling_means,
)
from hazecast.sources.boundaries import read_districts
from tests.brute_force import polygon_contains
from tests.odd_rows import make_box_ring, feature
from tests.support import session_settings, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
GROUPINGS = (("district", "month"), ("month",), ())


@pytest.fixture(params=["buffered", "by rank"])
def either_quantile_method(request, spark, monkeypatch):
    if request.param == "by rank":
        monkeypatch.setattr(quantiles, "MAX_BUFFERED_VALUES", 0)
    with session_settings(spark, NO_COALESCE_CONF):
        yield


def column(df, name, order_by):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def test_require_columns_reports_all_missing_columns(spark):
    padded_df = table(spark, "a int, b int", [(1, 2)]).toDF(
        "\N{BYTE ORDER MARK} a.b ", "c\t"
    )
    assert require_columns(
        strip_column_names(padded_df), ["c", "a.b"], "padded"
    ).collect() == [(2, 1)]
    with pytest.raises(MissingColumnsError, match="padded lacks the columns x, y"):
        require_columns(padded_df, ["x", "y"], "padded")


def test_deduplication_keeps_entire_first_row_including_nulls(spark):
    df = table(
        spark,
        "key string, seq int, value int",
        [("a", 2, 5), ("a", 1, None), (None, 4, 1), (None, 3, 2)],
    )
    assert set(keep_first(df, ["key"], ["seq"]).collect()) == {
        ("a", 1, None),
        (None, 3, 2),
    }
    with_max_df = keep_first_with_aggregates(df, ["key"], ["seq"], F.max("value"))
    assert set(with_max_df.collect()) == {("a", 1, None, 5), (None, 3, 2, 2)}


def test_replace_by_key_upserts_rows(spark):
    existing_df, updates_df = (
        table(spark, "key int, value int", rows)
        for rows in ([(1, 1), (2, 2)], [(2, None), (3, 3)])
    )
    assert set(replace_by_key(existing_df, updates_df, ["key"]).collect()) == {
        (1, 1),
        (2, None),
        (3, 3),
    }


def test_forward_fill_stays_within_partition(spark):
    df = table(
        spark,
        "file int, line int, text string",
        [(1, 1, "a"), (1, 2, None), (2, 3, None), (2, 4, "b")],
    )
    assert column(forward_fill(df, "text", ["file"], "line"), "text", "line") == [
        "a",
        "a",
        None,
        "b",
    ]


def test_rolling_mean_requires_full_window_of_non_null_values(spark):
    df = table(
        spark,
        "s int, day int, x double",
        [(0, day, x) for day, x in enumerate([1, 2, 3, 4, None, 6, 7, 8, 9])],
    )
    means = column(with_rolling_means(df, "x", "s", "day", {"mean": 3}), "mean", "day")
    assert means == [None, None, None, 2, 3, None, None, None, 7]


def test_lags_span_detected_date_gaps_unless_by_calendar(spark):
    df = table(
        spark,
        "s int, day date, x int",
        [(0, date(2023, 2, 28), 4), (0, date(2023, 4, 1), 8)],
    )
    assert column(with_lags(df, "x", "s", "day", {"lag": 1}), "lag", "day") == [None, 4]
    assert column(
        with_lags(df, "x", "s", "day", {"lag": 1}, by_calendar=True), "lag", "day"
    ) == [None, None]
    assert find_date_gaps(df, "s", "day").collect() == [
        (0, date(2023, 2, 28), date(2023, 4, 1), 31)
    ]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_ranks_and_running_totals_are_correct_across_partitions(spark, n_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), row_no, rng.randint(0, 9))
        for row_no in range(600)
    ]
    df = table(spark, "key string, no int, amount int", rows).repartition(n_partitions)
    with session_settings(spark, NO_COALESCE_CONF):
        totals = column(
            with_running_totals(df, {"total": col("amount")}, [desc("no")], ["key"]),
            "total",
            "no",
        )
        ranks = column(with_rank(df, "rank", [desc("amount"), "no"]), "no", "rank")
    for (key, row_no, _), sums in zip(rows, totals, strict=True):
        assert sums.so_far == sum(
            amount for other_key, _, amount in rows[row_no:] if other_key == key
        )
        assert sums.total == sum(
            amount for other_key, _, amount in rows if other_key == key
        )
    assert ranks == [
        row_no for _, row_no, _ in sorted(rows, key=lambda row: (-row[2], row[1]))
    ]


def test_top_and_bottom_overlap_for_small_input(spark):
    extremes = top_and_bottom(
        table(spark, "no int, x double", [(1, 5), (2, 5), (3, None)]), "x", "no", 20
    )
    assert set(extremes.select("side", "rank_no", "no").collect()) == {
        (side, row_no, row_no) for side in ("top", "bottom") for row_no in (1, 2)
    }


@pytest.mark.parametrize("by", [["key"], []])
def test_exact_quantiles_match_numpy(spark, either_quantile_method, by):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "a", None]),
            rng.choice([1.5, rng.gauss(0, 9)]),
            rng.randint(0, 3),
        )
        for _ in range(400)
    ]
    df = table(spark, "key string, x double, n bigint", [*rows, ("empty", None, 1)])
    probabilities = [0.0, 0.25, 0.5, 1.0]
    result = quantiles.exact_quantiles(
        df, ["x"], probabilities, by, weights={"x": "n"}
    ).collect()
    assert len(result) == (3 if by else 1)
    for row in result:
        group_values = [
            x for key, x, n in rows if not by or key == row.key for _ in range(n)
        ]
        assert row.x == (
            pytest.approx(np.quantile(group_values, probabilities))
            if group_values
            else None
        )


def test_median_cascade_includes_values_imputed_at_earlier_levels(
    spark, either_quantile_method
):
    # Computing each level's median independently would impute 10 for district C.
    rows = [
        ("A", 1, 1),
        ("A", 1, None),
        ("A", 1, None),
        ("B", 1, 10),
        ("B", 1, 20),
        ("C", 1, None),
        ("C", 2, None),
    ]
    df = table(
        spark,
        "no int, district string, month int, x double",
        [(row_no, *row) for row_no, row in enumerate(rows)],
    )
    cascade = MedianCascade.fit(df, ["x"], GROUPINGS)
    restored = MedianCascade.from_table(cascade.to_table(), ["x"], GROUPINGS)
    assert (
        column(cascade.fill(df), "x", "no")
        == column(restored.fill(df), "x", "no")
        == [1, 1, 1, 10, 20, 1, 1]
    )


def test_median_cascade_leaves_all_null_column_null_and_requires_nested_groupings(
    spark,
):
    df = table(
        spark,
        "district string, month int, x double",
        [("A", 1, None), (None, None, None)],
    )
    assert (
        MedianCascade.fit(df, ["x"], GROUPINGS).fill(df).filter("x IS NULL").count()
        == 2
    )
    with pytest.raises(ValueError, match="not a subset"):
        MedianCascade.fit(df, ["x"], [["month"], ["district"]])


def test_point_in_polygon_join_matches_exact_reference(spark):
    concave_ring = [[0, 0], [8, 0], [8, 6], [6, 2], [4, 6], [2, 2], [0, 6], [0, 0]]
    regions = [
        [[make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 2, 2)]],
        [[concave_ring]],
        [
            [make_box_ring(-3, -3, -1, -1)],
            [make_box_ring(1.4, 1.4, 1.6, 1.6)],
            [make_box_ring(-2, -2, 0.25, 0.25)],
        ],
        [[make_box_ring(-170, -80, 170, 3)]],
        [[make_box_ring(2.9999, 2.9999, 3.0001, 3.0001)]],
    ]
    shapes = table(
        spark,
        "feature_no bigint, feature string",
        [(index, feature("x", *polygons)) for index, polygons in enumerate(regions)],
    )
    grid_points = [(x / 2, y / 2) for x in range(-8, 18) for y in range(-8, 14)]
    points = table(
        spark,
        "no int, x double, y double",
        [
            (point_no, *point)
            for point_no, point in enumerate([*grid_points, (None, 1)])
        ],
    )
    located = RegionGrid(read_districts(shapes)).locate(points, ["no"], "x", "y")

    expected = [(len(grid_points), None)]
    for point_no, point in enumerate(grid_points):
        matches = [
            index
            for index, polygons in enumerate(regions)
            if any(polygon_contains(polygon, *point) for polygon in polygons)
        ]
        expected += [(point_no, index) for index in matches or [None]]
    assert sorted(map(tuple, located.select("no", "index_right").collect())) == sorted(
        expected
    )


def test_statistics_handle_constant_and_all_null_columns(spark):
    df = table(
        spark, "flat double, void double, x double", [(0.1, None, x) for x in range(7)]
    )
    value_counts = distributions.count_values(df, df.columns)
    stats = {
        row.column_name: row
        for row in distributions.describe(value_counts, df.columns).collect()
    }
    assert (stats["flat"].mean, stats["flat"].stddev) == (0.1, 0)
    assert stats["void"] == ("void", 0, *[None] * 7)

    bins = (
        distributions.histogram(value_counts, bins=2)
        .filter("column_name != 'x'")
        .orderBy("bin_no")
        .collect()
    )
    assert [row[1:] for row in bins] == [
        pytest.approx((1, -0.4, 0.1, 0)),
        pytest.approx((2, 0.1, 0.6, 7)),
    ]
    non_null_correlations = (
        association.correlation_matrix(df, df.columns).dropna().collect()
    )
    assert non_null_correlations == [("x", "x", 7, pytest.approx(1))]


def test_metrics_match_hand_computed_values(spark):
    scores = [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.4), (1, 0.2), (0, 0.1)]
    scored = table(
        spark, "model string, label int, prob double", [("m", *row) for row in scores]
    )
    metrics = evaluation.threshold_metrics(
        scored, ["model"], "label", "prob", [0.5]
    ).first()
    assert metrics[2:] == pytest.approx((2, 1, 1, 2, *[2 / 3] * 4))
    assert evaluation.roc_auc(
        scored, ["model"], "label", "prob"
    ).first().roc_auc == pytest.approx(13 / 18)


def test_metrics_are_rounded_half_to_even(spark):
    counts = table(
        spark,
        "tn int, fp int, fn int, tp int",
        [(3028, 1013, 82, 143), (0, 31, 0, 1), (5, 0, 0, 0)],
    )
    metrics = (
        evaluation.round_metrics(evaluation.with_metrics(counts))
        .select(*evaluation.METRICS)
        .collect()
    )
    assert metrics == [
        (0.7433, 0.1237, 0.6356, 0.2071),
        (0.0312, 0.0312, 1, 0.0606),
        (1, 0, 0, 0),
    ]
