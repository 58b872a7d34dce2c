"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif, rand, spark_partition_id, when

from hazecast.domain import STUDY_PERIOD
from hazecast.operators.imputation import MedianCascade
from hazecast.operators.quality import count_duplicates
from hazecast.operators.spatial import RegionGrid
from hazecast.plans import (
    datasets,
    districts,
    feed,
    forecasts,
    master,
    profiling,
    reports,
    weather,
)
from hazecast.plans.hourly import MonthlyReports
from hazecast.sources.boundaries import read_districts
from hazecast.sources.inputs import read_table, repartition_small_scan
from hazecast.sources.reports import open_selected_files, read_cells
from hazecast.sources.series import WEATHER_KINDS, get_entry_statuses
from tests.odd_rows import make_box_ring, feature
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    table,
    write_tables,
)

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    "job",
    [
        feed.feed_daily_features,
        feed.token_census,
        feed.feed_summary,
        districts.air_station_districts,
        weather.series_lines,
        profiling.correlation_matrix,
        forecasts.forecast_roc_auc,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, mixed_dir, job
):
    plan = get_executed_plan(job(spark, mixed_dir))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC)", plan)


def test_duplicate_hours_are_dropped_before_shuffle(spark, mixed_dir):
    plan = get_executed_plan(feed.feed_daily_features(spark, mixed_dir))
    assert re.search(
        r"Exchange hashpartitioning\(station\S* obs_date\S* hour_index.*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_all_history_features_share_one_window(spark, mixed_dir):
    assert (
        len(
            re.findall(
                r"Window \[(?:lag|count)",
                get_executed_plan(datasets.history_features(spark, mixed_dir)),
            )
        )
        == 1
    )


def test_reports_are_shuffled_once_when_file_names_cannot_be_broadcast(
    spark, mixed_dir
):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        plan = get_executed_plan(
            read_cells(
                open_selected_files(
                    read_table(spark, mixed_dir, "report_files"), STUDY_PERIOD
                )
            )
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "file_id",
        "file_id",
        "folder",
    ]
    assert plan.index("ShuffledHashJoin") < plan.index("Exchange")


def test_only_conflicting_cells_are_shuffled(spark, mixed_dir):
    plan = get_executed_plan(
        MonthlyReports(
            read_table(spark, mixed_dir, "report_files"), STUDY_PERIOD
        ).hourly()
    )
    operators = re.findall(r"LeftAnti|Exchange hashpartitioning|Partial|LeftSemi", plan)
    assert operators == [
        "LeftAnti",
        *["Exchange hashpartitioning", "Partial"] * 2,
        "LeftSemi",
    ]


def test_all_series_kinds_share_one_scan_and_lines_are_not_shuffled(spark, mixed_dir):
    plan = get_executed_plan(
        get_entry_statuses(weather.load_lines(spark, mixed_dir, WEATHER_KINDS))
    )
    assert plan.count("ReadSchema: struct<url:string,body:string>") == 1
    assert plan.index("posexplode") < plan.index("Exchange")


def test_unreferenced_series_are_filtered_before_shuffle(spark, mixed_dir):
    plan = get_executed_plan(weather.load_lines(spark, mixed_dir, WEATHER_KINDS[:1]))
    assert re.search(
        r"Exchange hashpartitioning\(url.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_partition_size_stays_bounded_as_catalogue_grows(spark, tmp_path):
    n_thousands = 3 * spark.sparkContext.defaultParallelism
    entries = [
        {"entry_no": i, "all_year_url": f"series {i}"}
        for i in range(1000 * n_thousands)
    ]
    lines_df = weather.load_lines(
        spark, write_tables(tmp_path, rain_stations=entries), WEATHER_KINDS[:1]
    )
    partition_sizes = [
        count for _, count in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(entries) and max(partition_sizes) < 1500


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    assert "Exchange" in get_executed_plan(
        repartition_small_scan(spark.range(9, numPartitions=2))
    )
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(spark.range(9, numPartitions=3))
    )


def test_parsing_codegen_stays_under_jit_method_size_limit(spark, mixed_dir, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        weather.load_lines(spark, mixed_dir, WEATHER_KINDS).explain("codegen")
        feed.feed_daily_features(spark, mixed_dir).explain("codegen")
        reports.single_report_rollup(spark, mixed_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_missing_report_months_does_not_read_file_contents(spark, mixed_dir):
    assert "ReadSchema: struct<folder:string,file_name:string>" in get_executed_plan(
        reports.missing_report_months(spark, mixed_dir)
    )


def test_only_master_rows_with_duplicate_keys_are_compared_on_all_columns(spark):
    duplicates = (
        [(None, None, "Quay", 1.0)] * 2
        + [(None, None, "Quay", 2.0)]
        + [("Harbour", None, "Quay", None)] * 2
    )
    unique_rows = [("Harbour", None, f"Site {i}", 1.0) for i in range(50)]
    days_df = table(
        spark,
        "district string, obs_date date, station string, rain_mm double",
        duplicates + unique_rows,
    )
    counts_df = master.count_duplicate_rows(days_df)
    assert_same_rows(
        counts_df,
        count_duplicates(
            days_df, {"whole_row": days_df.columns, "key": days_df.columns[:3]}
        ),
    )
    assert spark.read.parquet(*counts_df.inputFiles()).count() == len(duplicates)


def test_skewed_district_is_split_when_medians_cannot_be_broadcast(spark):
    district = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("district")
    df = spark.range(60_000, numPartitions=8).select(
        "id", district, nullif(col("id") % 7 * 1.0, lit(0)).alias("x")
    )
    with session_settings(spark, LARGE_CLUSTER_CONF):
        assert "skew=true" in get_executed_plan(
            MedianCascade.fit(df, ["x"], [["district"]]).fill(df)
        )


def test_all_median_levels_are_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(600).selectExpr(
        "id % 5 AS district", "id % 12 AS month", "double(nullif(id % 7, 0)) AS x"
    )
    MedianCascade.fit(
        df.mapInArrow(count_rows, df.schema),
        ["x"],
        [["district", "month"], ["month"], []],
    )
    assert rows_read.value == 600


def test_skewed_grid_cell_is_split_when_polygons_cannot_be_broadcast(spark):
    polygons_df = table(
        spark,
        "feature_no bigint, feature string",
        [(x, feature("x", [make_box_ring(x, 0, x + 1, 1)])) for x in range(90)],
    )
    # Skew the join: a third of the points fall in the southernmost grid cell of the first square.
    x = when(col("id") % 3 == 0, 0).otherwise(col("id") % 89) + rand(1)
    points_df = spark.range(60_000, numPartitions=8).select(
        "id", x.alias("x"), (rand(2) / 4).alias("y")
    )
    with session_settings(spark, LARGE_CLUSTER_CONF):
        assert "skew=true" in get_executed_plan(
            RegionGrid(read_districts(polygons_df)).matches(points_df, ["id"], "x", "y")
        )
