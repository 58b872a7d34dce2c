"""Jobs that process the monthly reports, from raw files to daily features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    array_sort,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    when,
    zeroifnull,
)

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    DAY_KEY,
    HISTORY_COLUMNS,
    HOUR_COUNT_COLUMNS,
    HOURS_PER_DAY,
    LABEL,
    STUDY_PERIOD,
    TARGET,
    Period,
)
from hazecast.functions.readings import parse_aqhi_columns
from hazecast.jobs import job
from hazecast.operators.columns import with_tag_columns, union_all
from hazecast.operators.distributions import describe, count_values
from hazecast.operators.quality import table_summary
from hazecast.plans.daily import (
    daily_aggregates,
    summarise_daily_completeness,
    aggregate_daily,
    filter_rows_with_target,
    build_sorted_features,
    filter_complete_rows,
    with_features,
)
from hazecast.plans.hourly import MonthlyReports, ingest_log
from hazecast.session import run_concurrently
from hazecast.sources import reports
from hazecast.sources.inputs import read_table
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import checkpoint_eagerly, staged


@job
def report_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each report file's encoding and return it with the decoded size and header line."""
    return reports.describe_encodings(read_table(spark, data_dir, "report_files"))


@job
def report_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot every report file, regardless of file name, into raw cells with their line and column positions.

    Unreadable files produce no cells and are listed in ``quarantine/reports``.
    """
    checked_df = checkpoint_eagerly(
        reports.check_files(read_table(spark, data_dir, "report_files"))
    )
    OutputFolder(spark, output_dir).export(
        "quarantine/reports", checked_df.filter(~col("readable")).drop("readable")
    )
    return reports.read_cells(_open_all_reports(spark, data_dir))


@job
def single_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each file by station-day, without deduplicating, to inspect a delivery before it is merged."""
    cells_df = reports.read_cells(_open_all_reports(spark, data_dir))
    return (
        cells_df.filter(col("obs_date").isNotNull())
        .withColumns(parse_aqhi_columns("aqhi_raw"))
        .groupBy("file_id", *DAY_KEY)
        .agg(count("*").alias("n_cells"), *daily_aggregates())
    )


@job
def report_summary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily maxima that differ from the maximum of their hourly readings."""
    summaries_df = reports.read_summaries(_open_all_reports(spark, data_dir))
    return summaries_df.filter(~col("stated_max").eqNullSafe(col("hourly_max")))


@job
def report_ingest_log(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the file selected for each folder and month, with its encoding and cell count."""
    files_df = read_table(spark, data_dir, "report_files")
    runs_df = reports.read_runs(reports.open_selected_files(files_df, period))
    return ingest_log(runs_df, reports.expected_months(files_df, period))


@job
def missing_report_months(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """List the months for which each folder has no report. Only file names are read."""
    file_names_df = read_table(spark, data_dir, "report_files").select(
        "folder", "file_name"
    )
    months_df = file_names_df.withColumn(
        "yyyymm", explode_outer(reports.months_in_name(period))
    )
    # The collect_set size is bounded by the number of months in the period, regardless of the file count.
    found_months_df = months_df.groupBy("folder").agg(
        collect_set("yyyymm").alias("found")
    )
    missing_months = array_except(reports.month_list(period), "found")
    return found_months_df.select(
        "folder",
        array_size("found").alias("n_found"),
        array_size(missing_months).alias("n_missing"),
        array_join(array_sort(missing_months), ",").alias("missing_months"),
    )


@job
def hourly_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
) -> DataFrame:
    """Convert folders of wide-format monthly reports into one cleaned table of hourly readings.

    Writes ``hourly``, sorted by station, date and hour, and the ingest log. ``10+`` is parsed as
    ``off_scale``, which defaults to null.
    """
    monthly_reports = MonthlyReports(
        read_table(spark, data_dir, "report_files"), period
    )
    output = OutputFolder(spark, output_dir)
    hourly_df, _ = run_concurrently(
        spark,
        lambda: output.save("hourly", monthly_reports.sorted_hourly(off_scale)),
        lambda: monthly_reports.write_findings(output),
    )
    return hourly_df


@job
def daily_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
) -> DataFrame:
    """Build each station-day's maximum, lag and rolling features, and next-day risk label from the reports.

    Exports ``hourly`` and, sorted by station and date, ``daily``, ``model`` (days with a target) and
    ``strict`` (complete days with full history). The size of each table is written to ``reports/tables``.
    Very large exports are gzipped.
    """
    output = OutputFolder(spark, output_dir)
    hourly_df = MonthlyReports(
        read_table(spark, data_dir, "report_files"), period
    ).hourly(off_scale)
    daily_agg_df = staged(
        hourly_df.groupBy(*DAY_KEY).agg(
            count("*").alias("n_hours"), *daily_aggregates()
        )
    )
    n_hours = daily_agg_df.agg(zeroifnull(F.sum("n_hours"))).first()[0]
    daily_df, _ = run_concurrently(
        spark,
        lambda: _export_days(output, daily_agg_df),
        lambda: output.export("hourly", hourly_df, n_hours),
    )
    return daily_df


def _export_days(output: OutputFolder, daily_agg_df: DataFrame) -> DataFrame:
    """Export the daily tables and the table size summary, and return the daily features.

    ``daily_agg_df`` includes a null-date row for each station with undated hours. These rows count only
    towards the size of the hourly table.
    """
    daily_df = checkpoint_eagerly(
        build_sorted_features(daily_agg_df.dropna(subset="obs_date").drop("n_hours"))
    )
    tables = {
        "daily": daily_df,
        "model": filter_rows_with_target(daily_df),
        "strict": filter_complete_rows(daily_df),
    }
    counts_by_table = {
        name: df.select(*DAY_KEY, lit(1).alias("n")) for name, df in tables.items()
    }
    counts_by_table["hourly"] = daily_agg_df.select(*DAY_KEY, col("n_hours").alias("n"))
    counts_df = union_all(
        with_tag_columns(df, table=name) for name, df in counts_by_table.items()
    )
    sizes_df = table_summary(counts_df, "obs_date", "station", weight="n", by=["table"])
    output.write_all(
        exports={"reports/tables": sizes_df, **tables},
        n_rows=dict.fromkeys(tables, daily_agg_df.count()),
    )
    return daily_df


@job
def model_table_profile(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute summary statistics for the target, label and features of the station-days that have a target."""
    hourly_df = MonthlyReports(
        read_table(spark, data_dir, "report_files"), period
    ).hourly()
    columns = (
        TARGET,
        LABEL,
        *DAILY_AQHI_COLUMNS,
        *HOUR_COUNT_COLUMNS,
        *HISTORY_COLUMNS,
    )
    return describe(
        count_values(
            filter_rows_with_target(with_features(aggregate_daily(hourly_df))), columns
        ),
        columns,
    )


@job
def report_hourly_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
) -> DataFrame:
    """Report the hourly table's row count, date range, missing values and complete days, per station and overall.

    Exports the sorted station list, the distribution of station-days by row count and by reading count,
    and the hourly rows of days with no readings.
    """
    hourly_df = MonthlyReports(
        read_table(spark, data_dir, "report_files"), period
    ).hourly(off_scale)
    count_exprs = (
        count("*").alias("rows"),
        count("aqhi").alias("readings"),
        count_if("has_asterisk").alias("starred"),
    )
    daily_counts_df = staged(hourly_df.groupBy(*DAY_KEY).agg(*count_exprs))
    has_date = col("obs_date").isNotNull()
    n_rows = col("rows")
    n_readings = col("readings")
    OutputFolder(spark, output_dir).write_all(
        exports={
            "reports/stations": daily_counts_df.select("station")
            .distinct()
            .orderBy("station"),
            "reports/completeness": summarise_daily_completeness(
                daily_counts_df.filter(has_date)
            ).orderBy("measure", "n_hours"),
            "blank_day_hours": hourly_df.join(
                staged(daily_counts_df.filter(n_readings == 0)),
                list(DAY_KEY),
                "left_semi",
            ),
        }
    )

    def sum_or_zero(column: Column) -> Column:
        return zeroifnull(F.sum(column))

    metrics = (
        sum_or_zero(n_rows).alias("n_rows"),
        count_distinct("station").alias("n_stations"),
        sum_or_zero(n_rows - n_readings).alias("n_missing"),
        sum_or_zero(col("starred")).alias("n_starred"),
        sum_or_zero(when(~has_date, n_rows)).alias("n_undated"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        count_if(has_date).alias("n_days"),
        count_if(has_date & (n_rows == HOURS_PER_DAY)).alias("n_days_24_rows"),
        count_if(has_date & (n_readings == HOURS_PER_DAY)).alias("n_days_24_readings"),
        count_if(has_date & (n_readings == 0)).alias("n_blank_days"),
    )
    per_station_df = with_tag_columns(
        daily_counts_df.groupBy("station").agg(*metrics), scope="station"
    )
    return per_station_df.unionByName(
        with_tag_columns(daily_counts_df.agg(*metrics), scope="all"),
        allowMissingColumns=True,
    )


def _open_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_files(read_table(spark, data_dir, "report_files"))
