"""Data profiling and quality audit jobs for the raw daily records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    HOUR_COUNT_COLUMNS,
    LABEL,
    WEATHER_MEASURES,
)
from hazecast.jobs import job
from hazecast.operators import association, distributions, quality
from hazecast.operators.columns import with_tag_columns, trim_columns, union_all
from hazecast.operators.ordering import top_and_bottom, with_rank
from hazecast.sources.inputs import read_table, repartition_small_scan
from hazecast.sources.records import filter_labelled, read_records

DAILY_MEASURES = (*DAILY_AQHI_COLUMNS, *HOUR_COUNT_COLUMNS, *WEATHER_MEASURES)


def summarise_stations(records: DataFrame) -> DataFrame:
    """Compute row count, high-risk rate and mean AQHI per station, ranked by count and by risk."""
    mean_columns = {
        "avg_daily_max_aqhi": "daily_max_aqhi",
        "avg_daily_mean_aqhi": "daily_mean_aqhi",
    }
    return _with_ranks(_summarise_risk(records, "station", mean_columns), "station")


def summarise_districts(records: DataFrame) -> DataFrame:
    """Compute row count, high-risk rate and mean weather per district, ranked by count and by risk."""
    mean_columns = {
        "avg_rain_mm": "rain_mm",
        "avg_wind": "daily_mean_wspd",
        "avg_temp": "daily_mean_temp",
    }
    return _with_ranks(_summarise_risk(records, "district", mean_columns), "district")


def summarise_months(records: DataFrame) -> DataFrame:
    """Compute row count, high-risk rate and mean AQHI, rain and temperature per calendar month."""
    mean_columns = {
        "avg_daily_mean_aqhi": "daily_mean_aqhi",
        "avg_rain_mm": "rain_mm",
        "avg_temp": "daily_mean_temp",
    }
    return _summarise_risk(records, "month", mean_columns)


def _summarise_risk(
    records: DataFrame, group_key: str, mean_columns: dict[str, str]
) -> DataFrame:
    grouped = (
        filter_labelled(records).filter(col(group_key).isNotNull()).groupBy(group_key)
    )
    averages = (avg(column).alias(name) for name, column in mean_columns.items())
    return grouped.agg(
        F.count("*").alias("n_obs"), avg(LABEL).alias("positive_rate"), *averages
    )


def _with_ranks(summary: DataFrame, group_key: str) -> DataFrame:
    ranked_by_size = with_rank(summary, "size_rank", [desc("n_obs"), group_key])
    return with_rank(ranked_by_size, "risk_rank", [desc("positive_rate"), group_key])


@job
def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row count, high-risk rate and mean AQHI per station, ranked by count and by risk."""
    return summarise_stations(read_records(spark, data_dir))


@job
def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row count, high-risk rate and mean weather per district, ranked by count and by risk."""
    return summarise_districts(read_records(spark, data_dir))


@job
def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk, AQHI, rain and temperature per calendar month across all years to show seasonality."""
    return summarise_months(read_records(spark, data_dir))


@job
def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their number of records with a null district, to diagnose the district join."""
    unmatched = read_records(spark, data_dir).filter(
        col("district").isNull() & col("station").isNotNull()
    )
    counts = unmatched.groupBy("station").agg(F.count("*").alias("n_rows"))
    return with_rank(counts, "rank_no", [desc("n_rows"), "station"])


@job
def weather_gaps_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain, wind and temperature null rates per district, to diagnose the weather join."""
    by_district = (
        read_records(spark, data_dir)
        .filter(col("district").isNotNull())
        .groupBy("district")
    )
    return by_district.agg(
        F.count("*").alias("n_rows"),
        quality.null_rate("rain_mm").alias("rain_null_rate"),
        quality.null_rate("daily_mean_wspd").alias("wind_null_rate"),
        quality.null_rate("daily_mean_temp").alias("temp_null_rate"),
    )


@job
def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate keys in the daily records."""
    records = read_records(spark, data_dir).drop("row_id", "month")
    checks = {
        "whole_row": records.columns,
        "date_district_station": ["obs_date", "district", "station"],
        "date_district": ["obs_date", "district"],
    }
    return quality.count_duplicates(records, checks)


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null count of each column in the daily records, most nulls first."""
    return quality.profile_nulls(read_table(spark, data_dir, "station_days"))


@job
def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked value counts and shares for the label, district and station columns."""
    shares = quality.compute_value_shares(
        read_records(spark, data_dir), [LABEL, "district", "station"], [LABEL]
    )
    return with_rank(
        shares,
        "rank_no",
        [desc("n_rows"), asc_nulls_last("value_text")],
        by=["column_name"],
    )


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each daily measure."""
    value_counts = distributions.count_values(
        read_records(spark, data_dir), DAILY_MEASURES
    )
    return distributions.describe(value_counts, DAILY_MEASURES)


@job
def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, distinct count and mode for each string column in the daily records and air stations."""

    def describe_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        return with_tag_columns(
            quality.describe_text(trim_columns(df, *string_columns), string_columns),
            table_name=table_name,
        )

    return union_all(map(describe_table, ("station_days", "air_stations")))


@job
def identical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric columns with identical values, so that redundant ones can be dropped."""
    records = repartition_small_scan(
        read_table(spark, data_dir, "station_days"), "row_id"
    )
    return association.compare_column_equality(
        records, [name for name, dtype in records.dtypes if dtype in ("int", "double")]
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the daily measures and the label."""
    records = repartition_small_scan(
        read_table(spark, data_dir, "station_days"), "row_id"
    )
    return association.correlation_matrix(records, [LABEL, *DAILY_MEASURES])


@job
def histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram for each daily measure."""
    return distributions.histogram(
        distributions.count_values(read_records(spark, data_dir), DAILY_MEASURES), bins
    )


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's quartiles, whiskers and outliers, grouped by the next-day risk label."""
    records = filter_labelled(read_records(spark, data_dir))
    value_counts = distributions.count_values(
        records, (*DAILY_AQHI_COLUMNS, *WEATHER_MEASURES), by=[LABEL]
    )
    return distributions.box_stats(value_counts, by=[LABEL])


@job
def extreme_station_days(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """List the station-days with the highest and lowest mean AQHI."""
    station_days = read_records(spark, data_dir).select(
        "row_id", "station", "obs_date", "daily_mean_aqhi"
    )
    return top_and_bottom(station_days, "daily_mean_aqhi", "row_id", count).select(
        "side", "rank_no", *station_days.columns
    )


@job
def approx_district_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate AQHI and weather quartiles per district, for when exact quartiles are too expensive."""
    records_with_district = read_records(spark, data_dir).filter(
        col("district").isNotNull()
    )
    measures = ["daily_mean_aqhi", "rain_mm", "daily_mean_wspd", "daily_mean_temp"]
    return distributions.approx_quartiles(
        records_with_district, measures, by=["district"]
    )
