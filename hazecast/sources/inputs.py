"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from hazecast.functions.text import null_if_nan
from hazecast.operators.columns import require_columns
from hazecast.session import get_shuffle_partitions
from hazecast.storage.filesystem import compute_fingerprint

_SMALL_SCAN_TASKS = 8
_FILES_PER_TASK = 1000

_WEATHER_SITE_SCHEMA = "entry_no bigint, station_name string, name_zh string, longitude double, latitude double"

SCHEMAS = {
    "report_files": "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz, file_bytes binary",
    "hourly_cells": """
        cell_id bigint, received_at timestamp_ntz, station string, date_text string, hour_text string,
        aqhi_raw string""",
    "air_stations": """
        object_id bigint, station_name string, name_zh string, address string, station_type string,
        longitude string, latitude string, website string""",
    "district_shapes": "feature_no bigint, feature string",
    "rain_stations": f"{_WEATHER_SITE_SCHEMA}, all_year_url string, current_year_url string",
    "wind_stations": f"{_WEATHER_SITE_SCHEMA}, all_year_url string, current_year_url string",
    "temp_stations": f"{_WEATHER_SITE_SCHEMA}, max_url string, mean_url string, min_url string",
    "series_files": "url string, fetched_at timestamp_ntz, body string",
    "weather_sheets": "sheet_id bigint, file_name string, kind string, file_bytes binary",
    "catalogue_files": "catalogue_id bigint, folder string, kind string, file_name string, file_bytes binary",
    "boundary_files": "boundary_id bigint, folder string, file_name string, body string",
    "station_days": """
        row_id bigint, obs_date date, station string, district string, daily_max_aqhi double,
        daily_mean_aqhi double, hourly_count int, starred_hours int, rain_mm double, rain_trace_flag int,
        rain_occurrence_flag int, daily_mean_wspd double, daily_mean_temp double, daily_max_temp double,
        daily_min_temp double, high_risk_next_day int""",
    "forecast_log": """
        forecast_id bigint, logged_at timestamp_ntz, model string, obs_date date, station string,
        district string, prob double, margin double, outcome int""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, normalizing NaN to null."""
    return replace_nan_with_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def check_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the Parquet files are missing a declared column, which would otherwise be read as all null."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, StructType.fromDDL(SCHEMAS[name]).names, name)


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes whenever the files of any of the named tables change."""
    return compute_fingerprint(spark, [table_path(data_dir, name) for name in names])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return (
        df.withColumns({name: null_if_nan(name) for name in double_columns})
        if double_columns
        else df
    )


def repartition_files(files: DataFrame, *key: str, n_files: int = 0) -> DataFrame:
    """Evenly repartition a DataFrame with one row per file before parsing.

    Parsing expands each file a thousandfold, so the partition count is based on cores and ``n_files``
    rather than input size. Subsequent windows and aggregations by ``key`` need no further shuffle.
    """
    return files.repartition(
        max(get_shuffle_partitions(files.sparkSession), n_files // _FILES_PER_TASK),
        *key,
    )


def repartition_small_scan(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a table scan with at most two partitions to parallelize expensive per-row work.

    Larger scans already have enough parallelism and are returned without a shuffle.
    """
    if df.rdd.getNumPartitions() > 2:
        return df
    return df.repartition(
        min(get_shuffle_partitions(df.sparkSession), _SMALL_SCAN_TASKS), *key
    )
