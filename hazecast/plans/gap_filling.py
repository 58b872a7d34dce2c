"""Jobs that flag and impute missing weather values in daily records."""

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, struct, when

from hazecast.domain import (
    LABEL,
    MISSING_FLAGS,
    RAIN_COLUMNS,
    SPLIT_DATE,
    TEMPERATURE_COLUMNS,
    WIND_COLUMNS,
)
from hazecast.jobs import job
from hazecast.operators.columns import with_tag_columns
from hazecast.operators.distributions import unpivot_values
from hazecast.operators.imputation import MedianCascade, with_missing_flags
from hazecast.operators.quality import profile_nulls, compute_value_shares
from hazecast.operators.quantiles import exact_medians
from hazecast.sources.records import filter_labelled, read_records
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

MEDIAN_IMPUTED_COLUMNS = (*WIND_COLUMNS, *TEMPERATURE_COLUMNS)
# Impute with the district-month median, falling back to the monthly median and then the global median.
MEDIAN_GROUPINGS = (("district", "month"), ("month",), ())


def assign_split(date_col: str, split_date: date) -> Column:
    """Return ``train`` before the split date, ``test`` on or after it, and null for a null date."""
    return when(col(date_col) < split_date, "train").when(
        col(date_col) >= split_date, "test"
    )


def fit_weather_medians(records: DataFrame) -> MedianCascade:
    """Fit the medians used to impute wind and temperature."""
    return MedianCascade.fit(records, MEDIAN_IMPUTED_COLUMNS, MEDIAN_GROUPINGS)


def impute_weather(records: DataFrame, medians: MedianCascade) -> DataFrame:
    """Flag missing weather values, then impute rain with zero and the rest with medians."""
    return medians.fill(
        with_missing_flags(records, MISSING_FLAGS).fillna(0, subset=list(RAIN_COLUMNS))
    )


def build_model_ready(records: DataFrame) -> DataFrame:
    """Return the labelled records, imputed with medians fitted on those same records."""
    labelled = filter_labelled(records)
    return impute_weather(labelled, fit_weather_medians(labelled))


def compute_missing_flag_rates(flagged: DataFrame) -> DataFrame:
    """Compute the share of rows with each missing flag set, per district and overall."""
    rates = (
        count("*").alias("n_rows"),
        *(avg(flag).alias(flag.replace("_flag", "_rate")) for flag in MISSING_FLAGS),
    )
    per_district = with_tag_columns(
        flagged.dropna(subset="district").groupBy("district").agg(*rates),
        scope="district",
    )
    return per_district.unionByName(
        with_tag_columns(flagged.agg(*rates), scope="all"), allowMissingColumns=True
    )


def label_rate_by_flag(flagged: DataFrame) -> DataFrame:
    """Compute the row count and high-risk rate for each value of each missing flag."""
    flags = flagged.unpivot([LABEL], list(MISSING_FLAGS), "flag", "flag_value")
    return flags.groupBy("flag", "flag_value").agg(
        count("*").alias("n_rows"), avg(LABEL).alias("positive_rate")
    )


def export_model_ready(output: OutputFolder, ready: DataFrame) -> None:
    """Export the table as CSV, with reports on its remaining nulls, label shares and missing-flag rates."""
    output.write_all(
        exports={
            "model_ready_csv": ready,
            "reports/model_ready_nulls": lambda: profile_nulls(ready),
            "reports/label_shares": lambda: compute_value_shares(ready, [LABEL]),
            "reports/missing_flag_rates": lambda: compute_missing_flag_rates(ready),
        },
        n_rows={"model_ready_csv": ready.count()},
    )


@job
def model_ready_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag missing weather values in all labelled records and impute them with zeros and medians."""
    output = OutputFolder(spark, output_dir)
    ready = output.save("model_ready", build_model_ready(read_records(spark, data_dir)))
    export_model_ready(output, ready)
    return ready


@job
def train_only_imputation(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Impute wind and temperature with medians from the training period only, to avoid test data leakage."""
    records = filter_labelled(read_records(spark, data_dir)).filter(
        col("obs_date").isNotNull()
    )
    medians = fit_weather_medians(records.filter(col("obs_date") < split_date))
    return medians.fill(records).select(
        "row_id",
        assign_split("obs_date", split_date).alias("split"),
        *MEDIAN_IMPUTED_COLUMNS
    )


@job
def imputation_backtest(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Measure the imputation error of training-period medians against the weather observed in the test period."""
    records = filter_labelled(read_records(spark, data_dir))
    medians = fit_weather_medians(records.filter(col("obs_date") < split_date))
    masked = records.filter(col("obs_date") >= split_date).withColumns(
        {
            "observed": struct(*MEDIAN_IMPUTED_COLUMNS),
            **dict.fromkeys(MEDIAN_IMPUTED_COLUMNS, lit(None).cast("double")),
        }
    )
    errors = medians.fill(masked).withColumns(
        {name: col(name) - col("observed")[name] for name in MEDIAN_IMPUTED_COLUMNS}
    )
    return (
        unpivot_values(errors, MEDIAN_IMPUTED_COLUMNS)
        .groupBy("column_name")
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("bias"),
            avg(F.abs("value")).alias("mean_abs_error"),
            sqrt(avg(F.pow("value", 2))).alias("rms_error"),
        )
    )


@job
def district_month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the median wind speed and temperature for its district and month."""
    keys = ["district", "month"]
    median_aliases = {
        "daily_mean_wspd": "wind_median",
        "daily_mean_temp": "temp_median",
    }
    records = read_records(spark, data_dir)
    medians = staged(
        exact_medians(
            records.dropna(subset=keys), list(median_aliases), keys
        ).withColumnsRenamed(median_aliases)
    )
    return records.join(medians, keys, "left").select(
        "row_id", *keys, *chain.from_iterable(median_aliases.items())
    )


@job
def missing_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of labelled records that need weather imputation, overall and per district."""
    return compute_missing_flag_rates(
        with_missing_flags(
            filter_labelled(read_records(spark, data_dir)), MISSING_FLAGS
        )
    )


@job
def risk_by_missing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether days with missing weather have a different high-risk rate."""
    return label_rate_by_flag(
        with_missing_flags(
            filter_labelled(read_records(spark, data_dir)), MISSING_FLAGS
        )
    )
