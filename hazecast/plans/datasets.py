"""Jobs that build training and test sets from daily records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from hazecast.domain import (
    DAY_KEY,
    HIGH_RISK_INDEX,
    HISTORY_COLUMNS,
    LABEL,
    NUMERIC_PREDICTORS,
    SPLIT_DATE,
)
from hazecast.functions.dates import calendar_features
from hazecast.jobs import job
from hazecast.models.encoding import (
    SPLITS,
    FeatureEncoder,
    category_levels,
    filter_split,
)
from hazecast.models.training import balanced_weight, class_sizes
from hazecast.operators.dedup import keep_first
from hazecast.operators.evaluation import roc_auc, threshold_metrics
from hazecast.operators.imputation import MedianCascade
from hazecast.plans.daily import has_full_history, with_history_features
from hazecast.plans.gap_filling import impute_weather, fit_weather_medians, assign_split
from hazecast.sources.records import filter_labelled, read_records
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import leaves_only_result, staged

DATASET_COLUMNS = (
    "split",
    "obs_date",
    "station",
    "district",
    LABEL,
    *NUMERIC_PREDICTORS,
)


def build_history(records_df: DataFrame) -> DataFrame:
    """Deduplicate station-days, keeping the lowest ``row_id``, and add history and calendar features."""
    valid_df = records_df.filter(
        col("station").isNotNull() & col("obs_date").isNotNull()
    )
    return with_history_features(keep_first(valid_df, DAY_KEY, ["row_id"])).withColumns(
        calendar_features("obs_date")
    )


def model_rows(history_df: DataFrame, split_date: date) -> DataFrame:
    """Keep the labelled station-days that have all history features, and assign each a ``split``."""
    return (
        filter_labelled(history_df)
        .filter(has_full_history())
        .withColumn("split", assign_split("obs_date", split_date))
    )


def build_dataset(
    records_df: DataFrame, split_date: date, medians: MedianCascade | None = None
) -> DataFrame:
    """Return the label and predictors of every usable station-day.

    Missing weather values are imputed with ``medians``, fitted on all labelled records by default.
    History features are computed on the full-width records to avoid joining them back to the weather.
    """
    return build_dataset_from_history(
        build_history(records_df),
        split_date,
        medians or fit_weather_medians(filter_labelled(records_df)),
    )


def build_dataset_from_history(
    history_df: DataFrame, split_date: date, medians: MedianCascade
) -> DataFrame:
    """Build the dataset from the output of ``build_history``, for jobs that reuse that output."""
    return impute_weather(model_rows(history_df, split_date), medians).select(
        "row_id", *DATASET_COLUMNS
    )


@leaves_only_result
def read_dataset(spark: SparkSession, data_dir: str, split_date: date) -> DataFrame:
    """Build the dataset from the daily records and materialise it, since training reads it many times."""
    return build_dataset(read_records(spark, data_dir), split_date)


def summarise_splits(dataset: DataFrame) -> DataFrame:
    """Return the size, date range and positive (high-risk) rate of each split."""
    return dataset.groupBy("split").agg(
        count("*").alias("n_rows"),
        count_distinct("station").alias("n_stations"),
        F.sum(LABEL).alias("n_positive"),
        avg(LABEL).alias("positive_rate"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def build_split_tables(
    dataset: DataFrame,
    encoder: FeatureEncoder,
    key: Sequence[str],
    long_form: bool = False,
) -> dict[str, DataFrame]:
    """Build an encoded table for each split, plus separate predictor and label tables joinable on ``key``.

    Predictors are encoded as sparse vectors, and ``feature_slots`` names the vector indices for both
    splits. With ``long_form`` there is one row per ``feature`` and ``value`` instead, omitting zeros.
    """
    vectors_df = None if long_form else encoder.with_vectors(dataset)

    def encode_split(split: str, *keep_cols: str) -> DataFrame:
        if long_form:
            return encoder.long_features(filter_split(dataset, split), keep_cols)
        return filter_split(vectors_df, split).select(*keep_cols, "features")

    tables = {"feature_slots": encoder.feature_slots()}
    for split in SPLITS:
        tables |= {
            f"{split}_encoded": encode_split(
                split, *dict.fromkeys([*key, "obs_date"]), LABEL
            ),
            f"{split}_predictors": encode_split(split, *key),
            f"{split}_labels": filter_split(dataset, split).select(*key, LABEL),
        }
    return tables


def write_splits(
    output: OutputFolder,
    dataset: DataFrame,
    encoder: FeatureEncoder,
    key: Sequence[str],
    long_form: bool = False,
) -> None:
    """Write the raw splits, the tables from ``build_split_tables`` and the split summary report."""
    raw_tables = {f"{split}_raw": filter_split(dataset, split) for split in SPLITS}
    output.write_all(
        raw_tables | build_split_tables(dataset, encoder, key, long_form),
        {"reports/splits": summarise_splits(dataset)},
    )


@job
def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag, rolling mean and weekday features for the stations that report daily records."""
    daily_max_df = read_records(spark, data_dir).select(
        "row_id", *DAY_KEY, "daily_max_aqhi"
    )
    return build_history(daily_max_df).select(
        *daily_max_df.columns, *HISTORY_COLUMNS, "day_of_week", "is_weekend"
    )


@job
def model_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    long_form: bool = False,
) -> DataFrame:
    """Select the predictors, drop rows with incomplete history, split by date and write all datasets."""
    output = OutputFolder(spark, output_dir)
    dataset = output.save(
        "dataset", build_dataset(read_records(spark, data_dir), split_date)
    )
    write_splits(output, dataset, FeatureEncoder.fit(dataset), ["row_id"], long_form)
    return dataset


@job
def split_summary(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Summarise the chronological train/test split: size, date range and high-risk rate of each set."""
    return summarise_splits(_load_split_membership(spark, data_dir, split_date))


@job
def persistence_baseline(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Evaluate the persistence baseline, which uses today's maximum as tomorrow's forecast, on each split."""
    splits_df = _load_split_membership(spark, data_dir, split_date).filter(
        col("daily_max_aqhi").isNotNull()
    )
    eval_args = (
        staged(splits_df.select("split", LABEL, "daily_max_aqhi")),
        ["split"],
        LABEL,
        "daily_max_aqhi",
    )
    metrics_df = threshold_metrics(*eval_args, [HIGH_RISK_INDEX]).drop("threshold")
    return metrics_df.join(roc_auc(*eval_args).select("split", "roc_auc"), "split")


@job
def one_hot_levels(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """List the district and station levels in both splits, and which of them get a one-hot feature."""
    return category_levels(_load_split_membership(spark, data_dir, split_date))


@job
def balanced_weights(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Add balanced class weights to the training rows, so the rare high-risk class has equal total weight."""
    train_df = staged(
        filter_split(
            _load_split_membership(spark, data_dir, split_date), "train"
        ).select("row_id", LABEL)
    )
    return train_df.withColumn("weight", balanced_weight(class_sizes(train_df)))


@job
def feature_matrix(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return the classifier input: imputed numeric features and the names of the active one-hot features."""
    dataset = read_dataset(spark, data_dir, split_date)
    encoder = FeatureEncoder.fit(dataset)
    matrix_df = encoder.look_up(
        dataset.withColumns(encoder.numeric_features()), "feature"
    )
    return matrix_df.drop("obs_date", "station", "district")


def _load_split_membership(
    spark: SparkSession, data_dir: str, split_date: date
) -> DataFrame:
    """Load the dataset's rows without the weather columns, which do not affect split assignment."""
    records_df = read_records(spark, data_dir).select(
        "row_id", *DAY_KEY, "district", "daily_max_aqhi", LABEL
    )
    return model_rows(build_history(records_df), split_date)
