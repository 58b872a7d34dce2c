"""Streaming jobs for station-day risk scoring and forecast performance monitoring."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hazecast.domain import DAY_KEY, DEFAULT_THRESHOLD, SPLIT_DATE
from hazecast.functions.dates import month_text
from hazecast.functions.readings import threshold_flag
from hazecast.jobs import job
from hazecast.models.encoding import filter_split
from hazecast.models.logistic import LogisticModel
from hazecast.models.training import TrainingSet
from hazecast.operators.columns import empty_table
from hazecast.operators.dedup import replace_by_key
from hazecast.operators.evaluation import confusion_counts, with_metrics
from hazecast.plans.datasets import read_dataset
from hazecast.plans.forecasts import filter_evaluable_forecasts
from hazecast.sources.inputs import fingerprint
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import checkpoint_eagerly
from hazecast.streaming.inbox import (
    FILES_PER_BATCH,
    build_append_writer,
    run_available_now,
    build_merge_writer,
    read_appended,
    replay_rows,
    replay_table,
)

SCORES_SCHEMA = "row_id bigint, station string, obs_date date, prob double, pred int"


def build_monitor_writer(
    forecast_log: DataFrame, output: OutputFolder
) -> DataStreamWriter:
    """Build a writer that upserts each model's monthly confusion counts and metrics into ``monthly_scores``.

    The state is only four counters per model and month, so it can stay in Spark's state store indefinitely.
    """
    monthly_groups = filter_evaluable_forecasts(forecast_log).groupBy(
        "model", month_text("obs_date").alias("yyyymm")
    )
    scores = with_metrics(
        monthly_groups.agg(*confusion_counts("outcome", "prob", DEFAULT_THRESHOLD))
    ).drop("accuracy", "f1")
    table = output.partitioned_table("monthly_scores", "yyyymm")

    def merge(updates: DataFrame) -> None:
        table.upsert(
            checkpoint_eagerly(updates),
            partial(replace_by_key, keys=["model", "yyyymm"]),
        )

    return build_merge_writer(output, "monthly_scores", scores, merge)


def build_scoring_writer(
    features: DataFrame, output: OutputFolder, model: LogisticModel
) -> DataStreamWriter:
    """Build a writer that scores incoming feature rows and appends to ``risk_scores``. The model is not retrained."""
    scores = model.score(features).select(
        "row_id",
        *DAY_KEY,
        "prob",
        threshold_flag("prob", DEFAULT_THRESHOLD).alias("pred"),
    )
    return build_append_writer(output, "risk_scores", scores)


@job
def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the forecast log into each model's monthly confusion counts, precision and recall."""
    output = OutputFolder(spark, output_dir)
    run_available_now(
        build_monitor_writer(
            replay_table(
                output, data_dir, "forecast_log", "logged_at", files_per_batch
            ),
            output,
        )
    )
    return output.read("monthly_scores")


@job
def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Fit and save the class-balanced logistic model, then use it to score the test split as a stream.

    A restart reuses the saved model, so all scores in an output folder come from the same model.
    """
    output = OutputFolder(spark, output_dir)
    dataset = read_dataset(spark, data_dir, split_date)
    model_table = output.table("model/classifier")
    if model_table.last_commit() is None:
        training_set = TrainingSet.prepare(dataset)
        if training_set is None:
            return empty_table(spark, SCORES_SCHEMA)
        model_table.replace(LogisticModel.fit(training_set, balanced=True).to_table())
    input_fingerprint = f"{split_date} {fingerprint(spark, data_dir, 'station_days')}"
    test_stream = replay_rows(
        output, "model_rows", filter_split(dataset, "test"), "row_id", input_fingerprint
    )
    run_available_now(
        build_scoring_writer(
            test_stream, output, LogisticModel.from_table(model_table.read())
        )
    )
    return read_appended(output, "risk_scores", SCORES_SCHEMA)
