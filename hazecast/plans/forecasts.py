"""Jobs that evaluate the forecasts logged by external services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lpad, when

from hazecast.domain import ALERT_THRESHOLDS, DEFAULT_THRESHOLD
from hazecast.functions.dates import month_text
from hazecast.functions.readings import threshold_flag
from hazecast.functions.text import trimmed
from hazecast.jobs import job
from hazecast.operators import evaluation
from hazecast.operators.dedup import keep_first
from hazecast.operators.ordering import with_rank
from hazecast.sources.inputs import read_table
from hazecast.storage.output import OutputFolder


def filter_evaluable_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Keep the forecasts with a non-null probability and outcome."""
    return forecast_log.filter(col("outcome").isNotNull() & col("prob").isNotNull())


def model_ranking_order() -> list[Column]:
    """Return the sort order for ranking models. Recall comes first because false negatives cost the most."""
    return [desc_nulls_last(name) for name in ("recall", "f1", "roc_auc")]


def with_error_types(scored: DataFrame, label_col: str) -> DataFrame:
    """Add the prediction at the default threshold and its error type (correct, false negative or false positive)."""
    predictions = scored.withColumn("pred", threshold_flag("prob", DEFAULT_THRESHOLD))
    return predictions.withColumn(
        "error_type", evaluation.error_type(label_col, "pred")
    )


def error_dimensions() -> dict[str, Column]:
    """Return the dimensions for error breakdowns: month of year, station and district."""
    month = lpad(F.month("obs_date").cast("string"), 2, "0")
    return {
        "month": month,
        "station": trimmed("station"),
        "district": trimmed("district"),
    }


@job
def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's confusion matrix, accuracy, precision, recall and F1."""
    return _compute_metrics(spark, data_dir, DEFAULT_THRESHOLD).drop("threshold")


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged model at the four alert thresholds."""
    return evaluation.round_metrics(
        _compute_metrics(spark, data_dir, *ALERT_THRESHOLDS)
    )


@job
def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all thresholds for the one that maximises each logged model's F1, taking the highest on ties."""
    curve = evaluation.metrics_at_every_score(
        _read_evaluable_forecasts(spark, data_dir), ["model"], "outcome", "prob"
    )
    return keep_first(curve, ["model"], [desc("f1"), desc("threshold")])


@job
def forecast_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compare each model's probabilities with the observed high-risk rate. Class-balanced models overestimate it."""
    return evaluation.calibration(
        _read_evaluable_forecasts(spark, data_dir), ["model"], "outcome", "prob", bins
    )


@job
def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for both classes of each logged model."""
    return evaluation.classification_report(
        forecast_metrics(spark, data_dir), ["model"]
    )


@job
def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC from its probability, falling back to its margin."""
    forecast_log = read_table(spark, data_dir, "forecast_log").withColumn(
        "score", coalesce("prob", "margin")
    )
    scored = forecast_log.filter(col("outcome").isNotNull() & col("score").isNotNull())
    return evaluation.roc_auc(scored, ["model"], "outcome", "score")


@job
def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC in a single pass, for very large logs."""
    forecasts = _read_evaluable_forecasts(spark, data_dir).withColumn(
        "yyyymm", month_text("obs_date")
    )
    return evaluation.approx_roc_auc(forecasts, ["model", "yyyymm"], "outcome", "prob")


@job
def model_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the logged models by rounded recall, F1 and ROC AUC, and export ``model_ranking``."""
    auc_by_model = evaluation.roc_auc(
        _read_evaluable_forecasts(spark, data_dir), ["model"], "outcome", "prob"
    )
    metrics = (
        forecast_metrics(spark, data_dir)
        .join(auc_by_model, "model")
        .select("model", *evaluation.METRICS, "roc_auc")
    )
    ranked = with_rank(
        evaluation.round_metrics(metrics),
        "rank_no",
        [*model_ranking_order(), "model"],
        data_type="int",
    )
    ranked = ranked.withColumn("is_best", col("rank_no") == 1)
    OutputFolder(spark, output_dir).export("model_ranking", ranked.orderBy("rank_no"))
    return ranked


@job
def margin_rescaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the margins of models without probabilities to [0, 1], and derive predictions from them."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    margins = forecast_log.filter(col("prob").isNull() & col("margin").isNotNull())
    scored = evaluation.with_min_max_scores(margins, ["model"], "margin", "score")
    return scored.select(
        "forecast_id",
        "model",
        "score",
        threshold_flag("score", DEFAULT_THRESHOLD).alias("pred"),
    )


@job
def forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tag each evaluable forecast as correct, false negative or false positive, and write ``forecast_errors``."""
    forecasts = _read_evaluable_forecasts(spark, data_dir).drop("logged_at", "margin")
    return OutputFolder(spark, output_dir).save(
        "forecast_errors", with_error_types(forecasts, "outcome")
    )


@job
def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each model's errors, ranking months in order and stations and districts by most false negatives."""
    errors = with_error_types(_read_evaluable_forecasts(spark, data_dir), "outcome")
    counts = evaluation.error_counts(errors, error_dimensions(), by=["model"])
    false_negatives = when(col("dimension") != "month", col("false_negative"))
    return with_rank(
        counts,
        "rank_no",
        [false_negatives.desc(), "group_value"],
        by=["model", "dimension"],
    )


def _read_evaluable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_evaluable_forecasts(read_table(spark, data_dir, "forecast_log"))


def _compute_metrics(
    spark: SparkSession, data_dir: str, *thresholds: float
) -> DataFrame:
    return evaluation.threshold_metrics(
        _read_evaluable_forecasts(spark, data_dir),
        ["model"],
        "outcome",
        "prob",
        thresholds,
    )
