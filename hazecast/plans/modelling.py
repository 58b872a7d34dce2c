"""Jobs that train, compare and explain the next-day risk classifiers.

Training requires both classes in the training split, and model comparison requires both in the test split.
Otherwise the jobs return an empty DataFrame. ``categorical`` lists the predictors to one-hot encode.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit

from hazecast.domain import (
    ALERT_THRESHOLDS,
    CATEGORICAL_PREDICTORS,
    DEFAULT_THRESHOLD,
    LABEL,
    SPLIT_DATE,
)
from hazecast.functions.readings import threshold_flag
from hazecast.jobs import job
from hazecast.models import lineup
from hazecast.models.encoding import FeatureEncoder, filter_split
from hazecast.models.lineup import (
    BALANCED_FOREST,
    BALANCED_LOGISTIC,
    MODEL_CANDIDATES,
    ModelCandidate,
    RiskModel,
)
from hazecast.models.logistic import LogisticModel
from hazecast.models.store import ModelStore, SavedModel
from hazecast.models.training import (
    DEFAULT_SETTINGS,
    TrainingSettings,
    TrainingSet,
    class_sizes,
)
from hazecast.models.trees import TreeModel
from hazecast.operators import evaluation
from hazecast.operators.columns import empty_table
from hazecast.operators.ordering import top_rows, with_rank
from hazecast.operators.quality import compute_value_shares
from hazecast.plans.datasets import read_dataset
from hazecast.plans.forecasts import (
    model_ranking_order,
    error_dimensions,
    with_error_types,
)
from hazecast.session import run_concurrently
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

TOP_IMPORTANCES = 20
TOP_COEFFICIENTS = 15
TUNED_MODELS = (BALANCED_FOREST, BALANCED_LOGISTIC)

_METRICS_SCHEMA = """
    n_test bigint, n_positive bigint, tn bigint, fp bigint, fn bigint, tp bigint,
    accuracy double, precision double, recall double, f1 double, roc_auc double"""
_SCHEMAS = {
    "scores": f"weighting string, row_id bigint, split string, {LABEL} int, prob double, pred int",
    "thresholds": f"model string, threshold double, {_METRICS_SCHEMA}",
    "comparison": f"model string, threshold double, n_train bigint, {_METRICS_SCHEMA}, rank_no int",
    "importances": "feature string, importance double, rank_no int, in_top boolean",
    "coefficients": "feature string, coefficient double, rank_no int, in_top boolean, in_bottom boolean",
    "errors": f"""
        row_id bigint, obs_date date, month int, station string, district string, {LABEL} int,
        prob double, pred int, error_type string""",
}


def measure(
    scored: DataFrame,
    candidates: Sequence[ModelCandidate],
    thresholds: Sequence[float] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Compute rounded metrics for each model and threshold from persisted test scores."""
    scores = lineup.unpivot_scores(scored, candidates)
    threshold_metrics = evaluation.threshold_metrics(
        scores, ["model"], LABEL, "prob", thresholds
    )
    metrics = evaluation.round_metrics(
        threshold_metrics.join(
            evaluation.roc_auc(scores, ["model"], LABEL, "prob"), "model"
        )
    )
    n_test = (col("n_positive") + col("n_negative")).alias("n_test")
    metric_columns = (
        "n_positive",
        *evaluation.CONFUSION_COLUMNS,
        *evaluation.METRICS,
        "roc_auc",
    )
    return metrics.select("model", "threshold", n_test, *metric_columns)


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add ``rank_no`` to the six models' metrics at one threshold, breaking ties by ``MODEL_CANDIDATES`` order."""
    return top_rows(
        metrics, [*model_ranking_order(), _lineup_position()], len(MODEL_CANDIDATES)
    )


def _lineup_position() -> Column:
    return array_position(
        lit([candidate.name for candidate in MODEL_CANDIDATES]), col("model")
    )


def rank_importances(forest: TreeModel) -> DataFrame:
    """Rank features by descending random forest importance."""
    ranked = _rank_features(forest.importances(), "importance")
    return ranked.withColumn("in_top", col("rank_no") <= TOP_IMPORTANCES)


def rank_coefficients(model: LogisticModel) -> DataFrame:
    """Rank features by descending coefficient, from the most risk-increasing to the most risk-reducing."""
    rank_no = col("rank_no")
    n_features = model.encoder.n_features
    rank_flags = {
        "in_top": rank_no <= TOP_COEFFICIENTS,
        "in_bottom": rank_no > n_features - TOP_COEFFICIENTS,
    }
    return _rank_features(model.coefficients(), "coefficient").withColumns(rank_flags)


def _rank_features(features: DataFrame, weight_column: str) -> DataFrame:
    return with_rank(
        features, "rank_no", [desc(weight_column), "feature"], data_type="int"
    )


def write_errors(output: OutputFolder, scored: DataFrame) -> DataFrame:
    """Write the test rows with ``prob`` and error type, and export error counts overall and by group."""
    errors = output.save("forest_errors", with_error_types(scored, LABEL))
    output.write_all(
        exports={
            "reports/error_types": compute_value_shares(errors, ["error_type"]),
            "reports/errors_by_group": evaluation.error_counts(
                errors, error_dimensions()
            ),
        }
    )
    return errors


def run_experiment(
    output: OutputFolder,
    dataset: DataFrame,
    encoder: FeatureEncoder,
    settings: TrainingSettings,
) -> DataFrame:
    """Compare the six models on a persisted dataset, write all reports and return the ranking.

    Each model is fitted, saved and applied to the test split once. All downstream tables are derived
    from the persisted ``test_scores``, so a resumed run does not retrain.
    """
    spark, store = output.spark, ModelStore(output)
    if not output.is_finished(
        "test_scores", "forest_importances", "logistic_coefficients"
    ):
        test_has_both_classes = len(class_sizes(filter_split(dataset, "test"))) == 2
        training = (
            TrainingSet.prepare(dataset, encoder=encoder)
            if test_has_both_classes
            else None
        )
        if training is None:
            return empty_table(spark, _SCHEMAS["comparison"])
        models = lineup.fit_all(
            training, lineup.with_settings(MODEL_CANDIDATES, settings)
        )
        test = filter_split(dataset, "test")
        run_concurrently(
            spark,
            partial(
                output.save,
                "test_scores",
                partial(lineup.score_all, test, training.encoder, models),
            ),
            partial(_save_and_explain, output, store, models),
        )

    scored = output.read("test_scores")
    forest_scored = scored.select(
        *dataset.columns, col(BALANCED_FOREST.column).alias("prob")
    )
    ranking, _ = run_concurrently(
        spark,
        lambda: _write_comparison(
            output, scored, n_train=filter_split(dataset, "train").count()
        ),
        lambda: write_errors(output, forest_scored),
    )
    best_name = output.read("reports/best_model").first().model
    store.mark_best(
        next(candidate for candidate in MODEL_CANDIDATES if candidate.name == best_name)
    )
    return ranking


def _save_and_explain(
    output: OutputFolder, store: ModelStore, models: Mapping[ModelCandidate, RiskModel]
) -> None:
    """Save the models, then export feature importances and coefficients.

    The exports are written last, so their presence tells a resumed run that all models were saved.
    """
    run_concurrently(
        output.spark,
        *(
            partial(store.save, SavedModel(*item, DEFAULT_THRESHOLD))
            for item in models.items()
        ),
    )
    output.write_all(
        exports={
            "forest_importances": lambda: rank_importances(
                models[BALANCED_FOREST]
            ).orderBy("rank_no"),
            "logistic_coefficients": lambda: rank_coefficients(
                models[BALANCED_LOGISTIC]
            ).orderBy("rank_no"),
        }
    )


def _write_comparison(
    output: OutputFolder, scored: DataFrame, n_train: int
) -> DataFrame:
    metrics = output.save("measurements", lambda: measure(scored, MODEL_CANDIDATES))
    metric_columns = (
        lit(n_train).cast("bigint").alias("n_train"),
        *metrics.drop("model", "threshold").columns,
    )
    comparison = metrics.filter(col("threshold") == DEFAULT_THRESHOLD).select(
        "model", "threshold", *metric_columns
    )
    ranking = rank_models(comparison)
    tuning_metrics = metrics.filter(
        col("model").isin([candidate.name for candidate in TUNED_MODELS])
    )
    output.write_all(
        exports={
            "comparison": comparison.orderBy(_lineup_position()),
            "comparison_ranked": ranking,
            "threshold_tuning": tuning_metrics.orderBy("model", desc("threshold")),
            "reports/best_model": ranking.filter(col("rank_no") == 1),
            "reports/per_class": evaluation.classification_report(
                comparison, ["model"]
            ),
        }
    )
    return ranking


@job
def risk_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train six classifiers, rank them on the test split, tune thresholds and run error analysis."""
    dataset = read_dataset(spark, data_dir, split_date)
    return run_experiment(
        OutputFolder(spark, output_dir),
        dataset,
        FeatureEncoder.fit(dataset, categorical),
        settings,
    )


@job
def logistic_scores(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train unweighted and class-balanced logistic regression models, and score both splits."""
    candidates = lineup.with_settings((lineup.LOGISTIC, BALANCED_LOGISTIC), settings)
    return _score_weighting_variants(
        read_dataset(spark, data_dir, split_date), candidates
    )


@job
def tree_scores(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train unweighted and class-balanced decision trees, and score both splits."""
    candidates = lineup.with_settings((lineup.TREE, lineup.BALANCED_TREE), settings)
    return _score_weighting_variants(
        read_dataset(spark, data_dir, split_date), candidates
    )


@job
def forest_scores(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train unweighted and class-balanced random forests, and score both splits."""
    candidates = lineup.with_settings((lineup.FOREST, BALANCED_FOREST), settings)
    return _score_weighting_variants(
        read_dataset(spark, data_dir, split_date), candidates, categorical
    )


def _score_weighting_variants(
    dataset: DataFrame,
    candidates: Sequence[ModelCandidate],
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
) -> DataFrame:
    training = TrainingSet.prepare(dataset, categorical)
    if training is None:
        return empty_table(dataset.sparkSession, _SCHEMAS["scores"])
    scored = lineup.score_all(
        dataset, training.encoder, lineup.fit_all(training, candidates)
    )
    prediction = threshold_flag("prob", DEFAULT_THRESHOLD).alias("pred")
    return lineup.unpivot_scores(scored, candidates).select(
        "weighting", "row_id", "split", LABEL, "prob", prediction
    )


@job
def threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the balanced random forest and logistic regression at each alert threshold."""
    dataset = read_dataset(spark, data_dir, split_date)
    test = filter_split(dataset, "test")
    training = (
        TrainingSet.prepare(dataset, categorical)
        if len(class_sizes(test)) == 2
        else None
    )
    if training is None:
        return empty_table(spark, _SCHEMAS["thresholds"])
    scored = lineup.score_all(
        test,
        training.encoder,
        lineup.fit_all(training, lineup.with_settings(TUNED_MODELS, settings)),
    )
    metrics = measure(
        staged(scored.select(LABEL, *(candidate.column for candidate in TUNED_MODELS))),
        TUNED_MODELS,
    )
    output = OutputFolder(spark, output_dir)
    output.export("threshold_tuning", metrics.orderBy("model", desc("threshold")))
    return output.read("threshold_tuning")


@job
def forest_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank and export the feature importances of the balanced random forest."""
    training = TrainingSet.prepare(
        read_dataset(spark, data_dir, split_date), categorical
    )
    if training is None:
        return empty_table(spark, _SCHEMAS["importances"])
    ranked = rank_importances(
        TreeModel.fit_forest(training, balanced=True, settings=settings)
    )
    OutputFolder(spark, output_dir).export(
        "forest_importances", ranked.orderBy("rank_no")
    )
    return ranked


@job
def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    split_date: date = SPLIT_DATE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank features by their coefficient in the balanced logistic regression."""
    training = TrainingSet.prepare(read_dataset(spark, data_dir, split_date))
    if training is None:
        return empty_table(spark, _SCHEMAS["coefficients"])
    return rank_coefficients(
        LogisticModel.fit(training, balanced=True, settings=settings)
    )


@job
def forest_error_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tag each test prediction of the balanced random forest as correct, a false negative or a false positive."""
    dataset = read_dataset(spark, data_dir, split_date)
    training = TrainingSet.prepare(dataset, categorical)
    if training is None:
        return empty_table(spark, _SCHEMAS["errors"])
    scored = TreeModel.fit_forest(training, balanced=True, settings=settings).score(
        filter_split(dataset, "test")
    )
    errors = write_errors(OutputFolder(spark, output_dir), scored)
    return errors.select(
        "row_id",
        "obs_date",
        "month",
        "station",
        "district",
        LABEL,
        "prob",
        "pred",
        "error_type",
    )
