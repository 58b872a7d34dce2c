"""Model selection jobs that compare classifiers and persist the best one."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from hazecast.domain import DAY_KEY, DEFAULT_THRESHOLD, LABEL, SPLIT_DATE
from hazecast.functions.readings import threshold_flag
from hazecast.jobs import job
from hazecast.models import lineup
from hazecast.models.encoding import FeatureEncoder, filter_split
from hazecast.models.lineup import (
    BALANCED_FOREST,
    BALANCED_LOGISTIC,
    BALANCED_TREE,
    MODEL_CANDIDATES,
    ModelCandidate,
    RiskModel,
)
from hazecast.models.store import ModelStore, SavedModel
from hazecast.models.training import (
    DEFAULT_SETTINGS,
    TrainingSettings,
    TrainingSet,
    class_sizes,
)
from hazecast.operators import evaluation
from hazecast.operators.columns import empty_table
from hazecast.operators.ordering import top_rows
from hazecast.plans.datasets import read_dataset
from hazecast.plans.forecasts import model_ranking_order
from hazecast.plans.modelling import measure, rank_models
from hazecast.session import run_concurrently
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

FITTING_PERCENT = 80

_MERITS = ("recall", "f1", "roc_auc")
_SCORES_SCHEMA = f"""
    model string, row_id bigint, station string, obs_date date, {LABEL} int,
    fitted_prob double, prob double, pred int, is_best boolean"""
_SEARCH_SCHEMA = """
    family string, setting double, n_fit bigint, n_valid bigint, n_positive bigint,
    tn bigint, fp bigint, fn bigint, tp bigint, recall double, f1 double, roc_auc double, rank_no int,
    test_recall double, test_f1 double, test_roc_auc double"""


@job
def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Save the six classifiers, mark the best one, and score the test split with the reloaded models.

    ``fitted_prob`` comes from the in-memory model, and ``prob`` from the model reloaded from storage.
    """
    dataset = read_dataset(spark, data_dir, split_date)
    test = filter_split(dataset, "test")
    training = TrainingSet.prepare(dataset) if len(class_sizes(test)) == 2 else None
    if training is None:
        return empty_table(spark, _SCORES_SCHEMA)
    output = OutputFolder(spark, output_dir)
    store = ModelStore(output)
    fitted = lineup.fit_all(training, lineup.with_settings(MODEL_CANDIDATES, settings))

    def save_and_reload(candidate: ModelCandidate) -> RiskModel:
        store.save(SavedModel(candidate, fitted[candidate], threshold))
        return store.load(candidate.key).model

    loaded = run_concurrently(
        spark, *(partial(save_and_reload, candidate) for candidate in fitted)
    )
    fitted_by_column = {
        f"fitted_{candidate.column}": model for candidate, model in fitted.items()
    }
    df = lineup.with_model_scores(test, training.encoder, fitted_by_column)
    df = lineup.score_all(
        df, loaded[-1].encoder, dict(zip(fitted, loaded, strict=True))
    )
    scored = staged(
        df.select(
            "row_id",
            *DAY_KEY,
            LABEL,
            *fitted_by_column,
            *(candidate.column for candidate in fitted),
        )
    )
    best_name = (
        rank_models(measure(scored, MODEL_CANDIDATES, [threshold]))
        .filter(col("rank_no") == 1)
        .first()
        .model
    )
    store.mark_best(
        next(candidate for candidate in fitted if candidate.name == best_name)
    )

    fitted_probs = (
        when(col("model") == candidate.name, col(f"fitted_{candidate.column}"))
        for candidate in fitted
    )
    scores = lineup.unpivot_scores(scored, MODEL_CANDIDATES).select(
        "model",
        "row_id",
        *DAY_KEY,
        LABEL,
        coalesce(*fitted_probs).alias("fitted_prob"),
        "prob",
        threshold_flag("prob", threshold).alias("pred"),
        (col("model") == best_name).alias("is_best"),
    )
    return output.save("saved_model_scores", scores)


@job
def model_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    inverse_penalties: Sequence[float] = (0.01, 1.0),
    depths: Sequence[int] = (5, 8),
    settings: TrainingSettings = DEFAULT_SETTINGS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run a grid search over the class-balanced models, then refit, save and test the best one.

    The last 20% of training dates form the validation set. Test labels are not used to rank candidates.
    """
    dataset = read_dataset(spark, data_dir, split_date)
    train = filter_split(dataset, "train")
    test = filter_split(dataset, "test")
    train_subset, validation = _split_by_dates(train)
    if any(
        len(sizes) < 2 for sizes in map(class_sizes, (train_subset, validation, test))
    ):
        return empty_table(spark, _SEARCH_SCHEMA)

    search_space = {
        "logistic": (BALANCED_LOGISTIC, "inverse_penalty", inverse_penalties),
        "tree": (BALANCED_TREE, "tree_depth", depths),
        "forest": (BALANCED_FOREST, "forest_depth", depths),
    }
    grid = {
        (family, float(value)): replace(
            candidate, settings=replace(settings, **{param_name: value})
        )
        for family, (candidate, param_name, values) in search_space.items()
        for value in values
    }
    encoder = FeatureEncoder.fit(dataset)
    training = TrainingSet.prepare(train_subset, encoder=encoder)
    models = lineup.fit_each(training, list(grid.values()))
    validation_metrics = _evaluate_models(
        validation, encoder, dict(zip(grid, models, strict=True)), threshold
    )
    ranked = staged(
        top_rows(validation_metrics, [*model_ranking_order(), "listed_no"], len(grid))
    )

    is_best = col("rank_no") == 1
    best_key = tuple(ranked.filter(is_best).select("family", "setting").first())
    best_model = grid[best_key].fit(TrainingSet.prepare(dataset, encoder=encoder))
    output = OutputFolder(spark, output_dir)
    store = ModelStore(output)
    store.save(SavedModel(grid[best_key], best_model, threshold))
    store.mark_best(grid[best_key])
    test_metrics = _evaluate_models(
        test, encoder, {best_key: best_model}, threshold
    ).first()

    report = ranked.select(
        "family",
        "setting",
        lit(training.n_rows).cast("bigint").alias("n_fit"),
        (col("n_positive") + col("n_negative")).alias("n_valid"),
        "n_positive",
        *evaluation.CONFUSION_COLUMNS,
        *_MERITS,
        "rank_no",
        *(when(is_best, test_metrics[name]).alias(f"test_{name}") for name in _MERITS),
    )
    output.export("ranked_candidates", report.orderBy("rank_no"))
    return output.read("ranked_candidates")


def _split_by_dates(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into the earliest ``FITTING_PERCENT`` percent of distinct dates and a validation set of the rest."""
    dates = train.select("obs_date").distinct()
    cutoff_row = (
        dates.orderBy("obs_date").offset(dates.count() * FITTING_PERCENT // 100).first()
    )
    is_before_cutoff = col("obs_date") < (
        cutoff_row.obs_date if cutoff_row else date.min
    )
    return train.filter(is_before_cutoff), train.filter(~is_before_cutoff)


def _evaluate_models(
    df: DataFrame,
    encoder: FeatureEncoder,
    models: dict[tuple[str, float], RiskModel],
    threshold: float,
) -> DataFrame:
    """Compute rounded metrics per ``family`` and ``setting``, scoring all models in a single pass."""
    df = lineup.with_model_scores(
        df,
        encoder,
        {f"prob_{index}": model for index, model in enumerate(models.values())},
    )
    score_structs = []
    for index, (family, setting) in enumerate(models):
        fields = {
            "listed_no": index,
            "family": family,
            "setting": setting,
            "prob": col(f"prob_{index}"),
        }
        score_structs.append(
            struct(*(lit(value).alias(name) for name, value in fields.items()))
        )
    scores = staged(df.select(LABEL, inline(array(*score_structs))))
    group_keys = ["listed_no", "family", "setting"]
    metrics = evaluation.threshold_metrics(
        scores, group_keys, LABEL, "prob", [threshold]
    )
    return evaluation.round_metrics(
        metrics.join(evaluation.roc_auc(scores, group_keys, LABEL, "prob"), group_keys)
    )
