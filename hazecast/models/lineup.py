"""The six candidate classifiers, with helpers to fit and score several at once."""

from collections.abc import Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from hazecast.models.encoding import SLOT_COLUMNS, FeatureEncoder, join_level_lookups
from hazecast.models.logistic import LogisticModel
from hazecast.models.training import DEFAULT_SETTINGS, TrainingSettings, TrainingSet
from hazecast.models.trees import TreeModel, forest_growth, tree_growth
from hazecast.session import run_concurrently
from hazecast.storage.scratch import staging_scope

type RiskModel = LogisticModel | TreeModel

_FIT_FUNCTIONS = {
    "Logistic Regression": LogisticModel.fit,
    "Decision Tree": TreeModel.fit_tree,
    "Random Forest": TreeModel.fit_forest,
}
_TREE_SPEC_FACTORIES = {"Decision Tree": tree_growth, "Random Forest": forest_growth}


@dataclass(frozen=True)
class ModelCandidate:
    """A model family with plain or balanced class weights. Equality and hashing ignore ``settings``."""

    family: str
    balanced: bool = False
    settings: TrainingSettings = field(default=DEFAULT_SETTINGS, compare=False)

    def fit(self, training: TrainingSet) -> RiskModel:
        """Fit this candidate on the training set."""
        return _FIT_FUNCTIONS[self.family](training, self.balanced, self.settings)

    @property
    def name(self) -> str:
        """The display name used in reports."""
        return f"{self.family} (balanced)" if self.balanced else self.family

    @property
    def weighting(self) -> str:
        """The class weighting: ``plain`` or ``balanced``."""
        return "balanced" if self.balanced else "plain"

    @property
    def key(self) -> str:
        """The name under which the fitted model is saved."""
        return f"{self.family}_{self.weighting}".lower().replace(" ", "_")

    @property
    def column(self) -> str:
        """The name of this model's probability column in a DataFrame scored by several models."""
        return f"prob_{self.key}"


LOGISTIC, TREE, FOREST = map(ModelCandidate, _FIT_FUNCTIONS)
BALANCED_LOGISTIC = replace(LOGISTIC, balanced=True)
BALANCED_TREE = replace(TREE, balanced=True)
BALANCED_FOREST = replace(FOREST, balanced=True)

MODEL_CANDIDATES = (
    LOGISTIC,
    TREE,
    FOREST,
    BALANCED_LOGISTIC,
    BALANCED_TREE,
    BALANCED_FOREST,
)


def with_settings(
    candidates: Sequence[ModelCandidate], settings: TrainingSettings
) -> list[ModelCandidate]:
    """Return copies of the candidates with the given training settings."""
    return [replace(candidate, settings=settings) for candidate in candidates]


def fit_each(
    training: TrainingSet, candidates: Sequence[ModelCandidate]
) -> list[RiskModel]:
    """Fit every candidate and return the models in input order.

    The rows are packed once. The regressions share their passes over the data, as do the trees and forests.
    The two groups run concurrently, since either alone leaves cores idle between its steps.
    """
    spark, models = training.rows.sparkSession, {}
    regressions = {
        idx: candidate
        for idx, candidate in enumerate(candidates)
        if candidate.family == LOGISTIC.family
    }
    trees = {
        idx: candidate
        for idx, candidate in enumerate(candidates)
        if idx not in regressions
    }

    def fit_regressions(rows: TrainingSet) -> None:
        configs = [
            (candidate.balanced, candidate.settings)
            for candidate in regressions.values()
        ]
        models.update(
            zip(regressions, LogisticModel.fit_each(rows, configs), strict=True)
        )

    def fit_trees(max_rows: int | None, rows: TrainingSet) -> None:
        group = {
            idx: candidate
            for idx, candidate in trees.items()
            if candidate.settings.max_train_rows == max_rows
        }
        specs = [
            _TREE_SPEC_FACTORIES[candidate.family](
                rows, candidate.balanced, candidate.settings
            )
            for candidate in group.values()
        ]
        models.update(
            zip(group, TreeModel.fit_each(rows, specs, max_rows), strict=True)
        )

    fit_fns = [
        partial(fit_trees, max_rows)
        for max_rows in {
            candidate.settings.max_train_rows for candidate in trees.values()
        }
    ]
    if regressions:
        # Run in the current context, since the coefficient tables must outlive the staging scope below.
        fit_fns.append(partial(copy_context().run, fit_regressions))
    with staging_scope():
        packed = training.with_blocks()
        run_concurrently(spark, *(partial(fit_fn, packed) for fit_fn in fit_fns))
    return [models[idx] for idx in range(len(candidates))]


def fit_all(
    training: TrainingSet, candidates: Sequence[ModelCandidate]
) -> dict[ModelCandidate, RiskModel]:
    """Fit distinct candidates and return the models keyed by candidate."""
    return dict(zip(candidates, fit_each(training, candidates), strict=True))


def with_model_scores(
    rows: DataFrame, encoder: FeatureEncoder, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Add a probability column per model, named by its key. All models share the station and district lookups."""
    regressions = {
        name: model
        for name, model in models.items()
        if isinstance(model, LogisticModel)
    }
    lookups = {
        key: lookup_df
        for name, model in regressions.items()
        for key, lookup_df in model.lookups(name).items()
    }
    needs_slots = len(regressions) < len(models)
    scored_df = (
        encoder.with_slots(rows, also=lookups)
        if needs_slots
        else join_level_lookups(rows, lookups)
    )
    for name, model in models.items():
        scored_df = model.score(scored_df, name)
    return scored_df.drop(*SLOT_COLUMNS)


def score_all(
    rows: DataFrame, encoder: FeatureEncoder, models: Mapping[ModelCandidate, RiskModel]
) -> DataFrame:
    """Add every model's probability column in one pass over the rows."""
    return with_model_scores(
        rows, encoder, {candidate.column: model for candidate, model in models.items()}
    )


def unpivot_scores(
    scored_df: DataFrame, candidates: Sequence[ModelCandidate]
) -> DataFrame:
    """Unpivot the output of ``score_all`` to long format, with ``model``, ``weighting`` and ``prob`` columns."""
    score_structs = (
        struct(
            lit(candidate.name).alias("model"),
            lit(candidate.weighting).alias("weighting"),
            col(candidate.column).alias("prob"),
        )
        for candidate in candidates
    )
    return scored_df.select("*", inline(array(*score_structs))).drop(
        *(candidate.column for candidate in candidates)
    )
