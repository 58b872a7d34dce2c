"""Decision trees and random forests whose leaves predict the weighted fraction of high-risk days.

Each model is fitted once on all predictors. Stations are one-hot encoded, and MLlib's trees would
store those features densely for every row, so these trees are trained from sparse counts instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hazecast.models.encoding import SLOT_COLUMNS, FeatureEncoder
from hazecast.models.forest import N_NUMERIC, FeatureBlock, Forest
from hazecast.models.growing import TreeSpec, grow_forests
from hazecast.models.training import DEFAULT_SETTINGS, TrainingSettings, TrainingSet
from hazecast.storage.scratch import staging_scope


def tree_growth(
    training: TrainingSet, balanced: bool, settings: TrainingSettings
) -> TreeSpec:
    """Build the ``TreeSpec`` used by ``TreeModel.fit_tree``."""
    shape = (1, settings.tree_depth, training.encoder.n_features)
    return TreeSpec(
        *shape,
        randomised=False,
        seed=settings.seed,
        weights=training.class_weights(balanced)
    )


def forest_growth(
    training: TrainingSet, balanced: bool, settings: TrainingSettings
) -> TreeSpec:
    """Build the ``TreeSpec`` used by ``TreeModel.fit_forest``."""
    shape = (settings.forest_trees, settings.forest_depth, training.encoder.n_features)
    return TreeSpec(
        *shape,
        randomised=True,
        seed=settings.seed,
        weights=training.class_weights(balanced)
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted decision tree or random forest with its feature encoder."""

    encoder: FeatureEncoder
    fitted: Forest

    @classmethod
    def fit_tree(
        cls,
        training: TrainingSet,
        balanced: bool,
        settings: TrainingSettings = DEFAULT_SETTINGS,
    ) -> "TreeModel":
        """Fit a shallow decision tree, choosing the best split across all features at each node."""
        return cls.fit_each(
            training,
            [tree_growth(training, balanced, settings)],
            settings.max_train_rows,
        )[0]

    @classmethod
    def fit_forest(
        cls,
        training: TrainingSet,
        balanced: bool,
        settings: TrainingSettings = DEFAULT_SETTINGS,
    ) -> "TreeModel":
        """Fit a random forest on bootstrap samples, considering ``sqrt(n_features)`` features per split."""
        return cls.fit_each(
            training,
            [forest_growth(training, balanced, settings)],
            settings.max_train_rows,
        )[0]

    @classmethod
    def fit_each(
        cls, training: TrainingSet, specs: Sequence[TreeSpec], max_rows: int | None
    ) -> list["TreeModel"]:
        """Fit one tree or forest per spec, sharing the passes over the training data."""
        with staging_scope():
            return [
                cls(training.encoder, forest)
                for forest in grow_forests(training.binned(max_rows), specs)
            ]

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add the predicted high-risk probability. Input that already has ``SLOT_COLUMNS`` is not re-encoded."""
        forest = self.fitted

        @arrow_udf("double")
        def predict_proba(*columns: pa.Array) -> pa.Array:
            arrays = [column.to_numpy() for column in columns]
            return pa.array(
                forest.predict(
                    FeatureBlock(
                        np.stack(arrays[:N_NUMERIC]), np.stack(arrays[N_NUMERIC:])
                    )
                )
            )

        encoded_df = (
            df if set(SLOT_COLUMNS) <= set(df.columns) else self.encoder.with_slots(df)
        )
        features = (*self.encoder.numeric_features().values(), *SLOT_COLUMNS)
        return encoded_df.select(
            *df.columns, predict_proba(*features).alias(output_col)
        )

    def importances(self) -> DataFrame:
        """Return each ``feature`` and its ``importance``, the fraction of total impurity decrease it contributes."""
        return self.encoder.by_feature(self.fitted.importances(), "importance")
