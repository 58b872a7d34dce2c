"""Logistic regression fitted by Newton's method, using plain DataFrames for scoring, inspection and persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, zeroifnull

from hazecast.domain import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from hazecast.models.encoding import FeatureEncoder, join_level_lookups
from hazecast.models.newton import Objective, minimise_log_losses
from hazecast.models.training import DEFAULT_SETTINGS, TrainingSettings, TrainingSet
from hazecast.session import run_concurrently
from hazecast.storage.scratch import staged, staging_scope

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression on unscaled features. Indicator coefficients are in ``encoder.indicators``."""

    encoder: FeatureEncoder
    intercept: float
    numeric_coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        balanced: bool,
        settings: TrainingSettings = DEFAULT_SETTINGS,
    ) -> "LogisticModel":
        """Minimise the weighted sum of log losses plus an L2 penalty on half the sum of squared coefficients."""
        return cls.fit_each(training, [(balanced, settings)])[0]

    @classmethod
    def fit_each(
        cls, training: TrainingSet, configs: Sequence[tuple[bool, TrainingSettings]]
    ) -> list["LogisticModel"]:
        """Fit one model per ``(balanced, settings)`` pair, sharing the passes over the data."""
        encoder, objectives = training.encoder, []
        for balanced, settings in configs:
            weights = training.class_weights(balanced)
            odds = weights[1] * training.sizes[1] / (weights[0] * training.sizes[0])
            objectives.append(Objective(weights, 1 / settings.inverse_penalty, odds))
        with staging_scope():
            solutions = minimise_log_losses(
                training.packed(), encoder.n_features, objectives
            )
        return run_concurrently(
            training.rows.sparkSession,
            *(partial(cls._of, encoder, *solution) for solution in solutions),
        )

    @classmethod
    def _of(
        cls, encoder: FeatureEncoder, coefficients: np.ndarray, intercept: float
    ) -> "LogisticModel":
        indicators = staged(
            encoder.indicators.join(
                encoder.by_feature(coefficients, "coefficient"), "feature"
            )
        )
        numeric_coefficients = {
            name: float(coefficients[slot])
            for slot, name in enumerate(NUMERIC_PREDICTORS)
        }
        return cls(
            FeatureEncoder(encoder.medians, indicators), intercept, numeric_coefficients
        )

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add the high-risk probability to a batch or streaming DataFrame, using two lookup joins and no vectors."""
        numeric_features = self.encoder.numeric_features()
        term_cols = [
            f"{predictor}_{output_col}_term" for predictor in CATEGORICAL_PREDICTORS
        ]
        terms = [
            numeric_features[predictor] * coefficient
            for predictor, coefficient in self.numeric_coefficients.items()
        ]
        # Sum before the joins so that predictors the caller does not select are pruned from the shuffles.
        margin_df = df.withColumn("_margin", sum(terms, lit(self.intercept)))
        joined_df = (
            margin_df
            if set(term_cols) <= set(df.columns)
            else join_level_lookups(margin_df, self.lookups(output_col))
        )
        probability = 1 / (1 + exp(-sum(map(zeroifnull, term_cols), col("_margin"))))
        return joined_df.select(
            *df.drop(*term_cols).columns, probability.alias(output_col)
        )

    def lookups(self, output_col: str) -> dict[str, DataFrame]:
        """Return the lookups ``score`` joins for ``output_col``, unless ``join_level_lookups`` already added them."""
        return {f"{output_col}_term": self.encoder.values_of("coefficient")}

    def coefficients(self) -> DataFrame:
        """Return the ``coefficient`` of every ``feature``, excluding the intercept."""
        return (
            self.to_table()
            .filter(col("feature") != _INTERCEPT)
            .select("feature", "coefficient")
        )

    def to_table(self) -> DataFrame:
        """Serialise the model, including medians and levels, to one DataFrame that can be saved in a single write."""
        numeric_table = pa.table(
            {
                "feature": [*NUMERIC_PREDICTORS, _INTERCEPT],
                "coefficient": [
                    *(self.numeric_coefficients[name] for name in NUMERIC_PREDICTORS),
                    self.intercept,
                ],
                "median": [
                    *(self.encoder.medians[name] for name in NUMERIC_PREDICTORS),
                    None,
                ],
            }
        )
        indicators = self.encoder.indicators
        return indicators.unionByName(
            indicators.sparkSession.createDataFrame(numeric_table),
            allowMissingColumns=True,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        """Deserialise the output of ``to_table``. Only the fixed-size numeric part is collected to the driver."""
        is_indicator = col("predictor").isNotNull()
        numeric_rows = {
            row.feature: row for row in table.filter(~is_indicator).collect()
        }
        medians = {name: numeric_rows[name].median for name in NUMERIC_PREDICTORS}
        numeric_coefficients = {
            name: numeric_rows[name].coefficient for name in NUMERIC_PREDICTORS
        }
        encoder = FeatureEncoder(medians, table.filter(is_indicator).drop("median"))
        return cls(encoder, numeric_rows[_INTERCEPT].coefficient, numeric_coefficients)
