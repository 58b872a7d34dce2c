"""Encoded training data, prepared once and reused across models."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from hazecast.domain import CATEGORICAL_PREDICTORS, DAY_KEY, LABEL, NUMERIC_PREDICTORS
from hazecast.models.binning import BinnedRows
from hazecast.models.encoding import SLOT_COLUMNS, FeatureEncoder, filter_split
from hazecast.models.packing import pack_rows
from hazecast.session import run_concurrently
from hazecast.storage.scratch import staged

_ROWS_PER_PARTITION = 50_000
# Tree training stores one byte per row and numeric predictor, regardless of the number of one-hot features.
_TREE_CELLS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting the classifiers.

    ``inverse_penalty`` is the inverse regularisation strength for logistic regression. By default, every
    model trains on all training rows. For quick experiments, ``max_train_rows`` limits trees and forests
    to approximately that many rows, sampled by key hash.
    """

    inverse_penalty: float = 1.0
    tree_depth: int = 5
    forest_depth: int = 8
    forest_trees: int = 200
    max_train_rows: int | None = None
    seed: int = 42


DEFAULT_SETTINGS = TrainingSettings()


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Return the row count for each binary label present in the data."""
    return dict(rows.groupBy(LABEL).count().collect())


def balanced_weight(sizes: Mapping[int, int]) -> Column:
    """Return sample weights that give each class the same total weight and sum to the row count."""
    total = sum(sizes.values())
    weight_exprs = (
        when(col(LABEL) == label, total / (len(sizes) * size))
        for label, size in sizes.items()
    )
    return coalesce(*weight_exprs, lit(None).cast("double"))


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their encoder. Each has a key hash (``place``), label, numeric features and one-hot slots."""

    encoder: FeatureEncoder
    rows: DataFrame
    sizes: Mapping[int, int]
    blocks: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        dataset: DataFrame,
        categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
        encoder: FeatureEncoder | None = None,
    ) -> "TrainingSet | None":
        """Encode the training split, or return ``None`` if a class is missing and no model can be fitted.

        If no ``encoder`` is given, fit one that one-hot encodes the ``categorical`` predictors.
        Rows are partitioned by station, so each training task only emits statistics for a few one-hot features.
        """
        train_df = filter_split(dataset, "train")
        sizes, encoder = run_concurrently(
            dataset.sparkSession,
            lambda: class_sizes(train_df),
            lambda: encoder or FeatureEncoder.fit(dataset, categorical),
        )
        if len(sizes) < 2:
            return None
        numeric_cols = (
            expr.alias(name) for name, expr in encoder.numeric_features().items()
        )
        key_hash = xxhash64(*DAY_KEY, "district").alias("place")
        n_partitions = math.ceil(sum(sizes.values()) / _ROWS_PER_PARTITION)
        encoded_df = encoder.with_slots_by_station(
            train_df, n_partitions
        ).sortWithinPartitions(*SLOT_COLUMNS)
        rows = staged(
            encoded_df.select(key_hash, LABEL, *numeric_cols, *SLOT_COLUMNS),
            release_shuffles=True,
        )
        return cls(encoder, rows, sizes)

    @property
    def n_rows(self) -> int:
        """The number of training rows, which is also the sum of their weights."""
        return sum(self.sizes.values())

    def class_weights(self, balanced: bool) -> list[float]:
        """Return the class weights for labels 0 and 1."""
        return [
            self.n_rows / (2 * self.sizes[label]) if balanced else 1.0
            for label in (0, 1)
        ]

    def weighted(self, balanced: bool) -> DataFrame:
        """Return the rows with a ``weight`` column: balanced class weights if ``balanced``, otherwise 1."""
        return self.rows.withColumn(
            "weight", balanced_weight(self.sizes) if balanced else lit(1.0)
        )

    def for_trees(self, balanced: bool, max_rows: int | None = None) -> DataFrame:
        """Return the weighted rows for tree training, optionally sampled to about ``max_rows``.

        Rows are coalesced into large partitions because each partition computes counts for every candidate split.
        """
        rows = self.weighted(balanced)
        n_rows = self.n_rows
        if max_rows is not None and max_rows < n_rows:
            rows = rows.filter(pmod("place", lit(n_rows)) < max_rows)
            n_rows = max_rows
        return rows.coalesce(
            math.ceil(n_rows * len(NUMERIC_PREDICTORS) / _TREE_CELLS_PER_PARTITION)
        )

    def packed(self, max_rows: int | None = None) -> DataFrame:
        """Pack the ``for_trees`` rows into blocks, reusing those from ``with_blocks`` when not sampling."""
        if self.blocks is not None and (max_rows is None or max_rows >= self.n_rows):
            return self.blocks
        return pack_rows(self.for_trees(balanced=False, max_rows=max_rows))

    def with_blocks(self) -> "TrainingSet":
        """Return a copy with precomputed blocks, shared by all models that train on the full set."""
        return replace(self, blocks=self.packed())

    def binned(self, max_rows: int | None = None) -> BinnedRows:
        """Return the ``for_trees`` rows with binned features."""
        return BinnedRows.of(self.packed(max_rows))
