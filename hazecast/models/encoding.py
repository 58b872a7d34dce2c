"""Encode model rows as numeric features, fitting all statistics on the training split only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from hazecast.domain import (
    CATEGORICAL_PREDICTORS,
    DAILY_AQHI_COLUMNS,
    NUMERIC_PREDICTORS,
)
from hazecast.operators.columns import constant_table, union_all
from hazecast.operators.distributions import medians, count_values
from hazecast.operators.ordering import with_rank
from hazecast.session import run_concurrently
from hazecast.storage.scratch import checkpoint_eagerly, staged

SPLITS = ("train", "test")
SLOT_COLUMNS = tuple(f"{predictor}_slot" for predictor in CATEGORICAL_PREDICTORS)


def filter_split(dataset: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split: ``train``, used for all fitting, or the chronologically later ``test``."""
    return dataset.filter(col("split") == split)


def stack_columns(table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Stack the named non-null columns into a matrix of shape ``(n_columns, n_rows)``."""
    return np.stack([table[name].to_numpy() for name in names])


def category_levels(dataset: DataFrame) -> DataFrame:
    """Return every level of the categorical predictors with its status and row count per split.

    A predictor's first training level is its ``baseline``, the others get an ``indicator`` feature,
    and levels found only in the test split are ``unseen``. Baseline and unseen levels encode as all zeros.
    """
    counts = checkpoint_eagerly(
        _levels(dataset, CATEGORICAL_PREDICTORS)
        .groupBy("predictor", "level")
        .agg(*(count_if(col("split") == split).alias(f"n_{split}") for split in SPLITS))
    )
    in_train = col("n_train") > 0
    baselines_df = (
        counts.filter(in_train)
        .groupBy("predictor")
        .agg(F.min("level").alias("baseline"))
    )
    status = (
        when(~in_train, "unseen")
        .when(col("level") == col("baseline"), "baseline")
        .otherwise("indicator")
    )
    feature = when(status == "indicator", _feature_name())
    return counts.join(broadcast(baselines_df), "predictor", "left").select(
        "predictor",
        "level",
        status.alias("status"),
        feature.alias("feature"),
        "n_train",
        "n_test",
    )


def join_level_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each lookup table by level, adding its ``value`` as ``<predictor>_<name>`` (null if unmatched).

    Joins on the same predictor are consecutive, so together they shuffle the rows at most once.
    """
    joined_df, added_cols = df, []
    for predictor in CATEGORICAL_PREDICTORS:
        for name, lookup_df in lookups.items():
            added_cols.append(f"{predictor}_{name}")
            levels_df = lookup_df.filter(col("predictor") == predictor).select(
                "level", "value"
            )
            joined_df = joined_df.join(
                levels_df.toDF(predictor, added_cols[-1]), predictor, "left"
            )
    return joined_df.select(*df.columns, *added_cols)


@dataclass(frozen=True)
class FeatureEncoder:
    """Median imputation for numeric predictors and one-hot encoding for categorical ones.

    ``indicators`` holds each indicator's ``predictor``, ``level``, ``feature`` name and ``level_no`` (zero-based
    within its predictor). It grows with the number of stations, so it is joined as a DataFrame, not collected.
    """

    medians: Mapping[str, float]
    indicators: DataFrame

    @classmethod
    def fit(
        cls, dataset: DataFrame, categorical: Sequence[str] = CATEGORICAL_PREDICTORS
    ) -> "FeatureEncoder":
        """Fit the encoder on the training split. Only the predictors in ``categorical`` get indicators.

        Only the same-day AQHI columns need medians. In a dataset, every other numeric predictor is either
        fully populated or entirely null, in which case it is imputed with 0.
        """
        train_df = filter_split(dataset, "train")

        def fit_medians() -> dict[str, float]:
            return dict.fromkeys(NUMERIC_PREDICTORS, 0.0) | medians(
                count_values(train_df, DAILY_AQHI_COLUMNS)
            )

        def fit_indicators() -> DataFrame:
            ranked_df = with_rank(
                _levels(train_df, categorical).distinct(),
                "rank_no",
                ["level"],
                by=["predictor"],
            )
            level_no = (col("rank_no") - 2).cast("int")
            levels_df = ranked_df.select(
                "predictor",
                "level",
                _feature_name().alias("feature"),
                level_no.alias("level_no"),
            )
            return staged(levels_df.filter(col("level_no") >= 0))

        return cls(*run_concurrently(dataset.sparkSession, fit_medians, fit_indicators))

    @cached_property
    def widths(self) -> dict[str, int]:
        """The indicator count per categorical predictor, in vector order, omitting predictors with none."""
        counts = dict(self.indicators.groupBy("predictor").count().collect())
        return {
            predictor: counts[predictor]
            for predictor in CATEGORICAL_PREDICTORS
            if predictor in counts
        }

    @property
    def n_features(self) -> int:
        """The length of a feature vector."""
        return len(NUMERIC_PREDICTORS) + sum(self.widths.values())

    @property
    def indicator_slots(self) -> range:
        """The slots (feature vector indices) that hold indicators."""
        return range(len(NUMERIC_PREDICTORS), self.n_features)

    @property
    def first_slots(self) -> dict[str, int]:
        """The slot of the first indicator of each predictor in ``widths``."""
        return dict(
            zip(
                self.widths,
                accumulate(self.widths.values(), initial=len(NUMERIC_PREDICTORS)),
                strict=False,
            )
        )

    def numeric_features(self) -> dict[str, Column]:
        """Return each numeric predictor cast to double with nulls imputed, for use with ``withColumns``."""
        return {
            name: coalesce(col(name).cast("double"), lit(self.medians[name]))
            for name in NUMERIC_PREDICTORS
        }

    def look_up(self, df: DataFrame, column: str) -> DataFrame:
        """Join ``column`` from ``indicators`` as ``<predictor>_<column>``; null for levels without an indicator."""
        return join_level_lookups(df, {column: self.values_of(column)})

    def values_of(self, column: str) -> DataFrame:
        """Return a lookup table for ``join_level_lookups``: ``predictor``, ``level`` and ``column`` as ``value``."""
        return self.indicators.select("predictor", "level", col(column).alias("value"))

    def with_slots(
        self, df: DataFrame, also: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Add the ``SLOT_COLUMNS``: the slot of each categorical predictor's active indicator, or -1 if none.

        ``also`` holds extra lookup tables for ``join_level_lookups``, joined without an additional shuffle.
        """
        slot_cols = (
            coalesce(
                col(f"{predictor}_level_no") + self.first_slots.get(predictor, 0),
                lit(-1),
            ).alias(name)
            for predictor, name in zip(
                CATEGORICAL_PREDICTORS, SLOT_COLUMNS, strict=True
            )
        )
        joined_df = join_level_lookups(
            df, {"level_no": self.values_of("level_no"), **(also or {})}
        )
        return joined_df.select("*", *slot_cols).drop(
            *(f"{predictor}_level_no" for predictor in CATEGORICAL_PREDICTORS)
        )

    def with_slots_by_station(
        self, stored_df: DataFrame, n_partitions: int
    ) -> DataFrame:
        """Apply ``with_slots`` to a materialised table and partition the result by station.

        Only the distinct levels are looked up, so the rows are shuffled once even if nothing can be broadcast.
        """
        # Spark does not hash-partition into a single partition, and would shuffle again for the join.
        n_partitions = max(n_partitions, 2)
        # Wrap the keys in structs so that a null station or district still matches.
        station_key = struct("station").alias("_station")
        district_key = struct("district")
        pairs_df = self.with_slots(
            stored_df.select(*CATEGORICAL_PREDICTORS).distinct()
        ).select("*", station_key)
        slots_by_district = map_from_entries(
            collect_list(struct(district_key, struct(*SLOT_COLUMNS)))
        )
        slots_df = (
            pairs_df.repartition(n_partitions, "_station")
            .groupBy("_station")
            .agg(slots_by_district.alias("_slots"))
        )
        partitioned_df = stored_df.select("*", station_key).repartition(
            n_partitions, "_station"
        )
        joined_df = partitioned_df.join(
            slots_df.hint("shuffle_hash"), "_station", "left"
        )
        return joined_df.select(
            *stored_df.columns,
            *(col("_slots")[district_key][name].alias(name) for name in SLOT_COLUMNS),
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector ``features``: the numeric predictors, then all indicators."""
        numeric_vector = array_to_vector(array(*self.numeric_features().values()))
        encoded_df = self.look_up(df, "level_no").select(
            "*", _with_vector_size(numeric_vector, "_numbers", len(NUMERIC_PREDICTORS))
        )
        input_cols = ["_numbers"]
        for predictor, width in self.widths.items():
            # Levels without an indicator map to the last category, which OneHotEncoder encodes as all zeros.
            category = coalesce(f"{predictor}_level_no", lit(width))
            nominal_col = category.alias(
                "_category",
                metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
            )
            encoded_df = encoded_df.select("*", nominal_col)
            one_hot = OneHotEncoder(
                inputCol="_category", outputCol=f"_{predictor}"
            ).fit(encoded_df)
            encoded_df = one_hot.transform(encoded_df).drop("_category")
            input_cols.append(f"_{predictor}")
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.select(
            *df.columns, _with_vector_size(col("features"), "features", self.n_features)
        )

    def long_features(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot non-zero features to ``id_cols``, ``feature`` and ``value``, for tools that cannot read vectors."""
        entries = [
            (lit(name), value) for name, value in self.numeric_features().items()
        ]
        entries += [
            (col(f"{predictor}_feature"), lit(1.0))
            for predictor in CATEGORICAL_PREDICTORS
        ]
        feature_structs = array(
            *(
                struct(name.alias("feature"), value.alias("value"))
                for name, value in entries
            )
        )
        long_df = self.look_up(df, "feature").select(*id_cols, inline(feature_structs))
        return long_df.filter(col("feature").isNotNull() & (col("value") != 0))

    def to_table(self) -> DataFrame:
        """Serialise the indicators and medians to a single DataFrame."""
        medians_table = pa.table(
            {"feature": list(self.medians), "median": list(self.medians.values())}
        )
        return self.indicators.unionByName(
            self.indicators.sparkSession.createDataFrame(medians_table),
            allowMissingColumns=True,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "FeatureEncoder":
        """Deserialise an encoder from the output of ``to_table``."""
        is_indicator = col("predictor").isNotNull()
        medians_df = table.filter(~is_indicator).select("feature", "median")
        return cls(
            dict(medians_df.collect()), table.filter(is_indicator).drop("median")
        )

    def feature_slots(self) -> DataFrame:
        """Return the mapping from each vector ``slot`` to its ``feature`` name."""
        numeric_slots = posexplode(lit(list(NUMERIC_PREDICTORS))).alias(
            "slot", "feature"
        )
        slot_dfs = [constant_table(self.indicators.sparkSession, numeric_slots)]
        for predictor, offset in self.first_slots.items():
            levels_df = self.indicators.filter(col("predictor") == predictor)
            slot_dfs.append(
                levels_df.select((col("level_no") + offset).alias("slot"), "feature")
            )
        return union_all(slot_dfs)

    def by_feature(self, values: np.ndarray, value_col: str) -> DataFrame:
        """Convert a fitted model's per-slot values to a DataFrame of ``feature`` and ``value_col``."""
        slot_values = pa.table(
            {"slot": np.arange(len(values), dtype=np.int32), value_col: values}
        )
        return (
            self.feature_slots()
            .join(self.indicators.sparkSession.createDataFrame(slot_values), "slot")
            .drop("slot")
        )


def _with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Alias a vector column with size metadata only; per-slot metadata would bloat every downstream plan."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def _levels(dataset: DataFrame, predictors: Sequence[str]) -> DataFrame:
    long_df = dataset.unpivot(
        ["split"], list(CATEGORICAL_PREDICTORS), "predictor", "level"
    )
    return long_df.filter(col("level").isNotNull() & col("predictor").isin(*predictors))


def _feature_name() -> Column:
    return concat_ws("_", "predictor", "level")
