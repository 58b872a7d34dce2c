"""Flag and impute missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nvl2, xxhash64

from hazecast.operators.quantiles import (
    MAX_BUFFERED_VALUES,
    estimate_distinct,
    exact_medians,
)
from hazecast.storage.scratch import staged

type Groupings = Sequence[Sequence[str]]


def with_missing_flags(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one flag per column group: 1 if any of its columns is null, otherwise 0."""
    return df.withColumns(
        {
            flag: reduce(or_, map(isnull, columns)).cast("int")
            for flag, columns in groups.items()
        }
    )


@dataclass(frozen=True)
class MedianCascade:
    """Hierarchical median imputer. Each null takes the first available median, from finest to coarsest grouping.

    ``levels`` holds each level's grouping columns and its DataFrame of medians.
    """

    columns: Sequence[str]
    levels: Sequence[tuple[Sequence[str], DataFrame]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], groupings: Groupings
    ) -> "MedianCascade":
        """Compute exact medians for each level, including the values imputed by earlier levels.

        Each grouping must be a subset of the previous one. Rows with a null key are skipped at that level.

        The input is scanned once to count distinct rows, and every level is fitted from those counts.
        All nulls in a group are imputed with the same value, so they enter the next level as one extra
        row, weighted by the null count.
        """
        keys = list(groupings[0])
        weight_cols = {name: f"{name}_count" for name in columns}
        counts_df = staged(df.groupBy(*keys, *columns).agg(count("*").alias("_rows")))
        weighted_df = counts_df.withColumns(
            dict.fromkeys(weight_cols.values(), col("_rows"))
        )
        # A group's remaining null count is its original row count minus the weight of all observed and imputed values.
        null_counts = [
            F.sum(col("_rows") - nvl2(name, weight, lit(0))).alias(weight)
            for name, weight in weight_cols.items()
        ]

        *distinct_counts, n_groups = estimate_distinct(
            counts_df, [*columns, xxhash64(lit(1), *keys)]
        )
        levels, n_distinct = [], sum(distinct_counts)
        for grouping in groupings:
            if not set(grouping) <= set(keys):
                raise ValueError(f"grouping {list(grouping)} is not a subset of {keys}")
            keys = list(grouping)
            if levels:
                n_distinct += _count_added_values(
                    levels[-1][1], columns, n_groups, MAX_BUFFERED_VALUES - n_distinct
                )
            eligible_df = weighted_df.dropna(subset=keys) if keys else weighted_df
            medians_df = exact_medians(
                eligible_df,
                columns,
                keys,
                weights=weight_cols,
                also=null_counts,
                n_distinct=n_distinct,
            )
            medians_df = (
                staged(medians_df) if keys else _materialize_single_row(medians_df)
            )
            levels.append((tuple(keys), medians_df.select(*keys, *columns)))
            weighted_df = weighted_df.unionByName(
                medians_df.withColumn("_rows", lit(0)), allowMissingColumns=True
            )
        return cls(tuple(columns), levels)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in any DataFrame that has the fitted columns. Non-null values are left unchanged."""
        median_cols = {name: f"_median_{name}" for name in self.columns}
        imputed_df = df
        for keys, medians_df in self.levels:
            if keys:
                imputed_df = imputed_df.join(
                    medians_df.withColumnsRenamed(median_cols), list(keys), "left"
                )
            else:
                global_medians = medians_df.first()
                imputed_df = imputed_df.withColumns(
                    {
                        alias: lit(global_medians[name])
                        for name, alias in median_cols.items()
                    }
                )
            imputed_df = imputed_df.withColumns(
                {name: coalesce(name, alias) for name, alias in median_cols.items()}
            )
            imputed_df = imputed_df.select(*df.columns)
        return imputed_df

    def to_table(self) -> DataFrame:
        """Union all medians into one DataFrame for saving. Keys are null for levels that do not use them."""
        level_dfs = (
            medians_df.withColumn("level_no", lit(i))
            for i, (_, medians_df) in enumerate(self.levels)
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            level_dfs,
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, columns: Sequence[str], groupings: Groupings
    ) -> "MedianCascade":
        """Restore the imputer from the output of ``to_table``."""
        levels = [
            (keys, table.filter(col("level_no") == i).select(*keys, *columns))
            for i, keys in enumerate(groupings)
        ]
        return cls(columns, levels)


def _count_added_values(
    medians_df: DataFrame,
    columns: Sequence[str],
    n_groups: int,
    remaining_capacity: int,
) -> int:
    """Estimate how many distinct values a level's medians may add to the next level.

    The upper bound is one per group and column, but most groups share a median. If the bound exceeds
    ``remaining_capacity``, estimate the actual distinct count to avoid an unnecessary full sort.
    """
    upper_bound = n_groups * len(columns)
    return (
        upper_bound
        if upper_bound <= remaining_capacity
        else sum(estimate_distinct(medians_df, columns))
    )


def _materialize_single_row(aggregate_df: DataFrame) -> DataFrame:
    """Eagerly compute a global aggregate and embed its single row in the plan instead of staging it to a file."""
    return aggregate_df.sparkSession.createDataFrame(aggregate_df.toArrow())
