"""Exact quantiles with memory usage independent of a group's row count.

Spark's ``percentile`` counts a group's distinct values in one aggregation buffer. Sensor readings
have low cardinality, so it is usually both exact and cheap, and it benefits from partial
aggregation in every task. Cardinality is checked first; above the limit, quantiles are instead
selected by rank using a distributed sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    first,
    floor,
    get,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from hazecast.functions.building import ColumnOrName
from hazecast.operators.ordering import with_running_totals

# A buffer of this many values takes a few megabytes.
MAX_BUFFERED_VALUES = 200_000

QUARTILES = (0.25, 0.5, 0.75)


def estimate_distinct(df: DataFrame, columns: Sequence[ColumnOrName]) -> list[int]:
    """Estimate each column's distinct count in a single pass, using small HyperLogLog sketches."""
    return list(
        df.agg(*(approx_count_distinct(column, rsd=0.2) for column in columns)).first()
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    weights: Mapping[str, str] | None = None,
    also: Sequence[Column] = (),
    n_distinct: int | None = None,
) -> DataFrame:
    """Return one row per group, with an array of quantiles for each column.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` of the sorted non-null values;
    the array is null if there are none. ``weights`` maps each column to its frequency weight column.
    ``also`` lists additional aggregate expressions. ``n_distinct`` is an upper bound on the total
    distinct count across all columns; passing it skips the estimation pass.
    """
    unit_weight = lit(1).cast("bigint")
    percentages = lit(list(probabilities))
    counts = {name: col(weights[name]) if weights else unit_weight for name in columns}
    if n_distinct is None:
        n_distinct = sum(estimate_distinct(df, columns))
    if n_distinct > MAX_BUFFERED_VALUES:
        return _select_by_rank(df, counts, probabilities, by, also)
    return df.groupBy(*by).agg(
        *(percentile(name, percentages, n).alias(name) for name, n in counts.items()),
        *also,
    )


def exact_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **options
) -> DataFrame:
    """Return one row per group with each column's median. ``options`` are passed to ``exact_quantiles``."""
    quantiles_df = exact_quantiles(df, columns, [0.5], by, **options)
    return quantiles_df.withColumns({name: get(name, 0) for name in columns})


def quartile_columns(quartiles_col: str) -> list[Column]:
    """Unpack an array of quartiles into ``q1``, ``median`` and ``q3`` columns."""
    return [
        get(quartiles_col, position).alias(name)
        for position, name in enumerate(("q1", "median", "q3"))
    ]


def _select_by_rank(
    df: DataFrame,
    counts: Mapping[str, Column],
    probabilities: Sequence[float],
    by: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    # Wrap the grouping columns in a struct to make the join null-safe.
    group_key = (struct(*by) if by else lit(0)).alias("_key")
    value_structs = array(
        *(
            struct(
                lit(name).alias("_column"),
                col(name).cast("double").alias("_value"),
                count.alias("_n"),
            )
            for name, count in counts.items()
        )
    )
    value_counts_df = (
        df.select(group_key, inline(value_structs))
        .filter(col("_value").isNotNull() & (col("_n") > 0))
        .groupBy("_key", "_column", "_value")
        .agg(F.sum("_n").alias("_n"))
    )
    ranked_df = with_running_totals(
        value_counts_df, {"_rank": col("_n")}, ["_value"], ["_key", "_column"]
    )

    def get_value_at_rank(rank: Column) -> Column:
        cumulative_count = col("_rank.so_far")
        return F.max(
            when(
                rank.between(cumulative_count - col("_n"), cumulative_count - 1),
                col("_value"),
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    quantiles_df = (
        ranked_df.withColumn("_size", col("_rank.total"))
        .groupBy("_key", "_column", "_size")
        .agg(array(*map(interpolate_quantile, probabilities)).alias("_quantiles"))
        .groupBy("_key")
        .pivot("_column", list(counts))
        .agg(first("_quantiles"))
    )
    groups_df = df.groupBy(*by).agg(F.count("*").alias("_rows"), *also)
    extra_cols = groups_df.columns[len(by) + 1 :]
    return (
        groups_df.select("*", group_key)
        .join(quantiles_df, "_key", "left")
        .select(*by, *counts, *extra_cols)
    )
