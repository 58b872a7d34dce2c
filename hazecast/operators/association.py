"""Pairwise correlation and equality statistics for numeric columns.

Each comparison takes a single pass with map-side aggregation. Only one row per task and column pair
is shuffled, regardless of input size.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hazecast.operators.columns import constant_table

type ColumnPair = tuple[str, str]


def correlations(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair over the ``n_pairs`` rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    a = when(isnotnull("b"), col("a"))
    b = when(isnotnull("a"), col("b"))
    # Detect constant columns with min/max, since rounding error can leave their variance non-zero.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    correlation = when(
        both_vary, when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    )
    stats_df = _aggregate_column_pairs(
        df, pairs, count(a).alias("n_pairs"), correlation.alias("correlation")
    )
    return stats_df.fillna({"n_pairs": 0})


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``correlations`` for every ordered column pair by computing the upper triangle and mirroring it."""
    upper_triangle_df = correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    swapped_pair = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    symmetric_pairs = array_distinct(
        array(struct("column_a", "column_b"), swapped_pair)
    )
    return upper_triangle_df.select(inline(symmetric_pairs), "n_pairs", "correlation")


def compare_column_equality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with equal, different and missing values for each pair of columns.

    A pair is ``identical`` only if it is equal in every row, so a null on either side makes it false.
    """
    a, b = col("a"), col("b")
    counts_df = _aggregate_column_pairs(
        df,
        list(combinations(sorted(columns), 2)),
        count_if(a == b).alias("n_equal"),
        count_if(a != b).alias("n_different"),
        count_if(a.isNull() | b.isNull()).alias("n_missing"),
    )
    return counts_df.fillna(0).withColumn(
        "identical", col("n_different") + col("n_missing") == 0
    )


def _aggregate_column_pairs(
    df: DataFrame, pairs: Sequence[ColumnPair], *aggregates: Column
) -> DataFrame:
    """Aggregate each column pair, exposed as ``a`` and ``b``. Empty input yields null aggregates."""
    names = sorted({name for pair in pairs for name in pair})
    structs_sql = ", ".join(
        f"struct({i}, {names.index(a)}, {names.index(b)})"
        for i, (a, b) in enumerate(pairs)
    )
    pair_indices = inline(expr(f"array({structs_sql})")).alias(
        "pair_no", "a_at", "b_at"
    )

    values_df = df.select(
        array(*(col(name).cast("double") for name in names)).alias("values")
    )
    aggregated_df = (
        values_df.select("values", pair_indices)
        .select(
            "pair_no",
            get("values", col("a_at")).alias("a"),
            get("values", col("b_at")).alias("b"),
        )
        .groupBy("pair_no")
        .agg(*aggregates)
    )
    pairs_df = constant_table(df.sparkSession, pair_indices)
    return pairs_df.join(broadcast(aggregated_df), "pair_no", "left").select(
        get(lit(names), col("a_at")).alias("column_a"),
        get(lit(names), col("b_at")).alias("column_b"),
        *aggregated_df.columns[1:],
    )
