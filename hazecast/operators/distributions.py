"""Distribution statistics for numeric columns, used in summaries, histograms and box plots.

The exact statistics take the output of ``count_values``, which scans the data once and returns one
row per distinct value. The same value counts can be reused for all of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
)

from hazecast.operators.quality import add_missing_column_rows
from hazecast.operators.quantiles import QUARTILES, exact_quantiles, quartile_columns
from hazecast.storage.scratch import checkpoint_eagerly

WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``id_cols``, ``column_name`` and ``value`` as a double."""
    cast_df = df.select(*id_cols, *(col(name).cast("double") for name in columns))
    return cast_df.unpivot(list(id_cols), list(columns), "column_name", "value").filter(
        col("value").isNotNull()
    )


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per ``column_name`` and group."""
    return checkpoint_eagerly(
        unpivot_values(df, columns, by)
        .groupBy("column_name", *by, "value")
        .agg(count("*").alias("n"))
    )


def medians(counts_df: DataFrame) -> dict[str, float]:
    """Return the exact median of each column that has non-null values."""
    return dict(
        _quartiles(counts_df, ["column_name"]).select("column_name", "median").collect()
    )


def describe(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    value, n = col("value"), col("n")
    low, high = F.min(value), F.max(value)
    mean = when(low == high, low).otherwise(F.sum(value * n) / F.sum(n))
    stats_df = _quartiles(
        counts_df,
        ["column_name"],
        mean.alias("mean"),
        low.alias("min_value"),
        high.alias("max_value"),
    )

    sum_of_squares = F.sum(n * F.pow(value - col("mean"), 2))
    summary_df = (
        counts_df.join(broadcast(stats_df), "column_name")
        .groupBy(*stats_df.columns)
        .agg(sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev"))
    )
    return (
        add_missing_column_rows(summary_df, columns)
        .fillna({"n_values": 0})
        .select(
            "column_name",
            "n_values",
            "mean",
            "stddev",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
    )


def histogram(counts_df: DataFrame, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    The last bin includes the maximum. A constant column gets a range of width 1 centred on its value.
    """
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy("column_name").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    span = col("high") - col("low")
    bin_no = least(
        floor(try_divide(bins * (col("value") - low), span)) + 1, lit(bins)
    ).cast("int")
    binned_df = counts_df.join(broadcast(ranges_df), "column_name").select(
        "column_name", "low", "high", bin_no.alias("bin_no"), "n"
    )
    empty_bins_df = ranges_df.select(
        "*", explode(sequence(lit(1), lit(bins))).alias("bin_no"), lit(0).alias("n")
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy("column_name", "low", "high", "bin_no")
        .agg(F.sum("n").alias("n_values"))
        .select(
            "column_name",
            "bin_no",
            (low + (col("bin_no") - 1) * span / bins).alias("bin_low"),
            (low + col("bin_no") * span / bins).alias("bin_high"),
            "n_values",
        )
    )


def box_stats(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per column and group. Group keys must not be null.

    Each whisker ends at the furthest value within 1.5 interquartile ranges of the box.
    """
    keys = ["column_name", *by]
    quartiles_df = _quartiles(counts_df, keys)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1) - _FENCE_TOLERANCE
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        counts_df.join(quartiles_df, keys, "left")
        .groupBy(*quartiles_df.columns)
        .agg(
            least(F.min(inlier_value), q1).alias("whisker_low"),
            greatest(F.max(inlier_value), q3).alias("whisker_high"),
            F.sum(col("n") * is_low_outlier.cast("int")).alias("n_low_outliers"),
            F.sum(col("n") * is_high_outlier.cast("int")).alias("n_high_outliers"),
        )
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Estimate quartiles per group and column with mergeable sketches, in one pass and with small buffers."""
    sketch = percentile_approx("value", list(QUARTILES), round(1 / rank_error))
    grouped = unpivot_values(df, columns, by).groupBy(*by, "column_name")
    return grouped.agg(count("*").alias("n_values"), sketch.alias("quartiles")).select(
        *by, "column_name", "n_values", *quartile_columns("quartiles")
    )


def _quartiles(counts_df: DataFrame, keys: Sequence[str], *extra_aggs) -> DataFrame:
    extra_aggs = [F.sum("n").alias("n_values"), *extra_aggs]
    quantiles_df = exact_quantiles(
        counts_df, ["value"], QUARTILES, keys, weights={"value": "n"}, also=extra_aggs
    )
    return quantiles_df.select("*", *quartile_columns("value")).drop("value")
