"""Ranks and running totals that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from hazecast.functions.building import ColumnOrName
from hazecast.operators.columns import with_tag_columns
from hazecast.storage.scratch import checkpoint_eagerly


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a struct column with the running sum and group total of each named expression in ``values``.

    ``so_far`` is the sum up to and including the current row, and ``total`` is the sum over the whole
    group. ``order_by`` must uniquely order the rows within a group.

    A plain window would send each group to a single task. Instead, the rows are range-partitioned,
    each partition is summed independently, and the totals of the preceding partitions are added as
    an offset. Single-partition input skips the repartitioning.
    """
    # Wrap the group keys in a struct to make the join null-safe.
    keyed_df = checkpoint_eagerly(
        df.withColumns({"_group": struct(*by) if by else lit(0), **values})
    )
    if keyed_df.rdd.getNumPartitions() <= 1:
        return keyed_df.select(
            *df.columns,
            *(
                _running_and_total_sums(name, ["_group"], order_by).alias(name)
                for name in values
            ),
        )

    # Range boundaries are sampled, so checkpoint to keep them consistent across both consumers and task retries.
    partitioned_df = checkpoint_eagerly(
        keyed_df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = ["_group", "_slice"]

    def compute_offset(name: str) -> Column:
        sums = _running_and_total_sums(name, ["_group"], ["_slice"])
        return sums.withField("so_far", sums["so_far"] - col(name)).alias(
            f"_before_{name}"
        )

    def apply_offset(name: str) -> Column:
        offset = col(f"_before_{name}")
        return offset.withField(
            "so_far", offset["so_far"] + _running_sum(name, partition_keys, order_by)
        ).alias(name)

    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets_df = subtotals_df.select(*partition_keys, *map(compute_offset, values))
    return partitioned_df.join(offsets_df, partition_keys, "left").select(
        *df.columns, *map(apply_offset, values)
    )


def _running_sum(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window)


def _running_and_total_sums(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    total = F.sum(value_col).over(Window.partitionBy(*partition_by))
    return struct(
        _running_sum(value_col, partition_by, order_by).alias("so_far"),
        total.alias("total"),
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    data_type: str = "bigint",
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for tables that grow with the input data."""
    cumulative_df = with_running_totals(df, {output_col: lit(1)}, order_by, by)
    return cumulative_df.withColumn(
        output_col, col(f"{output_col}.so_far").cast(data_type)
    )


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank_no``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )


def top_and_bottom(
    df: DataFrame, score_col: str, tie_break_col: str, n: int
) -> DataFrame:
    """Return the ``n`` highest- and lowest-scoring rows, with ``side`` and ``rank_no``. Null scores are excluded."""
    scored_df = df.filter(col(score_col).isNotNull())
    top_df = top_rows(scored_df, [desc(score_col), tie_break_col], n)
    bottom_df = top_rows(scored_df, [asc(score_col), tie_break_col], n)
    return with_tag_columns(top_df, side="top").unionByName(
        with_tag_columns(bottom_df, side="bottom")
    )
