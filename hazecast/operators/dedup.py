"""Deduplicate and upsert rows by key.

Every operator deduplicates map-side first, so a hot key shuffles only one row per task.
Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from hazecast.functions.building import ColumnOrName
from hazecast.operators.columns import unique_column_name


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. Spark plans this as a window group limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    row_number_col = unique_column_name(df, "_position")
    return (
        df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def keep_first_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column
) -> DataFrame:
    """Keep the first row per key in ascending order, and append aggregates over all rows with that key."""
    row_struct = struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        min_by(row_struct, struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated_df.select(
        *keys, "_row.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def replace_by_key(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``. Both inputs must have one row per key."""
    combined_df = changes.withColumn("_age", lit(0)).unionByName(
        stored.withColumn("_age", lit(1))
    )
    return keep_first(combined_df, keys, ["_age"]).drop("_age")
