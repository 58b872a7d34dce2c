"""Data quality checks: row counts, nulls, duplicates and value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from hazecast.operators.columns import constant_table, with_tag_columns, union_all


def table_summary(
    df: DataFrame,
    date_col: str,
    station_col: str,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count, date range and distinct station count, overall or per group.

    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    return df.groupBy(*by).agg(
        (zeroifnull(F.sum(weight)) if weight else F.count("*")).alias("n_rows"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        count_distinct(station_col).alias("n_stations"),
    )


def null_rate(column: str) -> Column:
    """Return an aggregate expression for the fraction of rows in which the column is null."""
    return avg(isnull(column).cast("int"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Profile each column's data type and nulls in a single pass. ``rank_no`` 1 has the most nulls."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"),
        array(
            *(
                struct(
                    F.count(name).alias("n_values"),
                    lit(name).alias("name"),
                    lit(dtype).alias("data_type"),
                )
                for name, dtype in df.dtypes
            )
        ).alias("entries"),
    )
    n_null = col("n_rows") - col("entry.n_values")
    return counts_df.select(
        "n_rows", posexplode(sort_array("entries")).alias("position", "entry")
    ).select(
        col("entry.name").alias("column_name"),
        "entry.data_type",
        "entry.n_values",
        n_null.alias("n_null"),
        try_divide(n_null, "n_rows").alias("null_rate"),
        (col("position") + 1).alias("rank_no"),
    )


def count_duplicates(
    df: DataFrame, checks: Mapping[str, Sequence[str]], weight: str | None = None
) -> DataFrame:
    """Count duplicate rows and repeated keys for each check, given as a name and its key columns.

    The first row of each key is not a duplicate, and nulls compare as equal. For pre-aggregated
    input, ``weight`` names the column that holds the row counts.
    """
    count = (F.sum(weight) if weight else F.count("*")).alias("count")
    n_rows = coalesce(F.sum("count"), lit(0))
    metrics = (
        n_rows.alias("n_rows"),
        F.count("*").alias("n_distinct"),
        (n_rows - F.count("*")).alias("n_duplicates"),
        count_if(col("count") > 1).alias("n_repeated_keys"),
    )
    return union_all(
        with_tag_columns(df.groupBy(*key).agg(count).agg(*metrics), check_name=name)
        for name, key in checks.items()
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return row and null counts per column, plus ``n_distinct`` for strings and dates or ``total`` for numbers."""

    def build_column_stats(field: StructField) -> Column:
        is_string_or_date = isinstance(field.dataType, StringType | DateType)
        numeric_value = (
            col(field.name) if isinstance(field.dataType, NumericType) else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            count_if(isnull(field.name)).alias("n_null"),
            (
                count_distinct(field.name)
                if is_string_or_date
                else lit(None).cast("bigint")
            ).alias("n_distinct"),
            F.sum(numeric_value.cast("double")).alias("total"),
        )

    return df.agg(array(*map(build_column_stats, df.schema)).alias("entries")).select(
        inline("entries")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n_rows`` per ``column_name`` and ``value_text``, including nulls."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value_text")
    return unpivoted_df.groupBy("column_name", "value_text").agg(
        F.count("*").alias("n_rows")
    )


def compute_value_shares(
    df: DataFrame, columns: Sequence[str], include_nulls_for: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` with each value's relative frequency as ``share``.

    Nulls are excluded, except for the columns in ``include_nulls_for``.
    """
    counts_df = value_counts(df, columns)
    counts_df = counts_df.filter(
        col("value_text").isNotNull() | col("column_name").isin(*include_nulls_for)
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("total")
    )
    joined_df = counts_df.join(broadcast(column_totals_df), "column_name")
    return joined_df.withColumn("share", col("n_rows") / col("total")).drop("total")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode. Ties go to the value that sorts first."""
    stats_df = (
        value_counts(df, columns)
        .filter(col("value_text").isNotNull())
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_values"),
            F.count("*").alias("n_distinct"),
            min_by("value_text", struct(-col("n_rows"), "value_text")).alias(
                "top_value"
            ),
            F.max("n_rows").alias("top_count"),
        )
    )
    return add_missing_column_rows(stats_df, columns).fillna(0)


def add_missing_column_rows(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each of ``columns`` missing from a table keyed by ``column_name``."""
    names_df = constant_table(
        stats_df.sparkSession, explode(lit(list(columns))).alias("column_name")
    )
    return names_df.join(broadcast(stats_df), "column_name", "left")
