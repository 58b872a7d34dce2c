"""Helpers for validating, cleaning and aligning DataFrame columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from hazecast.functions.building import exact_column
from hazecast.functions.text import BYTE_ORDER_MARK, WHITE_SPACE, trimmed


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> DataFrame:
    """Select the required columns, or fail fast with an error that lists all missing ones."""
    names = list(names)
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(*map(exact_column, names))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in ``df``, preserving the order given."""
    return [name for name in names if name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lower case, until it collides with no existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace and byte order marks from the column names."""
    return df.toDF(*(name.strip(WHITE_SPACE + BYTE_ORDER_MARK) for name in df.columns))


def trim_columns(df: DataFrame, *names: str) -> DataFrame:
    """Trim whitespace from the given string columns."""
    return df.withColumns({name: trimmed(name) for name in names})


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions that are later filtered on.

    Spark pushes a filter below a projection by inlining the expressions, which evaluates them twice.
    It cannot do that through a generator, so they are wrapped in one that yields exactly one row.
    """
    single_row_array = array(
        struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    return df.select(
        *(name for name in df.columns if name not in columns), inline(single_row_array)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_tag_columns(df: DataFrame, **tags: str) -> DataFrame:
    """Prepend literal columns that identify the source of each row in a union."""
    return df.select(*(lit(value).alias(name) for name, value in tags.items()), "*")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can recognise as empty."""
    return spark.createDataFrame([], schema).limit(0)


def constant_table(spark: SparkSession, generator: Column) -> DataFrame:
    """Create a DataFrame from a generator expression over literals, such as one row per column name."""
    return spark.range(1, numPartitions=1).select(generator)
