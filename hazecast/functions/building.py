"""Helpers for building column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

type ColumnOrName = Column | str


def built_once[**P](builder: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder for calls whose arguments are all column names or constants.

    Columns are immutable and so safe to reuse, and building a large one takes hundreds of JVM calls.
    """
    cached_builder = cache(builder)

    @wraps(builder)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        has_column_arg = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (builder if has_column_arg else cached_builder)(*args, **kwargs)

    return wrapper


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(column) if isinstance(column, str) else column


def exact_column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body references it."""
    return transform(array(value), lambda bound: body(bound))[0]
