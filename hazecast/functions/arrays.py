"""Helpers for slicing and splitting array columns, such as the lines of a file."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    get,
    transform,
    when,
)

from hazecast.functions.building import ColumnOrName


def skip_first(items: ColumnOrName, count: int) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.filter(items, lambda _, index: index >= count)


def find_indices(
    items: ColumnOrName, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices for which ``predicate(item, index)`` is true."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item, index), index))
    )


def split_at_indices(items: str, start_indices: str) -> Column:
    """Split an array into slices that run from each ascending start index to the next, or to the end."""

    def get_slice(start: Column, slice_index: Column) -> Column:
        end = coalesce(get(start_indices, slice_index + 1), array_size(items))
        return F.slice(items, start + 1, end - start)

    return transform(start_indices, get_slice)
