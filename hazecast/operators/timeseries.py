"""Window operators over many short time series.

Each series is sorted within a single task. Callers first reduce it to one row per day (or pass the
lines of one file), so partition size is bounded by the date range rather than the raw row count.
Offsets are row-based by default and so span date gaps, which ``find_date_gaps`` reports. With
``by_calendar`` they are measured in days instead, and a missing day is treated as null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag, last, unix_date, when

from hazecast.functions.building import ColumnOrName


def forward_fill(
    df: DataFrame, column: str, series: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Replace nulls in ``column`` with the last preceding non-null value in the series."""
    window = (
        Window.partitionBy(*series)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(column, last(column, ignorenulls=True).over(window))


def with_lags(
    df: DataFrame,
    value: str,
    series: str,
    day: str,
    offsets: Mapping[str, int],
    by_calendar: bool = False,
) -> DataFrame:
    """Add a lag column of ``value`` for each name and offset in ``offsets``. A negative offset gives a lead."""
    window = _series_window(series, day, by_calendar)

    def build_lag(offset: int) -> Column:
        if by_calendar:
            return F.max(value).over(window.rangeBetween(-offset, -offset))
        return lag(value, offset).over(window)

    return df.withColumns({name: build_lag(offset) for name, offset in offsets.items()})


def with_rolling_means(
    df: DataFrame,
    value: str,
    series: str,
    day: str,
    sizes: Mapping[str, int],
    by_calendar: bool = False,
) -> DataFrame:
    """Add a rolling mean column for each name and window size in ``sizes``.

    The window excludes the current row. The mean is null unless the window is full and has no nulls.
    """
    window = _series_window(series, day, by_calendar)

    def build_rolling_mean(size: int) -> Column:
        frame = (
            window.rangeBetween(-size, -1)
            if by_calendar
            else window.rowsBetween(-size, -1)
        )
        return when(count(value).over(frame) == size, avg(value).over(frame))

    return df.withColumns(
        {name: build_rolling_mean(size) for name, size in sizes.items()}
    )


def find_date_gaps(df: DataFrame, series: str, day: str) -> DataFrame:
    """Return ``date_before``, ``date_after`` and ``days_missing`` for each date gap in a series."""
    dates_df = df.select(series, col(day).alias("date_before")).distinct()
    return (
        with_lags(dates_df, "date_before", series, "date_before", {"date_after": -1})
        .withColumn("days_missing", datediff("date_after", "date_before") - 1)
        .filter(col("days_missing") > 0)
    )


def _series_window(series: str, day: str, by_calendar: bool) -> WindowSpec:
    return Window.partitionBy(series).orderBy(unix_date(day) if by_calendar else day)
