"""Strict date parsing and calendar features. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    date_format,
    dayofmonth,
    lit,
    lpad,
    try_make_timestamp_ntz,
    when,
)

from hazecast.functions.building import ColumnOrName, as_column, built_once
from hazecast.functions.text import WHITE_SPACE

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SATURDAY = 5


@built_once
def iso_date(text: ColumnOrName) -> Column:
    """Parse trimmed text as a strict ``YYYY-MM-DD`` date, returning null if it is invalid."""
    text = as_column(text)
    stripped = btrim(text, lit(WHITE_SPACE))
    return (
        when(text.rlike(_ISO_DATE), text)
        .when(stripped.rlike(_ISO_DATE), stripped)
        .try_cast("date")
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, returning null if it is invalid or outside the years 1 to 9999."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1, 9999), midnight.cast("date"))


def year_month_key(date_col: ColumnOrName) -> Column:
    """Return the calendar month as a ``YYYYMM`` integer, which is a cheaper grouping key than a string."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_text(date_col: ColumnOrName) -> Column:
    """Return the calendar month as a ``YYYYMM`` string."""
    return lpad(year_month_key(date_col).cast("string"), 6, "0")


def calendar_features(
    date_col: ColumnOrName, weekday_names: bool = False
) -> dict[str, Column]:
    """Return ``year``, ``month``, ``day``, ``day_of_week`` and ``is_weekend`` expressions for ``withColumns``.

    ``day_of_week`` ranges from 0 (Monday) to 6 (Sunday), or is the English name if ``weekday_names`` is set.
    """
    weekday = F.weekday(date_col)
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": dayofmonth(date_col),
        "day_of_week": date_format(date_col, "EEEE") if weekday_names else weekday,
        "is_weekend": (weekday >= _SATURDAY).cast("int"),
    }
