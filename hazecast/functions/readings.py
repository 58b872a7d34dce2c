"""Parsing of raw value tokens in air-quality reports and rainfall series."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

from hazecast.functions.building import ColumnOrName, as_column, built_once
from hazecast.functions.text import number, trimmed

# AQHI is published as 1 to 10, then 10+. An asterisk marks a value substituted from another station.
SCALE_TOKENS = tuple(str(index) for index in range(1, 11))
SUBSTITUTED_MARKER = "*"
OFF_SCALE_TOKEN = "10+"
OFF_SCALE_INDEX = 11.0

# Trace rainfall (too light to measure) is published as text and imputed as TRACE_MM millimetres.
TRACE_TOKENS = ("Trace", "Tr")
TRACE_MM = 0.025


def is_borrowed(token: ColumnOrName) -> Column:
    """Check whether the token has the substitution marker, with or without a reading. False for null."""
    return coalesce(as_column(token).contains(SUBSTITUTED_MARKER), lit(False))


@built_once
def index_reading(token: ColumnOrName, off_scale: float | None = None) -> Column:
    """Parse an AQHI token as a number, ignoring substitution markers. Returns null if it is not numeric.

    ``10+`` is not numeric, so it also returns null unless ``off_scale`` provides a value for it.
    """
    token = as_column(token)
    stripped = replace(token, lit(SUBSTITUTED_MARKER), lit(""))
    # Fast path: nearly every token is a plain integer from 1 to 10, which needs no regex matching.
    reading = when(token.isin(*SCALE_TOKENS), token.try_cast("int").cast("double"))
    if off_scale is not None:
        reading = reading.when(trimmed(stripped) == OFF_SCALE_TOKEN, float(off_scale))
    return reading.otherwise(number(stripped))


def parse_aqhi_columns(
    token: ColumnOrName, off_scale: float | None = None
) -> dict[str, Column]:
    """Parse an AQHI token into ``aqhi`` and ``has_asterisk`` expressions for ``withColumns``."""
    return {"aqhi": index_reading(token, off_scale), "has_asterisk": is_borrowed(token)}


def parse_rain_columns(
    token: ColumnOrName, unreadable_mm: float | None = 0.0
) -> dict[str, Column]:
    """Parse a rainfall token into amount, trace flag and occurrence flag expressions for ``withColumns``.

    A token that is neither a trace nor a number is imputed as ``unreadable_mm``. The default treats
    it as a dry day; pass ``None`` to leave the amount null.
    """
    is_trace = coalesce(trimmed(token).isin(*TRACE_TOKENS), lit(False))
    amount = when(is_trace, TRACE_MM).otherwise(
        coalesce(number(token), lit(unreadable_mm))
    )
    return {
        "rain_mm_imputed": amount,
        "rain_trace_flag": is_trace.cast("int"),
        "rain_occurrence_flag": (amount > 0).cast("int"),
    }


def threshold_flag(value: ColumnOrName, threshold: Column | float) -> Column:
    """Return 1 if the value is at or above the threshold, 0 if it is below, and null if it is null."""
    return (as_column(value) >= threshold).cast("int")
