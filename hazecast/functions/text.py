"""String cleaning and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, nanvl, nullif, substr, substring, when

from hazecast.functions.building import ColumnOrName, as_column, built_once

BYTE_ORDER_MARK = "\ufeff"

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Fast path: nearly all values match these patterns, which need no trimming and cannot overflow.
_PLAIN_DECIMAL = r"\A[0-9]{1,15}+(?:\.[0-9]++)?\z"
_PLAIN_INTEGER = r"\A[0-9]{1,9}+\z"


@built_once
def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Trimming a character set is slow, so skip it when both ends are visible ASCII characters.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(as_column(text), lit(""))


@built_once
def null_if_nan(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None).cast("double"))


@built_once
def number(text: ColumnOrName) -> Column:
    """Parse trimmed text as a finite double, returning null if it is invalid.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and ``2f``.
    """
    text = as_column(text)
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double")).otherwise(
        _parse_general_number(text)
    )


@built_once
def whole_number(text: ColumnOrName) -> Column:
    """Parse trimmed text as a 32-bit integer (``7``, ``07``, ``7.0``), returning null if it is invalid."""
    text = as_column(text)
    value = _parse_general_number(text)
    return when(text.rlike(_PLAIN_INTEGER), text.try_cast("int")).when(
        value % 1 == 0, value.try_cast("int")
    )


def _parse_general_number(text: Column) -> Column:
    stripped = btrim(text, lit(WHITE_SPACE))
    value = stripped.try_cast("double")
    return when(stripped.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)
