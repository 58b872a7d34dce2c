"""Parsing of CSV text stored in a column, for files that Spark's CSV reader cannot handle.

Spark's reader applies one header to all files and drops blank lines, whereas these files each have
their own header, often after a preamble with a fixed line count. A *grid* is an array of records,
each an array of fields, with the header first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from hazecast.functions.building import ColumnOrName, as_column, built_once
from hazecast.functions.text import trimmed

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_FIELD_IN_LINE = r'(?:"(?:[^"\n]++|"")*+")?+[^,\n]*+'
_FIELD_IN_TEXT = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_IN_TEXT = rf"({_FIELD_IN_TEXT}(?:,{_FIELD_IN_TEXT})*+)(?:\r?\n|\z)"


def normalize_line_endings(text: ColumnOrName) -> Column:
    """Replace every CRLF with LF."""
    return replace(text, lit("\r\n"), lit("\n"))


def skip_preamble(text: ColumnOrName, preamble_lines: int) -> Column:
    """Drop the preamble and normalize line endings. The result is empty if the text ends before the header."""
    header_start = length(substring_index(text, "\n", preamble_lines)) + 2
    return normalize_line_endings(substr(text, header_start))


def first_line(text: ColumnOrName) -> Column:
    """Return the text before the first LF."""
    return substring_index(text, "\n", 1)


def has_excess_fields(text: ColumnOrName, n_fields: Column) -> Column:
    """Check whether any line after the first has more than ``n_fields`` fields, in one scan without splitting."""
    excess_fields_pattern = concat(
        lit(rf"\n(?:{_FIELD_IN_LINE},){{"), n_fields.cast("string"), lit("}+")
    )
    return regexp_like(text, excess_fields_pattern)


@built_once
def raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields with quotes intact, for callers that only need to unquote a few of them."""
    record = as_column(record)
    return when(record.contains('"'), _split_quoted_fields(record)).otherwise(
        split(record, ",")
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming them."""
    unquoted_fields = transform(_split_quoted_fields(record), unquoted)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _split_quoted_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records. Quoted fields may span multiple lines."""
    records = regexp_extract_all(text, lit(_RECORD_IN_TEXT), 1)
    return array_remove(records, "")


@built_once
def csv_grid(text: ColumnOrName) -> Column:
    """Parse standard CSV text into a grid, skipping empty lines."""
    return transform(split_records(text), split_fields)


@built_once
def header_names(grid: ColumnOrName) -> Column:
    """Return the trimmed column names from a grid's header, or an empty array if the grid is empty."""
    return coalesce(transform(get(grid, 0), trimmed), array())


@built_once
def has_overlong_record(grid: ColumnOrName) -> Column:
    """Check whether any record in a grid has more fields than the header."""
    max_fields = array_max(transform(grid, array_size))
    return coalesce(max_fields > array_size(get(grid, 0)), lit(False))


def header_index(header: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of the first column with this name, or -1, for which ``F.get`` returns null."""
    return (array_position(header, name) - 1).cast("int")
