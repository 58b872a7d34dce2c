"""Shared DuckDB SQL expressions and helpers for building queries."""

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x85]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, yielding null if it is invalid."""
    cast_expr = f"TRY_CAST({trim_sql(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{_NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_int_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 32-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN ({number(expr)}) % 1 = 0 THEN TRY_CAST({number(expr)} AS INTEGER) END"


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a ``YYYY-MM-DD`` calendar date, yielding null if it is invalid."""
    trimmed = trim_sql(expr)
    is_well_formed = f"regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {trimmed} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({trimmed} AS DATE) END"


def without_nan(column: str) -> str:
    """Return a select expression that replaces NaN with null and keeps the column name."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


def format_each(template: str, values: tuple | list) -> str:
    """Substitute each value for ``{0}`` in ``template`` and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


HISTORY_WINDOWS = ", ".join(
    [
        format_each(
            "lag(daily_max_aqhi, {0}) OVER (PARTITION BY station ORDER BY obs_date) AS lag{0}_aqhi",
            [1, 2, 3, 7],
        ),
        format_each(
            """CASE WHEN count(daily_max_aqhi)
                    OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN {0} PRECEDING AND 1 PRECEDING) = {0}
                THEN avg(daily_max_aqhi)
                    OVER (PARTITION BY station ORDER BY obs_date ROWS BETWEEN {0} PRECEDING AND 1 PRECEDING)
                END AS rolling{0}_mean_aqhi""",
            [3, 7, 14],
        ),
    ]
)

WEEKDAY_FEATURES = "(isodow(obs_date) - 1)::INTEGER AS day_of_week, (isodow(obs_date) >= 6)::INTEGER AS is_weekend"
