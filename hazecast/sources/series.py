"""Parse downloaded daily weather series by field position and join them to station catalogues."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    split,
    when,
)

from hazecast.functions.building import built_once
from hazecast.functions.dates import date_from_parts
from hazecast.functions.delimited import (
    skip_preamble,
    first_line,
    has_excess_fields,
    raw_fields,
    unquoted,
)
from hazecast.functions.text import number, whole_number
from hazecast.operators.columns import with_tag_columns, with_columns_no_pushdown
from hazecast.sources.inputs import repartition_files

# Source file layout: three preamble lines precede the header. Field positions are zero-based.
PREAMBLE_LINES = 3
FIELD_POSITIONS = {"year_text": 0, "month_text": 1, "day_text": 2, "value_text": 7}

# Ordered from worst to best. A station takes the worst status among its links.
STATUSES = ("no_link", "absent", "unreadable", "bad_date", "ok")

ENTRY_KEY = ("kind", "entry_no")

_HEADER_LINE = PREAMBLE_LINES + 1


@dataclass(frozen=True)
class WeatherKind:
    """Configuration for a weather station catalogue and the parsing of its series.

    ``links`` maps each measure to the catalogue column holding its series URL. With ``strict_dates``,
    a single value with an invalid date rejects the whole station instead of just that line.
    ``located_by`` is the join key used to assign districts to daily records. When joining by name,
    stations that share a name also match each other's districts.
    """

    name: str
    links: Mapping[str, str]
    strict_dates: bool = True
    located_by: str = "station_name"

    @property
    def main_measure(self) -> str:
        """The first or only measure."""
        return next(iter(self.links))

    @property
    def catalogue(self) -> str:
        """The name of the input table that lists the stations."""
        return f"{self.name}_stations"

    @property
    def station_map(self) -> str:
        """The name of the output table that maps stations to districts."""
        return f"{self.name}_station_map"

    def table(self, form: str) -> str:
        """Return the name of the output table holding the stations' weather data in the given form."""
        return f"{self.name}_{form}"

    @property
    def quarantine(self) -> str:
        """The name of the export that lists the stations whose series fail validation."""
        return f"quarantine/{self.catalogue}"


RAIN_KIND = WeatherKind(
    "rain",
    {"rain_mm_imputed": "all_year_url"},
    strict_dates=False,
    located_by="entry_no",
)
WIND_KIND = WeatherKind("wind", {"daily_mean_wspd": "all_year_url"})
TEMP_KIND = WeatherKind(
    "temp",
    {
        "daily_mean_temp": "mean_url",
        "daily_max_temp": "max_url",
        "daily_min_temp": "min_url",
    },
)
WEATHER_KINDS = (RAIN_KIND, WIND_KIND, TEMP_KIND)


def read_lines(series: DataFrame) -> DataFrame:
    """Return ``url``, ``line_no`` and the raw fields for each non-blank line of every readable series."""
    lines = _split_body_lines(repartition_files(series.select("url", "body"), "url"))
    return lines.filter(isnotnull("line_no")).select("url", "line_no", *FIELD_POSITIONS)


def get_catalogue_links(catalogue: DataFrame, kind: WeatherKind) -> DataFrame:
    """Unpivot the catalogue to one row per entry and ``measure``, with the ``url`` of its series."""
    id_columns = ["entry_no", "station_name"]
    urls = catalogue.select(
        *id_columns,
        *(col(url_column).alias(measure) for measure, url_column in kind.links.items()),
    )
    links = urls.unpivot(id_columns, list(kind.links), "measure", "url")
    return with_tag_columns(links, kind=kind.name).withColumn(
        "strict_dates", lit(kind.strict_dates)
    )


def read_linked_lines(links: DataFrame, series: DataFrame) -> DataFrame:
    """Parse the series referenced by ``get_catalogue_links`` into lines with their entry and ``measure``.

    ``links`` may mix weather kinds. Each line has ``line_no``, ``value_text``, ``obs_date`` (null if
    invalid) and ``standing``, an index into ``STATUSES``. Every link also gets a placeholder row with
    a null ``line_no``, so it has a status even if nothing could be read. The result stays partitioned
    by entry.
    """
    linked_series = series.select("url", "body").join(
        links.select("url"), "url", "left_semi"
    )
    # Force a sort-merge join: bodies compress so well that Spark could underestimate their size and broadcast them.
    bodies = links.join(linked_series.hint("merge"), "url", "left")
    lines = _split_body_lines(
        repartition_files(bodies, *ENTRY_KEY, n_files=links.count())
    )
    date_parts = {
        name: whole_number(f"{name}_text") for name in ("year", "month", "day")
    }
    dated_lines = with_columns_no_pushdown(
        lines.withColumns(date_parts),
        {"obs_date": date_from_parts(*map(col, date_parts))},
    )
    return dated_lines.select(
        *ENTRY_KEY,
        "station_name",
        "measure",
        "line_no",
        "obs_date",
        "value_text",
        _status_index(),
    )


def get_entry_statuses(lines: DataFrame) -> DataFrame:
    """Aggregate ``read_linked_lines`` output to each catalogue entry's ``status`` and, if ok, ``n_lines``."""
    status = _status_from_index(F.min("standing"))
    return lines.groupBy(*ENTRY_KEY, "station_name").agg(
        status.alias("status"), when(status == "ok", count("line_no")).alias("n_lines")
    )


def with_entry_status(lines: DataFrame) -> DataFrame:
    """Add the entry's ``status`` to each row of ``read_linked_lines``. Each window spans at most three files."""
    worst_index = F.min("standing").over(Window.partitionBy(*ENTRY_KEY))
    return lines.withColumn("status", _status_from_index(worst_index)).drop("standing")


def _status_from_index(status_index: Column) -> Column:
    return get(lit(list(STATUSES)), status_index)


def _split_body_lines(series: DataFrame) -> DataFrame:
    """Explode each ``body`` into a placeholder row and its non-blank lines. ``readable`` is null for a null body."""
    n_fields = col("n_fields")
    validated = (
        series.withColumn("table", skip_preamble("body", PREAMBLE_LINES))
        .withColumn("n_fields", array_size(raw_fields(first_line("table"))))
        .withColumn(
            "readable",
            (n_fields > max(FIELD_POSITIONS.values()))
            & ~has_excess_fields("table", n_fields),
        )
    )
    lines = posexplode_outer(when(col("readable"), split("table", "\n"))).alias(
        "position", "line"
    )
    position = col("position")
    records = (
        validated.select(*series.drop("body").columns, "readable", lines)
        .filter(~col("line").eqNullSafe(""))
        .withColumns(
            {
                "line_no": when(position > 0, position + _HEADER_LINE),
                "fields": raw_fields("line"),
            }
        )
    )
    return with_columns_no_pushdown(
        records, {name: _field(index) for name, index in FIELD_POSITIONS.items()}
    )


@built_once
def _field(position: int) -> Column:
    field = get("fields", position)
    return when(isnotnull("line_no") & ~field.isin("", '""'), unquoted(field))


@built_once
def _status_index() -> Column:
    is_invalid_date = (
        isnull("obs_date") & isnotnull("year") & isnotnull("month") & isnotnull("day")
    )
    return (
        when(isnull("url"), STATUSES.index("no_link"))
        .when(isnull("readable"), STATUSES.index("absent"))
        .when(~col("readable"), STATUSES.index("unreadable"))
        .when(
            col("strict_dates") & is_invalid_date & number("value_text").isNotNull(),
            STATUSES.index("bad_date"),
        )
        .otherwise(STATUSES.index("ok"))
        .alias("standing")
    )
