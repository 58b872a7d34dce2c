"""Parser for monthly air-quality reports: a preamble, then one line per hour and one column per station.

Reports are parsed into *runs*. A run is a single row holding one station's values for consecutive
hours on one date, normally a full day. This cuts the rows to store, join and sort by a factor of 24.
Runs are exploded into individual cells only at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    explode_outer,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from hazecast.domain import Period
from hazecast.functions.arrays import split_at_indices, find_indices, skip_first
from hazecast.functions.building import built_once
from hazecast.functions.dates import iso_date
from hazecast.functions.delimited import (
    skip_preamble,
    first_line,
    has_excess_fields,
    header_index,
    split_fields,
    normalize_line_endings,
)
from hazecast.functions.readings import index_reading
from hazecast.functions.text import null_if_empty, trimmed, whole_number
from hazecast.operators.dedup import keep_first_with_aggregates
from hazecast.operators.timeseries import forward_fill
from hazecast.sources.decoding import decode_files
from hazecast.sources.inputs import repartition_files

# The publisher's file layout and naming conventions.
PREAMBLE_LINES = 7
DATE_COLUMN = "Date"
HOUR_COLUMN = "Hour"
SUMMARY_HOUR = "Daily Max"
OFFICIAL_NAME_SUFFIX = "_Eng.csv"
REPORT_EXTENSION = ".csv"

MONTH_KEY = ("folder", "yyyymm")

_FIRST_RECORD_LINE = PREAMBLE_LINES + 2


def month_list(period: Period) -> Column:
    """Return the period's months as an array of ``YYYYMM`` strings."""
    return split(lit(",".join(period.months())), ",")


def months_in_name(period: Period) -> Column:
    """Return the period's months that appear in ``file_name``, or null if it lacks the CSV extension."""
    name = col("file_name")
    return when(
        name.endswith(REPORT_EXTENSION),
        F.filter(month_list(period), lambda month: name.contains(month)),
    )


def expected_months(files: DataFrame, period: Period) -> DataFrame:
    """Return one row per ``folder`` and ``yyyymm`` for which a report is expected."""
    return (
        files.select("folder")
        .distinct()
        .withColumn("yyyymm", explode(month_list(period)))
    )


def match_files_to_months(files: DataFrame, period: Period) -> DataFrame:
    """Return one row per file and month (``yyyymm``) of the period that appears in its name."""
    return files.withColumn("yyyymm", explode(months_in_name(period)))


def file_priority_order() -> list[Column]:
    """Return the sort keys for a month's candidate files: the official name first, then names by code point."""
    name = col("file_name")
    return [name != concat("yyyymm", lit(OFFICIAL_NAME_SUFFIX)), name]


def open_files(files: DataFrame) -> DataFrame:
    """Replace each file's bytes with its ``encoding`` and ``text``, and repartition by ``file_id``."""
    # Decode first, because Spark does not preserve partitioning information across a Python UDF.
    return repartition_files(
        decode_files(files).drop("file_bytes", "has_bom"), "file_id"
    )


def open_selected_files(files: DataFrame, period: Period) -> DataFrame:
    """Return ``open_files`` output for the top-priority file per folder and month, with ``yyyymm`` and ``n_candidates``.

    Files are selected by name alone and the selection is joined back on the existing partitioning, so
    each file is shuffled only once, by ``file_id``, regardless of how many candidates a month has.
    """
    matches = match_files_to_months(
        files.select("file_id", "folder", "file_name"), period
    )
    selected = keep_first_with_aggregates(
        matches, MONTH_KEY, file_priority_order(), count("*").alias("n_candidates")
    )
    candidates = open_files(files.filter(array_size(months_in_name(period)) > 0))
    return candidates.join(
        selected.select("file_id", "yyyymm", "n_candidates").hint("shuffle_hash"),
        "file_id",
    )


def describe_encodings(files: DataFrame) -> DataFrame:
    """Return each file's encoding, byte order mark flag, character and line counts, and header line."""
    decoded_files = decode_files(files.select("file_id", "file_bytes"))
    # A trailing newline produces an empty last element, which does not count as a line.
    n_lines = array_size("pieces") - (element_at("pieces", -1) == "").cast("int")
    return decoded_files.withColumn(
        "pieces", split(normalize_line_endings("text"), "\n")
    ).select(
        "file_id",
        "encoding",
        "has_bom",
        length("text").cast("bigint").alias("n_chars"),
        n_lines.cast("bigint").alias("n_lines"),
        when(n_lines > PREAMBLE_LINES, get("pieces", PREAMBLE_LINES)).alias(
            "header_line"
        ),
    )


def check_files(files: DataFrame) -> DataFrame:
    """Replace each file's bytes with its ``encoding`` and a ``readable`` flag, without a shuffle."""
    return _with_layout(decode_files(files)).select(
        *files.drop("file_bytes").columns, "encoding", "readable"
    )


def read_runs(decoded_files: DataFrame) -> DataFrame:
    """Parse decoded files into one row per run, keeping each file's lineage columns and ``readable`` flag.

    Each run has a ``station``, ``column_no`` and ``obs_date``, its starting ``line_no`` and ``hour_index``,
    and ``n_hours`` newline-delimited values in ``tokens``. Files without cells are kept with a null
    station so that the ingest log can be built in the same pass.
    """
    file_columns = (*_lineage_columns(decoded_files), "readable")
    start_line = get("run", 0)
    wide = (
        _with_layout(decoded_files)
        .withColumn(
            "lines", F.filter(_lines(), lambda line: line["hour_index"].isNotNull())
        )
        .withColumn("starts", _run_starts())
        .withColumn("run", explode_outer(split_at_indices("lines", "starts")))
        .select(
            *file_columns,
            when(start_line.isNotNull(), col("stations")).alias("stations"),
            start_line["line_no"].alias("line_no"),
            start_line["hour_index"].alias("hour_index"),
            null_if_empty(_date_text(start_line)).alias("date_text"),
            col("run.fields").alias("records"),
        )
    )
    # The date appears only on the first line of each day, so forward-fill it.
    filled = forward_fill(wide, "date_text", ["file_id"], "line_no").withColumn(
        "obs_date", iso_date("date_text")
    )
    cells = transform("records", lambda fields: get(fields, col("column_no") - 1))
    run_columns = {
        "n_hours": array_size("records"),
        "tokens": array_join(cells, "\n", null_replacement=""),
    }
    return (
        filled.select("*", inline_outer("stations"))
        .withColumns(
            {
                name: when(isnotnull("station"), value)
                for name, value in run_columns.items()
            }
        )
        .select(
            *file_columns,
            "station",
            "column_no",
            "obs_date",
            "line_no",
            "hour_index",
            *run_columns,
        )
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per cell, each with its own ``line_no``, ``hour_index`` and ``token``."""
    cells = runs.select("*", posexplode(split("tokens", "\n")).alias("offset", "token"))
    shifted_columns = {
        name: col(name) + col("offset") for name in ("line_no", "hour_index")
    }
    return cells.withColumns(shifted_columns).drop("offset", "n_hours", "tokens")


def read_cells(decoded_files: DataFrame) -> DataFrame:
    """Return one row per hourly line and station column of each readable file. Missing fields become null."""
    cells = explode_runs(read_runs(decoded_files)).withColumn(
        "aqhi_raw", null_if_empty("token")
    )
    return cells.select(
        "file_id",
        "line_no",
        "column_no",
        "obs_date",
        "hour_index",
        "station",
        "aqhi_raw",
    )


def read_summaries(decoded_files: DataFrame) -> DataFrame:
    """Return each summary line's ``stated_max`` per station, with the ``hourly_max`` of the preceding lines."""
    is_summary = trimmed(get("fields", col("hour_at"))) == SUMMARY_HOUR
    lines = (
        _with_layout(decoded_files)
        .select("file_id", "stations", "hour_at", inline(_lines()))
        .filter(isnotnull("hour_index") | is_summary)
        .withColumn("summary_line", when(isnull("hour_index"), col("line_no")))
    )
    backfilled = forward_fill(
        lines, "summary_line", ["file_id"], desc("line_no")
    ).dropna(subset="summary_line")
    is_summary_row = col("line_no") == col("summary_line")
    return (
        backfilled.select("*", inline_outer("stations"))
        .filter(isnotnull("station"))
        .withColumn("token", get("fields", col("column_no") - 1))
        .withColumn("reading", index_reading("token"))
        .groupBy("file_id", "summary_line", "column_no", "station")
        .agg(
            F.max(when(is_summary_row, col("reading"))).alias("stated_max"),
            F.max(when(~is_summary_row, col("reading"))).alias("hourly_max"),
        )
        .withColumnRenamed("summary_line", "line_no")
    )


def _lineage_columns(decoded_files: DataFrame) -> list[str]:
    return [name for name in decoded_files.columns if name != "text"]


def _with_layout(decoded_files: DataFrame) -> DataFrame:
    """Add layout columns. A file is ``readable`` if it has date and hour headers and no line has excess fields."""
    has_extra_fields = has_excess_fields("body", array_size("header"))
    return (
        decoded_files.withColumn("body", skip_preamble("text", PREAMBLE_LINES))
        .withColumn("header", _header_fields())
        .withColumns(
            {
                "date_at": header_index("header", DATE_COLUMN),
                "hour_at": header_index("header", HOUR_COLUMN),
            }
        )
        .withColumns(
            {
                "readable": (least("date_at", "hour_at") >= 0) & ~has_extra_fields,
                "stations": _stations(),
            }
        )
    )


@built_once
def _header_fields() -> Column:
    return transform(split_fields(first_line("body")), trimmed)


@built_once
def _stations() -> Column:
    """Return the ``station`` and ``column_no`` of every header column except the date and hour."""
    columns = transform(
        "header",
        lambda name, idx: struct(name.alias("station"), (idx + 1).alias("column_no")),
    )
    return F.filter(
        columns, lambda column: ~column["station"].isin(DATE_COLUMN, HOUR_COLUMN)
    )


@built_once
def _lines() -> Column:
    """Return the ``line_no``, ``hour_index`` and ``fields`` of each line, or null for an unreadable file."""

    def parse_line(fields: Column, idx: Column) -> Column:
        return struct(
            (idx + _FIRST_RECORD_LINE).alias("line_no"),
            whole_number(get(fields, col("hour_at"))).alias("hour_index"),
            fields.alias("fields"),
        )

    records = transform(skip_first(split("body", "\n"), 1), split_fields)
    return when(col("readable"), transform(records, parse_line))


@built_once
def _run_starts() -> Column:
    """Return the indices in ``lines`` that start a run: the first line, a dated line, or a line or hour gap."""

    def is_run_start(line: Column, idx: Column) -> Column:
        prev_line = get("lines", idx - 1)
        line_delta, hour_delta = (
            line[name].cast("bigint") - prev_line[name]
            for name in ("line_no", "hour_index")
        )
        return (
            (idx == 0)
            | (_date_text(line) != "")
            | (line_delta != 1)
            | (hour_delta != 1)
        )

    return find_indices("lines", is_run_start)


def _date_text(line: Column) -> Column:
    return get(line["fields"], col("date_at"))
