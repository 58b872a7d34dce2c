"""Parse and validate third-party daily weather CSV files, each with its own header and columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    get,
    least,
    posexplode,
    struct,
    when,
)

from hazecast.domain import TEMPERATURE_COLUMNS, WEATHER_MEASURES, WIND_COLUMNS
from hazecast.functions.arrays import skip_first
from hazecast.functions.dates import iso_date
from hazecast.functions.delimited import (
    csv_grid,
    has_overlong_record,
    header_names,
    header_index,
)
from hazecast.functions.text import null_if_empty, number, trimmed
from hazecast.sources.decoding import decode_files
from hazecast.sources.inputs import repartition_files

# Maps each column of the combined table to its header name in the source sheets.
HEADER_NAMES = {
    "obs_date": "date",
    "station_name": "WeatherStationName_en",
    "district": "District",
    "rain_mm": "rain_mm_imputed",
    **{name: name for name in (*WIND_COLUMNS, *TEMPERATURE_COLUMNS)},
}
REQUIRED_MEASURES = {
    "rain": ("rain_mm",),
    "wind": WIND_COLUMNS,
    "temp": TEMPERATURE_COLUMNS,
}


def check_sheets(sheets: DataFrame) -> DataFrame:
    """Validate each sheet and return its ``encoding``, ``status``, ``n_records`` and parsed content.

    The status is the first match among ``missing_column``, ``bad_record`` (more fields than the
    header), ``bad_date`` and ``ok``.
    """
    positions = struct(
        *(
            header_index("header", header).alias(name)
            for name, header in HEADER_NAMES.items()
        )
    )
    parsed = (
        repartition_files(decode_files(sheets), "sheet_id")
        .withColumn("grid", csv_grid("text"))
        .withColumns({"header": header_names("grid"), "records": skip_first("grid", 1)})
        .withColumn("positions", positions)
    )
    status = (
        when(_lacks_required_column(), "missing_column")
        .when(has_overlong_record("grid"), "bad_record")
        .when(exists("records", _has_bad_date), "bad_date")
        .otherwise("ok")
    )
    n_records = array_size("records").cast("bigint")
    return parsed.withColumns({"status": status, "n_records": n_records}).select(
        "sheet_id",
        "file_name",
        "kind",
        "encoding",
        "status",
        "n_records",
        "positions",
        "records",
    )


def read_records(checked_sheets: DataFrame) -> DataFrame:
    """Return one typed row per record of the sheets that ``check_sheets`` marked ``ok``."""
    records = posexplode(when(col("status") == "ok", col("records"))).alias(
        "position", "fields"
    )
    fields = col("fields")
    return checked_sheets.select("sheet_id", "kind", "positions", records).select(
        "sheet_id",
        (col("position") + 1).alias("record_no"),
        "kind",
        iso_date(_field(fields, "obs_date")).alias("obs_date"),
        *(
            null_if_empty(trimmed(_field(fields, name))).alias(name)
            for name in ("station_name", "district")
        ),
        *(number(_field(fields, name)).alias(name) for name in WEATHER_MEASURES),
    )


def _field(fields: Column, name: str) -> Column:
    return get(fields, col("positions")[name])


def _lacks_required_column() -> Column:
    def is_any_missing(measures: tuple[str, ...]) -> Column:
        return (
            least(
                *(
                    col("positions")[name]
                    for name in ("obs_date", "district", *measures)
                )
            )
            < 0
        )

    return coalesce(
        *(
            when(col("kind") == kind, is_any_missing(measures))
            for kind, measures in REQUIRED_MEASURES.items()
        )
    )


def _has_bad_date(fields: Column) -> Column:
    date_text = _field(fields, "obs_date")
    return (date_text != "") & iso_date(date_text).isNull()
