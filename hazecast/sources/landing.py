"""Ingestion of a landing folder of downloaded files into the input tables.

The folder may contain any of the following, each as a file or a folder of files::

    reports/<network>/*              monthly reports
    boundaries                       GeoJSON feature collections
    air_stations, rain_stations, wind_stations, temp_stations        catalogues as CSV with a header
    series/*                         weather series, each named after the last segment of its URL
    sheets/<rain|wind|temp>/*        supplied weather sheets
    hourly_cells, station_days, forecast_log                         large tables as CSV with a header

Spark's file sources skip zero-byte files, so those do not appear in the tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import DoubleType, StructType

from hazecast.functions.arrays import skip_first
from hazecast.functions.delimited import csv_grid, header_names, header_index
from hazecast.functions.text import null_if_empty, number
from hazecast.operators.columns import (
    MissingColumnsError,
    require_columns,
    strip_column_names,
    union_all,
)
from hazecast.operators.ordering import with_rank
from hazecast.sources.decoding import decode_files
from hazecast.sources.inputs import SCHEMAS, read_table, table_path
from hazecast.sources.series import WEATHER_KINDS
from hazecast.storage.filesystem import StoragePath
from hazecast.storage.scratch import checkpoint_eagerly

# Maps each column to its header name in the published catalogues.
_WEATHER_SITE_HEADERS = {
    "station_name": "WeatherStationName_en",
    "name_zh": "WeatherStationName_uc",
    "longitude": "GeometryLongitude",
    "latitude": "GeometryLatitude",
}
CATALOGUE_HEADERS = {
    "air_stations": {
        "station_name": "StationName",
        "name_zh": "中文名稱",
        "address": "ENGLISH_ADDRESS",
        "station_type": "TYPES_OF_AIR_QUALITY_MONITORING",
        "longitude": "LONGITUDE",
        "latitude": "LATITUDE",
        "website": "WEBSITE",
    },
    "rain_stations": {
        **_WEATHER_SITE_HEADERS,
        "all_year_url": "DailyTotalRainfall_AllYear_url",
        "current_year_url": "DailyTotalRainfall_CurrentYear_url",
    },
    "wind_stations": {
        **_WEATHER_SITE_HEADERS,
        "all_year_url": "DailyMeanWindSpeed_AllYear_url",
        "current_year_url": "DailyMeanWindSpeed_CurrentYear_url",
    },
    "temp_stations": {
        **_WEATHER_SITE_HEADERS,
        "max_url": "DailyMaximumTemperature_AllYear_url",
        "mean_url": "DailyMeanTemperature_AllYear_url",
        "min_url": "DailyMinimumTemperature_AllYear_url",
    },
}
OPTIONAL_COLUMNS = ("name_zh", "address", "station_type", "website", "current_year_url")


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under a path as ``folder``, ``file_name``, ``modified_at`` and ``file_bytes``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        regexp_replace("path", "/[^/]*$", "").alias("folder"),
        _last_segment("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def scan_reports(spark: SparkSession, path: str) -> DataFrame:
    """Build ``report_files`` from a folder with one subfolder per monitoring network."""
    files = scan_files(spark, path).withColumnRenamed("modified_at", "arrived_at")
    return files.withColumn("file_id", monotonically_increasing_id())


def scan_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Build ``weather_sheets`` from a folder with one subfolder per weather kind."""
    files = scan_files(spark, path)
    return files.withColumns(
        {"sheet_id": monotonically_increasing_id(), "kind": _last_segment("folder")}
    )


def scan_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Build ``district_shapes`` from GeoJSON feature collections, numbering features from 0 in file order."""
    collections = decode_files(scan_files(spark, path))
    features = posexplode(
        from_json("text", "features array<string>")["features"]
    ).alias("position", "feature")
    ranked = _with_file_order_rank(
        collections.select("folder", "file_name", features), "feature_no"
    )
    return ranked.withColumn("feature_no", col("feature_no") - 1)


def scan_catalogue(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a station catalogue from CSV with a header, in any supported encoding.

    Entries are numbered from 1 in file order, which determines the station selected for each district.
    """
    headers = CATALOGUE_HEADERS[table]
    parsed = decode_files(scan_files(spark, path)).withColumn("grid", csv_grid("text"))
    parsed = checkpoint_eagerly(
        parsed.select(
            "folder", "file_name", "grid", header_names("grid").alias("header")
        )
    )
    _require_headers(
        parsed,
        [header for name, header in headers.items() if name not in OPTIONAL_COLUMNS],
    )

    id_field, *data_fields = StructType.fromDDL(SCHEMAS[table])
    typed_columns = {}
    for field in data_fields:
        text = get("fields", header_index("header", headers[field.name]))
        typed_columns[field.name] = (
            number(text)
            if isinstance(field.dataType, DoubleType)
            else null_if_empty(text)
        )
    records = parsed.select(
        "*", posexplode(skip_first("grid", 1)).alias("position", "fields")
    )
    return _with_file_order_rank(
        records.withColumns(typed_columns).drop("grid", "header", "fields"),
        id_field.name,
    )


def scan_series(
    spark: SparkSession, path: str, catalogues: list[DataFrame]
) -> DataFrame:
    """Build ``series_files`` with one row per catalogue URL that has a downloaded file."""
    url_arrays = (
        array(*(name for name in df.columns if name.endswith("_url")))
        for df in catalogues
    )
    urls = union_all(
        df.select(explode(arr).alias("url"))
        for df, arr in zip(catalogues, url_arrays, strict=True)
    )
    expected_files = urls.distinct().withColumn("file_name", _last_segment("url"))
    files = decode_files(scan_files(spark, path).join(expected_files, "file_name"))
    return files.withColumnsRenamed({"modified_at": "fetched_at", "text": "body"})


def scan_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a large table from splittable UTF-8 CSV with a header and one record per line.

    Columns are matched by trimmed name, and values that cannot be cast to the column's type become null.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    raw_df = strip_column_names(
        spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    )
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    return require_columns(raw_df, schema.names, table).withColumns(typed_columns)


def land_files(spark: SparkSession, raw_dir: str, data_dir: str) -> list[str]:
    """Ingest each source in ``raw_dir`` into a new data directory and return the names of the tables written."""
    raw_path = StoragePath(spark, raw_dir)
    source_paths = {
        name.partition(".")[0]: str(raw_path / name) for name in raw_path.child_names()
    }
    written = []

    def ingest(
        table: str, source: str, scan: Callable[[SparkSession, str], DataFrame]
    ) -> None:
        if source in source_paths:
            df = scan(spark, source_paths[source]).select(
                *StructType.fromDDL(SCHEMAS[table]).names
            )
            df.write.parquet(table_path(data_dir, table))
            written.append(table)

    ingest("report_files", "reports", scan_reports)
    ingest("weather_sheets", "sheets", scan_sheets)
    ingest("district_shapes", "boundaries", scan_boundaries)
    for table in CATALOGUE_HEADERS:
        ingest(table, table, partial(scan_catalogue, table=table))
    for table in ("hourly_cells", "station_days", "forecast_log"):
        ingest(table, table, partial(scan_csv_table, table=table))
    catalogues = [
        read_table(spark, data_dir, kind.catalogue)
        for kind in WEATHER_KINDS
        if kind.catalogue in written
    ]
    if catalogues:
        ingest("series_files", "series", partial(scan_series, catalogues=catalogues))
    return written


def _last_segment(path: str) -> Column:
    return substring_index(path, "/", -1)


def _with_file_order_rank(df: DataFrame, rank_column: str) -> DataFrame:
    return with_rank(df, rank_column, ["folder", "file_name", "position"])


def _require_headers(parsed_files: DataFrame, required: list[str]) -> None:
    missing_headers = parsed_files.select(
        "file_name", array_except(lit(required), "header").alias("missing")
    )
    invalid_file = missing_headers.filter(array_size("missing") > 0).first()
    if invalid_file:
        raise MissingColumnsError(
            f"{invalid_file.file_name} lacks the columns {', '.join(invalid_file.missing)}"
        )
