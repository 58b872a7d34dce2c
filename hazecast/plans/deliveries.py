"""Jobs that ingest catalogues and boundaries from additional regions. An invalid file does not block the others."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnull,
    least,
    posexplode_outer,
    struct,
    when,
)

from hazecast.functions.arrays import skip_first
from hazecast.functions.delimited import (
    csv_grid,
    has_overlong_record,
    header_names,
    header_index,
)
from hazecast.functions.geometry import dms_to_degrees
from hazecast.functions.text import null_if_empty, number, strip_byte_order_mark
from hazecast.jobs import job
from hazecast.operators.columns import with_columns_no_pushdown
from hazecast.sources.boundaries import (
    parse_collection_features,
    read_districts,
    with_size_and_extent,
)
from hazecast.sources.inputs import read_table, repartition_files
from hazecast.sources.landing import CATALOGUE_HEADERS, OPTIONAL_COLUMNS
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

_HEADERS = {
    table.removesuffix("_stations"): headers
    for table, headers in CATALOGUE_HEADERS.items()
}
_NAME_COLUMNS = ("station_name", "name_zh", "address")
_COORDINATES = {"lon": "longitude", "lat": "latitude"}
_URL_COLUMNS = ("all_year_url", "current_year_url", "max_url", "mean_url", "min_url")


def read_catalogue_entries(files_df: DataFrame) -> DataFrame:
    """Parse catalogue files into one row per record, with a zero-based ``entry_no``, and one row per invalid file.

    Columns are resolved from each file's own header. ``status`` is the first match among ``bad_encoding``,
    ``missing_column``, ``bad_record`` (more fields than the header), ``no_records`` and ``ok``.
    """

    def find_column_index(column: str) -> Column:
        header_by_kind = {
            kind: headers[column]
            for kind, headers in _HEADERS.items()
            if column in headers
        }
        return coalesce(
            *(
                when(col("kind") == kind, header_index("header", name))
                for kind, name in header_by_kind.items()
            )
        )

    def get_field(column: str) -> Column:
        return get("fields", col("positions")[column])

    columns = (*_NAME_COLUMNS, *_COORDINATES.values(), *_URL_COLUMNS)
    text = col("file_bytes").cast("string")
    required_indices = (
        col("positions")[column] for column in columns if column not in OPTIONAL_COLUMNS
    )
    status = (
        when(isnull("grid"), "bad_encoding")
        .when(least(*required_indices) < 0, "missing_column")
        .when(has_overlong_record("grid"), "bad_record")
        .when(array_size("grid") < 2, "no_records")
        .otherwise("ok")
    )
    parsed_df = (
        repartition_files(files_df, "catalogue_id")
        .withColumn("text", when(is_valid_utf8(text), strip_byte_order_mark(text)))
        .withColumn("grid", csv_grid("text"))
        .withColumn("header", header_names("grid"))
        .withColumn(
            "positions",
            struct(*(find_column_index(column).alias(column) for column in columns)),
        )
        .withColumn("status", status)
    )
    metadata_cols = ("catalogue_id", "folder", "kind", "status")
    records = posexplode_outer(
        when(col("status") == "ok", skip_first("grid", 1))
    ).alias("entry_no", "fields")
    fields_df = parsed_df.select(*metadata_cols, "positions", records).withColumns(
        {column: get_field(column) for column in columns}
    )
    coordinate_cols = (
        when(col("kind") == "air", dms_to_degrees(column))
        .otherwise(number(column))
        .alias(name)
        for name, column in _COORDINATES.items()
    )
    name_cols, url_cols = (
        [null_if_empty(column).alias(column) for column in group]
        for group in (_NAME_COLUMNS, _URL_COLUMNS)
    )
    return fields_df.select(
        *metadata_cols,
        col("entry_no").cast("bigint"),
        *name_cols,
        *coordinate_cols,
        *url_cols,
    )


def read_boundary_features(files_df: DataFrame) -> DataFrame:
    """Parse GeoJSON files into one row per ``feature``, with a zero-based ``feature_no``, and one row per invalid file.

    ``status`` is the first match among ``absent``, ``unreadable``, ``no_features`` and ``ok``.
    """
    features = {
        "features": parse_collection_features(strip_byte_order_mark(col("body")))
    }
    status = (
        when(isnull("body"), "absent")
        .when(isnull("features"), "unreadable")
        .when(array_size("features") == 0, "no_features")
        .otherwise("ok")
    )
    parsed_df = with_columns_no_pushdown(
        repartition_files(files_df, "boundary_id"), features
    ).withColumn("status", status)
    exploded_df = parsed_df.select(
        "boundary_id",
        "folder",
        "status",
        posexplode_outer("features").alias("feature_no", "feature"),
    )
    return exploded_df.withColumn("feature_no", col("feature_no").cast("bigint"))


@job
def catalogue_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw station catalogues into a typed ``<kind>_catalogue`` table per kind, and quarantine invalid files."""
    entries_df = staged(
        read_catalogue_entries(read_table(spark, data_dir, "catalogue_files"))
    )
    valid_df = entries_df.filter(col("status") == "ok").drop("status")
    invalid_df = entries_df.filter(col("status") != "ok")
    OutputFolder(spark, output_dir).write_all(
        tables={
            f"{kind}_catalogue": valid_df.filter(col("kind") == kind)
            for kind in _HEADERS
        },
        exports={
            "quarantine/catalogues": invalid_df.select(
                "catalogue_id", "folder", "kind", _reason_column()
            )
        },
    )
    return entries_df


@job
def boundary_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest GeoJSON files into the ``shapes`` table for spatial joins with stations, and quarantine invalid files."""
    features_df = read_boundary_features(read_table(spark, data_dir, "boundary_files"))
    shapes_df = read_districts(
        repartition_files(features_df, "boundary_id", "feature_no"),
        keep=("boundary_id", "folder", "status"),
    )
    shapes_df = staged(shapes_df.withColumnRenamed("index_right", "feature_no"))
    valid_df = shapes_df.filter(col("status") == "ok")
    invalid_df = shapes_df.filter(col("status") != "ok")
    OutputFolder(spark, output_dir).write_all(
        tables={"shapes": valid_df.drop("status")},
        exports={
            "quarantine/boundaries": invalid_df.select(
                "boundary_id", "folder", _reason_column()
            )
        },
    )
    invalid_files_df = invalid_df.select("boundary_id", "folder", "status")
    return with_size_and_extent(valid_df).unionByName(
        invalid_files_df, allowMissingColumns=True
    )


def _reason_column() -> Column:
    return col("status").alias("reason")
