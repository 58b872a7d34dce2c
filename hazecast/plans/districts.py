"""Jobs that process the station catalogues and map stations to districts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least

from hazecast.domain import DISTRICT_COLUMNS, STUDY_PERIOD, Period
from hazecast.functions.geometry import dms_to_degrees, point_wkt
from hazecast.jobs import job
from hazecast.operators.columns import require_columns, with_tag_columns, union_all
from hazecast.operators.spatial import RegionGrid
from hazecast.plans.daily import aggregate_daily, with_features
from hazecast.plans.hourly import MonthlyReports
from hazecast.session import run_concurrently
from hazecast.sources.boundaries import PROPERTIES, read_districts, with_size_and_extent
from hazecast.sources.inputs import read_table
from hazecast.sources.series import WEATHER_KINDS, WeatherKind
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

MAP_COLUMNS = ("entry_no", "station_name", "geometry", "index_right", *PROPERTIES)


def build_district_grid(spark: SparkSession, data_dir: str) -> RegionGrid:
    """Build a spatial index of the district boundaries that can be reused across catalogues."""
    return RegionGrid(
        read_districts(read_table(spark, data_dir, "district_shapes")).drop(
            "geometry_type"
        )
    )


def locate_air_stations(catalogue_df: DataFrame, grid: RegionGrid) -> DataFrame:
    """Convert air station coordinates to decimal degrees and join each station to the districts that contain it."""
    stations_df = catalogue_df.select(
        "object_id",
        "station_name",
        dms_to_degrees("longitude").alias("lon"),
        dms_to_degrees("latitude").alias("lat"),
    )
    return grid.locate(stations_df, ["object_id"], "lon", "lat").select(
        *stations_df.columns, *DISTRICT_COLUMNS
    )


def locate_weather_stations(catalogue_df: DataFrame, grid: RegionGrid) -> DataFrame:
    """Add a WKT point to each weather station and join it to the districts that contain it."""
    stations_df = catalogue_df.withColumn(
        "geometry", point_wkt("longitude", "latitude")
    )
    return grid.locate(stations_df, ["entry_no"], "longitude", "latitude")


def station_maps(
    spark: SparkSession,
    data_dir: str,
    grid: RegionGrid,
    kinds: Sequence[WeatherKind] = WEATHER_KINDS,
) -> dict[str, DataFrame]:
    """Return the weather catalogues joined to their districts, keyed by output table name."""
    catalogues = {
        kind.station_map: read_table(spark, data_dir, kind.catalogue) for kind in kinds
    }
    return {
        name: locate_weather_stations(catalogue_df, grid)
        for name, catalogue_df in catalogues.items()
    }


def map_stations_to_districts(
    located_stations_df: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Return the distinct station-to-district mappings, as ``station`` and the district columns.

    ``overrides`` has the same columns and replaces the catalogue mapping for its stations. Use it
    for stations that are missing from the catalogue or have incorrect coordinates.
    """
    mapping_df = located_stations_df.select(
        col("station_name").alias("station"), *DISTRICT_COLUMNS
    )
    if overrides is not None:
        mapping_df = mapping_df.join(overrides, "station", "left_anti").unionByName(
            overrides.select(*mapping_df.columns)
        )
    return mapping_df.distinct()


def resolve_overrides(overrides: DataFrame, data_dir: str) -> DataFrame:
    """Add district names to a table of ``station`` and ``index_right``. Raises ``ValueError`` for an unknown feature."""
    overrides_df = require_columns(
        overrides, ("station", "index_right"), "the overrides"
    )
    overrides_df = overrides_df.select(
        col("station").cast("string"), col("index_right").cast("bigint")
    ).distinct()
    districts_df = read_districts(
        read_table(overrides.sparkSession, data_dir, "district_shapes")
    ).select(*DISTRICT_COLUMNS)
    if unknown := overrides_df.join(districts_df, "index_right", "left_anti").first():
        raise ValueError(
            f"the override of {unknown.station} names feature {unknown.index_right}, which does not exist"
        )
    return staged(
        overrides_df.join(districts_df, "index_right").select(
            "station", *DISTRICT_COLUMNS
        )
    )


def find_unmatched_stations(located_daily_df: DataFrame) -> DataFrame:
    """Return the stations that have no district on any day, with their row count as ``n_days``."""
    counts_df = located_daily_df.groupBy("station").agg(
        count("*").alias("n_days"), count("index_right").alias("n_located")
    )
    return counts_df.filter(col("n_located") == 0).drop("n_located")


def with_districts(daily_df: DataFrame, station_districts_df: DataFrame) -> DataFrame:
    """Left-join station-days to districts, giving one row per matching district. Unmatched stations are kept."""
    return daily_df.join(station_districts_df, "station", "left")


@job
def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GeoJSON boundaries as a table of each district's properties, size and extent."""
    return with_size_and_extent(
        read_districts(read_table(spark, data_dir, "district_shapes"))
    )


@job
def air_station_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the air catalogue's degree-minute-second coordinates and find each station's district."""
    return locate_air_stations(
        read_table(spark, data_dir, "air_stations"),
        build_district_grid(spark, data_dir),
    )


@job
def weather_station_districts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map every rain, wind and temperature station to its district.

    Writes one ``<kind>_station_map`` table per kind, with all catalogue columns.
    """
    output = OutputFolder(spark, output_dir)
    output.write_all(
        station_maps(spark, data_dir, build_district_grid(spark, data_dir))
    )
    maps_by_kind = {kind.name: output.read(kind.station_map) for kind in WEATHER_KINDS}
    return union_all(
        with_tag_columns(map_df.select(*MAP_COLUMNS), kind=name)
        for name, map_df in maps_by_kind.items()
    )


@job
def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's air and weather stations to identify where weather must be imputed."""
    air_df = read_table(spark, data_dir, "air_stations").select(
        col("object_id").alias("entry_no"),
        *(dms_to_degrees(name).alias(name) for name in ("longitude", "latitude")),
    )
    catalogues = {
        "air": air_df,
        **{
            kind.name: read_table(spark, data_dir, kind.catalogue)
            for kind in WEATHER_KINDS
        },
    }
    stations_df = union_all(
        with_tag_columns(df.select(*air_df.columns), kind=name)
        for name, df in catalogues.items()
    )
    counts_df = (
        build_district_grid(spark, data_dir)
        .matches(stations_df, ["kind", "entry_no"], "longitude", "latitude")
        .groupBy("index_right")
        .agg(*(count_if(col("kind") == name).alias(f"n_{name}") for name in catalogues))
    )
    districts_df = read_districts(
        read_table(spark, data_dir, "district_shapes")
    ).select("index_right", "district")
    lacks_weather = (col("n_air") > 0) & (
        least(*(f"n_{kind.name}" for kind in WEATHER_KINDS)) == 0
    )
    return (
        districts_df.join(counts_df, "index_right", "left")
        .fillna(0)
        .withColumn("lacks_weather", lacks_weather)
    )


@job
def daily_features_with_district(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Build daily features from the monthly reports, join them to districts and write ``located_daily``."""
    output = OutputFolder(spark, output_dir)
    overrides = None if overrides is None else resolve_overrides(overrides, data_dir)
    station_districts_df, hourly_df = run_concurrently(
        spark,
        lambda: output.save(
            "air_station_map",
            map_stations_to_districts(
                air_station_districts(spark, data_dir), overrides
            ),
        ),
        MonthlyReports(read_table(spark, data_dir, "report_files"), period).hourly,
    )
    return output.save(
        "located_daily",
        with_districts(with_features(aggregate_daily(hourly_df)), station_districts_df),
    )


@job
def catalogue_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the air catalogue as spreadsheet-friendly CSV, then read it back and return it."""
    output = OutputFolder(spark, output_dir)
    output.export("air_stations", read_table(spark, data_dir, "air_stations"))
    return output.read("air_stations")
