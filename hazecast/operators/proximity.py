"""Exact nearest-neighbour and within-distance spatial joins on geographic points, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    inline,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
)

from hazecast.operators.dedup import keep_first
from hazecast.storage.scratch import staged

EARTH_RADIUS_KM = 6371.0

# Sites are indexed in a hierarchical 3D grid. Resolutions are in cells per Earth radius, down to 1.6 km cells.
_GRID_RESOLUTIONS = (1, 16, 128, 1024, 4096)
_ROUNDING_TOLERANCE = 1e-9


def great_circle_km(
    lon: Column, lat: Column, other_lon: Column, other_lat: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = sin(radians(other_lat - lat) / 2)
    sin_half_dlon = sin(radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def join_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    tie_break_col: str,
) -> DataFrame:
    """Join each point to the nearest site with the same ``by`` values.

    Returns the point's ``keys`` and ``by`` columns, the site's attributes and ``distance_km``. Both inputs
    must have ``lon`` and ``lat``. Points and sites with missing or invalid coordinates are dropped.
    """
    deduped_df = keep_first(sites_df, [*by, "lon", "lat"], [tie_break_col])
    return keep_first(
        _find_candidate_sites(points_df, deduped_df, keys, by, None),
        [*keys, *by],
        ["distance_km", tie_break_col],
    )


def join_sites_within(
    points_df: DataFrame,
    sites_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    max_km: float,
) -> DataFrame:
    """Like ``join_nearest_site``, but return a row for every site within ``max_km``."""
    return _find_candidate_sites(points_df, sites_df, keys, by, max_km).filter(
        col("distance_km") <= max_km
    )


def _find_candidate_sites(
    points_df: DataFrame,
    sites_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    max_km: float | None,
) -> DataFrame:
    """Search the grid from coarse to fine, pruning cells whose sites are all outside the search radius.

    Each cell is summarised by a representative site and the diagonal of its sites' bounding box. The search
    radius is ``max_km`` or, if that is ``None``, the distance to the nearest site found so far.
    """
    levels = range(len(_GRID_RESOLUTIONS))
    projected_sites_df = staged(_project_to_unit_sphere(sites_df))
    cell_structs = [
        struct(
            lit(level).alias("_level"),
            _cube(level - 1).alias("_parent"),
            _cube(level).alias("_cube"),
        )
        for level in levels
    ]
    diagonal = sqrt(
        sum(
            F.pow(F.max(col("_at")[axis]) - F.min(col("_at")[axis]), 2)
            for axis in range(3)
        )
    )
    sites_by_cell = projected_sites_df.select(
        *by, "_at", inline(array(*cell_structs))
    ).groupBy(*by, "_level", "_parent", "_cube")
    cells_df = staged(
        sites_by_cell.agg(F.min("_at").alias("_site"), diagonal.alias("_diagonal"))
    )

    chord = sqrt(
        sum(F.pow(col("_at")[axis] - col("_site")[axis], 2) for axis in range(3))
    )
    search_radius = (
        F.min(chord).over(Window.partitionBy(*keys, *by))
        if max_km is None
        else lit(max_km / EARTH_RADIUS_KM)
    )
    frontier_df = _project_to_unit_sphere(points_df).select(
        *keys,
        *by,
        struct("lon", "lat").alias("_from"),
        "_at",
        _cube(-1).alias("_parent")
    )
    for level in levels:
        children_df = frontier_df.join(
            cells_df.filter(col("_level") == level), [*by, "_parent"]
        ).withColumn("_reach", search_radius)
        in_range_df = children_df.filter(
            chord - col("_diagonal") <= col("_reach") + _ROUNDING_TOLERANCE
        )
        frontier_df = in_range_df.select(
            *keys, *by, "_from", "_at", col("_cube").alias("_parent")
        )

    candidates_df = frontier_df.drop("_at").join(
        projected_sites_df.withColumn("_parent", _cube(levels[-1])), [*by, "_parent"]
    )
    distance = great_circle_km(
        col("_from.lon"), col("_from.lat"), col("lon"), col("lat")
    )
    return candidates_df.select(
        *keys, *sites_df.drop("lon", "lat").columns, distance.alias("distance_km")
    )


def _project_to_unit_sphere(df: DataFrame) -> DataFrame:
    lon, lat = radians("lon"), radians("lat")
    valid_df = df.filter((F.abs("lon") <= 180) & (F.abs("lat") <= 90))
    return valid_df.withColumn(
        "_at", array(cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    )


def _cube(level: int) -> Column:
    """Return the ID of the grid cell containing ``_at``. Level -1 is the root cell, covering the whole globe."""
    if level < 0:
        return lit(0).cast("bigint")
    return sum(
        shiftleft(floor((col("_at")[axis] + 1) * _GRID_RESOLUTIONS[level]), 16 * axis)
        for axis in range(3)
    )
