"""Coordinate parsing and point-in-polygon tests, treating longitude and latitude as planar coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    concat,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    split,
    struct,
    transform,
    when,
)

from hazecast.functions.arrays import skip_first
from hazecast.functions.building import ColumnOrName, as_column, built_once
from hazecast.functions.text import number


@built_once
def dms_to_degrees(text: ColumnOrName) -> Column:
    """Convert a ``degrees-minutes-seconds`` string to decimal degrees.

    Returns null unless there are at least three parts and all are numeric, so a leading minus sign
    also gives null. Parts after the third do not contribute to the value.
    """
    parts = transform(split(text, "-"), number)
    degrees = get(parts, 0) + get(parts, 1) / 60 + get(parts, 2) / 3600
    return when(forall(parts, isnotnull), degrees)


def point_wkt(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Format a point as WKT, ``POINT (lon lat)``, or return null if either coordinate is null."""
    x, y = (as_column(coordinate).cast("string") for coordinate in (lon, lat))
    return concat(lit("POINT ("), x, lit(" "), y, lit(")"))


def bounding_box(points: Column) -> dict[str, Column]:
    """Return ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat`` for an array of ``[lon, lat]`` points."""
    lons = transform(points, lambda point: point[0])
    lats = transform(points, lambda point: point[1])
    return {
        "min_lon": array_min(lons),
        "min_lat": array_min(lats),
        "max_lon": array_max(lons),
        "max_lat": array_max(lats),
    }


@built_once
def ring_edges(rings: ColumnOrName) -> Column:
    """Return the edges of each closed ring, oriented from south ``(x1, y1)`` to north ``(x2, y2)``.

    With a consistent orientation, adjacent polygons do identical arithmetic on a shared edge, so a
    point near that edge cannot match both.
    """

    def make_edge(south: Column, north: Column) -> Column:
        return struct(
            south[0].alias("x1"),
            south[1].alias("y1"),
            north[0].alias("x2"),
            north[1].alias("y2"),
        )

    def orient_edge(start: Column, end: Column) -> Column:
        return when(start[1] <= end[1], make_edge(start, end)).otherwise(
            make_edge(end, start)
        )

    def build_edges(ring: Column) -> Column:
        return transform(
            skip_first(ring, 1), lambda end, index: orient_edge(get(ring, index), end)
        )

    return transform(rings, build_edges)


@built_once
def strictly_inside(
    rings: ColumnOrName, lon: ColumnOrName, lat: ColumnOrName
) -> Column:
    """Check whether a point is inside a polygon's exterior ring, outside its holes and not on any boundary.

    ``rings`` holds the ``ring_edges`` of the exterior ring, followed by those of each hole.
    """
    x, y = as_column(lon), as_column(lat)
    ring_checks = transform(
        rings, lambda edges, index: _ring_contains(edges, x, y).eqNullSafe(index == 0)
    )
    return array_min(ring_checks)


def _ring_contains(edges: Column, x: Column, y: Column) -> Column:
    """Run the even-odd ray casting test with an eastward ray. Returns null if the point lies on the ring."""

    def toggle_on_crossing(is_inside: Column, edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        is_on_edge = (cross_product == 0) & x.between(least(x1, x2), greatest(x1, x2))
        return when(~is_on_edge, is_inside != ((cross_product > 0) & (y < y2)))

    candidate_edges = F.filter(edges, lambda edge: y.between(edge["y1"], edge["y2"]))
    return aggregate(candidate_edges, lit(False), toggle_on_crossing)
