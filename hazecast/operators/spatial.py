"""A point-in-polygon spatial join implemented with equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)

from hazecast.functions.building import built_once
from hazecast.functions.geometry import bounding_box, ring_edges, strictly_inside
from hazecast.operators.columns import with_columns_no_pushdown
from hazecast.storage.scratch import staged

# Cells at grid level n are 2**n degrees wide, about ten centimetres at the finest level.
_FINEST_LEVEL = -20
_CELL_ASPECT_RATIO = 4
_CELL_KEY = ("_level", "_cell_x", "_cell_y")


class RegionGrid:
    """A multi-level grid index of regions, reusable across spatial joins with point tables.

    Each polygon is indexed at the finest level whose cell width covers its extent, so it spans at most
    ten cells regardless of its size. Cells are wider than they are tall, and each stores only the
    polygon edges that overlap its latitude range. A point is joined to one cell per level in use, then
    tested exactly against the few edges in that cell.
    """

    def __init__(self, regions_df: DataFrame, polygons_col: str = "polygons") -> None:
        """Index the polygon arrays in ``polygons_col``. All other columns are kept as region attributes."""
        self._attributes = [name for name in regions_df.columns if name != polygons_col]
        polygons_df = regions_df.select(
            *self._attributes, explode_outer(polygons_col).alias("_rings")
        )
        extent = greatest(
            col("max_lon") - col("min_lon"), col("max_lat") - col("min_lat")
        )
        level = greatest(ceil(log2(extent)), lit(_FINEST_LEVEL)).cast("int")
        self._cells = staged(
            with_columns_no_pushdown(polygons_df, bounding_box(get("_rings", 0)))
            .filter(extent > 0)
            .withColumns({"_rings": ring_edges("_rings"), "_level": level})
            .withColumn(
                "_cell_y", explode(sequence(_cell_y("min_lat"), _cell_y("max_lat")))
            )
            .withColumn("_rings", _edges_in_cell_latitude_range())
            .withColumn(
                "_cell_x", explode(sequence(_cell_x("min_lon"), _cell_x("max_lon")))
            )
        )
        # Safe to collect: one level per power of two, so at most thirty for geographic coordinates.
        self._levels = sorted(
            level for (level,) in self._cells.select("_level").distinct().collect()
        )

    def matches(
        self, points_df: DataFrame, key_cols: Sequence[str], lon: str, lat: str
    ) -> DataFrame:
        """Return ``key_cols`` and the region attributes for each point and region that strictly contains it.

        Points on a boundary or in a hole do not match. Spark broadcasts the polygons if they are small
        enough; otherwise both sides are shuffled by cell and adaptive query execution handles skew.
        """
        x, y = col("_x"), col("_y")
        point_cells_df = (
            points_df.select(*key_cols, col(lon).alias("_x"), col(lat).alias("_y"))
            .withColumn("_level", explode(lit(self._levels).cast("array<int>")))
            .withColumns({"_cell_x": _cell_x("_x"), "_cell_y": _cell_y("_y")})
        )
        in_bbox = x.between(col("min_lon"), col("max_lon")) & y.between(
            col("min_lat"), col("max_lat")
        )
        return (
            point_cells_df.join(self._cells, list(_CELL_KEY))
            .filter(in_bbox & strictly_inside("_rings", "_x", "_y"))
            .select(*key_cols, *self._attributes)
            .distinct()
        )

    def locate(
        self, points_df: DataFrame, key_cols: Sequence[str], lon: str, lat: str
    ) -> DataFrame:
        """Left-join points to their ``matches``: one row per region, with null region columns if unmatched."""
        return points_df.join(
            self.matches(points_df, key_cols, lon, lat), list(key_cols), "left"
        )


def _cell_width() -> Column:
    return F.pow(lit(2.0), col("_level"))


@built_once
def _cell_x(lon: str) -> Column:
    return floor(col(lon) / _cell_width())


@built_once
def _cell_y(lat: str) -> Column:
    return floor(col(lat) * _CELL_ASPECT_RATIO / _cell_width())


@built_once
def _edges_in_cell_latitude_range() -> Column:
    """Filter each ring to the edges that overlap the cell's latitude range.

    Cell boundaries are multiples of a power of two, so no edge is lost to floating-point rounding.
    """
    height = _cell_width() / _CELL_ASPECT_RATIO
    south = col("_cell_y") * height
    north = (col("_cell_y") + 1) * height

    def overlaps_latitude_range(edge: Column) -> Column:
        return (edge["y2"] >= south) & (edge["y1"] <= north)

    return transform("_rings", lambda edges: F.filter(edges, overlaps_latitude_range))
