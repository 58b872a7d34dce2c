"""Parsing of district boundaries from GeoJSON features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    concat,
    flatten,
    from_json,
    greatest,
    lit,
    when,
)

from hazecast.functions.building import let
from hazecast.functions.geometry import bounding_box

# Maps each district column to its GeoJSON property: letter code, English name and Chinese name.
PROPERTIES = {"district_no": "地區號碼", "district": "District", "district_zh": "地區"}

_POLYGON_TYPE = "array<array<array<double>>>"


def parse_collection_features(text: Column) -> Column:
    """Return a collection's features as JSON strings, or null unless the text is one object with a feature array."""
    # The parser stops after the first value, so append a sentinel; reaching it rules out trailing content.
    with_sentinel = concat(lit("["), text, lit(', {"features": []}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        with_sentinel, "array<struct<features: array<string>>>", strict_options
    )
    return let(parsed, lambda values: when(array_size(values) == 2, values[0].features))


def read_districts(shapes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per feature with ``keep``, ``index_right``, its properties, ``geometry_type`` and ``polygons``.

    For both geometry types, ``polygons`` is nested by polygon, ring, position and coordinate. It is
    empty for a feature without geometry.
    """
    # Polygon and MultiPolygon have different nesting depths, so read the coordinates as a string first.
    property_fields = ", ".join(f"`{name}`: string" for name in PROPERTIES.values())
    schema = f"geometry struct<type: string, coordinates: string>, properties struct<{property_fields}>"
    features = shapes.select(
        *keep, "feature_no", from_json("feature", schema).alias("feature")
    )

    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    polygons = (
        when(geometry_type == "Polygon", array(from_json(coordinates, _POLYGON_TYPE)))
        .when(
            geometry_type == "MultiPolygon",
            from_json(coordinates, f"array<{_POLYGON_TYPE}>"),
        )
        .otherwise(array())
    )
    return features.select(
        *keep,
        col("feature_no").alias("index_right"),
        *(
            col("feature.properties")[source].alias(name)
            for name, source in PROPERTIES.items()
        ),
        geometry_type.alias("geometry_type"),
        polygons.alias("polygons"),
    )


def with_size_and_extent(districts: DataFrame) -> DataFrame:
    """Replace ``polygons`` with polygon, hole and vertex counts and the bounding box."""
    vertices = flatten(flatten("polygons"))
    counts = {
        "n_polygons": array_size("polygons"),
        "n_holes": aggregate(
            "polygons", lit(0), lambda acc, x: acc + greatest(array_size(x) - 1, lit(0))
        ),
        "n_vertices": array_size(vertices),
    }
    return districts.withColumns({**counts, **bounding_box(vertices)}).drop("polygons")
