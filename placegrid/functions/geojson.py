"""Parse and serialize GeoJSON Polygons and MultiPolygons. These expressions never raise on malformed text."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from placegrid.functions.arrays import bind
from placegrid.functions.plane import same_vertex, vertex
from placegrid.functions.polygons import map_rings

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_END_SENTINEL = "end of text"


def geometry_type(text: Column) -> Column:
    """Return the ``type`` member (an empty string if missing), or null unless the text is one complete JSON object.

    ``from_json`` ignores trailing content after the first value. Wrapping the text in an array with a trailing
    sentinel forces it to parse the entire input.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"type":"{_END_SENTINEL}"}}]'))

    def extract_type(items: Column) -> Column:
        geometry = F.get(items, 0)
        sentinel = F.get(items, 1)
        is_complete = (
            (F.size(items) == 2)
            & geometry.isNotNull()
            & (sentinel["type"] == _END_SENTINEL)
        )
        return F.when(is_complete, F.coalesce(geometry["type"], F.lit("")))

    return bind(
        F.from_json(wrapped_json, "array<struct<type:string>>", _STRICT_JSON),
        extract_type,
    )


def _parse_raw_polygons(text: Column, geom_type: Column) -> Column:
    """Parse the rings without validating them. Non-numeric or incorrectly nested values become null.

    Ordinates are parsed as strings so that elevations can be of any type. Every JSON string is first prefixed
    with an underscore so that quoted numbers fail the numeric cast.
    """
    prefixed_json = F.regexp_replace(text, _JSON_STRING, '"_$1"')

    def parse_coords(depth: int) -> Column:
        array_type = "array<" * depth + "string" + ">" * depth
        return F.from_json(prefixed_json, f"_coordinates {array_type}")["_coordinates"]

    def to_vertex(position: Column) -> Column:
        return vertex(
            F.get(position, 0).try_cast("double"), F.get(position, 1).try_cast("double")
        )

    parts = F.when(geom_type == "Polygon", F.array(parse_coords(3))).when(
        geom_type == "MultiPolygon", parse_coords(4)
    )
    return map_rings(parts, lambda ring: F.transform(ring, to_vertex))


def _is_valid_geometry(polygons: Column) -> Column:
    def is_valid_ring(ring: Column) -> Column:
        return (F.size(ring) >= 3) & F.forall(
            ring, lambda v: (F.abs(v["x"]) <= 180) & (F.abs(v["y"]) <= 90)
        )

    all_parts_valid = F.forall(
        polygons, lambda part: (F.size(part) > 0) & F.forall(part, is_valid_ring)
    )
    return (F.size(polygons) > 0) & all_parts_valid


def _is_open(ring: Column) -> Column:
    return ~same_vertex(ring[0], F.element_at(ring, -1))


def _close_ring(ring: Column) -> Column:
    return F.when(_is_open(ring), F.concat(ring, F.slice(ring, 1, 1))).otherwise(ring)


@cache
def parsed_geometry(column: str) -> Column:
    """Parse a GeoJSON column into a struct of ``status``, ``border_type``, ``polygons`` and ``open_rings``.

    ``status`` is ``unreadable``, ``other_type``, ``bad_coordinates`` or ``valid``; the other fields are null
    unless it is ``valid``. A Polygon becomes a single part. All rings are closed, and ``open_rings`` flags the
    ones that were open in the input, indexed by part and ring.
    """
    text = F.col(column)

    def build_result(geom_type: Column, polygons: Column) -> Column:
        status = (
            F.when(geom_type.isNull(), "unreadable")
            .when(~geom_type.isin("Polygon", "MultiPolygon"), "other_type")
            .when(polygons.isNull(), "bad_coordinates")
            .otherwise("valid")
        )
        return F.struct(
            status.alias("status"),
            F.when(polygons.isNotNull(), geom_type).alias("border_type"),
            map_rings(polygons, _close_ring).alias("polygons"),
            map_rings(polygons, _is_open).alias("open_rings"),
        )

    def parse(geom_type: Column) -> Column:
        valid_polygons = bind(
            _parse_raw_polygons(text, geom_type),
            lambda raw: F.when(_is_valid_geometry(raw), raw),
        )
        return bind(valid_polygons, lambda polygons: build_result(geom_type, polygons))

    return bind(geometry_type(text), parse)


def to_geojson(polygons: Column) -> Column:
    """Serialize the geometry as a GeoJSON MultiPolygon."""
    coordinates = map_rings(
        polygons, lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"]))
    )
    return F.to_json(
        F.struct(F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates"))
    )
