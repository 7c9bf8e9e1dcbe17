"""Vector tile generation from outlines and POIs.

Tile contents are a table of strokes: ``zoom``, ``tile_x``, ``tile_y``, ``layer``, ``value``, ``stroke_no`` and the
endpoints ``x1``, ``y1``, ``x2``, ``y2`` in tile units (4096 per side). A zero-length stroke is a marker, whose
value is its POI count. All other strokes are outline segments, whose value is the shape id.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.grids import mercator, web_tile
from placegrid.functions.plane import Segment, vertex
from placegrid.functions.tile_format import PAGE_SCHEMA, TILE_EXTENT, encode_pages
from placegrid.operators.outlines import ring_edges
from placegrid.operators.simplify import with_importance
from placegrid.runtime import spread

MAX_ZOOM = 18
STROKES_PER_PAGE = 10_000
TILE_KEY = ("zoom", "tile_x", "tile_y")

_EXTENT_BITS = TILE_EXTENT.bit_length() - 1
_TOLERANCE_UNITS = 4
_BUFFER = 64 / TILE_EXTENT
_MARKER_BITS = 6


def _simplified_edges(rings: DataFrame, max_zoom: int) -> DataFrame:
    """Simplify each ring for every ``zoom`` and return its edges in that zoom's fractional tile coordinates."""
    scale = F.pow(2.0, "zoom")
    tolerance = _TOLERANCE_UNITS / TILE_EXTENT
    projected = rings.withColumn(
        "ring", F.transform("ring", lambda v: vertex(*mercator(v["x"], v["y"])))
    )
    simplified_ring = F.filter(
        "ring", lambda _, i: F.col("importance")[i] * scale > tolerance
    )
    return ring_edges(
        with_importance(projected, F.lit(tolerance / 2**max_zoom))
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .withColumn(
            "ring",
            F.transform(
                simplified_ring, lambda v: vertex(v["x"] * scale, v["y"] * scale)
            ),
        )
        .drop("importance")
    )


def _clip_along_axis(edges: DataFrame, axis: str) -> DataFrame:
    """Return one row per edge and tile strip, clipping the parametric range ``enter`` to ``leave`` to the strip."""
    start = F.col(f"{axis}1")
    delta = F.col(f"{axis}2") - F.col(f"{axis}1")
    endpoints = [start + F.col(bound) * delta for bound in ("enter", "leave")]
    strips = F.sequence(
        F.floor(F.least(*endpoints) - _BUFFER),
        F.floor(F.greatest(*endpoints) + _BUFFER),
    )
    strip = F.col(f"tile_{axis}")
    boundary_fractions = [
        F.try_divide(boundary - start, delta)
        for boundary in (strip - _BUFFER, strip + 1 + _BUFFER)
    ]
    return (
        edges.withColumn(f"tile_{axis}", F.explode(strips.cast("array<int>")))
        .where((strip >= 0) & (strip < F.pow(2.0, "zoom")))
        .withColumn("enter", F.greatest("enter", F.least(*boundary_fractions)))
        .withColumn("leave", F.least("leave", F.greatest(*boundary_fractions)))
    )


def outline_strokes(rings: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Simplify and clip the outlines at every zoom. A ring is omitted only where it collapses to a point.

    Edges are clipped independently, so large shapes do not cause skew.
    """
    ring_offset = F.shiftleft(F.hash("part_no", "ring_no").cast("long"), 32)
    numbered = _simplified_edges(rings, max_zoom).withColumn(
        "stroke_no", ring_offset + F.col("edge_no")
    )
    edges = spread(numbered, "shape_id", "stroke_no").withColumns(
        {"enter": F.lit(0.0), "leave": F.lit(1.0)}
    )

    def to_tile_units(axis: str, bound: str) -> Column:
        start, end = F.col(f"{axis}1"), F.col(f"{axis}2")
        return F.rint(
            (start + F.col(bound) * (end - start) - F.col(f"tile_{axis}")) * TILE_EXTENT
        ).cast("int")

    endpoints = (
        to_tile_units(axis, bound).alias(f"{axis}{n}")
        for n, bound in ((1, "enter"), (2, "leave"))
        for axis in "xy"
    )
    stroke = Segment.in_columns()
    return (
        _clip_along_axis(_clip_along_axis(edges, "y"), "x")
        .select(
            *TILE_KEY,
            "layer",
            F.col("shape_id").alias("value"),
            "stroke_no",
            *endpoints,
        )
        .where(~stroke.ends_at(stroke.x1, stroke.y1))
    )


def marker_strokes(pois: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Build markers for every zoom, with one layer per category.

    POIs that would overlap when rendered are clustered into one marker, so every zoom accounts for all POIs.
    """
    max_zoom_coords = dict(
        zip(
            "xy",
            web_tile(F.col("longitude"), F.col("latitude"), max_zoom + _EXTENT_BITS),
        )
    )
    zoom_coords = {
        axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in "xy"
    }
    cluster_keys = (
        F.expr(f"shiftright({axis}, if(zoom < {max_zoom}, {_MARKER_BITS}, 0))")
        for axis in "xy"
    )
    centroid = [
        F.rint(F.sum(F.col(axis) % TILE_EXTENT * F.col("count")) / F.sum("count")).cast(
            "int"
        )
        for axis in "xy"
    ]
    return (
        pois.withColumns(max_zoom_coords)
        .groupBy(F.col("condition").alias("layer"), "x", "y")
        .count()
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .withColumns(zoom_coords)
        .withColumns(
            {f"tile_{axis}": F.shiftright(axis, _EXTENT_BITS) for axis in "xy"}
        )
        .groupBy(*TILE_KEY, "layer", *cluster_keys)
        .agg(
            F.sum("count").alias("value"),
            centroid[0].alias("x1"),
            centroid[1].alias("y1"),
        )
        .select(*TILE_KEY, "layer", "value", "x1", "y1")
        .withColumns(
            {
                "x2": F.col("x1"),
                "y2": F.col("y1"),
                "stroke_no": F.col("x1") * TILE_EXTENT + F.col("y1"),
            }
        )
    )


def encoded_tiles(
    strokes: DataFrame, strokes_per_page: int = STROKES_PER_PAGE
) -> DataFrame:
    """Encode each layer of each tile as a page with ``features`` and ``pois`` counts, sorted by tile.

    A single range shuffle both groups the tiles and sorts them for writing. It may split a layer into several pages,
    so a dense tile does not overload one task; each page is a valid tile and keeps the original layer name.
    """
    # Sorting on one packed key is much faster than sorting on its three components.
    tile_no = F.expr(
        "shiftleft(bigint(zoom), 56) + shiftleft(bigint(tile_x), 28) + tile_y"
    )
    sort_keys = ("tile_no", "layer", "value", "stroke_no")
    sorted_df = (
        strokes.withColumn("tile_no", tile_no)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_df.mapInArrow(
        partial(encode_pages, strokes_per_page=strokes_per_page), PAGE_SCHEMA
    )
