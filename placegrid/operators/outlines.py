"""Parse GeoJSON into tables of outlines, rings and edges. Other input columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.geojson import parsed_geometry
from placegrid.functions.plane import SEGMENT_COLUMNS, envelope, ring_segments
from placegrid.vocabulary import COUNTRIES


def attach_geometry(shapes: DataFrame) -> DataFrame:
    """Replace ``geojson`` with ``status``, ``border_type``, ``polygons`` and ``open_rings``, keeping every row."""
    return shapes.select("*", F.inline(F.array(parsed_geometry("geojson")))).drop(
        "geojson"
    )


def valid_outlines(shapes: DataFrame) -> DataFrame:
    """Return the shapes whose GeoJSON parses to a usable Polygon or MultiPolygon, with their geometry."""
    return attach_geometry(shapes).where(F.col("status") == "valid").drop("status")


def outline_rings(outlines: DataFrame) -> DataFrame:
    """Explode ``polygons`` into one row per ``ring``, with ``part_no`` and ``ring_no``; ring 0 is the shell."""
    parts = outlines.select(
        "*", F.posexplode("polygons").alias("part_no", "part")
    ).drop("polygons")
    return parts.select("*", F.posexplode("part").alias("ring_no", "ring")).drop("part")


@cache
def _numbered_edges() -> Column:
    return F.posexplode(ring_segments(F.col("ring"))).alias("edge_no", "edge")


def ring_edges(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per edge, with ``edge_no``, ``x1``, ``y1``, ``x2`` and ``y2``."""
    return (
        rings.select("*", _numbered_edges()).select("*", "edge.*").drop("ring", "edge")
    )


def path_edges(paths: DataFrame, suffix: str = "") -> DataFrame:
    """Explode each ``path`` of two or more vertices into edges, adding ``edge_no``, ``x1``, ``y1``, ``x2``, ``y2``.

    ``suffix`` is appended to all of these column names. Endpoints are looked up by index without building an edge
    array, which suits paths that a join has duplicated many times.
    """
    path = F.col(f"path{suffix}")
    edge_no = F.col(f"edge_no{suffix}")
    exploded = paths.withColumn(
        f"edge_no{suffix}", F.explode(F.sequence(F.lit(0), F.size(path) - 2))
    )
    ordinates = (path[i][axis] for i in (edge_no, edge_no + 1) for axis in "xy")
    edge = F.struct(
        *(value.alias(name + suffix) for name, value in zip(SEGMENT_COLUMNS, ordinates))
    )
    # Without the generator, the lookups are inlined into downstream filters, making them too large for the JVM to compile.
    return exploded.select("*", F.inline(F.array(edge)))


def with_envelopes(rings: DataFrame) -> DataFrame:
    """Add each ring's ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat``."""
    return rings.select("*", *envelope(F.col("ring")))


def join_country_names(shapes: DataFrame, country_info: DataFrame) -> DataFrame:
    """Join shapes to ``country_info`` on ``geonameid`` and lowercase ``country``. Unmatched shapes are dropped."""
    return shapes.join(
        country_info.withColumn("country", F.lower("country")), "geonameid"
    )


def filter_countries(df: DataFrame, countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Keep the rows whose ``country`` is one of ``countries``."""
    return df.where(F.col("country").isin(*countries))


def country_borders(
    shapes: DataFrame, country_info: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Build the border table: one row per usable shape in ``countries``, with its name and parsed geometry."""
    return valid_outlines(
        filter_countries(join_country_names(shapes, country_info), countries)
    )
