"""Fast approximate region lookup using scanlines, with no per-point edge tests.

The map is split into thin rows, and each point is treated as lying on its row's centre line. Along that scanline
the region changes only at edge crossings, so a row can be run-length encoded. A point lookup is then a hash
join and two comparisons, all in generated code. The result is exact for a point at most half a row away.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placegrid.functions.plane import Segment
from placegrid.functions.sphere import valid_coordinates
from placegrid.operators.containment import RegionIndex
from placegrid.operators.outlines import outline_rings, ring_edges
from placegrid.runtime import prepare_lookup_table, materialize

_SPAN_DEGREES = 2.0


def _scanline_runs(outlines: DataFrame, rows_per_degree: int) -> DataFrame:
    """Return the intervals [``run_west``, ``run_east``) of each ``row`` that belong to a single ``region``."""
    edge = Segment.in_columns()
    south, north = edge.y_range()
    y = F.col("latitude")
    crossings = (
        ring_edges(outline_rings(outlines))
        .withColumn(
            "row",
            F.explode(
                F.sequence(
                    F.floor(south * rows_per_degree), F.floor(north * rows_per_degree)
                )
            ),
        )
        .withColumn("latitude", (F.col("row") + 0.5) / rows_per_degree)
        .where((south <= y) & (y < north))
        .select(
            "row",
            "latitude",
            F.greatest(edge.x_at(y), F.lit(-180.0)).alias("longitude"),
        )
        .distinct()
        .withColumn(
            "run_east",
            F.lead("longitude").over(Window.partitionBy("row").orderBy("longitude")),
        )
    )
    # A point on an edge counts as east of it, so a run's western endpoint determines the region of the whole run.
    assigned = (
        RegionIndex(outlines).assign(crossings).where(F.col("region").isNotNull())
    )
    return assigned.select(
        "row", F.col("longitude").alias("run_west"), "run_east", "region"
    )


def assign_by_scanline(
    points: DataFrame, outlines: DataFrame, tolerance_degrees: float = 0.01
) -> DataFrame:
    """Add each point's approximate ``region``, evaluated at most ``tolerance_degrees`` north or south of it."""
    rows_per_degree = math.floor(0.5 / tolerance_degrees) + 1
    first_bin, last_bin = (
        F.floor(F.col(bound) / _SPAN_DEGREES) for bound in ("run_west", "run_east")
    )
    runs = _scanline_runs(
        materialize(outlines.select("region", "polygons")), rows_per_degree
    )
    x, y = (
        F.when(valid_coordinates(), F.col(name)) for name in ("longitude", "latitude")
    )
    join_condition = (
        (F.floor(y * rows_per_degree) == F.col("row"))
        & (F.floor(x / _SPAN_DEGREES) == F.col("stretch"))
        & (F.col("run_west") <= F.col("longitude"))
        & (F.col("longitude") < F.col("run_east"))
    )
    binned_runs = prepare_lookup_table(
        runs.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))
    )
    return points.join(binned_runs, join_condition, "left").select(
        *points.columns, "region"
    )
