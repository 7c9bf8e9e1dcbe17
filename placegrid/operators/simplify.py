"""Ring simplification (Douglas and Peucker, 1973). Each ring is simplified independently, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.kernels import vertex_importance

_MIN_VERTICES = 4


def with_importance(rings: DataFrame, tolerance: Column) -> DataFrame:
    """Add ``importance``: the largest tolerance that retains each vertex, or 0 if it is dropped at ``tolerance``.

    A single pass at the finest tolerance can therefore be reused for all coarser ones.
    """
    importance_udf = F.arrow_udf(vertex_importance, "array<double>")
    return rings.withColumn(
        "importance",
        importance_udf(F.col("ring.x"), F.col("ring.y"), tolerance.cast("double")),
    )


def simplified_vertices(rings: DataFrame, tolerance: Column) -> DataFrame:
    """Explode ``ring`` into one row per retained vertex, with ``vertex_no``, ``longitude`` and ``latitude``.

    A ring that would become degenerate keeps all of its vertices.
    """
    indices = F.sequence(F.lit(0), F.size("ring") - 1)
    important_indices = F.filter(indices, lambda i: F.col("importance")[i] > 0)
    retained_indices = F.when(
        F.size(important_indices) >= _MIN_VERTICES, important_indices
    ).otherwise(indices)

    def to_vertex_struct(index: Column) -> Column:
        vertex = F.col("ring")[index]
        return F.struct(
            index.alias("vertex_no"),
            vertex["x"].alias("longitude"),
            vertex["y"].alias("latitude"),
        )

    scored_rings = with_importance(rings, tolerance)
    return scored_rings.select(
        "*", F.inline(F.transform(retained_indices, to_vertex_struct))
    ).drop("ring", "importance")
