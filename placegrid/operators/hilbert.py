"""Hilbert curve indexing of coordinates. Rows that are close on the curve are geographically close."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.grids import quad_cell
from placegrid.runtime import with_column_once

_STEPS = 10
_BITS_PER_STEP = 3


def _step(orientation: int, column: int, row: int) -> int:
    """Return a cell's Hilbert index in an 8x8 grid and its inner orientation, packed as ``4 * index + orientation``.

    An orientation has two bit flags: 1 swaps the axes and 2 reverses both.
    """
    index = 0
    for bit in reversed(range(_BITS_PER_STEP)):
        east, north = (
            ((coordinate >> bit) ^ (orientation >> 1)) & 1
            for coordinate in (column, row)
        )
        quadrant = (3 * north) ^ east if orientation & 1 else (3 * east) ^ north
        index, orientation = 4 * index + quadrant, orientation ^ {0: 1, 3: 3}.get(
            quadrant, 0
        )
    return 4 * index + orientation


_STEP_TABLE = ",".join(
    str(_step(*cell)) for cell in itertools.product(range(4), range(8), range(8))
)


def _step_sql(number: int) -> str:
    shift = (_STEPS - number) * _BITS_PER_STEP
    prev_state = f"walk_{number - 1}"
    entry = f"({prev_state} & 3) * 64 + (shiftright(curve_x, {shift}) & 7) * 8 + (shiftright(curve_y, {shift}) & 7)"
    return f"({prev_state} & -4) * 64 + get(split('{_STEP_TABLE}', ',')::array<int>, int({entry})) as walk_{number}"


def with_hilbert_index(df: DataFrame, longitude: Column, latitude: Column) -> DataFrame:
    """Add the Hilbert index as ``curve``, with a precision of a few centimetres.

    Each step is a separate column so that it benefits from codegen; the equivalent fold is ten times slower.
    """
    column, row = quad_cell(longitude, latitude, _STEPS * _BITS_PER_STEP)
    step_exprs = ["0L as walk_0", *map(_step_sql, range(1, _STEPS + 1))]
    encoded = df.withColumns({"curve_x": column, "curve_y": row}).selectExpr(
        "*", *step_exprs
    )
    return with_column_once(encoded, "curve", F.shiftright(f"walk_{_STEPS}", 2)).select(
        *df.columns, "curve"
    )
