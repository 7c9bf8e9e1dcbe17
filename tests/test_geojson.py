from collections import Counter

import pytest
from pyspark.sql import functions as F

from placegrid.functions.polygons import area_km2, element_counts
from placegrid.operators.outlines import attach_geometry, outline_rings, ring_edges
from placegrid.runtime import settings
from tests.rows import box, make_df, regions
from tests.support import row_multiset

RING = "[[0,0],[4,0],[4,4]]"
POLYGON = f'{{"type":"Polygon","coordinates":[{RING}]}}'


def with_coordinates(coordinates: str, kind: str = "Polygon") -> str:
    return f'{{"type":"{kind}","coordinates":{coordinates}}}'


# GeoJSON strings by expected parse status. The malformed inputs are synthetic.
TEXTS = {
    "unreadable": [
        None,
        "",
        "null",
        "12",
        '"Polygon"',
        f"[{POLYGON}]",
        "{bad",
        POLYGON[:-1],
        POLYGON[:-9],
        POLYGON + " and more",
        POLYGON + "}",
        POLYGON + "]",
        f"{POLYGON},{POLYGON}",
        POLYGON.replace('"', "'"),
        with_coordinates("[[[NaN,0],[4,0],[4,4]]]"),
    ],
    "other_type": [
        "{}",
        '{"type":null}',
        '{"type":["Polygon"]}',
        with_coordinates("[1,2]", "Point"),
        with_coordinates(f"[{RING}]", "polygon"),
        f'{{"type":"Feature","geometry":{POLYGON}}}',
    ],
    "bad_coordinates": [
        '{"type":"Polygon"}',
        *map(
            with_coordinates,
            [
                "null",
                "3",
                "{}",
                "[]",
                "[[]]",
                "[null]",
                RING,
                f"[[{RING}]]",
                f'"[{RING}]"',
            ],
        ),
        with_coordinates(f"[{RING},[]]"),
        with_coordinates(f"[{RING},7]"),
        with_coordinates("[[[0,0],[1,1]]]"),
        *(
            with_coordinates(f"[[{position},[4,0],[4,4]]]")
            for position in '[] [1] null 5 ["1",2] [true,2] [1,null] [181,0] [0,-90.5] [1e999,0]'.split()
        ),
        *(
            with_coordinates(text, "MultiPolygon")
            for text in ("[]", f"[{RING}]", f"[[{RING}],[]]")
        ),
    ],
    "valid": [
        POLYGON,
        f' {{\n\t"coordinates" : [ {RING} ] , "note": "a \\"quoted\\" \\\\", "type" : "Polygon" }} ',
        f'{{"crs":{{"type":"name","coordinates":1}},"type":"Pol\\u0079gon","coordinates":[{RING}]}}',
        with_coordinates('[[[0,0,12.5],[4e0,0,null],[4,4,"high",[1]]]]'),
        with_coordinates("[[[-180,-90],[180,-90],[180,90]]]"),
        with_coordinates("[[[1,1],[1,1],[1,1]]]"),
        with_coordinates(f"[[{RING},{RING}],[{RING}]]", "MultiPolygon"),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_returns_expected_status_without_raising(spark, ansi):
    rows = [(status, text, text) for status, texts in TEXTS.items() for text in texts]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = attach_geometry(
            make_df(spark, "expected string, text string, geojson string", rows)
        ).collect()
    assert [
        (row.text, row.status) for row in parsed if row.status != row.expected
    ] == []
    assert all(
        (row.polygons is None) == (row.border_type is None) == (row.status != "valid")
        for row in parsed
    )


def test_adds_closing_vertex_only_to_open_rings(spark):
    square = box(0, 0, 4, 4)
    outlines_df = regions(
        spark, {1: [[square]], 2: [[square[:-1], box(1, 1, 2, 2)], [square]]}
    )
    assert row_multiset(
        outlines_df.select("region", *element_counts(F.col("polygons")))
    ) == Counter([(1, 1, 1, 5), (2, 2, 3, 15)])


def test_ring_edges_preserves_vertex_order_and_zero_length_edges(spark):
    edges_df = ring_edges(
        outline_rings(regions(spark, {1: [[[(0, 0), (4, 0), (4, 0), (4, 4)]]]}))
    )
    expected = [(0, 0, 0, 4, 0), (1, 4, 0, 4, 0), (2, 4, 0, 4, 4), (3, 4, 4, 0, 0)]
    assert row_multiset(edges_df, "edge_no", "x1", "y1", "x2", "y2") == Counter(
        expected
    )


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    globe = box(-180, -90, 180, 90)
    northern_quarter = box(0, 0, 180, 90)
    outlines_df = regions(
        spark,
        {
            1: [[globe]],
            2: [[globe[::-1], northern_quarter]],
            3: [[globe, northern_quarter]],
        },
    )
    areas = [
        row[0]
        for row in outlines_df.orderBy("region")
        .select(area_km2(F.col("polygons")))
        .collect()
    ]
    assert areas == pytest.approx(
        [510_065_881 * fraction for fraction in (1, 0.75, 0.75)]
    )
