import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placegrid.operators.containment import (
    METHODS,
    RegionIndex,
    containment_join,
    with_hole_rule,
)
from placegrid.operators.countries import in_countries, index_countries
from placegrid.operators.scanlines import assign_by_scanline
from tests.brute_force import is_on_segment, shape_contains
from tests.rows import make_borders, box, multipolygon, make_points, polygon, regions
from tests.support import row_multiset

SQUARE = box(0, 0, 4, 4)
INVALID_POINTS = [
    (None, 1.0),
    (1.0, None),
    (float("nan"), 1.0),
    (1.0, float("inf")),
    (1.0, 200.0),
    (1e300, 1.0),
]

CONTAINING_METHODS_BY_POINT = {
    (1, 2): {"winding", "crossing", "angle_sum", "diagonal_ray", "snapped"},
    (5, 2): set(),
    (2, 2): {"winding", "crossing", "angle_sum", "snapped"},
    (-0.005, 2): {"snapped"},
    (0, 2): {"winding", "crossing", "snapped"},
    (2, 0): {"winding", "crossing", "snapped"},
    (4, 2): {"angle_sum", "diagonal_ray"},
    (2, 4): {"angle_sum", "diagonal_ray"},
    (0, 0): {"winding", "crossing", "diagonal_ray", "snapped"},
    (4, 4): {"angle_sum", "diagonal_ray"},
}


def self_intersecting_shapes(seed: int) -> dict[int, list]:
    """Generate self-intersecting rings of widely varying sizes on a lattice, so many points hit vertices and edges."""
    rng = random.Random(seed)

    def make_ring(step: float) -> list[tuple[float, float]]:
        vertices = [
            (rng.randint(-6, 6) * step, rng.randint(-6, 6) * step)
            for _ in range(rng.randint(3, 9))
        ]
        return [*vertices, vertices[0]]

    def densify(vertices: list) -> list[tuple[float, float]]:
        edge_steps = itertools.product(itertools.pairwise(vertices), range(16))
        return [
            (a[0] + (b[0] - a[0]) * i / 16, a[1] + (b[1] - a[1]) * i / 16)
            for (a, b), i in edge_steps
        ] + vertices[:1]

    steps = enumerate([0.25, 0.5, 0.5, 8])
    shapes = {
        i: [[make_ring(step) for _ in range(i % 3 + 1)], [make_ring(step)]]
        for i, step in steps
    }
    return shapes | {
        4: [[densify(make_ring(0.5)), densify(make_ring(0.25))]],
        5: [[SQUARE + SQUARE[1:]]],
    }


def on_slanted_edge(parts: list, point: tuple) -> bool:
    edges = (
        edge for part in parts for ring in part for edge in itertools.pairwise(ring)
    )
    return any(
        a[0] != b[0]
        and a[1] != b[1]
        and point not in (a, b)
        and is_on_segment(point, a, b)
        for a, b in edges
    )


@pytest.mark.parametrize("method", METHODS)
def test_containment_on_square_boundary(spark, method):
    matched_df = containment_join(
        make_points(spark, [*CONTAINING_METHODS_BY_POINT, *INVALID_POINTS]),
        regions(spark, {1: [[SQUARE[:-1]]]}),
        method,
    )
    assert row_multiset(matched_df, "longitude", "latitude") == Counter(
        point
        for point, methods in CONTAINING_METHODS_BY_POINT.items()
        if method in methods
    )


@pytest.mark.parametrize("method", METHODS)
def test_indexed_join_matches_brute_force(spark, any_grid, method):
    shapes = self_intersecting_shapes(METHODS.index(method))
    points = [(x / 4, y / 4) for x in range(-14, 15) for y in range(-14, 15)] + [
        (0.25, 0.25)
    ] * 3
    actual = row_multiset(
        containment_join(make_points(spark, points), regions(spark, shapes), method),
        "id",
        "region",
    )
    for (point_id, point), (region, parts) in itertools.product(
        enumerate(points), shapes.items()
    ):
        if not (method == "angle_sum" and on_slanted_edge(parts, point)):
            assert actual[point_id, region] == shape_contains(parts, point, method), (
                point,
                region,
            )


def test_assign_preserves_rows_and_selects_highest_region(spark, any_grid):
    hole = box(1, 1, 3, 3)
    shapes = {
        1: [[hole]],
        2: [[SQUARE, hole]],
        3: [[box(4, 0, 8, 4)]],
        4: [[box(7, 0, 9, 1)]],
    }
    points_df = make_points(
        spark,
        [
            (2, 1.5),
            (0.5, 0.5),
            (0.5, 0.5),
            (4, 2),
            (7.5, 0.5),
            (20, 20),
            *INVALID_POINTS,
        ],
    )
    for hole_rule, region_in_hole in (("subtract", 1), ("fill", 2)):
        index = RegionIndex(with_hole_rule(regions(spark, shapes), hole_rule))
        expected = [region_in_hole, 2, 2, 3, 4] + [None] * 7
        assert row_multiset(index.assign(points_df), "id", "region") == Counter(
            enumerate(expected)
        )
    assert index.with_regions(points_df).where("id = 4").first().regions == [3, 4]


def test_assign_resolves_overlaps_by_priority(spark):
    outlines_df = regions(spark, {1: [[SQUARE]], 2: [[SQUARE]]})
    ranked_df = outlines_df.withColumn(
        "region",
        F.struct((-F.col("region")).alias("priority"), F.col("region").alias("id")),
    )
    assert (
        RegionIndex(ranked_df).assign(make_points(spark, [(1, 1)])).first().region.id
        == 1
    )


def test_semi_anti_and_left_joins(spark):
    points_df = make_points(spark, [(1, 2), (9, 9), (None, None)])
    outlines_df = regions(spark, {1: [[SQUARE]], 2: [[SQUARE]]})
    assert row_multiset(
        containment_join(points_df, outlines_df, how="semi"), "id"
    ) == Counter([(0,)])
    assert row_multiset(
        containment_join(points_df, outlines_df, how="anti"), "id"
    ) == Counter([(1,), (2,)])
    left_join_rows = row_multiset(
        containment_join(points_df, outlines_df, how="left"), "id", "region"
    )
    assert left_join_rows == Counter([(0, 1), (0, 2), (1, None), (2, None)])


def test_assign_handles_global_tiny_and_degenerate_polygons(spark, any_grid):
    tiny_box = box(10, 10, 10 + 1e-8, 10 + 1e-8)
    outlines_df = regions(
        spark, {1: [[box(-180, -90, 180, 90)]], 2: [[tiny_box]], 3: [[[(3, 3)] * 3]]}
    )
    points_df = make_points(
        spark,
        [
            (-180, -90),
            (180, 0),
            (179.9999999, 89.9999999),
            (10 + 5e-9, 10 + 5e-9),
            (3, 3),
        ],
    )
    assert row_multiset(
        RegionIndex(outlines_df).assign(points_df), "id", "region"
    ) == Counter(enumerate([1, None, 1, 2, 1]))


def test_empty_index_assigns_null_region(spark, any_grid):
    assert row_multiset(
        RegionIndex(regions(spark, {})).assign(make_points(spark, [(1, 1)])), "region"
    ) == Counter([(None,)])


@pytest.mark.parametrize(
    "option", [{"method": "guess"}, {"holes": "drain"}, {"how": "outer"}]
)
def test_rejects_unknown_options(spark, option):
    with pytest.raises(ValueError, match="Unknown"):
        containment_join(make_points(spark, []), regions(spark, {}), **option)


def test_scanline_assignment_matches_brute_force_within_tolerance(spark):
    shapes = self_intersecting_shapes(9)
    rng = random.Random(9)
    points = [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(300)]
    assigned_df = assign_by_scanline(
        make_points(spark, points + INVALID_POINTS), regions(spark, shapes), 0.15
    )
    region_by_id = dict(assigned_df.select("id", "region").collect())
    assert len(region_by_id) == len(points) + len(INVALID_POINTS)
    for point_id, (x, y) in enumerate(points):
        snapped_point = (x, (y * 4 // 1 + 0.5) / 4)
        containing_regions = [
            region
            for region, parts in shapes.items()
            if shape_contains(parts, snapped_point)
        ]
        assert region_by_id[point_id] == max(containing_regions, default=None)


def test_joined_rings_exclude_only_opposite_winding_holes_of_polygon_geometries(spark):
    shapes = [
        (1, "Italy", polygon(box(0, 0, 9, 9), box(3, 3, 6, 6)[::-1])),
        (2, "Greece", polygon(box(10, 0, 19, 9), box(13, 3, 16, 6))),
        (3, "Malta", multipolygon([box(20, 0, 29, 9), box(23, 3, 26, 6)[::-1]])),
    ]
    index = index_countries(make_borders(spark, shapes), "angle_sum", holes="join")
    located_df = in_countries(
        make_points(spark, [(1, 7), (4, 5), (14, 5), (24, 5)]), index
    )
    assert row_multiset(located_df, "id", "country") == Counter(
        [(0, "italy"), (2, "greece"), (3, "malta")]
    )
