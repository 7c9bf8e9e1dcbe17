import itertools
import math
import random
from collections import Counter

import pytest

from placegrid.operators import box_tree, outline_checks
from placegrid.operators.hilbert import with_hilbert_index
from placegrid.operators.outline_checks import outline_overlaps, ring_faults
from placegrid.operators.outlines import valid_outlines
from placegrid.operators.plane_joins import (
    bbox_join,
    edges_near,
    segment_intersection_join,
)
from tests.brute_force import segments_intersect
from tests.rows import box, make_df, layer, make_points, polygon, regions
from tests.support import row_multiset

SEGMENT_SCHEMA = "id long, kind string, x1 double, y1 double, x2 double, y2 double"


def test_consecutive_hilbert_cells_are_adjacent(spark):
    cells = list(itertools.product(range(16), repeat=2))
    centres = make_points(
        spark, [((x + 0.5) * 22.5 - 180, (y + 0.5) * 11.25 - 90) for x, y in cells]
    )
    sorted_centres = with_hilbert_index(
        centres, centres.longitude, centres.latitude
    ).orderBy("curve")
    sorted_cells = [cells[row.id] for row in sorted_centres.collect()]
    assert {math.dist(a, b) for a, b in itertools.pairwise(sorted_cells)} == {1}


def test_bbox_join_handles_mixed_box_sizes_in_deep_tree(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(box_tree, "MAX_CHILDREN", 8)
    rng = random.Random(1)
    corners = [
        (rng.randint(-20, 20), rng.randint(-20, 20), rng.choice([0, 1, 1, 3, 60]))
        for _ in range(400)
    ]
    boxes = [
        (i, x, x + size, y, y + size)
        for i, (x, y, size) in enumerate(corners + [(0, 0, 1)] * 200)
    ]
    points = [(rng.randint(-22, 22), rng.randint(-22, 22)) for _ in range(200)] + [
        (0, 0),
        (1, 1),
    ]
    joined = bbox_join(
        make_points(spark, [*points, (float("nan"), 0), (None, None)]),
        make_df(
            spark,
            "box_id long, min_lon double, max_lon double, min_lat double, max_lat double",
            boxes,
        ),
    )
    assert row_multiset(joined, "id", "box_id") == Counter(
        (point_id, box_id)
        for (point_id, (x, y)), (box_id, west, east, south, north) in itertools.product(
            enumerate(points), boxes
        )
        if west <= x <= east and south <= y <= north
    )


def test_segment_join_matches_crossing_touching_and_overlapping_segments(
    spark, either_plan
):
    rng = random.Random(2)
    starts = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(200)]
    rows = [
        (i, rng.choice("ab"), x, y, x + rng.randint(-2, 2), y + rng.randint(-2, 2))
        for i, (x, y) in enumerate(starts)
    ] + [(200, "a", -170, -80, 170, 80)]
    segments = make_df(spark, SEGMENT_SCHEMA, rows)
    assert row_multiset(
        segment_intersection_join(segments, segments, ["kind"]), "id_a", "id_b"
    ) == Counter(
        (a[0], b[0])
        for a, b in itertools.product(rows, repeat=2)
        if a[1] == b[1] and segments_intersect(a[2:4], a[4:], b[2:4], b[4:])
    )


def test_east_west_edge_distances_shrink_with_latitude(spark):
    edges = make_df(
        spark, SEGMENT_SCHEMA, [(1, "long", 1, -10, 1, 90), (2, "dot", 5, 5, 5, 5)]
    ).drop("id")
    actual = edges_near(
        make_points(
            spark, [(1.01, 0), (1.03, 60), (1.03, 0), (5, 5.01), (-170, 90), (None, 0)]
        ),
        edges,
        2000,
    )
    assert {
        (row.id, row.kind): row.distance_m for row in actual.collect()
    } == pytest.approx(
        {
            (0, "long"): 1111.95,
            (1, "long"): 1667.925,
            (3, "dot"): 1111.95,
            (4, "long"): 0,
        },
        abs=1e-6,
    )


def test_ring_faults(spark):
    square = box(0, 0, 4, 4)
    cases = [
        (square, (False, 0, True, False)),
        (square[::-1][:-1], (True, 0, True, True)),
        (
            [(0, 0), (0, 0), (2, 0), (4, 0), (4, 4), (0, 0), (0, 0)],
            (False, 2, True, False),
        ),
        ([(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)], (False, 0, False, None)),
        (square + square[1:], (False, 0, False, None)),
        ([(0, 0), (4, 0), (4, 4), (2, 0), (0, 4)], (True, 0, False, None)),
        ([(0, 0), (2, 0), (4, 0)], (True, 0, False, None)),
        ([(0, 0), (1, 1), (0, 0)], (False, 0, False, None)),
        ([(1, 1)] * 3, (False, 2, False, None)),
    ]
    actual = ring_faults(
        layer(spark, {i: [[ring]] for i, (ring, _) in enumerate(cases)})
    )
    assert row_multiset(
        actual, "shape_id", "was_open", "zero_edges", "is_simple", "clockwise"
    ) == Counter((i, *faults) for i, (_, faults) in enumerate(cases))


def circle(num_edges: int) -> list[tuple[float, float]]:
    return [
        (math.cos(math.tau * i / num_edges), math.sin(math.tau * i / num_edges))
        for i in range(num_edges)
    ]


def test_only_edges_of_long_rings_are_shuffled(spark, monkeypatch):
    joined_edge_counts = Counter()

    def join_spy(left, right, keys):
        joined_edge_counts.update(row_multiset(left, "shape_id"))
        return segment_intersection_join(left, right, keys)

    monkeypatch.setattr(outline_checks, "segment_intersection_join", join_spy)
    actual = ring_faults(
        layer(
            spark,
            {num_edges: [[circle(num_edges)]] for num_edges in (3, 100, 1024, 1025)},
        )
    )
    assert row_multiset(actual, "is_simple") == {(True,): 4}
    assert joined_edge_counts == {(1025,): 1025}


def test_detects_self_intersections_across_chunks_and_ring_sizes(spark, either_plan):
    cases = []
    for num_edges in (31, 32, 33, 64, 65, 1023, 1024, 1025):
        ring = circle(num_edges)
        cases.append((ring, True))
        for i in {offset % num_edges for offset in (0, 1, 31, 32, 33, -1)}:
            self_crossing = list(ring)
            self_touching = list(ring)
            self_crossing[i - 1], self_crossing[i] = ring[i], ring[i - 1]
            self_touching[i] = ring[i - num_edges // 2]
            cases += [(self_crossing, False), (self_touching, False)]
    actual = ring_faults(
        layer(spark, {i: [[ring]] for i, (ring, _) in enumerate(cases)})
    )
    assert row_multiset(actual, "shape_id", "is_simple") == Counter(
        (i, simple) for i, (_, simple) in enumerate(cases)
    )


def test_rings_sharing_an_id_are_validated_together_and_null_ids_never_intersect(
    spark, either_plan
):
    square = polygon(box(0, 0, 4, 4))
    bow_tie = polygon([(10, 0), (14, 4), (14, 0), (10, 4)])
    rows = [
        (1, square),
        (1, square),
        (2, square),
        (2, polygon(box(4, 1, 6, 3))),
        (3, square),
        (3, bow_tie),
    ]
    rows += [(None, bow_tie), (4, None), (5, ""), (6, polygon())]
    outlines = valid_outlines(
        make_df(
            spark,
            "layer string, shape_id long, geojson string",
            [("town", *r) for r in rows],
        )
    )
    expected = {(1, True): 2, (2, False): 2, (3, False): 2, (None, True): 1}
    assert row_multiset(ring_faults(outlines), "shape_id", "is_simple") == expected
    assert ring_faults(outlines.limit(0)).isEmpty()


def test_town_containment_in_multipolygon_country_with_hole(spark):
    country = regions(
        spark, {9: [[box(0, 0, 10, 10), box(4, 4, 6, 6)], [box(20, 20, 21, 21)]]}
    )
    towns = {
        "inside": ([[box(1, 1, 2, 2)]], True),
        "with the lake in its own hole": ([[box(2, 2, 8, 8), box(3, 3, 7, 7)]], True),
        "touching from inside": ([[box(0, 1, 1, 2)]], False),
        "crossing without a vertex inside": ([[box(-1, 1, 11, 2)]], False),
        "around the lake": ([[box(3, 3, 7, 7)]], False),
        "around the island": ([[box(19, 19, 22, 22)]], False),
        "with a part abroad": ([[box(1, 1, 2, 2)], [box(30, 30, 31, 31)]], False),
        "in the lake": ([[box(4.5, 4.5, 5, 5)]], None),
    }
    actual = outline_overlaps(
        regions(spark, {i: parts for i, (parts, _) in enumerate(towns.values())}),
        country,
    )
    assert {list(towns)[row.inner]: row.wholly_inside for row in actual.collect()} == {
        name: inside for name, (_, inside) in towns.items() if inside is not None
    }
