"""Tests for selections, overviews, layouts and simplification on small edge-case inputs."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placegrid.functions.kernels import vertex_importance
from placegrid.operators import overviews, range_counts, selections
from placegrid.operators.balanced_cells import MAX_DEPTH, BalancedCells
from placegrid.sources.cell_store import read_cell, write_cells
from tests import brute_force
from tests.rows import make_df, make_points
from tests.support import row_multiset

POI_SCHEMA = (
    "id long, country string, condition string, longitude double, latitude double"
)
REQUEST_SCHEMA = "request_id long, country string, param string, south double, west double, north double, east double"


def make_bar_pois(spark, points):
    return make_df(
        spark,
        POI_SCHEMA,
        [(i, "italy", "bar", *point) for i, point in enumerate(points)],
    )


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=2, max_size=25
        ),
        min_size=1,
    )
)
def test_batched_ring_simplification_matches_per_ring_reference(open_rings):
    rings = [[*ring, ring[0]] for ring in open_rings]
    xs, ys = (
        pa.array([[float(vertex[axis]) for vertex in ring] for ring in rings])
        for axis in (0, 1)
    )
    for ring, importance in zip(
        rings, vertex_importance(xs, ys, pa.array([1.0] * len(rings))).to_pylist()
    ):
        retained_indices = list(np.flatnonzero(importance))
        assert (
            retained_indices if len(retained_indices) >= 4 else list(range(len(ring)))
        ) == brute_force.simplify_ring(ring, 1.0)


def test_requests_are_refused_or_matched_literally(spark):
    statuses = {
        ("italy", "bar"): "ok",
        **dict.fromkeys(
            [
                ("Italy", "bar"),
                ("italy", "bar "),
                ("*", "bar"),
                ("", ""),
                ("everything", "bar"),
            ],
            "empty",
        ),
        **dict.fromkeys(
            [(None, "bar"), ("italy", None), ("italy", "everything")], "refused"
        ),
    }
    requests = make_df(
        spark,
        REQUEST_SCHEMA,
        [(i, *selection, *[None] * 4) for i, selection in enumerate(statuses)] * 2,
    )
    responses = selections.answer_requests(
        requests, make_bar_pois(spark, [(1, 2), (1, 2), (4, 8)])
    )
    assert row_multiset(
        responses, "request_id", "status", "poi_count", "center_lat"
    ) == Counter(
        (i, status, *((3, 4.0) if status == "ok" else (0, None)))
        for i, status in enumerate(statuses.values())
    )


@pytest.mark.parametrize("points_for_tree", [0, 10_000])
def test_bounding_boxes_are_inclusive_and_can_cross_antimeridian(
    spark, either_plan, monkeypatch, points_for_tree
):
    monkeypatch.setattr(range_counts, "MAX_POINTS_FOR_TREE", points_for_tree)
    monkeypatch.setattr(range_counts, "ROWS_PER_SLAB", 100)
    rng = random.Random(1)
    longitudes = range(-180, 181, 10)
    latitudes = range(-90, 91, 5)
    points = [(rng.choice(longitudes), rng.choice(latitudes)) for _ in range(2000)] + [
        (-0.0, 0.0)
    ] * 1000
    bboxes = [
        (
            rng.choice(latitudes),
            rng.choice(longitudes),
            rng.choice(latitudes),
            rng.choice(longitudes),
        )
        for _ in range(300)
    ] + [(-90, -180, 90, 180), (0, 0, 0, 0)]
    unmatched_requests = [(-1, "mu", "bar", 0, 0, 1, 1), (-2, None, None, 0, 0, 1, 1)]
    invalid_requests = [
        (-3, "italy", "bar", None, 0, 1, 1),
        (-4, "italy", "bar", 0, 0, float("nan"), 1),
    ]
    requests = [(i, "italy", "bar", *bbox) for i, bbox in enumerate(bboxes)]
    actual = selections.count_in_windows(
        make_df(
            spark, REQUEST_SCHEMA, requests + unmatched_requests + invalid_requests
        ),
        make_bar_pois(spark, points),
    )

    def count_in_bbox(south, west, north, east):
        return sum(
            south <= y <= north
            and (west <= x <= east or west > east and not east < x < west)
            for x, y in points
        )

    expected = [
        (i, len(points), count_in_bbox(*bbox))
        for i, bbox in enumerate(bboxes)
        if bbox[0] <= bbox[2]
    ]
    assert row_multiset(actual) == Counter([*expected, (-1, 0, 0), (-2, 0, 0)])


def test_sample_does_not_depend_on_row_order(spark):
    pois = make_bar_pois(spark, [(i, 0) for i in range(120)])
    sample = row_multiset(selections.sample_per_selection(pois))
    assert sample.total() == 50
    assert sample == row_multiset(
        selections.sample_per_selection(
            pois.orderBy("id", ascending=False).repartition(3)
        )
    )


def test_hot_spot_neighbour_suppression_is_not_transitive(spark):
    cell_counts = {(0, 0): 3, (1, 0): 3, (-3, 0): 1, (10, 10): 2}
    points = [
        ((x + 0.5) / 64, (y + 0.5) / 64)
        for (x, y), count in cell_counts.items()
        for _ in range(count)
    ]
    actual = row_multiset(
        overviews.find_hot_spots(make_bar_pois(spark, points)),
        "spot_rank",
        "cell_x",
        "cell_pois",
        "block_pois",
    )
    assert actual == Counter([(1, 0, 3, 6), (2, 10, 2, 2), (3, -3, 1, 1)])


def test_extreme_coordinates_are_clamped_to_edge_tiles(spark):
    pyramid = overviews.tile_pyramid(
        make_bar_pois(spark, [(180, -90), (-180, 90)]), 4, 5
    )
    assert row_multiset(pyramid, "zoom", "tile_x", "tile_y") == Counter(
        [(4, 0, 0), (4, 15, 15), (5, 0, 0), (5, 31, 31)]
    )


def test_kmeans_matches_brute_force_on_grid_with_distance_ties(spark, as_if_huge):
    points = [
        (float(x), float(y)) for x, y in itertools.product(range(7), range(5))
    ] + [(3.0, 3.0)] * 20
    centres = overviews.kmeans_centres(make_bar_pois(spark, points), passes=3)
    actual = centres.orderBy("center_no").select("center_lon", "center_lat", "pois")
    np.testing.assert_allclose(actual.collect(), brute_force.k_means(points, passes=3))


def test_coincident_points_share_max_depth_cell_and_cells_can_be_read_individually(
    spark, tmp_path
):
    nodes = make_points(spark, [(180, 90)] * 30 + [(-100, -50)] * 10 + [(None, 0)])
    cells = BalancedCells(nodes.union(nodes), min_capacity=10)
    assert row_multiset(cells.loads()) == Counter(
        [(MAX_DEPTH, 2**MAX_DEPTH - 1, 2**MAX_DEPTH - 1, 30), (1, 0, 0, 10)]
    )
    write_cells(nodes.union(nodes), cells, str(tmp_path))
    assert row_multiset(read_cell(spark, str(tmp_path), 1, 0, 0)) == Counter(
        (i, -100, -50) for i in range(30, 40)
    )
