import functools
import itertools
import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.operators import arcs, coverage, snap_rounding
from placegrid.operators.coverage import clean_coverage
from placegrid.operators.snap_rounding import PIXEL_DEGREES
from placegrid.plans.inputs import LAYERS
from placegrid.plans.outlines import repair_border_coverage
from placegrid.plans.plain_sql import build_query
from tests.brute_force import distance_to_segment, segments_intersect, shape_contains
from tests.rows import box, layer
from tests.support import run_duckdb_query

SLIVER = 0.01


def area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in itertools.pairwise(ring)) / 2


def edges_of(shapes):
    return [
        edge
        for parts in shapes.values()
        for part in parts
        for ring in part
        for edge in itertools.pairwise(ring)
    ]


def random_shapes(size: float):
    rng = random.Random(7)
    rings = [
        [(rng.uniform(0, size), rng.uniform(0, size)) for _ in range(7)]
        for _ in range(8)
    ]
    return {
        i: [[[*ring, ring[0]] for ring in rings[i : i + 2]]] for i in range(0, 8, 2)
    }


CASES = {
    "overlap": {1: [[box(0, 0, 4, 4)]], 2: [[box(2, 0, 6, 4)[::-1]]]},
    "hidden": {1: [[box(1, 1, 2, 2)]], 2: [[box(0, 0, 4, 4)]]},
    "bow tie": {1: [[[(0, 0), (4, 4), (4, 0), (0, 4)]]]},
    "traced twice": {1: [[box(0, 0, 2, 2) * 2]]},
    "nested": {
        1: [[box(0, 0, 9, 9), box(1, 1, 8, 8)], [box(2, 2, 7, 7)]],
        2: [[box(3, 3, 4, 4)]],
    },
    "hole on the shell": {1: [[box(0, 0, 4, 4), [(0, 2), (2, 1), (2, 3)]]]},
    "thin remnant": {1: [[box(0, 0, 4.004, 4)]], 2: [[box(0, 0, 4, 4)]]},
    "thin gap": {
        1: [[box(0, 0, 4, 4)]],
        2: [[[(4, 0), (8, 0), (8, 4), (4, 4), (4.004, 2)]]],
    },
    "thin moat": {
        1: [[box(0, 0, 9, 9), box(1, 1, 2, 1.004)]],
        2: [[box(1.2, 1.001, 1.7, 1.003)]],
    },
    "speck of an island": {
        1: [[box(0, 0, 0.001, 0.001)]],
        2: [[box(5, 5, 5 + 1e-7, 5 + 1e-7)]],
    },
    "scribbles": random_shapes(10),
    "scribbles of a few pixels": random_shapes(12 * PIXEL_DEGREES),
}
RING_AREAS = {
    "overlap": {1: [[8]], 2: [[16]]},
    "hidden": {2: [[16]]},
    "bow tie": {1: [[4], [4]]},
    "traced twice": {1: [[4]]},
    "nested": {1: [[81, -49], [25, -1]], 2: [[1]]},
    "hole on the shell": {1: [[16, -2]]},
    "thin remnant": {2: [[16.016]]},
    "thin gap": {1: [[16]], 2: [[16]]},
    "thin moat": {1: [[81, -0.004]], 2: [[0.001]]},
    "speck of an island": {1: [[0]]},
}


@pytest.fixture(scope="module")
def repaired(spark):
    """Repair all test cases in a single run, with one layer per case."""
    outlines_df = functools.reduce(
        DataFrame.union, (layer(spark, shapes, name) for name, shapes in CASES.items())
    )
    sliver_width = F.when(F.col("layer").startswith("scribbles"), 0.0).otherwise(SLIVER)
    shapes_by_case = {name: {} for name in CASES}
    for row in clean_coverage(outlines_df, sliver_width).collect():
        shapes_by_case[row.layer][row.shape_id] = [
            [list(map(tuple, ring)) for ring in part] for part in row.polygons
        ]
    return shapes_by_case


@pytest.mark.parametrize("name", RING_AREAS)
def test_repairs_topology_errors(repaired, name):
    shapes = repaired[name].items()
    areas = {
        shape_id: [[round(area(ring), 3) for ring in part] for part in parts]
        for shape_id, parts in shapes
    }
    assert areas == RING_AREAS[name]


@pytest.mark.parametrize("name", CASES)
def test_rings_are_simple_and_edges_intersect_only_at_endpoints(repaired, name):
    assert repaired[name]
    for part in itertools.chain.from_iterable(repaired[name].values()):
        assert [area(ring) > 0 for ring in part] == [True] + [False] * (len(part) - 1)
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 for ring in part
        )
    for a, b in itertools.combinations(edges_of(repaired[name]), 2):
        assert set(a) & set(b) or not segments_intersect(*a, *b)


def test_repair_assigns_each_point_to_highest_containing_shape_id(repaired):
    rng, shapes = random.Random(8), CASES["scribbles"]
    for point in [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(1500)]:
        if (
            min(distance_to_segment(point, *edge) for edge in edges_of(shapes))
            > 2 * PIXEL_DEGREES
        ):
            containing_ids = [
                shape_id
                for shape_id, parts in repaired["scribbles"].items()
                if shape_contains(parts, point)
            ]
            assert (
                containing_ids
                == [
                    shape_id
                    for shape_id, parts in shapes.items()
                    if shape_contains(parts, point)
                ][-1:]
            )


def as_lists(polygons):
    return [[list(map(tuple, ring)) for ring in part] for part in polygons]


def test_spatial_search_and_ring_tracing_process_far_fewer_rows_than_vertices(
    spark, monkeypatch
):
    row_counts = []

    def record_row_count(func):
        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        snap_rounding, "build_box_tree", record_row_count(snap_rounding.build_box_tree)
    )
    monkeypatch.setattr(
        coverage,
        "connected_components",
        record_row_count(coverage.connected_components),
    )
    west_ring = [
        (math.cos(i * math.tau / 900), math.sin(i * math.tau / 900)) for i in range(900)
    ]
    east_ring = [(x + 1, y) for x, y in west_ring]
    outlines_df = layer(
        spark, {1: [[west_ring]], 2: [[east_ring[::-1]]], 3: [[east_ring]]}, "discs"
    )
    actual = {
        row.shape_id: as_lists(row.polygons)
        for row in clean_coverage(outlines_df, F.lit(SLIVER)).collect()
    }
    areas = {
        shape_id: [[round(area(ring), 3) for ring in part] for part in parts]
        for shape_id, parts in actual.items()
    }
    assert areas == {
        1: [[round(math.pi / 3 + math.sqrt(3) / 2, 3)]],
        3: [[round(math.pi, 3)]],
    }
    assert 0 < max(row_counts) < (len(west_ring) + len(east_ring)) / 10


def test_result_is_independent_of_ring_splitting_and_indexing_thresholds(
    spark, repaired, as_if_huge, monkeypatch
):
    monkeypatch.setattr(snap_rounding, "EDGES_PER_STRETCH", 3)
    monkeypatch.setattr(arcs, "MAX_ARC_EDGES", 1)
    monkeypatch.setattr(coverage, "MAX_VERTICES_WITHOUT_INDEX", 5)
    outlines_df = functools.reduce(
        DataFrame.union, (layer(spark, shapes, name) for name, shapes in CASES.items())
    )
    sliver_width = F.when(F.col("layer").startswith("scribbles"), 0.0).otherwise(SLIVER)
    actual = {
        (row.layer, row.shape_id): as_lists(row.polygons)
        for row in clean_coverage(outlines_df, sliver_width).collect()
    }
    assert actual == {
        (name, shape_id): parts
        for name, shapes in repaired.items()
        for shape_id, parts in shapes.items()
    }


def test_repaired_sample_layers_assign_each_node_to_one_shape(spark, data, tmp_path):
    sample_dir = data / "sf0.01"
    repaired_pdf = repair_border_coverage(spark, str(sample_dir)).toPandas()
    for name, id_column in LAYERS.items():
        shapes_pdf = repaired_pdf[repaired_pdf.layer == name].rename(
            columns={"shape_id": id_column}
        )
        shapes_pdf.to_parquet(tmp_path / f"{name}_shapes.parquet")
    for name in ("nodes", "extract_nodes", "node_changes", "user_positions"):
        (tmp_path / f"{name}.parquet").symlink_to(sample_dir / f"{name}.parquet")

    assert all(
        run_duckdb_query(tmp_path, build_query("validate_rings"))[
            "is_simple"
        ].to_pylist()
    )
    join_keys = ["latitude", "longitude", "layer"]
    before_pdf, after_pdf = (
        run_duckdb_query(data_dir, build_query("holders")).to_pandas()
        for data_dir in (sample_dir, tmp_path)
    )
    assert (
        before_pdf.duplicated(join_keys).any()
        and not after_pdf.duplicated(join_keys).any()
    )
    joined_pdf = (
        before_pdf.groupby(join_keys, as_index=False)
        .max()
        .merge(after_pdf, how="outer", on=join_keys)
    )
    edges_pdf = run_duckdb_query(sample_dir, build_query("border_edges")).to_pandas()
    for reassigned in joined_pdf[
        joined_pdf.shape_id_x != joined_pdf.shape_id_y
    ].itertuples():
        shape_edges_pdf = edges_pdf[
            edges_pdf.shape_id.isin([reassigned.shape_id_x, reassigned.shape_id_y])
        ]
        segments = zip(
            zip(shape_edges_pdf.x1, shape_edges_pdf.y1),
            zip(shape_edges_pdf.x2, shape_edges_pdf.y2),
        )
        assert (
            min(
                distance_to_segment((reassigned.longitude, reassigned.latitude), *edge)
                for edge in segments
            )
            < 0.001
        )
