import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from placegrid.functions.kernels import local_leaders
from placegrid.operators import duplicates
from placegrid.operators.clustering import (
    INITIAL_MEMBER_LIMIT,
    cluster_by_distance,
    cluster_by_density,
)
from placegrid.operators.components import connected_components
from tests import brute_force
from tests.rows import make_df, make_points
from tests.support import row_multiset, explain_plan

DEGREES_PER_METRE = 1 / 111_195
NAMED_POI_SCHEMA = (
    "id long, condition string, name string, longitude double, latitude double"
)


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_local_leaders_finds_connected_components_within_partition(edges):
    a, b = map(list, zip(*edges))
    [leaders] = local_leaders(
        iter([pa.record_batch({"a": a, "b": b, "rank_a": a, "rank_b": b})]), 10**6
    )
    actual = dict(zip(leaders["node"].to_pylist(), leaders["leader"].to_pylist()))
    assert actual == brute_force.smallest_connected({*a, *b}, edges)


def test_connected_components_merges_chains_and_hubs_across_partitions(
    spark, as_if_huge
):
    ids = random.Random(3).sample(range(-(10**12), 10**12), 3000)
    edges = [
        *itertools.pairwise(ids[:1500]),
        *((ids[1500], spoke) for spoke in ids[1501:2999]),
        (ids[-1], ids[-1]),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges + edges[:10])
    )
    assert row_multiset(components_df) == Counter(
        brute_force.smallest_connected(ids, edges).items()
    )
    size_estimate_exponents = map(
        int,
        re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", explain_plan(components_df, "cost")),
    )
    assert max(size_estimate_exponents, default=0) < 200


def test_dense_cells_merge_through_points_beyond_initial_member_limit(spark):
    group_size = INITIAL_MEMBER_LIMIT + 5
    metres_north = (
        [1.0] * group_size + [70.0] * group_size + [121.0] * group_size + [21.0]
    )
    clusters_df = cluster_by_distance(
        make_points(
            spark, [(0.0, north * DEGREES_PER_METRE) for north in metres_north]
        ),
        50,
    )
    assert row_multiset(clusters_df, "group_id") == Counter(
        {(0,): 2 * group_size + 1, (2 * group_size,): group_size}
    )


def test_dbscan_matches_brute_force_at_antimeridian_pole_and_hotspot(spark, as_if_huge):
    rng = random.Random(4)
    antimeridian_offsets = [
        (
            rng.uniform(0, 1500) * DEGREES_PER_METRE,
            rng.uniform(0, 1500) * DEGREES_PER_METRE,
        )
        for _ in range(150)
    ]
    points = [
        (rng.choice([-1, 1]) * (180 - lon_offset), lat)
        for lon_offset, lat in antimeridian_offsets
    ]
    points += [
        (rng.uniform(-180, 180), 90 - rng.uniform(0, 700) * DEGREES_PER_METRE)
        for _ in range(40)
    ]
    points += [
        (rng.gauss(0, 150) * DEGREES_PER_METRE, rng.gauss(0, 150) * DEGREES_PER_METRE)
        for _ in range(500)
    ]
    points += [(5.0, 5.0)] * 4 + [(6.0, 6.0)] * 3
    expected = brute_force.dbscan(range(len(points)), points, 200, 3)
    assert row_multiset(
        cluster_by_density(make_points(spark, points), 200, 3)
    ) == Counter(expected)


def test_duplicates_require_same_category_and_normalised_name(spark):
    rows = [
        (5, "bar", "Ölbaum  Stube", 0, 0),
        (4, "bar", " ölbaum stube ", 0, 40 * DEGREES_PER_METRE),
        (3, "bar", "ÖLBAUM STUBE", 0, 80 * DEGREES_PER_METRE),
        (2, "pub", "Ölbaum Stube", 0, 0),
        (6, "bar", "Olbaum Stube", 0, 0),
        (7, "bar", "  ", 0, 0),
        (8, "bar", "  ", 0, 0),
        (9, "bar", None, 0, 0),
    ]
    expected = [
        (5, 3, 3),
        (4, 3, 3),
        (3, 3, 3),
        *((singleton_id, singleton_id, 1) for singleton_id in (2, 6, 7, 8, 9)),
    ]
    assert row_multiset(
        duplicates.find_duplicate_groups(make_df(spark, NAMED_POI_SCHEMA, rows))
    ) == Counter(expected)


def misspelled_names(rng: random.Random) -> list[str | None]:
    """Generate names of varying lengths, each in variants with up to three single-character edits."""
    alphabet = "abcé 字𝄞"
    names = [None, "", "red lion", "Lion  Red", "lion red lion", "inn", "ink"]
    for length in (5, 6, 7, 12, 31, 32, 33, 34, 35, 36, 37, 70):
        original = [rng.choice(alphabet) for _ in range(length)]
        for _ in range(10):
            variant = list(original)
            for _ in range(rng.randint(0, 3)):
                i = rng.randrange(len(variant))
                variant[i : i + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            names.append("".join(variant))
    return names


def test_signature_blocking_finds_all_similar_pairs_in_dense_cell(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "NAMES_COMPARED_DIRECTLY", 3)
    rng = random.Random(5)
    names = misspelled_names(rng)
    points = [
        (
            rng.uniform(-60, 60) * DEGREES_PER_METRE,
            rng.uniform(-60, 60) * DEGREES_PER_METRE,
        )
        for _ in names
    ]
    rows = [
        (i, "bar", name, *point) for i, (name, point) in enumerate(zip(names, points))
    ]
    actual = duplicates.find_similar_pairs(
        make_df(spark, NAMED_POI_SCHEMA, rows)
    ).collect()
    expected = brute_force.similar_pairs(range(len(names)), points, names)
    assert len(expected) > 100
    assert Counter(row[:3] for row in actual) == Counter(expected)
    distances = brute_force.distances_m(points, points)
    np.testing.assert_allclose(
        [row.distance_m for row in actual],
        [distances[row[:2]] for row in actual],
        atol=1e-6,
    )
