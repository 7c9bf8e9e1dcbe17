import itertools
import math
from collections import Counter, defaultdict

import pytest

from placegrid.functions.sphere import EARTH_RADIUS_M
from placegrid.operators.neighbours import region_neighbours
from placegrid.plans import inputs
from placegrid.plans.outlines import country_neighbours
from tests.rows import box, regions


def path_km(*vertices):
    def to_unit_vector(lon, lat):
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    segments = itertools.pairwise(
        to_unit_vector(*map(math.radians, vertex)) for vertex in vertices
    )
    return (
        sum(2 * math.asin(math.dist(*segment) / 2) for segment in segments)
        * EARTH_RADIUS_M
        / 1000
    )


def test_shared_border_length_for_each_spatial_relation(spark, either_plan):
    shapes = {
        1: [[box(0, 40, 10, 50), box(2, 42, 3, 43)]],
        # Shares part of one edge. The ring is reversed, traversed twice and has a duplicate vertex.
        2: [[[(10, 44), *box(10, 44, 12, 46)[::-1] * 2]]],
        # The region's second polygon touches the shared edge and splits it. A third region's vertex does not.
        3: [[box(0, 50, 8, 52)], [[(6, 50), (7, 51), (5, 51)]]],
        4: [[box(2, 42, 3, 43)]],
        5: [[box(5, 45, 6, 46)]],
        6: [[box(-1, 39, 0, 40)]],
        7: [[box(12.001, 44, 13, 46)]],
        8: [[[(1, 50), (1.5, 49), (0.5, 49)]]],
    }
    expected = {
        (1, 2): path_km((10, 44), (10, 46)),
        (1, 3): path_km((0, 50), (6, 50), (8, 50)),
        (1, 4): path_km(*box(2, 42, 3, 43)),
        **dict.fromkeys([(1, 5), (1, 6), (1, 8), (3, 8)], 0.0),
    }
    actual = region_neighbours(regions(spark, shapes)).collect()
    assert len(actual) == 2 * len(expected)
    expected_symmetric = expected | {pair[::-1]: km for pair, km in expected.items()}
    assert {row[:2]: row.shared_km for row in actual} == pytest.approx(
        expected_symmetric, rel=1e-9
    )


def test_empty_input_returns_no_neighbours(spark):
    assert region_neighbours(regions(spark, {})).isEmpty()


def test_sample_country_border_lengths_match_shared_edges(spark, tables):
    countries_by_edge = defaultdict(set)
    expected = Counter()
    for border in inputs.borders(spark, tables).collect():
        for ring in itertools.chain.from_iterable(border.polygons):
            for edge in itertools.pairwise(ring):
                countries_by_edge[tuple(sorted(edge))].add(border.country)
    for edge, countries in countries_by_edge.items():
        expected.update(
            dict.fromkeys(itertools.permutations(countries, 2), path_km(*edge))
        )
    actual = country_neighbours(spark, tables).where("shared_km > 0").collect()
    assert actual and {
        (row.country, row.neighbour): row.shared_km for row in actual
    } == pytest.approx(dict(+expected))
