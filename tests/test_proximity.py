import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from placegrid.operators import box_tree, nearby, proximity
from placegrid.operators.proximity import NearestIndex, RadiusIndex
from placegrid.runtime import BROADCAST_LIMIT_KEY, settings
from tests.brute_force import distances_m
from tests.rows import IN_ITALY, make_df, node, make_points, make_input_table
from tests.support import row_multiset, explain_plan

POI_SCHEMA = (
    "id long, condition string, country string, latitude double, longitude double"
)
POSITION_SCHEMA = "position_id long, wanted string, latitude double, longitude double"


def random_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate points worldwide, near a pole, across the antimeridian, in a dense cluster and at one fixed location."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.uniform(-180, 180), rng.uniform(-90, 90)),
        lambda: (rng.uniform(-180, 180), rng.uniform(89.99, 90)),
        lambda: (
            rng.choice([-1, 1]) * rng.uniform(179.99, 180),
            rng.uniform(-0.01, 0.01),
        ),
        lambda: (rng.gauss(11, 0.004), rng.gauss(48, 0.004)),
        lambda: (11.0, 48.0),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


PLACES = random_points(1, 700)
PROBES = random_points(2, 150)
DISTANCES = distances_m(PROBES, PLACES)


@pytest.fixture(autouse=True)
def deep_trees(monkeypatch):
    monkeypatch.setattr(box_tree, "MAX_CHILDREN", 16)


@pytest.fixture
def places(spark):
    return make_points(spark, PLACES).withColumnRenamed("id", "place_id")


def test_radius_pairs_and_totals(spark, places, either_plan):
    index = RadiusIndex(
        places.withColumn("weight", F.col("place_id") % 3), measures=["weight"]
    )
    pairs = {
        (row.id, row.place_id): row.distance_m
        for row in index.pairs(make_points(spark, PROBES), 900).collect()
    }
    assert pairs == pytest.approx(
        {(a, b): DISTANCES[a, b] for a, b in np.argwhere(DISTANCES <= 900)}, abs=1e-6
    )
    totals = (DISTANCES <= 900) @ (np.arange(len(PLACES)) % 3)
    assert row_multiset(
        index.totals(make_points(spark, PROBES), 900), "id", "weight"
    ) == Counter(enumerate(totals))


def test_first_visits_for_high_volume_visitors(spark, places, either_plan, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_VISITS_PAIRED_DIRECTLY", 10)
    visits = make_points(spark, PROBES).withColumn("visitor", F.col("id") % 2)
    expected = {
        (visit % 2, place): visit
        for visit, place in np.argwhere(DISTANCES <= 900)[::-1]
    }
    actual = RadiusIndex(places).first_visits(visits, ["visitor"], ["id"], 900)
    assert row_multiset(actual, "visitor", "place_id", "id") == Counter(
        (*key, visit) for key, visit in expected.items()
    )


def test_search_rejects_reserved_column_names(spark, places, countries):
    with pytest.raises(ValueError, match="Rename the input's parent"):
        RadiusIndex(places).pairs(
            make_points(spark, PROBES).withColumn("parent", F.lit(1)), 10
        )
    with pytest.raises(ValueError, match="Rename the input's cell"):
        countries.assign(places.withColumn("cell", F.lit(1)))


@pytest.mark.parametrize(("count", "within_m"), [(1, np.inf), (5, np.inf), (70, 400)])
def test_nearest_search_breaks_ties_by_smallest_id(
    spark, places, either_plan, count, within_m
):
    actual = NearestIndex(places, count).nearest(
        make_points(spark, PROBES), ["id"], within_m
    )
    assert row_multiset(actual, "id", "nearness", "place_id") == Counter(
        (probe, rank, place)
        for probe, distances in enumerate(DISTANCES)
        for rank, place in enumerate(np.argsort(distances, kind="stable")[:count], 1)
        if distances[place] <= within_m
    )


def shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", explain_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_non_broadcast_search_does_not_shuffle_derived_geometry(spark, places):
    # The places would fit under this limit if the size estimate excluded their 3D Cartesian coordinates.
    with settings(spark, {BROADCAST_LIMIT_KEY: "40000"}):
        actual = NearestIndex(places, 5).nearest(make_points(spark, PROBES), ["id"])
    shuffled = set().union(*shuffled_columns(actual))
    assert {"parent", "place_lat"} <= shuffled and not {
        "x",
        "place_x",
        "box_min_x",
    } & shuffled
    assert (
        len(
            re.findall(
                r"Sort \[id#\w+ ASC NULLS FIRST\]", explain_plan(actual, "simple")
            )
        )
        == 1
    )
    nearest = np.argsort(DISTANCES, kind="stable")[:, :5]
    assert row_multiset(actual, "id", "place_id") == Counter(
        (probe, place) for (probe, _), place in np.ndenumerate(nearest)
    )


def test_nearest_pois_handles_duplicate_and_incomplete_positions(spark, either_plan):
    pois = [
        (1, "bar", "", 0, 1),
        (2, "bar", "", 0, 2),
        (3, "bar", "", 0, 10),
        (4, None, "", 0, 0),
    ]
    pois = make_df(
        spark,
        POI_SCHEMA,
        pois + [(5, "pub", "", 0, 180), (6, "pub", "", 0, 180), (7, "pub", "", 0, 180)],
    )
    rows = [(1, "bar", 0, 0)] * 3 + [
        (2, "bar", 0, 0),
        (2, "bar", 0, 10.5),
        (None, "bar", 0, 9),
        (3, "pub", 0, 0),
    ]
    rows += [
        (4, None, 0, 0),
        (5, "", 0, 0),
        (6, "hotel", 0, 0),
        (7, "bar", None, 0),
        (8, "bar", np.nan, 0),
    ]
    positions = make_df(spark, POSITION_SCHEMA, rows)
    assert row_multiset(
        nearby.find_nearest_pois(positions, pois, 2),
        "position_id",
        "nearness",
        "poi_id",
    ) == Counter(
        [
            (1, 1, 1),
            (1, 2, 2),
            (2, 1, 3),
            (2, 2, 1),
            (None, 1, 3),
            (None, 2, 2),
            (3, 1, 5),
            (3, 2, 6),
        ]
    )
    assert nearby.find_nearest_pois(positions.limit(0), pois).isEmpty()
    assert nearby.find_nearest_pois(positions, pois.limit(0)).isEmpty()


def test_nearest_search_finds_rare_key_at_antipode(spark):
    schema = "place_id long, kind string, longitude double, latitude double"
    rows = [(i, "common", x, y) for i, (x, y) in enumerate(PLACES)] + [
        (-1, "rare", -170, -10),
        (-2, "rare", 100, 0),
    ]
    probes = make_df(
        spark, schema, [(1, "rare", 10, 10), (2, "unknown", 10, 10), (3, None, 10, 10)]
    )
    index = NearestIndex(make_df(spark, schema, rows), 5, ["kind"])
    actual = index.nearest(probes.withColumnRenamed("place_id", "id"), ["id"])
    assert row_multiset(actual, "id", "nearness", "place_id") == Counter(
        [(1, 1, -2), (1, 2, -1)]
    )


def test_approx_nearest_search_is_within_tolerance(spark, places):
    actual = (
        NearestIndex(places)
        .nearly_nearest(make_points(spark, PROBES), ["id"], 1.1, 25)
        .collect()
    )
    assert sorted(row.id for row in actual) == list(range(len(PROBES)))
    for row in actual:
        assert row.distance_m == pytest.approx(
            DISTANCES[row.id, row.place_id], abs=1e-6
        )
        assert row.distance_m <= 1.1 * DISTANCES[row.id].min() + 25


def test_hospital_access_keeps_lodgings_without_same_country_hospital(spark):
    rows = [(1, "hotel", "italy", 0, 0), (2, "hostel", "malta", 0, 3)]
    rows += [(3, "hospital", "greece", 0, 1), (4, "hospital", "italy", 0, 2)]
    actual = nearby.hospital_access(make_df(spark, POI_SCHEMA, rows))
    expected = [(1, 3, "greece", 4), (2, 4, "italy", None)]
    assert row_multiset(
        actual, "id", "hospital_id", "hospital_country", "home_hospital_id"
    ) == Counter(expected)


def test_lodging_counts_include_colocated_pois_and_exclude_self(spark):
    rows = [
        (1, "hotel", "", 0, 0),
        (2, "hotel", "", 0, 0),
        (3, "pub", "", 0, 0.004),
        (4, "hostel", "", 9, 9),
    ]
    actual = nearby.count_pois_near_lodgings(make_df(spark, POI_SCHEMA, rows))
    assert row_multiset(actual, "id", "lodging", "nightlife", "categories") == Counter(
        [(1, 1, 1, 2), (2, 1, 1, 2), (4, 0, 0, 0)]
    )


def test_pharmacy_access_keeps_unmatched_addresses(spark):
    nodes = make_input_table(
        spark,
        "nodes",
        [node(1, IN_ITALY, "addr:housenumber=3")] * 2 + [node(2, IN_ITALY)],
    )
    assert row_multiset(
        nearby.pharmacy_access(nodes, make_df(spark, POI_SCHEMA, []))
    ) == Counter([(1, None, None)])
