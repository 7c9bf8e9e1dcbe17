"""Test jobs with no SQL equivalent on the sample tables, using brute force, round trips and held-out accuracy."""

import functools
import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from placegrid.plans import (
    containment,
    learning,
    lookups,
    maps,
    nearby,
    outlines,
    reports,
    stages,
)
from placegrid.plans.plain_sql import build_query
from placegrid.vocabulary import CATEGORIES
from tests import brute_force
from tests.support import row_multiset, run_duckdb_query

SELECTION_COLUMNS = ["country", "condition"]
RING_COLUMNS = ["layer", "shape_id", "part_no", "ring_no"]


@functools.cache
def stated(tables: str, job: str) -> pd.DataFrame:
    return run_duckdb_query(tables, build_query(job)).to_pandas()


def get_coordinates(df: pd.DataFrame) -> list[tuple[float, float]]:
    return list(zip(df.longitude, df.latitude))


@pytest.fixture(scope="module")
def pois(tables):
    return stated(tables, "extract_pois").drop_duplicates("id").reset_index(drop=True)


@pytest.fixture(scope="module")
def located_nodes(tables):
    nodes = run_duckdb_query(
        tables, "SELECT id, uid, changeset, latitude, longitude FROM nodes"
    ).to_pandas()
    return nodes.merge(stated(tables, "assign_country").drop_duplicates("id"))


@pytest.fixture(scope="module")
def store_pois(pois, located_nodes):
    return pois.merge(located_nodes[["id", "country"]].dropna().drop_duplicates())


@pytest.fixture(scope="module")
def rings(tables):
    vertices = stated(tables, "border_rings").sort_values("vertex_no")
    return {key: get_coordinates(ring) for key, ring in vertices.groupby(RING_COLUMNS)}


@pytest.mark.parametrize(
    "job", [lookups.export_selection_json, lookups.export_selection_pages]
)
def test_json_export_round_trips_to_poi_store(spark, tables, job):
    parsed = Counter()
    for row in job(spark, tables).collect():
        pairs = json.loads(row.payload)
        assert len(pairs) == row.poi_count
        parsed.update((*pair, row.country, row.condition) for pair in pairs)
    assert parsed == Counter(
        stated(tables, "build_poi_store").itertuples(index=False, name=None)
    )


def test_attached_geojson_round_trips_to_rings(spark, tables, rings):
    assert rings == {
        (row.layer, row.shape_id, part_no, ring_no): ring
        for row in stages.attach_geometry(spark, tables).collect()
        for part_no, part in enumerate(brute_force.parse_closed_parts(row.geojson))
        for ring_no, ring in enumerate(part)
    }


def test_simplified_borders_match_brute_force(spark, tables, rings):
    assert row_multiset(outlines.simplify_borders(spark, tables)) == Counter(
        (*key, i, *ring[i])
        for key, ring in rings.items()
        for i in brute_force.simplify_ring(ring, 0.0005 if key[0] == "town" else 0.02)
    )


def test_similar_pairs_match_brute_force(spark, tables, pois):
    expected = brute_force.similar_pairs(
        list(pois.id), get_coordinates(pois), list(pois.name)
    )
    assert expected
    assert row_multiset(
        nearby.similar_poi_pairs(spark, tables), "id_a", "id_b", "edit_distance"
    ) == Counter(expected)


def test_duplicate_groups_match_brute_force(spark, tables, pois):
    ids = list(pois.id)
    names = [brute_force.normalize_name(name) for name in pois.name]
    nearby_pairs = np.argwhere(
        brute_force.distances_m(get_coordinates(pois), get_coordinates(pois)) <= 50
    )
    match_keys = list(zip(names, pois.condition))
    edges = [
        (ids[a], ids[b])
        for a, b in nearby_pairs
        if names[a] and match_keys[a] == match_keys[b]
    ]
    groups = brute_force.smallest_connected(ids, edges)
    sizes = Counter(groups.values())
    assert max(sizes.values()) > 2
    expected = Counter((poi, group, sizes[group]) for poi, group in groups.items())
    assert row_multiset(nearby.duplicate_poi_groups(spark, tables)) == expected


def test_dining_districts_match_brute_force_dbscan(spark, tables, pois):
    dining = pois[
        pois.condition.isin(["bar", "cafe", "pub", "nightclub", "restaurant"])
    ]
    expected = brute_force.dbscan(dining.id, get_coordinates(dining), 200, 3)
    assert {kind for _, kind, _ in expected} == {"core", "edge", "noise"}
    assert row_multiset(nearby.dining_districts(spark, tables)) == Counter(expected)


def test_selection_centres_match_brute_force_k_means(spark, tables, store_pois):
    actual = (
        maps.selection_centres(spark, tables)
        .toPandas()
        .sort_values("center_no")
        .groupby(SELECTION_COLUMNS)
    )
    assert actual.ngroups == store_pois.groupby(SELECTION_COLUMNS).ngroups
    for selection, members in store_pois.groupby(SELECTION_COLUMNS):
        centres = actual.get_group(selection)[["center_lon", "center_lat", "pois"]]
        np.testing.assert_allclose(
            centres, brute_force.k_means(get_coordinates(members)), atol=1e-9
        )


def test_approx_country_differs_from_exact_only_near_borders(
    spark, tables, located_nodes
):
    exact = located_nodes[
        (located_nodes.latitude.abs() <= 90) & (located_nodes.longitude.abs() <= 180)
    ]
    approx = containment.approx_assign_country(spark, tables).toPandas()
    assert sorted(approx.id) == sorted(set(exact.id))
    joined = exact.merge(approx, on="id", suffixes=("", "_quick")).fillna(
        {"country": "", "country_quick": ""}
    )
    borders = stated(tables, "prepare_borders")
    edges = stated(tables, "border_edges").merge(
        borders, left_on="shape_id", right_on="geonameid"
    )
    for row in joined[joined.country != joined.country_quick].itertuples():
        country_edges = edges[
            (edges.layer == "country")
            & edges.country.isin([row.country, row.country_quick])
        ]
        segments = zip(
            zip(country_edges.x1, country_edges.y1),
            zip(country_edges.x2, country_edges.y2),
        )
        assert (
            min(
                brute_force.distance_to_segment((row.longitude, row.latitude), a, b)
                for a, b in segments
            )
            <= 0.01
        )


def test_approx_nearest_pharmacy_is_within_tolerance(spark, tables, pois):
    addresses = run_duckdb_query(
        tables,
        """SELECT DISTINCT id, latitude, longitude FROM (SELECT *, unnest(tags) AS tag FROM nodes)
        WHERE tag.key = 'addr:housenumber' AND tag.value IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        ORDER BY id""",
    ).to_pandas()
    pharmacies = pois[pois.condition == "pharmacy"]
    distances = brute_force.distances_m(
        get_coordinates(addresses), get_coordinates(pharmacies)
    )
    actual = nearby.approx_pharmacy_access(spark, tables).toPandas().sort_values("id")
    assert list(actual.id) == list(addresses.id)
    pharmacy_indices = pd.Index(pharmacies.id).get_indexer(actual.pharmacy_id)
    np.testing.assert_allclose(
        actual.distance_m,
        distances[np.arange(len(actual)), pharmacy_indices],
        atol=1e-6,
    )
    assert (actual.distance_m <= 1.1 * distances.min(axis=1) + 25).all()


def test_trimmed_viewport_quantiles_are_within_tolerance(spark, tables):
    selections = stated(tables, "build_poi_store").groupby(SELECTION_COLUMNS)
    actual = lookups.approx_trimmed_viewports(spark, tables).collect()
    assert len(actual) == selections.ngroups
    for viewport in actual:
        members = selections.get_group((viewport.country, viewport.condition))
        assert viewport.poi_count == len(members)
        for values, estimates in (
            (members.latitude, viewport[3:6]),
            (members.longitude, viewport[6:9]),
        ):
            for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
                assert estimate in set(values)
                assert (values < estimate).mean() <= quantile + 0.005
                assert (values <= estimate).mean() >= quantile - 0.005


def test_coverage_estimates_are_within_tolerance(spark, tables, located_nodes):
    nodes = located_nodes.dropna(subset="country")
    groups = {"all": nodes, **dict(iter(nodes.groupby("country")))}
    actual = reports.approx_mapping_coverage(spark, tables).collect()
    assert sorted(row.country for row in actual) == sorted(groups)
    for row in actual:
        group = groups[row.country]
        cells = set(
            zip(np.floor(group.longitude * 128), np.floor(group.latitude * 128))
        )
        assert row.node_rows == len(group)
        assert row[2:] == pytest.approx(
            (group.uid.nunique(), group.changeset.nunique(), len(cells)),
            rel=0.05,
            abs=2,
        )


def test_samples_have_expected_size_and_are_unbiased(spark, tables, store_pois):
    sample = lookups.sample_selections(spark, tables).toPandas()
    population = store_pois.assign(
        selection_size=store_pois.groupby(SELECTION_COLUMNS).id.transform("size")
    )
    assert sample.id.is_unique
    assert len(sample.merge(population)) == len(sample)
    assert (
        sample.groupby(SELECTION_COLUMNS)
        .size()
        .equals(population.groupby(SELECTION_COLUMNS).size().clip(upper=50))
    )
    large = population[population.selection_size > 50]
    for column in ("id", "latitude", "longitude"):
        ranks = (
            (large.groupby(SELECTION_COLUMNS)[column].rank() - 0.5)
            / large.selection_size
        )[large.id.isin(sample.id)]
        assert abs(ranks.mean() - 0.5) <= 1.2 / np.sqrt(len(ranks))


def test_category_predictions_beat_majority_class_baseline(
    spark, tables, pois, tmp_path
):
    predictions = learning.predict_poi_category(
        spark, tables, str(tmp_path / "models")
    ).toPandas()
    accuracy = (predictions.predicted == predictions.condition).mean()
    assert sorted(predictions.id) == sorted(pois.id)
    assert accuracy >= predictions.condition.value_counts(normalize=True).max() + 0.35
    assert predictions.confidence.between(0, 1).all()
    assert predictions.confidence.mean() == pytest.approx(accuracy, abs=0.08)
    assert (
        row_multiset(
            spark.read.parquet(str(tmp_path / "models")).select("fold").distinct()
        ).total()
        == 5
    )


def test_town_profile_cost_is_close_to_reference_k_means(spark, data):
    tables = str(data / "sf0.1")
    towns = stated(tables, "town_poi_counts").query("pois >= 5")
    actual = (
        learning.town_profiles(spark, tables)
        .toPandas()
        .merge(towns)
        .sort_values("town_id")
    )
    shares = actual[list(CATEGORIES)].to_numpy() / actual[["pois"]].to_numpy()

    def squared_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return (
            (shares[:, None] - pd.DataFrame(shares).groupby(labels).mean().to_numpy())
            ** 2
        ).sum(axis=2)

    def compute_k_means_cost(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(4, size=len(shares))
        for _ in range(50):
            labels = squared_centroid_distances(labels).argmin(axis=1)
        return squared_centroid_distances(labels).min(axis=1).sum()

    sq_dists = squared_centroid_distances(actual.profile.to_numpy())
    assert len(actual) == len(towns)
    assert list(actual.profile.drop_duplicates()) == [0, 1, 2, 3]
    assert (sq_dists.argmin(axis=1) == actual.profile).mean() >= 0.95
    assert sq_dists[np.arange(len(actual)), actual.profile].sum() <= 1.2 * min(
        map(compute_k_means_cost, range(10))
    )


def test_expected_pois_beat_median_baseline(spark, tables):
    actual = learning.expected_town_pois(spark, tables).toPandas()
    assert sorted(actual.town_id) == sorted(
        stated(tables, "town_poi_counts").dropna(subset="pois_per_1000").town_id
    )
    assert (actual.expected_pois - actual.pois).abs().mean() <= 0.85 * (
        actual.pois - actual.pois.median()
    ).abs().mean()
    assert actual.under_mapped.equals(
        (actual.expected_pois >= 5) & (actual.pois < actual.expected_pois / 2)
    )
