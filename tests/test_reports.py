"""Tests for audits and reports on edge cases that are underrepresented in the sample tables."""

from collections import Counter

import pyarrow.parquet as pq

from placegrid.operators import assignment_checks, mapping_reports, regions, tag_reports
from placegrid.operators.extracts import containment_rates, containment_by_method
from placegrid.operators.nodes import find_pois
from tests.rows import (
    AT_SEA,
    IN_GREECE,
    IN_ITALY,
    box,
    make_df,
    node,
    polygon,
    make_input_table,
    two_countries,
)
from tests.support import row_multiset

BAR = "amenity=bar"


def test_every_row_has_one_outcome_and_bad_coordinates_are_quarantined(
    spark, countries, tmp_path
):
    rows = [
        node(1, (None, float("nan")), BAR),
        node(2, (float("nan"), 1.0), BAR),
        node(3, IN_ITALY),
        node(4, AT_SEA, BAR),
        node(5, IN_ITALY, "name=Well"),
        *[node(6, IN_ITALY, BAR)] * 3,
    ]
    outcomes = [
        "no_coordinates",
        "bad_coordinates",
        "no_tags",
        "no_country",
        "no_category",
    ]
    report = assignment_checks.build_drop_report(
        make_input_table(spark, "nodes", rows), countries
    )
    assert row_multiset(report) == Counter(
        [*((outcome, 1, 1, 1 / 8) for outcome in outcomes), ("stored", 3, 1, 3 / 8)]
    )

    pq.write_table(
        make_input_table(spark, "nodes", rows[1:]).toArrow(), tmp_path / "nodes.parquet"
    )
    quarantined_df = assignment_checks.find_invalid_nodes(
        spark.read.parquet(str(tmp_path))
    )
    assert row_multiset(quarantined_df, "id", "reason") == Counter(
        [(2, "bad_coordinates")]
    )


def test_coastal_poi_near_shared_vertex_is_assigned_to_highest_country_id(spark):
    points = [(10.01, 10.0), (10.0, 5.0), (10.02, 5.0), IN_ITALY]
    nodes = make_input_table(
        spark, "nodes", [node(i, point, BAR) for i, point in enumerate(points)] * 2
    )
    actual = assignment_checks.find_coastal_pois(
        nodes, two_countries(spark)
    ).selectExpr("id", "country", "round(distance_m)")
    assert row_multiset(actual) == Counter([(0, "greece", 1112), (1, "italy", 0)])


def test_address_agreement_handles_shared_missing_and_foreign_codes(spark, countries):
    country_info = make_df(
        spark,
        "geonameid long, iso string",
        [(1, "IT"), (2, None), (3, "IT"), (4, "mu")],
    )
    codes = [
        (IN_ITALY, " it "),
        (IN_ITALY, "mu"),
        (IN_GREECE, "IT"),
        (IN_GREECE, ""),
        (AT_SEA, "IT"),
    ]
    nodes = make_input_table(
        spark,
        "nodes",
        [
            node(i, point, f"addr:country={code}")
            for i, (point, code) in enumerate(codes)
        ]
        * 2,
    )
    actual = assignment_checks.address_agreement(nodes, countries, country_info)
    assert row_multiset(actual) == Counter(
        [("italy", 2, 1, 0, 1, 0.5), ("greece", 2, 0, 1, 1, 0.0)]
    )


def test_containment_rates_include_extracts_without_border_or_points(spark):
    rows = [
        ("italy", 1, 5.0, 1.0),
        ("italy", 2, *IN_GREECE),
        ("mu", 1, 5.0, 1.0),
        ("greece", 3, None, None),
    ]
    extracts = make_df(
        spark,
        "extract_name string, id long, latitude double, longitude double",
        rows * 2,
    )
    rates = containment_rates(
        containment_by_method(extracts, two_countries(spark))
    ).drop("method")
    assert row_multiset(rates) == Counter(
        {("italy", 2, 1, 0.5): 4, ("mu", 1, 0, 0.0): 4, ("greece", 0, 0, None): 4}
    )


def test_editor_summary_handles_multiple_countries_and_no_country(spark, countries):
    rows = [
        node(1, IN_ITALY, BAR),
        node(2, IN_GREECE, version=4),
        (3, 1, 9, None, 2, None, None, *AT_SEA),
    ]
    actual = mapping_reports.summarise_editors(
        make_input_table(spark, "nodes", rows * 2), countries
    )
    assert row_multiset(actual) == Counter(
        [(1, 2, 1, 1, 2, "greece", 1000, 4000), (2, 1, 0, 0, 0, None, 9, 9)]
    )


def test_node_with_duplicate_tag_keys_and_values_is_counted_once(spark):
    rows = [
        node(1, AT_SEA, "k=b", "k=b", "k=", "x=Bar; bar;CAFE"),
        node(2, (None, None), "k=b", "y=café"),
    ]
    nodes = make_input_table(spark, "nodes", rows * 2)
    assert row_multiset(
        tag_reports.top_values_per_key(nodes).where("tag_key = 'k'")
    ) == Counter([("k", "b", 1, 2, 2, 2), ("k", "", 2, 1, 2, 2)])
    assert row_multiset(tag_reports.find_near_miss_values(nodes)) == Counter(
        [("Bar; bar;CAFE", "bar", 1), ("Bar; bar;CAFE", "cafe", 1)]
    )


def test_poi_counts_include_duplicate_and_empty_towns(spark, any_grid):
    boundary = polygon(box(4, 4, 6, 6))
    towns = [
        (1, "A", 500, boundary),
        (2, "A", 0, boundary),
        (3, None, None, polygon(box(0, 0, 1, 1))),
        (4, "B", 9, None),
    ]
    pois = find_pois(
        make_input_table(
            spark, "nodes", [node(1, IN_ITALY, BAR)] * 2 + [node(2, IN_ITALY, BAR)]
        )
    )
    actual = regions.count_pois_in_towns(
        pois, make_input_table(spark, "town_shapes", towns)
    )
    expected = [(1, 2, 0, 4), (2, 2, 0, None), (3, 0, 0, None)]
    assert row_multiset(actual, "town_id", "bar", "pub", "pois_per_1000") == Counter(
        expected
    )


def test_poi_only_matches_provinces_in_same_country(spark):
    boundary = polygon(box(0, 0, 20, 10))
    rows = [
        (7, 1, None, boundary),
        (8, 3, "Abroad", boundary),
        (9, None, "Lost", boundary),
    ]
    provinces = make_input_table(spark, "province_shapes", rows)
    pois = make_df(
        spark,
        "geonameid long, latitude double, longitude double",
        [(1, *IN_ITALY), (2, *IN_GREECE)],
    )
    actual = regions.with_own_province(pois, provinces)
    assert row_multiset(actual, "geonameid", "province_id", "province") == Counter(
        [(1, 7, None), (2, None, None)]
    )
