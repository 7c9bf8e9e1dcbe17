"""End-to-end job tests on a synthetic map small enough to compute every expected result by hand.

Italy is the square from 0 to 10 with a lake from 2 to 4, Greece lies east of it, and Malta overlaps Italy.
"""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placegrid.operators.countries import locate_tagged_nodes
from placegrid.operators.nearby import summarise_within
from placegrid.plans import inputs
from placegrid.plans.catalog import discover_jobs
from placegrid.sources.tables import NODE_SCHEMA
from tests.rows import (
    AT_SEA,
    IN_GREECE,
    IN_ITALY,
    box,
    make_df,
    node,
    polygon,
    position,
    make_input_table,
)
from tests.support import row_multiset

IN_LAKE, IN_MALTA = (3.0, 2.5), (8.3, 8.5)
METRES_PER_DEGREE = math.radians(6371008.8)
NODES = [
    *[node(1, IN_ITALY, "amenity=bar", "name=Da  Rosa ", "phone=1")] * 2,
    node(
        2,
        (5.0, 9.999),
        "name=DA ROSA",
        "amenity=bar",
        "cuisine=cafe",
        "opening_hours= ",
        "addr:street=A",
    ),
    node(3, (5.0, 9.97), "name=bar", "addr:street=A", "addr:housenumber=1"),
    node(4, IN_LAKE, "amenity=pub"),
    node(5, IN_MALTA),
    node(6, IN_GREECE, "shop=bakery"),
    node(7, (None, 5.0), "amenity=bar"),
    node(8, (91.0, 5.0)),
]
EXTRACT = [IN_ITALY, IN_LAKE, IN_MALTA, IN_GREECE, (91.0, 5.0), (5.0, -0.004)]


@pytest.fixture(scope="module")
def small_map(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small-map")
    shapes = [
        polygon(box(0, 0, 10, 10), box(2, 2, 4, 4)),
        polygon(box(10, 0, 20, 10)),
        polygon(box(8, 8, 9, 9)),
    ]
    populations = {"Italy": 200_000, "Greece": 0, "Malta": None}
    country_info_rows = [
        (i, name, None, None, populations[name], None, None)
        for i, name in enumerate(populations, 1)
    ]
    extract_rows = [
        (*node(node_id, point), "italy")
        for node_id, point in [*enumerate(EXTRACT), (0, IN_ITALY)]
    ]
    tables = {
        "nodes": make_input_table(spark, "nodes", NODES),
        "country_shapes": make_input_table(
            spark, "country_shapes", list(enumerate(shapes, 1))
        ),
        "country_info": make_input_table(spark, "country_info", country_info_rows),
        "extract_nodes": make_df(
            spark, f"{NODE_SCHEMA}, extract_name string", extract_rows
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


EXPECTED = {
    "border_zone_pois": [("italy", "greece", "bar", 2, 1)],
    "contested_nodes": [(5, 2, "italy|malta", "malta", None)],
    "filled_hole_changes": [(4, None, "italy", "pub")],
    "category_key_audit": [
        ("bar", "amenity", 2, 1, 2 / 3),
        ("bar", "name", 1, 0, 1 / 3),
        ("pub", "amenity", 1, 0, 1),
    ],
    "poi_completeness": [
        (country, category, 3, 3, 0, 1, 1, 0)
        for country in ("italy", "all")
        for category in ("bar", "all")
    ],
    "points_inside": [
        ("italy", 0, *IN_ITALY),
        ("italy", 0, *IN_ITALY),
        ("italy", 2, *IN_MALTA),
    ],
    "points_outside": [
        ("italy", 1, *IN_LAKE, None),
        ("italy", 3, *IN_GREECE, "greece"),
        ("italy", 4, None, None, None),
        ("italy", 5, 5.0, -0.004, None),
    ],
    # The diagonal ray from the centre passes through a vertex, and the second point snaps onto the border.
    "method_disagreement": [
        ("italy", 0, *IN_ITALY, True, True, False, True),
        ("italy", 5, 5.0, -0.004, False, False, False, True),
    ],
    "build_angle_sum_store": [
        *((5.0, longitude, "italy", "bar") for longitude in (5.0, 5.0, 9.999, 9.97)),
        (*IN_LAKE, "italy", "pub"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, small_map, name):
    assert row_multiset(discover_jobs()[name](spark, small_map)) == Counter(
        EXPECTED[name]
    )


def test_frequent_names_groups_by_normalised_name(spark, small_map):
    assert row_multiset(
        discover_jobs()["approx_frequent_names"](spark, small_map).where("pois > 1")
    ) == {("bar", "da rosa", 2, 3): 1}


def test_density_excludes_holes_and_per_capita_rate_requires_population(
    spark, small_map
):
    def square_area_km2(low, high):
        return (
            6371.0088**2
            * math.radians(high - low)
            * (math.sin(math.radians(high)) - math.sin(math.radians(low)))
        )

    metrics = {
        (row.country, row.condition): row[3:]
        for row in discover_jobs()["country_poi_density"](spark, small_map).collect()
    }
    land_area_km2 = square_area_km2(0, 10) - square_area_km2(2, 4)
    assert len(metrics) == 30 and metrics["italy", "bar"] == pytest.approx(
        (3, land_area_km2, 3000 / land_area_km2, 1.5)
    )
    assert metrics["greece", "bar"] == pytest.approx(
        (0, square_area_km2(0, 10), 0, None)
    )


def test_invalid_rows_can_be_read_back_from_quarantine(spark, small_map, tmp_path):
    discover_jobs()["node_drop_report"](spark, small_map, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "id", "size(tags)", "reason"
    )
    assert row_multiset(quarantined_df) == Counter(
        [(7, 1, "no_coordinates"), (8, 0, "bad_coordinates")]
    )


def test_locate_tagged_nodes_preserves_tags_and_partitions_by_country(
    spark, small_map, as_if_huge
):
    nodes_df = make_input_table(spark, "nodes", NODES).repartition(8)
    located_df = locate_tagged_nodes(nodes_df, inputs.countries(spark, small_map))
    rows = located_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(row[0], row[6]) for row in NODES if row[0] in (1, 2, 3, 6)]
    assert (
        sorted((row.id, [tuple(tag) for tag in row.tags]) for row in rows) == expected
    )
    assert len({row.task for row in rows if row.country == "italy"}) == 1


def test_summarise_within_handles_hotspot_antimeridian_and_no_matches(spark):
    hotspot_pois = [(i, "bar", 0.0, 0.001 * (1 + i % 3)) for i in range(300)]
    other_pois = [
        (400, "bar", 0.0, 0.01),
        (401, "pub", 0.0, 0.0),
        (402, "bar", 0.0, 179.999),
        (403, "bar", 0.0, -179.997),
    ]
    pois_df = make_df(
        spark,
        "id long, condition string, latitude double, longitude double",
        hotspot_pois + other_pois,
    )
    positions = [
        position(i, 0, 0, point)
        for i, point in enumerate([(0.0, 0.0), (0.0, 180.0), AT_SEA])
    ]
    actual = (
        summarise_within(
            make_input_table(spark, "user_positions", positions * 2), pois_df
        )
        .orderBy("position_id")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        pytest.approx((300, 0.002 * METRES_PER_DEGREE, 0, 0, 0.001, 0.003)),
        pytest.approx((2, 0.002 * METRES_PER_DEGREE, 0, 0, -179.997, 179.999)),
        (0, None, None, None, None, None),
    ]
