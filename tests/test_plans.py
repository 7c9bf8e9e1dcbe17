"""Test the physical plan properties that jobs need in order to scale to large inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from placegrid import runtime
from placegrid.operators.balanced_cells import BalancedCells
from placegrid.operators.components import connected_components
from placegrid.operators.containment import RegionIndex
from placegrid.operators.ordering import top_n_per_key
from placegrid.operators.proximity import RadiusIndex
from placegrid.plans.catalog import discover_jobs
from placegrid.runtime import settings
from placegrid.sources.cell_store import partition_nodes_by_cell
from tests.rows import box, make_df, node, make_points, regions, make_input_table
from tests.support import explain_plan

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def skewed_points(spark):
    coordinate = F.when(F.col("id") % 10 == 0, F.col("id") / 2000).otherwise(1.0)
    return spark.range(0, 50_000, 1, 8).withColumns(
        {"latitude": coordinate, "longitude": coordinate}
    )


def test_project_pois_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, tables):
    plan = explain_plan(discover_jobs()["project_pois"](spark, tables))
    assert (
        "ReadSchema: struct<tags:array<struct<value:string>>,latitude:double,longitude:double>"
        in plan
    )
    assert "LessThanOrEqual(latitude,90.0)" in plan
    assert not re.search(r"\bExchange|Python|NestedLoop|Cartesian", plan)
    assert plan.count("aggregate(pieces") == 1


def test_geojson_is_parsed_once_per_row(spark, tables):
    assert (
        explain_plan(discover_jobs()["border_edges"](spark, tables)).count(
            "StructField(type,"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["bbox_join", "hotel_surroundings", "nearest_pois"])
def test_spatial_searches_use_equi_joins(spark, data, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python",
        explain_plan(discover_jobs()[name](spark, str(data / "sf0.001"))),
    )


def test_diagonal_ray_cast_scans_nodes_once_without_joining_on_coordinates(
    spark, tables
):
    plan = explain_plan(discover_jobs()["contains_diagonal_ray"](spark, tables))
    assert plan.count("nodes.parquet") == 1 and not re.search(
        r"(Left|Right) keys.*latitude#\d+\)*,", plan
    )


def test_cell_partitioning_shuffles_wide_rows_once(spark):
    nodes = make_input_table(
        spark, "nodes", [node(i % 7, (i % 7, 1.0), "amenity=bar") for i in range(20)]
    )
    partitioned = partition_nodes_by_cell(nodes, BalancedCells(nodes, min_capacity=2))
    assert (
        len(re.findall(r"\) Exchange\nInput.*tags", explain_plan(partitioned))) == 1
        and partitioned.count() == 7
    )


def test_connected_components_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    before = set(checkpoint_dir.glob("step-*"))
    assert (
        connected_components(
            spark.range(50).selectExpr("id AS a", "id + 1 AS b")
        ).count()
        == 51
    )
    assert set(checkpoint_dir.glob("step-*")) == before


def test_top_n_applies_partial_limit_before_shuffle(spark):
    assert "row_number(), 5, Partial" in explain_plan(
        top_n_per_key(skewed_points(spark), ["latitude"], ["id"], 5)
    )


def assert_skew_join_used(df):
    with settings(df.sparkSession, AGGRESSIVE_SKEW_JOIN_CONF):
        assert df.toArrow().num_rows >= 45_000
    assert "skew=true" in explain_plan(df)


@pytest.mark.parametrize("search", [RegionIndex.matches, RegionIndex.assign])
@pytest.mark.parametrize("regions_on_one_grid", [0, 100])
def test_shuffled_containment_join_splits_skewed_partition(
    spark, as_if_huge, monkeypatch, search, regions_on_one_grid
):
    monkeypatch.setattr(
        "placegrid.operators.containment.MAX_REGIONS_ON_ONE_GRID", regions_on_one_grid
    )
    index = RegionIndex(
        regions(spark, {i: [[box(i, i, i + 1, i + 1)]] for i in range(25)})
    )
    assert_skew_join_used(search(index, skewed_points(spark)))


def test_shuffled_radius_search_splits_skewed_partition(spark, as_if_huge):
    index = RadiusIndex(
        make_points(spark, [(i / 9, i / 9) for i in range(200)]).drop("id")
    )
    assert_skew_join_used(index.pairs(skewed_points(spark), 100))


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    def explain_join(text: str) -> str:
        lookup = make_df(
            spark,
            "id long, notes array<struct<text:string>>",
            [(1, [(text,)] * 10), (2, None)],
        )
        return explain_plan(
            spark.range(9).join(runtime.prepare_lookup_table(lookup), "id")
        )

    with settings(spark, {runtime.BROADCAST_LIMIT_KEY: "5000"}):
        assert "BroadcastHashJoin" in explain_join("short")
        assert "SortMergeJoin" in explain_join("long" * 200)


def test_checkpoints_and_outputs_use_shared_dir(spark):
    shared_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    runtime.materialize(spark.range(1))
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.new_job_dir(spark, "job").startswith(shared_dir)


@pytest.mark.parametrize(
    ("master", "offered"),
    [("yarn", "here"), ("local-cluster[2,1,9]", "here"), ("local", None)],
)
def test_session_without_usable_checkpoint_dir_raises(monkeypatch, master, offered):
    monkeypatch.setattr(runtime, "_single_machine_folder", offered)
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.shared_folder(session)
