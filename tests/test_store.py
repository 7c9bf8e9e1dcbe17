import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from placegrid import cli
from placegrid.plans.catalog import discover_jobs
from placegrid.plans.store import read_borders
from placegrid.runtime import settings
from placegrid.sources import border_files, payloads, poi_store
from placegrid.sources.poi_store import STORE_SCHEMA, read_pois, read_selection
from placegrid.sources.stores import write_store
from tests.rows import (
    AT_SEA,
    IN_GREECE,
    IN_ITALY,
    box,
    make_node_change,
    make_df,
    multipolygon,
    node,
    polygon,
    make_input_table,
)
from tests.support import row_multiset, explain_plan

EDGE_CASE_NAMES = [
    "united kingdom",
    "a/b",
    "100%",
    "x=y",
    "{brace}",
    "*",
    "2024",
    "ísland",
]


@pytest.fixture
def border_options(tmp_path):
    """Return CLI options for realistic border files: different column order and case, extra columns, invalid rows."""
    shapes_path = tmp_path / "shapes.txt"
    info_path = tmp_path / "countries.txt"
    shapes_path.write_text(
        f"geoJSON\tgeoNameId\n{multipolygon([box(10, 0, 20, 10)])}\t2\n{polygon(box(0, 0, 10, 10))}\t1\n"
        f'{{"type":\t3\n\t4\n{polygon(box(40, 40, 60, 60))}\t5\n{polygon(box(40, 40, 60, 60))}\tsix\n'
    )
    info_path.write_text(
        "ISO\tCountry\tGEONAMEID\nIT\tItaly\t1\nGB\tUnited Kingdom\t2\nMT\tMalta\t3\nAD\tAndorra\t4\n\tMu\t5\n"
    )
    return ["--shapes", str(shapes_path), "--country-info", str(info_path)]


def printed_selection(capsys, store_path, country, category):
    cli.main(["select", "--store", str(store_path), country, category])
    return json.loads(capsys.readouterr().out)


def test_cli_build_store_and_select_end_to_end(spark, tmp_path, border_options, capsys):
    rows = [node(1, (5.0, 1.0), "tourism=hotel")] * 2
    rows += [node(2, IN_GREECE, "amenity=pub"), node(3, AT_SEA, "amenity=pub")]
    make_input_table(spark, "nodes", rows).write.parquet(str(tmp_path / "nodes"))
    store_path = tmp_path / "store"
    cli.main(
        [
            "build-store",
            "--nodes",
            str(tmp_path / "nodes"),
            *border_options,
            "--store",
            str(store_path),
        ]
    )
    files = sorted(store_path.rglob("*.parquet"))
    assert {str(file.parent.relative_to(store_path)) for file in files} == {
        "country=italy/condition=hotel",
        "country=united kingdom/condition=pub",
    }
    assert pq.read_schema(files[0]).names == ["latitude", "longitude"]
    assert printed_selection(capsys, store_path, "italy", "hotel") == [
        [5.0, 1.0],
        [5.0, 1.0],
    ]
    assert printed_selection(capsys, store_path, "italy", "pub") == []


def test_cli_refresh_store_applies_changes(spark, tmp_path, border_options, capsys):
    make_input_table(spark, "nodes", [node(1, IN_ITALY, "amenity=pub")]).write.parquet(
        str(tmp_path / "nodes")
    )
    make_input_table(
        spark, "node_changes", [make_node_change(1, 2, (1.0, 2.0), "amenity=pub")]
    ).write.parquet(str(tmp_path / "changes"))
    path_options = [
        f"--{name}={tmp_path / name}" for name in ("nodes", "changes", "store")
    ]
    cli.main(["refresh-store", *path_options, *border_options])
    assert printed_selection(capsys, tmp_path / "store", "italy", "pub") == [[1.0, 2.0]]


def test_cli_lists_and_runs_jobs(spark, tables, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    cli.main(
        ["run", "extract_pois", "--tables", tables, "--result", str(tmp_path / "pois")]
    )
    assert pq.read_table(tmp_path / "pois").num_rows > 0
    with pytest.raises(SystemExit):
        cli.main(["select", "--store", str(tmp_path), "italy", "everything"])
    assert "needs both a country and a category" in capsys.readouterr().err


def test_border_files_round_trip_newlines_quotes_and_whitespace(spark, tmp_path):
    indented_geojson = json.dumps(json.loads(polygon(box(0, 0, 1, 1))), indent="\t")
    names = [(1, "Italy"), (2, " Malta "), (3, 'The "Isle",\tof\nOdd'), (4, "ITALY")]
    shapes_path = str(tmp_path / "shapes")
    info_path = str(tmp_path / "info")
    border_files.write_shapes(
        make_input_table(
            spark, "country_shapes", [(i, indented_geojson) for i in range(1, 5)]
        ),
        shapes_path,
    )
    border_files.write_country_info(
        make_df(spark, "geonameid long, country string", names), info_path
    )
    assert row_multiset(border_files.read_country_info(spark, info_path)) == Counter(
        names
    )
    borders = read_borders(spark, shapes_path, info_path)
    assert row_multiset(borders, "geonameid", "country") == Counter(
        [(1, "italy"), (4, "italy")]
    )
    with pytest.raises(ValueError, match="lacks geojson"):
        border_files.read_shapes(spark, info_path)


def test_write_store_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    path = str(tmp_path / "store")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in ([(1.0, 2.0, "malta", "bar")], [(3.0, 4.0, "italy", "pub")], []):
            write_store(make_df(spark, STORE_SCHEMA, rows), path)
            assert row_multiset(read_pois(spark, path)) == Counter(rows)
    assert read_selection(spark, path, "italy", "pub").isEmpty()


def test_write_store_refuses_to_overwrite_non_store_paths(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("not a store")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="will not be replaced"):
            write_store(make_df(spark, STORE_SCHEMA, []), str(path))
    assert notes_path.read_text() == "not a store"


def test_lookups_match_literally_and_prune_partitions(spark, tmp_path):
    path = str(tmp_path / "a [strange] store")
    rows = [
        (1.0, 2.0, name, category)
        for name in EDGE_CASE_NAMES
        for category in ("bar", "pub")
    ]
    write_store(make_df(spark, STORE_SCHEMA, rows), path)
    for name in EDGE_CASE_NAMES:
        selection = read_selection(spark, path, name, "bar")
        assert row_multiset(selection) == Counter([(1.0, 2.0, name, "bar")])
        assert len(selection.inputFiles()) == 1
    near_misses = [
        ("united*", "bar"),
        ("United Kingdom", "bar"),
        ("2024", "../condition=pub"),
        ("2024", "*"),
    ]
    for lookup in [*near_misses, ("", "")]:
        assert read_selection(spark, path, *lookup).isEmpty()
    for lookup in [(None, "bar"), ("italy", None)]:
        with pytest.raises(ValueError):
            read_selection(spark, path, *lookup)


def test_skewed_partition_of_duplicate_rows_is_split_across_files(spark, tmp_path):
    rows = [(0.0, 0.0, "italy", "bar")] * 3000 + [(1.0, 1.0, "malta", "bar")] * 3
    write_store(make_df(spark, STORE_SCHEMA, rows), str(tmp_path), rows_per_file=300)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 600
    )
    assert len(list(tmp_path.glob("country=malta/*/*.parquet"))) == 1


def test_partitioned_write_preserves_sort_order_within_files(spark, tmp_path):
    rows = [
        (i, EDGE_CASE_NAMES[i % 3], i * 37 % 101, None, "bar", 0.0, 0.0)
        for i in range(900)
    ]
    write_store(
        make_df(spark, poi_store.PROVINCE_STORE_SCHEMA, rows),
        str(tmp_path),
        sort_by=["province_id"],
    )
    ids_per_file = [
        pq.ParquetFile(file).read()["province_id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == len(rows)
    assert all(province_ids == sorted(province_ids) for province_ids in ids_per_file)


def test_province_lookup_uses_predicate_pushdown(spark, tmp_path):
    rows = [
        (i, "italy", province_id, "Same Name", "bar", 0.0, 0.0)
        for i, province_id in enumerate([7, 8, None])
    ]
    write_store(
        make_df(spark, poi_store.PROVINCE_STORE_SCHEMA, rows),
        str(tmp_path),
        sort_by=["province_id"],
    )
    selection = poi_store.read_province_selection(
        spark, str(tmp_path), "italy", 8, "bar"
    )
    assert row_multiset(selection) == Counter([rows[1]])
    assert "EqualTo(province_id,8)" in explain_plan(selection)


def test_large_payloads_are_paginated_and_round_trip_exactly(
    spark, tmp_path, as_if_huge
):
    float_edge_cases = [[1e-7, -179.9999999], [0.1 + 0.2, 1 / 3]]
    points = sorted(
        float_edge_cases + [[45.0, 9.0]] * 20 + [[i / 7, 2.0] for i in range(23)]
    )
    pois = make_df(
        spark, STORE_SCHEMA, [(*point, "san marino", "bar") for point in points]
    )
    payloads.write_pages(payloads.render_pages(pois, pois_per_page=10), str(tmp_path))
    pages = payloads.read_pages(spark, str(tmp_path))
    page_sizes = dict(pages.select("page_no", "poi_count").collect())
    assert sorted(page_sizes) == list(range(5)) and max(page_sizes.values()) < 20
    assert (
        sorted(
            json.loads(
                "".join(
                    payloads.fetch_payload(spark, str(tmp_path), "san marino", "bar")
                )
            )
        )
        == points
    )
    assert (
        sorted(json.loads(payloads.merge_page_payloads(pages).first().payload))
        == points
    )
    assert (
        "".join(payloads.fetch_payload(spark, str(tmp_path), "san marino", "pub"))
        == "[]"
    )
    assert "rangepartitioning" not in explain_plan(payloads.render_pages(pois))


def test_cli_select_does_not_require_shared_folder(
    spark, tmp_path, capsys, monkeypatch
):
    write_store(
        make_df(spark, STORE_SCHEMA, [(1.0, 2.0, "italy", "bar")] * 2), str(tmp_path)
    )
    monkeypatch.delattr("placegrid.runtime.shared_folder")
    monkeypatch.delattr("placegrid.runtime._set_checkpoint_folder")
    cli.main(["select", "--store", str(tmp_path), "italy", "bar"])
    assert capsys.readouterr().out == "[[1.0,2.0],[1.0,2.0]]\n"
