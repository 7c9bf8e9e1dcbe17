from collections import Counter

import pytest

from placegrid.operators.changes import release_diff, selection_periods
from placegrid.sources import live_tables
from placegrid.sources.live_tables import EDITS, POIS, VERSIONS, VIEWPORTS
from placegrid.sources.versioned import Table, VersionedTables, updating
from tests.rows import (
    AT_SEA,
    IN_GREECE,
    IN_ITALY,
    make_node_change,
    make_df,
    node,
    make_input_table,
)
from tests.support import row_multiset

BAR = "amenity=bar"
PUB = "amenity=pub"
HOTEL = "tourism=hotel"
NOTES = Table("notes", "text string, topic string", ("topic",))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


def test_interrupted_update_preserves_previous_state(spark, root):
    with updating(spark, root) as tables:
        tables.replace(NOTES, make_df(spark, NOTES.schema, [("kept", "a b/c")]))
        tables.notes["step"] = 1
    with pytest.raises(KeyboardInterrupt), updating(spark, root) as tables:
        tables.replace(NOTES, make_df(spark, NOTES.schema, [("lost", "a b/c")]))
        tables.notes["step"] = 2
        raise KeyboardInterrupt
    tables = VersionedTables(spark, root)
    assert (row_multiset(tables.read(NOTES, [("a b/c",)])), tables.notes) == (
        Counter([("kept", "a b/c")]),
        {"step": 1},
    )
    assert len(tables.unused_folders(NOTES)) == 1


def test_stale_writer_fails_on_commit_conflict(spark, root):
    stale_writer = VersionedTables(spark, root)
    stale_writer.notes["by"] = "slower"
    with updating(spark, root) as concurrent_writer:
        concurrent_writer.notes["by"] = "faster"
    with pytest.raises(FileExistsError):
        stale_writer.publish()


def test_merge_ignores_duplicate_and_stale_edits(spark, root):
    snapshot = [
        node(1, IN_ITALY, BAR),
        node(1, IN_ITALY, BAR),
        node(2, IN_ITALY, version=3),
        node(3, IN_ITALY),
    ]
    first_release = [
        make_node_change(1, 3, None),
        make_node_change(2, 3, AT_SEA),
        make_node_change(3, 2, None),
        make_node_change(9, 4, None),
        make_node_change(4, 1, IN_GREECE, PUB),
    ]
    second_release = [
        make_node_change(1, 2, IN_GREECE, BAR),
        make_node_change(3, 5, AT_SEA),
        make_node_change(9, 3, AT_SEA),
    ]
    expected = [
        node(2, IN_ITALY, version=3),
        node(3, AT_SEA, version=5),
        node(4, IN_GREECE, PUB),
    ]
    for step, release in enumerate(
        [first_release, second_release, first_release, second_release]
    ):
        with updating(spark, root) as tables:
            live_tables.load_nodes(tables, make_input_table(spark, "nodes", snapshot))
            live_tables.merge_changes(
                tables, make_input_table(spark, "node_changes", release * 2)
            )
            if step == 2:
                live_tables.compact_nodes(tables)
        if step > 0:
            assert (
                live_tables.current_nodes(VersionedTables(spark, root))
                .orderBy("id")
                .collect()
                == expected
            )


def test_refresh_rewrites_only_changed_selections(spark, root, countries):
    snapshot = [
        node(1, IN_ITALY, HOTEL),
        node(2, IN_ITALY, BAR),
        node(3, IN_ITALY, PUB),
        node(4, (9.0, 9.0), PUB),
    ]
    release = [
        make_node_change(2, 2, IN_GREECE, BAR, release=2),
        make_node_change(4, 3, None, release=2),
    ]
    late_changes = [
        make_node_change(4, 2, IN_ITALY, PUB),
        make_node_change(5, 1, IN_ITALY, HOTEL),
    ]
    with updating(spark, root) as before:
        live_tables.load_store(
            before,
            make_input_table(spark, "nodes", [*snapshot, node(5, IN_ITALY, version=2)]),
            countries,
        )
    for changes in (release, release + late_changes, late_changes):
        with updating(spark, root) as after:
            live_tables.apply_releases(
                after, make_input_table(spark, "node_changes", changes), countries
            )

    assert (after.version, after.notes) == (3, {"releases": [1, 2]})
    assert row_multiset(live_tables.current_pois(after), "id", "country") == Counter(
        [(1, "italy"), (2, "greece"), (3, "italy")]
    )
    assert after.folders(POIS, [("italy", "hotel")]) == before.folders(
        POIS, [("italy", "hotel")]
    )
    assert after.folders(POIS, [("italy", "bar")]) == []
    assert row_multiset(
        after.read(VIEWPORTS), "condition", "poi_count", "max_lat", "max_lon"
    ) == Counter(
        [("hotel", 1, *IN_ITALY), ("bar", 1, *IN_GREECE), ("pub", 1, *IN_ITALY)]
    )


def test_rows_written_scale_with_edit_count_not_selection_size(spark, root, countries):
    snapshot = make_input_table(
        spark, "nodes", [node(i, (1 + i / 128, 5.0), BAR) for i in range(1001)]
    )
    with updating(spark, root) as before:
        live_tables.load_store(before, snapshot, countries)
    for change in (
        make_node_change(1000, 2, (1.0, 6.0), BAR),
        make_node_change(1000, 3, None),
    ):
        with updating(spark, root) as after:
            live_tables.refresh_store(
                after, make_input_table(spark, "node_changes", [change]), countries
            )
    assert (
        set(before.folders(POIS)) < set(after.folders(POIS))
        and after.read(POIS).count() == 1001 + 3
    )
    assert row_multiset(
        live_tables.current_selection(after, "italy", "bar"), "id"
    ) == Counter((i,) for i in range(1000))
    viewport_columns = (
        "poi_count",
        "center_lat",
        "center_lon",
        "min_lat",
        "max_lat",
        "max_lon",
    )
    assert row_multiset(after.read(VIEWPORTS), *viewport_columns) == Counter(
        [(1000, 1 + 999 / 256, 5.0, 1.0, 1 + 999 / 128, 5.0)]
    )


def test_merge_and_refresh_compact_appended_data(spark, root, countries, monkeypatch):
    monkeypatch.setattr("placegrid.sources.versioned.MAX_FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(live_tables, "MERGES_PER_COMPACTION", 2)
    snapshot = make_input_table(spark, "nodes", [node(1, IN_ITALY)])
    with updating(spark, root) as tables:
        live_tables.load_nodes(tables, snapshot)
        live_tables.load_store(tables, snapshot, countries)
        for version in (2, 3):
            changes = make_input_table(
                spark, "node_changes", [make_node_change(1, version, AT_SEA)]
            )
            live_tables.merge_changes(tables, changes)
            live_tables.refresh_store(tables, changes, countries)
    assert tables.read(EDITS).isEmpty() and len(tables.folders(VERSIONS)) == 1
    assert (
        row_multiset(tables.read(VERSIONS))
        == row_multiset(live_tables.current_nodes(tables), "id", "version")
        == Counter([(1, 3)])
    )


def test_release_diff_reports_first_matching_change_type(spark, countries):
    snapshot = make_input_table(
        spark, "nodes", [node(i, IN_ITALY, BAR) for i in range(1, 7)]
    )
    changes = [
        make_node_change(1, 2, AT_SEA, BAR),
        make_node_change(2, 2, IN_ITALY, PUB),
        make_node_change(3, 2, (6.0, 5.0), BAR),
        make_node_change(4, 2, IN_ITALY, BAR, "name=New"),
        make_node_change(5, 2, None),
        make_node_change(5, 3, IN_ITALY, BAR),
        make_node_change(7, 1, IN_GREECE, BAR),
    ]
    actual = release_diff(
        snapshot, make_input_table(spark, "node_changes", changes), countries
    )
    assert row_multiset(actual.selectExpr("id", "change", "round(moved_m)")) == Counter(
        [
            (1, "removed", None),
            (2, "reassigned", 0),
            (3, "moved", 111195),
            (7, "added", None),
        ]
    )


def test_selection_periods_handle_node_with_many_versions(spark, countries, as_if_huge):
    hot_node_changes = [
        make_node_change(1, version, IN_ITALY, BAR if version < 300 else PUB)
        for version in range(1, 500, 2)
    ]
    restored_node_changes = [
        make_node_change(2, 1, IN_ITALY, BAR),
        make_node_change(2, 2, None),
        make_node_change(2, 4, IN_ITALY, BAR),
        make_node_change(2, 4, IN_ITALY, BAR),
    ]
    snapshot = make_input_table(
        spark,
        "nodes",
        [node(1, IN_GREECE, BAR, version=5), *[node(3, IN_ITALY, PUB)] * 2],
    )
    assert row_multiset(
        selection_periods(
            snapshot,
            make_input_table(
                spark, "node_changes", hot_node_changes + restored_node_changes
            ),
            countries,
        )
    ) == Counter(
        [
            (1, 5, "greece", "bar", 5_000, 7_000),
            (1, 7, "italy", "bar", 7_000, 301_000),
            (1, 301, "italy", "pub", 301_000, None),
            (2, 1, "italy", "bar", 1_000, 2_000),
            (2, 4, "italy", "bar", 4_000, None),
            (3, 1, "italy", "pub", 1_000, None),
        ]
    )
