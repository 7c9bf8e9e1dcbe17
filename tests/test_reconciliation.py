from collections import Counter

from placegrid import cli
from placegrid.operators.countries import in_countries, index_countries
from placegrid.operators.reconciliation import diff_row_counts, unmatched_rows
from placegrid.plans.store import reconcile_poi_store
from placegrid.sources.poi_store import STORE_SCHEMA, read_pois
from placegrid.sources.stores import write_store
from tests.rows import make_borders, box, make_df, multipolygon, make_points, polygon
from tests.support import row_multiset

UNMATCHED_COLUMNS = ("latitude", "longitude", "country", "condition", "change")
BAR = (1.0, 2.0, "italy", "bar")
OTHER_BAR = (1.0, 3.0, "italy", "bar")
PUB = (1.0, 2.0, "italy", "pub")
CAFE = (1.0, 2.0, "malta", "cafe")


def differences(old, new):
    rows_by_change = {"lost": old - new, "gained": new - old}
    return Counter(
        (*row, change)
        for change, rows in rows_by_change.items()
        for row in rows.elements()
    )


def test_reconcile_matches_duplicates_one_to_one_and_leaves_stores_unchanged(
    spark, tmp_path, capsys
):
    stores = {"old": [BAR, BAR, BAR, PUB], "new": [BAR, OTHER_BAR, CAFE, CAFE]}
    for name, rows in stores.items():
        write_store(make_df(spark, STORE_SCHEMA, rows), str(tmp_path / name))
    cli.main(
        [
            "reconcile",
            *(f"--{name}={tmp_path / name}" for name in ("old", "new", "unmatched")),
        ]
    )
    assert capsys.readouterr().out.replace("\t", " ").splitlines() == [
        "country condition old_rows new_rows lost gained",
        "italy bar 3 2 2 1",
        "italy pub 1 0 1 0",
        "malta cafe 0 2 0 2",
    ]
    unmatched_df = spark.read.parquet(str(tmp_path / "unmatched"))
    assert row_multiset(unmatched_df, *UNMATCHED_COLUMNS) == differences(
        *map(Counter, stores.values())
    )
    assert all(
        row_multiset(read_pois(spark, str(tmp_path / name))) == Counter(rows)
        for name, rows in stores.items()
    )


def test_skewed_unmatched_rows_are_spread_across_partitions(spark):
    count_diffs = diff_row_counts(
        make_df(spark, STORE_SCHEMA, [BAR] * 103), make_df(spark, STORE_SCHEMA, [])
    )
    partition_sizes = row_multiset(
        unmatched_rows(count_diffs, copies_per_block=10).selectExpr(
            "spark_partition_id()"
        )
    )
    assert partition_sizes.total() == 103 and len(partition_sizes) > 1


def test_joined_rings_are_not_normalised(spark):
    """The first shell is unclosed, so its last vertex connects to the hole instead of forming the west edge."""
    shapes = [
        (1, "Italy", polygon(box(0, 0, 9, 9)[:-1], box(3, 3, 6, 6)[::-1])),
        (2, "Malta", multipolygon([box(20, 0, 29, 9), box(27, 3, 32, 6)])),
    ]
    index = index_countries(make_borders(spark, shapes), "angle_sum", holes="join")
    located_df = in_countries(
        make_points(spark, [(8, 5), (1, 4), (4, 5), (31, 5)]), index
    )
    assert row_multiset(located_df, "id", "country") == Counter(
        [(0, "italy"), (3, "malta")]
    )


def test_report_on_sample_tables_matches_both_stores(spark, tables, tmp_path):
    report = reconcile_poi_store(spark, tables, str(tmp_path)).collect()
    old, new = (
        row_multiset(read_pois(spark, str(tmp_path / name))) for name in ("old", "new")
    )
    counters = [
        Counter(row[2:] for row in rows.elements())
        for rows in (old, new, old - new, new - old)
    ]
    assert old != new
    assert {row[:2]: row[2:] for row in report} == {
        selection: tuple(counter[selection] for counter in counters)
        for selection in counters[0] + counters[1]
    }
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "unmatched")), *UNMATCHED_COLUMNS
    ) == differences(old, new)
