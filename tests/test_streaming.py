from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from placegrid.operators.ordering import with_last_before
from placegrid.plans.streams import stream_selection_demand
from placegrid.runtime import settings
from placegrid.sources import live_tables
from placegrid.sources.versioned import VersionedTables, updating
from placegrid.streaming import edits, lookups, positions
from placegrid.streaming.feeds import process_available, read_feed
from tests.rows import (
    AT_SEA,
    IN_GREECE,
    IN_ITALY,
    START,
    make_node_change,
    make_df,
    node,
    position,
    request,
    make_input_table,
)
from tests.support import row_multiset

POI_SCHEMA = (
    "id long, country string, condition string, latitude double, longitude double"
)


class StreamHarness:
    """Manage the input directory and output tables of a streaming query under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.root = str(base_dir / "tables")

    def feed(self, name):
        (self.inbox / name).mkdir(parents=True)
        return read_feed(self.spark, str(self.inbox), name)

    def deliver(self, writer, **rows_by_feed):
        for name, rows in rows_by_feed.items():
            make_input_table(self.spark, name, rows).write.mode("append").parquet(
                str(self.inbox / name)
            )
        process_available(writer)

    def rows(self, table, *columns):
        return row_multiset(
            VersionedTables(self.spark, self.root).read(table).selectExpr(*columns)
        )


@pytest.fixture
def site(spark, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield StreamHarness(spark, tmp_path)


@pytest.fixture
def sorted_rows(monkeypatch):
    """Record the number of rows sorted in each micro-batch."""
    counts = []

    def record_row_count(df, *args):
        counts.append(df.count())
        return with_last_before(df, *args)

    for module in (lookups, positions):
        # The patch target must match the name under which these modules import with_last_before.
        monkeypatch.setattr(module, "with_last_before", record_row_count)
    return counts


@pytest.mark.parametrize("stops_after_publishing", [False, True])
def test_batch_replay_is_idempotent(
    site, countries, monkeypatch, stops_after_publishing
):
    writer = edits.track_edit_activity(site.feed("node_changes"), countries, site.root)
    site.deliver(
        writer, node_changes=[make_node_change(1, 1, IN_ITALY, "amenity=bar")] * 2
    )
    original_publish = VersionedTables.publish

    def fail_publish(tables):
        if stops_after_publishing:
            original_publish(tables)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionedTables, "publish", fail_publish)
        site.deliver(
            writer,
            node_changes=[
                make_node_change(1, 1, IN_ITALY, "amenity=bar"),
                make_node_change(1, 2, IN_ITALY),
                make_node_change(2, 1, None),
            ],
        )
    site.deliver(writer)
    assert site.rows(edits.ACTIVITY, "*") == Counter(
        [(date(1970, 1, 1), "italy", 2, 0, 1, 2), (date(1970, 1, 1), "-", 1, 1, 0, 1)]
    )


def test_viewports_refresh_each_batch_and_late_edits_do_not_restore_deleted_pois(
    spark, site, countries
):
    snapshot = make_input_table(
        spark,
        "nodes",
        [node(1, IN_ITALY, "amenity=bar"), node(2, (9.0, 9.0), "amenity=bar")],
    )
    with updating(spark, site.root) as tables:
        live_tables.load_store(tables, snapshot, countries)
    writer = edits.refresh_store_from_stream(
        site.feed("node_changes"), countries, site.root
    )
    site.deliver(writer, node_changes=[make_node_change(2, 3, None)])
    assert site.rows(live_tables.VIEWPORTS, "poi_count", "max_lat") == Counter(
        [(1, 5.0)]
    )
    site.deliver(
        writer,
        node_changes=[
            make_node_change(2, 2, IN_ITALY, "amenity=bar"),
            make_node_change(1, 2, IN_ITALY),
        ],
    )
    assert (
        site.rows(live_tables.VIEWPORTS, "*")
        == site.rows(live_tables.POIS, "*")
        == Counter()
    )


def test_demand_counts_devices_across_batches_despite_clock_skew(site):
    writer = lookups.track_demand(site.feed("selection_requests"), site.root)
    ignored_requests = [
        request(7, -60, 1),
        request(8, 0, 1, param="everything"),
        request(9, 0, 1, country=None),
    ]
    site.deliver(
        writer,
        selection_requests=[
            request(1, 0, 1),
            request(2, 3000, 1, param="pub"),
            *ignored_requests,
        ],
    )
    site.deliver(
        writer,
        selection_requests=[
            request(1, 0, 1),
            request(3, 14, 74),
            request(4, 15, 16, device=None),
        ],
    )
    start_minute = f"(unix_seconds(window_start) - {START.timestamp():.0f}) / 60"
    assert site.rows(lookups.DEMAND, start_minute, "requests", "devices") == Counter(
        [
            (-45, 2, 1),
            (-30, 3, 1),
            (-15, 3, 1),
            (0, 3, 1),
            (15, 1, 0),
            *((minute, 1, 1) for minute in range(2955, 3001, 15)),
        ]
    )


def test_late_position_corrects_provisional_crossing(site, countries):
    writer = positions.report_border_crossings(
        site.feed("user_positions"), countries, site.root
    )
    columns = ("position_id", "from_country", "to_country")
    site.deliver(
        writer,
        user_positions=[position(1, 0, 0, IN_ITALY), position(3, 20, 20, IN_GREECE)],
    )
    assert site.rows(positions.CROSSINGS, *columns) == Counter([(3, "italy", "greece")])

    late = position(2, 10, 70, IN_GREECE)
    too_late = position(4, 15, 76, IN_ITALY)
    site.deliver(
        writer, user_positions=[late, late, too_late, position(5, 900, 900, AT_SEA)]
    )
    later_positions = [
        position(6, 5000, 5000, IN_ITALY),
        position(7, 5000, 5000, IN_GREECE, device=2),
    ]
    site.deliver(writer, user_positions=later_positions)
    assert site.rows(positions.CROSSINGS, *columns) == Counter(
        [(2, "italy", "greece"), (6, "greece", "italy")]
    )


def test_crossings_follow_event_time_despite_duplicate_and_late_files(
    site, countries, sorted_rows
):
    writer = positions.report_border_crossings(
        site.feed("user_positions"), countries, site.root
    )
    first_position = position(1, 0, 0, IN_ITALY)
    greece_positions = [
        position(minute, minute, minute, IN_GREECE) for minute in (10, 20, 200, 9000)
    ]
    site.deliver(
        writer,
        user_positions=[
            first_position,
            *greece_positions,
            position(2, 4000, 4000, IN_ITALY, device=2),
        ],
    )
    site.deliver(writer, user_positions=[first_position])
    assert site.rows(positions.CROSSINGS, "position_id") == Counter([(10,)])
    site.deliver(writer, user_positions=[position(4000, 4000, 4000, IN_ITALY)])
    assert site.rows(positions.CROSSINGS, "position_id") == Counter(
        [(10,), (4000,), (9000,)]
    )
    site.deliver(writer, user_positions=[position(4001, 4001, 4001, IN_GREECE)])
    assert site.rows(positions.CROSSINGS, "position_id") == Counter(
        [(10,), (4000,), (4001,)]
    )
    assert sorted_rows == [6, 1, 2]


def test_demand_counts_requests_from_late_arriving_files(site):
    writer = lookups.track_demand(site.feed("selection_requests"), site.root)
    for minute in (30, 31, 15, 30):
        site.deliver(writer, selection_requests=[request(minute, minute, minute)])
    assert site.rows(lookups.DEMAND, "max(requests)", "sum(requests)") == Counter(
        [(3, 12)]
    )


def test_job_resumes_from_existing_output(spark, tmp_path):
    input_path = str(tmp_path / "selection_requests.parquet")
    output_path = str(tmp_path / "demand")
    for minute, expected_total in ((30, 4), (15, 8)):
        make_input_table(
            spark, "selection_requests", [request(minute, minute, minute)]
        ).write.mode("append").parquet(input_path)
        assert row_multiset(
            stream_selection_demand(spark, str(tmp_path), output_path)
            .groupBy()
            .sum("requests")
        ) == {(expected_total,): 1}


def test_alert_uses_earliest_position_per_utc_day(spark, site):
    pois = make_df(
        spark,
        POI_SCHEMA,
        [(8, "italy", "bar", *IN_ITALY), (9, "italy", "pub", *IN_ITALY)],
    )
    writer = positions.alert_near_pois(site.feed("user_positions"), pois, site.root)
    site.deliver(
        writer,
        user_positions=[
            position(1, 1430, 1430, IN_ITALY),
            position(2, 1440, 1440, IN_ITALY),
        ],
    )
    site.deliver(
        writer,
        user_positions=[
            position(3, 1420, 1450, (5.001, 5.0)),
            position(4, 1410, 1450, (5.002, 5.0)),
        ],
    )
    assert site.rows(
        positions.ALERTS, "day(alert_day)", "poi_id", "position_id", "round(distance_m)"
    ) == Counter([(1, 8, 3, 111), (2, 8, 2, 0)])


def test_requests_are_joined_to_late_arriving_positions(spark, site):
    pois = make_df(
        spark,
        POI_SCHEMA,
        [(8, "italy", "bar", 1.0, 1.0), (9, "italy", "bar", 9.0, 9.0)],
    )
    feeds = site.feed("selection_requests"), site.feed("user_positions")
    writer = lookups.answer_located_requests(*feeds, pois, site.root)
    requests = [
        request(1, 10, 10),
        request(2, 20, 20),
        request(3, 31, 31),
        request(4, 20, 20, country="mu"),
    ]
    site.deliver(
        writer,
        selection_requests=[
            *requests,
            request(5, 20, 20, device=None),
            request(6, 900, 900),
        ],
        user_positions=[position(1, 0, 0, (2.0, 2.0))],
    )
    late_positions = [
        position(2, 20, 60, (2.0, 2.0)),
        position(3, 20, 60, AT_SEA),
        position(4, 20, 60, (None, None)),
    ]
    site.deliver(
        writer, user_positions=[*late_positions, position(5, 895, 895, (2.0, 2.0))]
    )
    assert site.rows(lookups.ANSWERS, "request_id", "position_id", "poi_id") == Counter(
        [(1, 1, 8), (2, 3, 9), (4, 3, None), (6, 5, 8)]
    )


def test_duplicate_request_is_answered_once_and_idle_feed_causes_no_reprocessing(
    spark, site, sorted_rows
):
    feeds = site.feed("selection_requests"), site.feed("user_positions")
    writer = lookups.answer_located_requests(
        *feeds, make_df(spark, POI_SCHEMA, [(8, "italy", "bar", 1.0, 1.0)]), site.root
    )
    midnight_batch = {
        "selection_requests": [request(1, 1442, 1442)],
        "user_positions": [position(1, 1438, 1438, AT_SEA)],
    }
    site.deliver(writer, **midnight_batch)
    site.deliver(writer, selection_requests=[request(2, 2000, 2000)])
    site.deliver(writer, **midnight_batch)
    assert site.rows(lookups.ANSWERS, "request_id", "position_id", "poi_id") == Counter(
        [(1, 1, 8)]
    )
    assert sorted_rows == [3, 1]
