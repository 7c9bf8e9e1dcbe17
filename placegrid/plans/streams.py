"""Backfills that run the streaming jobs over stored logs.

Logs are replayed into a feed directory in batches, in arrival order. After each batch the stream starts from its
checkpoint, processes the available data and stops, just as a scheduled run would. Passing the ``output`` of a
previous run resumes that run, and reprocessing rows is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from placegrid.operators.selections import VIEW_COLUMNS
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir
from placegrid.sources import live_tables
from placegrid.sources.tables import read_table
from placegrid.sources.versioned import VersionedTables, updating
from placegrid.streaming import edits, lookups, positions
from placegrid.streaming.feeds import process_available, replay_feeds, read_feed
from placegrid.vocabulary import SELECTION


def _replay_feeds(
    spark: SparkSession,
    tables: str,
    root: str,
    job: Callable[..., DataStreamWriter],
    *feeds: str,
) -> None:
    feed_dir, writer = f"{root}/inbox", None
    for _ in replay_feeds(
        {name: read_table(spark, tables, name) for name in feeds}, feed_dir
    ):
        writer = writer or job(*(read_feed(spark, feed_dir, name) for name in feeds))
        process_available(writer)


def stream_poi_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the store incrementally as releases arrive and return the final viewport of each selection."""
    root = output or new_job_dir(spark, "live-store")
    countries = inputs.countries(spark, tables)
    with updating(spark, root) as versioned_tables:
        live_tables.load_store(versioned_tables, inputs.nodes(spark, tables), countries)
    _replay_feeds(
        spark,
        tables,
        root,
        lambda feed: edits.refresh_store_from_stream(feed, countries, root),
        "node_changes",
    )
    return (
        VersionedTables(spark, root)
        .read(live_tables.VIEWPORTS)
        .select(*SELECTION, "poi_count", *VIEW_COLUMNS)
    )


def stream_edit_activity(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count incoming edits by day and country, including counts of deletes, POI edits and late arrivals."""
    root = output or new_job_dir(spark, "edit-activity")
    countries = inputs.countries(spark, tables)
    _replay_feeds(
        spark,
        tables,
        root,
        lambda feed: edits.track_edit_activity(feed, countries, root),
        "node_changes",
    )
    return VersionedTables(spark, root).read(edits.ACTIVITY)


def stream_selection_demand(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track requests per selection over one-hour sliding windows."""
    root = output or new_job_dir(spark, "selection-demand")
    _replay_feeds(
        spark,
        tables,
        root,
        lambda feed: lookups.track_demand(feed, root),
        "selection_requests",
    )
    return VersionedTables(spark, root).read(lookups.DEMAND).drop("window_day")


def stream_border_crossings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit an event each time a user crosses into another country."""
    root = output or new_job_dir(spark, "border-crossings")
    countries = inputs.countries(spark, tables)
    _replay_feeds(
        spark,
        tables,
        root,
        lambda feed: positions.report_border_crossings(feed, countries, root),
        "user_positions",
    )
    return (
        VersionedTables(spark, root).read(positions.CROSSINGS).drop("opens_day", "day")
    )


def stream_nearby_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Alert users who come within 200 metres of a POI matching their interests, once per POI and day."""
    root = output or new_job_dir(spark, "nearby-alerts")
    pois = inputs.pois(spark, tables)
    _replay_feeds(
        spark,
        tables,
        root,
        lambda feed: positions.alert_near_pois(feed, pois, root),
        "user_positions",
    )
    return VersionedTables(spark, root).read(positions.ALERTS).drop("recorded_at")


def stream_located_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """For each lookup request, return the POI in its selection that is nearest to the device's latest position."""
    root = output or new_job_dir(spark, "located-requests")
    pois = inputs.store_pois(spark, tables)
    _replay_feeds(
        spark,
        tables,
        root,
        lambda request_feed, position_feed: lookups.answer_located_requests(
            request_feed, position_feed, pois, root
        ),
        "selection_requests",
        "user_positions",
    )
    return (
        VersionedTables(spark, root)
        .read(lookups.ANSWERS)
        .drop("device_id", "hour", "day")
    )
