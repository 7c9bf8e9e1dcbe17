"""Streaming jobs over the viewer's lookup requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placegrid.functions.sphere import COORDINATE_COLUMNS, valid_coordinates
from placegrid.operators.nearby import as_places
from placegrid.operators.ordering import with_last_before
from placegrid.operators.proximity import NearestIndex
from placegrid.runtime import prepare_lookup_table, materialize
from placegrid.sources.versioned import Table, VersionedTables
from placegrid.streaming.incremental import (
    register_unseen_rows,
    to_micros,
    drop_late_rows,
    update_per_batch,
    utc_day,
)
from placegrid.vocabulary import NO_CATEGORY_PICKED, SELECTION

POSITION_MAX_AGE = timedelta(minutes=10)

_WINDOW_COLUMNS = (
    "window_day date, window_start timestamp, country string, param string"
)
DEMAND = Table(
    "demand", f"{_WINDOW_COLUMNS}, requests long, devices long", ("window_day",)
)
DEMAND_BY_DEVICE = Table(
    "demand_by_device",
    f"{_WINDOW_COLUMNS}, device_id long, requests long",
    ("window_day",),
)
COUNTED_REQUESTS = Table("counted_requests", "request_id long, day date", ("day",))

ANSWERS = Table(
    "answers",
    "request_id long, position_id long, poi_id long, distance_m double, device_id long, hour long, day date",
    ("day",),
)
EVENTS = Table(
    "events",
    "device_id long, hour long, at long, is_request boolean, event_id long, "
    "request struct<request_id:long,country:string,condition:string>, "
    "position struct<position_id:long,at:long,latitude:double,longitude:double>, day date",
    ("day",),
)

_DEVICE_HOUR = ["device_id", "hour"]


def track_demand(
    requests: DataFrame, root: str, length: str = "1 hour", slide: str = "15 minutes"
) -> DataStreamWriter:
    """Maintain ``DEMAND`` at ``root``: request and distinct device counts per sliding window, country and parameter.

    Devices are stored as rows in a second table rather than as one set per window, so a hot key cannot overload
    a single task. Each batch overwrites only the affected day partitions. Open windows are included.
    """
    window_keys = ["window_day", "window_start", "country", "param"]

    def process_batch(tables: VersionedTables, batch: DataFrame) -> None:
        with_day = batch.withColumn("day", utc_day(F.unix_micros("requested_at")))
        increments = (
            register_unseen_rows(tables, COUNTED_REQUESTS, with_day, ["request_id"])
            .withColumn(
                "window_start", F.window("requested_at", length, slide)["start"]
            )
            .withColumn("window_day", utc_day(F.unix_micros("window_start")))
            .select(*window_keys, "device_id", F.lit(1).alias("requests"))
        )
        days = DEMAND.partitions_of(increments)
        by_device = (
            tables.read(DEMAND_BY_DEVICE, days)
            .unionByName(increments)
            .groupBy(*window_keys, "device_id")
        )
        device_totals = by_device.agg(F.sum("requests").alias("requests"))
        tables.replace(
            DEMAND_BY_DEVICE, device_totals.hint("rebalance", "window_day"), days
        )
        by_window = tables.read(DEMAND_BY_DEVICE, days).groupBy(window_keys)
        demand = by_window.agg(
            F.sum("requests").alias("requests"), F.count("device_id").alias("devices")
        )
        tables.replace(DEMAND, demand.hint("rebalance", "window_day"), days)

    valid_requests = drop_late_rows(requests, "requested_at").where(
        F.col("country").isNotNull() & (F.col("param") != NO_CATEGORY_PICKED)
    )
    projected = valid_requests.select(
        "request_id", "device_id", "requested_at", "country", "param"
    )
    return update_per_batch(projected, root, process_batch)


def _device_events(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Union both streams into events that have either a ``request`` or a ``position``.

    A position is replicated to each ``hour`` in which it may match a request, so device-hours are independent.
    """
    request_events = drop_late_rows(
        requests.where(F.col("device_id").isNotNull()), "requested_at"
    ).select(
        "device_id",
        F.unix_micros("requested_at").alias("at"),
        F.struct("request_id", "country", F.col("param").alias("condition")).alias(
            "request"
        ),
    )
    recorded_at = F.unix_micros("recorded_at").alias("at")
    position_events = drop_late_rows(
        positions.where(valid_coordinates()), "recorded_at"
    ).select(
        "device_id",
        recorded_at,
        F.struct("position_id", recorded_at, *COORDINATE_COLUMNS).alias("position"),
    )
    is_request = F.col("request").isNotNull()
    event_time = F.col("at")
    valid_until = F.when(is_request, event_time).otherwise(
        event_time + to_micros(POSITION_MAX_AGE)
    )
    hours = (
        time - F.pmod(time, F.lit(to_micros(timedelta(hours=1))))
        for time in (event_time, valid_until)
    )
    return (
        request_events.unionByName(position_events, allowMissingColumns=True)
        .withColumns(
            {
                "is_request": is_request,
                "event_id": F.coalesce("request.request_id", "position.position_id"),
            }
        )
        .withColumn("hour", F.explode(F.array_distinct(F.array(*hours))))
        .withColumn("day", utc_day(F.col("hour")))
    )


def _with_latest_position(events: DataFrame) -> DataFrame:
    """Return requests that have a recent position. A sort-based as-of join avoids generating all candidate pairs."""
    order_by = ["at", "request.request_id", "position.position_id"]
    joined = with_last_before(events, _DEVICE_HOUR, order_by, "position", "latest")
    is_recent = F.col("at") - F.col("latest.at") <= to_micros(POSITION_MAX_AGE)
    return joined.where(F.col("request").isNotNull() & is_recent).select(
        *_DEVICE_HOUR,
        "day",
        "request.*",
        "latest.position_id",
        "latest.latitude",
        "latest.longitude",
    )


def answer_located_requests(
    requests: DataFrame, positions: DataFrame, pois: DataFrame, root: str
) -> DataStreamWriter:
    """Maintain ``ANSWERS`` at ``root``: each request's latest device position and the nearest POI in its selection.

    Each batch recomputes only the device-hours with new events. Either feed can lag, go idle or redeliver rows
    indefinitely, and the table stays correct for all data received so far.
    """
    index = NearestIndex(as_places(pois, *SELECTION), keys=SELECTION)

    def process_batch(tables: VersionedTables, batch: DataFrame) -> None:
        new_events = register_unseen_rows(
            tables, EVENTS, batch, ["is_request", "event_id"]
        )
        if not (days := EVENTS.partitions_of(new_events)):
            return
        affected = prepare_lookup_table(new_events.select(_DEVICE_HOUR).distinct())
        located = materialize(
            _with_latest_position(
                tables.read(EVENTS, days).join(affected, _DEVICE_HOUR, "semi")
            )
        )
        nearest = index.nearest(
            located.select("request_id", *SELECTION, *COORDINATE_COLUMNS),
            ["request_id"],
        )
        matches = nearest.select(
            "request_id", F.col("place_id").alias("poi_id"), "distance_m"
        )
        unaffected = tables.read(ANSWERS, days).join(affected, _DEVICE_HOUR, "anti")
        answers = unaffected.union(
            located.join(matches, "request_id", "left").select(unaffected.columns)
        )
        tables.replace(ANSWERS, answers.hint("rebalance", "day"), days)

    return update_per_batch(_device_events(requests, positions), root, process_batch)
