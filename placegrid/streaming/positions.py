"""Streaming jobs over user position updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import in_countries
from placegrid.operators.nearby import as_places, valid_search_positions
from placegrid.operators.ordering import top_n_per_key, with_last_before
from placegrid.operators.proximity import RadiusIndex
from placegrid.runtime import prepare_lookup_table, materialize
from placegrid.sources.versioned import Table, VersionedTables
from placegrid.streaming.incremental import (
    register_unseen_rows,
    drop_late_rows,
    update_per_batch,
    utc_day,
)

CROSSINGS = Table(
    "crossings",
    "position_id long, device_id long, crossed_at timestamp, from_country string, to_country string, "
    "opens_day boolean, day date",
    ("day",),
)
TRACKS = Table(
    "tracks",
    "device_id long, recorded_at timestamp, position_id long, country string, day date",
    ("day",),
)
_SIGHTING = "struct<recorded_at:timestamp,position_id:long,country:string>"
DAY_ENDS = Table(
    "day_ends", f"device_id long, day date, earliest {_SIGHTING}, latest {_SIGHTING}"
)
ALERTS = Table(
    "alerts",
    "device_id long, alert_day date, poi_id long, position_id long, distance_m double, recorded_at timestamp",
    ("alert_day",),
)

_TRACK_ORDER = ("recorded_at", "position_id")
_DEVICE_DAY = ["device_id", "day"]


def _merge_day_ends(ends: DataFrame) -> DataFrame:
    return ends.groupBy(_DEVICE_DAY).agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def _first_daily_positions(ends: DataFrame, affected: DataFrame) -> DataFrame:
    """Return the first position and preceding country for each affected day and the device's next active day."""
    device_days = _merge_day_ends(ends.join(affected, "device_id", "semi"))
    device_window = Window.partitionBy("device_id").orderBy("day")
    flagged = device_days.join(
        affected.withColumn("changed", F.lit(True)), _DEVICE_DAY, "left"
    ).withColumns(
        {
            "from_country": F.lag("latest.country").over(device_window),
            "changed": F.col("changed") | F.lag("changed").over(device_window),
        }
    )
    return flagged.where("changed").select(
        *_DEVICE_DAY, "earliest.*", "from_country", F.lit(True).alias("opens_day")
    )


def report_border_crossings(
    positions: DataFrame, countries: RegionIndex, root: str
) -> DataStreamWriter:
    """Maintain ``CROSSINGS`` at ``root``: the positions at which a device's country changes.

    Files may arrive out of order or more than once. Each batch sorts only the device-days with new positions and
    links them to the device's other days through ``DAY_ENDS``. Tracks are stored in a table rather than in per-key
    streaming state, so that a device with a large share of all positions is still spread over many tasks.
    """
    endpoint_cols = dict.fromkeys(
        ["earliest", "latest"], F.struct(*_TRACK_ORDER, "country")
    )

    def process_batch(tables: VersionedTables, batch: DataFrame) -> None:
        day = utc_day(F.unix_micros("recorded_at")).alias("day")
        located = in_countries(batch, countries).select(
            "device_id", *_TRACK_ORDER, "country", day
        )
        new_positions = register_unseen_rows(tables, TRACKS, located, ["position_id"])
        if not (affected_days := TRACKS.partitions_of(new_positions)):
            return
        tables.append(
            DAY_ENDS,
            _merge_day_ends(new_positions.withColumns(endpoint_cols)),
            merge=_merge_day_ends,
        )
        affected = prepare_lookup_table(new_positions.select(_DEVICE_DAY).distinct())
        first_positions = prepare_lookup_table(
            _first_daily_positions(tables.read(DAY_ENDS), affected)
        )
        tracks = tables.read(TRACKS, affected_days).join(affected, _DEVICE_DAY, "semi")
        crossings = (
            with_last_before(
                tracks, _DEVICE_DAY, _TRACK_ORDER, "country", "from_country"
            )
            .withColumn("opens_day", F.lit(False))
            .unionByName(first_positions)
            .where(F.col("from_country") != F.col("country"))
            .withColumnsRenamed({"recorded_at": "crossed_at", "country": "to_country"})
        )
        days = CROSSINGS.partitions_of(first_positions)
        unaffected = tables.read(CROSSINGS, days).join(affected, _DEVICE_DAY, "anti")
        unaffected = unaffected.join(
            first_positions, [*_DEVICE_DAY, "opens_day"], "anti"
        )
        tables.replace(
            CROSSINGS, unaffected.unionByName(crossings).hint("rebalance", "day"), days
        )

    return update_per_batch(
        drop_late_rows(positions, "recorded_at"), root, process_batch
    )


def alert_near_pois(
    positions: DataFrame, pois: DataFrame, root: str, radius_m: float = 200.0
) -> DataStreamWriter:
    """Maintain ``ALERTS`` at ``root``: the earliest position within ``radius_m`` per device, day and matching POI.

    An out-of-order position with an earlier event time replaces the existing alert. Duplicates have no effect.
    """
    index = RadiusIndex(as_places(pois, "condition"), ["condition"])

    def process_batch(tables: VersionedTables, batch: DataFrame) -> None:
        search_positions = valid_search_positions(batch, "device_id", "recorded_at")
        with_day = search_positions.withColumn(
            "alert_day", utc_day(F.unix_micros("recorded_at"))
        )
        first_visits = index.first_visits(
            with_day, ["device_id", "alert_day"], _TRACK_ORDER, radius_m
        )
        days = ALERTS.partitions_of(with_day)
        existing = tables.read(ALERTS, days)
        matches = first_visits.withColumnRenamed("place_id", "poi_id").select(
            existing.columns
        )
        earliest = top_n_per_key(
            existing.union(matches), ["device_id", "alert_day", "poi_id"], _TRACK_ORDER
        )
        tables.replace(ALERTS, earliest.hint("rebalance", "alert_day"), days)

    return update_per_batch(
        drop_late_rows(positions, "recorded_at"), root, process_batch
    )
