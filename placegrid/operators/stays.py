"""Stay-point detection on device tracks, and attribution of stays to POIs.

Where a run of positions ends depends on where it began, so each track must be scanned sequentially. A track does
not have to fit in one task, though. All positions are sorted into evenly sized slices, and each slice is scanned
with the previous slice's open run as its initial state. That state can only change the final open run of a slice
that lies entirely within one track, so only those slices are rescanned, until convergence.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placegrid.functions.sphere import (
    CARTESIAN_AXES,
    COORDINATE_COLUMNS,
    arc_to_chord,
    position_in_space,
    valid_coordinates,
)
from placegrid.operators.nearby import as_places
from placegrid.operators.ordering import sorted_slices
from placegrid.operators.proximity import NearestIndex
from placegrid.runtime import materialize

# Pickle this module by value so that executors can run the scan without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MICROS_PER_SECOND = 1_000_000
_TRACK_ORDER = ["device_id", "time", "position_id"]
# A run is stored as its first position (the anchor), followed by the timestamp of its last position.
_RUN_FIELDS = {
    **dict.fromkeys(_TRACK_ORDER, pa.int64()),
    **dict.fromkeys([*CARTESIAN_AXES, *COORDINATE_COLUMNS], pa.float64()),
    "until": pa.int64(),
}
_SCAN_SCHEMA = pa.schema({**_RUN_FIELDS, "slice": pa.int64(), "left_open": pa.bool_()})
_CARTESIAN_SLICE = slice(len(_TRACK_ORDER), len(_TRACK_ORDER) + len(CARTESIAN_AXES))


@dataclass(frozen=True)
class StayRule:
    """Thresholds for stay detection.

    A run ends when the device moves more than ``radius_m`` from the run's first position, or after a time gap
    longer than ``max_gap_s``. It counts as a stay if it lasts at least ``min_stay_s``.
    """

    radius_m: float = 100.0
    max_gap_s: float = 1800.0
    min_stay_s: float = 300.0


def _scan_slice(
    batches: Iterator[pa.RecordBatch],
    rule: StayRule,
    reach: float,
    entering: Mapping[int, tuple],
) -> Iterator[pa.RecordBatch]:
    """Yield the stays that end within a slice, followed by the run still open at its end."""

    def to_record_batch(runs: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*runs))), _SCAN_SCHEMA)

    max_gap = rule.max_gap_s * _MICROS_PER_SECOND
    min_stay = rule.min_stay_s * _MICROS_PER_SECOND
    slice_id = anchor = last_time = None
    for batch in filter(len, batches):
        if slice_id is None and (slice_id := batch["slice"][0].as_py()) in entering:
            *anchor, last_time = entering[slice_id]
        stays = []
        for position in zip(
            *(batch[name].to_numpy().tolist() for name in list(_RUN_FIELDS)[:-1])
        ):
            device_id, time = position[:2]
            is_continuous = (
                anchor and device_id == anchor[0] and time - last_time <= max_gap
            )
            if (
                not is_continuous
                or math.dist(position[_CARTESIAN_SLICE], anchor[_CARTESIAN_SLICE])
                > reach
            ):
                if anchor and last_time - anchor[1] >= min_stay:
                    stays.append((*anchor, last_time, slice_id, False))
                anchor = position
            last_time = time
        if stays:
            yield to_record_batch(stays)
    if anchor:
        yield to_record_batch([(*anchor, last_time, slice_id, True)])


def _scan_slices(
    slices: DataFrame, rule: StayRule, entering: Mapping[int, tuple]
) -> DataFrame:
    scan = partial(
        _scan_slice, rule=rule, reach=arc_to_chord(rule.radius_m), entering=entering
    )
    return slices.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))


def _open_runs_at_slice_start(slices: DataFrame, rule: StayRule) -> dict[int, tuple]:
    """Return the run that is open at the start of each slice. Collects one row per slice to the driver."""
    incoming, outgoing, pending_slices = {}, {}, slices
    while True:
        for run in (
            _scan_slices(pending_slices, rule, incoming).where("left_open").collect()
        ):
            outgoing[run["slice"]] = run[: len(_RUN_FIELDS)]
        propagated = {
            next_id: outgoing[prev_id]
            for prev_id, next_id in itertools.pairwise(sorted(outgoing))
        }
        changed_ids = [
            i
            for i, run in propagated.items()
            if run != incoming.get(i) and run[0] == outgoing[i][0]
        ]
        if not changed_ids:
            return propagated
        incoming, pending_slices = propagated, slices.where(
            F.col("slice").isin(changed_ids)
        )


def find_stays(positions: DataFrame, rule: StayRule = StayRule()) -> DataFrame:
    """Return one row per stay: its first position's ``position_id``, ``device_id`` and coordinates, and ``stay_s``.

    Duplicate rows and positions with invalid coordinates are dropped. Timestamp ties are broken by ``position_id``.
    """
    valid_df = positions.where(valid_coordinates()).withColumn(
        "time", F.unix_micros("recorded_at")
    )
    slices = sorted_slices(
        valid_df.select(*_TRACK_ORDER, *COORDINATE_COLUMNS).distinct(), _TRACK_ORDER
    ).drop("offset")
    slices = slices.withColumns(position_in_space())
    runs = _scan_slices(slices, rule, _open_runs_at_slice_start(slices, rule))
    durations = runs.withColumn(
        "stay_s", (F.col("until") - F.col("time")) / _MICROS_PER_SECOND
    )
    # A stay that spans a slice boundary is emitted on both sides, so deduplicate it.
    stays = durations.where(F.col("stay_s") >= rule.min_stay_s).groupBy(
        "position_id", "device_id", *COORDINATE_COLUMNS
    )
    return stays.agg(F.max("stay_s").alias("stay_s"))


def count_visits(
    stays: DataFrame, pois: DataFrame, max_distance_m: float = 100.0
) -> DataFrame:
    """Match stays to the nearest POI within ``max_distance_m``; return visits, devices and mean duration per POI."""
    visits = NearestIndex(as_places(pois, "condition")).nearest(
        materialize(stays), ["position_id"], max_distance_m
    )
    return visits.groupBy(F.col("place_id").alias("poi_id"), "condition").agg(
        F.count("*").alias("visits"),
        F.count_distinct("device_id").alias("devices"),
        F.avg("stay_s").alias("mean_stay_s"),
    )
