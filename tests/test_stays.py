import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from placegrid.functions.sphere import valid_coordinates
from placegrid.operators.stays import count_visits, find_stays
from placegrid.plans import inputs
from placegrid.plans.nearby import poi_visits
from placegrid.sources.tables import read_table
from tests.brute_force import distances_m
from tests.rows import make_df, position, make_input_table
from tests.support import row_multiset

MAX_GAP = timedelta(minutes=30)
POI_SCHEMA = "id long, condition string, latitude double, longitude double"


def reference_stays(positions):
    """Return the first position and duration in seconds of each stay."""
    runs = []
    valid_rows = set(positions.where(valid_coordinates()).collect())
    for row in sorted(
        valid_rows, key=lambda row: (row.device_id, row.recorded_at, row.position_id)
    ):
        first, last = runs[-1] if runs else (None, None)
        same_session = (
            runs
            and row.device_id == last.device_id
            and row.recorded_at - last.recorded_at <= MAX_GAP
        )
        if (
            same_session
            and distances_m(
                [(first.longitude, first.latitude)], [(row.longitude, row.latitude)]
            )
            <= 100
        ):
            runs[-1] = (first, row)
        else:
            runs.append((row, row))
    run_durations = (
        (first, (last.recorded_at - first.recorded_at).total_seconds())
        for first, last in runs
    )
    return [(first, seconds) for first, seconds in run_durations if seconds >= 300]


def test_visits_match_hand_computed_values(spark):
    west, east = (0.0, 179.9998), (0.0, -179.9998)
    tracks = {
        # Neither a gap of exactly 30 minutes nor an invalid position ends a run; a 31-minute gap does.
        1: [(0, west), (5, (None, 1.0)), (30, east), (61, east), (66, east)],
        # Steps of 67 metres: the third position is too far from the first, and the run it starts is too short.
        2: [
            (0, west),
            (6, (0.0006, 179.9998)),
            (7, (0.0012, 179.9998)),
            (11, (0.0006, 179.9998)),
        ],
        3: [(0, (5.0, 5.0)), (20, (5.0, 5.0))],
    }
    rows = [
        position(100 * device + minute, minute, 99, point, device)
        for device in tracks
        for minute, point in tracks[device]
    ]
    pois = make_df(
        spark,
        POI_SCHEMA,
        [(8, "pub", 0.0, 180.0), (7, "bar", 0.0, 180.0), (9, "cafe", 5.001, 5.0)],
    )
    visits = count_visits(
        find_stays(make_input_table(spark, "user_positions", rows[::-1] * 2)), pois
    )
    assert row_multiset(visits) == Counter([(7, "bar", 3, 2, (30 + 5 + 6) * 60 / 3)])


@pytest.mark.parametrize("step_degrees", [0.0, 0.00001, 0.0002])
def test_find_stays_handles_track_spanning_many_partitions(
    spark, as_if_huge, step_degrees
):
    rng = random.Random(1)
    points = [(45 + step_degrees * (i + rng.random()), 7.0) for i in range(600)]
    rows = [
        position(i, i // 2, 999, point, device=1 if i % 9 else i % 2 * 2)
        for i, point in enumerate(points)
    ]
    positions = make_input_table(spark, "user_positions", rows)
    expected = Counter(
        (first.position_id, seconds) for first, seconds in reference_stays(positions)
    )
    assert row_multiset(find_stays(positions), "position_id", "stay_s") == expected


def test_empty_input_produces_no_visits(spark):
    assert count_visits(
        find_stays(make_input_table(spark, "user_positions", [])),
        make_df(spark, POI_SCHEMA, []),
    ).isEmpty()


def test_visits_on_sample_tracks_match_brute_force(spark, tables):
    pois = inputs.pois(spark, tables).orderBy("id").toPandas()
    visits = defaultdict(list)
    for first, seconds in reference_stays(read_table(spark, tables, "user_positions")):
        distances = distances_m(
            [(first.longitude, first.latitude)],
            pois[["longitude", "latitude"]].to_numpy(),
        )
        if distances.min() <= 100:
            visits[pois.id[distances.argmin()]].append((first.device_id, seconds))
    assert visits and {
        row.poi_id: row[2:] for row in poi_visits(spark, tables).collect()
    } == {
        poi_id: (len(stays), len(dict(stays)), pytest.approx(np.mean(stays, axis=0)[1]))
        for poi_id, stays in visits.items()
    }
