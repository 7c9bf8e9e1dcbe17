"""Generate a full set of synthetic input tables with edge cases that the schemas allow.

Polygons self-intersect and overlap, two borders share a name, and points fall on vertices and edges or cluster
at the poles and the antimeridian. The data is skewed towards one node and one device and includes clock skew.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from placegrid.sources.tables import NODE_SCHEMA
from placegrid.vocabulary import CATEGORIES
from tests.rows import (
    START,
    box,
    make_df,
    at_minute,
    multipolygon,
    polygon,
    make_input_table,
)

NAMES = [
    "Italy",
    "ITALY",
    "Greece",
    "United Kingdom",
    "Switzerland",
    "Malta",
    "Iceland",
    "Mu",
    " spain",
]
KEYS = [
    "amenity",
    "tourism",
    "name",
    "addr:country",
    "addr:street",
    "addr:housenumber",
    "phone",
    "",
    None,
]
VALUES = [
    *CATEGORIES[:7],
    "museum",
    "Bar",
    "pub; cafe",
    " it",
    "GR",
    "Red  Lion",
    "red lion",
    " ",
    "",
    None,
]


class _RandomRowGenerator:
    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def mostly(self, value):
        return value if self.chance.random() < 0.9 else None

    def lattice_point(self, step: float) -> tuple[float, float]:
        max_steps = int(1 / 8 / step)
        return (
            self.chance.randint(-max_steps, max_steps) * step,
            self.chance.randint(-max_steps, max_steps) * step,
        )

    def outline(self) -> str | None:
        def make_ring() -> list:
            return [
                self.lattice_point(1 / 32) for _ in range(self.chance.randint(3, 8))
            ]

        geometries = [
            polygon(make_ring()),
            polygon(make_ring(), make_ring()),
            multipolygon([make_ring()], [make_ring(), make_ring()]),
        ]
        return self.mostly(self.pick(geometries))

    def border(self) -> str:
        """Return a random multipolygon with axis-aligned edges, so every containment method has an exact result."""

        def make_ring() -> list:
            corners = [self.lattice_point(1 / 32) for _ in range(4)]
            return [
                vertex
                for a, b in zip(corners, corners[1:] + corners[:1])
                for vertex in (a, (b[0], a[1]))
            ]

        return multipolygon([make_ring(), make_ring()], [make_ring()])

    def spot(self) -> tuple:
        uniform = self.chance.uniform
        return self.pick(
            [
                *[(uniform(-0.14, 0.14), uniform(-0.14, 0.14))] * 3,
                (0.0, -0.0),
                (uniform(89.999, 90), uniform(-180, 180)),
                (uniform(0, 0.002), self.pick([-1, 1]) * uniform(179.998, 180)),
                self.pick(
                    [
                        (None, 0.0),
                        (float("nan"), 0.0),
                        (0.0, float("-inf")),
                        (91.0, 0.0),
                    ]
                ),
            ]
        )

    def node(self, node_id: int, version: int, on_lattice: bool = False) -> tuple:
        tags = [
            self.mostly((self.pick(KEYS), self.pick(VALUES)))
            for _ in range(self.chance.randint(0, 5))
        ]
        edited_at = self.pick([-1, 0, 10**12, int(START.timestamp() * 1000)])
        editor = self.pick([1, 2, None]), self.pick([1, 1, 2, 3, None]), None
        point = self.lattice_point(1 / 64) if on_lattice else self.spot()
        return (node_id, version, edited_at, *editor, self.mostly(tags), *point)

    def change(self, node_id: int, version: int) -> tuple:
        release = self.chance.randint(-1, 4)
        return (
            *self.node(node_id, version),
            self.chance.random() < 0.8,
            release,
            START + timedelta(days=release % 3),
        )

    def times(self) -> tuple:
        event_minute = self.chance.randint(1300, 1600)
        return at_minute(event_minute), at_minute(
            event_minute + self.pick([0, 0, 1, 30, 60, 61, -2000])
        )

    def position(self, position_id: int) -> tuple:
        category = self.pick(["bar", "hotel", "parking", "Bar", None])
        return (
            position_id,
            self.pick([1, 1, 1, 2, 3]),
            *self.times(),
            *self.spot(),
            None,
            category,
        )

    def request(self, request_id: int) -> tuple:
        selection = self.pick(["italy", "greece", "iceland", "", None]), self.pick(
            ["bar", "hotel", "everything", None]
        )
        return (
            request_id,
            self.pick([1, 1, 2, 9, None]),
            *self.times(),
            *selection,
            *self.spot(),
            *self.spot(),
        )

    def with_repeats(
        self, make_row: Callable[..., tuple], keys: list[tuple]
    ) -> list[tuple]:
        rows = [make_row(*key) for key in dict.fromkeys(keys)]
        rows += self.chance.choices(rows[:20], k=len(rows) // 3)
        return self.chance.sample(rows, len(rows))


def write_edge_case_tables(spark: SparkSession, output_dir: Path, seed: int) -> None:
    """Write all nine input tables to ``output_dir`` as Parquet."""
    generator = _RandomRowGenerator(seed)
    ids = [(i,) for i in range(-100, 300)]
    change_keys = [
        (
            generator.pick([7, generator.chance.randint(-100, 900)]),
            generator.chance.randint(1, 60),
        )
        for _ in range(400)
    ]

    def make_extract_node(name: str, node_id: int) -> tuple:
        return (
            *generator.node(
                node_id, generator.pick([1, 2]), on_lattice=node_id % 9 > 0
            ),
            name,
        )

    map_edge_border = multipolygon([box(-180, 89, 180, 90)], [box(179, -1, 180, 1)])
    rows_by_table = {
        "nodes": generator.with_repeats(
            generator.node, [(i, generator.pick([1, 30])) for i in range(-100, 700)]
        ),
        "node_changes": generator.with_repeats(generator.change, change_keys),
        "country_shapes": [
            *((i, generator.border()) for i in (0, 1, 2, 3, 4, 7, 8, 9)),
            (5, "{"),
            (6, map_edge_border),
        ],
        "country_info": [
            (
                i,
                name,
                generator.pick(["IT", "GR", None]),
                None,
                generator.pick([None, -5, 0, 900]),
                None,
                None,
            )
            for i, name in enumerate(NAMES)
        ],
        "province_shapes": [
            (
                i,
                generator.pick([0, 1, 2, 4, None]),
                generator.mostly("A"),
                generator.outline(),
            )
            for i in range(12)
        ],
        "town_shapes": [
            (
                i,
                generator.mostly("B"),
                generator.pick([None, 0, 70]),
                generator.outline(),
            )
            for i in range(12)
        ],
        "user_positions": generator.with_repeats(generator.position, ids),
        "selection_requests": generator.with_repeats(generator.request, ids),
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_input_table(spark, name, rows).toArrow(),
            output_dir / f"{name}.parquet",
        )
    extract_rows = generator.with_repeats(
        make_extract_node,
        [(name, i) for name in ("italy", "greece", "mu") for i in range(200)],
    )
    binary_schema = f"{NODE_SCHEMA.replace(':string', ':binary')}, extract_name string"
    pq.write_table(
        make_df(spark, binary_schema, extract_rows).toArrow(),
        output_dir / "extract_nodes.parquet",
    )
