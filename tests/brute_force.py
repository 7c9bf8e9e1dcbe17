"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Sequence

import numpy as np

Point = tuple[float, float]


def orientation(a: Point, b: Point, c: Point) -> int:
    return int(np.sign((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])))


def is_on_segment(point: Point, a: Point, b: Point) -> bool:
    return orientation(a, b, point) == 0 and min(a, b) <= point <= max(a, b)


def segments_intersect(a: Point, b: Point, c: Point, d: Point) -> bool:
    crosses = (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )
    return (
        crosses
        or any(is_on_segment(end, c, d) for end in (a, b))
        or any(is_on_segment(end, a, b) for end in (c, d))
    )


def _winding_number(ring: Sequence[Point], x: float, y: float) -> int:
    return sum(
        1 if y2 > y1 else -1
        for (x1, y1), (x2, y2) in itertools.pairwise(ring)
        if min(y1, y2) <= y < max(y1, y2) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
    )


def ring_contains(ring: Sequence[Point], point: Point, method: str) -> bool:
    x, y = point
    if method == "winding":
        return _winding_number(ring, x, y) != 0
    if method == "crossing":
        return _winding_number(ring, x, y) % 2 == 1
    if method == "snapped":
        return (
            _winding_number(
                np.floor(np.array(ring) * 100 + 0.5).tolist(),
                int(x * 100),
                int(y * 100),
            )
            % 2
            == 1
        )
    if method == "angle_sum":
        angles = np.unwrap([math.atan2(vy - y, vx - x) for vx, vy in ring])
        return abs(angles[-1] - angles[0]) >= math.pi
    xs, ys = zip(*ring)
    crossings = sum(
        segments_intersect(*edge, point, (max(xs) + 1, max(ys) + 1))
        for edge in itertools.pairwise(ring)
    )
    return (
        min(xs) <= x <= max(xs)
        and min(ys) <= y <= max(ys)
        and (point in ring or crossings % 2 == 1)
    )


def shape_contains(parts: Sequence, point: Point, method: str = "winding") -> bool:
    return any(
        ring_contains(shell, point, method)
        and not any(ring_contains(hole, point, method) for hole in holes)
        for shell, *holes in parts
    )


def parse_closed_parts(geojson: str) -> list[list[list[Point]]]:
    """Parse valid GeoJSON into polygons with closed 2D rings."""
    shape = json.loads(geojson)
    parts = (
        [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
    )
    parts_2d = [
        [[tuple(position[:2]) for position in ring] for ring in part] for part in parts
    ]
    return [
        [ring if ring[0] == ring[-1] else [*ring, ring[0]] for ring in part]
        for part in parts_2d
    ]


def distances_m(points_a: Sequence[Point], points_b: Sequence[Point]) -> np.ndarray:
    """Return the pairwise great-circle distances between two lists of (longitude, latitude) points."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.array(points_a).T[:, :, None],
        np.array(points_b).T[:, None, :],
    )
    lon_term = (
        np.cos(np.radians(lat_a))
        * np.cos(np.radians(lat_b))
        * np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    )
    haversine = np.sin(np.radians(lat_b - lat_a) / 2) ** 2 + lon_term
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def smallest_connected(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids: dict[int, int] = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def dbscan(
    ids: Sequence[int], points: Sequence[Point], radius_m: float, min_neighbours: int
) -> list[tuple]:
    ids, adjacency = np.array(ids), distances_m(points, points) <= radius_m
    core_mask = adjacency.sum(axis=1) > min_neighbours
    cluster_ids = smallest_connected(
        ids[core_mask], ids[np.argwhere(adjacency & core_mask & core_mask[:, None])]
    )
    labels = [
        min((cluster_ids[core_id] for core_id in ids[row & core_mask]), default=None)
        for row in adjacency
    ]
    kinds = [
        "core" if is_core else "noise" if label is None else "edge"
        for is_core, label in zip(core_mask, labels)
    ]
    return list(zip(ids, kinds, labels))


def normalize_name(name: str | None) -> str:
    return " ".join(word for word in (name or "").lower().split(" ") if word)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def similar_pairs(
    ids: Sequence[int], points: Sequence[Point], names: Sequence[str | None]
) -> set[tuple]:
    names, pairs = [normalize_name(name) for name in names], set()
    for i, j in np.argwhere(distances_m(points, points) <= 100):
        a, b = names[i], names[j]
        if ids[i] < ids[j] and a and b and a != b:
            edits = edit_distance(a, b)
            if set(a.split(" ")) == set(b.split(" ")) or (
                min(len(a), len(b)) >= 6 and edits <= 2
            ):
                pairs.add((ids[i], ids[j], edits))
    return pairs


def distance_to_segment(point: Point, a: Point, b: Point) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = min(
        1,
        max(
            0,
            ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy)
            / (dx * dx + dy * dy or 1),
        ),
    )
    return math.dist(point, (a[0] + t * dx, a[1] + t * dy))


def simplify_ring(ring: Sequence[Point], tolerance: float) -> list[int]:
    def douglas_peucker(first: int, last: int) -> list[int]:
        distances = [
            distance_to_segment(ring[i], ring[first], ring[last])
            for i in range(first + 1, last)
        ]
        max_dist = max(distances, default=0)
        for i, dist in enumerate(distances, first + 1):
            if dist >= max_dist - 1e-12:
                return (
                    [*douglas_peucker(first, i), i, *douglas_peucker(i, last)]
                    if dist > tolerance + 1e-12
                    else []
                )
        return []

    indices = [0, *douglas_peucker(0, len(ring) - 1), len(ring) - 1]
    return indices if len(indices) >= 4 else list(range(len(ring)))


def k_means(
    points: Sequence[Point], k: int = 8, passes: int = 10
) -> list[tuple[float, float, int]]:
    points, distinct_points = np.array(points), sorted(set(points))
    k = min(k, len(distinct_points))
    centroids = np.array(
        [distinct_points[i * len(distinct_points) // k] for i in range(k)]
    )
    for _ in range(passes):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        labels = np.argmax(
            distances <= distances.min(axis=1, keepdims=True) + 1e-10, axis=1
        )
        for i in set(labels):
            centroids[i] = points[labels == i].mean(axis=0)
    return [(*centroids[i], np.sum(labels == i)) for i in range(k)]
