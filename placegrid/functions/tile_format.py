"""Encode features as Mapbox Vector Tile (MVT) version 2 Protocol Buffers messages.

The module imports nothing from this package and is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_EXTENT = 4096
PAGE_SCHEMA = "zoom int, tile_x int, tile_y int, layer string, features long, pois long, tile binary"

# Field numbers, geometry types and command IDs from the MVT specification.
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_SIGNED = 6
_POINT, _LINE = 1, 2
_MOVE_TO, _LINE_TO = 1, 2


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def _encode_varints(
    *columns: np.ndarray | int, present: np.ndarray | bool = True
) -> pa.BinaryArray:
    """Encode each row as concatenated base-128 varints, skipping values where the ``present`` mask is false."""
    values = np.column_stack(np.broadcast_arrays(*columns)).astype(np.uint64)
    sizes = np.ones(values.shape, np.int32)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 2**bits
    sizes = (sizes * present).ravel()
    ends = np.cumsum(sizes)
    data = np.empty(ends[-1], np.uint8)
    present_idx = np.flatnonzero(sizes)
    remaining = values.ravel()[present_idx]
    positions = (ends - sizes)[present_idx]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    return _build_binary_array(
        np.append(0, ends[len(columns) - 1 :: len(columns)]), pa.py_buffer(data)
    )


def _concat_binary(*parts: pa.BinaryArray | bytes) -> pa.BinaryArray:
    return pc.binary_join_element_wise(*parts, b"")


def _concat_runs(rows: pa.BinaryArray, is_run_start: np.ndarray) -> pa.BinaryArray:
    """Concatenate each run of consecutive rows without copying the data buffer."""
    _, offsets, data = rows.buffers()
    return _build_binary_array(
        np.frombuffer(offsets, np.int32, len(rows) + 1)[np.append(is_run_start, True)],
        data,
    )


def _encode_fields(field_num: int, payloads: pa.BinaryArray) -> pa.BinaryArray:
    return _concat_binary(
        _encode_varints(field_num << 3 | 2, pc.binary_length(payloads).to_numpy()),
        payloads,
    )


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    return (values << 1) ^ (values >> 63)


def _change_mask(values: pa.Array) -> np.ndarray:
    return np.append(True, np.asarray(pc.not_equal(values[1:], values[:-1]), bool))


def _encode_geometries(
    start: np.ndarray,
    end: np.ndarray,
    is_line: np.ndarray,
    is_feature_start: np.ndarray,
) -> pa.BinaryArray:
    """Encode each feature's geometry commands, merging contiguous segments into one linestring."""
    cursor = np.roll(end, 1, axis=1) * ~is_feature_start
    needs_move = is_feature_start | (start != cursor).any(axis=0)
    line_idx = np.cumsum(needs_move) - 1
    line_to = _LINE_TO | np.bincount(line_idx)[line_idx] << 3
    present = np.column_stack(
        [needs_move, needs_move, needs_move, needs_move & is_line, is_line, is_line]
    )
    commands = _encode_varints(
        _MOVE_TO | 1 << 3,
        *_zigzag_encode(start - cursor),
        line_to,
        *_zigzag_encode(end - start),
        present=present,
    )
    return _concat_runs(commands, is_feature_start)


def _encode_features(
    value_indices: np.ndarray, geometries: pa.BinaryArray
) -> pa.BinaryArray:
    return _encode_fields(
        _LAYER_FEATURE,
        _concat_binary(
            _encode_fields(_FEATURE_TAGS, _encode_varints(0, value_indices)), geometries
        ),
    )


def _encode_pages(batch: pa.RecordBatch) -> pa.RecordBatch:
    start, end = (
        np.array([batch[f"{axis}{n}"].to_numpy() for axis in "xy"], np.int64)
        for n in (1, 2)
    )
    value = batch["value"].to_numpy()
    is_line = (start != end).any(axis=0)
    is_page_start = _change_mask(batch["tile_no"]) | _change_mask(batch["layer"])
    is_value_start = is_page_start | _change_mask(batch["value"])
    is_feature_start = is_value_start | ~is_line
    running_value_count = np.cumsum(is_value_start)
    value_indices = running_value_count - np.maximum.accumulate(
        running_value_count * is_page_start
    )

    geom_types = _encode_varints(
        _FEATURE_TYPE << 3, np.where(is_line[is_feature_start], _LINE, _POINT)
    )
    geometries = _concat_binary(
        geom_types,
        _encode_fields(
            _FEATURE_GEOMETRY, _encode_geometries(start, end, is_line, is_feature_start)
        ),
    )
    values = _encode_fields(
        _LAYER_VALUE,
        _encode_varints(_VALUE_SIGNED << 3, _zigzag_encode(value[is_value_start])),
    )
    pages = batch.select(["zoom", "tile_x", "tile_y", "layer"]).filter(is_page_start)
    page_starts = np.flatnonzero(is_page_start)
    layers = _concat_binary(
        _encode_varints(_LAYER_VERSION << 3, 2, _LAYER_EXTENT << 3, TILE_EXTENT)[
            0
        ].as_py(),
        _encode_fields(_LAYER_NAME, pages["layer"].cast(pa.binary())),
        _encode_fields(_LAYER_KEY, pa.array([b"pois", b"shape_id"])).take(
            is_line[page_starts].view(np.int8)
        ),
        _concat_runs(
            _encode_features(value_indices[is_feature_start], geometries),
            is_page_start[is_feature_start],
        ),
        _concat_runs(values, is_page_start[is_value_start]),
    )
    counts = [
        np.add.reduceat(metric, page_starts)
        for metric in (is_feature_start, value * ~is_line)
    ]
    names = [*pages.schema.names, "features", "pois", "tile"]
    return pa.record_batch(
        [*pages.columns, *counts, _encode_fields(_TILE_LAYER, layers)], names
    )


def encode_pages(
    batches: Iterator[pa.RecordBatch], strokes_per_page: int
) -> Iterator[pa.RecordBatch]:
    """Encode points and segments as single-layer tiles. Rows must be sorted by ``tile_no``, ``layer`` and ``value``."""
    for batch in batches:
        for offset in range(0, len(batch), strokes_per_page):
            yield _encode_pages(batch[offset : offset + strokes_per_page])


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at ``offset`` and return its value and the next offset."""
    end = next(pos for pos in range(offset, len(message)) if message[pos] < 128) + 1
    return sum((byte & 127) << 7 * i for i, byte in enumerate(message[offset:end])), end


def _read_fields(message: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the field number, payload and full encoded bytes of each field."""
    offset = 0
    while offset < len(message):
        size, start = _read_varint(message, offset + 1)
        end = start + size if message[offset] & 7 else start
        yield message[offset] >> 3, message[start:end], message[offset:end]
        offset = end


def merge_pages(pages: Sequence[bytes]) -> bytes:
    """Merge a layer's pages into a single layer, since layer names must be unique within a tile."""
    if len(pages) == 1:
        return pages[0]
    header: dict[int, bytes] = {}
    values: dict[bytes, int] = {}
    value_indices, geometries = [], []
    for page in pages:
        fields = list(_read_fields(next(_read_fields(page))[1]))
        header |= {
            field_num: raw
            for field_num, _, raw in fields
            if field_num not in (_LAYER_FEATURE, _LAYER_VALUE)
        }
        index_map = [
            values.setdefault(raw, len(values))
            for field_num, _, raw in fields
            if field_num == _LAYER_VALUE
        ]
        for feature in (
            payload for field_num, payload, _ in fields if field_num == _LAYER_FEATURE
        ):
            _, tags, tag_field = next(_read_fields(feature))
            value_indices.append(index_map[_read_varint(tags, 1)[0]])
            geometries.append(feature[len(tag_field) :])
    features = _encode_features(
        np.array(value_indices), pa.array(geometries)
    ).to_pylist()
    return _encode_fields(
        _TILE_LAYER, pa.array([b"".join([*header.values(), *features, *values])])
    )[0].as_py()
