import itertools
import math
from collections import defaultdict

from placegrid.operators import vector_tiles
from placegrid.operators.outlines import outline_rings
from placegrid.plans.maps import export_vector_tiles
from placegrid.plans.plain_sql import build_query
from placegrid.sources.tile_store import fetch_tile, read_tiles, write_tiles
from tests.brute_force import distance_to_segment
from tests.rows import box, make_df, layer
from tests.support import run_duckdb_query


def read_varint(data):
    value = 0
    for shift in itertools.count(0, 7):
        byte = data.pop(0)
        value |= (byte & 127) << shift
        if byte < 128:
            return value


def read_message(message):
    data = bytearray(message)
    fields = defaultdict(list)
    while data:
        field_number, wire_type = divmod(read_varint(data), 8)
        value = read_varint(data)
        fields[field_number].append(
            value if wire_type == 0 else bytearray(data.pop(0) for _ in range(value))
        )
    return fields


def zigzag_decode(number):
    return -(number + 1) // 2 if number % 2 else number // 2


def decode_lines(commands):
    lines, x, y = [], 0, 0
    while commands:
        count, command = divmod(read_varint(commands), 8)
        for _ in range(count):
            x = x + zigzag_decode(read_varint(commands))
            y = y + zigzag_decode(read_varint(commands))
            lines += [[]] if command == 1 else []
            lines[-1].append((x, y))
    return lines


def decode(tile):
    """Decode a vector tile into (property value, lines) features keyed by layer name, independently of the encoder."""
    layers = {}
    for fields in map(read_message, read_message(tile)[3]):
        name, values = fields[1][0].decode(), [
            zigzag_decode(read_message(value)[6][0]) for value in fields[4]
        ]
        assert name not in layers and (fields[15], fields[5]) == ([2], [4096])
        features = map(read_message, fields[2])
        layers[name] = [
            (values[read_varint(feature[2][0][1:])], decode_lines(feature[4][0]))
            for feature in features
        ]
    return layers


def to_tile_units(longitude, latitude, zoom):
    size = 4096 * 2**zoom
    return (longitude / 360 + 0.5) * size, (
        0.5 - math.asinh(math.tan(math.radians(latitude))) / math.tau
    ) * size


def test_decoded_lines_match_outline_in_every_intersected_tile(spark):
    ring = [(-20, -10), (0, -10), (35, 3), (35, 50), (2, 20.3), (-20, -10)]
    strokes = vector_tiles.outline_strokes(
        outline_rings(layer(spark, {-7: [[ring]]})), max_zoom=6
    )
    segments_by_tile = defaultdict(list)
    for tile in vector_tiles.encoded_tiles(strokes).collect():
        [(shape_id, lines)] = decode(tile.tile)["town"]
        assert shape_id == -7
        for line in lines:
            assert all(-64 <= ordinate <= 4160 for point in line for ordinate in point)
            global_coords = [
                (tile.tile_x * 4096 + x, tile.tile_y * 4096 + y) for x, y in line
            ]
            segments_by_tile[tile.zoom, tile.tile_x, tile.tile_y] += itertools.pairwise(
                global_coords
            )

    edges = {
        zoom: list(itertools.pairwise(to_tile_units(*vertex, zoom) for vertex in ring))
        for zoom in range(7)
    }
    for (zoom, _, _), segments in segments_by_tile.items():
        assert all(
            min(distance_to_segment(end, *edge) for edge in edges[zoom]) < 1
            for _, end in segments
        )
    for zoom in edges:
        for (a, b), step in itertools.product(edges[zoom], range(50)):
            x, y = (start + (end - start) * step / 50 for start, end in zip(a, b))
            assert (
                min(
                    distance_to_segment((x, y), *seg)
                    for seg in segments_by_tile[zoom, x // 4096, y // 4096]
                )
                < 1
            )


def test_pages_of_dense_tile_merge_into_one_tile_with_all_pois(spark, tmp_path):
    coords = [(i / 2, i / 3) for i in range(60)] + [(10.1, 10.1)] * 40
    pois = make_df(
        spark,
        "condition string, longitude double, latitude double",
        [("bar", *coord) for coord in coords],
    )
    write_tiles(
        vector_tiles.encoded_tiles(
            vector_tiles.marker_strokes(pois, 0), strokes_per_page=20
        ),
        str(tmp_path),
    )
    assert [
        list(decode(page.tile)) for page in read_tiles(spark, str(tmp_path)).collect()
    ] == [["bar"]] * 4
    layers = decode(fetch_tile(spark, str(tmp_path), 0, 0, 0))
    assert list(layers) == ["bar"]
    decoded_points = [
        point
        for features in layers.values()
        for count, [[point]] in features
        for _ in range(count)
    ]
    assert sorted(decoded_points) == sorted(
        tuple(map(math.floor, to_tile_units(*coord, 0))) for coord in coords
    )
    assert fetch_tile(spark, str(tmp_path), 3, 0, 0) == b""


def test_shape_is_dropped_only_at_zooms_where_it_collapses_to_a_point(spark):
    towns = layer(
        spark,
        {2**62: [[box(1, 1, 9, 9), box(3, 3, 5, 5)]], 2: [[box(20, 20, 20.05, 20.05)]]},
    )
    pages = vector_tiles.encoded_tiles(
        vector_tiles.outline_strokes(outline_rings(towns), max_zoom=4)
    ).collect()
    line_counts = {
        (shape_id, page.zoom): len(lines)
        for page in pages
        for shape_id, lines in decode(page.tile)["town"]
    }
    assert line_counts == {
        **{(2**62, zoom): 2 for zoom in range(5)},
        (2, 3): 1,
        (2, 4): 1,
    }


def test_sample_map_includes_all_pois_at_every_zoom(spark, tables, tmp_path):
    zoom_stats = export_vector_tiles(spark, tables, str(tmp_path)).toPandas()
    pois = run_duckdb_query(tables, build_query("store_pois")).to_pylist()
    assert zoom_stats.groupby("zoom").pois.sum().to_dict() == dict.fromkeys(
        range(19), len(pois)
    )
    assert set(zoom_stats[zoom_stats.zoom == 18].layer) >= {
        "country",
        "province",
        "town",
    }
    world_tile = decode(fetch_tile(spark, str(tmp_path), 0, 0, 0))
    assert len(world_tile["country"]) >= 40 and world_tile["province"]
    assert sum(
        count
        for name in {poi["condition"] for poi in pois}
        for count, _ in world_tile[name]
    ) == len(pois)

    x, y = map(math.floor, to_tile_units(pois[0]["longitude"], pois[0]["latitude"], 18))
    max_zoom_tile = decode(fetch_tile(spark, str(tmp_path), 18, x // 4096, y // 4096))
    assert [[(x % 4096, y % 4096)]] in [
        lines for _, lines in max_zoom_tile[pois[0]["condition"]]
    ]
