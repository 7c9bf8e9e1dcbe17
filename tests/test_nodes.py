from collections import Counter

import pytest

from placegrid.functions.tags import tag_value
from placegrid.operators import nodes
from placegrid.sources.tables import check_node_columns
from tests.rows import IN_ITALY, make_df, node, make_input_table, tags
from tests.support import row_multiset

CASES = [
    (tags("access=yes", "amenity=parking", "parking=lane"), "parking", None),
    (tags("amenity=hospital", "healthcare=hospital"), "hospital", None),
    (tags("name=bar"), "bar", "bar"),
    (
        tags("tourism=hotel", "amenity=bar", "name= Inn ", "name=Second"),
        "hotel",
        " Inn ",
    ),
    (
        tags(*(f"note{i}=x{i}" for i in range(200)), "amenity=pub", "tourism=hostel"),
        "pub",
        None,
    ),
    ([None, ("name", None), (None, "cafe"), ("name", "Čaj")], "cafe", "Čaj"),
    (
        tags("parking=lane", "amenity=Cafe", "amenity=bar;cafe", "amenity= pub"),
        None,
        None,
    ),
    ([None], None, None),
    ([], None, None),
    (None, None, None),
]


def make_tagged_nodes(spark, tag_type, tag_lists):
    schema = f"id long, latitude double, longitude double, tags array<struct<key:{tag_type},value:{tag_type}>>"
    return make_df(
        spark,
        schema,
        [(i, *IN_ITALY, tag_list) for i, tag_list in enumerate(tag_lists)],
    )


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_first_exact_tag_value_match_determines_category(spark, kind):
    df = make_tagged_nodes(spark, kind, [case[0] for case in CASES])
    actual = nodes.find_pois(df).withColumn("name", tag_value("name"))
    expected = [
        (i, condition, name)
        for i, (_, condition, name) in enumerate(CASES)
        if condition
    ]
    assert row_multiset(actual, "id", "condition", "name") == Counter(expected)
    assert nodes.filter_tagged(df).count() == len(CASES) - 2


def test_invalid_utf8_tags_do_not_match(spark):
    # The corrupted bytes are synthetic test data.
    df = make_tagged_nodes(
        spark,
        "binary",
        [[(b"amenity", b"bar\xff")], [(b"\xc3", b"\xfe\xff"), (b"amenity", b"pub")]],
    )
    assert row_multiset(nodes.find_pois(df), "id", "condition") == Counter([(1, "pub")])


def test_find_pois_drops_invalid_coordinates_and_keeps_duplicates(spark):
    coords = [
        (90.0, -180.0),
        (90.0, -180.0),
        (None, 1.0),
        (float("nan"), 1.0),
        (1.0, float("inf")),
        (90.1, 0.0),
    ]
    df = make_input_table(
        spark, "nodes", [node(7, coord, "shop=bakery") for coord in coords]
    )
    assert row_multiset(nodes.find_pois(df, ["bakery"]), "id", "latitude") == Counter(
        {(7, 90.0): 2}
    )
    assert nodes.filter_coordinates(df).count() == 5


def test_find_keyed_pois_returns_each_category_once(spark):
    rows = [
        node(1, IN_ITALY, "tourism=hotel", "amenity=bar", "amenity=pub", "amenity=bar"),
        node(2, IN_ITALY, "name=bar", "amenity=hotel"),
    ]
    actual = nodes.find_keyed_pois(make_input_table(spark, "nodes", rows))
    assert row_multiset(actual, "id", "condition") == Counter(
        [(1, "hotel"), (1, "bar"), (1, "pub")]
    )


def test_merge_extracts_keeps_latest_version_and_breaks_ties_by_name(spark):
    rows = [(1, 1, "a"), (1, 2, "c"), (1, 2, "b"), (1, 2, "b"), (2, 1, "z")]
    merged = nodes.merge_extracts(
        make_df(spark, "id long, version int, extract_name string", rows)
    )
    assert row_multiset(merged) == Counter([(1, 2, "b"), (2, 1, "z")])


def test_invalid_schema_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="lacks longitude, tags"):
        check_node_columns(make_df(spark, "id long, latitude double", []))
    with pytest.raises(ValueError, match="list of keys and values"):
        check_node_columns(
            make_df(spark, "latitude double, longitude double, tags string", [])
        )
