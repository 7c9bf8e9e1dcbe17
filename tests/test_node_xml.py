"""Test the OSM XML import with synthetic files, some of which are deliberately truncated."""

import gzip
import re
from urllib.parse import unquote

import pytest

from placegrid import cli
from placegrid.runtime import settings
from placegrid.sources import node_xml
from placegrid.sources.node_xml import convert_node_xml, find_truncated_files
from placegrid.sources.tables import read_nodes
from tests.rows import make_input_table
from tests.support import explain_plan

MAP_XML = """<?xml version='1.0' encoding='UTF-8'?>
<osm version="0.6">
  <bounds minlat="0" minlon="0" maxlat="9" maxlon="9"/>
  <!-- <node id="99"/> -->
  <node id="1" version="2" timestamp="1970-01-02T00:00:00.5Z" changeset="3" uid="4" user=" Zoë " lat="1.5" lon="-2">
    <tag k="name" v=" &quot;A&quot; &amp; B&#9;&#10;&#13;/> 🙂"/>
    <tag k='name' v=''/>
    <tag v="null"/>
    <tag/>
  </node>
  <node id="2" lat="north" user=""/>
  <way id="1"><nd ref="1"/><tag k="amenity" v="parking"/></way>
  <node id="2" lat="north" user=""></node>
  <relation id="1"><member type="node" ref="1" role=""/><tag k="tourism" v="hotel"/></relation>
</osm>
"""
LONG_MAP_XML = MAP_XML.replace("<way", '<node id="3"/>' * 2000 + "<way")


def test_imports_nodes_from_plain_and_gzip_files(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml" / "a.osm").write_text(MAP_XML, encoding="utf-8")
    (tmp_path / "xml" / "b.osm.gz").write_bytes(gzip.compress(MAP_XML.encode()))
    (tmp_path / "xml" / "c.osm").write_text("<osm/>")
    cli.main(
        ["import-xml", f"--xml={tmp_path / 'xml'}", f"--nodes={tmp_path / 'nodes'}"]
    )
    tags = [("name", ' "A" & B\t\n\r/> 🙂'), ("name", ""), (None, "null"), (None, None)]
    full = (1, 2, 86_400_500, 3, 4, " Zoë ", tags, 1.5, -2.0)
    sparse = (2, None, None, None, None, "", [], None, None)
    nodes = read_nodes(spark, str(tmp_path / "nodes"))
    expected = make_input_table(spark, "nodes", [full] * 2 + [sparse] * 4)
    assert nodes.schema == expected.schema
    assert nodes.orderBy("id").collect() == expected.collect()


def test_truncated_file_fails_import(spark, tmp_path):
    (tmp_path / "a.osm").write_text(MAP_XML[: MAP_XML.index("<way")], encoding="utf-8")
    with pytest.raises(ValueError, match="a.osm is cut off"):
        convert_node_xml(spark, str(tmp_path), str(tmp_path / "nodes"))
    assert not (tmp_path / "nodes").exists()


def test_detects_truncation_across_splits_without_sorting_before_shuffle(
    spark, tmp_path
):
    texts = {
        "whole": MAP_XML,
        "empty": "<osm/>",
        "cut": MAP_XML[: MAP_XML.index("</osm>")],
        "begun again": MAP_XML + "<osm>",
    }
    for name, text in texts.items():
        (tmp_path / name.replace(" ", "_")).write_text(text, encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        truncated = find_truncated_files(spark, str(tmp_path))
        assert sorted(row.file.rpartition("/")[2] for row in truncated.collect()) == [
            "begun_again",
            "cut",
        ]
    pre_shuffle_plan = explain_plan(truncated, "simple").rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and not re.search(
        "Sort|ObjectHash", pre_shuffle_plan
    )


def file_names(uris) -> set[str]:
    return {unquote(uri).rpartition("/")[2] for uri in uris}


def test_complete_uncompressed_files_skip_truncation_scan(spark, tmp_path):
    (tmp_path / "short.osm").write_text(MAP_XML, encoding="utf-8")
    (tmp_path / "long.osm").write_text(LONG_MAP_XML, encoding="utf-8-sig")
    assert find_truncated_files(spark, str(tmp_path)).inputFiles() == []
    (tmp_path / "packed.osm.gz").write_bytes(
        gzip.compress(MAP_XML.encode(), compresslevel=0)
    )
    assert file_names(find_truncated_files(spark, str(tmp_path)).inputFiles()) == {
        "packed.osm.gz"
    }
    assert find_truncated_files(spark, f"{tmp_path}/*.osm").inputFiles() == []


@pytest.mark.parametrize("opened_directly", [0, 100])
def test_head_and_tail_check_matches_full_scan_on_edge_cases(
    spark, tmp_path, monkeypatch, opened_directly
):
    monkeypatch.setattr(node_xml, "MAX_FILES_OPENED_DIRECTLY", opened_directly)
    comment = f"<!--{' ' * 5000}-->"
    accepted = {
        "long": LONG_MAP_XML,
        "nothing": "",
        "blank": " ",
        "padded": f"{comment}<osm></osm>{comment}",
        "_aside": "<a>",
    }
    truncated = {
        "after a node": LONG_MAP_XML[: LONG_MAP_XML.index("<way")],
        "in the last tag": LONG_MAP_XML.rstrip("m>\n"),
        "100%25 [a+b] {é}#*": LONG_MAP_XML + "<osm>" + comment,
        "text first": "text<osm></osm>",
        "name across the head": " " * 4093 + "<osm></os>",
    }
    (input_dir := tmp_path / "region=north" / "east").mkdir(parents=True)
    for name, text in (accepted | truncated).items():
        (input_dir / name).write_text(text, encoding="utf-8")
    (input_dir / "cut.gz").write_bytes(
        gzip.compress(truncated["after a node"].encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert file_names(
            row.file for row in find_truncated_files(spark, str(tmp_path)).collect()
        ) == {*truncated, "cut.gz"}
