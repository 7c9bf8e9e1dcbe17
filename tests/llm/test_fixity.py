"""These tests use synthetic pages and deliberately corrupted files."""

import gzip
import random
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from placegrid.llm.fixity import RECORD_DEPTH, audit, build_tree, find_differing_ranges
from placegrid.llm.warc import (
    read_archives,
    split_records,
    to_archives,
    warc_record,
    write_archives,
)
from tests.support import row_multiset

DATE = "2024-01-01T00:00:00Z"


def record(number):
    return warc_record(
        number,
        f"http://example.org/{number}",
        random.Random(number).randbytes(3000).hex(),
        DATE,
    )


def gzip_members(page_ids):
    return [gzip.compress(record(page_id), mtime=0) for page_id in page_ids]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def build_tree_from_files(spark, base_dir, files):
    (base_dir / "files").mkdir(parents=True)
    for name, records in files.items():
        (base_dir / "files" / name).write_bytes(b"".join(records))
    return build_tree(
        read_archives(spark, str(base_dir / "files")), str(base_dir / "tree")
    )


def test_writes_all_edge_case_pages_as_standard_gzip(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "http://a/\r\nb c", "é\r\n\r\nWARC/1.1\r\n"),
        (2, "", "x" * 20_000_000),
    ]
    rows += [(3, "http://a/", random.Random(0).randbytes(9000).hex())] * 5
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS archive")
    write_archives(
        to_archives(pages_df.coalesce(1), DATE, archive_bytes=15_000),
        str(tmp_path / "crawl"),
    )
    files = read_archives(spark, str(tmp_path / "crawl")).orderBy("archive").collect()
    assert len(files) > 2 and all(file.archive.endswith(".warc.gz") for file in files)
    expected = [
        warc_record(page_id, url or "", html or "", DATE) for page_id, url, html in rows
    ]
    assert b"".join(gzip.decompress(file.content) for file in files) == b"".join(
        expected
    )
    urls = [span.url for span in split_records(files[0].content)]
    empty_member_after_large_record = None
    assert urls == [
        "about:blank",
        "http://a/%0D%0Ab%20c",
        "about:blank",
        empty_member_after_large_record,
    ]


@settings(deadline=None)
@given(
    st.integers(0, 14_000), st.integers(0, 5000), st.binary(max_size=20), st.booleans()
)
def test_spans_cover_every_byte_of_corrupted_file(
    offset, num_deleted, inserted_bytes, compressed
):
    original = b"".join(gzip_members(range(7)) if compressed else map(record, range(7)))
    corrupted = original[:offset] + inserted_bytes + original[offset + num_deleted :]
    spans = list(split_records(corrupted))
    assert [*(span.offset for span in spans), len(corrupted)] == [
        0,
        *accumulate(span.length for span in spans),
    ]
    assert spans[-1].url == "http://example.org/6"


def test_audit_reports_each_finding_type_with_offsets(spark, tmp_path, as_if_huge):
    a = gzip_members(range(5))
    b = gzip_members(range(10, 14))
    uncompressed = [record(20), record(21)]
    duplicates = gzip_members([30]) * 3
    trusted = {
        "a": a,
        "b": b,
        "plain": uncompressed,
        "twins": duplicates,
        "lost": gzip_members([40]),
        "same": gzip_members([50]),
    }
    replica = {
        "a": [a[0], flip_bit(a[1], 500), flip_bit(a[2], 0), a[3], a[4][:100]],
        "b": [b[0], b[2], flip_bit(b[3], 4)],
        "plain": [flip_bit(uncompressed[0], 900), uncompressed[1], b"junk"],
        "twins": duplicates[:2],
        "same": gzip_members([50]),
        "new": gzip_members([60]),
    }
    findings_df = audit(
        build_tree_from_files(spark, tmp_path / "trusted", trusted),
        build_tree_from_files(spark, tmp_path / "replica", replica),
    )
    a_offsets, b_offsets = ([0, *accumulate(map(len, records))] for records in (a, b))
    assert row_multiset(
        findings_df, "archive", "finding", "offset", "replica_offset"
    ) == dict.fromkeys(
        [
            *(("a", "corrupt", a_offsets[i], a_offsets[i]) for i in (1, 2, 4)),
            ("b", "missing", b_offsets[1], None),
            ("b", "moved", b_offsets[2], b_offsets[1]),
            ("b", "altered", b_offsets[3], b_offsets[3] - len(b[1])),
            ("plain", "altered", 0, 0),
            ("plain", "extra", None, len(b"".join(uncompressed))),
            ("twins", "missing", 2 * len(duplicates[0]), None),
            ("lost", "missing", 0, None),
            ("new", "extra", None, 0),
        ],
        1,
    )


def test_tree_diff_traverses_only_corrupted_branch(spark, tmp_path):
    files = {
        name: gzip_members(range(start, start + 150))
        for name, start in (("a", 0), ("b", 200))
    }
    corrupted = {
        **files,
        "b": [*files["b"][:90], flip_bit(files["b"][90], 999), *files["b"][91:]],
    }
    trusted, identical, replica = (
        build_tree_from_files(spark, tmp_path / str(n), f)
        for n, f in enumerate([files, files, corrupted])
    )
    assert (
        trusted.root() == identical.root() != replica.root()
        and audit(trusted, identical).collect() == []
    )
    assert (
        trusted.level(RECORD_DEPTH, find_differing_ranges(trusted, replica)).count()
        < 20
    )
    assert row_multiset(audit(trusted, replica), "url", "finding") == {
        ("http://example.org/290", "corrupt"): 1
    }


def test_empty_replica_has_no_root(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(to_archives(pages_df, DATE), str(tmp_path / "crawl"))
    tree = build_tree(
        read_archives(spark, str(tmp_path / "crawl")), str(tmp_path / "tree")
    )
    assert tree.root() is None and audit(tree, tree).collect() == []
