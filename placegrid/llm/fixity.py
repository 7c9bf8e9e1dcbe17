"""Audit replicas of a WARC collection with Merkle trees.

From the leaves up, a tree hashes records, offset ranges of 64 KiB, 2 MiB and 64 MiB, archives, 4,096 archive shards,
and the whole replica. It is built in one pass without moving the files and is stored partitioned by depth. An audit
compares the two roots and reads only the children of differing nodes, so identical replicas cost one comparison.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placegrid.llm.batches import map_batches
from placegrid.llm.warc import split_records
from placegrid.runtime import empty_frame, prepare_lookup_table
from placegrid.sources.folders import literal_path

RANGE_BITS = (26, 21, 16)
ARCHIVE_DEPTH = 2
RECORD_DEPTH = ARCHIVE_DEPTH + len(RANGE_BITS) + 1

_SHARD_DIGITS = 3
_RECORD_FIELDS = {
    "archive": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "record_id": pa.string(),
    "url": pa.string(),
}
_NODE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "parent": pa.string(),
        "digest": pa.binary(),
        **_RECORD_FIELDS,
        "readable": pa.bool_(),
        "depth": pa.int32(),
    }
)
_FINDING_SCHEMA = pa.schema(
    {**_RECORD_FIELDS, "finding": pa.string(), "replica_offset": pa.int64()}
)

Node = dict[str, Any]


def _make_node(path: str, depth: int, digest: bytes) -> Node:
    return {
        "path": path,
        "parent": path.rpartition("/")[0],
        "depth": depth,
        "digest": digest,
    }


def _build_archive_nodes(archive: str, content: bytes) -> Iterator[Node]:
    """Yield one archive's subtree. Record digests cover the stored bytes; range digests also cover their offsets."""
    archive_path = (
        f"/{hashlib.sha256(archive.encode()).hexdigest()[:_SHARD_DIGITS]}/{archive}"
    )
    level = []
    for span in split_records(content):
        path = "/".join(
            [archive_path, *(str(span.offset >> bits) for bits in (*RANGE_BITS, 0))]
        )
        digest = hashlib.sha256(
            memoryview(content)[span.offset : span.offset + span.length]
        ).digest()
        level.append(
            {
                **_make_node(path, RECORD_DEPTH, digest),
                **span._asdict(),
                "archive": archive,
            }
        )
    yield from level
    for depth in reversed(range(ARCHIVE_DEPTH, RECORD_DEPTH)):
        manifests = (
            (
                parent,
                b"".join(
                    child["path"].encode() + b"\0" + child["digest"]
                    for child in children
                ),
            )
            for parent, children in itertools.groupby(
                level, lambda child: child["parent"]
            )
        )
        level = [
            _make_node(parent, depth, hashlib.sha256(manifest).digest())
            for parent, manifest in manifests
        ]
        yield from level


def _hash_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            yield pa.RecordBatch.from_pylist(
                list(_build_archive_nodes(archive.as_py(), content.as_py())),
                _NODE_SCHEMA,
            )


@dataclass(frozen=True)
class FixityTree:
    """The stored Merkle tree of one replica."""

    spark: SparkSession
    location: str

    def level(self, depth: int, parents: DataFrame | None = None) -> DataFrame:
        """Return the nodes at ``depth``, optionally filtered to children of the ``parent`` paths in ``parents``."""
        nodes = self.spark.read.schema(from_arrow_schema(_NODE_SCHEMA)).parquet(
            literal_path(self.location)
        )
        nodes = nodes.where(F.col("depth") == depth)
        return nodes if parents is None else nodes.join(parents, "parent", "semi")

    def root(self) -> str | None:
        """Return the root digest as a hex string, or None if the replica is empty."""
        root_row = self.level(0).first()
        return root_row and root_row.digest.hex()


def build_tree(archives: DataFrame, location: str) -> FixityTree:
    """Write a Merkle tree of (``archive``, ``content``) rows to a new location. Null and empty files are skipped."""
    files = archives.select("archive", "content").dropna()
    map_batches(
        files, _hash_archives, from_arrow_schema(_NODE_SCHEMA)
    ).write.partitionBy("depth").parquet(location)
    tree = FixityTree(archives.sparkSession, location)
    manifest = F.array_join(
        F.sort_array(F.collect_list(F.concat_ws(" ", "path", F.hex("digest")))), "\n"
    )
    for depth in reversed(range(ARCHIVE_DEPTH)):
        digests = (
            tree.level(depth + 1)
            .groupBy("parent")
            .agg(F.unhex(F.sha2(manifest, 256)).alias("digest"))
        )
        nodes = digests.withColumns(
            {"path": F.col("parent"), "parent": F.lit(""), "depth": F.lit(depth)}
        )
        nodes.write.mode("append").partitionBy("depth").parquet(location)
    return tree


def _match_records(trusted: list[Node], replica: list[Node]) -> dict[int, int]:
    """Map trusted offsets to replica offsets by digest, preferring the same offset and otherwise matching in order."""
    trusted_keys, replica_keys = (
        {(record["offset"], record["digest"]) for record in records}
        for records in (trusted, replica)
    )
    offset_map = {offset: offset for offset, _ in trusted_keys & replica_keys}
    offsets_by_digest = defaultdict(deque)
    for record in replica:
        if record["offset"] not in offset_map:
            offsets_by_digest[record["digest"]].append(record["offset"])
    for record in trusted:
        if record["offset"] not in offset_map and offsets_by_digest[record["digest"]]:
            offset_map[record["offset"]] = offsets_by_digest[record["digest"]].popleft()
    return offset_map


def _diff_records(trusted: list[Node], replica: list[Node]) -> Iterator[Node]:
    offset_map = _match_records(trusted, replica)
    matched_offsets = set(offset_map.values())
    unmatched_spans = [
        span for span in replica if span["offset"] not in matched_offsets
    ]
    shift = 0
    for record in trusted:
        if record["offset"] in offset_map:
            if shift := offset_map[record["offset"]] - record["offset"]:
                yield {
                    **record,
                    "finding": "moved",
                    "replica_offset": record["offset"] + shift,
                }
            continue
        expected_offset = record["offset"] + shift
        insertion_index = bisect.bisect_right(
            unmatched_spans, expected_offset, key=lambda span: span["offset"]
        )
        span = unmatched_spans[insertion_index - 1] if insertion_index else None
        if span and expected_offset < span["offset"] + (
            1 if span["readable"] else span["length"]
        ):
            matched_offsets.add(span["offset"])
            yield {
                **record,
                "finding": "altered" if span["readable"] else "corrupt",
                "replica_offset": expected_offset,
            }
            shift += span["length"] - record["length"] if span["readable"] else 0
        else:
            yield {**record, "finding": "missing"}
    for span in unmatched_spans:
        if span["offset"] not in matched_offsets:
            yield {
                **span,
                "finding": "extra",
                "offset": None,
                "replica_offset": span["offset"],
            }


def _build_findings_table(trusted: pa.Table, replica: pa.Table) -> pa.Table:
    sorted_records = (
        table.sort_by("offset").to_pylist() for table in (trusted, replica)
    )
    return pa.Table.from_pylist(list(_diff_records(*sorted_records)), _FINDING_SCHEMA)


def find_differing_ranges(trusted: FixityTree, replica: FixityTree) -> DataFrame:
    """Traverse both trees top-down and return the smallest differing offset ranges as paths in column ``parent``."""
    differing_paths = None
    for depth in range(1, RECORD_DEPTH):
        trusted_nodes, replica_nodes = (
            tree.level(depth, differing_paths).select("path", "digest")
            for tree in (trusted, replica)
        )
        digests_match = (F.count("*") == 2) & (F.min("digest") == F.max("digest"))
        comparison = (
            trusted_nodes.union(replica_nodes)
            .groupBy("path")
            .agg(digests_match.alias("agree"))
        )
        differing_paths = prepare_lookup_table(
            comparison.where(~F.col("agree")).select(F.col("path").alias("parent"))
        )
    return differing_paths


def audit(trusted: FixityTree, replica: FixityTree) -> DataFrame:
    """Return one row per record that differs from the trusted replica, or no rows if both are identical or empty.

    ``finding`` is ``corrupt`` (unreadable bytes at the expected offset), ``altered`` (a different record at that
    offset), ``moved`` (intact at another offset), ``missing``, or ``extra`` (only in the replica). ``offset`` refers
    to the trusted archive and ``replica_offset`` to the replica. Identical records are matched one-to-one. Records
    are compared one archive at a time.
    """
    schema = from_arrow_schema(_FINDING_SCHEMA)
    if trusted.root() == replica.root():
        return empty_frame(trusted.spark, schema)
    ranges = find_differing_ranges(trusted, replica)
    trusted_records, replica_records = (
        tree.level(RECORD_DEPTH, ranges).drop("path", "parent")
        for tree in (trusted, replica)
    )
    return (
        trusted_records.groupBy("archive")
        .cogroup(replica_records.groupBy("archive"))
        .applyInArrow(_build_findings_table, schema)
    )
