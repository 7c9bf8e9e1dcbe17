"""Read nodes from raw map XML."""

from __future__ import annotations

import codecs
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.runtime import empty_frame
from placegrid.sources.folders import Folder, literal_path

FILE_END_BYTES = 4096
MAX_FILES_OPENED_DIRECTLY = 10_000

_TAG_NAME = r"/?[\w:.-]+"
_TAG = re.compile(f"<({_TAG_NAME})".encode())
# Spark's XML reader prefixes attribute names with an underscore.
_NODE_ELEMENT = (
    "_id string, _version string, _timestamp string, _changeset string, _uid string, _user string, "
    "_lat string, _lon string, tag array<struct<_k:string,_v:string>>"
)


def _as_tag(element: Column) -> Column:
    return F.struct(element["_k"].alias("key"), element["_v"].alias("value"))


def read_node_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read one node table row per ``node`` element from the files under ``path``, which may be compressed.

    Ways, relations and their tags are skipped. Strings and tag order are preserved exactly. Missing or malformed
    attributes become null, and a node without tags gets an empty array. Each file is streamed by a single task.
    """
    options = {
        "rowTag": "node",
        "ignoreSurroundingSpaces": False,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(_NODE_ELEMENT)
        .options(**options)
        .format("xml")
        .load(path)
        .select(
            F.col("_id").try_cast("long").alias("id"),
            F.col("_version").try_cast("int").alias("version"),
            F.unix_millis(F.col("_timestamp").try_cast("timestamp")).alias("timestamp"),
            F.col("_changeset").try_cast("long").alias("changeset"),
            F.col("_uid").try_cast("int").alias("uid"),
            F.col("_user").alias("user_sid"),
            F.coalesce(F.transform("tag", _as_tag), F.array()).alias("tags"),
            F.col("_lat").try_cast("double").alias("latitude"),
            F.col("_lon").try_cast("double").alias("longitude"),
        )
    )


def _has_matching_root_tags(head: bytes, tail: bytes) -> bool:
    """Return whether a file's head and tail are uncompressed XML whose last tag closes the root element."""
    root_tag = _TAG.search(head)
    if (
        not head.removeprefix(codecs.BOM_UTF8).lstrip().startswith(b"<")
        or not root_tag
        or root_tag.end() == len(head)
    ):
        return False
    return _TAG.findall(tail)[-1:] == [b"/" + root_tag[1]]


def _find_unverified_files(folder: Folder, files: list[str]) -> list[str]:
    """Return the files that fail the head and tail check, or all files if there are too many to open on the driver."""
    if len(files) > MAX_FILES_OPENED_DIRECTLY:
        return files
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda file: _has_matching_root_tags(
                *folder.read_ends(file, FILE_END_BYTES)
            ),
            files,
        )
        return [file for file, is_complete in zip(files, results) if not is_complete]


def find_truncated_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` whose last tag does not close its root element. Spark's XML reader does not detect this.

    Checking a file's head and tail is usually enough. Only the remaining files, including compressed ones, are scanned.

    Tags are pre-aggregated to the first and last position of each name. A numeric aggregation holds one row per
    name, whereas a string aggregation makes each task sort all the XML that it reads.
    """
    reader = spark.read.options(lineSep="<", recursiveFileLookup=True)
    markup = reader.text(path)
    files = [unquote(uri) for uri in markup.inputFiles()]
    unverified_files = _find_unverified_files(Folder(spark, path), files)
    if not unverified_files:
        return empty_frame(spark, "file string")
    if unverified_files != files:
        markup = reader.text([literal_path(file) for file in unverified_files])
    tags = markup.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.regexp_extract("value", f"^{_TAG_NAME}", 0).alias("name"),
        F.col("value").rlike(r"/>\s*$").alias("empty"),
    )
    tag_positions = (
        tags.where(F.col("name") != "")
        .groupBy("file", "block", "name", "empty")
        .agg(
            F.min("number").alias("first_number"), F.max("number").alias("last_number")
        )
    )
    first_position = F.struct("block", "first_number")
    last_position = F.struct("block", "last_number")
    boundary_tags = tag_positions.groupBy("file").agg(
        F.min_by("name", first_position).alias("first"),
        F.max_by("name", last_position).alias("last"),
        F.min_by("empty", first_position).alias("empty"),
    )
    return boundary_tags.where(
        ~F.col("empty") & (F.col("last") != F.concat(F.lit("/"), "first"))
    ).select("file")


def convert_node_xml(spark: SparkSession, xml_path: str, nodes_path: str) -> None:
    """Convert map XML to the node Parquet files that the main job reads. ``nodes_path`` must not exist yet.

    Nodes are never shuffled. A truncated input file fails the job before anything is written.
    """
    if truncated := find_truncated_files(spark, xml_path).first():
        raise ValueError(f"{truncated.file} is cut off.")
    read_node_xml(spark, xml_path).write.parquet(nodes_path)
