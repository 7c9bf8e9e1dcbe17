"""Writing pages as WARC files with one gzip member per record, and recovering records from corrupt files."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.llm.batches import map_batches, sanitize_text
from placegrid.sources.folders import literal_path

ARCHIVE_BYTES = 64 * 2**20

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 2**16
_INFLATE_BYTES = 2**13


class Span(NamedTuple):
    """A byte range holding one record or, if not ``readable``, the unparseable bytes between records."""

    offset: int
    length: int
    readable: bool
    record_id: str | None = None
    url: str | None = None


def warc_record(page_id: int | None, url: str, html: str, date: str) -> bytes:
    """Serialize a page as a WARC 1.1 resource record. A missing URL defaults to ``about:blank``."""
    body = html.encode()
    digest = hashlib.sha256(body).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
        ),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + body + _BLANK_LINE


def to_archives(
    pages: DataFrame, date: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Pack ``page_id``, ``url`` and ``html`` rows into WARC files of about ``archive_bytes`` each.

    Returns each file's ``archive`` name and ``content``. Files are built per partition, so no shuffle is needed.
    Every row becomes a record, and null HTML gives an empty body.
    """

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        content = bytearray()
        for batch in batches:
            for page in zip(*batch.columns):
                content += gzip.compress(
                    warc_record(*(value.as_py() for value in page), date), 4, mtime=0
                )
                if len(content) >= archive_bytes:
                    yield bytes(content)
                    content.clear()
        if content:
            yield bytes(content)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_idx, content in enumerate(pack_records(batches)):
            archive_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc.gz"
            )
            yield pa.record_batch({"archive": [archive_name], "content": [content]})

    sanitized_pages = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    return map_batches(
        sanitized_pages, build_archives, "archive string, content binary"
    )


def write_archives(archives: DataFrame, root: str) -> None:
    """Write each gzip file as the only part file in a new partition directory ``<root>/archive=<name>``.

    Spark's text writer passes bytes through and commits safely on any file system, but appends a line separator to
    each row. A gzip file nearly always ends in a zero byte, so that byte is stripped and written as the separator.
    If it does not, an empty gzip member is appended first.
    """
    content = F.col("content")
    zero_terminated = F.when(F.endswith(content, F.lit(b"\0")), content).otherwise(
        F.concat(content, F.lit(_EMPTY_MEMBER))
    )
    rows = archives.select(
        "archive",
        F.substring(zero_terminated, 1, F.length(zero_terminated) - 1).cast("string"),
    )
    rows.write.partitionBy("archive").text(root, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``archive`` name and ``content`` of every file under ``root``.

    Each file is loaded fully into memory, so it can be at most 2 GB. The archive name comes from the parent
    ``archive=`` directory if there is one, otherwise from the file name, and must be unique.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(root))
    )
    archive_name = F.regexp_replace(
        "path", r"^.*/archive=([^/]+)/[^/]+$|^.*/([^/]+)$", "$1$2"
    )
    return files.select(archive_name.alias("archive"), "content")


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\r\n" + name + rb":[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match[1].decode(errors="replace") if match else None


def _read_gzip_member(content: bytes, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and decompressed prefix of the gzip member at ``start``.

    Returns None if the member is truncated, malformed or fails its checksum.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    prefix = b""
    offset = start
    while not decompressor.eof and offset < len(content):
        chunk = content[offset : offset + _INFLATE_BYTES]
        try:
            prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        offset += len(chunk)
    return (
        (offset - len(decompressor.unused_data), prefix) if decompressor.eof else None
    )


def _read_plain_record(content: bytes, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the uncompressed record at ``start``.

    Returns None if ``Content-Length`` is missing, invalid or does not match the end of the record.
    """
    header = content[start : start + _HEADER_BYTES].partition(_BLANK_LINE)[0]
    content_length = _get_header_field(header, b"Content-Length") or ""
    if not re.fullmatch(r"[0-9]{1,12}", content_length):
        return None
    block_end = start + len(header) + len(_BLANK_LINE) + int(content_length)
    return (
        (block_end + len(_BLANK_LINE), header)
        if content.startswith(_BLANK_LINE, block_end)
        else None
    )


def split_records(content: bytes) -> Iterator[Span]:
    """Split a compressed or plain WARC file into spans that cover every byte, resuming after any corrupt data."""
    last_end = search_offset = 0
    while match := _RECORD_START.search(content, search_offset):
        start = match.start()
        record = (
            _read_plain_record if match[0].startswith(b"WARC") else _read_gzip_member
        )(content, start)
        if not record:
            search_offset = start + 1
            continue
        if start > last_end:
            yield Span(last_end, start - last_end, False)
        last_end = search_offset = record[0]
        header = record[1].partition(_BLANK_LINE)[0]
        yield Span(
            start,
            last_end - start,
            True,
            _get_header_field(header, b"WARC-Record-ID"),
            _get_header_field(header, b"WARC-Target-URI"),
        )
    if last_end < len(content):
        yield Span(last_end, len(content) - last_end, False)
