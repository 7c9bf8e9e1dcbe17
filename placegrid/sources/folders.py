"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def partition_value(dir_name: str) -> str:
    """Return the decoded value from a ``column=value`` partition directory name."""
    return unquote(dir_name.partition("=")[2])


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._apache = spark.sparkContext._jvm.org.apache
        self._to_path = self._apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        """Return whether the path points to a regular file instead of a directory."""
        return self._files.isFile(self._to_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob ``pattern``."""
        statuses = self._files.globStatus(
            self._to_path(f"{literal_path(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this process."""
        self._files.delete(self._to_path(self.path), True)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._to_path(f"{self.path}/{name}"))
        try:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_ends(self, file_path: str, length: int) -> tuple[bytes, bytes]:
        """Return the first and last ``length`` bytes of a file in this directory, given its full path."""
        path = self._to_path(file_path)
        size = self._files.getFileStatus(path).getLen()
        stream = self._files.open(path)
        try:
            head = stream.readNBytes(length)
            if size <= length:
                return head, head
            stream.seek(size - length)
            return head, stream.readNBytes(length)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path, final_path = (
            self._to_path(f"{self.path}/{file}")
            for file in (f"_draft-{uuid.uuid4().hex}", name)
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime."
            )
