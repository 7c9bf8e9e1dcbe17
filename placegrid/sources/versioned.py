"""Versioned Parquet tables with atomic updates.

Data directories are immutable. A numbered JSON manifest lists the directories that make up each table, along
with job progress metadata. An update writes new directories and then commits the next manifest, so a job that
fails midway leaves the previous snapshot intact, and progress is committed atomically with the data. Only one
writer may update a location at a time.

This module never deletes data, because readers may still be using an older snapshot. ``unused_folders`` lists
the directories that are candidates for cleanup.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placegrid.runtime import empty_frame
from placegrid.sources.folders import Folder, literal_path, partition_value

Partition = tuple[str, ...]

MAX_FOLDERS_PER_PARTITION = 32


@dataclass(frozen=True)
class Table:
    """A table definition. Partition columns must have low cardinality and no null or empty values."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        partition_values = df.select(
            *(F.col(column).cast("string") for column in self.partition_by)
        )
        return set(map(tuple, partition_values.distinct().collect()))


def _partition_of(folder: str) -> Partition:
    return tuple(partition_value(name) for name in folder.split("/")[1:])


class VersionedTables:
    """The latest snapshot of the tables at ``root``, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root.rstrip("/")
        self._manifests = Folder(spark, f"{self._root}/manifests")
        names = self._manifests.find("[0-9]*.json")
        self.version = int(names[-1].removesuffix(".json")) if names else 0
        self._published = (
            self._manifests.read_text(names[-1])
            if names
            else '{"notes": {}, "folders": {}}'
        )
        manifest = json.loads(self._published)
        self.notes: dict[str, Any] = manifest["notes"]
        self._folders: dict[str, list[str]] = manifest["folders"]

    def folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return the data paths for the table or the given partitions."""
        names = self._folders.get(table.name, [])
        selected = [
            name
            for name in names
            if partitions is None or _partition_of(name) in partitions
        ]
        return [f"{self._root}/{table.name}/{name}" for name in selected]

    def unused_folders(self, table: Table) -> list[str]:
        """Return the paths left over from older snapshots or updates that were never committed."""
        names = set(self._find(table, "write=*")) - set(
            self._folders.get(table.name, [])
        )
        return [f"{self._root}/{table.name}/{name}" for name in sorted(names)]

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. A table that has never been written reads as empty."""
        schema = StructType.fromDDL(table.schema)
        folders = self.folders(table, partitions)
        if not folders:
            return empty_frame(self._spark, schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._root}/{table.name}"
        )
        return reader.parquet(*map(literal_path, folders)).select(schema.names)

    def append(
        self,
        table: Table,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df``, then compact partitions with too many directories, applying ``merge`` to them if given."""
        self.replace(table, df, partitions=())
        dir_counts = Counter(map(_partition_of, self._folders[table.name]))
        if fragmented := {
            partition
            for partition, count in dir_counts.items()
            if count > MAX_FOLDERS_PER_PARTITION
        }:
            to_compact = self.read(table, fragmented)
            merged = merge(to_compact) if merge else to_compact
            self.replace(
                table, merged.hint("rebalance", *table.partition_by), fragmented
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``. Partitions left empty are dropped."""
        write_dir = f"write={self.version + 1:08d}-{uuid.uuid4().hex}"
        conformed = df.to(StructType.fromDDL(table.schema))
        conformed.write.partitionBy(*table.partition_by).parquet(
            f"{self._root}/{table.name}/{write_dir}"
        )
        existing = [] if partitions is None else self._folders.get(table.name, [])
        retained = [name for name in existing if _partition_of(name) not in partitions]
        self._folders[table.name] = retained + self._find(table, write_dir)

    def publish(self) -> None:
        """Commit this instance's writes and ``notes`` metadata as the latest snapshot."""
        manifest = json.dumps({"notes": self.notes, "folders": self._folders})
        if manifest != self._published:
            self._manifests.publish_text(f"{self.version + 1:08d}.json", manifest)
            self.version, self._published = self.version + 1, manifest

    def _find(self, table: Table, write_glob: str) -> list[str]:
        pattern = "/".join(
            [write_glob, *(f"{column}=*" for column in table.partition_by)]
        )
        return Folder(self._spark, f"{self._root}/{table.name}").find(pattern)


@contextmanager
def updating(spark: SparkSession, root: str) -> Iterator[VersionedTables]:
    """Update the tables at ``root``, committing only if the block exits without an exception."""
    tables = VersionedTables(spark, root)
    yield tables
    tables.publish()
