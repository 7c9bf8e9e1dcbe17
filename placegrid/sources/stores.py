"""Partitioned Parquet stores that are overwritten in full and can be read by partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placegrid.runtime import empty_frame, materialize, task_count
from placegrid.sources.folders import Folder, literal_path, partition_value
from placegrid.vocabulary import SELECTION

ROWS_PER_FILE = 4_000_000

_WRITER_FILE_PREFIXES = ("_", "._", ".spark-staging")


def cluster_rows(
    df: DataFrame, columns: Sequence[str], rows_per_task: int = ROWS_PER_FILE
) -> DataFrame:
    """Range-partition and sort rows by ``columns`` into evenly sized tasks before a partitioned write.

    A small output partition gets one file, or two if it spans a range boundary, while a large one is split across
    as many tasks as needed. A row ID from the checkpoint breaks ties, so even rows with equal keys can be split.
    """
    numbered = materialize(df).withColumn("row_no", F.monotonically_increasing_id())
    num_tasks = task_count(df.sparkSession, numbered.count(), rows_per_task)
    return (
        numbered.repartitionByRange(num_tasks, *columns, "row_no")
        .drop("row_no")
        .sortWithinPartitions(*columns)
    )


def write_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet, overwriting the whole store regardless of the session's overwrite mode.

    Raises ``ValueError`` if ``path`` holds anything but a store with this layout, to guard against mistyped paths.
    """
    dest = Folder(df.sparkSession, path)
    unknown = [
        name
        for name in dest.find("*")
        if not name.startswith((f"{partition_by[0]}=", *_WRITER_FILE_PREFIXES))
    ]
    if unknown or dest.is_file():
        raise ValueError(
            f"{path} is not a store with folders by {partition_by[0]}, and will not be replaced."
        )
    df.write.partitionBy(*partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def write_store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = SELECTION,
    sort_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite the store at ``path``, using as few files per partition as its size allows.

    Files are sorted by ``sort_by``, so that filters on those columns skip most row groups and pages.
    """
    write_folders(
        cluster_rows(df, [*partition_by, *sort_by], rows_per_file), path, partition_by
    )


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an entire store, which may be empty, with the columns in ``schema`` order."""
    return (
        spark.read.schema(schema)
        .parquet(literal_path(path))
        .select(_column_names(schema))
    )


def _column_names(schema: StructType | str) -> list[str]:
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names


def find_folder(
    spark: SparkSession, path: str, partition: Mapping[str, object]
) -> str | None:
    """Return the directory for the given partition values (outermost first), or None if it does not exist.

    Values are matched against existing directory names and never interpolated into a path, so ``*`` and ``..``
    have no special meaning. Only one directory is listed per level.
    """
    for column, value in partition.items():
        names = [
            name
            for name in Folder(spark, path).find(f"{column}=*")
            if partition_value(name) == str(value)
        ]
        if not names:
            return None
        path = f"{path}/{names[0]}"
    return path


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition: Mapping[str, object],
) -> DataFrame:
    """Read one partition of a store without listing or opening files in other partitions."""
    folder = find_folder(spark, path, partition)
    if folder is None:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(literal_path(folder)).select(_column_names(schema))
