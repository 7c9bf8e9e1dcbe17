"""Spark runtime utilities for all jobs: shared storage, reliable checkpoints and size-based join hints."""

from __future__ import annotations

import math
import re
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from placegrid.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_KEY = "spark.placegrid.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 96 * 2**20

_WORD_BYTES = 8
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_intermediate_dirs: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_single_machine_folder: str | None = None


def create_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("placegrid").config(
        map={**defaults, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def set_local_checkpoint_dir(path: str) -> None:
    """Set the fallback checkpoint directory for local sessions that have none configured. Ignored on a cluster."""
    global _single_machine_folder
    _single_machine_folder = path


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
        shared_dir = _single_machine_folder
    if not shared_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write."
        )
    return shared_dir.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """Return a unique output path in the shared directory for one run of ``job``."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def _set_checkpoint_folder(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so it survives executor loss. No-op if already materialized."""
    if frame in _materialized:
        return frame
    _set_checkpoint_folder(frame.sparkSession)
    materialized = frame.checkpoint()
    _materialized.add(materialized)
    return materialized


def materialize_as_parquet(
    frame: DataFrame, row_group_bytes: int | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet to the shared directory and read it back. Use in loops and long join chains.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies. After a few self-joins the
    estimate has millions of digits and query planning stalls. Reading from Parquet resets it to the actual size.

    Writers and readers buffer a whole row group in memory, so use a small ``row_group_bytes`` for wide rows.
    """
    path = new_job_dir(frame.sparkSession, "step")
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    frame.write.options(**options).parquet(path)
    materialized = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _intermediate_dirs[materialized] = path
    _materialized.add(materialized)
    return materialized


def delete_intermediates(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize_as_parquet`` results. No query may read them afterwards."""
    for table in tables:
        Folder(table.sparkSession, _intermediate_dirs.pop(table)).remove()


def _bytes_sql(expr: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0) + {2 * _WORD_BYTES}L"
    if isinstance(kind, StructType):
        field_sizes = (
            _bytes_sql(f"{expr}.`{field.name}`", field.dataType) for field in kind
        )
        return " + ".join([f"{2 * _WORD_BYTES}L", *field_sizes])
    if isinstance(kind, ArrayType):
        elements_size = f"aggregate({expr}, 0L, (total, item) -> total + {_bytes_sql('item', kind.elementType)})"
        return f"coalesce({elements_size}, 0) + {3 * _WORD_BYTES}L"
    return f"{_WORD_BYTES}L"


def row_bytes(frame: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory size, including strings and nested values."""
    field_sizes = (
        _bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr(" + ".join([f"{_WORD_BYTES}L", *field_sizes]))


def size_in_bytes(frame: DataFrame) -> int:
    """Estimate the in-memory size of ``frame`` in a single pass."""
    return frame.agg(F.sum(row_bytes(frame))).first()[0] or 0


def can_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def with_join_hint(frame: DataFrame, size_bytes: float) -> DataFrame:
    """Add a broadcast join hint if ``size_bytes`` is within the limit, or a sort-merge join hint otherwise.

    An explicit hint stops the optimizer from broadcasting based on an unreliable estimate. A sort-merge join
    spills instead of failing, and adaptive execution splits partitions skewed by hot keys on the other side.
    """
    return (
        F.broadcast(frame)
        if can_broadcast(frame.sparkSession, size_bytes)
        else frame.hint("merge")
    )


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and add a size-based hint for joining it to a larger, possibly skewed table.

    Adaptive execution cannot split a skewed partition while one side of the join is still an aggregation on the
    join key; the checkpoint turns that side into a plain scan.
    """
    materialized = materialize(frame)
    return with_join_hint(materialized, size_in_bytes(materialized))


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to use every core and stay within ``rows_per_task``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def spread(frame: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition into a fixed number of partitions, ahead of work that is expensive for its input size."""
    spark = frame.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Repeat a column so Spark cannot reuse an earlier shuffle on the same keys, which it may coalesce.
    return frame.repartition(num_partitions, *columns, columns[-1])


def repartition_small_scan(frame: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``frame`` if it has fewer input files than there are cores; otherwise return it unchanged."""
    has_few_files = (
        len(frame.inputFiles()) < frame.sparkSession.sparkContext.defaultParallelism
    )
    return spread(frame, *columns) if has_few_files else frame


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order. Suits chains of small Spark jobs."""
    _set_checkpoint_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def check_reserved_columns(frame: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if an operator's temporary columns would silently overwrite input columns."""
    if conflicts := sorted(set(names).intersection(frame.columns)):
        raise ValueError(
            f"Rename the input's {', '.join(conflicts)}: this operator uses such columns itself."
        )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def with_column_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many downstream filters reference it.

    Catalyst inlines projected expressions into every filter that it pushes down, but does not inline generators.
    """
    return frame.withColumn(name, F.explode(F.array(expr)))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)
