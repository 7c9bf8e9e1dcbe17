"""Shared streaming helpers for applying each micro-batch to versioned tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placegrid.runtime import empty_frame, materialize
from placegrid.sources.versioned import Table, VersionedTables, updating

MAX_DELAY = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_day(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date, regardless of the session time zone."""
    day_micros = to_micros(timedelta(days=1))
    return F.date_from_unix_date(
        ((epoch_micros - F.pmod(epoch_micros, F.lit(day_micros))) / day_micros).cast(
            "int"
        )
    )


def drop_late_rows(df: DataFrame, event_time_col: str) -> DataFrame:
    """Drop rows received more than ``MAX_DELAY`` after their event time.

    Unlike a watermark, this filter uses only the row itself, so the result does not depend on batch boundaries.
    """
    return df.where(
        F.unix_micros("received_at") - F.unix_micros(event_time_col)
        <= to_micros(MAX_DELAY)
    )


def register_unseen_rows(
    tables: VersionedTables, seen: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the distinct rows whose ``keys`` are not yet in table ``seen`` to that table, and return them.

    Rows can be delayed or redelivered at any time, so a watermark cannot safely expire their keys. ``seen`` is
    partitioned by a date derived from the row, and each batch reads only the partitions for its own dates.
    """
    new_rows = materialize(
        df.distinct().join(
            tables.read(seen, seen.partitions_of(df)), list(keys), "anti"
        )
    )
    tables.append(seen, new_rows.hint("rebalance", *seen.partition_by))
    return new_rows


def update_per_batch(
    stream: DataFrame, root: str, update: Callable[[VersionedTables, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``update`` for each micro-batch; the caller sets a trigger and starts it.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is detected and
    skipped. The stream's checkpoint is stored under ``root``, alongside its tables.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # foreachBatch may use a session with adaptive query execution disabled, but the joins need it to handle
        # skewed keys. The union rebinds the batch to the job's own session.
        df = empty_frame(spark, batch.schema).union(materialize(batch))
        with updating(spark, root) as tables:
            if batch_id > tables.notes.get("batch", -1) and not df.isEmpty():
                update(tables, df)
                tables.notes["batch"] = batch_id

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
