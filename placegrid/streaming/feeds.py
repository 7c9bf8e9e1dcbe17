"""Streaming Parquet file sources, and replay of stored tables into their landing directories."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placegrid.sources.tables import SCHEMAS

ARRIVAL_COLUMNS = {
    "node_changes": "published_at",
    "user_positions": "received_at",
    "selection_requests": "received_at",
}


def read_feed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read ``<landing_dir>/<name>`` as a file stream, using the declared schema of table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{landing_dir}/{name}")


def process_available(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_feeds(
    feeds: Mapping[str, DataFrame], landing_dir: str, num_batches: int = 3
) -> Iterator[int]:
    """Copy tables unchanged into their feed directories in arrival order, yielding after each batch.

    Batches are roughly equal in size and use the same time boundaries for all feeds.
    """
    arrival = {name: F.unix_seconds(ARRIVAL_COLUMNS[name]) for name in feeds}
    times = functools.reduce(
        DataFrame.union,
        (df.select(arrival[name].alias("at")) for name, df in feeds.items()),
    )
    boundaries = times.approxQuantile(
        "at", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    for batch_index, (start, end) in enumerate(
        itertools.pairwise([-math.inf, *boundaries, math.inf])
    ):
        for name, df in feeds.items():
            batch = df.where((start < arrival[name]) & (arrival[name] <= end))
            batch.write.mode("append").parquet(f"{landing_dir}/{name}")
        yield batch_index
