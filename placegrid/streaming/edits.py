"""Streaming jobs over published edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placegrid.functions.tags import has_category
from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import with_country
from placegrid.sources.live_tables import refresh_store
from placegrid.sources.versioned import Table, VersionedTables
from placegrid.streaming.incremental import (
    register_unseen_rows,
    to_micros,
    update_per_batch,
    utc_day,
)

LATE_AFTER = timedelta(hours=48)
NO_COUNTRY = "-"

ACTIVITY = Table(
    "activity",
    "edit_day date, country string, edits long, deletes long, poi_edits long, late_edits long",
)
COUNTED_EDITS = Table(
    "counted_edits", "id long, version int, published_day date", ("published_day",)
)


def refresh_store_from_stream(
    changes: DataFrame, countries: RegionIndex, root: str
) -> DataStreamWriter:
    """Refresh the POI store and its viewports at ``root`` from each micro-batch, including late-arriving edits."""
    return update_per_batch(
        changes, root, lambda tables, batch: refresh_store(tables, batch, countries)
    )


def track_edit_activity(
    changes: DataFrame, countries: RegionIndex, root: str
) -> DataStreamWriter:
    """Maintain edit counts by day and country in ``ACTIVITY`` at ``root``. Late edits update past days.

    Edits are deduplicated across all batches. ``ACTIVITY`` has one row per day and country and is fully overwritten.
    """
    edited_at = F.col("timestamp") * 1000
    published_at = F.unix_micros("published_at")
    metrics = {
        "edits": F.lit(True),
        "deletes": ~F.col("visible"),
        "poi_edits": F.col("visible") & has_category(),
        "late_edits": published_at - edited_at > to_micros(LATE_AFTER),
    }

    def process_batch(tables: VersionedTables, batch: DataFrame) -> None:
        with_day = batch.withColumn("published_day", utc_day(published_at))
        edit_metrics = with_country(with_day, countries).select(
            "id",
            "version",
            "published_day",
            utc_day(edited_at).alias("edit_day"),
            F.coalesce("country", F.lit(NO_COUNTRY)).alias("country"),
            *(
                F.when(predicate, 1).otherwise(0).alias(name)
                for name, predicate in metrics.items()
            ),
        )
        new_edits = register_unseen_rows(
            tables, COUNTED_EDITS, edit_metrics, ["id", "version"]
        )
        existing = tables.read(ACTIVITY)
        by_day = existing.union(new_edits.select(existing.columns)).groupBy(
            "edit_day", "country"
        )
        tables.replace(
            ACTIVITY, by_day.agg(*(F.sum(name).alias(name) for name in metrics))
        )

    return update_per_batch(changes, root, process_batch)
