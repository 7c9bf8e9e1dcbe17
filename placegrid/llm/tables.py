"""Readers for a corpus's Parquet tables, and bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.runtime import unique_column_name

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, which is excluded from all training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``doc_id`` and quality ``label`` of labelled documents outside the holdout fold."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    return labels.where(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )


def downsample_by_hash(df: DataFrame, row_hash: Column, target_rows: int) -> DataFrame:
    """Keep roughly the ``2 * target_rows`` rows with the lowest 64-bit ``row_hash``, or all rows if there are fewer.

    Without this prefilter, a top-n would take n rows from every partition of a large table.
    """
    fraction = 2 * target_rows / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, features: Column
) -> DataFrame:
    """Return ``label`` and ``features`` for at most ``max_rows`` labelled documents, in deterministic hash order.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored.
    """
    label_col = unique_column_name(documents, "label")
    valid_labels = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    sampled_labels = (
        downsample_by_hash(valid_labels, F.xxhash64("doc_id"), max_rows)
        .groupBy("doc_id")
        .agg(F.avg("label").alias(label_col))
        .where(F.col(label_col).isin(0, 1))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = documents.join(F.broadcast(sampled_labels), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("draw"),
        F.col(label_col).alias("label"),
        features,
    )
    # Documents can have duplicate ids, so apply the limit again after the join.
    return examples.orderBy("draw").limit(max_rows).drop("draw")
