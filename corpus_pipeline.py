"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus tables.
"""

from __future__ import annotations

import argparse
import atexit
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.llm.decontamination import drop_contaminated
from placegrid.llm.jobs import fit_corpus_quality_model
from placegrid.llm.near_duplicates import drop_near_duplicates
from placegrid.llm.packing import tokenize_and_split, pack_pieces
from placegrid.llm.pii import fit_pii_model, mask_personal_data
from placegrid.llm.quality_model import drop_low_quality
from placegrid.llm.tables import read_corpus_table
from placegrid.runtime import (
    create_session,
    delete_intermediates,
    set_local_checkpoint_dir,
    materialize_as_parquet,
)

_scratch_dir = tempfile.TemporaryDirectory(
    prefix="placegrid-", ignore_cleanup_errors=True
)
atexit.register(_scratch_dir.cleanup)
set_local_checkpoint_dir(_scratch_dir.name)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, fit_corpus_quality_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute ``n_chars``."""
    return mask_personal_data(docs, fit_pii_model(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs, checksum and position in its sequence."""
    return pack_pieces(tokenize_and_split(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_masking", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediates as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    intermediates = []
    for _, stage in STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
        delete_intermediates(*intermediates)
        intermediates = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.tables).write.parquet(arguments.output)
