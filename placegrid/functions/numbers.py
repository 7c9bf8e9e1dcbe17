"""Numeric expressions shared by reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def assign_fold(id_column: str) -> Column:
    """Assign each row a deterministic cross-validation ``fold`` based only on its ID."""
    return F.pmod(id_column, F.lit(NUM_FOLDS)).cast("int").alias("fold")


def safe_ratio(scale: int, numerator: str, denominator: str) -> Column:
    """Return ``scale * numerator / denominator``, or null unless the denominator is positive."""
    return F.when(F.col(denominator) > 0, scale * F.col(numerator) / F.col(denominator))
