"""Models over the table of POI counts per town: kinds of towns, and how many POIs a town should have."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.numbers import NUM_FOLDS, assign_fold
from placegrid.runtime import materialize
from placegrid.vocabulary import CATEGORIES

_TOWNS_PER_TASK = 250_000
_RIDGE_PENALTY = 1e-3
_MIN_AREA_KM2 = 0.01


def profile_towns(
    towns: DataFrame,
    groups: int = 4,
    min_pois: int = 5,
    starts: int = 3,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Group towns by their mix of categories with k-means; ``profile`` numbers the groups by smallest ``town_id``.

    The best of several seeded starts is kept. Seeding depends on how rows are laid out, so the layout is made to
    depend only on the rows themselves, and the same input gives the same groups on any cluster.
    """
    shares = [(F.col(name) / F.col("pois")).alias(name) for name in categories]
    mixes = materialize(
        towns.where(F.col("pois") >= min_pois).select("town_id", "pois", *shares)
    )
    count = mixes.count()
    if count == 0:
        return mixes.select("town_id", "pois", F.lit(0).alias("profile"))

    laid_out = mixes.repartition(
        max(groups, math.ceil(count / _TOWNS_PER_TASK)), "town_id"
    )
    assembler = VectorAssembler(inputCols=list(categories), outputCol="features")
    features = materialize(
        assembler.transform(laid_out.sortWithinPartitions("town_id")).drop(*categories)
    )
    fitted = (
        KMeans(k=groups, seed=seed, maxIter=50, tol=1e-3).fit(features)
        for seed in range(starts)
    )
    grouped = min(
        fitted, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(features)
    firsts = (
        grouped.groupBy("prediction")
        .agg(F.min("town_id").alias("first_town"))
        .orderBy("first_town")
    )
    place = F.array_position(
        F.lit([row.prediction for row in firsts.collect()]), F.col("prediction")
    )
    return grouped.select("town_id", "pois", (place - 1).cast("int").alias("profile"))


def _size_features() -> list[Column]:
    return [
        F.lit(1.0),
        F.ln("population"),
        F.ln(F.greatest("area_km2", F.lit(_MIN_AREA_KM2))),
    ]


def _fit_fold_regressions(towns: DataFrame) -> list[list[float]]:
    """Least squares of ``ln(1 + pois)`` on the size terms, once per left-out fold, from one pass of sums.

    The sums are decimal, so they do not depend on the order of the rows.
    """
    terms = [*_size_features(), F.log1p("pois")]
    products = (
        F.sum((a * b).cast("decimal(20,9)"))
        for a, b in itertools.product(terms[:-1], terms)
    )
    moments = np.zeros((NUM_FOLDS, len(terms) - 1, len(terms)))
    for fold, *sums in towns.groupBy("fold").agg(*products).collect():
        moments[fold] = np.array(sums, dtype=float).reshape(moments.shape[1:])
    training = (
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
    )
    return [
        np.linalg.solve(
            sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(sums)), sums[:, -1]
        ).tolist()
        for sums in training
    ]


def expected_pois(towns: DataFrame, min_expected: float = 5.0) -> DataFrame:
    """Per inhabited town, the POIs expected from its population and area, and whether it has under half of them.

    Each town is assessed by a model that has not seen its ``fold``.
    """
    inhabited = towns.where(F.col("population") > 0)
    towns = materialize(
        inhabited.select(
            "town_id", assign_fold("town_id"), "pois", "population", "area_km2"
        )
    )
    slopes = F.array(*map(F.lit, _fit_fold_regressions(towns)))[F.col("fold")]
    logarithm = sum(slopes[at] * term for at, term in enumerate(_size_features()))
    expected = F.expm1(
        F.least(F.greatest(logarithm, F.lit(0.0)), F.lit(math.log(2**63)))
    )
    return towns.select(
        "town_id", "fold", "pois", expected.alias("expected_pois")
    ).withColumn(
        "under_mapped",
        (F.col("expected_pois") >= min_expected)
        & (F.col("pois") < F.col("expected_pois") / 2),
    )
