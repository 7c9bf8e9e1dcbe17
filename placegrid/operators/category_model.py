"""Naive Bayes classifier that predicts a POI's category from its name and other tags.

The model is a table of counts, so vocabulary size is unlimited and a single aggregation trains the models for all
folds. Weights are stored as fixed-point integers (millionths), so their sums and the resulting predictions do not
depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.names import clean_name
from placegrid.functions.numbers import NUM_FOLDS, assign_fold
from placegrid.functions.tags import decode_tags
from placegrid.runtime import prepare_lookup_table, materialize
from placegrid.vocabulary import CATEGORIES

_PRIOR_FEATURE = "prior"
_PSEUDO_COUNT = 2.0
_WEIGHT_SCALE = 1e6


def extract_features(
    pois: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each distinct node's ``fold`` and features (``clues``): keys, tags and name tokens, excluding category tags."""

    def extract_tag_features(tag: Column) -> Column:
        word_features = F.transform(
            F.split(clean_name(tag["value"]), " "),
            lambda word: F.concat(F.lit("word "), word),
        )
        key_value_feature = F.array(
            F.concat(F.lit("tag "), tag["key"], F.lit("="), tag["value"])
        )
        value_features = F.when(
            (tag["key"] == "name") & (F.trim(tag["value"]) != ""), word_features
        ).otherwise(key_value_feature)
        return F.array_prepend(value_features, F.concat(F.lit("key "), tag["key"]))

    non_label_tags = F.filter(
        decode_tags(),
        lambda tag: tag["value"].isNull() | ~tag["value"].isin(*categories),
    )
    tag_features = F.coalesce(
        F.array_compact(F.flatten(F.transform(non_label_tags, extract_tag_features))),
        F.array(),
    )
    features = F.array_distinct(F.array_prepend(tag_features, _PRIOR_FEATURE))
    return pois.select(
        "id", assign_fold("id"), "condition", features.alias("clues")
    ).distinct()


def train_fold_models(
    examples: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute one weight per category for each ``fold`` and feature (``clue``), training only on the other folds.

    A weight is ``log(P(category | feature) / P(category))``, smoothed toward zero for rare features. The prior
    feature, which every node has, stores the log class priors.
    """
    is_prior = F.col("clue") == _PRIOR_FEATURE
    feature_count = F.col("seen")
    fold_counts = (
        examples.select("fold", "condition", F.explode("clues").alias("clue"))
        .groupBy("clue", F.col("fold").alias("own_fold"))
        .agg(
            *(F.count_if(F.col("condition") == name).alias(name) for name in categories)
        )
    )
    training_counts = materialize(
        fold_counts.withColumn(
            "fold", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)))
        )
        .where(F.col("fold") != F.col("own_fold"))
        .groupBy("fold", "clue")
        .agg(*(F.sum(name).alias(name) for name in categories))
        .withColumn("seen", sum(map(F.col, categories)))
        .where((feature_count > 1) | is_prior)
    )
    priors = F.struct(
        *(
            ((F.col(name) + 1) / (feature_count + len(categories))).alias(name)
            for name in categories
        )
    )
    fold_priors = training_counts.where(is_prior).select("fold", priors.alias("share"))

    def compute_weight(name: str) -> Column:
        prior = F.col("share")[name]
        posterior = (F.col(name) + _PSEUDO_COUNT * prior) / (
            feature_count + _PSEUDO_COUNT
        )
        return F.round(
            F.ln(F.when(is_prior, prior).otherwise(posterior / prior)) * _WEIGHT_SCALE
        ).cast("long")

    counts_with_priors = training_counts.join(F.broadcast(fold_priors), "fold")
    return counts_with_priors.select(
        "fold", "clue", *(compute_weight(name).alias(name) for name in categories)
    )


def predict_categories(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Score each example with its fold's model, adding the ``predicted`` category and its ``confidence``."""
    categories = models.drop("fold", "clue").columns
    scores = F.col("scores")
    max_score = F.array_max("scores")
    softmax_denominator = sum(
        F.exp((scores[i] - max_score) / _WEIGHT_SCALE) for i in range(len(categories))
    )
    return (
        examples.withColumn("clue", F.explode("clues"))
        .drop("clues")
        .join(prepare_lookup_table(models), ["fold", "clue"], "left")
        .groupBy("id", "fold", "condition")
        .agg(F.array(*map(F.sum, categories)).alias("scores"))
        .withColumns(
            {
                "predicted": F.try_element_at(
                    F.lit(categories), F.array_position(scores, max_score).cast("int")
                ),
                "confidence": 1 / softmax_denominator,
            }
        )
        .drop("scores")
    )
