"""Machine learning jobs on the map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placegrid.operators import category_model, town_models
from placegrid.operators.key_rules import mine_association_rules
from placegrid.operators.nodes import find_pois
from placegrid.plans import inputs
from placegrid.runtime import new_job_dir, materialize
from placegrid.sources.stores import read_store, write_folders


def predict_poi_category(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions of each POI's category from its other tags, and save the models."""
    path = output or new_job_dir(spark, "category-models")
    examples = materialize(
        category_model.extract_features(find_pois(inputs.nodes(spark, tables)))
    )
    models = category_model.train_fold_models(examples)
    write_folders(models, path, ["fold"])
    return category_model.predict_categories(
        examples, read_store(spark, path, models.schema)
    )


def town_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Group towns into four clusters by POI category distribution."""
    return town_models.profile_towns(inputs.town_counts(spark, tables))


def expected_town_pois(spark: SparkSession, tables: str) -> DataFrame:
    """Find poorly mapped towns by comparing actual POI counts with those predicted from town size."""
    return town_models.expected_pois(inputs.town_counts(spark, tables))


def tag_key_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Mine association rules between tag keys in each category, for suggesting a POI's missing tags."""
    return mine_association_rules(find_pois(inputs.nodes(spark, tables)))
