import random
from collections import Counter

import pytest

from placegrid.operators import category_model, town_models
from placegrid.operators.key_rules import mine_association_rules
from placegrid.operators.nodes import find_pois
from placegrid.vocabulary import CATEGORIES
from tests.rows import IN_ITALY, make_df, node, make_input_table
from tests.support import row_multiset

TOWN_SCHEMA = "town_id long, pois long, population long, area_km2 double"
CATEGORY_MIX_SCHEMA = "town_id long, pois long, bar long, pub long"


def train_and_predict(spark, rows):
    examples = category_model.extract_features(
        find_pois(make_input_table(spark, "nodes", rows))
    )
    return category_model.predict_categories(
        examples, category_model.train_fold_models(examples)
    )


def test_predictions_have_no_label_or_fold_leakage(spark):
    rng = random.Random(1)
    labels = [rng.choice(CATEGORIES) for _ in range(200)]
    # Each name is shared by three nodes in the same fold, so only a model trained on that fold could learn it.
    rows = [
        node(i, IN_ITALY, f"amenity={labels[i % 200]}", f"name=Place{i % 200}")
        for i in range(600)
    ]
    actual = row_multiset(
        train_and_predict(spark, rows), "id", "condition", "predicted", "confidence"
    )
    assert sum(
        condition == predicted for _, condition, predicted, _ in actual
    ) < 0.25 * len(rows)
    assert actual == row_multiset(
        train_and_predict(spark, rows[::-1]),
        "id",
        "condition",
        "predicted",
        "confidence",
    )


def test_featureless_poi_gets_majority_class_or_null_without_training_folds(spark):
    single_fold = [node(0, IN_ITALY, "amenity=bar"), node(5, IN_ITALY, "amenity=bar")]
    assert row_multiset(
        train_and_predict(spark, single_fold), "predicted", "confidence"
    ) == Counter({(None, None): 2})
    with_other_fold = train_and_predict(
        spark, [*single_fold, node(-1, IN_ITALY, "amenity=pub")]
    )
    assert row_multiset(with_other_fold, "fold", "predicted") == Counter(
        [(0, "pub"), (0, "pub"), (4, "bar")]
    )


def test_town_profiles_handle_fewer_distinct_vectors_than_clusters(spark):
    towns = make_df(
        spark,
        CATEGORY_MIX_SCHEMA,
        [(4, 10, 5, 5), (3, 6, 6, 0), (9, 20, 10, 10), (1, 4, 4, 0)],
    )
    actual = town_models.profile_towns(towns, starts=1, categories=["bar", "pub"])
    assert row_multiset(actual, "town_id", "profile") == Counter(
        [(3, 0), (4, 1), (9, 1)]
    )
    assert town_models.profile_towns(
        towns.limit(0), categories=["bar", "pub"]
    ).isEmpty()


def test_town_far_below_expected_pois_is_under_mapped(spark):
    rows = [(i, i - 1, 100 * i, 0.0) for i in range(2, 40)] + [(50, 3, 5000, 0.0)]
    actual = town_models.expected_pois(make_df(spark, TOWN_SCHEMA, rows))
    [flagged] = actual.where("under_mapped").collect()
    assert (flagged.town_id, flagged.expected_pois) == (50, pytest.approx(49, rel=0.01))


def test_expected_pois_is_zero_without_training_folds(spark):
    actual = town_models.expected_pois(
        make_df(
            spark, TOWN_SCHEMA, [(5, 9, 100, 1.0), (6, 9, None, 1.0), (7, 9, 0, 1.0)]
        )
    )
    assert row_multiset(actual) == Counter([(5, 0, 9, 0.0, False)])


def test_association_rules_require_min_support_and_confidence(spark):
    extra_tags = (
        [("a=1", "b=1", "b=2")] * 20
        + [("a=1",)] * 21
        + [tuple(f"rare{i}=1" for i in range(300))] * 19
    )
    rows = [
        node(i, IN_ITALY, "amenity=bar", *tags) for i, tags in enumerate(extra_tags)
    ]
    pois = find_pois(make_input_table(spark, "nodes", rows))
    rules = {
        (row.given_keys, row.suggested_key): row[3:]
        for row in mine_association_rules(pois).collect()
    }
    antecedents = {"amenity": ["a", "b", "a|b"], "a": ["amenity", "b", "amenity|b"]}
    assert set(rules) == {
        (keys, consequent)
        for consequent in antecedents
        for keys in antecedents[consequent]
    }
    assert rules["b", "a"] == pytest.approx((20, 1.0, 60 / 41))
