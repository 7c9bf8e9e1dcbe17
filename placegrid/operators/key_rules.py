"""Mine association rules between POI tag keys with the Apriori algorithm (Agrawal and Srikant, 1994).

POIs with the same frequent keys are collapsed into one weighted basket, and only frequent itemsets are extended,
so the cost of a POI with hundreds of tags depends only on its frequent keys.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.tags import tag_keys
from placegrid.runtime import with_join_hint, materialize, size_in_bytes


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each basket key that sorts after its last key."""
    return itemsets.select("*", F.posexplode("later_keys").alias("at", "key")).select(
        "condition",
        "weight",
        F.concat("keys", F.array("key")).alias("keys"),
        F.slice("later_keys", F.col("at") + 2, F.size("later_keys")).alias(
            "later_keys"
        ),
    )


def _filter_frequent(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    return itemsets.join(
        with_join_hint(frequent, size_in_bytes(frequent)), ["condition", "keys"], "semi"
    )


def _find_frequent_itemsets(
    pois: DataFrame, max_size: int, min_pois: int, support_divisor: int
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` sorted ``keys`` per ``condition``, with their ``support``."""
    category_counts = F.broadcast(
        materialize(pois.groupBy("condition").agg(F.count("*").alias("pois")))
    )
    has_min_support = (F.col("support") >= min_pois) & (
        F.col("support") * support_divisor >= F.col("pois")
    )

    def count_and_prune(itemsets: DataFrame) -> DataFrame:
        support_counts = itemsets.groupBy("condition", "keys").agg(
            F.sum("weight").alias("support")
        )
        return materialize(
            support_counts.join(category_counts, "condition").where(has_min_support)
        )

    singletons = pois.withColumn("key", F.explode("keys")).withColumns(
        {"keys": F.array("key"), "weight": F.lit(1)}
    )
    levels = [count_and_prune(singletons)]
    baskets = materialize(
        _filter_frequent(singletons, levels[0])
        .groupBy("id", "condition")
        .agg(F.sort_array(F.collect_list("key")).alias("later_keys"))
        .groupBy("condition", "later_keys")
        .agg(F.count("*").alias("weight"))
    )
    candidates = _extend_itemsets(
        baskets.withColumn("keys", F.array().cast("array<string>"))
    )
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(
            candidates if size == 2 else _filter_frequent(candidates, levels[-1])
        )
        levels.append(count_and_prune(candidates))
    return functools.reduce(DataFrame.unionByName, levels)


def mine_association_rules(
    pois: DataFrame,
    max_antecedents: int = 3,
    min_pois: int = 20,
    support_divisor: int = 50,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules with up to ``max_antecedents`` antecedent keys and one consequent key, within each category.

    A rule's keys must co-occur on at least ``min_pois`` POIs and ``1 / support_divisor`` of the category's POIs.
    """
    key_set = F.sort_array(F.array_distinct(F.array_compact(tag_keys())))
    key_sets = materialize(
        pois.select("id", "condition", key_set.alias("keys")).distinct()
    )
    itemsets = _find_frequent_itemsets(
        key_sets, max_antecedents + 1, min_pois, support_divisor
    )
    antecedents = itemsets.select(
        "condition",
        F.col("keys").alias("given"),
        F.col("support").alias("given_support"),
    )
    consequents = itemsets.where(F.size("keys") == 1).select(
        "condition",
        F.col("keys")[0].alias("suggested_key"),
        (F.col("support") / F.col("pois")).alias("key_share"),
    )
    confidence = F.col("support") / F.col("given_support")
    return (
        itemsets.withColumn("suggested_key", F.explode("keys"))
        .withColumn("given", F.array_remove("keys", F.col("suggested_key")))
        .join(antecedents, ["condition", "given"])
        .join(consequents, ["condition", "suggested_key"])
        .where(confidence >= min_confidence)
        .select(
            "condition",
            F.array_join("given", "|").alias("given_keys"),
            "suggested_key",
            "support",
            confidence.alias("confidence"),
            (confidence / F.col("key_share")).alias("lift"),
        )
    )
