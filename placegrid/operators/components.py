"""Connected components of an edge list, computed by iterative graph contraction.

Each iteration ranks the nodes randomly, computes local components within each task, and merges each node into the
lowest-ranked node that any task connected it to. Edges that still connect different nodes carry over to the next
iteration. Each iteration removes a constant fraction of the nodes, so even a long chain needs only a logarithmic
number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegrid.functions.kernels import local_leaders
from placegrid.runtime import (
    with_join_hint,
    materialize,
    delete_intermediates,
    size_in_bytes,
    materialize_as_parquet,
)

LINKS_PER_BATCH = 1_000_000


def _contract_components(links: DataFrame, seed: int) -> DataFrame:
    ranks = {f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    return (
        links.withColumns(ranks)
        .mapInArrow(
            partial(local_leaders, links_at_once=LINKS_PER_BATCH),
            "node long, rank long, leader long",
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    label_mapping = leaders.withColumnsRenamed(
        {"node": "old_label", "leader": "new_label"}
    )
    joined = df.join(label_mapping, F.col(column) == F.col("old_label"), "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the smallest id in its ``component``."""
    links = materialize_as_parquet(
        links.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct()
    )
    contractions = []
    for seed in itertools.count():
        leaders = materialize(_contract_components(links, seed))
        size_bytes = size_in_bytes(leaders)
        contractions.append((leaders, size_bytes))
        relabelled_links = previous_links = links
        for endpoint in "ab":
            relabelled_links = _relabel(
                relabelled_links, endpoint, with_join_hint(leaders, size_bytes)
            )
        links = materialize_as_parquet(
            relabelled_links.where(F.col("a") != F.col("b")).distinct()
        )
        delete_intermediates(previous_links)
        if links.isEmpty():
            break
    delete_intermediates(links)

    labels, size_bytes = contractions.pop()
    for leaders, next_size_bytes in reversed(contractions):
        labels = materialize(
            _relabel(leaders, "leader", with_join_hint(labels, size_bytes))
        )
        size_bytes = next_size_bytes
    component_ids = materialize(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return labels.join(with_join_hint(component_ids, size_bytes), "leader").select(
        "node", "component"
    )
