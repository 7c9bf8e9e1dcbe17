"""Near-duplicate detection using b-bit MinHash LSH, with exact verification on the full shingle sets.

A bucket's pairs are never materialised. Identical shingle sets are deduplicated first. Bucket members are then
partitioned into bounded-size tiles, and each tile is screened by signature. Only the resulting candidate clusters are
joined to their texts for verification, which returns a spanning forest of confirmed matches.

The first pass compares each document within one random block of each of its two largest buckets. This takes linear
time and connects large duplicate groups. The second pass runs the remaining comparisons: those that involve a
document outside its bucket's largest component.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.llm.batches import map_batches, apply_text_kernel, sanitize_text
from placegrid.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashScheme,
    screen_tiles,
    verify_clusters,
)
from placegrid.operators.components import connected_components
from placegrid.operators.ordering import top_n_per_key
from placegrid.runtime import (
    prepare_lookup_table,
    materialize,
    delete_intermediates,
    materialize_as_parquet,
)

BLOCK_LOAD = 256
SHINGLES_PER_LOAD = 4096


def _member_key() -> Column:
    """Return a deterministic row key that distinguishes different texts with the same ``doc_id``."""
    return F.xxhash64("doc_id", "text").alias("member")


def _num_blocks(load: Column) -> Column:
    return F.ceil(load / BLOCK_LOAD)


def _random_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("member", "bucket"), num_blocks)


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each member's ``load`` and the bucket's ``total`` load."""
    load = F.ceil(F.col("n_shingles") / SHINGLES_PER_LOAD).alias("load")
    members = sketches.select("member", load, F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("load").alias("total")
    )
    return members.join(
        prepare_lookup_table(bucket_stats.where(F.col("members") > 1).drop("members")),
        "bucket",
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    largest_buckets = top_n_per_key(
        members, ["member"], [F.desc("total"), "bucket"], count=2
    )
    return largest_buckets.select(
        "member",
        F.xxhash64("bucket", _random_block(_num_blocks(F.col("total")))).alias("tile"),
    )


def _assign_remaining_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign two-block tiles so that every pair of bucket members from different components shares a tile."""
    labelled = members.join(candidates.select("member", "component"), "member")
    bucket_stats = (
        labelled.groupBy("bucket", "total", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket", "total")
        .agg(
            F.max(F.struct("load", "component")).alias("largest"),
            F.count("*").alias("components"),
        )
    )
    unresolved_buckets = bucket_stats.where(F.col("components") > 1).select(
        "bucket",
        F.col("largest.component").alias("largest"),
        _num_blocks(F.col("largest.load")).alias("inner"),
        _num_blocks(F.greatest(F.col("total") - F.col("largest.load"), F.lit(1))).alias(
            "outer"
        ),
    )
    in_largest = F.col("component") == F.col("largest")
    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    block_pairs = labelled.join(
        prepare_lookup_table(unresolved_buckets), "bucket"
    ).select(
        "member",
        "bucket",
        F.when(in_largest, outer_blocks + _random_block(inner_blocks))
        .otherwise(_random_block(outer_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.where(F.col("block") != F.col("partner")).select(
        "member", tile.alias("tile")
    )


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    signatures = (
        tiles.join(candidates.drop("text"), "member")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    clusters = map_batches(
        signatures, partial(screen_tiles, scheme=scheme), "cluster long, member long"
    ).distinct()
    texts = (
        clusters.join(candidates, "member")
        .repartition("cluster")
        .sortWithinPartitions("cluster", "member")
    )
    return map_batches(texts, partial(verify_clusters, scheme=scheme), "a long, b long")


def _with_component(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    component_lookup = components.select(
        F.col("node").alias("doc_id"), F.col("component").alias(output_col)
    )
    return df.join(component_lookup, "doc_id", "left").withColumn(
        output_col, F.coalesce(output_col, "doc_id")
    )


def find_near_duplicate_groups(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    A text shorter than the shingle size counts as one shingle. Null texts and texts without words have no shingles and
    never match. Rows with the same id are treated as one document, which can match on any of its texts. Rows with a
    null id never match and are always kept. Other input columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketched = documents.select(
        "doc_id",
        _member_key(),
        apply_text_kernel(scheme.sketch, SKETCH_SCHEMA).alias("sketch"),
    )
    sketches = materialize_as_parquet(sketched.select("doc_id", "member", "sketch.*"))
    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    canonical_row = F.min_by(F.struct(*valid_sketches.columns), "doc_id").alias("first")
    by_fingerprint = valid_sketches.groupBy("fingerprint").agg(
        canonical_row, F.count("*").alias("copies")
    )
    unique_sketches = materialize_as_parquet(by_fingerprint.select("first.*", "copies"))
    members = materialize_as_parquet(_bucket_members(unique_sketches))

    candidate_sketches = unique_sketches.select(
        "member", "doc_id", "n_shingles", "signature"
    ).join(members, "member", "semi")
    texts = documents.select("doc_id", _member_key(), sanitize_text().alias("text"))
    candidates = materialize_as_parquet(
        texts.join(prepare_lookup_table(candidate_sketches), ["member", "doc_id"])
    )
    initial_candidates = candidates.withColumnRenamed("doc_id", "component")
    first_pass_components = materialize(
        connected_components(
            _verify_candidate_pairs(
                _assign_initial_tiles(members), initial_candidates, scheme
            )
        )
    )
    labelled_candidates = _with_component(
        candidates, prepare_lookup_table(first_pass_components), "component"
    ).drop("doc_id")
    remaining_edges = _verify_candidate_pairs(
        _assign_remaining_tiles(members, labelled_candidates),
        labelled_candidates,
        scheme,
    )

    duplicate_fingerprints = unique_sketches.where(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    exact_match_edges = valid_sketches.join(
        duplicate_fingerprints, "fingerprint"
    ).select("doc_id", "original")
    components = connected_components(
        remaining_edges.union(first_pass_components).union(exact_match_edges)
    )
    delete_intermediates(unique_sketches, members, candidates)
    result = _with_component(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns and deduplicating its rows."""
    groups = find_near_duplicate_groups(documents, scheme).where(
        F.col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    unaffected_docs = documents.join(
        prepare_lookup_table(affected_ids), "doc_id", "anti"
    ).to(documents.schema)
    repeated_ids = affected_ids.where("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    deduplicated_docs = documents.join(
        prepare_lookup_table(repeated_ids), "doc_id", "semi"
    ).dropDuplicates(["doc_id", "text"])
    return unaffected_docs.unionByName(deduplicated_docs)
