"""End-to-end corpus jobs. Each takes a SparkSession and the directory containing the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.llm.decontamination import with_benchmark_matches
from placegrid.llm.extraction import default_extractor, main_text
from placegrid.llm.minhash import MinHashScheme
from placegrid.llm.near_duplicates import find_near_duplicate_groups
from placegrid.llm.packing import tokenize_and_split, pack_pieces
from placegrid.llm.pii import PATTERN_KINDS, fit_pii_model, personal_data_spans
from placegrid.llm.quality_model import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality_model,
)
from placegrid.llm.quality_rules import (
    BASE_COUNTS,
    learn_quality_rules,
    with_rule_verdicts,
)
from placegrid.llm.tables import is_held_out, read_corpus_table, read_training_labels
from placegrid.llm.url_filter import find_hosts_by_keywords, with_url_verdicts

NEAR_DUPLICATE_SCHEME = MinHashScheme(shingle_words=3, percent=85)

# Allow and block rules for the crawl, as (verdict, host, path).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(read_corpus_table(spark, tables_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def fit_corpus_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Fit the quality model with a size bucket as its only metadata, since language and source do not imply quality."""
    size = F.greatest(F.coalesce("n_chars", F.length("text")), F.lit(1))
    documents = read_corpus_table(spark, tables_dir, "documents")
    return fit_quality_model(
        documents,
        read_training_labels(spark, tables_dir),
        metadata=[F.floor(F.log2(size))],
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = fit_corpus_quality_model(spark, tables_dir).score()
    documents = read_corpus_table(spark, tables_dir, "documents")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    verdicts = with_rule_verdicts(
        documents,
        learn_quality_rules(documents, read_training_labels(spark, tables_dir)),
    )
    return verdicts.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "rule")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, tables_dir, "documents"), NEAR_DUPLICATE_SCHEME
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    documents, items = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    containment_scores = F.transform(
        "matches", lambda match: match["shared"] / match["item_shingles"]
    )
    return with_benchmark_matches(documents.select("doc_id", "text"), items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max(containment_scores), F.lit(0.0)).alias("containment"),
        F.size("matches").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("matches.item_id").cast("array<string>")).alias("items"),
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's verdict from the site rules, falling back to a keyword-based host blocklist."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in SITE_RULES)
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    verdicts = with_url_verdicts(pages, rules, find_hosts_by_keywords(pages))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed_host")


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the fixed patterns."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    detections = documents.select(
        "doc_id", personal_data_spans(fit_pii_model(documents)).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    counts = {
        kind: F.size(pattern_spans)
        - F.size(F.array_remove(pattern_spans["kind"], kind))
        for kind in PATTERN_KINDS
    }
    return detections.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    extracted = pages.select(
        "page_id", "url", main_text(default_extractor()).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
