"""URL-based allow/block filtering, using only Spark SQL expressions and no join on the pages.

Rules and blocklist entries are converted to lookup keys. Each URL yields one candidate key per rule shape (number of
host labels and path length). A Bloom filter cascade built over the keys of all URLs gives an exact membership test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegrid.functions.arrays import bind
from placegrid.llm.batches import sanitize_text
from placegrid.llm.bloom_cascade import build_cascade
from placegrid.runtime import (
    prepare_lookup_table,
    materialize,
    unique_column_name,
    with_column_once,
)

# Hostname keywords that indicate gambling, adult, drug-selling, spam and tracking sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCKLIST = "blocklist"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host() -> Column:
    """Extract the ASCII-lowercased host from ``url``, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 1))


def url_path() -> Column:
    """Extract the path from ``url``: everything after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(sanitize_text("url"), _URL_PATTERN, 2)


def find_hosts_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build a blocklist of each distinct ``host`` in ``pages`` that contains one of ``keywords`` as a whole word."""
    hosts = pages.select(url_host().alias("host"))
    return hosts.where(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    ).distinct()


def _entry_key(entry: Column) -> Column:
    return F.concat_ws("#", entry["kind"], entry["host"], entry["path"])


def _build_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host")).alias("host")
    rule_entries = rules.where(F.col("verdict").isin("allow", "block")).select(
        F.col("verdict").alias("kind"),
        host,
        F.coalesce("path", F.lit("")).alias("path"),
    )
    return rule_entries.union(
        blocklist.select(F.lit(_BLOCKLIST), host, F.lit(""))
    ).where(F.col("host") != "")


def _candidate_entries(entries: DataFrame) -> Column:
    """Build the candidate entries that would match the row's ``url``, one per distinct shape in ``entries``."""
    shape = F.struct(
        "kind",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("chars"),
    )
    shapes_json = entries.agg(F.to_json(F.collect_set(shape))).first()[0]
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<kind:string,labels:int,chars:int>>"
    )

    def truncate_to_shapes(url: Column) -> Column:
        return F.transform(
            shapes,
            lambda shape: F.struct(
                shape["kind"].alias("kind"),
                F.call_function(
                    "substring_index", url["host"], F.lit("."), -shape["labels"]
                ).alias("host"),
                F.left(url["path"], shape["chars"]).alias("path"),
            ),
        )

    return bind(
        F.struct(url_host().alias("host"), url_path().alias("path")), truncate_to_shapes
    )


def _with_matching_entries(
    pages: DataFrame, entries: DataFrame, output_col: str
) -> DataFrame:
    candidates = _candidate_entries(entries)
    keys = entries.select(_entry_key(F.struct(*entries.columns)).alias("key"))
    probes = pages.select("url", F.explode(candidates).alias("entry")).withColumn(
        "key", _entry_key(F.col("entry"))
    )
    if cascade := build_cascade(keys, probes):
        return with_column_once(
            pages,
            output_col,
            F.filter(candidates, lambda entry: cascade.lists(_entry_key(entry))),
        )
    matches_by_url = (
        probes.join(keys, "key", "semi")
        .groupBy("url")
        .agg(F.collect_set("entry").alias(output_col))
    )
    return pages.join(prepare_lookup_table(matches_by_url), "url", "left")


def _longest_match(entries: Column) -> Column:
    def to_sort_key(entry: Column) -> Column:
        text = F.concat(entry["host"], entry["path"])
        lengths = (
            F.length(text).alias("length"),
            F.length(entry["host"]).alias("host_length"),
        )
        return F.struct(*lengths, entry["kind"].alias("kind"), text.alias("text"))

    return F.array_max(F.transform(entries, to_sort_key))


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule``, the ``verdict`` and the matching blocklist entry ``listed_host``.

    Each rule has a ``host``, a ``path`` and a ``verdict`` (allow or block). It matches URLs on that host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties broken by longer
    host, then block over allow. If no rule matches, a page is blocked if its ``host`` or a parent domain is in
    ``blocklist``, and allowed otherwise.

    A null URL or one without ``://`` has an empty host and path, and is allowed. Entries without a host or a known
    verdict are ignored, and a null path is treated as empty. Duplicate pages are preserved, and existing columns with
    the same names are overwritten. If the cascade exceeds the broadcast limit, this falls back to an equivalent join.
    """
    matches_col = unique_column_name(pages, "fitting")
    pages_with_matches = _with_matching_entries(
        pages, materialize(_build_entries(rules, blocklist).distinct()), matches_col
    )
    rule = _longest_match(
        F.filter(matches_col, lambda entry: entry["kind"] != _BLOCKLIST)
    )
    listed_host = _longest_match(
        F.filter(matches_col, lambda entry: entry["kind"] == _BLOCKLIST)
    )["text"]
    verdict = F.coalesce(
        rule["kind"], F.when(listed_host.isNull(), "allow").otherwise("block")
    )
    output_cols = {
        "host": url_host(),
        "path": url_path(),
        "rule": rule["text"],
        "verdict": verdict,
        "listed_host": listed_host,
    }
    return pages_with_matches.withColumns(output_cols).drop(matches_col)
