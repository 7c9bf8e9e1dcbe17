from collections import Counter

from pyspark.sql import functions as F

from placegrid.llm.bloom_cascade import build_cascade
from placegrid.llm.jobs import SITE_RULES, filter_urls
from placegrid.llm.plain_sql import URL_VERDICTS_SQL
from placegrid.llm.url_filter import find_hosts_by_keywords, with_url_verdicts
from tests.support import assert_same_rows, row_multiset, explain_plan, run_duckdb_query

RULE_COLUMNS = "verdict string, host string, path string"
# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/x?a=/b",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
    ("http://m.bad.com/fr/", "m.bad.com", "/fr/", "com/fr/", "allow"),
    ("http://m.bad.com/it/", "m.bad.com", "/it/", None, "block"),
    ("http://m.bad.com/it/", "m.bad.com", "/it/", None, "block"),
    ("http://tie.net/", "tie.net", "/", "tie.net", "block"),
    (
        "http://" + "a." * 50_000 + "com/de/",
        "a." * 50_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    members_df = spark.range(0, 90_000, 30).selectExpr("concat('key', id) AS key")
    cascade = build_cascade(members_df, universe_df)
    assert (
        len(cascade.levels) >= 3
        and 64 * sum(level.words for level in cascade.levels) < 16 * 3000
    )
    assert (
        universe_df.where(
            cascade.lists(F.col("key")) != (F.col("id") % 30 == 0)
        ).count()
        == 0
    )
    assert members_df.where(~cascade.lists(F.col("key"))).count() == 0


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark, either_plan):
    edge_case_rules = [
        ("allow", "tie.net", None),
        ("block", "TIE.net", ""),
        ("block", None, ""),
        (None, "org", "/e"),
    ]
    rules_df = spark.createDataFrame(
        [*SITE_RULES, *SITE_RULES, *edge_case_rules], RULE_COLUMNS
    )
    blocklist_df = spark.createDataFrame([("bad.com",), (None,), ("",)], "host string")
    colliding_columns = dict.fromkeys(
        ["host", "fitting", "key", "entry"], F.lit("mine")
    )
    pages_df = spark.createDataFrame(
        [case[:1] for case in CASES], "url string"
    ).withColumns(colliding_columns)
    verdicts_df = with_url_verdicts(pages_df, rules_df, blocklist_df)
    assert row_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict", "fitting"
    ) == Counter((*c, "mine") for c in CASES)


def test_empty_tables_allow_all_urls(spark):
    pages_df = spark.createDataFrame([("http://roads.com/",)], "url string")
    empty_rules_df = spark.createDataFrame([], RULE_COLUMNS)
    assert row_multiset(
        with_url_verdicts(pages_df, empty_rules_df, find_hosts_by_keywords(pages_df)),
        "verdict",
    ) == {("allow",): 1}
    rules_df = spark.createDataFrame(SITE_RULES, RULE_COLUMNS)
    assert (
        with_url_verdicts(
            pages_df.limit(0), rules_df, find_hosts_by_keywords(pages_df)
        ).collect()
        == []
    )


def test_sample_data_verdicts_match_reference_sql_without_python_udfs_or_joins(
    spark, tables
):
    verdicts_df = filter_urls(spark, tables)
    assert not any(
        term in explain_plan(verdicts_df)
        for term in ("Python", "Arrow", "Join", "Exchange", "html")
    )
    assert_same_rows(verdicts_df.toArrow(), run_duckdb_query(tables, URL_VERDICTS_SQL))
