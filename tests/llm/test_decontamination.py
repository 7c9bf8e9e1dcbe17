import re
import unicodedata
from collections import Counter

import pytest

from placegrid.llm.decontamination import drop_contaminated, with_benchmark_matches
from placegrid.llm.jobs import find_benchmark_leaks
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, prose, words
from tests.support import row_multiset, explain_plan


def make_items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force_matches(rows, items):
    def shingle_set(text, width):
        normalized = unicodedata.normalize("NFKD", text or "").lower()
        tokens = re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", normalized)
        width = width or min(5, len(tokens))
        return width, set(zip(*(tokens[i:] for i in range(width))))

    item_shingles = [
        (item_id, *shingle_set(text, None)) for item_id, text in set(items)
    ]
    matches = Counter()
    for doc_id, text in rows:
        doc_shingles = dict(
            shingle_set(text, width)
            for width in {width for _, width, _ in item_shingles if width}
        )
        for item_id, width, shingles in item_shingles:
            if shingles and 2 * len(shingles & doc_shingles[width]) >= len(shingles):
                matches[
                    doc_id, item_id, len(shingles & doc_shingles[width]), len(shingles)
                ] += 1
    return matches


@pytest.mark.parametrize("index_bytes", [2**26, 15_000])
def test_benchmark_matches_agree_with_brute_force(spark, index_bytes):
    item_words = [
        words(size, 50 + size) for size in (1, 3, 5, 6, 12, 20, 21, 44, 130, 600)
    ]
    items = [(item_id, " ".join(item)) for item_id, item in enumerate(item_words)]
    items += [items[5], (None, "Ünïcödé wörds 文字"), (20, None), (21, "?!")]
    rows = list(EDGE_CASE_DOCUMENTS)
    for item_id, item in enumerate(item_words):
        half = len(item) // 2
        variants = [
            " ".join(item),
            "!! ".join(item).upper(),
            " ".join(item[: half + 2]),
            " ".join(item[: half + 1]),
            f" {prose(70, 1)} ".join(
                " ".join(item[i : i + 9]) for i in range(0, len(item), 9)
            ),
        ]
        rows += [
            (10 * item_id + n, f"{prose(7**n, n)} ({variant}) {prose(900, item_id)}")
            for n, variant in enumerate(variants)
        ]
    docs_df = make_documents(spark, rows, "matches")
    matches_df = with_benchmark_matches(
        docs_df, make_items(spark, items), index_bytes=index_bytes
    )
    expected = brute_force_matches(rows, items)
    assert (
        len(expected) > 30
        and row_multiset(matches_df.selectExpr("doc_id", "inline(matches)")) == expected
    )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    rows = [
        (1, "before " + prose(30, 1)),
        (1, prose(30, 2)),
        (None, prose(30, 1)),
        (2, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'mine' AS matches"
    )
    clean_df = drop_contaminated(docs_df, make_items(spark, [(7, prose(30, 1))]))
    assert row_multiset(clean_df) == {
        (1, prose(30, 2), "mine"): 1,
        (2, None, "mine"): 1,
    }
    assert "Exchange" not in explain_plan(clean_df)


def test_empty_tables_produce_no_matches(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a text")]), make_items(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents(spark, []), make_items(spark, [(1, "a text")])
        ).count()
        == 0
    )


def test_sample_data_leaks_match_brute_force(spark, tables):
    rows, items = (
        spark.read.parquet(f"{tables}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        match[:2] for match in brute_force_matches([row[:2] for row in rows], items)
    }
    leaks = find_benchmark_leaks(spark, tables).where("contaminated").collect()
    assert (
        expected
        and {
            (row.doc_id, int(item)) for row in leaks for item in row["items"].split(",")
        }
        == expected
    )
