"""All pages in these tests are synthetic."""

import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placegrid.llm.boosting import fit_boosted_trees
from placegrid.llm.dom import parse_pages
from placegrid.llm.extraction import (
    select_best_subtrees,
    default_extractor,
    extract,
    main_text,
)
from placegrid.llm.jobs import extract_main_text
from placegrid.llm.page_examples import generate_pages
from tests.llm.corpus import prose
from tests.support import row_multiset

TITLE = prose(5, 0)
BODY = [prose(count, count) for count in (60, 45, 3, 80)]
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in BODY)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "News", "Sport", "About us")
)
COMMENTS_HTML = "".join(
    f'<div class="{{0}}"><b>reader{n}</b><p>{prose(70, n)}</p></div>'
    for n in range(10, 15)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{COMMENTS_HTML.format('one')}</section></main><aside><p>{prose(90, 1)}</p></aside>"
    f"<footer>{prose(30, 2)}</footer>",
    "named boxes": f'<div id="cookieBar">{prose(25, 1)}</div><ul class="menu">{NAV_LINKS_HTML}</ul><div class="post">{ARTICLE_HTML}'
    f'</div><div class="sidebar">{prose(50, 2)}</div>{COMMENTS_HTML.format("comment")}<div id="footer">{prose(9, 4)}</div>',
    "nameless boxes": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML.format('x7')}</div></div>"
    f"<div>&copy; {prose(12, 2)}</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>&copy; {prose(8, 1)}</table>",
    "interrupted": "<form><article>"
    + ARTICLE_HTML.replace("</p>", f'</p><div class="ad">{prose(40, 1)}</div>', 2)
    + f"<form><p>{prose(12, 2)}</p><input></form><div class=comments>{COMMENTS_HTML.format('c')}</div></article></form>",
    "bare": ARTICLE_HTML,
}


def extract_text_blocks(page):
    return [text for text in parse_pages([page]).text if text]


def test_strips_markup_and_decodes_html_entities():
    page = (
        '<title>t</title><script>x="</p>"</script><![odd]><!-- <p>no</p> --><p>a<b>b</b>\n &amp;lt; &#233;<br>c'
        '<p hidden>d<p>e<span style="display: none">f<span>g</span></span>h<ul><li>i<li>j&nbsp;k</ul>l'
    )
    assert extract_text_blocks(page) == ["ab &lt; é c", "eh", "i", "j k", "l"]


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div hidden>",
                "</div>",
                "<li>",
                "<svg/>",
                "<![",
                "&#",
                *"<>x",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = parse_pages(["".join(fragments)] * 2)
    nodes = np.arange(len(forest.end))
    assert (forest.depth == 0).sum() == 2
    assert (
        (forest.parent <= nodes)
        & (nodes < forest.end)
        & (forest.end <= forest.end[forest.parent])
    ).all()


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).integers(6, size=(4, 4000)).astype(np.float32)
    labels = (features[0] > 1) ^ (features[1] > 3) ^ (features[2] == 2)
    model = fit_boosted_trees(features[:, :3000].copy(), labels[:3000], trees=20)
    assert ((model.log_odds(features[:, 3000:].copy()) > 0) == labels[3000:]).all()


@pytest.mark.parametrize("seed", range(10))
def test_subtree_selection_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    parent = np.array([0, *(rng.integers(node) for node in range(1, 8))])
    log_odds = rng.normal(size=8)
    masks = map(np.array, itertools.product([False, True], repeat=8))
    best_mask = max(
        (mask for mask in masks if (mask <= mask[parent]).all()),
        key=lambda mask: log_odds @ mask,
    )
    assert select_best_subtrees(parent, log_odds).tolist() == best_mask.tolist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_handwritten_layouts(layout):
    assert extract([LAYOUTS[layout]], default_extractor()) == [" ".join([TITLE, *BODY])]


def test_extraction_has_high_word_overlap_on_held_out_pages():
    pages = generate_pages(300, seed=11)
    texts = extract([page for page, _ in pages], default_extractor())
    word_counts = [
        (Counter(text.split()), Counter(expected.split()))
        for text, (_, expected) in zip(texts, pages)
    ]
    assert sum((a & b).total() for a, b in word_counts) >= 0.96 * sum(
        (a | b).total() for a, b in word_counts
    )


def test_main_text_handles_edge_case_pages(spark):
    long_text = prose(100_000, 1)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><script>{BODY[0]}", ""),
        ("<div>" * 20_000 + ARTICLE_HTML, " ".join([TITLE, *BODY])),
        ("<article><p>" + long_text.replace(". ", ".<p>"), long_text),
        *[(f"<article><p>{BODY[0]} &#{'9' * 5000};", f"{BODY[0]} \ufffd")] * 2,
    ]
    pages_df = spark.createDataFrame(cases, "html string, text string")
    assert row_multiset(
        pages_df.select(main_text(default_extractor()) == pages_df.text)
    ) == {(True,): len(cases)}
    assert (
        pages_df.where("text = 'none'").select(main_text(default_extractor())).collect()
        == []
    )


def test_extracts_articles_from_sample_data(spark, tables):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    expected = Counter(
        (
            row.page_id,
            row.url,
            extract_article_text(row.html),
            len(extract_article_text(row.html)),
        )
        for row in pages
    )
    assert row_multiset(extract_main_text(spark, tables)) == expected
