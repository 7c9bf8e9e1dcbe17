"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

The model predicts how likely each node is to contain main text. Decoding then selects the most likely node set that
includes every selected node's parent, so dropping an element also drops its blocks. No shuffle is required.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from placegrid.llm.batches import sizes_to_offsets, apply_text_kernel
from placegrid.llm.boosting import BoostedTrees, fit_boosted_trees
from placegrid.llm.dom import Forest, parse_pages
from placegrid.llm.dom_features import node_features
from placegrid.llm.page_examples import generate_pages

NUM_SYNTHETIC_PAGES = 1500

_CHUNK_BYTES = 2**20


def _label_main_text_nodes(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Label the nodes that contain main text by matching each page's blocks, in order, against its main text."""
    is_main = np.zeros(len(forest.text), bool)
    text_iter = iter(main_texts)
    for node, (depth, text) in enumerate(zip(forest.depth.tolist(), forest.text)):
        if not depth:
            target_text = " ".join(next(text_iter).split()) + " "
            offset = 0
        elif text and target_text.startswith(text + " ", offset):
            is_main[node], offset = True, offset + len(text) + 1
    prefix_sums = sizes_to_offsets(is_main)
    return prefix_sums[forest.end] > prefix_sums[:-1]


def fit_extractor(pages: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit an extraction model on a sample of (HTML, main text) pairs."""
    forest = parse_pages(html for html, _ in pages)
    return fit_boosted_trees(
        node_features(forest),
        _label_main_text_nodes(forest, [text for _, text in pages]),
    )


@functools.cache
def default_extractor() -> BoostedTrees:
    """Return the default model for unlabelled corpora, fitted on ``NUM_SYNTHETIC_PAGES`` synthetic pages."""
    return fit_extractor(generate_pages(NUM_SYNTHETIC_PAGES))


def select_best_subtrees(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds, subject to every selected node's parent being selected.

    Parents must precede their children, and a root is its own parent.
    """
    parents = parent.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = [gain > 0 for gain in gains]
    for node, parent_node in enumerate(parents):
        selected[node] &= selected[parent_node]
    return np.array(selected)


def extract(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page. Requires at least one page."""
    forest = parse_pages(pages)
    selected = select_best_subtrees(
        forest.parent, model.log_odds(node_features(forest))
    ).tolist()
    return [
        " ".join(
            forest.text[node]
            for node in range(root, forest.end[root])
            if selected[node] and forest.text[node]
        )
        for root in np.flatnonzero(forest.depth == 0)
    ]


def main_text(model: BoostedTrees, column: str = "html") -> Column:
    """Return a column with the text blocks selected from each full page, space-separated in document order.

    The result is empty if the page is null, empty or has no article. Malformed HTML is parsed on a best-effort basis,
    and each result is independent of the other rows.
    """
    return apply_text_kernel(
        lambda pages: pa.array(extract(pages.to_pylist(), model)),
        "string",
        column,
        limit=_CHUNK_BYTES,
    )
