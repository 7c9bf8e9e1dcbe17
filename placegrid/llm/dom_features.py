"""DOM node features for the extraction model: subtree, ancestor, sibling and position statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placegrid.llm.batches import sizes_to_offsets
from placegrid.llm.dom import ATTRIBUTE_HINTS, TAG_FAMILIES, Forest

# Phrases that are common in notices, footers and comment sections.
_BOILERPLATE_PATTERN = (
    "©|all rights reserved|cookie|privacy policy|subscribe|newsletter|sign in|log in|advertisement|sponsored|"
    "read more|share this|leave a reply|comments?$|says:$|wrote:$"
)


def _nearest_marked_ancestor(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor (including itself) marked in ``mask``, falling back to its root."""
    ancestors = np.where(mask, np.arange(len(mask)), forest.parent)
    while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
        ancestors = next_ancestors
    return ancestors


def _argmax_per_page(scores: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Return the highest-scoring node on each node's page, breaking ties by document order."""
    return np.lexsort((-scores, root))[root]


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    nodes = np.arange(len(forest.end))
    parent = forest.parent
    end = forest.end
    root = _nearest_marked_ancestor(forest, forest.depth == 0)
    is_child = forest.depth > 0
    in_family = {
        name: forest.family == family for family, name in enumerate(TAG_FAMILIES)
    }
    has_hint = {
        name: (forest.hints >> bit) & 1 == 1 for bit, name in enumerate(ATTRIBUTE_HINTS)
    }

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[end] - prefix_sums[:-1]

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_child, len(nodes))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def contains(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < end[outer])

    texts = pa.array(forest.text, pa.large_string())
    text_lengths = pc.utf8_length(texts).to_numpy()
    chars = sum_subtree(text_lengths)
    link_chars = sum_subtree(forest.link_chars)
    blocks = sum_subtree(in_family["text"])
    boilerplate_blocks = sum_subtree(
        np.asarray(
            pc.match_substring_regex(texts, _BOILERPLATE_PATTERN, ignore_case=True)
        )
    )
    link_density = safe_divide(link_chars, chars)
    boilerplate_ratio = safe_divide(boilerplate_blocks, blocks)
    page_ratio = safe_divide(chars, chars[root])
    density_features = [
        chars,
        blocks,
        safe_divide(chars, blocks),
        safe_divide(chars, end - nodes),
        link_density,
        boilerplate_ratio,
        page_ratio,
    ]

    _, sibling_group, group_sizes = np.unique(
        parent * (forest.look.max() + 2) + forest.look,
        return_inverse=True,
        return_counts=True,
    )
    child_counts = sum_children(1)
    is_repeated = (group_sizes[sibling_group] > 1) & (blocks > 1)
    container = _nearest_marked_ancestor(forest, child_counts > 1)[parent]
    sibling_features = [
        child_counts[parent],
        group_sizes[sibling_group],
        safe_divide(chars, chars[parent]),
        safe_divide(chars, chars[container]),
    ]
    container_features = [
        values[container]
        for values in (link_density, boilerplate_ratio, page_ratio, blocks)
    ]

    is_aside = (
        in_family["margin"]
        | in_family["form"]
        | has_hint["furniture"]
        | has_hint["interruption"]
        | has_hint["comment"]
    )
    ancestor_masks = (
        is_aside,
        in_family["header"] | has_hint["header"],
        in_family["article"],
        in_family["main"],
        has_hint["content"],
        is_repeated,
    )
    nearest_aside = _nearest_marked_ancestor(forest, is_aside)
    # The content node directly contains the most non-link text. Down-weight asides that have no <h1> or <main>.
    weight = np.where(
        is_aside[nearest_aside]
        & (sum_subtree(in_family["title"] | in_family["main"])[nearest_aside] == 0),
        0.01,
        1,
    )
    content_node = _argmax_per_page(
        sum_children((chars - link_chars) * (blocks == 1))
        * weight
        * ~in_family["paragraph"],
        root,
    )
    title_node = _argmax_per_page(
        (2 * in_family["title"] + in_family["heading"]) * weight * (1.1 - link_density),
        root,
    )
    ancestor_features = []
    for mask in ancestor_masks:
        ancestor = _nearest_marked_ancestor(forest, mask)
        has_ancestor = mask[ancestor]
        ancestor_features += [
            has_ancestor * page_ratio[ancestor],
            has_ancestor
            * (
                1
                + ~contains(ancestor, title_node)
                + 2 * ~contains(ancestor, content_node)
            ),
            has_ancestor
            * (
                1
                + np.sign(
                    forest.depth[ancestor]
                    - is_aside[nearest_aside] * forest.depth[nearest_aside]
                )
            ),
            ~has_ancestor
            * (sum_subtree(mask) == 0)
            * sum_subtree(mask & (weight == 1))[root],
        ]

    article_node = _nearest_marked_ancestor(forest, contains(nodes, title_node))[
        content_node
    ]
    char_offsets = sizes_to_offsets(text_lengths)
    position_features = [
        forest.depth,
        safe_divide(char_offsets[:-1] - char_offsets[root], chars[root]),
        char_offsets[end[root]] - char_offsets[end],
    ]
    for reference_node in (content_node, title_node, article_node):
        position_features += [
            contains(nodes, reference_node),
            np.sign(nodes - reference_node) + (nodes >= end[reference_node]),
        ]
    position_features += [
        contains(content_node, nodes) * (forest.depth - forest.depth[content_node] + 1),
        contains(article_node, nodes),
        page_ratio[article_node],
    ]
    features = [
        *density_features,
        *sibling_features,
        *container_features,
        *ancestor_features,
        *position_features,
        *in_family.values(),
        *has_hint.values(),
    ]
    return np.array([*features, forest.family[parent]], np.float32)
