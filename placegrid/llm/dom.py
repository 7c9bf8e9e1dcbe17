"""Parse HTML pages into trees of block elements and text blocks, stored as flat arrays in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block-level tags grouped by family. All other tags are treated as inline, except custom elements.
TAG_FAMILIES = {
    "text": "",
    "box": "div section center details dialog fieldset address hgroup",
    "paragraph": "p pre blockquote figure figcaption caption summary legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer",
    "form": "form",
}
# Keywords in class names, ids and roles, grouped by the type of content they indicate.
ATTRIBUTE_HINTS = {
    "content": "article body content entry main post prose story text",
    "header": "header masthead top topbar",
    "furniture": (
        "aside bottom breadcrumb breadcrumbs colophon complementary contentinfo copyright foot footer legal links menu "
        "nav navbar navigation pager pagination popular rail recommended related share sharing side sidebar social "
        "tags teaser toolbar trending widget"
    ),
    "interruption": (
        "ad ads adsbygoogle advert advertisement advertising alert banner consent cookie cookies disclaimer gdpr login "
        "modal newsletter notice popup promo search signup sponsor sponsored subscribe"
    ),
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
}

_TAG_TO_FAMILY = {
    tag: family
    for family, tags in enumerate(TAG_FAMILIES.values())
    for tag in tags.split()
}
_WORD_TO_HINT = {
    word: 1 << bit
    for bit, words in enumerate(ATTRIBUTE_HINTS.values())
    for word in words.split()
}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when they are on top of the stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages. The subtree of node ``i`` spans ``[i, end[i])``; a root is its own ``parent``.

    ``text`` is only set for text blocks. Nodes with the same tag and class share a ``look`` id.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    family: np.ndarray
    hints: np.ndarray
    look: np.ndarray
    link_chars: np.ndarray
    text: list[str]


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one page's nodes to a list, skipping elements that contain no text."""

    def __init__(self, nodes: list[list], look_ids: dict[tuple, int]) -> None:
        super().__init__()
        self._nodes, self._looks = nodes, look_ids
        self._open: list[tuple[str, int]] = [("", len(nodes))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._hidden_from = 0
        nodes.append([len(nodes), 0, 0, _TAG_TO_FAMILY["div"], 0, -1, 0, ""])

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                [
                    self._open[-1][1],
                    len(self._nodes) + 1,
                    len(self._open),
                    0,
                    0,
                    -1,
                    link_chars,
                    text,
                ]
            )
        self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        hidden_depth = self._hidden_from
        if not hidden_depth:
            self._end_block()
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if hidden_depth:
            self._hidden_from = hidden_depth if len(self._open) > hidden_depth else 0
        elif node == len(self._nodes) - 1 and self._open:
            self._nodes.pop()
        else:
            self._nodes[node][1] = len(self._nodes)
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in _TAG_TO_FAMILY or "-" in tag
        attr_map = dict(attrs)
        while is_block and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        is_hidden = "hidden" in attr_map or (
            "style" in attr_map and _INVISIBLE_STYLE.search(attr_map["style"] or "")
        )
        if self._hidden_from or is_hidden or tag in _NON_TEXT_TAGS:
            self._hidden_from = self._hidden_from or len(self._open)
            self._push(tag, -1)
        elif is_block:
            self._end_block()
            hint_text = (
                " ".join(
                    value
                    for name, value in attrs
                    if value and name in _NAMING_ATTRIBUTES
                )
                if attrs
                else ""
            )
            hints = sum(
                {
                    _WORD_TO_HINT.get(word.lower(), 0)
                    for word in _NAME_WORD_PATTERN.findall(hint_text)
                }
            )
            look_id = self._looks.setdefault(
                (tag, attr_map.get("class")), len(self._looks)
            )
            family = _TAG_TO_FAMILY.get(tag, _TAG_TO_FAMILY["div"])
            self._nodes.append(
                [self._open[-1][1], 0, len(self._open), family, hints, look_id, 0, ""]
            )
            self._push(tag, len(self._nodes) - 1)
        elif tag == "a":
            self._in_link = "href" in attr_map

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._hidden_from:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def read(self, html: str) -> None:
        """Parse a complete page."""
        # HTMLParser raises on unknown marked sections and on numeric character references with thousands of digits.
        self.feed(re.sub(r"&#[0-9]{100,};?", "�", html.replace("<![", "<!")))
        self.close()
        while self._open:
            self._pop()


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse one or more possibly malformed pages, decoding character references and collapsing whitespace."""
    nodes: list[list] = []
    look_ids: dict[tuple, int] = {}
    for html in pages:
        _TreeBuilder(nodes, look_ids).read(html)
    *numeric_columns, text = zip(*nodes)
    return Forest(
        *(np.array(column, np.int64) for column in numeric_columns), list(text)
    )
