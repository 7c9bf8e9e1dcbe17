"""Generate synthetic web pages with known main text and varied layouts for training the extraction model.

A page may mark its sections with semantic tags, descriptive class names, both or neither. As on real sites,
boilerplate also appears inside the article, and wrappers around the article can have misleading class names.
"""

from __future__ import annotations

import random
from collections.abc import Callable

# Page section -> (semantic tags, common class names).
_SECTION_MARKUP = {
    "menu": ("nav", "nav, menu, main-menu, navbar, breadcrumbs, top-links, pagination"),
    "header": ("header", "header, site-header, masthead, topbar"),
    "footer": (
        "footer",
        "footer, site-footer, bottom, legal, copyright, footer-content",
    ),
    "sidebar": (
        "aside",
        "sidebar, side, widget-area, related-posts, right-rail, sidebar-content, popular",
    ),
    "notice": (
        "div aside p",
        "cookie-notice, consent, notice, alert, banner, popup-content, gdpr",
    ),
    "advert": (
        "div aside",
        "ad, ads, advert, ad-slot, sponsored, promo, text-ad, sponsored-content",
    ),
    "form": ("form", "newsletter, search, signup, login, subscribe"),
    "comments": (
        "section div",
        "comments, comment-list, discussion, responses, post-comments, feedback",
    ),
    "comment": ("article div", "comment, comment-body, reply, item, entry"),
    "sharing": (
        "aside footer nav div",
        "share, social-links, tags, related, post-footer",
    ),
    "article": (
        "article article main",
        "content, post, entry-content, article-body, story, main, text, post-body",
    ),
    "column": ("main div", "main, content, primary, container, column"),
    "wrapper": (
        "div",
        "page, wrapper, container, row, layout has-sidebar, site-content, page comments-open",
    ),
    "headline": ("header", "entry-header, post-title, headline"),
}
_BOILERPLATE_LINES = {
    "notice": ("We use cookies.", "Read our privacy policy.", "Sign in to continue."),
    "advert": ("Advertisement", "Sponsored"),
    "footer": ("©", "All rights reserved.", "Privacy policy"),
    "form": ("Subscribe to our newsletter", "Leave a reply", "Log in"),
    "comments": ("Comments", "3 comments"),
}
_WORDS = "a of to in the and for with that from about river market people between question information".split()


class _SyntheticPage:
    def __init__(self, rng: random.Random) -> None:
        self._draw = rng
        self._semantic, self._telling = rng.choice(
            [(1, 0), (1, 0.5), (1, 1), (0.5, 1), (0, 1), (0, 1), (0, 0)]
        )
        self._opaque = rng.choice([0, 1])
        self._busy = rng.uniform(0.4, 1.3) * (rng.random() > 0.06)
        self.main_blocks: list[str] = []

    def _often(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._often(probability * self._busy) else ""

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(render() for _ in range(self._count(min_count, max_count)))

    def _count(self, min_count: int, max_count: int) -> int:
        return round(min_count * (max_count / min_count) ** self._draw.random())

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(self._draw.choices(_WORDS, k=self._count(min_words, max_words)))

    def _stock(self, section: str, min_words: int, max_words: int) -> str:
        boilerplate = (
            self._draw.choice(_BOILERPLATE_LINES[section]) if self._often(0.4) else ""
        )
        return f"{self._words(min_words, max_words)} {boilerplate}"

    def _box(self, inner: str, tags: str = "div", name: str = "") -> str:
        tag = self._draw.choice(tags.split())
        name = name or (
            f"c{self._draw.randrange(99)}" if self._opaque and tag == "div" else ""
        )
        return f'<{tag} class="{name}">{inner}</{tag}>'

    def _marked(self, section: str, inner: str, clearly: bool = False) -> str:
        tags, class_names = _SECTION_MARKUP[section]
        tag = self._draw.choice(tags.split()) if self._often(self._semantic) else "div"
        tag = "div" if tag == "p" and "<" in inner else tag
        needs_class = tag in ("div", "section", "p") and (
            clearly or self._often(0.9 * self._semantic)
        )
        class_name = (
            self._draw.choice(class_names.split(", "))
            if needs_class or self._often(self._telling)
            else ""
        )
        return self._box(inner, tag, class_name)

    def _lines(self, text: str) -> str:
        extra_paragraphs = self._maybe(
            0.3, lambda: self._several(1, 3, lambda: f"<p>{self._words(5, 70)}</p>")
        )
        return self._draw.choice([text, f"<p>{text}</p>{extra_paragraphs}"])

    def _links(self, max_words: int = 2) -> str:
        template = self._draw.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} | ", "{} ", "<div>{}</div>", "<p>{}</p>"]
        )
        items = self._several(
            2,
            9,
            lambda: template.format(f'<a href="/">{self._words(1, max_words)}</a>'),
        )
        return f"<ul>{items}</ul>" if template.startswith("<li>") else items

    def _heading(self) -> str:
        return self._box(self._words(1, 4), "h2 h3 h4")

    def _menu(self) -> str:
        return self._marked("menu", self._links())

    def _header(self) -> str:
        title = self._draw.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<div>{}</div>",
                '<a href="/">{}</a>',
            ]
        )
        tagline = self._maybe(0.4, lambda: f"<p>{self._words(3, 25)}</p>")
        return self._marked(
            "header",
            title.format(self._words(1, 3)) + tagline + self._maybe(0.6, self._menu),
        )

    def _footer(self) -> str:
        return self._marked(
            "footer",
            self._maybe(0.5, self._links) + self._lines(self._stock("footer", 2, 60)),
        )

    def _interruption(self, clearly: bool = False) -> str:
        kind = self._draw.choice(["notice", "advert", "advert", "form"])
        link = self._maybe(0.4, lambda: f' <a href="/">{self._words(1, 6)}</a>')
        inner = self._lines(self._stock(kind, 2, 60) + link)
        return (
            self._box(inner, "form")
            if kind == "form" and self._often(0.7)
            else self._marked(kind, inner, clearly)
        )

    def _teaser(self) -> str:
        inner = (
            f'<h3><a href="/">{self._words(3, 9)}</a></h3><p>{self._words(8, 40)}</p>'
        )
        return (
            f"<article>{inner}</article>"
            if self._semantic == 1
            else f"<div>{inner}</div>"
        )

    def _sidebar(self, clearly: bool = False) -> str:
        def render_widget() -> str:
            bodies = (
                self._links(8),
                self._lines(self._words(10, 90)),
                self._several(1, 4, self._teaser),
            )
            inner = self._maybe(0.7, self._heading) + self._draw.choice(bodies)
            return self._draw.choice([inner, self._box(inner)])

        return self._marked("sidebar", self._several(1, 3, render_widget), clearly)

    def _comments(self, clearly: bool = False) -> str:
        wrapper = self._draw.choice(
            [
                self._marked("comment", "{}"),
                self._marked("comment", "{}"),
                "<li>{}</li>",
                "{}",
            ]
        )
        author = self._draw.choice(
            [
                "<div>{} says:</div>",
                "<b>{}</b>",
                '<p><a href="/">{}</a></p>',
                "<h4>{}</h4>",
                "",
            ]
        )
        reply_link = self._draw.choice(["", '<a href="/">reply</a>'])

        def render_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._words(4, 110)}</p>")
            return wrapper.format(author.format(self._words(1, 3)) + body + reply_link)

        heading = self._maybe(
            0.7, lambda: self._box(self._stock("comments", 1, 2), "h2 h3")
        )
        return self._marked(
            "comments", heading + self._several(1, 9, render_comment), clearly
        )

    def _main(self, min_words: int, max_words: int, template: str = "{}") -> str:
        """Render and record a main text block. Only these blocks start with a capital, which simplifies alignment."""
        boilerplate = (
            self._draw.choice(_BOILERPLATE_LINES["notice"]) if self._often(0.02) else ""
        )
        words = (
            f"{self._words(min_words, max_words).capitalize()} {boilerplate}".split()
        )
        self.main_blocks.append(" ".join(words))
        if len(words) > 5 and self._often(0.25):
            link_length = self._count(1, len(words) * 2 // 3)
            words = ['<a href="/">', *words[:link_length], "</a>", *words[link_length:]]
        return template.format(" ".join(words))

    def _passage(self, paragraph_template: str, max_words: int) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 4, lambda: self._main(1, 5, '<td>{}</td>'))}</tr>"

        renderer_weights = {
            lambda: self._main(
                max(1, max_words // self._draw.choice([3, 100])),
                max_words,
                paragraph_template,
            ): 30,
            lambda: self._main(1, 8, self._box("{}", "h2 h3")): 3,
            lambda: self._box(
                self._several(2, 7, lambda: self._main(1, 20, "<li>{}</li>")), "ul ol"
            ): 2,
            lambda: self._main(
                5,
                60,
                self._draw.choice(
                    ["<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>"]
                ),
            ): 2,
            lambda: self._main(
                3, 20, "<figure><img><figcaption>{}</figcaption></figure>"
            ): 1,
            lambda: f"<table>{self._several(1, 4, render_row)}</table>": 1,
            lambda: self._interruption(clearly=True): 2 * self._busy,
            lambda: self._sidebar(clearly=True): 0.4 * self._busy,
        }
        return self._draw.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def _story(self) -> str:
        title = (
            self._main(1, 12, self._box("{}", "h1 h1 h1 h2"))
            if self._often(0.85)
            else ""
        )
        title += (
            self._maybe(0.2, lambda: self._main(2, 30, self._box("{}", "p div")))
            if title
            else ""
        )
        title = self._marked("headline", title) if self._often(0.2) else title
        paragraph_template = self._draw.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", self._box("{}")]
        )
        max_words = self._draw.choice([3, 15, 40, 80, 80, 150, 400])

        def render_passages() -> str:
            return self._several(
                1, 16, lambda: self._passage(paragraph_template, max_words)
            )

        wrapper = self._box("{}", "section div")
        body_weights = {
            render_passages: 8,
            lambda: self._several(2, 3, lambda: wrapper.format(render_passages())): 1.5,
        }
        body_weights[lambda: self._main(30, 900)] = 0.7
        body = self._draw.choices(list(body_weights), list(body_weights.values()))[0]()
        body = (
            self._box(body, name="entry-content" * self._often(self._telling))
            if self._often(0.25)
            else body
        )
        body += self._maybe(0.2, lambda: self._marked("sharing", self._links(5)))
        body += self._maybe(0.12, lambda: self._comments(clearly=True))
        layouts = [
            self._marked("article", title + body),
            title + self._marked("article", body),
            title + body,
        ]
        return self._draw.choices(
            layouts,
            [8, 1, 1 if self._semantic or self._telling or not self._busy else 0],
        )[0]

    def _shuffled(self, *sections: str) -> str:
        return "".join(self._draw.sample(sections, len(sections)))

    def html(self) -> str:
        """Render the page, appending its main text to ``main_blocks`` as a side effect."""
        maybe = self._maybe
        article = self._story() if self._often(0.96) else ""
        after = self._shuffled(
            maybe(0.5, self._comments),
            maybe(0.2, self._sidebar),
            maybe(0.2, self._interruption),
        )
        column = maybe(0.15, self._menu) + article + after
        column = self._marked("column", column) if self._often(0.4) else column
        cells = [maybe(0.2, self._sidebar), column, maybe(0.45, self._sidebar)]
        middle = "".join(cells)
        if not self._semantic and self._often(0.2):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr></table>"
        elif self._often(0.4):
            middle = self._marked("wrapper", middle)
        top = self._shuffled(
            maybe(0.7, self._header),
            maybe(0.7, self._menu),
            maybe(0.6, self._interruption),
        )
        page = (
            top
            + middle
            + self._shuffled(maybe(1.2, self._footer), maybe(0.3, self._interruption))
        )
        return self._draw.choices(
            [page, self._marked("wrapper", page), self._box(page, "form")], [14, 5, 1]
        )[0]


def generate_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    pages = (_SyntheticPage(rng) for _ in range(count))
    return [(page.html(), " ".join(page.main_blocks)) for page in pages]
