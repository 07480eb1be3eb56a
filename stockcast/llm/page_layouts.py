"""Generate labelled synthetic training pages by placing known main text in random layouts.

Crawled pages only provide article labels when they use semantic tags, and a model trained on those alone would just
learn the tags. Articles and boilerplate are sampled from the same corpus, so the model has to learn their structure.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import replace
from html import escape

from stockcast.llm.html_blocks import REGION_WORDS, Block, parse_blocks

# A private-use sentinel character that marks article blocks. It is stripped after parsing.
_MARK = "\ue000"

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
# Common boilerplate phrases, by region.
_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored:", "Buy now and save."],
    "form": [
        "Subscribe to our newsletter",
        "Your email",
        "Search",
        "Leave a reply",
        "Sign in",
    ],
    "comments": ["Comments", "3 replies", "Readers say", "Join the discussion"],
    "sidebar": ["Related articles", "Most read", "About us", "Share this"],
    "footer": ["©", "© 2020 All rights reserved.", "Terms · Privacy · Contact"],
}


class _PageGenerator:
    """Generates one page. ``_style`` controls whether regions use semantic tags, class names, or neither."""

    def __init__(self, words: Sequence[str], draw: random.Random) -> None:
        self._words, self._draw = words, draw
        self._style = draw.choice(
            ["semantic", "semantic", "named", "named", "bare", "bare", "table"]
        )
        self._naming = draw.choice(
            [0.95, 0.95, 0.2] if self._style == "semantic" else [0.9]
        )
        self._in_one_table = self._style == "table" and draw.random() < 0.6
        self._paragraph_tag = draw.choice(["p", "p", "p", "div"])

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._draw.random() < probability else ""

    def _prose(self, min_words: int, max_words: int) -> str:
        start = self._draw.randrange(len(self._words))
        count = self._draw.randint(min_words, max_words)
        return " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )

    def _phrase(self, region: str, min_words: int, max_words: int) -> str:
        return self._maybe(
            0.5, self._draw.choice(_PHRASES[region]) + " "
        ) + self._prose(min_words, max_words)

    def _wrap(self, tags: str, html: str) -> str:
        tag = self._draw.choice(tags.split())
        return f"<{tag}>{html}</{tag}>"

    def _region(self, region: str, html: str) -> str:
        is_named = self._draw.random() < (
            0.95 if region in ("article", "main") else self._naming
        )
        if self._style == "semantic" and region in _SEMANTIC_TAGS and is_named:
            return self._wrap(_SEMANTIC_TAGS[region], html)
        if self._style in ("semantic", "named") and is_named:
            tag = self._draw.choice(["div", "div", "section"])
            return f'<{tag} class="{REGION_WORDS[region][0]}">{html}</{tag}>'
        if self._style == "table" and self._draw.random() < 0.7:
            return (
                self._wrap("td", html)
                if self._in_one_table
                else f"<table><tr><td>{html}</td></tr></table>"
            )
        return self._wrap("div div div section", html)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._prose(1, max_words)}</a>"
            for _ in range(self._draw.randint(2, 7))
        ]
        if self._draw.random() < 0.3:
            return self._draw.choice([" ", " | ", " · "]).join(links)
        return self._wrap("ul ul ol", "".join(f"<li>{link}</li>" for link in links))

    def _advert(self) -> str:
        text = self._phrase("advert", 2, 30) + self._maybe(
            0.3, f" <a>{self._prose(1, 3)}</a>"
        )
        return self._region("advert", self._wrap("span span p a", text))

    def _notice(self) -> str:
        button = self._maybe(0.6, self._wrap("button a", self._prose(1, 2)))
        return self._region(
            "notice", self._wrap("span p", self._phrase("notice", 4, 40)) + " " + button
        )

    def _form(self) -> str:
        fields = [
            self._wrap("label p h3 div", self._phrase("form", 1, 20))
            for _ in range(self._draw.randint(1, 2))
        ]
        return f"<form>{' '.join(fields)}<input> <button>{self._prose(1, 2)}</button></form>"

    def _sidebar(self) -> str:
        def generate_teaser() -> str:
            title = self._maybe(
                0.6, self._wrap("h3 h4 div", f"<a>{self._prose(2, 8)}</a>")
            )
            return self._wrap("div span article", f"{title}<p>{self._prose(6, 50)}</p>")

        if self._draw.random() < 0.2:
            return self._region("sidebar", self._wrap("span p", self._prose(4, 70)))
        heading = self._maybe(
            0.7, self._wrap("h2 h3 h4", self._phrase("sidebar", 1, 2))
        )
        teasers = "".join(
            generate_teaser() for _ in range(self._draw.choice([0, 0, 1, 2, 3]))
        )
        return self._region(
            "sidebar",
            heading + self._maybe(0.4 if teasers else 1, self._links(9)) + teasers,
        )

    def _comments(self) -> str:
        item_tag = self._draw.choice(["div", "div", "span", "li", "article"])
        author_tag = self._draw.choice(["b", "a", "cite", "h4"])
        has_author = self._draw.random() < 0.7
        has_reply_link = self._draw.random() < 0.4
        comments = self._maybe(0.7, self._wrap("h2 h3", self._phrase("comments", 0, 2)))
        for _ in range(self._draw.randint(1, 5)):
            author = self._wrap(author_tag, self._prose(1, 3)) if has_author else ""
            body = self._wrap(self._paragraph_tag, self._prose(3, 90))
            comments += self._wrap(
                item_tag, author + body + ("<a>Reply</a>" if has_reply_link else "")
            )
        return self._region("comments", comments + self._maybe(0.3, self._form()))

    def _passage(self) -> str:
        """Generate one article passage, usually a paragraph."""
        random_value = self._draw.random()
        if random_value < 0.8:
            inline = self._maybe(
                0.25,
                f" {self._wrap('a a b em', self._prose(1, 4))} {self._prose(2, 20)}",
            )
            text = self._prose(1, self._draw.choice([8, 40, 80, 160])) + inline
            return self._wrap(self._paragraph_tag, _MARK + text)
        if random_value < 0.88:
            heading = self._wrap("h2 h2 h3 h4", _MARK + self._prose(1, 8))
            return heading + self._wrap(
                self._paragraph_tag, _MARK + self._prose(10, 90)
            )
        if random_value < 0.93:
            return self._wrap(
                "blockquote pre figure",
                self._wrap("span p", _MARK + self._prose(5, 60)),
            )
        cells = [_MARK + self._prose(1, 25) for _ in range(self._draw.randint(2, 5))]
        if random_value < 0.98:
            return self._wrap("ul ol", "".join(f"<li>{cell}</li>" for cell in cells))
        return self._wrap(
            "table",
            "".join(f"<tr><th>{_MARK}{self._prose(1, 2)}<td>{cell}" for cell in cells),
        )

    def _article(self) -> str:
        passages = [self._wrap(self._paragraph_tag, _MARK + self._prose(1, 120))]
        passages += [
            self._passage()
            for _ in range(self._draw.choice([0, 1, 2, 3, 5, 8, 12, 24]))
        ]
        if self._draw.random() < 0.25:
            size = self._draw.choice([1, 1, 2, 4])
            tag = self._draw.choice(["div", "section"])
            passages = [
                self._wrap(tag, "".join(passages[i : i + size]))
                for i in range(0, len(passages), size)
            ]
        for generate_boilerplate in (
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
        ):
            if (
                self._style in ("semantic", "named")
                and self._naming > 0.5
                and self._draw.random() < 0.15
            ):
                passages.insert(
                    self._draw.randint(0, len(passages)), generate_boilerplate()
                )
        body = "".join(passages)
        body = (
            self._maybe(0.3, self._region(self._draw.choice(["article", "main"]), body))
            or body
        )
        title = self._maybe(
            0.9, self._wrap("h1 h1 h1 h1 h2 div", _MARK + self._prose(1, 12))
        )
        if self._style == "semantic" and self._draw.random() < 0.3:
            trailing_html = self._maybe(
                0.5, f"<footer>{self._prose(2, 20)}</footer>"
            ) + self._maybe(0.4, self._comments())
            return f"<article><header>{title}</header>{body}{trailing_html}</article>"
        return self._region(
            self._draw.choice(["article", "article", "main"]), title + body
        )

    def _some_of(self, *options: tuple[float, str]) -> str:
        fragments = [self._maybe(probability, html) for probability, html in options]
        self._draw.shuffle(fragments)
        return "".join(fragments)

    def page(self) -> str:
        site_name = self._wrap("h1 h2 div p", self._wrap("a span", self._prose(1, 4)))
        header = (
            site_name
            + self._maybe(0.4, f"<p>{self._prose(3, 20)}</p>")
            + self._maybe(0.4, self._links(2))
        )
        footer = self._maybe(0.4, self._links(3)) + self._wrap(
            "span p", self._phrase("footer", 1, 40)
        )
        top = self._some_of(
            (0.6, self._region("header", header)),
            (0.8, self._region("menu", self._links(2))),
            (0.3, self._notice()),
        )
        before_article = self._some_of((0.3, self._advert()), (0.25, self._sidebar()))
        after_article = self._some_of(
            (0.5, self._comments()),
            (0.5, self._sidebar()),
            (0.2, self._advert()),
            (0.2, self._form()),
        )
        middle = before_article + self._article() + after_article
        bottom = self._maybe(0.9, self._region("footer", footer)) + self._maybe(
            0.15, self._notice()
        )
        if self._in_one_table:
            return f"<table><tr>{top}</tr><tr>{middle}</tr><tr>{bottom}</tr></table>"
        misleading_wrapper = self._maybe(
            0.06, f'<div class="content-sidebar-wrap">{middle}</div>'
        )
        page = (
            top
            + (
                misleading_wrapper
                or self._maybe(0.4, self._region("main", middle))
                or middle
            )
            + bottom
        )
        random_value = self._draw.random()
        if random_value < 0.04:
            return "".join(self._passage() for _ in range(self._draw.randint(1, 4)))
        if random_value < 0.06:
            return _MARK + self._prose(1, 80)
        if random_value < 0.09:
            return self._article()
        if random_value < 0.12 and self._style in ("semantic", "named"):
            return top + before_article + self._region("footer", footer)
        return self._maybe(0.35, self._wrap("div div div form", page)) or page


def generate_synthetic_pages(
    corpus: Sequence[str], n_pages: int, seed: int
) -> list[tuple[list[Block], list[bool]]]:
    """Generate ``n_pages`` pages from ``corpus`` as (blocks, labels) pairs, where True labels an article block."""
    boilerplate_phrases = [
        phrase for phrases in _PHRASES.values() for phrase in phrases
    ]
    words = escape(" ".join([*corpus, *boilerplate_phrases]).replace(_MARK, "")).split()
    rng, pages = random.Random(seed), []
    for _ in range(n_pages):
        blocks = parse_blocks(_PageGenerator(words, rng).page())
        unmarked_blocks = [
            replace(block, text=block.text.removeprefix(_MARK)) for block in blocks
        ]
        pages.append(
            (unmarked_blocks, [block.text.startswith(_MARK) for block in blocks])
        )
    return pages
