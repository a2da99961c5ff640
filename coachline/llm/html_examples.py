"""Generate training examples for the block labeller without manual annotation.

Pages that use ``<article>`` or ``<main>`` are labelled from their markup. To cover other layouts, paragraphs from
the corpus are also inserted into random synthetic pages, where the article blocks are known by construction.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence
from itertools import batched

from coachline.llm.html_blocks import (
    FEATURE_BITS,
    SEMANTIC_MASK,
    NAME_HINTS,
    Block,
    parse_blocks,
)

Example = tuple[list[Block], list[bool]]

_MAIN_CONTENT_MASK = FEATURE_BITS["article"] | FEATURE_BITS["main"]
_BOILERPLATE_MASK = SEMANTIC_MASK & ~_MAIN_CONTENT_MASK & ~FEATURE_BITS["content"]
_HEADER_MASK = FEATURE_BITS["header"] | FEATURE_BITS["masthead"]
# Prefix that marks the article blocks of a synthetic page. It is stripped after labelling.
_MARKER = "\ue000"
# Semantic tag and typical phrases for each kind of boilerplate.
_BOILERPLATE_TEMPLATES = {
    "menu": ("nav", "Home|About|Contact|News|Next|Previous"),
    "masthead": ("header", "Welcome|Sign in|Daily news"),
    "colophon": ("footer", "© All rights reserved.|Privacy policy|Terms of use"),
    "side": ("aside", "Related articles|Most popular|Archive"),
    "notice": ("dialog", "We use cookies to improve this site.|Accept cookies"),
    "advert": ("aside", "Advertisement|Sponsored|Buy now"),
    "signup": ("form", "Subscribe to our newsletter|Search|Share this"),
    "comments": ("section", "Comments|Reply|Leave a comment"),
    "hidden": ("div", "Loading"),
}


def label_by_markup(blocks: list[Block]) -> list[bool] | None:
    """Label non-boilerplate blocks inside ``<article>`` or ``<main>`` as content. Return None if there are none."""

    def is_main_content(block: Block) -> bool:
        path = block.element.path
        return bool(path & _MAIN_CONTENT_MASK) and not path & _BOILERPLATE_MASK & ~(
            _HEADER_MASK if path & FEATURE_BITS["article"] else 0
        )

    labels = list(map(is_main_content, blocks))
    return labels if any(labels) else None


class SyntheticPageGenerator:
    """Generates random pages from ``paragraphs``, with or without semantic tags and descriptive class names."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._paragraphs = [
            html.escape(text.replace(_MARKER, "?")) for text in paragraphs
        ] or ["Some words. " * 20]
        self._tagged = self._named = 0.0

    def example(self) -> Example:
        """Generate a page and return its blocks and their labels (True for article content)."""
        self._tagged, self._named = self._pick(0, 0, 0.5, 0.9, 1), self._pick(
            0, 0.5, 0.9, 1, 1
        )
        body = (
            self._part("content", "article", self._article())
            if self._chance(0.95)
            else self._furniture("menu")
        )
        body = self._some(0.1, "menu", "advert", "notice") + body
        body += self._some(0.3, "side", "comments", "signup", "advert")
        if self._chance(0.4):
            body = self._part("content", "main", body)
        body = self._wrapped(
            self._some(0.2, "side") + body + self._some(0.3, "side", "comments")
        )
        if self._chance(0.92):
            header = self._some(0.7, "masthead", "menu") + self._some(
                0.25, "notice", "advert", "signup"
            )
            body = (
                header
                + body
                + self._some(0.8, "colophon")
                + self._some(0.1, "notice", "hidden", "menu")
            )
        if self._chance(0.1):
            body = self._table_layout()
        if self._chance(0.05):
            body = self._pick(self._passage(), _MARKER + self._text(), self._article())
        blocks = parse_blocks(
            self._pick("<html><body>", "<html><body>", "") + self._wrapped(body)
        )
        labels = [block.text.startswith(_MARKER) for block in blocks]
        for block in blocks:
            block.text = block.text.removeprefix(_MARKER)
        return blocks, labels

    def _table_layout(self) -> str:
        def build_cell(*kinds: str) -> str:
            return self._pick(
                "",
                f"<td>{self._words(15)}",
                *(f"<td>{self._fittings(kind)}" for kind in kinds),
            )

        content_row = f"{build_cell('menu', 'menu', 'side')}<td>{self._article()}{build_cell('side', 'advert')}"
        table = f"<table><tr>{build_cell('masthead', 'menu')}<tr>{content_row}<tr>{build_cell('colophon')}</table>"
        return table + self._some(0.3, "colophon")

    def _article(self) -> str:
        if self._chance(0.08):
            lines = [
                self._words(10),
                *(self._text() for _ in range(self._pick(1, 3, 8))),
            ]
            return "<br>".join(_MARKER + line for line in lines)
        title = self._element(
            self._pick("h1", "h1", "h1", "h2"), _MARKER + self._words(10)
        )
        if self._chance(0.25) and 1 in (self._tagged, self._named):
            title = self._part("masthead", "header", title, also="content")
        title = title if self._chance(0.85) else ""
        passages = [
            self._passage() for _ in range(self._pick(1, 1, 2, 3, 4, 6, 9, 14, 30))
        ]
        if self._chance(0.3):
            boilerplate = self._furniture(
                self._pick("advert", "advert", "side", "signup", "notice", "hidden"),
                telling=True,
            )
            passages.insert(self._random.randint(0, len(passages)), boilerplate)
        body = "".join(passages)
        if self._chance(0.12):
            tag = self._pick("div", "section")
            body = "".join(
                self._element(tag, "".join(group))
                for group in batched(passages, self._pick(1, 2, 3))
            )
        body = self._part("content", "div", body) if self._chance(0.25) else body
        footer = self._furniture(
            self._pick("comments", "comments", "colophon", "menu"), telling=True
        )
        return title + body + (footer if self._chance(0.2) else "")

    def _passage(self) -> str:
        def build_items(tag: str) -> str:
            return "".join(
                self._element(tag, _MARKER + self._words(12))
                for _ in range(self._pick(2, 3, 5))
            )

        text = _MARKER + self._text()
        if self._chance(0.7):
            return self._element(
                "p", self._pick(text, text, text, f"{text} {self._link()}")
            )
        return self._pick(
            self._element(self._pick("h2", "h3", "h4", "p"), _MARKER + self._words(6)),
            self._element(self._pick("ul", "ol"), build_items("li")),
            self._pick(
                f"<table><tr>{build_items('th')}</tr><tr>{build_items('td')}</tr></table>",
                f"<dl>{build_items('dd')}</dl>",
            ),
            self._element(self._pick("blockquote", "pre", "div", "figure"), text),
            self._element(self._pick("blockquote", "section", "div"), f"<p>{text}</p>"),
            self._element(self._pick("p", "div"), f"{text}<br>{_MARKER}{self._text()}"),
            self._pick(
                f"{text}<br>", f"<p>{_MARKER}{self._words(3)} {self._link()}</p>"
            ),
        )

    def _furniture(self, kind: str, telling: bool = False) -> str:
        telling = telling or (
            kind == "comments" and self._tagged > 0 and self._chance(0.7)
        )
        return self._part(
            kind,
            _BOILERPLATE_TEMPLATES[kind][0],
            self._fittings(kind),
            telling,
            "" if kind == "masthead" else "content",
        )

    def _fittings(self, kind: str) -> str:
        """Generate the inner HTML of a boilerplate section."""
        phrase = self._pick(
            self._pick(*_BOILERPLATE_TEMPLATES[kind][1].split("|")), self._words(4)
        )
        heading = self._pick(
            "", self._element(self._pick("h2", "h3", "h4", "div"), phrase)
        )
        links = [self._link() for _ in range(self._pick(2, 3, 4, 6))]
        links_html = self._pick(
            f"<ul><li>{'<li>'.join(links)}</ul>",
            " | ".join(links),
            f"<p>{'<p>'.join(links)}</p>",
        )
        text = self._pick(
            phrase,
            f"{phrase} {self._words(20)}",
            f"{self._words(20)} {self._link()}",
            self._words(60),
        )
        line = self._pick(text, self._element(self._pick("p", "div"), text))
        if kind == "menu":
            inner_html = links_html
        elif kind == "masthead":
            inner_html = self._element(
                self._pick("h1", "div", "p"), self._pick(phrase, links[0])
            )
            inner_html += self._pick("", links_html, line)
        elif kind == "signup":
            fields = f"<label>{phrase}</label><input><button>{phrase}</button>"
            inner_html = self._pick("", line) + self._pick(links_html, fields)
        elif kind == "comments":
            entry_tag = self._pick("div", "article", "li")
            author = self._pick("", f"<div>{self._pick(*links, phrase)}</div>")
            comments = (
                f"{author}<p>{self._pick(self._words(40), self._text())}</p>"
                for _ in links
            )
            inner_html = heading + "".join(
                self._part(kind, entry_tag, comment) if author else comment
                for comment in comments
            )
        elif kind == "side":
            entry_tag = "article" if self._tagged == 1 else "div"
            teasers = "".join(
                self._element(entry_tag, f"<h3>{link}</h3><p>{self._words(30)}</p>")
                for link in links
            )
            inner_html = heading + self._pick(
                links_html, links_html + line, line, f"<p>{self._text()}</p>", teasers
            )
        else:
            inner_html = self._pick(
                line,
                line,
                line + links_html,
                f"{line}<button>{phrase}</button>",
                self._text(),
            )
        return inner_html

    def _part(
        self,
        kind: str,
        tag: str,
        inner_html: str,
        telling: bool = False,
        also: str = "",
    ) -> str:
        """Build a page section. ``telling`` forces a semantic tag or class; ``also`` may be added as a class suffix."""
        tag = tag if self._chance(self._tagged) else "div"
        has_class = self._chance(self._named) or (
            telling and not FEATURE_BITS[tag] & SEMANTIC_MASK
        )
        has_class = has_class and (tag in ("div", "section") or self._chance(0.3))
        class_attribute = (
            f" class={NAME_HINTS[kind].split()[0]}-{self._pick('', also)}"
            if has_class
            else ""
        )
        if kind != "content" and self._chance(0.15):
            inner_html = f"<div{self._pick('', ' class=content')}>{inner_html}</div>"
        return f"<{tag}{class_attribute}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        """Randomly add a wrapper element, which may have a misleading class name such as ``has-ads``."""
        if self._chance(0.65):
            return inner_html
        if self._chance(0.15):
            return self._pick(
                f"<form>{inner_html}</form>",
                f"<div class=has-{self._pick('side', 'ads', 'nav')}>{inner_html}</div>",
            )
        return self._pick(
            f"<div>{inner_html}</div>",
            self._part("content", "div", inner_html),
            f"<table><tr><td>{inner_html}</table>",
        )

    def _some(self, probability: float, *kinds: str) -> str:
        return "".join(
            self._furniture(kind)
            for kind in self._random.sample(kinds, len(kinds))
            if self._chance(probability)
        )

    def _link(self) -> str:
        return f"<a>{self._words(self._pick(1, 2, 8))}</a>"

    def _words(self, max_words: int) -> str:
        count = self._random.randint(1, max_words)
        return " ".join(self._text().split(maxsplit=count)[:count])

    def _text(self) -> str:
        return self._random.choice(self._paragraphs)

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
