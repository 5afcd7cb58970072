"""Synthetic HTML pages with known article content, used as training data for the block labeller.

A crawl sample may contain only a few templates. These pages cover other common layouts: an article surrounded
by menus, notices, sidebars and comments, marked up with semantic tags, class names or neither.
"""

from collections.abc import Sequence
from html import escape

import numpy as np

from waypost.llm.html_blocks import (
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    split_blocks,
)

# HTML templates for a text block, and class names that indicate neither content nor boilerplate.
TEXT_TEMPLATES = (
    *["<p>{}</p>"] * 8,
    "<div>{}</div>",
    "<section><p>{}</p></section>",
    "<blockquote>{}</blockquote>",
    "<pre>{}</pre>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<dl><dd>{}</dd></dl>",
    "<table><tbody><tr><td>{}</td></tr></tbody></table>",
    "<figure><figcaption>{}</figcaption></figure>",
)
NEUTRAL_WORDS = "area block body box col container grid inner item layout page panel row text wrap wrapper".split()
# Probability that a page's boilerplate has semantic markup and, given that, that its article does too.
MARKED_BOILERPLATE_PROBABILITY = 0.65
MARKED_ARTICLE_PROBABILITY = 0.8
# Probability that a page has only one or two lines of text and no boilerplate.
BARE_PAGE_PROBABILITY = 0.15

# Private-use character that prefixes article blocks until the page has been split and labelled.
_ARTICLE_MARKER = "\ue000"


def generate_labelled_page(
    words: Sequence[str], rng: np.random.Generator
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from spans of ``words`` and return its blocks and labels (True for article blocks)."""
    blocks = split_blocks(_PageGenerator(words or NEUTRAL_WORDS, rng).page())
    labels = [block.text.startswith(_ARTICLE_MARKER) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_ARTICLE_MARKER) or _ARTICLE_MARKER)
        for block in blocks
    ], labels


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: np.random.Generator):
        self.words, self.random = words, rng
        self.marked = self.chance(MARKED_BOILERPLATE_PROBABILITY)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, choices: Sequence[str]) -> str:
        return choices[self.random.integers(len(choices))]

    def several(self, min_count: int, max_count: int) -> range:
        return range(self.random.integers(min_count, max_count + 1))

    def text(self, median_words: int, linked: float = 0.0) -> str:
        start = self.random.integers(len(self.words))
        count = 1 + int(median_words * self.random.lognormal(0, 0.8))
        words = [
            escape(self.words[(start + offset) % len(self.words)])
            for offset in range(count)
        ]
        words[-1] += "." if median_words > 10 and self.chance(0.8) else ""
        link_end = round(linked * count)
        return (
            f"<a href=/>{' '.join(words[:link_end])}</a> {' '.join(words[link_end:])}"
        )

    def boxed(self, inner_html: str) -> str:
        while self.chance(0.35):
            inner_html = f"<div class={self.pick(NEUTRAL_WORDS)}-{self.pick(NEUTRAL_WORDS)[:3]}>{inner_html}</div>"
        return inner_html

    def landmark(
        self, inner_html: str, tags: Sequence[str], classes: Sequence[str]
    ) -> str:
        tag, class_name = (
            (self.pick(tags), "")
            if self.chance(0.5)
            else (self.pick(["div", "section"]), self.pick(classes))
        )
        return f'<{tag} class="{class_name}">{self.boxed(inner_html)}</{tag}>'

    def prose(self, marker: str = "") -> str:
        template = self.pick(TEXT_TEMPLATES)
        median_words = 50 if "<p>" in template and self.chance(0.85) else 6
        link_density = (
            self.random.random() * (1.0 if self.marked else 0.3)
            if self.chance(0.2)
            else 0.0
        )
        return self.boxed(
            template.format(marker + self.text(median_words, link_density))
        )

    def furniture(self, in_article: bool = False) -> str:
        if self.chance(0.45):
            inner_html = (
                "<ul>"
                + "".join(f"<li>{self.text(2, linked=1)}" for _ in self.several(2, 7))
                + "</ul>"
            )
        elif self.marked and self.chance(0.6):
            inner_html = f"<h1>{self.text(3)}</h1>" * self.chance(0.2) + "".join(
                self.prose() for _ in self.several(1, 5)
            )
            inner_html = (
                self.landmark(inner_html, ["article"], CONTENT_WORDS)
                if self.chance(0.25)
                else inner_html
            )
        else:
            inner_html = self.text(6, linked=self.random.random())
        if not self.marked:
            return f"<div>{inner_html}</div>"
        excluded = "header" if in_article else None
        tags, classes = (
            [name for name in names if name != excluded]
            for names in (BOILERPLATE_TAGS, BOILERPLATE_WORDS)
        )
        return self.landmark(inner_html, tags, classes)

    def notice(self) -> str:
        tag = self.pick(["div", "p"])
        button = f"<div>{self.text(1, linked=1)}</div>" * self.chance(0.6)
        return f"<div><{tag}>{self.text(18)}</{tag}>{button}</div>"

    def comments(self) -> str:
        """Generate a comment section with no semantic markup, one element per comment and optional author names."""
        tag = self.pick(["div", "li"])
        has_author = self.chance(0.7)
        comments = (
            f"<div>{self.text(2)}</div>" * has_author + f"<p>{self.text(22)}</p>"
            for _ in self.several(1, 5)
        )
        comments_html = "".join(f"<{tag}>{comment}</{tag}>" for comment in comments)
        return (
            f"<div>{f'<h3>{self.text(1)}</h3>' * self.chance(0.7)}{comments_html}</div>"
        )

    def article(self) -> str:
        title = f"<h1>{_ARTICLE_MARKER}{self.text(7)}</h1>" * self.chance(0.8)
        body = ""
        for _ in self.several(
            0 if title and self.marked else 1, 2 if self.chance(0.25) else 12
        ):
            body += self.prose(_ARTICLE_MARKER) + (
                self.furniture(in_article=True)
                if self.marked and self.chance(0.15)
                else ""
            )
        if self.marked and self.chance(MARKED_ARTICLE_PROBABILITY):
            title = f"<header>{title}</header>" if self.chance(0.25) else title
            return self.landmark(title + body, CONTENT_TAGS, CONTENT_WORDS)
        return f"<div>{title}{body}</div>" if self.chance(0.7) else title + body

    def page(self) -> str:
        if self.chance(BARE_PAGE_PROBABILITY):
            template = self.pick(["{}<hr>", "<p>{}</p>", "<div>{}</div>"])
            return "".join(
                template.format(_ARTICLE_MARKER + self.text(2))
                for _ in self.several(1, 2)
            )
        before, after = (
            "".join(self.boxed(self.furniture()) for _ in self.several(0, 3))
            for _ in range(2)
        )
        main_html = (
            self.furniture() if self.marked and self.chance(0.08) else self.article()
        )
        if not self.marked or self.chance(0.2):
            before = self.notice() * self.chance(0.3) + before
            after = (
                self.comments() * self.chance(0.4)
                + after
                + self.notice() * self.chance(0.2)
            )
        return self.boxed(before + self.boxed(main_html) + after)
