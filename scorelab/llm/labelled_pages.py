"""Labelled web pages for training: composed from common page parts with invented words.

Each page puts an article among menus, banners, notices, adverts, forms, comments and the
like. Its content blocks start with a mark, so every leaf block has a known label.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MARK = "¶"
#: What opens and closes the element that holds an article.
HOLDERS = (
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<div class='content'>", "</div>"),
    ("<div id='main-content'><div class='entry'>", "</div></div>"),
    ("<div class='article-body'>", "</div>"),
    ("<section class='story text'>", "</section>"),
    ("<table><tr><td class='body'>", "</td></tr></table>"),
    ("<div>", "</div>"),
)
#: Elements for page parts that are not content, with the names they go by.
PARTS = {
    "nav": "menu nav navbar navigation breadcrumb topbar",
    "header": "header masthead site-header banner logo",
    "footer": "footer site-footer copyright colophon legal bottom",
    "aside": "sidebar aside widget related recommended popular trending rail",
    "form": "form search login signup newsletter subscribe contact",
    "div": "ad ads advert advertisement sponsored promo cookie cookie-notice consent notice site-notice notice-box alert "
    "popup modal share social sidebar menu footer header nav related newsletter tags pagination "
    "widget banner comment comments disqus_thread replies respond",
    "section": "comments comment-list discussion respond replies reader-comments disqus",
    "div role": "alert banner navigation complementary contentinfo search form dialog status note",
}
SPOKEN = (
    "We use cookies to improve this site.", "© 2024 All rights reserved.", "Subscribe to our newsletter",
    "Share this on", "Advertisement", "Read more", "Log in", "Privacy",
)
SYLLABLES = "ba den ko li mar ne or pa ri sun ta ve wo xi zu ch é ü ñ".split()


class _Writer:
    def __init__(self, seed: int) -> None:
        self.dice = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.dice.choice
        out = ["".join(pick(SYLLABLES) for _ in range(self.dice.randint(1, 4))) for _ in range(self.dice.randint(low, high))]
        style = self.dice.random()
        if style < 0.08:
            out = [w.upper() + "!!" for w in out]
        elif style < 0.16:
            out = [w + pick(["***", "%%%", " |"]) for w in out]
        return " ".join(out).capitalize() + (pick(".....!?:") if self.dice.random() < 0.8 else "")

    def part(self) -> str:
        """A part that is not content."""
        pick, chance = self.dice.choice, self.dice.random
        tag = pick([*PARTS, "div", "div"])
        name = pick(PARTS[tag].split())
        tag, role = tag.partition(" ")[::2]
        named = "" if tag in ("nav", "footer", "aside", "form", "header") and chance() < 0.5 else (
            f" {role or pick(['class', 'class', 'id'])}='{name}'"
        )
        kind = chance()
        if kind < 0.35:
            link = lambda: f"<a href='/x'>{self.words(1, 3)}</a>"
            inner = "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(self.dice.randint(2, 6))) + "</ul>"
        elif kind < 0.5:
            inner = pick(SPOKEN)
        elif tag == "section" or kind < 0.8:
            inner = "".join(f"<p>{self.words(4, 60)}</p>" for _ in range(self.dice.randint(1, 4)))
            inner = (f"<h3>{self.words(1, 4)}</h3>" if chance() < 0.4 else "") + inner
        else:
            inner = self.words(2, 40)
        return f"<{tag}{named}>{inner}</{tag}>"

    def content(self) -> str:
        """One piece of an article, each block with its mark."""
        kind, text = self.dice.random(), lambda low, high: MARK + self.words(low, high)
        if kind < 0.7:
            return f"<p>{text(1, self.dice.choice([3, 12, 50, 120]))}</p>"
        if kind < 0.78:
            return f"<h2>{text(1, 8)}</h2>"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{text(2, 25)}</li>" for _ in range(3)) + "</ul>"
        if kind < 0.9:
            return f"<blockquote>{text(5, 50)}</blockquote>"
        if kind < 0.94:
            return f"<p>{text(4, 30)} <a href='/y'>{self.words(1, 4)}</a> {self.words(3, 20)}</p>"
        if kind < 0.97:
            return f"<pre>{text(3, 30)}</pre>"
        return f"<table><tr><td>{text(1, 9)}</td><td>{text(1, 9)}</td></tr></table>"

    def page(self) -> str:
        chance = self.dice.random
        start, end = self.dice.choice(HOLDERS)
        before = "".join(self.part() for _ in range(self.dice.randint(0, 4)))
        after = "".join(self.part() for _ in range(self.dice.randint(0, 4)))
        inside = []
        if chance() < 0.8:
            title = f"<h1>{MARK}{self.words(2, 10)}</h1>"
            inside.append(f"<header>{title}</header>" if "article" in start and chance() < 0.15 else title)
        for _ in range(self.dice.randint(1, 12)):
            inside.append(self.content())
            if chance() < 0.5:
                inside.append(self.part())
        if chance() < 0.25:
            inside.append(self.part())
        return f"<html><body>{before}{start}{''.join(inside)}{end}{after}</body></html>"


def labelled_pages(count: int = 500, seed: int = 11) -> Iterator[str]:
    """``count`` pages, the same for the same seed."""
    writer = _Writer(seed)
    for _ in range(count):
        yield writer.page()
