"""Web pages as sequences of leaf blocks, with the features that tell content from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Elements whose content is no text of the page.
OPAQUE = "script|style|noscript|template|title|textarea|svg|iframe|object|canvas|audio|video|select"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({OPAQUE})\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)([^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*)>"""
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Opening one of these ends an open element of the same group.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset({"ul", "ol", "dl", "table"})
_SPOKEN = re.compile(
    r"cookie|copyright|©|all rights reserved|subscribe|newsletter|advert|sponsored|log ?in|sign up"
    r"|privacy|read more|share (?:this|on)|repl(?:y|ies)\b",
    re.I,
)


@dataclass
class Block:
    """Text between two block-level tags, white space collapsed, and what surrounds it."""

    text: str
    features: list[str]


def _hints(attributes: str) -> tuple[str, ...]:
    """Words in an element's class, id and role."""
    found = []
    for values in _NAMES.findall(attributes):
        for part in _PART.findall("".join(values)):
            word = part.lower()
            found.append("is:" + (word[:-1] if len(word) > 3 and word.endswith("s") else word))
    return tuple(found)


def _level(value: float, steps: tuple[float, ...]) -> int:
    return sum(value >= s for s in steps)


def _about(text: str, linked: int) -> list[str]:
    """Features of a block's own text; ``linked`` is how much of it stands in links."""
    words = text.count(" ") + 1
    found = [
        f"words:{_level(words, (3, 6, 12, 30, 80))}",
        f"linked:{_level(linked / len(text), (0.05, 0.5, 0.9))}",
        f"ends:{text[-1] in '.!?:;…»”'}",
    ]
    # A phrase among many words says little.
    if 25 * len(_SPOKEN.findall(text)) >= words:
        found.append("says:furniture")
    return found


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order. Broken markup is read as leniently as browsers
    do: missing end tags are implied, stray ones ignored."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = 0
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            features = {"all"}
            holder = "body"
            for tag, hints in stack:
                if tag not in _INLINE:
                    features.add(f"in:{tag}")
                    holder = tag
                features.update(hints)
            features.add(f"tag:{holder}")
            blocks.append(Block(text, sorted(features) + _about(text, min(linked, len(text)))))
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        text = unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if any(tag == "a" for tag, _ in stack[-4:]):
            linked += len(text)

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            say(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = (
            token.group(2, 3, 4) if token.group(3) else token.group(5, 6, 7)
        )
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in _INLINE:
            flush()
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None and (
                tag not in _INLINE or all(t in _INLINE for t, _ in stack[depth:])
            ):
                del stack[depth:]
            continue
        if tag in _VOID or attributes.endswith("/") and tag not in ("div", "p", "a", "span"):
            continue
        if tag not in _INLINE:
            ended = _SIBLINGS.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ended:
                    del stack[k:]
                    break
                if stack[k][0] not in _INLINE and not (
                    ended > {"p"} and stack[k][0] not in _LISTS and stack[k][0] != "div"
                ):
                    break
        stack.append((tag, _hints(attributes) if attributes else ()))
    if at < len(html):
        say(html[at:])
    flush()
    if any("in:article" in b.features or "in:main" in b.features for b in blocks):
        for b in blocks:
            if "in:article" not in b.features and "in:main" not in b.features:
                b.features.append("beside:main")
    return blocks
