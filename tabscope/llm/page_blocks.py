"""Leaf blocks of web pages: runs of text between block-level tags, with the tags above them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TAGS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                       "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol option p pre "
                       "section select summary table tbody td tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("script style template noscript head title svg math iframe object canvas".split())
CLOSES_P = BLOCK_TAGS - {"body", "html", "head", "option"}
_NAME = re.compile(r"[^\W\d_]+")


class Element:
    """An open element with the tags and names of all above it.

    Elements with the same path are one object, and sets are shared where an element
    adds nothing new, so that even thousands of unclosed tags cost little.
    """

    def __init__(self, tag: str = "", names: tuple[str, ...] = (), above: Element | None = None) -> None:
        self.tag, self.above, self.inner = tag, above or self, {}
        self.tags: frozenset[str] = above.tags if above and tag in above.tags else frozenset([*above.tags, tag] if above else [])
        self.names: frozenset[str] = above.names if above and above.names.issuperset(names) else frozenset([*(above.names if above else ()), *names])

    def open(self, tag: str, names: tuple[str, ...]) -> Element:
        if (tag, names) not in self.inner:
            self.inner[tag, names] = Element(tag, names, self)
        return self.inner[tag, names]


@dataclass
class Block:
    text: str
    inside: Element
    linked: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.opened = [Element()]
        self.places: dict[str, list[int]] = {}
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.opened[-1], self.linked))
        self.pieces, self.linked = [], 0

    def close_from(self, place: int) -> None:
        if any(element.tag in BLOCK_TAGS for element in self.opened[place:]):
            self.flush()
        for element in self.opened[place:]:
            self.places[element.tag].pop()
        del self.opened[place:]

    def last(self, tag: str, within: frozenset[str] = frozenset()) -> int:
        """Place of the innermost open ``tag``, not looking past a tag of ``within``; -1 if none."""
        at = (self.places.get(tag) or [-1])[-1]
        return at if all(at > (self.places.get(other) or [-1])[-1] for other in within) else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if tag in CLOSES_P and (at := self.last("p", frozenset(["td", "th", "button"]))) >= 0:
                self.close_from(at)
            if tag in ("li", "option", "tr") and (at := self.last(tag, frozenset(["ul", "ol", "select", "table"]))) >= 0:
                self.close_from(at)
            if tag == "body" and (at := self.last("head")) >= 0:
                self.close_from(at)
            self.flush()
        if tag in EMPTY_TAGS:
            self.pieces.append(" " if tag in ("br", "hr") else "")
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
        hidden = ("hidden",) if any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs) else ()
        self.places.setdefault(tag, []).append(len(self.opened))
        self.opened.append(self.opened[-1].open(tag, (*map(str.lower, _NAME.findall(names)), *hidden)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if (at := self.last(tag)) >= 0:
            self.close_from(at)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if ...]>`` are skipped as comments, known or not."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        tags = self.opened[-1].tags
        if UNSEEN_TAGS.isdisjoint(tags):
            self.pieces.append(data)
            if "a" in tags:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """Blocks of visible text in page order; character references are decoded."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks
