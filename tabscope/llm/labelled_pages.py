"""Labelled training pages: real texts set into known layouts.

No corpus of hand-labelled pages comes with the data, so texts of a bounded
sample of real pages are set into layouts whose parts are known to be article or
not.  Half of the sample also serves as it is, where a page marks its one
``article`` element itself.
"""

from __future__ import annotations

import random
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.main_text import TRAINING_PAGES
from tabscope.llm.page_blocks import Block, leaf_blocks

ARTICLES = ("article", "article", "main", "div class=content", "div id=content", "div class='post body'",
            "div class='entry content'", "section class='article text'", "div class=story", "div itemprop=articleBody")
MENUS = ("nav", "ul class=menu", "div class=navigation", "div class=breadcrumb", "div role=navigation", "div id=nav", "menu")
NOTICES = ("aside", "div class=sidebar", "div id=sidebar", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement",
           "div class=banner", "div class=promo", "div class=sponsored", "div class='cookie notice'", "div class=notice", "div role=alert",
           "div class=consent", "div class=newsletter", "div class=related", "div class='share social'", "div class=popup", "div role=complementary")
COMMENTS = ("section class=comments", "div id=comments", "div class=comment", "ol class='comment list'", "section id=reader-comments",
            "div class=replies", "div class=discussion")
FORMS = ("form", "form class=search", "fieldset", "form id=subscribe")
HEADS = ("header", "div class=header", "div id=masthead", "div role=banner")
FEET = ("footer", "div class=footer", "div id=footer", "div role=contentinfo")
OTHER = frozenset("nav aside footer form menu button select".split())
OTHER_NAMES = frozenset("ad ads advert advertisement comment comments sidebar notice banner promo related share".split())


def labelled_page(texts: list[str], draw: random.Random) -> tuple[list[Block], list[bool]]:
    """One page built from ``texts``, with a label per block."""
    marks: list[bool] = []
    left = iter(texts * 2)

    def part(tag: str, content: bool, count: int, inner: str = "") -> str:
        out = []
        for _ in range(count):
            text = next(left, "Text.")
            words = text.split()
            text = " ".join(words if content or draw.random() < 0.4 else words[:draw.randrange(1, 12)])
            kind = draw.choice(("h1", "h2", "p")) if content and not out else draw.choice(("p", "p", "p", "li", "div", "blockquote") if content else ("p", "li", "div", "span"))
            link = not content and draw.random() < 0.4
            if kind == "span" and out:
                kind = "p"
            out.append(f"<{kind}>{'<a href=x>' if link else ''}{escape(text)}{'</a>' if link else ''}</{kind}>")
            marks.append(content)
        return f"<{tag}>{''.join(out)}{inner}</{tag.split()[0]}>"

    def maybe(tags: tuple[str, ...], chance: float, most: int = 4) -> str:
        return part(draw.choice(tags), False, draw.randrange(1, most)) if draw.random() < chance else ""

    pieces = [maybe(NOTICES, 0.3), maybe(HEADS, 0.5), maybe(MENUS, 0.8, 7), maybe(NOTICES, 0.5)]
    tag, count = draw.choice(ARTICLES), draw.randrange(1, 12)
    article = part(tag, True, count)[:-len(f"</{tag.split()[0]}>")]
    article += maybe(NOTICES, 0.3)
    if draw.random() < 0.4:
        article += part("div", True, draw.randrange(1, 5))
    article += maybe(COMMENTS, 0.3) + maybe(FORMS, 0.15) + f"</{tag.split()[0]}>"
    pieces += [article, maybe(COMMENTS, 0.5), maybe(NOTICES, 0.5), maybe(FORMS, 0.4), maybe(FEET, 0.8)]
    blocks = leaf_blocks("<html><body>" + "".join(pieces) + "</body></html>")
    return (blocks, marks) if len(blocks) == len(marks) else ([], [])


def marked_page(html: str) -> tuple[list[Block], list[bool]]:
    """A page that marks its one article itself; nothing for other pages."""
    if html.lower().count("<article") != 1:
        return [], []
    blocks = leaf_blocks(html)
    return blocks, ["article" in b.inside.tags and not b.inside.tags & OTHER
                    and not OTHER_NAMES & b.inside.names for b in blocks]


def training_pages(pages: DataFrame, html_col: str = "html", count: int = TRAINING_PAGES) -> list[tuple[list[Block], list[bool]]]:
    """Labelled pages from the texts of ``count`` real ones, chosen by hash; the bound holds for any table size."""
    drawn = pages.where(F.length(html_col) > 0).select(F.xxhash64(html_col).alias("draw"), F.col(html_col).alias("html"))
    # The hashes alone tell which pages to read whole.
    last = drawn.select("draw").orderBy("draw").limit(count).agg(F.max("draw")).first()[0]
    chosen = drawn.where(F.col("draw") <= F.lit(last)).orderBy("draw").limit(count).collect()
    out, draw = [], random.Random(11)
    for i, row in enumerate(chosen):
        texts = [b.text for b in leaf_blocks(row["html"])] or ["Text."]
        out += [labelled_page(draw.sample(texts, len(texts)), draw) for _ in range(3)]
        if i % 2:
            out.append(marked_page(row["html"]))
    return [page for page in out if page[0]]
