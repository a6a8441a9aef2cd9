"""The main text of web pages, chosen block by block in two passes.

A page is cut into blocks at block-level tags. The first pass decides blocks by length, link
density and stop-word density; what lies in navigation, adverts, forms and the like is never
text, and inside an article a block needs no stop words. Nor does it on pages in languages
without a list of them, where length and link density decide. The second pass gives short blocks
that stay open the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT, LONG = 70, 200  # characters of a block
LINKS = 0.33  # highest share of link text in a good block
FEW_STOPS, MANY_STOPS = 0.15, 0.30  # share of stop words

# frequent function words of English, German, French and Spanish
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to was we
    were which who will with you aber als auch auf aus bei das dass dem den der des die du ein eine einen er es für hat ich im ist
    mit nicht noch nur sich sie sind so und von war wie wir zu zum zur au aux avec ce cette dans de elle en est et il je la le les
    leur mais ne nous on ont ou par pas plus pour qui que sa se ses son sont sur un une vous al con como del el ella era esta fue
    ha la las lo los más me muy no para pero por si sin su sus también una y ya""".split()
)

_SKIPPED = "script|style|noscript|template|svg|annotation-xml|annotation|iframe|object|title|textarea|select|button"
# attributes end before the next "<", so a stray quote never makes the scan run ahead
_ATTRIBUTES = r"(?:[^<>\"']++|\"[^<\"]*+\"|'[^<']*+')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)({_ATTRIBUTES})>|<[/a-zA-Z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NEVER_TEXT = frozenset("nav footer aside form menu dialog head".split())
_ARTICLE = frozenset("article main".split())
# elements whose end is often left out: they cannot hold another of their kind directly
_IMPLIED_END = frozenset("p li dt dd tr td th".split())
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|copyright|disqus|footer|gdpr|masthead|menu|modal|nav\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
_WORD = re.compile(r"[^\W\d_]+")
# Chinese, Japanese and Korean characters, which say about as much as three letters
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    text: str
    linked: int  # characters of links
    noise: bool
    article: bool
    heading: bool


@dataclass
class _Open:
    """An open element, and whether it or one around it is noise, an article or a link.
    ``never`` says whether it is noise by its tag, whatever its names are."""

    tag: str
    noise: bool = False
    article: bool = False
    link: bool = False
    never: bool = False


def blocks_of(html: str) -> list[Block]:
    """The blocks of text of a page in order, with white space collapsed."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, heading, at, found_article = 0, False, 0, False
    around, depth = [_Open("")], Counter()

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, around[-1].noise, around[-1].article, heading))
        parts.clear()
        linked = 0

    def leave(tag: str) -> None:
        while depth[tag]:
            left = around.pop()
            depth[left.tag] -= 1
            if left.tag == tag:
                return

    for token in _TOKEN.finditer(html, 0, html.rfind(">") + 1):
        if token.start() > at:
            parts.append(html[at : token.start()])
            linked += around[-1].link * len(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            close_block()
            heading = tag[0] == "h" and tag[1:].isdigit() and not token[2]
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            leave(tag)
        elif tag not in _VOID and not token[4].endswith("/"):
            if tag in _IMPLIED_END and around[-1].tag == tag:
                leave(tag)
            if tag in _ARTICLE and not depth["article"] and not depth["main"] and not found_article:
                found_article = True
                for wrapper in around:  # a page's layout may be named after its sidebar or menu
                    wrapper.noise = wrapper.never
            outer = around[-1]
            named = " ".join(a or b or c for a, b, c in _NAMED.findall(token[4]))
            never = outer.never or tag in _NEVER_TEXT or tag == "header" and not outer.article
            noise = never or tag not in ("html", "body", *_ARTICLE) and bool(_NOISE.search(named))
            if tag in _BLOCKS or tag == "a" or noise:
                around.append(_Open(tag, outer.noise or noise, outer.article or tag in _ARTICLE, outer.link or tag == "a", never))
                depth[tag] += 1
    parts.append(html[at:])
    close_block()
    return blocks


def _stop_share(texts: list[str]) -> float:
    words = [w for text in texts for w in _WORD.findall(text.lower())]
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def _decided(block: Block, listed: bool) -> bool | None:
    """Good, bad, or None where a block is too short to tell; ``listed`` says whether the stop
    words are those of the page's language."""
    size = len(block.text)
    if block.noise or block.linked > LINKS * size and not block.article:
        return False
    if "\N{COPYRIGHT SIGN}" in block.text[:40] and not block.article:
        return False
    if block.article and (size >= SHORT or block.heading):
        return True
    if size + 2 * len(_DENSE.findall(block.text)) < SHORT:
        return None
    if not listed:
        return True
    stops = _stop_share([block.text])
    if stops >= MANY_STOPS or size >= LONG and stops >= FEW_STOPS:
        return True
    return None if stops >= FEW_STOPS else False


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by line feeds; empty for null or empty pages.

    An open block takes the label that its nearest decided neighbours share, or else that of
    the article it is in: good inside one, bad outside.
    """
    blocks = blocks_of(html) if html else []
    # noise never speaks for what stands beside it
    free = [b.text for b in blocks if not b.noise and not b.article and b.linked <= LINKS * len(b.text)]
    listed = _stop_share(free) >= FEW_STOPS
    first = [_decided(b, listed) for b in blocks]
    speaks = [label if not b.noise else None for label, b in zip(first, blocks)]
    before, after, last = [], [], None
    for label in speaks:
        before.append(last)
        last = label if label is not None else last
    last = None
    for label in reversed(speaks):
        after.append(last)
        last = label if label is not None else last
    kept = []
    for block, label, left, right in zip(blocks, first, before, reversed(after)):
        if label is None:
            sides = {side for side in (left, right) if side is not None}
            label = sides.pop() if len(sides) == 1 else block.article
            label = label or block.article
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series([main_text(page) for page in series], dtype="object")

    return pages.withColumn(name, extract(F.col(html)))
