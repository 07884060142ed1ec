"""Main text of web pages by two passes over their blocks.

The first pass decides on blocks whose place or content says enough: parts of menus,
footers, forms and the like go; text inside an article, and longer text with many function
words and few links, stays.  The second pass gives each undecided block, mostly short ones,
the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import table

# Elements that never hold readable text.
UNREAD = frozenset("script style noscript template title svg canvas iframe object select button textarea".split())
# Elements that hold something other than the article.
ASIDE = frozenset("nav aside footer form dialog menu".split())
CONTENT = frozenset(("article", "main"))
# Elements whose nesting is followed; all others only end a block or run on within it.
HOLDING = UNREAD | ASIDE | CONTENT | frozenset("a header div section ul ol table body figure details".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id and role that mark the same kinds of parts.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|"
    r"replies|respond|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])"
)
# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which with you "
    "au aux avec ce cette dans de des du elle en est et il ils la le les mais ne ou par pas plus pour que qui sa se son "
    "sur un une "
    "aber als auch auf aus bei das dem den der die ein eine einer es für hat ich im ist mit nicht sich sie sind und von "
    "war wie zu zum "
    "al como con del el ella era es esta este las lo los más no para pero por se sin su sus una y".split()
)
LONG = 80  # characters of a block that can be judged by itself
FUNCTION_SHARE = 0.2
LINK_SHARE = 0.4


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    within: int  # number of the article the block is in; 0: none
    aside: bool


class _Blocks(HTMLParser):
    """The blocks of a page.  ``layout`` numbers the marked elements whose names are to be ignored."""

    def __init__(self, layout: tuple[int, ...] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.layout = layout
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, bool, bool, tuple[int, ...]]] = []  # element, and the state around it
        # aside (1: in a form only, 2: by name, 3: by element), article, unread, link, marked elements around
        self.state = (0, 0, False, False, ())
        self.marked = 0
        self.contents: list[tuple[str, tuple[int, ...]]] = []  # outermost articles, and the marked elements around them
        self.articles = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.state[1], self.state[0] > 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag not in HOLDING:
            return
        aside, article, unread, link, marks = self.state
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        if tag in CONTENT:
            if aside < 3 and not any(o[0] in CONTENT for o in self.open):
                self.contents.append((tag, marks))
            if aside < 2:  # some sites put the whole page into a form
                self.articles += not article
                aside, article = 0, article or self.articles
        elif tag in ASIDE or (tag == "header" and not article):
            aside = max(aside, 1 if tag == "form" and not ASIDE_NAMES.search(names) else 3)
        elif tag != "body" and ASIDE_NAMES.search(names):
            self.marked += 1
            if self.marked not in self.layout:
                aside, marks = max(aside, 2), (*marks, self.marked)
        self.open.append((tag, *self.state))
        self.state = (aside, article, unread or tag in UNREAD, link or tag == "a", marks)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in HOLDING:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.state = self.open[i][1:]
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.state[2]:
            self.parts.append(data)
            if self.state[3]:
                self.linked += len(data)


def read_blocks(html: str, layout: tuple[int, ...] = ()) -> _Blocks:
    parser = _Blocks(layout)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def first_pass(block: Block) -> bool | None:
    """Whether the block belongs to the main text; None: it doesn't say."""
    if block.aside:
        return False
    if block.within:
        return True if len(block.text) >= LONG else None
    if block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG:
        return None
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    return True if sum(w in FUNCTION_WORDS for w in words) >= FUNCTION_SHARE * len(words) else None


def second_pass(blocks: list[Block], decided: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; of two as near, the kept one.

    Only blocks of the same article count for a block inside one.  Without any, it stays.
    """
    before: list[tuple[int, bool] | None] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        near: list[tuple[int, bool] | None] = [None] * len(blocks)
        for i in order:
            if decided[i] is not None:
                last[blocks[i].within] = (i, decided[i])
            near[i] = last.get(blocks[i].within)
        if not before:
            before = near
    kept = []
    for i, (a, b) in enumerate(zip(before, near, strict=True)):
        found = sorted((abs(i - at), not keep) for at, keep in filter(None, (a, b)))
        kept.append(not found[0][1] if found else True)
    return kept


def layout_around(contents: list[tuple[str, tuple[int, ...]]]) -> tuple[str, tuple[int, ...]]:
    """The page's only article or main element and the marked elements that are mere layout around it.

    Articles in further marked elements beside it, such as comments, don't count.
    """
    tag, around = min(contents, key=lambda c: len(c[1]), default=("", ()))
    places = [marks for _, marks in contents]
    alone = places.count(around) == 1 and all(marks[: len(around)] == around for marks in places)
    return (tag, around) if alone else ("", ())


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by an empty line."""
    page = read_blocks(html)
    text = kept_text(page.blocks)
    tag, layout = layout_around(page.contents)
    if layout:
        inner = kept_text(read_blocks(html, layout).blocks)
        # A lone article beside a longer text is a comment on it or a teaser.
        text = inner if tag == "main" or len(inner) >= len(text) else text
    return text


def kept_text(blocks: list[Block]) -> str:
    blocks = [b for b in blocks if b.within and not b.aside] or blocks
    kept = second_pass(blocks, [first_pass(b) for b in blocks])
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    A null or empty page, and one without main text, gives the empty text.  Broken markup
    is read as far as it goes: an element left open ends with the one around it.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
