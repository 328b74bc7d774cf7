"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events that fill lines: the text of one block element,
with the number of tags in it. Lines of an article have much text per tag, menus and lists
of links little. The ratios are smoothed with a Gaussian along the page, so that a short
line between long ones counts with them, and a threshold splits them into content and rest.
Neighbouring lines form regions, the parts between sectioning elements, and a region is
taken whole if its best line passes. Elements that are never content (menus, page headers
and footers, side bars, forms, scripts, adverts, notices, reader comments) are left out first.
A class name or a form can also stand on a wrapper of the whole page. Whether such an element is
left out is therefore decided at the page's end, when it is known what it holds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose text is never part of an article.
NEVER = frozenset("""head script style noscript template iframe object svg canvas audio video map nav aside footer
    button select textarea dialog menu""".split())
#: Elements that divide a page into regions.
SECTIONS = frozenset("body main article section div td header blockquote".split())
#: Words in an element's class, id or role that mark it as something beside the article.
BESIDE = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices notification
    popup promo promoted related replies respond search share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split())
#: Those of them that mark what readers wrote, which can be longer than the article.
REMARKS = frozenset("comment comments disqus replies respond".split())
WORDS = re.compile(r"[a-z]+")
#: Names that tell of a layout, such as ``has-sidebar``, and not of the element itself.
LAYOUT = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
#: Elements that may stand in a page's head; any other, or text, ends it.
METADATA = frozenset("base link meta title style script noscript template".split())
#: Elements that end an open element of the same kind, whose end tag authors may leave out.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

SMOOTHING = 1.5
#: Standard deviations of the smoothed ratios that a region's best line must reach, unless it is the page's best.
THRESHOLD = 1.0


@dataclass
class Beside:
    """An element that seems to stand beside the article, and what it holds."""

    parent: Beside | None
    in_article: bool
    remarks: bool
    start: int                # characters of text before it
    length: int = 0
    holds_main: bool = False
    holds_title: bool = False
    holds_article: bool = False
    shown: bool = False

    def mark(self, fact: str) -> None:
        """Set ``fact`` here and on the elements around, up to one that has it already."""
        element = self
        while element and not getattr(element, fact):
            setattr(element, fact, True)
            element = element.parent


class LineReader(HTMLParser):
    """Collects the page's lines: text, tags inside, and the region each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Each open element, whether it hides its content for certain, the innermost element beside
        # the article around it, and the characters of text before it.
        self.open: list[tuple[str, bool, Beside | None, int]] = []
        self.hidden = 0
        self.regions = 0
        self.stack = [0]                             # region of each open sectioning element
        self.beside: Beside | None = None            # innermost open element of its kind
        self.all_beside: list[Beside] = []
        self.length = 0
        self.has_main = False
        self.longest: tuple[int, Beside | None] = (0, None)     # article with the most text
        self.lines: list[tuple[list[tuple[str, Beside | None]], int, int]] = []
        self.parts: list[tuple[str, Beside | None]] = []
        self.tags = 1

    def end_line(self) -> None:
        if any(text.strip() for text, _ in self.parts):
            self.lines.append((self.parts, self.tags, self.stack[-1]))
            self.tags = 1
        self.parts = []

    def shown_lines(self) -> list[tuple[str, int, int]]:
        """The lines, after the page's end, without what stands beside the article."""
        self._close(0)
        length, around = self.longest
        if around:
            around.mark("holds_article")
        for element in self.all_beside:      # outer ones first
            most = 2 * element.length > self.length and (element.in_article or not length and not self.has_main)
            element.shown = (element.parent is None or element.parent.shown) and (
                element.holds_main or (element.holds_article or most) and (element.holds_title or not element.remarks))
        lines, skipped = [], 0
        for parts, tags, region in self.lines:
            text = " ".join("".join(t for t, element in parts if element is None or element.shown).split())
            if text:
                lines.append((text, tags + skipped, region))
                skipped = 0
            else:
                skipped += tags - 1
        return lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in METADATA and self._in_head():
            self._end_head()
        if tag in SELF_ENDING and any(e[0] == tag for e in self.open[-8:]):
            self._end_unclosed(tag)
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        names = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        named = set(WORDS.findall(LAYOUT.sub(" ", names)))
        in_article = any(e[0] in ("article", "main") for e in self.open)
        hides = (tag in NEVER or tag == "header" and not in_article or any(k == "hidden" for k, _ in attrs)
                 or tag == "article" and bool(named & {"comment", "comments", "reply"}))
        self.open.append((tag, hides, self.beside, self.length))
        self.hidden += hides
        if not self.hidden:
            if tag == "form" or tag not in ("html", "body", "article", "main") and named & BESIDE:
                self.beside = Beside(self.beside, in_article, bool(named & REMARKS), self.length)
                self.all_beside.append(self.beside)
            self.has_main |= tag == "main"
            if tag in ("main", "h1") and self.beside:
                self.beside.mark("holds_main" if tag == "main" else "holds_title")
        if tag in SECTIONS:      # what an article is divided into stays one region
            self.regions += not in_article
            self.stack.append(self.stack[-1] if in_article else self.regions)

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def _end_head(self) -> None:
        """End an open head, whose end tag authors may leave out."""
        at = next((k for k, e in enumerate(self.open) if e[0] == "head"), None)
        if at is not None:
            self._close(at)

    def _end_unclosed(self, tag: str) -> None:
        """End an open ``tag`` unless a list, table or section began inside it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close(at)
            if self.open[at][0] in SECTIONS or self.open[at][0] in ("ul", "ol", "dl", "table"):
                return None

    def _close(self, at: int) -> None:
        self.end_line()
        while len(self.open) > at:
            if self._leave() in SECTIONS:
                self.stack.pop()

    def _leave(self) -> str:
        """Take the innermost element off the open ones."""
        tag, hides, around, start = self.open.pop()
        if tag == "article" and not self.hidden and self.length - start > self.longest[0]:
            self.longest = (self.length - start, around)
        self.hidden -= hides
        if self.beside is not around:
            self.beside.length = self.length - self.beside.start
            self.beside = around
        return tag

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            if self.open and self.open[-1][0] == tag:
                self._leave()
            return
        at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
        if at is None:
            self.end_line()
        else:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append((data, self.beside))
            self.length += len(data.strip())


def content_lines(lines: list[tuple[str, int, int]]) -> list[str]:
    """Lines of the regions in which the smoothed text-to-tag ratio reaches the threshold."""
    if not lines:
        return []
    ratios = np.array([len(text) / tags for text, tags, _ in lines])
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SMOOTHING ** 2))
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    best: dict[int, float] = {}
    # A line must be dense itself and stand among dense ones.
    for (_, _, region), value in zip(lines, np.minimum(smooth, ratios)):
        best[region] = max(best.get(region, 0), value)
    threshold = min(THRESHOLD * smooth.std(), max(best.values()))
    return [text for text, _, region in lines if best[region] >= threshold]


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, joined by single spaces; empty if there is none."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    return " ".join(content_lines(reader.shown_lines()))


def page_text(html: Column | str) -> Column:
    """Main text of a column of pages. NULL, empty and pages without content give an empty text."""
    def extract_batch(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype="object")

    return F.pandas_udf(extract_batch, T.StringType())(html)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
