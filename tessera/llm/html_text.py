"""The main text of web pages.

The page is read as a stream of parser events and cut into lines at block tags.
Elements that can't be content (menus, adverts, forms, scripts and the like, by
tag, role or name) are left out.  Each remaining line has a ratio of text to
tags; the ratios are smoothed over neighbouring lines, and those above one
standard deviation form the content cluster.  The article around most of that
cluster is the main text, with its short lines too.  On pages that mark no
article, the elements that hold the cluster are taken, without lines of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())
ARTICLES = frozenset(["article", "main"])
# Elements that hold other blocks; the rest matters only inside ignored ones.
CONTAINERS = frozenset("article aside body center details dialog div fieldset footer form header html main menu "
                       "nav section td".split())
# A new element of these kinds ends an open one in the same list or table.
ENDED_BY_SAME = frozenset("dd dt li option td th tr".split())
LISTS = frozenset("dl menu ol select table ul".split())

# Never content, by tag and by a word in the class, id or role.
IGNORED = frozenset("aside audio button canvas dialog footer form iframe menu nav noscript object script select "
                    "style svg template textarea title video".split())
IGNORED_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pagination popup promo promotion recommended related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
# As a whole name only: an article's own header is content.
IGNORED_NAMES = frozenset(["alert", "header", "page-header", "site-header", "top"])
# An article in one of these is a teaser or comment, not the page's content.
NEVER_AROUND = frozenset("aside dialog footer nav".split())
# Names such as has-sidebar describe a page and not the element.
DESCRIBING = frozenset(["has", "is", "no", "with", "without"])

BROKEN_TAG = re.compile("<[a-zA-Z/!?]")

# Weights of the lines two before to two after.
SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2) / np.exp(-np.arange(-2, 3) ** 2 / 2).sum()


@lru_cache(maxsize=10_000)
def names_other(name: str) -> bool:
    """Whether a class, id or role names something beside the content."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    return name.lower() in IGNORED_NAMES or (
        bool(words) and words[0] not in DESCRIBING and not IGNORED_WORDS.isdisjoint(words))


def is_named_other(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes say that it isn't content."""
    if not attrs or tag in ("html", "body", "main"):
        return False
    # Articles bear many class names, so one of them must say it by itself.
    test = IGNORED_WORDS.__contains__ if tag == "article" else names_other
    return any(name == "hidden" or name in ("class", "id", "role") and any(map(test, (value or "").split()))
               for name, value in attrs)


class Line(NamedTuple):
    text: str
    tags: int  # met since the line before
    in_links: int  # characters
    element: int  # innermost element, by number


class _Page(HTMLParser):
    """Cuts a page into lines and numbers its elements in page order.  Only those
    that can hold an article or are ignored count as elements."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.tag_of, self.parent, self.last_inside = ["html"], [0], [0]
        self.ignored, self.around_article = [False], set()
        self._hidden = [False]  # within an ignored element that can't hold an article
        self._open, self._open_tags = [0], Counter()
        self._parts, self._tags, self._in_links, self._in_link = [], 0, 0, False

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            self.lines.append(Line(text, self._tags, self._in_links, self._open[-1]))
            self._tags = self._in_links = 0

    def _start(self, tag: str, ignored: bool) -> None:
        number, parent = len(self.tag_of), self._open[-1]
        self.tag_of.append(tag)
        self.parent.append(parent)
        self.last_inside.append(number)
        self.ignored.append(ignored)
        self._hidden.append(self._hidden[parent] or ignored and tag not in CONTAINERS)
        self._open.append(number)
        self._open_tags[tag] += 1

    def _end(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``within``
        is nearer."""
        if not self._open_tags[tag]:
            return
        place = len(self._open) - 1
        while (open_tag := self.tag_of[self._open[place]]) != tag:
            if open_tag in within:
                return
            place -= 1
        for element in self._open[place:]:
            self.last_inside[element] = len(self.tag_of) - 1
            self._open_tags[self.tag_of[element]] -= 1
        del self._open[place:]

    def _mark_around_article(self) -> None:
        """Whatever its name, an element around an article isn't beside the content."""
        for element in reversed(self._open):
            if element in self.around_article:
                return
            if self.tag_of[element] not in NEVER_AROUND:
                self.around_article.add(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
            self._end("p", CONTAINERS)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = True
        if tag in ENDED_BY_SAME:
            self._end(tag, LISTS)
        if tag in VOID:
            return
        in_article = self._open_tags["article"] or self._open_tags["main"]
        ignored = (tag in IGNORED or tag == "header" and not in_article) or is_named_other(tag, attrs)
        if tag in ARTICLES and not ignored and not in_article:
            self._mark_around_article()
        if ignored or tag in CONTAINERS or self._hidden[self._open[-1]]:
            self._start(tag, ignored)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self._in_link = False
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self._hidden[self._open[-1]]:
            self._parts.append(data)
            if self._in_link:
                self._in_links += len(data)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """A comment without an end reaches to the end of the page."""
        end = super().parse_comment(start, report)
        return len(self.rawdata) if end < 0 else end

    def read(self, html: str) -> list[Line]:
        """The lines of a whole page that no ignored element holds."""
        # A tag that the page breaks off in isn't one.
        tags_end = html.rfind(">") + 1
        broken = BROKEN_TAG.search(html, tags_end)
        self.feed(html[:broken.start()] if broken else html)
        self.close()
        self.end_line()
        for element in self._open:
            self.last_inside[element] = len(self.tag_of) - 1
        dropped = []
        for element, ignored in enumerate(self.ignored):
            dropped.append(ignored and element not in self.around_article
                           or element > 0 and dropped[self.parent[element]])
        return [line for line in self.lines if not dropped[line.element]]


def content_cluster(lines: list[Line]) -> np.ndarray:
    """Marks the lines whose smoothed ratio of text to tags is high."""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), SMOOTHING, mode="valid")
    return smooth >= min(smooth.std(), smooth.max())


def main_article(page: _Page, lines: list[Line], chosen: np.ndarray) -> int | None:
    """The innermost article with over half of the cluster's text."""
    sizes = np.zeros(len(page.tag_of) + 1, np.int64)
    np.add.at(sizes, [line.element + 1 for line in lines], np.where(chosen, [len(x.text) for x in lines], 0))
    before = np.cumsum(sizes)
    holding = [e for e, tag in enumerate(page.tag_of) if tag in ARTICLES
               and 2 * (before[page.last_inside[e] + 1] - before[e]) > before[-1]]
    return max(holding, default=None)


def main_text(html: str | None) -> str:
    """The main text: blocks in page order with an empty line between them, white
    space in a block as one space.  Empty if there is none."""
    page = _Page()
    lines = page.read(html or "")
    if not lines:
        return ""
    chosen = content_cluster(lines)
    article = main_article(page, lines, chosen)
    if article is not None:
        kept = [x for x in lines if article <= x.element <= page.last_inside[article]]
    else:
        prose = [2 * x.in_links < len(x.text) for x in lines]
        around = {x.element for x, inside, own in zip(lines, chosen, prose) if inside and own}
        kept = [x for x, own in zip(lines, prose) if own and x.element in around]
    return "\n\n".join(x.text for x in kept)


def extract_texts(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars`` for each row.

    A page without main text, a null or an empty one has an empty text.
    Repeated rows are read each, broken markup as browsers would, and other
    columns are left out.
    """

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(html.as_py()) for html in batch], pa.string())

    return (pages.select("page_id", "url", texts("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(read_table(spark, data_dir, "pages"))
