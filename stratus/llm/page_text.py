"""The main text of web pages by text-to-tag ratio.

A streaming parser turns each page into lines, one for each block of text, and counts the
tags around it. The ratio of text to tags, smoothed by a Gaussian over neighbouring lines, is
high where an article runs and low in lists of links. The lines over the threshold point out
where the article is. All lines of the article or main element around that place are its text,
short ones too. On a page without such an element the place grows from the innermost element
that holds most of those lines, as long as what is added is mostly such lines too. Parts that
their tag, role or class marks as something else are left out; a class alone never rules out
what holds an article or most of its text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold an article's text.
SKIPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
def _names(words: str) -> re.Pattern[str]:
    return re.compile(rf"(?<![a-z])(?<!no[-_])(?<!has[-_])(?<!with[-_])(?<!without[-_])(?:{words})(?![a-z]|[-_]free)", re.I)


#: Parts of class names and ids of what is never an article's text, and of what is not if it
#: stands outside the article or consists of links.
NEVER_TEXT = _names(r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|gdpr|login|masthead|menu|modal|navbar|newsletter|pagination|popup|promo\w*|replies|sharing|sidebar|signup|sponsor\w*|subscribe|toolbar")
OFTEN_NOT_TEXT = _names(r"banner|footer|nav|navigation|notice|related|share|social|widget")
COMMENTS = _names("comments?|replies|reply")
#: An open element of the key's kind ends where one of these starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
#: Standard deviation of the smoothing, in lines, and the share of the selected text that points
#: out the article's place.
SIGMA, SHARE = 1.0, 0.8


class _Lines(HTMLParser):
    """Collects the blocks of text with the tags before them and the element they stand in.

    Elements are numbered in page order, so an element's number is larger than its parent's;
    0 stands for the page. Places in the stack of open elements are kept by tag and for all
    blocks, so no tag has to search the stack."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, element, characters in links
        self.tag, self.parent, self.skipped, self.names = [""], [0], [False], [""]
        self.open = [0]
        self.places: dict[str, list[int]] = {}
        self.blocks = [0]
        self.text: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[self.blocks[-1]], self.linked))
            self.tags = 0
        self.text.clear()
        self.linked = 0

    def _close(self, place: int) -> None:
        """Close the open element at a place of the stack and all in it."""
        for element in reversed(self.open[place:]):
            self.places[self.tag[element]].pop()
        del self.open[place:]
        while self.blocks[-1] >= place:
            self.blocks.pop()

    def _inside(self, *tags: str) -> bool:
        return any(self.places.get(t) for t in tags)

    def _is_skipped(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag == "article":
            return bool(COMMENTS.search(self.names[-1]))
        return (
            tag in SKIPPED
            or (tag == "header" and not self._inside("article", "main"))
            or (given.get("role") or "").lower() in SKIPPED_ROLES
            or "hidden" in given
            or given.get("aria-hidden") == "true"
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            while len(self.blocks) > 1:
                name = self.tag[self.open[self.blocks[-1]]]
                if not (name == "p" and tag != "br" or tag in ENDED_BY.get(name, ())):
                    break
                self._close(self.blocks[-1])
        if tag not in VOID:
            given, parent = dict(attrs), self.open[-1]
            self.names.append(f"{given.get('class') or ''} {given.get('id') or ''}")
            self.skipped.append(self.skipped[parent] or self._is_skipped(tag, given))
            self.places.setdefault(tag, []).append(len(self.open))
            if tag not in INLINE:
                self.blocks.append(len(self.open))
            self.open.append(len(self.tag))
            self.tag.append(tag)
            self.parent.append(parent)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        # The end of an inline element doesn't close the block that it stands in.
        if self._inside(tag) and (tag not in INLINE or self.places[tag][-1] > self.blocks[-1]):
            self._close(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1]]:
            self.text.append(data)
            if self._inside("a"):
                self.linked += len(data)


def _content(lines: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Which lines have a high ratio of text to tags, with their neighbours."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SIGMA) ** 2)
    smooth = np.convolve(ratio, kernel)[3:-3] / np.convolve(np.ones(len(ratio)), kernel)[3:-3]
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str | None) -> str:
    """The blocks of a page's article in page order, joined by one space; empty if none."""
    page = _Lines()
    page.feed(UNFINISHED_TAG.sub("", html or ""))
    page.close()
    page.end_line()
    tags, parents = page.tag, page.parent

    def sums(values: list[tuple[int, int]]) -> list[int]:
        """The sum of all values in each element, given as (element, value)."""
        total = [0] * len(tags)
        for element, value in values:
            total[element] += value
        for element in range(len(tags) - 1, 0, -1):
            total[parents[element]] += total[element]
        return total

    def within(chosen: list[bool]) -> list[bool]:
        """Which elements are chosen or stand in a chosen one."""
        for element in range(1, len(tags)):
            chosen[element] = chosen[element] or chosen[parents[element]]
        return chosen

    marked = [t in ("article", "main") and not skipped for t, skipped in zip(tags, page.skipped)]
    size, linked = sums([(e, len(t)) for t, _, e, _ in page.lines]), sums([(e, n) for _, _, e, n in page.lines])
    articles, in_article = sums([(e, 1) for e, m in enumerate(marked) if m]), within(marked.copy())

    def is_other(element: int) -> bool:
        names = page.names[element]
        main = 2 * size[element] > size[0] and (in_article[element] or not articles[0])
        if not names.strip() or articles[element] or main:
            return False
        often = not in_article[element] or 2 * linked[element] > size[element]
        return bool(NEVER_TEXT.search(names) or often and OFTEN_NOT_TEXT.search(names))

    other = within([is_other(e) for e in range(len(tags))])
    lines = [line for line in page.lines if not other[line[2]]]
    if not lines:
        return ""
    content = _content(lines)
    size, held = sums([(e, len(t)) for t, _, e, _ in lines]), sums([(e, len(t)) for (t, _, e, _), c in zip(lines, content) if c])
    # The last element that holds enough is the innermost one.
    place = max(e for e, n in enumerate(held) if n >= SHARE * held[0] and tags[e] != "p")
    path = [place]
    while path[-1]:
        path.append(parents[path[-1]])
    around = [e for e in path if marked[e]]
    if around:  # an article inside another one is a part of it
        place = min(around, key=lambda e: (tags[e] != "article", e))
    else:
        for wider in path[1:]:
            if 2 * (held[wider] - held[place]) < size[wider] - size[place]:
                break
            place = wider
    inside = within([e == place for e in range(len(tags))])
    return " ".join(text for text, _, element, _ in lines if inside[element])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])


def page_text(pages: DataFrame) -> DataFrame:
    """The rows of `pages` (page_id, url, html) with text, the page's article without menus,
    notices, forms, comments and the like, and n_chars, its code points. Character references
    are decoded, white space inside a block becomes one space, and blocks are joined by one.
    A null, empty or cut-off page gives what text it has; without any, the text is empty."""
    found = pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
