"""Main text of web pages, with page differencing against the nearest URL.

A page is read as lines: the text of one block each.  Lines in elements made
for other things (menus, forms, adverts, comments and so on) are left out, and
a page that marks its article keeps only the lines in it.  What is left is
compared with the page whose URL is nearest on the same host and which has
another text: lines that both have, aligned by their longest common subsequence,
belong to the site's template and are deleted.  Copies of a page, under whatever
URL, are never compared with each other.

Two articles may well share a sentence.  In marked articles a shared line is
therefore deleted only at the beginning or end, and only if most articles of the
host share it there with their neighbours.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import ROW, map_rows, stored, type_of, with_row
from marketlake.operators.keys import dense_key

#: Pages are copies from this part of equal letters on; long texts, which no template has, from the second.
SAME_TEXT, SAME_LONG_TEXT, LONG_TEXT = 0.9, 0.5, 1000
NEIGHBOURS = 8  # pages looked at on either side for one with another text
LEAST_ARTICLES = 3  # that begin or end with a line, for it to be the template's
_BLOCK = 512
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_UNSEEN = frozenset("head title script style noscript template button select textarea iframe object svg canvas".split())
_ASIDE = frozenset("nav footer aside form dialog menu".split())
_MAIN = frozenset(("article", "main"))
_PLACE = r"(?:site|page|main|global|top|bottom|primary|secondary|list|area|box|bar|block|links?|items?|buttons?|form)"
_TELLING = (r"(?:nav[a-z]*|menu[a-z]*|masthead|footer|sidebar[a-z]*|ads?|advert[a-z]*|banner[a-z]*|cookies?|consent|notice[a-z]*|promo[a-z]*|sponsor[a-z]*|comments?|disqus|respond|"
            r"share|sharing|social|related|breadcrumbs?|newsletter|subscribe|popup|modal|widget[a-z]*|login|signup)")
#: A class or id that says nothing else: ``site-footer``, but not ``has-sidebar``.
_ASIDE_NAME = re.compile(rf"(?:{_PLACE}[_-]+)*{_TELLING}\d*(?:[_-]+(?:{_TELLING}|{_PLACE}|\d+))*")
_HEADER_NAME = re.compile(rf"(?:{_PLACE}[_-]+)*header")
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
_SPACE = re.compile(r"\s+")
_SEEN, _SET_ASIDE, _HIDDEN = range(3)
_OUTSIDE, _IN_MAIN, _IN_ARTICLE, _WRAPPED = range(4)
_ANYWHERE, _BEGINNING, _END = range(3)


@lru_cache(4096)
def _named_aside(names: str, marked: bool) -> bool:
    """Whether a class or id tells that an element is no main text.  A header
    in an article holds its headline."""
    return any(_ASIDE_NAME.fullmatch(name) or not marked and _HEADER_NAME.fullmatch(name) for name in names.lower().split())


class _Lines(HTMLParser):
    """Collects ``(where it stands, text)`` for each block.  Elements may be left
    open or closed out of order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        self.open: list[tuple[str, int, int]] = [("", _SEEN, _OUTSIDE)]
        self.names = Counter()  # of open elements, so that a tag without a partner costs no search
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            if text := _SPACE.sub(" ", "".join(self.text)).strip():
                self.lines.append((self.open[-1][2], text))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
            if tag not in _VOID:
                self._close_open(*(("p", "li") if tag == "li" else ("p",)))
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        _, state, place = self.open[-1]
        wrapped = state == _SET_ASIDE and tag in _MAIN and place < (_IN_ARTICLE if tag == "article" else _IN_MAIN)
        if state != _HIDDEN:
            before, named = state, dict(attrs)
            if tag in _UNSEEN or "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower():
                state = _HIDDEN
            elif wrapped:
                state = _SEEN
            elif (tag in _ASIDE or tag == "header" and not place or (named.get("role") or "").lower() in _ASIDE_ROLES
                  or (tag not in ("html", "body") and tag not in _MAIN and _named_aside(f"{named.get('class') or ''} {named.get('id') or ''}", place > _OUTSIDE))):
                state = _SET_ASIDE
            if state and not before and tag in _INLINE:
                self.text.append(" ")
        if wrapped:
            place = _WRAPPED
        elif tag in _MAIN:
            place = max(place, _IN_ARTICLE if tag == "article" else _IN_MAIN)
        self.open.append((tag, state, place))
        self.names[tag] += 1

    def _close(self, at: int) -> None:
        self.names.subtract(name for name, _, _ in self.open[at:])
        del self.open[at:]

    def _close_open(self, *tags: str) -> None:
        """A new block ends a paragraph or list item that was left open."""
        if not any(self.names[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in tags:
                self._close(at)
                return
            if name not in _INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        if not self.names[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in _INLINE and self.open[at][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], list[str]]:
    """The lines in marked articles, and the others, both without those of
    elements that never hold main text.

    An article inside such an element, say a form around the whole page, counts
    if no article stands elsewhere and it holds more text than the rest.
    Otherwise it is a teaser or a comment."""
    reader = _Lines()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    size = [0] * 4
    for place, text in reader.lines:
        size[place] += len(text)
    marked = {_IN_MAIN, _IN_ARTICLE}
    if size[_WRAPPED] and not size[_IN_ARTICLE] and size[_WRAPPED] > (size[_IN_MAIN] or size[_OUTSIDE]):
        marked.add(_WRAPPED)
    return [text for place, text in reader.lines if place in marked], [text for place, text in reader.lines if place == _OUTSIDE]


def _numbered(lines: list) -> Iterator[tuple]:
    seen = Counter()
    for line in lines:
        seen[line] += 1
        yield line, seen[line]


def common_lines(one: list, other: list) -> list[int]:
    """Places in ``one`` of a longest common subsequence with ``other``.  Of a line
    that repeats, the n-th copies correspond, so that time grows with the number
    of lines and not with its square."""
    places = {line: j for j, line in enumerate(_numbered(other))}
    ends: list[int] = []  # smallest end in ``other`` of a common subsequence of each length
    steps: list[tuple] = []
    for i, line in enumerate(_numbered(one)):
        j = places.get(line)
        if j is None:
            continue
        at = bisect_left(ends, j)
        step = (i, steps[at - 1] if at else None)
        if at == len(ends):
            ends.append(j)
            steps.append(step)
        else:
            ends[at], steps[at] = j, step
    found, step = [], steps[-1] if steps else None
    while step:
        found.append(step[0])
        step = step[1]
    return found[::-1]


def _address(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "", f"{parts.path}?{parts.query}" if parts.query else parts.path)
    except ValueError:
        return "", url or ""


def _packed(numbers: list[int], kind: str) -> bytes:
    return np.array(numbers, kind).tobytes()


def _compared(html: str | None) -> tuple[list[str], list[str], bool]:
    """The lines that may be a page's main text, its others, and whether the
    page marks an article."""
    lines, others = page_lines(html)
    return (lines, others, True) if lines else (others, [], False)


def _outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
    for row, identifier, url, html in rows:
        lines, others, marked = _compared(html)
        own = _packed([xxhash.xxh3_64_intdigest(line) for line in lines], "u8")
        yield (row, identifier, url, "\n\n".join(lines), *_address(url), xxhash.xxh3_64_intdigest(own) - (1 << 63), own, _packed([len(line) for line in lines], "u4"),
               _packed([xxhash.xxh3_64_intdigest(line) for line in others], "u8"), marked)


class _Outline(NamedTuple):
    host: str
    path: str
    content: int
    lines: list[int]
    sizes: list[int]
    others: list[int]
    marked: bool
    copies: int


def template_lines(page: _Outline, near: Iterable[_Outline]) -> list[int]:
    """Places of the lines that ``page`` shares with the first of ``near`` that
    has another text.  A page that holds all of its lines, or nearly the same
    ones, is a copy and tells nothing about the template."""
    for other in near:
        if found := common_lines(page.lines, other.lines + other.others):
            shared = sum(page.sizes[i] for i in found)
            if len(found) == len(page.lines) or shared >= (SAME_TEXT if shared < LONG_TEXT else SAME_LONG_TEXT) * max(sum(page.sizes), sum(other.sizes)):
                continue
        return found
    return []


def _at_ends(places: list[int], lines: int) -> Iterator[tuple[int, int]]:
    """Those of ascending ``places`` that begin or end a page without a gap."""
    for n, place in enumerate(places):
        if place != n:
            break
        yield place, _BEGINNING
    for n, place in enumerate(reversed(places), 1):
        if place != lines - n:
            break
        yield place, _END


def _shared(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows come by block and place.  A block also holds the neighbours of its
    first and last pages."""
    for block, members in groupby(rows, itemgetter(0)):
        places, pages = [], []
        for _, place, host, path, content, lines, sizes, others, marked, copies in members:
            places.append(place)
            pages.append(_Outline(host, path, content, np.frombuffer(lines, "u8").tolist(), np.frombuffer(sizes, "u4").tolist(), np.frombuffer(others, "u8").tolist(), marked, copies))
        for at, page in enumerate(pages):
            if places[at] // _BLOCK != block or not page.lines:
                continue
            around = [i for i in range(max(0, at - NEIGHBOURS), min(len(pages), at + NEIGHBOURS + 1)) if i != at and pages[i].host == page.host]
            around.sort(key=lambda i: (-len(commonprefix([page.path, pages[i].path])), abs(i - at), i))
            if found := template_lines(page, (pages[i] for i in around)):
                for at_line, where in _at_ends(found, len(page.lines)) if page.marked else ((i, _ANYWHERE) for i in found):
                    yield page.host, page.content, at_line, page.lines[at_line] - (1 << 63), where, page.copies


def extract_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """One row per row of ``pages``: the id, ``url``, the main ``text`` (blocks
    parted by an empty line, no text: empty) and ``n_chars``.  Null html is empty.

    Pages of a host with the same lines are one page for the comparison.  These
    are put in URL order by host and path over the whole cluster.  Every page is
    parsed once; hashes of lines and main texts travel, html doesn't.  Pages
    without a URL are compared with each other.  ``pages`` must be read from
    files."""
    source = with_row(pages.select(F.col(id_column).alias("id"), "url", "html"))
    outlines = stored(map_rows(source.select(ROW, "id", "url", "html"), _outlines, {
        ROW: "bigint", "id": type_of(pages, id_column), "url": "string", "text": "string", "host": "string", "path": "string", "content": "bigint", "lines": "binary", "sizes": "binary", "others": "binary", "marked": "boolean"}), "outlines")
    texts = outlines.groupBy("host", "content").agg(
        F.min(F.struct("path", ROW, "lines", "sizes", "others", "marked")).alias("first"), F.count(F.lit(1)).alias("copies")).select("host", "content", "first.*", "copies").drop(ROW)
    placed = dense_key(texts, ["host", "path", "content"], "place")
    blocks = F.array_distinct(F.transform(F.array(F.lit(-NEIGHBOURS), F.lit(0), F.lit(NEIGHBOURS)), lambda step: F.floor((F.col("place") + step) / _BLOCK)))
    dealt = placed.select(F.explode(blocks).alias("block"), "place", "host", "path", "content", "lines", "sizes", "others", "marked", "copies").repartition("block").sortWithinPartitions("block", "place")
    found = stored(map_rows(dealt, _shared, {"host": "string", "content": "bigint", "place": "int", "line": "bigint", "at": "int", "copies": "bigint"}), "shared-lines")
    articles = outlines.where("marked").groupBy("host").agg(F.count(F.lit(1)).alias("articles"))
    ends = found.where(F.col("at") != _ANYWHERE).select("host", "content", "line", "at", "copies").distinct()  # a page may repeat a line
    usual = ends.groupBy("host", "line", "at").agg(F.sum("copies").alias("having")).join(articles, "host").where(
        (F.col("having") >= LEAST_ARTICLES) & (2 * F.col("having") > F.col("articles"))).select("host", "line", "at")
    template = found.where(F.col("at") == _ANYWHERE).unionByName(found.join(usual, ["host", "line", "at"], "left_semi"))
    places = template.groupBy("host", "content").agg(F.collect_set("place").alias("shared"))
    # Blocks hold no line breaks, so the stored text can be parted again.
    left = F.expr("array_join(filter(split(text, '\\n\\n'), (line, i) -> not array_contains(shared, i)), '\\n\\n')")
    return outlines.select("id", "url", "text", "host", "content").join(places, ["host", "content"], "left").select(
        F.col("id").alias(id_column), "url", F.when(F.col("shared").isNull(), F.col("text")).otherwise(left).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
