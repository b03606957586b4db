"""Main text of web pages by composite text density.

Article text has many characters per tag and few of them in links. Each element gets
such a density, and the element whose children's densities have the largest sum holds
the article. The lowest density on the way from it to the body is the least that other
parts need to belong to it as well. Around that element, the page's article counts whole, except groups of links, as
titles and short paragraphs are not dense. It is what the page marks as its article or else its main part; without
a mark, the smallest element around the densest one that also holds a heading of the highest level.
Elements that name themselves as menus, adverts and the like never take part.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_NEVER = frozenset("script style noscript template head title nav footer aside form button select textarea iframe object svg canvas video audio dialog menu".split())
#: Words of a class, id or role that mark an element as something other than the article.
_ASIDE_WORDS = frozenset(
    """ad ads adbox advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notification pagination
    popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: An open element of the first kind ends where one of the second begins.
_ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
#: Words that only describe a container, so that ``related-posts`` still names an aside where ``related-work`` does not.
_CONTAINER_WORDS = frozenset(
    """area article bar block body bottom box button buttons container content form group inner item items left link links list
    main module outer panel post posts right section sign signup slot top unit up wrap wrapper""".split()
)
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_LISTS = frozenset("ul ol dl table".split())
_SINGLE = frozenset([*_HEADINGS, *"p blockquote pre figcaption address".split()])
_NAMES = re.compile(r"[A-Za-z0-9]+")


class _Page(HTMLParser):
    """Block elements in page order with their counts, and the text between their borders."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, element number or -1 where nothing counts, in a link
        self.depths: dict[str, list[int]] = {}  # by tag, where it stands among the open ones
        self.block_depths: list[int] = []
        self._push("", 0)
        self.parent, self.tag = [-1], [""]
        self.tags, self.chars, self.link_chars, self.links = [1], [0], [0], [0]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0

    def _push(self, tag: str, element: int) -> None:
        self.depths.setdefault(tag, []).append(len(self.open))
        if tag not in _INLINE:
            self.block_depths.append(len(self.open))
        self.open.append((tag, element, tag == "a" or tag in _INLINE and self.open[-1][2]))

    def _close(self, depth: int) -> None:
        """End the open element at ``depth`` and all within it."""
        while len(self.open) > depth:
            tag = self.open.pop()[0]
            self.depths[tag].pop()
            if tag not in _INLINE:
                self.block_depths.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.depths.get("head") and (tag == "body" or self.open[-1][0] == "head" and tag not in _IN_HEAD):
            self._close(self.depths["head"][-1])
        if tag == "br":
            self.texts.append((self.open[-1][1], self.block, " "))
        if tag not in _INLINE:
            self.block += 1
            for depth in reversed(self.block_depths):
                name = self.open[depth][0]
                if name == "p" or tag in _ENDED_BY.get(name, ()):
                    self._close(depth)
                    break
                if name not in _ENDED_BY:
                    break
        if tag in _VOID:
            return
        above = self.open[-1][1]
        if above < 0 or self._aside(tag, attrs):
            self._push(tag, -1)
            return
        if tag in _INLINE:  # part of its block, which has one tag more
            self._push(tag, above)
            self.tags[above] += 1
            self.links[above] += tag == "a"
            return
        self._push(tag, len(self.tag))
        self.parent.append(above)
        self.tag.append(tag)
        for counts, first in ((self.tags, 1), (self.chars, 0), (self.link_chars, 0), (self.links, 0)):
            counts.append(first)

    def _aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = self.depths.get("article") or self.depths.get("main")
        if tag in _NEVER or tag == "header" and not in_article:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role") and value and any(_names_aside(v, bool(in_article)) for v in value.lower().split()):
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.block += 1
        depths = self.depths.get(tag)
        if depths and (tag not in _INLINE or depths[-1] > self.block_depths[-1]):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        _, at, in_link = self.open[-1]
        if at >= 0:
            self.texts.append((at, self.block, data))
            n = len(data.strip())
            self.chars[at] += n
            self.link_chars[at] += n * in_link


def _names_aside(name: str, in_article: bool) -> bool:
    """Whether a class, id or role names something beside the article; within it, no part may name a topic."""
    words = _NAMES.findall(name)
    if not in_article:
        return not _ASIDE_WORDS.isdisjoint(words)
    known = [w in _ASIDE_WORDS and w != "search" for w in words]
    return any(known) and all(k or w in _CONTAINER_WORDS or w.isdigit() for k, w in zip(known, words))


def main_text(html: str) -> str:
    """The article of one page: a line per block, white space as single spaces."""
    page = _Page()
    page.feed(html)
    page.close()
    size = len(page.tag)
    parent, tags, chars, link_chars, links = page.parent, page.tags, page.chars, page.link_chars, page.links
    end = list(range(1, size + 1))
    for i in range(size - 1, 0, -1):
        above = parent[i]
        chars[above] += chars[i]
        link_chars[above] += link_chars[i]
        links[above] += links[i]
        tags[above] += tags[i]
        end[above] = max(end[above], end[i])
    if not chars[0]:
        return ""
    in_links = link_chars[0] / chars[0]
    density, total = [0.0] * size, [0.0] * size
    for i in range(size - 1, -1, -1):
        c, linked = chars[i], max(link_chars[i], 1)
        if c:
            base = math.log(c / max(c - link_chars[i], 1) * link_chars[i] + in_links * c + math.e)
            density[i] = max(0.0, c / tags[i] * math.log(max(c / linked * tags[i] / max(links[i], 1), 1.0)) / base)
        if i:
            total[parent[i]] += density[i]
    best = max(range(size), key=total.__getitem__) if size > 1 else 0
    least, path, i = density[best], {best}, best
    while parent[i] > 0:
        i = parent[i]
        path.add(i)
        least = min(least, density[i])
    marked = min((i for i in path if page.tag[i] == "article"), default=0) or min((i for i in path if page.tag[i] == "main"), default=0)
    whole = marked
    if not marked:
        top = min((t for t in page.tag if t in _HEADINGS), default=None)
        headings = [i for i, t in enumerate(page.tag) if t == top]
        whole = max((i for i in path if bisect_left(headings, i) < bisect_left(headings, end[i])), default=0)
    chosen, i, group = [], 0, 0  # up to ``group`` lie parts of a group of links
    while i < size:  # whole elements, from the outside in
        if whole and whole <= i < end[whole]:
            tag = page.tag[i]
            belongs = 2 * link_chars[i] <= chars[i] or i >= group and (tag in _SINGLE or tag not in _LISTS and links[i] < 2)
            if not belongs and i not in path:
                group = max(group, end[i])
        elif marked:  # beside a marked article, a single paragraph is not enough
            belongs = density[i] >= least and total[i] > 0
        else:
            follower = end[i] if page.tag[i] in _HEADINGS and end[i] < size and parent[end[i]] == parent[i] else i
            belongs = density[follower] >= least
        if i == best or i and i not in path and belongs:
            chosen.append((i, end[i]))
            i = end[i]
        else:
            if whole and i in path and i >= whole:  # text between the parts
                chosen.append((i, i + 1))
            i += 1
    blocks: dict[int, list[str]] = {}
    inside: set[int] = set()
    for first, last in chosen:
        inside.update(range(first, last))
    for element, block, text in page.texts:
        if element in inside:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Whole rows as ``page`` with the ``text`` of their article and its length ``n_chars``.

    A page without text, or without html, has an empty text. Each row is read by
    itself, so repeated rows repeat in the result.
    """
    rows = pages.select(F.struct("*").alias("page"))
    schema = pages.select(F.struct("*").alias("page")).schema.add("text", "string").add("n_chars", "long")
    place = pages.columns.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(0).flatten()[place]]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), lengths], ["page", "text", "n_chars"])

    return rows.mapInArrow(extract, schema)
