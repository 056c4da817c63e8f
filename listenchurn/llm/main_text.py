"""The main text of web pages, by scoring the containers of their paragraphs.

Every paragraph gives points for its length and its commas to the element
around it, and half of them to the one around that, and so on. An element's
points count less the more of its text lies in links. The element with the
most points holds the article; elements beside it that score well or read like
prose belong to it too. Parts that their tag, role, class or id marks as menus,
adverts, notices, comments and the like are left out before scoring. A form or
marked part that holds most of the page's text is its layout, though, such as
"content has-sidebar", and is read like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
SKIPPED = frozenset("aside button canvas datalist dialog fieldset footer form head iframe input menu nav noscript object "
                    "script select style svg template textarea title".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is part of the surrounding line.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that end where another of the same group starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
#: Elements that an implied end doesn't reach beyond.
BARRIERS = frozenset("table ul ol dl div article section main body blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark parts which aren't the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|disqus|footer|"
    r"gdpr|masthead|menu|modal|nav\w*|newsletter|notices?|paginat\w*|pager|popup|promo\w*|recommend\w*|related|"
    r"replies|share|sharing|sidebar|signup|site-header|page-header|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Of these, parts that may have more text than the article; as a layout they hold the page's main heading or element.
WORDY = re.compile(r"(?:^|[\s_-])(?:comments?|consent|cookies?|copyright|disclaimer|disqus|gdpr|modal|notices?|popup|replies)"
                   r"(?:$|[\s_-])", re.I)
#: A run of this many links or more that is mostly link text is a menu.
MENU_LINKS = 3


class Element:
    """A block of the page, with its child blocks and lines of text in order."""

    __slots__ = ("tag", "parent", "content", "points", "length", "linked", "links")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent, self.content = tag, parent, []
        self.points = 0.0
        self.length = self.linked = self.links = 0

    def link_density(self) -> float:
        return self.linked / self.length if self.length else 0.0


#: Within a skipped part, text in these doesn't speak for keeping it.
UNREAD = SKIPPED - {"form"} | {"a"}


class Part:
    """A form or marked block that was skipped: where it starts, and its text outside links."""

    __slots__ = ("at", "length", "counts")

    def __init__(self, at: tuple[int, int], counts: bool):
        self.at, self.length, self.counts = at, 0, counts


class PageReader(HTMLParser):
    """Builds the tree of blocks, without the parts that are skipped, except those that start at a place in `layout`."""

    def __init__(self, layout: set[tuple[int, int]]):
        super().__init__(convert_charrefs=True)
        self.layout, self.length = layout, 0
        self.parts: list[Part] = []
        self.part: Part | None = None  # the one being skipped
        self.root = self.block = Element("body", None)
        self.open = [("body", self.root)]  # open tags, with the block that each started
        self.line: list[str] = []
        self.line_linked = self.line_links = 0
        self.skipping: list[str] = []  # open tags within a skipped part
        # How many of either are open, by name, so that a page with many unclosed tags isn't searched for each.
        self.named, self.skipped = Counter(["body"]), Counter()

    def end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            self.block.content.append(text)
            self.block.length += len(text)
            self.block.linked += min(self.line_linked, len(text))
            self.block.links += self.line_links
        self.line, self.line_linked, self.line_links = [], 0, 0

    def end(self, depth: int) -> None:
        """End all open tags from `depth` on."""
        ended = next((block for _, block in self.open[depth:] if block), None)
        if ended:
            self.end_line()
            self.block = ended.parent
        self.named.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]

    def close(self) -> None:
        super().close()
        self.end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            if tag not in VOID:
                self.skipping.append(tag)
                self.skipped[tag] += 1
            if self.part and tag in ("h1", "main"):
                self.part.counts = True
            return
        if tag in VOID or tag in ("html", "body"):
            if tag in ("br", "hr", "img"):
                self.line.append(" ")
            return
        block = tag not in INLINE
        if block:
            self.end_line()
            ended = CLOSED_BY.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1) if any(self.named[t] for t in ended) else ():
                if self.open[depth][0] in ended:
                    self.end(depth)
                    break
                if self.open[depth][0] in BARRIERS:
                    break
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        in_article = self.named["article"] or self.named["main"]
        never = ((tag in SKIPPED and tag != "form") or (tag == "header" and not in_article)
                 or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs))
        marked = tag == "form" or (marks and tag not in ("article", "main") and MARKS.search(marks))
        if never or (marked and self.getpos() not in self.layout):
            self.skipping, self.skipped, self.part = [tag], Counter([tag]), None
            if block and not never:
                self.part = Part(self.getpos(), not WORDY.search(marks))
                self.parts.append(self.part)
            return
        if block:
            self.block = Element(tag, self.block)
            self.block.parent.content.append(self.block)
        if tag == "a":
            self.line_links += 1
        self.open.append((tag, self.block if block else None))
        self.named[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            if self.skipped[tag]:
                ended = None
                while ended != tag:
                    ended = self.skipping.pop()
                    self.skipped[ended] -= 1
            elif self.named[tag] and tag not in INLINE | {"p"}:
                self.skipping = []  # the skipped part was never closed, but what holds it ends here
                self.handle_endtag(tag)
            return
        for depth in range(len(self.open) - 1, 0, -1) if self.named[tag] else ():
            if self.open[depth][0] == tag:
                self.end(depth)
                return
            if tag in INLINE and self.open[depth][1]:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.line.append(data)
            if self.named["a"]:
                self.line_linked += len(data)
            else:
                self.length += len(data.strip())
        elif self.part and not any(self.skipped[t] for t in UNREAD):
            self.part.length += len(data.strip())


def read_page(html: str) -> Element:
    """The page's tree of blocks. Each part that turns out to be layout is read again as such."""
    layout: set[tuple[int, int]] = set()
    while True:
        reader = PageReader(layout)
        reader.feed(html)
        reader.close()
        parts = [p for p in reader.parts if p.counts]
        total = reader.length + sum(p.length for p in parts)
        found = {p.at for p in parts if 2 * p.length > total}
        if not found:
            return reader.root
        layout |= found


def _walk(element: Element) -> Iterator[Element]:
    """The elements below and including this one, children first."""
    stack, order = [element], []
    while stack:
        order.append(one := stack.pop())
        stack += [c for c in one.content if isinstance(c, Element)]
    return reversed(order)


def _lines(element: Element) -> Iterator[str]:
    stack: list[Element | str] = [element]
    while stack:
        one = stack.pop()
        if isinstance(one, str):
            yield one
        elif one.links < MENU_LINKS or one.link_density() <= 0.5 or one.tag == "p":
            stack += reversed(one.content)


def main_text(html: str | None) -> str:
    """The article's blocks of text, one a line; empty if there are none."""
    elements = list(_walk(read_page(html or "")))
    for one in elements:
        own = [c for c in one.content if isinstance(c, str)]
        if own and one.tag not in HEADINGS:
            points = len(own) + sum(t.count(",") + min(len(t) / 100, 3) for t in own)
            # A paragraph's text counts for what holds it; text right in a container, for that container.
            around = one.parent if one.tag in ("p", "pre", "td", "li", "blockquote") and one.parent else one
            while around and points > 0.01:
                around.points += points
                around, points = around.parent, points / 2
        if one.parent:
            one.parent.length += one.length
            one.parent.linked += one.linked
            one.parent.links += one.links
    score = {id(e): e.points * (1 - e.link_density()) for e in elements}
    best = max(reversed(elements), key=lambda e: score[id(e)])
    # An article may be split into parts: all of it counts, not only its best part.
    around = best
    while around:
        if around.tag in ("article", "main"):
            best = around
            break
        around = around.parent
    if not best.parent:
        return "\n".join(_lines(best))
    least = max(2.0, score[id(best)] / 5)
    kept = [c for c in best.parent.content if c is best or isinstance(c, Element) and (
        score[id(c)] >= least or c.tag in HEADINGS or c.tag == "p" and c.length > 80 and c.link_density() < 0.25)]
    return "\n".join(line for c in kept for line in _lines(c))


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Replace each page's html by `text`, its main text.

    White space within a block is one space; blocks are joined by line ends in
    page order. Null and empty pages, and those without text, give an empty
    text. Other columns, and repeated rows, stay as they are.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*others, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), texts], [*others, "text"])

    return pages.select(*others, html_col).mapInArrow(run, schema)
