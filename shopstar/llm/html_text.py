"""HTML extraction: a minimum cut separates a page's article from its boilerplate.

A page becomes a row of text blocks.  A small linear classifier says how much
each block looks like content or like boilerplate, which gives the block an
edge from the source or to the sink of a flow network.  Neighbouring blocks,
and blocks of one parent element, are tied together the more strongly the
closer they are in the document tree.  The maximum flow through the network
shows the cheapest way to part them, so a doubtful block goes with its
surroundings.

Names count as evidence, however much text an element holds.  Those such as
``has-sidebar`` describe a page's layout, and some sites put every page into one
form: an element around the page's ``main`` or first heading is no boilerplate.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as running text.
SILENT = frozenset("head title script style noscript template svg math iframe object canvas select textarea button".split())
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page's article, and those that surround it.
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
#: Words in a class, id or role that mark boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted related replies reply respond search share sharing sidebar signup "
    "skyscraper social sponsor sponsored subscribe toolbar topbar widget".split()
)
#: Those of them that can stand around a site's own heading.
HEADING_WORDS = frozenset("banner header login masthead menu nav navbar navigation toolbar topbar".split())
#: Words that mark content; beside them, a word for boilerplate says little.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
#: A word after one of these describes what the element has around or in it.
LAYOUT_WORDS = frozenset("has no with without".split())
#: Elements that can stand in a page's head.  Any other one ends it.
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: Elements for one item of running text.  Whether a link is part of the text shows in what surrounds them.
ITEM_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p td".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Classifier weights: evidence for content is positive.
BIAS = -0.4
PER_LOG_WORD = 0.6
LINKED = -4.0
IN_CONTENT_TAG = 6.0
IN_BOILERPLATE = -14.0
#: Strength of the tie between two blocks that share their parent.
TIE = 1.5


@dataclass
class Element:
    """An element of a page and the words directly in it."""

    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    #: Whether it is boilerplate wherever it stands, or unless it wraps the page.
    surely: bool = False
    maybe: bool = False
    words: int = 0
    linked: int = 0


def telling_names(attributes: str) -> frozenset[str]:
    """The words for boilerplate in an element's class, id and role."""
    found, content = set(), False
    for name in attributes.split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        found.update(w for before, w in zip(["", *words], words) if w in BOILERPLATE_WORDS and before not in LAYOUT_WORDS)
        content = content or not CONTENT_WORDS.isdisjoint(words)
    return frozenset() if content and len(found) < 2 else frozenset(found)


@dataclass
class Block:
    """A run of text between two block boundaries."""

    elements: tuple[int, ...]
    inside: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    #: The part of links around it.
    links: float = 0.0
    text: str = ""
    evidence: float = 0.0


class _BlockReader(HTMLParser):
    """Splits a page into blocks.  Open elements are kept as (tag, number);
    number 0 is the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0)]
        self.open: list[tuple[str, int]] = []
        self.current: Block | None = None
        self.silent = self.links = 0
        self.headed = False

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        parent = self.open[-1][1] if self.open else 0
        names = telling_names(" ".join(value for key, value in attrs if key in ("class", "id", "role") and value))
        surely = tag in BOILERPLATE_TAGS or any(key == "hidden" for key, _ in attrs)
        maybe = tag == "form" or (bool(names) and tag not in ("html", "body", *CONTENT_TAGS))
        if tag == "main" or (tag == "h1" and not self.headed):
            self._unmark(tag)
        if surely or maybe:
            # A form around menus or other forms wraps the page.
            for _, number in self.open:
                outer = self.elements[number]
                outer.maybe = outer.maybe and not (outer.tag == "form" and outer.names <= {"form"})
        return Element(tag, parent, names, surely, maybe)

    def _unmark(self, tag: str) -> None:
        """What holds the main element or the article's heading wraps the page."""
        around = [self.elements[number] for _, number in self.open]
        if tag == "h1" and any(e.surely or e.names & HEADING_WORDS for e in around):
            return
        self.headed = True
        for element in around:
            element.maybe = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._close_head()
        if tag == "br" and self.current:
            self.current.pieces.append(" ")
        if tag not in INLINE:
            self.current = None
            if tag not in SILENT:
                self._close_paragraph()
        if tag in VOID:
            return
        self.elements.append(self._element(tag, attrs))
        self.open.append((tag, len(self.elements) - 1))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def _close_head(self) -> None:
        """Pages may leave out the end of their head."""
        if self.open and self.open[-1][0] == "head":
            self._leave(len(self.open) - 1)

    def _close_paragraph(self) -> None:
        """A block element ends an open paragraph, and what was left open in it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == "p":
                self._leave(at)
                return
            if self.open[at][0] not in INLINE:
                return

    def _leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.current = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._leave(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._close_head()
        if self.silent:
            return
        if self.current is None:
            if not data.strip():
                return
            outer = [o for o in self.open if o[0] not in INLINE]
            self.current = Block(tuple(o[1] for o in outer), self.open[-1][1] if self.open else 0)
            self.blocks.append(self.current)
        self.current.pieces.append(data)
        if self.links:
            self.current.linked += len(data.split())

    def close(self) -> None:
        super().close()
        self._leave(0)


def element_evidence(elements: list[Element]) -> list[float]:
    """The evidence that each element gives to its text, from the outside in."""
    found = [0.0]
    for element in elements[1:]:
        outer = found[element.parent]
        # An article has a header of its own.
        header = element.tag == "header" or element.names == {"header"}
        if outer < 0 or element.surely or ((element.maybe or header) and not (header and outer > 0)):
            found.append(IN_BOILERPLATE)
        else:
            found.append(IN_CONTENT_TAG if element.tag in CONTENT_TAGS else outer)
    return found


def linked_parts(elements: list[Element]) -> list[float]:
    """The part of the words in each element, and in those inside it, that are links."""
    words, linked = [e.words for e in elements], [e.linked for e in elements]
    for at in range(len(elements) - 1, 0, -1):
        words[elements[at].parent] += words[at]
        linked[elements[at].parent] += linked[at]
    return [part / max(whole, 1) for part, whole in zip(linked, words)]


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space turned into single spaces."""
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    elements = reader.elements
    for block in reader.blocks:
        block.text = " ".join("".join(block.pieces).split())
        elements[block.inside].words += len(block.text.split())
        elements[block.inside].linked += block.linked
    evidence, linked = element_evidence(elements), linked_parts(elements)
    for block in reader.blocks:
        block.evidence = evidence[block.inside]
        holder = block.elements[-1] if block.elements else 0
        item = elements[holder].tag in ITEM_TAGS
        block.links = linked[elements[holder].parent if item else holder]
    return [block for block in reader.blocks if block.text]


def block_cost(block: Block) -> float:
    """Cost of calling the block boilerplate; negative: of calling it content."""
    words = len(block.text.split())
    return BIAS + PER_LOG_WORD * math.log1p(words) + LINKED * block.links + block.evidence


def ties(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Pairs of blocks to keep together, and how strongly: each with the next
    one, and with the next one that has the same parent."""
    latest: dict[tuple[int, ...], int] = {}
    for at, block in enumerate(blocks):
        if at:
            one, other = blocks[at - 1].elements, block.elements
            shared = sum(a == b for a, b in zip(one, other))
            yield at - 1, at, TIE / (max(len(one), len(other)) - shared + 1)
        parent = block.elements[:-1]
        if latest.get(parent, at - 1) != at - 1:
            yield latest[parent], at, TIE / 2
        latest[parent] = at


def minimum_cut(costs: list[float], edges: Iterable[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``costs`` are the nodes' capacities from the source (positive) or to the
    sink (negative); ``edges`` have a capacity in both directions.
    """
    left = list(costs)
    capacity: list[dict[int, float]] = [{} for _ in costs]
    for one, other, strength in edges:
        capacity[one][other] = capacity[one].get(other, 0.0) + strength
        capacity[other][one] = capacity[other].get(one, 0.0) + strength
    # Nodes from which the sink can't be reached any more: no later flow enters them.
    source_side = [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > 1e-9 and not source_side[start]:
            came_from = {start: start}
            waiting, end = deque([start]), None
            while waiting and end is None:
                node = waiting.popleft()
                for other, room in capacity[node].items():
                    if room > 1e-9 and other not in came_from and not source_side[other]:
                        came_from[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        waiting.append(other)
            if end is None:
                for node in came_from:
                    source_side[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came_from[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(capacity[a][b] for a, b in steps))
            for a, b in steps:
                capacity[a][b] -= flow
                capacity[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return source_side


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by line ends."""
    blocks = read_blocks(html)
    content = minimum_cut([block_cost(b) for b in blocks], ties(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every row of ``pages``.

    Returns the id, the url, ``text`` and ``n_chars`` (its code points).  A
    null or empty page, or one without content, has an empty text.  Repeated
    rows are extracted one by one.  An empty table gives no rows.
    """
    inputs = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    types = {f.name: f.dataType.simpleString() for f in inputs.schema}

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    schema = f"id {types['id']}, url {types['url']}, text string, n_chars bigint"
    return inputs.mapInArrow(extract, schema).withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
