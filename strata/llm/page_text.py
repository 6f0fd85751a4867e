"""Main text of web pages by minimum cuts.

A page is read into blocks of text. Each block gets a cost for being called
content and one for being called boilerplate: the log-odds of a logistic
classifier over the shape of the text, plus a fixed amount where markup names
the region (an article, a menu, an advert). Neighbouring blocks, and blocks in
the same element, are tied together, since content comes in long stretches. The
cheapest labelling is the minimum cut between both sides, found by maximum flow.

No page comes labelled. The classifier learns from blocks whose markup names
their region, on a bounded sample of pages, and starts from the weights below,
which hold where a sample has no such blocks.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample
from strata.sources.tables import read_table

# Elements whose text is never shown as part of the page.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "textarea",
          "select", "button", "canvas", "audio", "video", "math"}
# Hidden elements that hold no markup: what looks like a tag in them is text.
RAW = "script|style|title|textarea|noscript|iframe"
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# A start tag of the key ends an open element of these names before it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# Elements that such an implied end doesn't reach beyond.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "aside", "nav", "footer", "header", "form",
          "body", "blockquote", "td", "th", "li"}

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "address", "fieldset"}
CONTENT_ROLES = {"main", "article"}
# Words of class names, ids and roles.
CONTENT_WORDS = {"article", "content", "post", "entry", "story", "body", "main", "text"}
BOILERPLATE_WORDS = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored",
    "promo", "promotion", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager",
    "toolbar", "header", "masthead", "topbar", "footer", "copyright", "legal", "disclaimer", "sidebar", "aside",
    "complementary", "contentinfo", "widget", "related", "recommended", "recommendations", "trending", "popular",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal", "dialog",
    "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "paywall", "search", "form", "comment",
    "comments", "disqus", "respond", "reply", "replies", "discussion", "share", "sharing", "social", "tags"}

# Log-odds of content in a region that markup names.
REGION_COST = 6.0
# The text's shape counts for less than that.
SHAPE_LIMIT = 2.5
# What it costs to tell neighbouring blocks apart, and blocks that follow each other in one element.
NEIGHBOUR_COST = 0.4
SIBLING_COST = 0.8

# Per block: constant, words (log), share of linked characters, sentence ends, is a heading or paragraph.
START_WEIGHTS = np.array([-0.5, 0.5, -4.0, 0.5, 1.0])
START_PRECISION = 5.0
SAMPLE_PAGES = 2000
SAMPLE_BLOCKS = 20_000

_markup = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_split_names = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
_sentence_ends = re.compile(r"[.!?…。！？](?:\s|$)").findall


@dataclass
class Block:
    """A stretch of text between block elements; ``region`` is 1 in content, -1 in boilerplate, 0 if unnamed."""

    text: str
    linked: int
    region: int
    parent: int
    prose: bool

    def shape(self) -> list[float]:
        return [1.0, np.log1p(len(self.text.split())), min(self.linked / len(self.text), 1.0),
                min(len(_sentence_ends(self.text)), 3), float(self.prose)]


@dataclass
class _Element:
    name: str
    number: int
    region: int
    hidden: bool


def _region(name: str, attributes: str, outer: int) -> int:
    """Region that an element opens; unnamed ones belong to that around them."""
    if name in ("html", "body"):
        return outer
    words = {w.lower() for found in _names.findall(attributes) for w in _split_names("".join(found))}
    if words & BOILERPLATE_WORDS and not (name in CONTENT_TAGS or outer == 1 and name in ("p", "h1", "header")):
        return -1
    if name in BOILERPLATE_TAGS:
        # An article's own header holds its title, and some sites put the whole page in a form.
        return outer if name == "header" and outer == 1 else -1
    if name in CONTENT_TAGS or (words & CONTENT_WORDS and outer == 0):
        return 1
    return outer


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    stack: list[_Element] = field(default_factory=lambda: [_Element("", 0, 0, False)])
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    elements: int = 0

    def add_text(self, text: str) -> None:
        if text and not self.stack[-1].hidden:
            self.parts.append(text)
            if any(e.name == "a" for e in self.stack[-4:]):
                self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            outer = next((e for e in reversed(self.stack) if e.name not in INLINE), self.stack[0])
            place = self.stack.index(outer)
            prose = outer.name == "p" or re.fullmatch("h[1-6]|blockquote|pre", outer.name) is not None
            self.blocks.append(Block(text, self.linked, outer.region, self.stack[max(place - 1, 0)].number, prose))
        self.parts, self.linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.parts.append("\n")
        if name not in INLINE:
            self.end_block()
            self.close_implied(name)
        if name not in VOID:
            outer = self.stack[-1]
            self.elements += 1
            self.stack.append(_Element(name, self.elements, _region(name, attributes, outer.region),
                                       outer.hidden or name in HIDDEN))

    def close_implied(self, name: str) -> None:
        ended = ENDS.get(name, set()) | {"p"}
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].name in ended:
                del self.stack[place:]
                return
            if self.stack[place].name in SCOPES:
                return

    def close(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].name == name:
                del self.stack[place:]
                return
            if name in INLINE and self.stack[place].name not in INLINE:
                return


def read_blocks(page: str) -> list[Block]:
    """Blocks of text of a page, in order. Any string can be read, however broken its markup."""
    state, end = _Page(), 0
    for found in _markup.finditer(page):
        state.add_text(page[end:found.start()])
        end = found.end()
        if name := found[3]:
            if found[2]:
                state.close(name.lower())
            else:
                state.open(name.lower(), found[4])
    state.add_text(page[end:])
    state.end_block()
    return state.blocks


def content_side(gains: np.ndarray, ties: list[tuple[int, int, float]]) -> np.ndarray:
    """Nodes on the source side of the smallest minimum cut.

    A positive gain is a node's capacity from the source, a negative one its
    capacity to the sink; ``ties`` are (node, node, capacity both ways). Flow is
    pushed along the shortest open path from one source node after another. What
    such a search visits without reaching the sink lies behind the cut for good.
    """
    left = gains.astype(float).tolist()
    edges: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in ties:
        edges[a][b] = edges[a].get(b, 0.0) + capacity
        edges[b][a] = edges[b].get(a, 0.0) + capacity
    kept = np.zeros(len(left), bool)
    for source in range(len(left)):
        while left[source] > 1e-12 and not kept[source]:
            before, waiting, sink = {source: -1}, deque([source]), -1
            while waiting and sink < 0:
                node = waiting.popleft()
                for other, capacity in edges[node].items():
                    if capacity > 1e-12 and other not in before and not kept[other]:
                        before[other] = node
                        if left[other] < -1e-12:
                            sink = other
                            break
                        waiting.append(other)
            if sink < 0:
                kept[list(before)] = True
                break
            path, node = [], sink
            while node != source:
                path.append((before[node], node))
                node = before[node]
            flow = min(left[source], -left[sink], *(edges[a][b] for a, b in path))
            left[source] -= flow
            left[sink] += flow
            for a, b in path:
                edges[a][b] -= flow
                edges[b][a] += flow
    return kept


def main_text(page: str, weights: np.ndarray = START_WEIGHTS) -> str:
    """The page's content blocks, one per line."""
    blocks = read_blocks(page)
    if not blocks:
        return ""
    shapes = np.clip(np.array([b.shape() for b in blocks]) @ weights, -SHAPE_LIMIT, SHAPE_LIMIT)
    gains = shapes + REGION_COST * np.array([b.region for b in blocks])
    ties, last = [], {}
    for number, block in enumerate(blocks):
        if number:
            ties.append((number - 1, number, NEIGHBOUR_COST))
        if block.parent in last:
            ties.append((last[block.parent], number, SIBLING_COST))
        last[block.parent] = number
    return "\n".join(b.text for b, kept in zip(blocks, content_side(gains, ties)) if kept)


def fit_shape_weights(pages: DataFrame, html_col: str = "html", max_pages: int = SAMPLE_PAGES,
                      max_blocks: int = SAMPLE_BLOCKS) -> np.ndarray:
    """Classifier weights from blocks whose region is named, on at most that many pages and blocks."""
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [[b.region, *b.shape()] for page in batch.column("html") for b in read_blocks(page.as_py()) if b.region]
            yield pa.record_batch([pa.array(named, pa.list_(pa.float64()))], names=["row"])

    rows = pages.where(F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))
    sample = bounded_sample(rows, F.col("html"), max_pages).mapInArrow(shapes, "row array<double>")
    found = np.array([r["row"] for r in bounded_sample(sample, F.col("row"), max_blocks).collect()])
    weights = START_WEIGHTS.copy()
    if not len(found):
        return weights
    target, design = found[:, 0] > 0, found[:, 1:]
    precision = START_PRECISION * np.eye(len(weights))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + precision
        weights += np.clip(np.linalg.solve(
            hessian, design.T @ (target - p) - precision @ (weights - START_WEIGHTS)), -1, 1)
    return weights


def extract_text(pages: DataFrame, weights: np.ndarray, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` in place of the markup; a null page has an empty one.

    A column ``text`` of the input is replaced; all others are kept.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(html_col)]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in kept) + "text string"
    return pages.select(*kept, html_col).mapInArrow(scan, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_shape_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
