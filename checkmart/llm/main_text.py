"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text. Each block gets a cost for being called content and one
for being called boilerplate. They come from its markup (navigation, adverts, comments, an
article's body) and from a classifier that judges its wording: length, links, punctuation.
Blocks next to each other, and blocks of the same part of the page, pay for getting
different labels. The cheapest
labelling of all blocks together is a minimum cut, found by maximum flow: a short paragraph
amid an article stays, a long sentence within a menu goes.

The classifier learns from the table itself: blocks inside an article or a main element are
examples of content, those inside navigation, footers and asides of boilerplate. It reads a
sample of about ``SAMPLE_PAGES`` pages; without examples of both kinds, the markup decides.

A null or empty page has no blocks and gives an empty text. Scripts, styles, comments and the
page's head are never text. Broken markup is read as far as it goes: unclosed elements end
with their parent. Repeated pages are read each time; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.sources.tables import read_table

SAMPLE_PAGES = 2_000

# Elements whose content is no text of the page.
SILENT = {"script", "style", "head", "title", "noscript", "template", "svg", "math", "canvas", "iframe", "object", "audio",
          "video", "select", "textarea", "button", "datalist"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold one text each; their parent is the part of the page they belong to.
TEXTS = HEADINGS | {"p", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "figcaption", "address", "summary"}
# Elements that end an open one of these kinds just above them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}

# What markup says for content, by element and by the words in class, id and role.
CONTENT, BOILERPLATE, COMMENTS = 5.0, -9.0, -14.0
CONTENT_TAGS, BOILERPLATE_TAGS = {"article", "main"}, {"nav", "footer", "aside", "form", "dialog", "menu"}
CONTENT_NAMES = {"article", "main", "content", "post", "entry", "story"}
COMMENT_NAMES = {"comment", "comments", "disqus", "discussion", "replies", "reply", "respond"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "copyright", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notification", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: The most that wording counts, and what neighbours pay for different labels.
MOST_WORDING, NEXT_BLOCK, SAME_PART = 2.5, 0.5, 1.0


class Block(NamedTuple):
    """A block of text, the part of the page it belongs to and what its markup says for content."""

    text: str
    link_share: float
    is_heading: bool
    part: int
    in_content: bool
    against: float


class _Element(NamedTuple):
    tag: str
    part: int
    silent: bool
    in_content: bool
    against: float


class _Reader(HTMLParser):
    """Collects the blocks of a page. Inline elements don't end a block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.around = [_Element("", 0, False, False, 0.0)]
        self.tags: Counter[str] = Counter()
        self.elements, self.texts, self.linked, self.in_link = 0, [], 0, False

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            inner = self.around[-1]
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), inner.tag in HEADINGS, inner.part, inner.in_content, inner.against))
        self.texts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
        elif tag == "br":
            self.texts.append(" ")
        elif tag not in VOID:
            self.end_block()
            while self.around[-1].tag in ENDS.get(tag, ()) or (self.around[-1].tag == "p" and tag not in SILENT):
                self.tags[self.around.pop().tag] -= 1
            parent = self.around[-1]
            self.elements += 1
            in_content, against = _markup(tag, attrs, parent)
            self.around.append(_Element(tag, parent.part if tag in TEXTS else self.elements, parent.silent or tag in SILENT, in_content, against))
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
        elif self.tags[tag]:
            self.end_block()
            self.in_link = False
            while True:
                ended = self.around.pop().tag
                self.tags[ended] -= 1
                if ended == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.around[-1].silent:
            self.texts.append(data)
            self.linked += len(data) * self.in_link


def _markup(tag: str, attrs: list[tuple[str, str | None]], parent: _Element) -> tuple[bool, float]:
    """Whether an element lies in an article, and the strongest sign against content around it."""
    if tag in ("html", "body"):
        return parent.in_content, parent.against
    names = {part.lower() for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()
             if not name.startswith(("has-", "no-", "with-")) for part in NAME_PART.findall(name)} if attrs else set()
    in_content = parent.in_content or tag in CONTENT_TAGS or not names.isdisjoint(CONTENT_NAMES)
    sign = 0.0
    if not names.isdisjoint(COMMENT_NAMES):
        sign = COMMENTS
    elif tag in BOILERPLATE_TAGS or not names.isdisjoint(BOILERPLATE_NAMES) or ((tag == "header" or "header" in names) and not parent.in_content):
        sign = BOILERPLATE
    return in_content, min(parent.against, sign)


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in page order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


# ---- the classifier ---------------------------------------------------------

def wording(block: Block) -> tuple[float, ...]:
    """What the classifier sees of a block."""
    return (np.log1p(block.text.count(" ") + 1), block.link_share, float(block.text[-1] in ".!?:;\u3002\uff01\uff1f\u2026\"'\u201d\u00bb"),
            block.text.count(",") / len(block.text), float(block.is_heading))


FEATURES = 5


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, sums and products of the features of a task's example blocks, by label."""
    totals = np.zeros((2, FEATURES + 1, FEATURES + 1))
    for pages in batches:
        for html in pages["html"]:
            for block in read_blocks(html):
                if block.in_content != (block.against < 0):
                    x = np.array((1.0, *wording(block)))
                    totals[int(block.in_content)] += np.outer(x, x)
    yield pd.DataFrame([(label, i, j, totals[label, i, j]) for label in (0, 1) for i in range(FEATURES + 1) for j in range(FEATURES + 1)],
                       columns=["label", "i", "j", "total"])


def train(pages: DataFrame) -> np.ndarray:
    """Weights of a linear discriminant between article and boilerplate wording, the constant first."""
    share = SAMPLE_PAGES / max(pages.count(), 1)
    drawn = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_003)) < share * 1_000_003).select("html")
    totals = np.zeros((2, FEATURES + 1, FEATURES + 1))
    for r in drawn.mapInPandas(_examples, "label int, i int, j int, total double").groupBy("label", "i", "j").agg(F.sum("total").alias("total")).collect():
        totals[r.label, r.i, r.j] = r.total
    counts = totals[:, 0, 0]
    if not counts.all():
        return np.zeros(FEATURES + 1)
    means = totals[:, 0, 1:] / counts[:, None]
    within = sum(totals[k, 1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)) / 2
    weights = np.linalg.solve(within + 0.01 * np.identity(FEATURES), means[1] - means[0])
    return np.array([-weights @ means.sum(axis=0) / 2, *weights])


# ---- the cut ----------------------------------------------------------------

def cheapest_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that costs least: True for content. A block with a positive score pays it when it is
    called boilerplate, one with a negative score pays its amount when called content, and each edge is
    paid when its ends differ. Of equally cheap labellings, the one with the least content is taken.

    Flow runs from blocks with a positive score to the nearest with a negative one. Blocks reached from one
    that can send no more are content: no path leads out of them any more, so they are not searched again.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, cost in edges:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + cost
    left, content = list(scores), [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                at = queue.popleft()
                for to, free in room[at].items():
                    if free > 1e-9 and to not in came and not content[to]:
                        came[to] = at
                        queue.append(to)
                        if left[to] < -1e-9:
                            end = to
                            break
            if end is None:
                for reached in came:
                    content[reached] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[b][a] for a, b in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] += flow
    return content


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by one space."""
    blocks = read_blocks(html)
    scores, edges, before = [], [], {}
    for i, block in enumerate(blocks):
        said = float(weights[0] + np.dot(weights[1:], wording(block)))
        scores.append(CONTENT * block.in_content + block.against + max(-MOST_WORDING, min(MOST_WORDING, said)))
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if block.part in before:
            edges.append((before[block.part], i, SAME_PART))
        before[block.part] = i
    return " ".join(b.text for b, keep in zip(blocks, cheapest_labels(scores, edges)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page (page_id, url, html)."""
    weights = train(pages)
    extract = F.pandas_udf(lambda html: html.map(lambda page: main_text(page, weights)), "string")
    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_main_text(read_table(spark, root, "pages"))
