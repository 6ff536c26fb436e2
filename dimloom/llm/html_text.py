"""The main text of web pages, chosen by boosted trees over the page's blocks.

A page becomes a tree of block elements with their own pieces of text.  Trees
score every block from its subtree's text and link density, its depth, its
place and share among its siblings, and the words in the tags, classes, ids and
roles of the block and of those around it.  One decoding then labels the whole
page: along any path from the root, text may start to belong to the article
once and stop once, so no block inside a dropped one comes back.

The trees are trained on sampled pages that have an article element, and on
their words in other layouts (``page_layouts``).
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.batches import slices
from dimloom.llm.boosting import Forest, boost
from dimloom.llm.page_layouts import lay_out

#: Pages that the trees are fitted on at most; they are trained on the Spark driver.
TRAINING_PAGES = 400
#: Pages in other layouts that they are trained on besides.
LAYOUTS = 600

#: Elements that break a line of text.
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul caption".split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset(
    "head title script style noscript template svg iframe object canvas textarea select button datalist".split()
)
#: Silent elements in which nothing but their own end tag is markup.
RAW = frozenset("title script style noscript iframe textarea".split())
# Every pattern below takes its text in one go, so a page is read in linear time.
_RAW_END = {tag: re.compile(rf"</{tag}[^>]*+(?:>|\Z)", re.I) for tag in RAW}
#: A comment, the start of a tag (slash, name) or a declaration.  What is never closed goes on to the end.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)|<[!?/][^>]*+(?:>|\Z)", re.S)
_ATTRIBUTES = re.compile(r"[^\"'>]*+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Open elements that a new one closes.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
#: Words in tags, classes, ids and roles, by the part of a page that they speak of.
PART_WORDS = (
    "article main content post entry story text body articlebody",
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header masthead banner",
    "footer copyright contentinfo",
    "aside sidebar widget complementary",
    "ad ads advert advertisement sponsor sponsored promo",
    "cookie cookies consent notice alert popup modal dialog subscribe newsletter",
    "form search login signup",
    "share social related recommended tags",
    "comment comments discussion disqus reply replies",
)
_PART = {word: 1 << i for i, words in enumerate(PART_WORDS) for word in words.split()}
_ARTICLE_TAGS = {"article", "main"}
_OTHER_TAGS = {"nav", "aside", "footer", "form"}

#: Paragraphs, headings and lists or tables, as features.
_KIND = (
    dict.fromkeys(["p", "blockquote", "pre"], 1) | dict.fromkeys(["h1", "h2", "h3", "h4", "h5", "h6"], 2)
    | dict.fromkeys(["ul", "ol", "li", "table", "tr", "td"], 3)
)


class Page:
    """The block elements of a page in document order, and its pieces of text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.depths = ["#page"], [0], [0]
        # The parts that a block's words name, those that the blocks around it name, and its other words.
        self.named, self.around, self.others = [0], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self.sizes, self.linked = [], []
        self.open, self.open_tags, self.links = [0], Counter(), 0
        # The silent element that is open, and how many of its kind are in one another.
        self.quiet, self.quiet_depth = "", 0
        self.run: list[str] = []
        self.run_linked = 0
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        last = {quote: html.rfind(quote) for quote in "\"'"}
        while found := _MARKUP.search(html, at):
            self._text(html[at:found.start()])
            at = found.end()
            slash, tag = found.groups()
            if tag:
                start, tag = at, tag.lower()
                # A quoted value may hold ">"; a quote that is never closed is a letter like others.
                while (at := _ATTRIBUTES.match(html, at).end()) < len(html) and html[at] != ">":
                    quote = html[at]
                    at = (html.index(quote, at + 1) if at < last[quote] else at) + 1
                attributes = html[start:at]
                at += 1
                if slash:
                    self._end(tag)
                elif tag in RAW:
                    end = _RAW_END[tag].search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self._start(tag, attributes)
        self._text(html[at:])
        self._end_run()

    def _end_run(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.pieces.append((self.open[-1], text))
                self.sizes.append(len(text))
                self.linked.append(min(self.run_linked, len(text)))
            self.run, self.run_linked = [], 0

    def _close(self, at: int) -> None:
        """Close the open element at this place and all inside it."""
        self.open_tags.subtract(self.tags[i] for i in self.open[at:])
        del self.open[at:]

    def _start(self, tag: str, attributes: str) -> None:
        if self.quiet == "head" and tag in BLOCKS:
            self.quiet = ""
        if self.quiet:
            self.quiet_depth += tag == self.quiet
        elif tag in SILENT:
            self.quiet, self.quiet_depth = tag, 1
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.run.append(" ")
        elif tag in BLOCKS:
            self._end_run()
            self.links = 0
            closes = CLOSES.get(tag, ())
            while self.tags[self.open[-1]] == "p" or self.tags[self.open[-1]] in closes:
                self._close(-1)
            parent = self.open[-1]
            words = [tag]
            for value in _NAMES.findall(attributes) if attributes else ():
                words += re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower())
            named = 0
            for word in words:
                named |= _PART.get(word, 0)
            self.tags.append(tag)
            self.parents.append(parent)
            self.depths.append(self.depths[parent] + 1)
            self.named.append(named)
            self.around.append(self.around[parent] | self.named[parent])
            self.others.append(sum(word not in _PART for word in words[1:]))
            if tag != "hr":
                self.open.append(len(self.tags) - 1)
                self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self.quiet:
            self.quiet_depth -= tag == self.quiet
            if not self.quiet_depth:
                self.quiet = ""
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._end_run()
            if self.open_tags[tag]:
                at = len(self.open) - 1
                while self.tags[self.open[at]] != tag:
                    at -= 1
                self._close(at)

    def _text(self, data: str) -> None:
        if data and not self.quiet:
            data = unescape(data)
            self.run.append(data)
            self.run_linked += self.links * len(data)

    def features(self) -> np.ndarray:
        """One row of numbers for each block."""
        n = len(self.tags)
        parents, depths = np.array(self.parents), np.array(self.depths)
        at = np.array([node for node, _ in self.pieces], np.int64)
        own = np.bincount(at, self.sizes, n)
        size, linked = own.copy(), np.bincount(at, self.linked, n)
        pieces, blocks = np.bincount(at, minlength=n).astype(float), np.ones(n)
        for i in range(n - 1, 0, -1):
            for total in (size, linked, pieces, blocks):
                total[parents[i]] += total[i]
        siblings = np.bincount(parents[1:], minlength=n)[parents]
        first = np.zeros(n)
        seen = np.zeros(n)
        for i in range(1, n):
            first[i] = seen[parents[i]]
            seen[parents[i]] += 1
        kinds = np.array([_KIND.get(tag, 0) for tag in self.tags])
        bits = np.arange(len(PART_WORDS))
        named, around = (np.array(masks)[:, None] >> bits & 1 for masks in (self.named, self.around))
        return np.column_stack([
            np.log1p(size), np.log1p(own), linked / np.maximum(size, 1), size / blocks, size / np.maximum(pieces, 1),
            depths, siblings, first / np.maximum(siblings, 1), size / np.maximum(size[parents], 1),
            size / max(size[0], 1), kinds == 1, kinds == 2, kinds == 3, named, around, named[parents],
            self.others, np.array(self.others)[parents], (linked / np.maximum(size, 1))[parents], np.log1p(size)[parents],
        ]).astype(float)

    def main_text(self, chance: np.ndarray) -> str:
        """The text of the most likely labelling, given each block's chance to be article text."""
        n = len(self.tags)
        weight = np.bincount([node for node, _ in self.pieces], self.sizes, n)
        inside = weight * np.log(np.clip(chance, 1e-6, 1))
        outside = weight * np.log(np.clip(1 - chance, 1e-6, 1))
        # Best sums of a block's subtree if its text comes before, in or after the article.
        before, within, after = outside.tolist(), inside.tolist(), outside.tolist()
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            before[parent] += max(before[i], within[i])
            within[parent] += max(within[i], after[i])
            after[parent] += after[i]
        state = [int(within[0] > before[0])]
        for i in range(1, n):
            above = state[self.parents[i]]
            if above == 0:
                state.append(int(within[i] > before[i]))
            else:
                state.append(2 if above == 2 or after[i] > within[i] else 1)
        return "\n".join(text for node, text in self.pieces if state[node] == 1)


    def in_article(self) -> np.ndarray:
        """Whether each block lies in an article element, and in no menu, form or the like within it."""
        inside = [False]
        for tag, parent in zip(self.tags[1:], self.parents[1:]):
            inside.append((inside[parent] or tag in _ARTICLE_TAGS) and tag not in _OTHER_TAGS)
        return np.array(inside)


def fit(pages: list[str]) -> Forest:
    """Train the trees on the blocks of pages with an article element, and on other layouts of their words."""
    rows, labels, words = [], [], []
    for page in map(Page, pages):
        inside = page.in_article()
        if inside.any():
            own = np.unique([node for node, _ in page.pieces]).astype(int)
            rows.append(page.features()[own])
            labels.append(inside[own])
            words += [word for node, text in page.pieces if inside[node] for word in text.split()[:50]]
    chosen = random.Random(11)
    for _ in range(LAYOUTS if words else 0):
        html, wanted = lay_out(words, chosen)
        page = Page(html)
        known = dict(page.pieces)
        rows.append(page.features()[list(known)])
        labels.append(np.array([text in wanted for text in known.values()]))
    if not rows:
        return boost(np.empty((0, 1)), np.empty(0))
    return boost(np.concatenate(rows), np.concatenate(labels).astype(float), trees=40, depth=5)


def fit_on_sample(pages: DataFrame, id_column: str = "page_id", html: str = "html", rows: int = TRAINING_PAGES) -> Forest:
    """Fit on at most ``rows`` pages, those with the smallest hashes of their ids."""
    known = pages.where(F.col(html).isNotNull()).select(F.col(id_column).alias("id"), F.col(html).alias("html"))
    chosen = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
    found = known.join(F.broadcast(chosen), "id").collect()
    return fit([r["html"] for r in sorted(found, key=lambda r: (r["id"], r["html"]))])


def main_texts(sources: list[str], forest: Forest) -> list[str]:
    """The article text of each page."""
    pages = [Page(source) for source in sources]
    rows = [page.features() for page in pages]
    chances = np.split(forest.chance(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [page.main_text(chance) for page, chance in zip(pages, chances)]


def main_text(html: Column, forest: Forest) -> Column:
    """The article of a column of pages; NULL, and a page without one, give an empty text.

    White space inside a block, line breaks included, becomes one space;
    blocks are joined by newlines in page order.
    """

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for part in slices(batch.to_pylist()):
                texts += main_texts(part, forest)
            yield pa.array(texts, pa.string())

    return extracted(F.coalesce(html, F.lit("")))
