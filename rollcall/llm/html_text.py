"""Main text of web pages, by boosted trees over the nodes of the page.

Each block element is described by its tag, the words in its attributes, its
depth, its place among its siblings and the density of text and links below
it. Gradient-boosted trees score how likely it is to hold main text. Then the
best set of nodes is chosen from the leaves up, in which a node is kept only
with all its ancestors: a dropped menu can't keep an item, nor a kept
paragraph lie in a dropped box.

Training pages are laid out anew from the articles of a sample of pages, with
the containers and attribute words that sites use (``page_layouts``), so the
model doesn't depend on how one site marks its article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.page_layouts import lay_out
from rollcall.llm.shipping import ship_package, slices

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
SILENT = frozenset("script style noscript template head title iframe object svg annotation annotation-xml canvas audio video textarea select".split())
_IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript template".split())
_ALONE = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS = {"p": BLOCKS - {"p"}, "li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
_KINDS = ("article main", "nav menu", "aside", "header", "footer", "form fieldset button dialog", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "li ul ol dl dt dd", "div section", "table tbody thead tr td th")
_KIND = {tag: k for k, tags in enumerate(_KINDS) for tag in tags.split()}


class Node:
    __slots__ = ("tag", "words", "parent", "depth", "place", "children", "text", "links", "stops", "blocks", "order")

    def __init__(self, tag: str, words: tuple[str, ...], parent: int, depth: int, place: int, order: int):
        self.tag, self.words, self.parent, self.depth, self.place, self.order = tag, words, parent, depth, place, order
        self.children = self.text = self.links = self.stops = self.blocks = 0


class Page(HTMLParser):
    """The block elements of a page as ``nodes``, parents first, and its text as ``blocks`` of node and text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", (), -1, 0, 0, 0)]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.silent: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.linked = self.anchor = 0
        self.feed(html)
        self.close()
        self._end_block()
        for node in reversed(self.nodes[1:]):
            above = self.nodes[node.parent]
            above.text, above.links, above.stops, above.blocks = above.text + node.text, above.links + node.links, above.stops + node.stops, above.blocks + node.blocks

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            node = self.nodes[self.open[-1][1]]
            node.text, node.links, node.blocks = node.text + len(text), node.links + min(self.linked, len(text)), node.blocks + 1
            node.stops += text.count(". ") + text.count(", ") + text.endswith(".")
            self.blocks.append((self.open[-1][1], text))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"]:
            if tag == "head":
                return
            if tag not in _IN_HEAD:  # ends a head that was never closed
                self.silent.clear()
        if tag in SILENT:
            self.silent.append(tag)
        elif self.silent and tag == "body":  # so does the body, whatever else is open
            self.silent.clear()
        if self.silent:
            return
        if tag == "br":
            self.parts.append(" ")
        self.anchor += tag == "a"
        if tag not in BLOCKS or tag == "html":
            return
        self._end_block()
        if tag in _ALONE:
            return
        for k in range(len(self.open) - 1, 0, -1):  # what this tag closes by itself
            if (inner := self.open[k][0]) == tag and tag in _ENDS or inner == "p" or {inner, tag} in ({"dt", "dd"}, {"td", "th"}):
                del self.open[k:]
                break
            if inner in _ENDS.get(tag, BLOCKS):
                break
        parent = self.open[-1][1]
        above = self.nodes[parent]
        words = tuple(w for key, value in attrs if key in ("class", "id", "role", "aria-label", "itemprop") and value for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
        self.nodes.append(Node(tag, words, parent, above.depth + 1, above.children, len(self.blocks)))
        above.children += 1
        self.open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
            return
        self.anchor = max(0, self.anchor - (tag == "a"))
        if tag in BLOCKS:
            self._end_block()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip(" \t\n\f\r"):  # text can't stand in a head either
            self.silent.clear()
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.anchor > 0)


class PageModel(NamedTuple):
    """``lexicon`` has how attribute words lean; each tree is (features, cuts, values) of a complete binary tree."""

    lexicon: dict[str, float]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def describe(page: Page, lexicon: dict[str, float]) -> np.ndarray:
    """One row of features for each node."""
    rows, lean = [], []
    all_text, all_blocks = max(1, page.nodes[0].text), max(1, len(page.blocks))
    for node in page.nodes:
        known = [lexicon.get(w, 0.0) for w in node.words]
        low, high = min(known, default=0.0), max(known, default=0.0)
        above = lean[node.parent] if node.parent >= 0 else (0.0, 0.0, -1, -1)
        kind = _KIND.get(node.tag, -1)
        outer = next((k for k in (kind, above[2]) if 0 <= k <= 5), -1)  # the nearest element that says what it is for
        lean.append((min(low, above[0]), max(high, above[1]), outer, kind))
        siblings = page.nodes[node.parent].children if node.parent >= 0 else 1
        rows.append((
            kind, outer, above[3], low, high, *lean[-1][:2], node.depth, node.place, siblings, node.place / siblings, math.log1p(node.text), node.text / all_text,
            node.links / max(1, node.text), node.text / max(1, node.blocks), node.stops / max(1, node.text) * 100, node.order / all_blocks, node.children,
        ))
    return np.array(rows, dtype=np.float64)


def _leaves(tree: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
    features, cuts, _ = tree
    at = np.zeros(len(rows), dtype=np.int64)
    while len(at) and at[0] < len(features):
        at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > cuts[at])
    return at - len(features)


def predict(model: PageModel, rows: np.ndarray) -> np.ndarray:
    """Log-odds that each node holds main text."""
    return sum((tree[2][_leaves(tree, rows)] for tree in model.trees), np.zeros(len(rows)))


def boost(rows: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.3, bins: int = 24) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Gradient-boosted trees for the log loss, with cuts at quantiles."""
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1)
    total, grown = np.zeros(len(rows)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, at = label - p, p * (1 - p), np.zeros(len(rows), dtype=np.int64)
        features, at_cut = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, c in enumerate(cuts):
                key = (at - first) * (bins + 1) + binned[:, f]
                g, h = (np.bincount(key, w, width * (bins + 1)).reshape(width, -1).cumsum(axis=1) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(c)]
                if gain.shape[1]:
                    top = gain.argmax(axis=1)
                    better = np.flatnonzero(gain.max(axis=1) > best)
                    best[better], features[first + better], at_cut[first + better] = gain.max(axis=1)[better], f, c[top[better]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > at_cut[at])
        leaf = at - (2**depth - 1)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        grown.append((features, at_cut, value))
        total += value[leaf]
    return grown


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the set of highest total log-odds that holds each node's ancestors."""
    best = odds.clip(-6, 6).tolist()
    best[0] = math.inf  # the page itself
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0 and page.nodes[i].parent:
            best[page.nodes[i].parent] += min(best[i], 1.0) / max(1, page.nodes[page.nodes[i].parent].children)
    keep = np.zeros(len(best), dtype=bool)
    for i, node in enumerate(page.nodes):
        keep[i] = best[i] > 0 and (node.parent < 0 or keep[node.parent])
    return keep


def main_texts(model: PageModel, pages: list[str | None]) -> list[str]:
    """The kept blocks of each page, one a line."""
    parsed = [Page(html or "") for html in pages]
    rows = [describe(page, model.lexicon) for page in parsed]
    odds = np.split(predict(model, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    out = []
    for page, own in zip(parsed, odds):
        keep = decode(page, own)
        out.append("\n".join(text for node, text in page.blocks if keep[node]))
    return out


def fit(articles: list[list[str]], asides: list[str], pages: int = 1200, seed: int = 5) -> PageModel:
    """Train on ``pages`` layouts of the given articles (lists of blocks), among the given other texts."""
    random = np.random.default_rng(seed)
    made = [Page(lay_out(articles[n % len(articles)], asides, random)) for n in range(pages)]
    labels, seen = [], {}
    for page in made:
        # Layouts mark main blocks with a leading sign; a node is wanted if its subtree has one.
        wanted = np.zeros(len(page.nodes), dtype=bool)
        for node, text in page.blocks:
            wanted[node] |= text.startswith("\x02")
        for i in range(len(wanted) - 1, 0, -1):
            wanted[page.nodes[i].parent] |= wanted[i]
        labels.append(wanted)
        for node, yes in zip(page.nodes, wanted):
            for word in set(node.words):
                seen.setdefault(word, [0, 0])[int(yes)] += 1
    lexicon = {word: math.log((yes + 1) / (no + 1)) for word, (no, yes) in seen.items()}
    return PageModel(lexicon, boost(np.concatenate([describe(p, lexicon) for p in made]), np.concatenate(labels).astype(float)))


def train_page_model(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most_rows: int = 200) -> PageModel:
    """Fit on layouts of at most ``most_rows`` pages that mark their article, chosen by a hash of their id.

    If no page marks one, layouts are filled with a built-in sentence: the model
    then knows how sites name and nest their parts, but not how long their texts are.
    """
    order = F.xxhash64(F.col(id_col), F.lit("pages"))
    marked = pages.where(F.col(html_col).contains("<article") | F.col(html_col).contains("<main")).select(id_col, html_col, order.alias("order"))
    # Twice the wanted share of hashes, so that few pages beyond the sample leave their task.
    share = 2 * most_rows / max(1, marked.count())
    near = marked if share >= 1 else marked.where(F.col("order") / 2.0**64 + 0.5 < share)
    sample = near.orderBy("order", id_col).limit(most_rows).collect()
    articles, asides = [], ["Home", "About us", "Read more", "All rights reserved."]
    for row in sample:
        page = Page(row[html_col])
        inside = [node.tag in ("article", "main") for node in page.nodes]
        for i, node in enumerate(page.nodes[1:], 1):
            inside[i] |= inside[node.parent]
        articles.append([text for node, text in page.blocks if inside[node]])
        asides += [text for node, text in page.blocks if not inside[node]]
    return fit([a for a in articles if a] or [["A title", "A paragraph of text, with a few words. And another sentence."]], asides)


def extract_main_text(pages: DataFrame, model: PageModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page.

    Returns the id, the address, ``text`` (blocks in page order, one a line,
    white space within a block as one space) and ``n_chars``. A null or empty page,
    or one without main text, has an empty text. Repeated rows give repeated
    rows; other columns are left out; an empty table gives no rows.
    """
    ship_package(pages.sparkSession)
    fields = [T.StructField(id_col, pages.schema[id_col].dataType), T.StructField(url_col, pages.schema[url_col].dataType)]
    out = T.StructType([*fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, 2 << 20):
            texts = main_texts(model, batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=out.fieldNames())

    return pages.select(id_col, url_col, html_col).mapInArrow(extract, out)
