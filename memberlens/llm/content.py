"""The main text of web pages, found as the contiguous region with the highest score.

A page is a row of words and tags. Words score positive and tags negative; one linear scan finds
the stretch with the highest sum, which is the article: much text between few tags that rarely
stand in articles. How much a word counts depends on the element that holds it, and how much a tag
costs on its name. Both weights are log-odds learned from the pages whose own markup labels their
content with a single ``article`` element. Names are hashed into a table of fixed size.

Elements that hold no article text wherever they stand, such as scripts, menus, forms, adverts and
reader comments, score nothing and are left out of the region's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import in_parts, named, with_arrow_columns

#: Comments, elements whose content is not markup, tags, and other declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe|noscript|template)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>
      | <[!?/a-z][^>]*+>""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
#: Elements that never hold article text.
APART = frozenset("head nav footer aside form button select menu dialog svg object".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text: their tags part no words.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Classes, ids and roles of menus, notices, adverts, sidebars and reader comments.
HINT = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:["'](?:[^"']*\s)?)?
        (?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|comments?|sidebar|complementary|menu|nav|navbar|navigation
          |breadcrumbs?|newsletter|subscribe|search|share|social|contentinfo)(?:[-_][^\s"']*)?(?=[\s"']|$)""",
    re.VERBOSE | re.IGNORECASE,
)
#: Elements that frame whole pages, whose classes say nothing about their text.
FRAMES = frozenset(["html", "body", "main"])
#: Elements deeper than this count with the one that holds them, as browsers treat them.
DEEPEST = 512
SLOTS = 4096
LEAST = 0.01


class Page(NamedTuple):
    """The pieces of a page in order. A piece is a tag or the text between two."""

    texts: list[str]  # decoded text; for a tag what it stands for between words
    names: list[str]  # the tag, or the element that holds the text
    words: list[int]  # number of words; -1 for a tag
    shown: list[bool]  # not inside an element that is left out
    article: tuple[int, int] | None  # the pieces inside the page's only article element


def read_page(source: str) -> Page:
    texts, names, words = [], [], []
    open_: dict[str, list[int]] = {}  # places of the start tags that wait for their end, by name
    holders, apart, articles, at, n_articles = [""], [], [], 0, 0

    def add_text(text: str) -> None:
        if text:
            texts.append(html.unescape(text))
            names.append(holders[-1])
            words.append(len(texts[-1].split()))

    for tag in MARKUP.finditer(source):
        add_text(source[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            if tag[1]:  # an element that was skipped as a whole
                texts.append(" ")
                names.append(tag[1].lower())
                words.append(-1)
            continue
        if tag[2]:
            started = open_.get(name)
            if started:
                start, left_out = started.pop()
                if left_out:
                    apart.append((start, len(texts) + 1))
                elif name == "article":
                    articles.append((start + 1, len(texts)))
            if name not in INLINE and name in holders:
                while holders.pop() != name:
                    pass
        elif name not in VOID:
            n_articles += name == "article"
            inside = any(open_.get("article", ()))
            left_out = name in APART or (name == "header" and not inside) or (name not in FRAMES and HINT.search(tag[4]) is not None)
            open_.setdefault(name, []).append((len(texts), left_out))
            if name not in INLINE and len(holders) < DEEPEST:
                holders.append(name)
        texts.append("" if name in INLINE else " ")
        names.append(name)
        words.append(-1)
    add_text(source[at:])
    depth = [0] * (len(texts) + 1)
    for start, end in apart:
        depth[start] += 1
        depth[end] -= 1
    return Page(texts, names, words, [d == 0 for d in accumulate(depth)][:-1], articles[0] if n_articles == len(articles) == 1 else None)


def best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; an empty one if no score is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0.0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def slot(name: str) -> int:
    return crc32(name.encode()) % SLOTS


class ContentModel:
    """Weights of words, by the element that holds them, and of tags, by name."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts[kind, inside, slot]``: words (kind 0) and tags (1) outside and inside of labelled articles."""
        shares = (counts + 1.0) / (counts.sum(axis=(0, 2), keepdims=True) + 2.0 * SLOTS)
        odds = np.log(shares[:, 1] / shares[:, 0])
        self.word, self.tag = np.maximum(odds[0], LEAST), np.minimum(odds[1], -LEAST)

    def extract(self, source: str | None) -> str:
        """The main text of a page; empty if it has none."""
        page = read_page(source or "")
        scores = [
            0.0 if not shown else self.tag[slot(name)] if n < 0 else n * self.word[slot(name)]
            for name, n, shown in zip(page.names, page.words, page.shown, strict=True)
        ]
        start, end = best_region(scores)
        return " ".join("".join(text if shown else " " for text, shown in zip(page.texts[start:end], page.shown[start:end], strict=True)).split())


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags inside and outside of labelled articles, one row for each slot in use."""
    counts = np.zeros((2, 2, SLOTS), np.int64)
    for batch in in_parts(batches):
        for source in batch.column(0):
            page = read_page(source.as_py() or "")
            if page.article:
                start, end = page.article
                for i, (name, n) in enumerate(zip(page.names, page.words, strict=True)):
                    counts[int(n < 0), int(start <= i < end), slot(name)] += abs(n)
    kind, inside, at = np.nonzero(counts)
    columns = [kind, inside, at, counts[kind, inside, at]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kind", "inside", "slot", "n"])


def fit(pages: DataFrame, source: str = "html") -> ContentModel:
    """Learn from every page with exactly one ``article`` element. Without any, words and tags all weigh
    the same, so a page's region is where words outnumber tags."""
    rows = pages.select(named(source)).where(named(source).rlike("(?i)<article"))
    found = rows.mapInArrow(_label_counts, "kind bigint, inside bigint, slot bigint, n bigint").groupBy("kind", "inside", "slot").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, 2, SLOTS))
    for row in found.collect():  # at most 4 * SLOTS rows
        counts[row["kind"], row["inside"], row["slot"]] = row["n"]
    return ContentModel(counts)


def extract(pages: DataFrame, model: ContentModel, source: str = "html", text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages`` (all, if None) with the main text of each page: character references
    decoded, every run of white space (no-break spaces too) one space. A null page has an empty text."""

    def compute(sources: pa.Array) -> list[pa.Array]:
        return [pa.array([model.extract(s.as_py()) for s in sources], pa.string())]

    return with_arrow_columns(pages, compute, [source], {text: "string"}, keep)
