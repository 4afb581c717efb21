"""Ranked search for a table of queries by scanning the documents; no index of documents is built.

The terms of all items form one Aho-Corasick automaton. Each term has a blank on both sides, so it
is found only as a whole term. The automaton runs over the text itself and says which terms stand
there and how often; a table maps each term to the items that hold it.

The documents are scanned twice: for the statistics (in how many documents a term stands, and
the lengths of all documents), then for the scores. Each task keeps only the best documents of
every item. Items are taken in blocks of bounded size, and each block scans the documents anew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import in_parts, named, written
from memberlens.llm.pieces import gather, text_buffer

#: What each byte is read as: A-Z as a-z, other ASCII characters than letters and digits as a blank.
AS_TERM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A block of items ends with the item that fills one of these.
BLOCK_ITEMS, BLOCK_TERMS = 1_000, 200_000
#: Scores held at once, documents times items.
CELLS = 2_000_000
#: Score of a term: weight * ((SCALE * tf) div (1000 * tf + 8 * m)), m being 100 for a document of average length.
SCALE, SLOPE, AVERAGE = 1_000_000_000, 90, 100


class Items(NamedTuple):
    """A block of items and the automaton of their terms."""

    ids: list
    terms: list[str]
    automaton: ahocorasick.Automaton
    items: np.ndarray  # the items of term 0, then those of term 1, ...
    counts: np.ndarray  # how many items each term has


def _block(ids: list, held: list[set[str]]) -> Items:
    by_term: dict[str, list[int]] = {}
    for item, terms in enumerate(held):
        for term in terms:
            by_term.setdefault(term, []).append(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, term in enumerate(by_term):
        automaton.add_word(f" {term} ", i)
    automaton.make_automaton()
    return Items(ids, list(by_term), automaton, np.array([i for items in by_term.values() for i in items]), np.array([len(i) for i in by_term.values()]))


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The items that have terms, in blocks. Rows with one id are one item with the terms of all."""
    ids: list = []
    held: list[set[str]] = []
    for row in items.select(named(item_id), named(text)).orderBy(named(item_id)).toLocalIterator():
        terms = set((row[1] or "").encode().translate(AS_TERM).decode().split(" ")) - {""}
        if not terms:
            continue
        if ids and ids[-1] == row[0]:
            held[-1] |= terms
            continue
        if len(ids) >= BLOCK_ITEMS or sum(map(len, held)) >= BLOCK_TERMS:
            yield _block(ids, held)
            ids, held = [], []
        ids.append(row[0])
        held.append(terms)
    if ids:
        yield _block(ids, held)


def _lengths(texts: pa.Array) -> np.ndarray:
    """The number of terms of each text."""
    data, at = text_buffer(texts)
    inside = np.frombuffer(AS_TERM, np.uint8)[data] != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = at[:-1][np.diff(at) > 0]
    first[starts] = inside[starts]
    return np.diff(np.append(0, np.cumsum(first))[at])


def _matches(texts: pa.Array, block: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences for each term that a text holds."""
    found, sizes = [], []
    for text in texts.cast(pa.binary()):
        guarded = f" {(text.as_py() or b'').translate(AS_TERM).decode()} "
        found.append(np.fromiter(map(itemgetter(1), block.automaton.iter(guarded)), np.int64))
        sizes.append(len(found[-1]))
    keys = np.repeat(np.arange(len(texts)) * len(block.terms), sizes) + (np.concatenate(found) if found else 0)
    keys, tf = np.unique(keys, return_counts=True)
    return *np.divmod(keys, len(block.terms)), tf


def _statistics(docs: DataFrame, shared) -> tuple[int, int, list[int]]:
    """Documents with a term, the terms of all documents, and in how many documents each of the block's terms stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        totals = np.zeros(2 + len(block.terms), np.int64)
        for batch in in_parts(batches):
            lengths = _lengths(batch["text"])
            totals[:2] += np.count_nonzero(lengths), lengths.sum()
            totals[2:] += np.bincount(_matches(batch["text"], block)[1], minlength=len(block.terms))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "n"])

    counted = docs.select("text").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, counted.collect()))  # a number for each term of a bounded block
    n_docs, length, *df = (found.get(i, 0) for i in range(2 + len(shared.value.terms)))
    return n_docs, length, df


def _keep_best(best: list[np.ndarray], limit: int) -> list[np.ndarray]:
    """Of (item, id, score) columns, each item's ``limit`` highest scores, ties to smaller ids."""
    item, doc, score = best
    order = np.lexsort((doc, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item, side="left")
    return [column[order[rank < limit]] for column in best]


def _scorer(shared, n_docs: int, length: int, weights: np.ndarray, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        n_items, first = len(block.ids), np.cumsum(block.counts) - block.counts
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(n_items, np.int64)  # what a document must score to be among an item's best
        step = max(1, CELLS // n_items)
        for batch in in_parts(batches):
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                doc, term, tf = _matches(part["text"], block)
                m = np.array([AVERAGE - SLOPE + SLOPE * int(n) * n_docs // max(1, length) for n in _lengths(part["text"])], np.int64)
                gain = weights[term] * (SCALE * tf // (1000 * tf + 8 * m[doc]))
                scores = np.zeros((part.num_rows, n_items), np.int64)
                items = block.items[gather(first[term], block.counts[term])]
                np.add.at(scores, (np.repeat(doc, block.counts[term]), items), np.repeat(gain, block.counts[term]))
                row, item = np.nonzero(scores >= least)
                new = [item, part["id"].to_numpy()[row], scores[row, item]]
                best = _keep_best([np.concatenate(pair) for pair in zip(best, new, strict=True)], limit)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == limit)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["item", "id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, limit: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``limit`` documents that score highest for each item, above 0.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A term scores by how rare it
    is and how often it stands in a document, less in long ones; an item's terms count once each. Equal scores go to the
    smaller id. Null texts have no terms. Documents without an id count in the statistics but can't be
    results. Rows that repeat an id are results of their own."""
    spark = docs.sparkSession
    texts = docs.select(named(doc_id).cast("long").alias("id"), named(text).alias("text"))
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    results = []
    for block in _blocks(items, item_id, text):
        shared = spark.sparkContext.broadcast(block)
        n_docs, length, df = _statistics(texts, shared)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df], np.int64)
        scored = texts.where("id IS NOT NULL").mapInArrow(_scorer(shared, n_docs, length, weights, limit), "item bigint, id bigint, score bigint")
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item bigint, name {items.select(named(item_id)).schema[0].dataType.simpleString()}")
        ranked = scored.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= limit).join(F.broadcast(names), "item")
        results.append(written(ranked.select(F.col("name").alias(item_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(doc_id), "score")))
        shared.destroy()
    if not results:
        return items.select(named(item_id)).limit(0).selectExpr("*", "0 AS rank", f"0L AS `{doc_id}`", "0L AS score")
    return reduce(DataFrame.union, results)
