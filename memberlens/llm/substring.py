"""Remove passages that already stand in an earlier document.

A passage is ``length`` consecutive words; every word that lies in a repeated one goes. To
avoid writing down every window of every text, short windows are tried first and only those
that repeat are extended to twice their length:

1. Each text offers some of its windows of half the length, chosen by their content so that
   every passage of full length holds at least one, and the same one in every document. Their
   first halves are looked up among all documents, then, of the survivors, the whole windows.
2. Texts with survivors offer all passages of full length around these. Passages that also start
   in a document with a smaller id are removed.

Batches settle repeats among their own documents, so a passage that very many documents share
sends one row from each batch, not one from each document.

Windows are compared by 64-bit hashes of the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import in_parts, named, with_arrow_columns
from memberlens.llm.pieces import WHITE, drop_empty, gather, hash_words, mixed, part_words

BASE = 0x9E3779B97F4A7C15


class _Hashes:
    """Hashes of the windows of any length in a sequence of words."""

    def __init__(self, words: np.ndarray) -> None:
        down = np.cumprod(np.full(len(words), pow(BASE, -1, 1 << 64), np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(words * down))
        self.up = np.cumprod(np.full(len(words) + 1, BASE, np.uint64))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.up[starts])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i : i + width] for each i that has so many."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words start and the last ones end."""
    words = drop_empty(part_words(texts, WHITE))
    return hash_words(words)[0][words.index], words.bounds


def _settle(keys: np.ndarray, docs: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys for the look-up among all documents, and the rows whose answer this batch knows: those whose
    key several of its documents have or, with ``later``, one with a smaller id. Only the smallest
    document's rows keep their key; the others get one of their own."""
    if not len(keys):
        return keys, np.zeros(0, bool)
    order = np.lexsort((docs, keys))
    ordered, starts = docs[order], np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(starts, append=len(keys))
    least, most = np.empty((2, len(keys)), docs.dtype)
    least[order], most[order] = np.repeat(ordered[starts], sizes), np.repeat(ordered[starts + sizes - 1], sizes)
    own = mixed(keys + mixed(docs.astype(np.uint64)))
    return np.where(docs > least, own, keys), (docs > least) if later else (most > least)


def _offer(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """The chosen windows of half the length, with keys for their first half and for the whole."""
    half, quarter = (length + 1) // 2, (length + 3) // 4
    words, bounds = _words(batch["text"])
    hashes, starts = _Hashes(words), np.zeros(0, np.int64)
    if len(words) >= length:
        keys = hashes.at(np.arange(len(words) - half + 1), half)
        width = length - half + 1  # windows of half the length in a passage
        least = _sliding(keys, width, np.minimum)
        inside = np.zeros(len(least), bool)  # passages that lie in one text
        inside[gather(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))] = True
        pad = np.zeros(width - 1, np.uint64)
        least = np.concatenate([pad, np.where(inside, least, np.uint64(0)), pad])
        starts = np.flatnonzero(keys == _sliding(least, width, np.maximum))
    text = np.searchsorted(bounds, starts, side="right") - 1
    docs = batch["id"].to_numpy()[text]
    places = [docs, batch["version"].to_numpy()[text], starts - bounds[text]]
    return [*places, *_settle(hashes.at(starts, quarter), docs, False), *_settle(hashes.at(starts, half), docs, False)]


def _passages(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """All passages of full length around the surviving windows ``at``."""
    batch = batch.filter(pc.is_valid(batch["at"]))
    half = (length + 1) // 2
    words, bounds = _words(batch["text"])
    text = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["at"]).to_numpy())
    window = batch["at"].flatten().to_numpy() + bounds[text]
    low = np.maximum(window - (length - half), bounds[text])
    high = np.minimum(window, bounds[text + 1] - length)
    starts = np.flatnonzero(_covered(low, high + 1, len(words)))
    text = np.searchsorted(bounds, starts, side="right") - 1
    docs = batch["id"].to_numpy()[text]
    return [docs, batch["version"].to_numpy()[text], starts - bounds[text], *_settle(_Hashes(words).at(starts, length), docs, True)]


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range from a start up to its end."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def _rest(texts: pa.Array, gone: pa.Array, length: int) -> tuple[pa.Array, ...]:
    """The texts' words outside the passages that start at ``gone``."""
    kept, n_words, n_removed = [], [], []
    for text, starts in zip(texts.cast(pa.binary()).to_pylist(), gone, strict=True):
        words = (text or b"").split()
        n_words.append(len(words))
        if starts.is_valid:
            at = starts.values.to_numpy()
            words = [w for w, out in zip(words, _covered(at, at + length, len(words)), strict=True) if not out]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())


def _rows(df: DataFrame, compute: Callable[..., list[np.ndarray]], length: int, schema: str) -> DataFrame:
    """The rows that ``compute`` makes of each batch."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            made = compute(batch, length)
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in made], names)

    return df.mapInArrow(run, schema)


def _repeated(rows: DataFrame, key: str, known: str, later: bool = False) -> DataFrame:
    """Rows whose key several documents have or, with ``later``, one with a smaller id."""
    same = Window.partitionBy(key)
    least, most = F.min("id").over(same), F.max("id").over(same)
    return rows.withColumn("_more", least < (F.col("id") if later else most)).where(F.col(known) | F.col("_more")).drop("_more")


def _by_text(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``texts`` with the list ``at`` of the positions that ``rows`` has for each, or NULL."""
    return texts.join(rows.groupBy("id", "version").agg(F.collect_list("at").alias("at")).hint("shuffle_hash"), ["id", "version"], "left")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``: ``text`` has the words that stay, joined
    by single spaces. Words are runs of characters other than ASCII white space; a NULL text has none.

    Passages of ``length`` words (4 at least) are judged on the texts as given. Rows without an id keep all
    their words and take none from others. Rows may repeat an id, with the same text or another; passages
    that only rows of one id share stay."""
    if length < 4:
        raise ValueError("length must be at least 4 words")
    # ``version`` tells texts under one id apart.
    texts = docs.select(named(doc_id).cast("long").alias("id"), F.hash(named(text)).alias("version"), named(text).alias("text"))
    offered = _rows(texts.where("id IS NOT NULL"), _offer, length, "id bigint, version int, at bigint, short bigint, short_known boolean, long bigint, long_known boolean")
    windows = _repeated(_repeated(offered, "short", "short_known").drop("short", "short_known"), "long", "long_known")
    passages = _rows(_by_text(texts, windows), _passages, length, "id bigint, version int, at bigint, key bigint, known boolean")
    gone = _by_text(texts, _repeated(passages, "key", "known", later=True))
    found = with_arrow_columns(gone, lambda t, at: _rest(t, at, length), ["text", "at"], {"kept": "string", "n_words": "bigint", "n_removed": "bigint"}, ["id"])
    return found.select(F.col("id").alias(doc_id), "n_words", "n_removed", F.col("kept").alias(text))
