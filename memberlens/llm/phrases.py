"""Phrases of words that belong together, mined level by level.

A phrase can only be frequent if the phrases without its last and without its first word are.
So the candidates of each length are the places in the text where two frequent phrases, one word
shorter, follow each other one word apart:

1. Words are counted, and the frequent ones numbered. The texts are stored as these numbers, with
   0 for every other word and between the pieces that punctuation parts.
2. The frequent phrases of each length form double-array tries, which are broadcast. Numpy moves the
   states of all places of a text one word on at once, and counts the pairs of an accepting state and
   the next word where the following place accepts too. Sums over all texts give the exact
   frequencies, and the frequent pairs are the next trie.

Words and tries are broadcast in blocks of bounded size; further ones take further passes. From one
level to the next only stretches of text that can still hold a candidate are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import PART_BYTES, in_parts, named, small_batches, written
from memberlens.llm.pieces import gather, text_buffer
from memberlens.llm.tries import PairTrie

#: A-Z as a-z, every other byte as it is.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BLANK, BREAK = 1, 2
#: What each byte does: blanks part words, breaks part pieces.
KIND = np.select([np.isin(np.arange(256), list(b" \t")), np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))], [BLANK, BREAK], 0).astype(np.uint8)
UNKNOWN = "und"
#: Words or phrases that are broadcast at once.
BLOCK = 1_000_000
#: Places of a text in one stored row, and pairs that are counted before they leave a task.
STRETCH, PAIRS = 1 << 18, 1 << 20
#: Stored texts that a task holds at once; each takes up to a few megabytes.
ROWS = 4
PART = "lang string, words array<string>, counts array<int>, places binary"


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a batch and each of its languages: the distinct words, their counts, and the text
    as places in this list from 1 on, with a 0 before each piece."""
    for batch in in_parts(batches, PART_BYTES // 2):
        data, at = text_buffer(batch["text"])
        kind = KIND[data]
        inside = kind == 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        filled = at[:-1][np.diff(at) > 0]
        first[filled] = inside[filled]
        starts = np.flatnonzero(first)
        offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, np.count_nonzero(inside)).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        text = np.searchsorted(at, starts, side="right") - 1
        piece = np.cumsum(kind == BREAK, dtype=np.int32)[starts]
        opens = np.append(True, (np.diff(text) > 0) | (np.diff(piece) > 0))[: len(starts)]
        langs = batch["lang"].fill_null(UNKNOWN).dictionary_encode()
        lang, index = langs.indices.to_numpy()[text], words.indices.to_numpy()
        for i, name in enumerate(langs.dictionary.to_pylist()):
            mine = lang == i
            own, places, counts = np.unique(index[mine], return_inverse=True, return_counts=True)
            if len(own):
                places = np.insert(places.astype(np.int32) + 1, np.flatnonzero(opens[mine]), 0)
                lists = [words.dictionary.take(pa.array(own)).cast(pa.string()), pa.array(counts, pa.int32())]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), values) for values in lists]
                yield pa.RecordBatch.from_arrays([pa.array([name]), *lists, pa.array([places.tobytes()])], ["lang", "words", "counts", "places"])


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with ``id`` from 1 on in their order."""
    within = (1 << 33) - 1
    placed = written(rows.withColumn("_at", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.shiftright("_at", 33).alias("_part")).count()  # one row for each task that wrote
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_part", F.shiftright("_at", 33)).join(starts, "_part")
    return written(numbered.withColumn("id", F.col("_start") + F.col("_at").bitwiseAND(F.lit(within)) + 1).drop("_part", "_start", "_at"))


def _row(*columns: np.ndarray | bytes) -> list[pa.Array]:
    return [pa.array([c if isinstance(c, bytes) else c.tobytes()], pa.binary()) for c in columns]


def _text(words: np.ndarray, states: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of about STRETCH places, cut between pieces, with a text's words and the phrase that starts at each of them
    (0: none), without runs of 0. Without ``states`` each word is a phrase."""
    keep = words > 0
    keep[1:] |= words[:-1] > 0
    words, states = words[keep], None if states is None else states[keep]
    gaps = np.flatnonzero(words == 0)
    cuts = gaps[np.unique(np.searchsorted(gaps, np.arange(STRETCH, len(words), STRETCH)).clip(max=len(gaps) - 1))] if len(gaps) else []
    for start, end in zip([0, *cuts], [*cuts, len(words)], strict=True):
        if end > start:
            yield pa.RecordBatch.from_arrays(_row(words[start:end], b"" if states is None else states[start:end]), ["words", "states"])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Words, states and further columns of each stored text."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            words, states, *more = (column.as_py() for column in row)
            words = np.frombuffer(words, np.int32)
            size = len(states) // max(1, len(words))  # bytes of a state
            yield words, np.frombuffer(states, f"i{size}") if size else words, *(np.frombuffer(m, np.int64) for m in more)


def _spell(shared, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the words that one block of the vocabulary has. After the last block, put the numbers in the texts' places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                lang, words, places, ids = (column[i] for column in batch.columns)
                ids = np.frombuffer(ids.as_py(), np.int32).copy() if len(ids.as_py()) else np.zeros(len(words) + 1, np.int32)
                if lang.as_py() in numbers:
                    known, own = numbers[lang.as_py()]
                    found = pc.index_in(words.values, value_set=known).fill_null(-1).to_numpy()
                    ids[1:][found >= 0] = own[found[found >= 0]]
                if last:
                    yield from _text(ids[np.frombuffer(places.as_py(), np.int32)])
                else:
                    yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], *_row(ids)], batch.schema.names)

    return run


def _spelled(parts: DataFrame, words: DataFrame) -> DataFrame:
    """The stored texts in numbers of frequent words."""
    n, parts = words.count(), parts.select("lang", "words", "places", F.lit(b"").alias("ids"))
    for first in range(1, max(1, n) + 1, BLOCK):
        block = words.where(F.col("id").between(first, first + BLOCK - 1)).select("lang", "phrase", "id").toPandas()
        numbers = {lang: (pa.array(own["phrase"], pa.string()), own["id"].to_numpy(np.int32)) for lang, own in block.groupby("lang")}
        shared, last = parts.sparkSession.sparkContext.broadcast(numbers), first + BLOCK > n
        parts = written(parts.mapInArrow(_spell(shared, last), "words binary, states binary" if last else "lang string, words array<string>, places binary, ids binary"), ROWS)
        shared.destroy()
    return parts


def _candidates(length: int, n_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(pair, n): how often a frequent phrase of ``length`` words and a further word stand together, if that word ends a
    frequent phrase too. The pair is phrase * (n_words + 1) + word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for words, states in chain(_each(batches), [(None, None)]):
            if words is not None:
                at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
                found.append(states[at].astype(np.int64) * (n_words + 1) + words[at + length])
                if sum(map(len, found)) < PAIRS:
                    continue
            pairs = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
            found.clear()
            new = np.append(True, np.diff(pairs) != 0)[: len(pairs)]
            counts = np.bincount(np.cumsum(new) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[new]), pa.array(counts, pa.int64())], ["pair", "n"])

    return run


def _advance(shared, length: int, last: bool, kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Move the states of all places on to phrases of ``length`` words, those of one trie. After the last trie
    only stretches with two such phrases in a row stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, trie = shared.value
        for words, states, grown in _each(batches):
            at = np.flatnonzero(states[: max(0, len(states) - length + 1)])
            found = trie.find(states[at], words[at + length - 1])
            grown = grown.copy() if len(grown) else np.zeros(len(words), np.int64)
            grown[at[found >= 0]] = first + found[found >= 0]
            if not last:
                yield pa.RecordBatch.from_arrays(_row(words, states, grown), ["words", "states", "grown"])
                continue
            pairs = np.flatnonzero((grown[:-1] > 0) & (grown[1:] > 0))
            held = np.zeros(len(words), bool)
            for step in range(length + 1):
                held[pairs + step] = True
            yield from _text(np.where(held, words, 0), np.where(held, grown, 0).astype(kind))

    return run


def _grown(texts: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """The stored texts with states moved on to ``phrases``."""
    n = phrases.count()
    kind = np.int32 if n < 1 << 31 else np.int64
    texts = texts.withColumn("grown", F.lit(b""))
    for first in range(1, n + 1, BLOCK):
        block = phrases.where(F.col("id").between(first, first + BLOCK - 1)).orderBy("id").select("phrase", "word").toPandas()
        shared = texts.sparkSession.sparkContext.broadcast((first, PairTrie(block["phrase"].to_numpy(), block["word"].to_numpy())))
        last = first + BLOCK > n
        texts = written(texts.mapInArrow(_advance(shared, length, last, kind), "words binary, states binary" + ("" if last else ", grown binary")), ROWS)
        shared.destroy()
    return texts if n else texts.drop("grown").limit(0)


def count_phrases(docs: DataFrame, least: int, longest: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) for every phrase of up to ``longest`` words that stands at least ``least`` times in the
    texts of a language, and (lang, n) with the number of all its words."""
    parts = written(docs.select(named(text).alias("text"), named(lang).alias("lang")).mapInArrow(_part_rows, PART), ROWS)
    totals = written(parts.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (sum, n) -> sum + n)")).alias("n")))
    entries = parts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("entry"))
    counted = entries.groupBy("lang", F.col("entry.words").alias("phrase")).agg(F.sum("entry.counts").alias("n"))
    words = _numbered(counted.where(F.col("n") >= least).orderBy(F.desc("n"), "phrase", "lang"))
    texts, n_words = _spelled(parts, words), words.count()
    levels = [words.withColumn("size", F.lit(1))]
    for size in range(2, longest + 1):
        pairs = texts.mapInArrow(_candidates(size - 1, n_words), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        both = F.expr(f"pair div {n_words + 1}").alias("phrase"), (F.col("pair") % (n_words + 1)).alias("word")
        edges = _numbered(pairs.where(F.col("n") >= least).orderBy("pair").select(*both, "n"))
        head = levels[-1].select(F.col("id").alias("phrase"), "lang", F.col("phrase").alias("head"))
        tail = words.select(F.col("id").alias("word"), F.col("phrase").alias("tail"))
        spelled = edges.join(head, "phrase").join(tail, "word")
        levels.append(written(spelled.select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "n", "id", F.lit(size).alias("size"))))
        if size < longest:
            texts = _grown(texts, edges, size)
    return reduce(DataFrame.union, [level.select("lang", "phrase", "size", "n") for level in levels]), totals


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, limit: int = 2_000, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``limit`` phrases of each language whose words belong together most.

    Words are lower-cased (A-Z only) and parted by blanks; phrases of 2 to ``longest`` words lie between two marks of
    punctuation or line ends. ``a``, ``l`` and ``r`` count the phrase, its first part and the rest, at the cut with the lowest
    score 2,000,000 * a / (l + r), rounded down. A phrase that stands mostly (80 % or more) inside one longer phrase is left out.
    ``n`` counts all words of the language. A NULL text is empty; a NULL language is ``und``."""
    with small_batches(docs.sparkSession):
        counted, totals = count_phrases(docs, least, longest, text, lang)
    several = counted.where("size > 1")
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), width -> transform(sequence(1, size - width + 1), at -> "
        "array_join(slice(split(phrase, ' '), at, width), ' '))))"
    )
    longer = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = several.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 5 * CAST(longer AS DECIMAL(20, 0)) < 4 * CAST(n AS DECIMAL(20, 0))")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"), "size")
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) div CAST(l + r AS DECIMAL(20, 0))")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    best = worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
