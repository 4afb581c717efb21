"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the mean of the embeddings of its hash and of the hashes of its beginnings,
so inflected and compound forms share what is learned. Filters over one, two and three
neighbouring words slide along the text; the highest answer of each filter feeds the
output. The network is trained in numpy on a bounded, balanced sample of labelled documents.

Each language has a threshold of its own, set on all labelled documents that training left out. The
score is shifted so that 0.5 is the threshold of the language that the words point to;
language labels serve learning only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import named, with_arrow_columns, written
from memberlens.llm.pieces import NO_LETTER, drop_empty, hash_words, part_words

BUCKETS = 1 << 17
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Stands after the last word, so that every filter fits even an empty text.
NO_WORDS = [-1] * (max(WIDTHS) + 1)
#: Beginnings of a word that are hashed, in bytes with the space before it.
HEADS = (5, 7, 9)
#: Labelled documents of a class that a language needs for a threshold of its own.
ENOUGH = 10
#: One in so many documents drawn for training sets thresholds instead, as all that are not drawn do.
HELD = 4
#: Thresholds lie between multiples of one part of a logit in so many.
PARTS = 100


class _Texts(NamedTuple):
    """Texts as sequences of words."""

    buckets: np.ndarray  # of each word that occurs
    index: np.ndarray  # the word at each place, text by text
    bounds: np.ndarray  # text i has the places bounds[i] to bounds[i + 1]


def _features(texts: pa.Array, at_once: int = 1_000) -> _Texts:
    parts, words, places = [], 0, 0
    for start in range(0, max(1, len(texts)), at_once):
        found = drop_empty(part_words(pc.utf8_lower(texts.slice(start, at_once)), NO_LETTER))
        buckets = np.stack([h % np.uint64(BUCKETS) for h in hash_words(found, *HEADS)], axis=1).astype(np.int64)
        parts.append((buckets, (found.index + words).astype(np.int32), found.bounds[bool(parts) :] + places))
        words, places = words + len(buckets), places + len(found.index)
    return _Texts(*map(np.concatenate, zip(*parts, strict=True)))


class ToxicityModel:
    """Network weights, thresholds, and word counts that tell languages apart."""

    def __init__(self, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.output = random.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(0)
        self.languages = np.zeros((BUCKETS, 1), np.float32)
        self.thresholds = np.zeros(1)

    def answers(self, vectors: np.ndarray) -> list[list[np.ndarray]]:
        """What each distinct word adds to each filter at each of its places; the last row is no word."""
        vectors = np.vstack([vectors, np.zeros((1, SIZE), np.float32)])
        return [[vectors @ place for place in filters] for filters in self.filters]

    def pool(self, answers: list[list[np.ndarray]], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest answer of every filter over a text, and where it starts."""
        text = np.append(text, NO_WORDS)
        best, where = [], []
        for places in answers:
            total = places[0][text[: len(text) - len(places)]]
            for i, place in enumerate(places[1:], 1):
                total = total + place[text[i : len(text) - len(places) + i]]
            at = total.argmax(axis=0)
            where.append(at)
            best.append(total[at, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(where)

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The network's output for each text, and its language by the words."""
        words = _features(texts, len(texts))
        answers = self.answers(self.embedding[words.buckets].mean(axis=1))
        by_language = self.languages[words.buckets[:, :2]].sum(axis=1)
        pooled, language = np.zeros((len(texts), len(self.output)), np.float32), np.zeros(len(texts), np.int64)
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
            text = words.index[a:b]
            pooled[i] = self.pool(answers, text)[0]
            language[i] = by_language[text].sum(axis=0).argmax()
        return np.maximum(pooled, 0) @ self.output + self.bias, language

    def score(self, texts: pa.Array) -> tuple[pa.Array]:
        logits, language = self.logits(texts)
        return (pa.array(1 / (1 + np.exp(-np.clip(logits - self.thresholds[language], -500, 500)))),)

    def places(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        logits, language = self.logits(texts)
        return pa.array(np.round(np.clip(logits, -500, 500).astype(float) * PARTS).astype(np.int64)), pa.array(language)

    def train(self, words: _Texts, toxic: np.ndarray, taught: np.ndarray, steps: int, batch: int, rate: float, seed: int) -> None:
        """Gradient steps on the texts ``taught``, with a step size for each weight that shrinks with its past gradients."""
        buckets = words.buckets
        self._start_from_counts(words, toxic, taught)
        random, past = np.random.default_rng(seed), {}

        def move(name: str, weights: np.ndarray, gradient: np.ndarray) -> None:
            past[name] = past.get(name, 1e-3) + gradient**2
            weights -= rate * gradient / np.sqrt(past[name])

        seen = np.full(BUCKETS, 1e-3, np.float32)
        for _ in range(steps):
            docs = random.choice(taught, batch)
            own, index = np.unique(np.concatenate([words.index[words.bounds[d] : words.bounds[d + 1]] for d in docs]), return_inverse=True)
            vectors = self.embedding[buckets[own]].mean(axis=1)
            answers, ends = self.answers(vectors), np.cumsum(np.diff(words.bounds)[docs])
            parts = np.split(index, ends[:-1])
            pooled, where = map(np.stack, zip(*(self.pool(answers, part) for part in parts), strict=True))
            active = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-(active @ self.output + self.bias))) - toxic[docs]).astype(np.float32) / batch
            back = error[:, None] * self.output * (pooled > 0)
            move("output", self.output, error @ active)
            self.bias -= np.float32(rate * error.sum())
            padded = [np.append(part, NO_WORDS) for part in parts]
            moved = np.zeros((len(own) + 1, SIZE), np.float32)
            vectors = np.vstack([vectors, np.zeros((1, SIZE), np.float32)])
            for w, filters in enumerate(self.filters):
                use = slice(w * FILTERS, (w + 1) * FILTERS)
                gradient = np.zeros_like(filters)
                for place in range(len(filters)):
                    at = np.stack([part[spot + place] for part, spot in zip(padded, where[:, use], strict=True)])
                    gradient[place] = np.einsum("dfk,df->kf", vectors[at], back[:, use])
                    np.add.at(moved, at, back[:, use, None] * filters[place].T)
                move(f"filters {w}", filters, gradient)
            touched = np.flatnonzero(np.abs(moved[:-1]).sum(axis=1))
            rows, shared = np.unique(buckets[own[touched]], return_inverse=True)
            gradient = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(gradient, shared.reshape(len(touched), -1), moved[touched][:, None] / buckets.shape[1])
            seen[rows] += (gradient**2).mean(axis=1)
            self.embedding[rows] -= rate * gradient / np.sqrt(seen[rows])[:, None]

    def _start_from_counts(self, words: _Texts, toxic: np.ndarray, taught: np.ndarray) -> None:
        """Set the first number of each embedding to how much likelier toxic documents have the word,
        and let the first filter read it: training then starts from single telling words."""
        counts = np.zeros((2, BUCKETS))
        for d, label in zip(taught, toxic[taught].astype(int), strict=True):
            counts[label, np.unique(words.buckets[words.index[words.bounds[d] : words.bounds[d + 1]]])] += 1
        share, prior = toxic[taught].mean(), 2.0
        odds = np.log((counts[1] + prior * share) / (counts[0] + prior * (1 - share))) - np.log(share / (1 - share))
        self.embedding[:, 0] = odds
        self.filters[0][0, :, 0] = np.eye(SIZE, dtype=np.float32)[0]
        self.output[0], self.bias = 2.0, np.float32(-3.0)

    def learn_languages(self, words: _Texts, languages: np.ndarray, count: int) -> None:
        used = np.full((BUCKETS, count), 0.1)
        for column in (0, 1):
            np.add.at(used, (words.buckets[words.index, column], np.repeat(languages, np.diff(words.bounds))), 1)
        self.languages = np.log(used / used.sum(axis=0)).astype(np.float32)


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, documents: np.ndarray) -> float:
    """The cut with the highest F1, halfway to the next lower logit. Each logit has so many ``documents``, ``toxic``
    of them toxic."""
    order = np.argsort(-logits)
    hits, flagged = np.cumsum(toxic[order]), np.cumsum(documents[order])
    best = int(np.argmax(2 * hits / (flagged + hits[-1])))
    return float(logits[order[best : best + 2]].mean())


def _dealt(labelled: DataFrame, documents: int) -> DataFrame:
    """Labelled rows (id, toxic, both: rows of the class) with ``taught``: whether a row trains the network, by a hash of
    its id (``place``). ``share`` is the share of its class that does."""
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    share = F.least(F.lit(1.0), documents / F.col("both")) * (1 - 1 / HELD)
    return labelled.withColumns({"place": place, "share": share}).withColumn("taught", F.col("place") < F.col("share"))


def _untaught(model: ToxicityModel, texts: DataFrame, rows: DataFrame, classes: DataFrame, documents: int) -> DataFrame:
    """How many labelled documents that the network was not trained on have each logit (in PARTS) and language: ``clean`` and
    ``toxic`` ones. ``hits`` and ``all`` are the toxic ones and all as shares of the corpus, where fewer of a class may be left."""
    placed = with_arrow_columns(texts, model.places, ["text"], {"logit": "long", "guess": "long"}, ["id"])
    left = _dealt(placed.join(rows, "id").join(F.broadcast(classes), "toxic"), documents).where("NOT taught")
    stands_for = 1 / (1 - F.col("share"))
    return left.groupBy("guess", "logit").agg(
        F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"), F.sum(F.col("toxic") * stands_for).alias("hits"), F.sum(stands_for).alias("all"))


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", lang: str = "lang",
    documents: int = 4_000, by_language: int = 200, steps: int = 500, batch: int = 32, rate: float = 0.02, seed: int = 7,
) -> ToxicityModel:
    """Learn from all labelled documents: up to about ``documents`` of each class, chosen by a hash of their id, train the
    network, and all others set the thresholds. The words of about ``by_language`` of a class at least tell each language.
    Rows with a NULL id, text or label teach nothing. With only one class every text scores 0 or 1 alike."""
    rows = labels.select(named(doc_id).alias("id"), named(toxic).cast("double").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    texts = docs.select(named(doc_id).alias("id"), named(text).alias("text"), F.coalesce(named(lang), F.lit("")).alias("lang")).where("text IS NOT NULL")
    labelled = rows.join(texts.select("id", "lang"), "id")
    sizes = written(labelled.groupBy("lang", "toxic").count().withColumn("both", F.sum("count").over(Window.partitionBy("toxic"))))
    dealt = _dealt(labelled.join(sizes, ["lang", "toxic"]), documents)
    drawn = dealt.where(F.col("taught") | (F.col("place") < by_language / F.col("count")))
    chosen = written(drawn.select("id", "toxic", "lang", "taught", (F.col("count") * (1 - F.col("share"))).alias("left")))
    sample = texts.drop("lang").join(chosen, "id").orderBy(F.xxhash64("id")).toArrow().combine_chunks()
    known, taught, left = (sample[c].to_numpy() for c in ("toxic", "taught", "left"))
    model = ToxicityModel(seed)
    if len(set(known[taught])) < 2:
        model.output[:], model.bias = 0, np.float32(20 if len(known) and known.mean() > 0.5 else -20)
        return model
    names = np.array(sample["lang"].to_pylist(), object)
    # Languages without enough labels for a threshold share the first place.
    several = [name for name in sorted(set(names)) if min(left[(names == name) & (known == k)].max(initial=0) for k in (0, 1)) >= ENOUGH]
    languages = {name: i for i, name in enumerate(several, 1)}
    own = np.array([languages.get(name, 0) for name in names])
    words = _features(sample["text"].combine_chunks())
    model.learn_languages(words, own, len(languages) + 1)
    model.train(words, known, np.flatnonzero(taught), steps, batch, rate, seed)
    found = _untaught(model, texts.select("id", "text"), rows, sizes.select("toxic", "both").distinct(), documents).toPandas()
    overall = found.drop(columns="guess").groupby("logit", as_index=False).sum()
    model.thresholds = np.zeros(len(languages) + 1)
    for i, mine, least in [(slice(None), overall, 1), *((i, found[found["guess"] == i], ENOUGH) for i in range(len(languages) + 1))]:
        if min(mine["toxic"].sum(), mine["clean"].sum()) >= least:
            model.thresholds[i] = _best_threshold(mine["logit"].to_numpy() / PARTS, mine["hits"].to_numpy(), mine["all"].to_numpy())
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if None) and the score of ``text``, from 0 to 1; toxic from 0.5 up.
    A NULL text scores as an empty one."""
    return with_arrow_columns(docs, model.score, [text], {name: "double"}, keep)
