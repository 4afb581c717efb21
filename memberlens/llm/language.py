"""Language identification by unigram models over text pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the product of
their probabilities; a forward pass over the word adds them up, however long it is. A text belongs
to the language under which its words, with the language's own share of documents, are likeliest.

The piece probabilities are learned by expectation maximisation from the words of a bounded number of
labelled documents of each language. Every label that occurs is learned. A model holds a bounded number
of languages; further ones form further models, and a text's languages are compared over all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import in_parts, named, with_arrow_columns, written
from memberlens.llm.pieces import CELLS, NO_LETTER, Pieces, Words, blocks, drop_empty, part_words, read_vocabulary, text_buffer

#: Learning takes longer words in stretches of this many bytes, cut between characters.
LONGEST = 32
#: Probability of a byte that is part of no piece. LONGEST of them stay above the least double.
STRAY_BYTE = 1e-7
#: Languages in one model.
LANGUAGES = 64
UNKNOWN = "und"


def _spread(column: Column) -> Column:
    """A number from 0 to 1 that depends on the value alone."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)


def _texts(words: Words) -> pa.Array:
    """The distinct words as texts."""
    offsets = pa.py_buffer(np.append(words.starts, len(words.data)).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, offsets, pa.py_buffer(words.data)]).cast(pa.string())


def letter_words(texts: pa.Array) -> Words:
    """Lower-cased texts, parted at ASCII characters other than letters."""
    return part_words(pc.utf8_lower(texts), NO_LETTER)


def inner_words(words: Words, longest: int | None = None) -> Words:
    """What other characters than letters and their marks part in each distinct word, such as the two
    words beside a typographic apostrophe."""
    parted = pc.replace_substring_regex(_texts(words), r"[^\p{L}\p{M}]+", " ")
    return drop_empty(part_words(parted, NO_LETTER, longest))


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows from each bound up to the next."""
    totals = np.add.reduceat(np.concatenate([values, np.zeros((1, *values.shape[1:]))]), bounds[:-1])
    totals[np.diff(bounds) == 0] = 0.0
    return totals


class LanguageModel:
    """Piece probabilities of some languages, and each one's share of the labelled documents."""

    def __init__(self, tables: Pieces, languages: list[str], shares: np.ndarray, chance: np.ndarray) -> None:
        self.tables, self.languages, self.shares, self.chance = tables, languages, shares, chance

    def word_scores(self, words: Words) -> np.ndarray:
        """Log probability of each distinct word under each language."""
        scores = np.zeros((len(words.starts), len(self.languages)))
        window = int(self.tables.length[self.tables.piece >= 0].max(initial=0)) + 1  # no piece reaches further back
        pause = max(1, 42 - window)  # so many bytes later the sums are brought back to about 1
        for rows in blocks(words, np.arange(len(words.starts)), CELLS // len(self.languages)):
            sums, scale = np.zeros((window, len(rows), len(self.languages))), np.zeros((len(rows), len(self.languages)))
            sums[0] = 1.0
            for end, n, visits in self.tables.walk(words.data, words.starts[rows], words.lengths[rows]):
                here = sums[(end - 1) % window, :n] * STRAY_BYTE
                for at, states in visits:
                    here[at] += sums[(end - self.tables.length[states]) % window, at] * self.chance[states]
                sums[end % window, :n] = here
                if end % pause == 0:
                    top = sums[:, :n].max(axis=0)
                    sums[:, :n] /= top
                    scale[:n] += np.log(top)
            scores[rows] = np.log(np.maximum(sums[words.lengths[rows] % window, np.arange(len(rows))], 1e-300)) + scale
        return scores

    def expected(self, words: Words, language: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, by language, in words that each belong to one language."""
        used = np.zeros_like(self.chance)
        for rows in blocks(words, np.arange(len(words.starts))):
            lengths, each, own = words.lengths[rows], np.arange(len(rows)), language[rows]
            sums, seen = np.zeros((int(lengths[0]) + 1, len(rows))), []
            sums[0] = 1.0
            for end, n, visits in self.tables.walk(words.data, words.starts[rows], lengths):
                sums[end, :n] = sums[end - 1, :n] * STRAY_BYTE
                for at, states in visits:
                    sums[end, at] += sums[end - self.tables.length[states], at] * self.chance[states, own[at]]
                seen.append((end, n, visits))
            rest = np.zeros_like(sums)  # the same sums for what follows a position
            rest[lengths, each] = 1.0
            weight = counts[rows] / sums[lengths, each]
            for end, n, visits in reversed(seen):
                rest[end - 1, :n] += rest[end, :n] * STRAY_BYTE
                for at, states in visits:
                    before = end - self.tables.length[states]
                    after = rest[end, at] * self.chance[states, own[at]]
                    np.add.at(used, (states, own[at]), sums[before, at] * after * weight[at])
                    rest[before, at] += after
        return used

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Log probability of each text together with each language."""
        words = letter_words(texts)
        inner = inner_words(words)
        scores = _totals(self.word_scores(inner)[inner.index], inner.bounds)
        return np.stack([_totals(own[words.index], words.bounds) for own in scores.T], axis=1) + np.log(self.shares)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) for each part of a batch, with the words that scoring sees."""
    for batch in in_parts(batches):
        words, langs = letter_words(batch["text"]), batch["lang"].dictionary_encode()
        inner = inner_words(words, LONGEST)
        text = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(words.bounds))
        pairs, counts = np.unique(text * len(words.starts) + words.index, return_counts=True)
        lang, outer = np.divmod(pairs, len(words.starts))
        sizes = np.diff(inner.bounds)[outer]
        at = np.repeat(inner.bounds[outer] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        columns = [langs.dictionary.take(pa.array(np.repeat(lang, sizes))), _texts(inner).take(pa.array(inner.index[at])), pa.array(np.repeat(counts, sizes), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def _expect(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(language, used): the pieces that a task's words use, one row for each language among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, used = shared.value, {}
        for batch in in_parts(batches):
            data, at = text_buffer(batch["word"])
            language = np.searchsorted(model.languages, batch["lang"].to_numpy(zero_copy_only=False))
            words = Words(data, at[:-1], np.diff(at), np.zeros(0, np.int64), np.zeros(1, np.int64))
            found = model.expected(words, language, batch["n"].to_numpy())
            for i in np.unique(language).tolist():
                used[i] = used.get(i, 0.0) + found[:, i]
        yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.int64()), pa.array([u.tobytes() for u in used.values()], pa.binary())], ["language", "used"])

    return run


def _learn(words: DataFrame, model: LanguageModel, rounds: int, smoothing: float) -> LanguageModel:
    for _ in range(rounds):
        shared, used = words.sparkSession.sparkContext.broadcast(model), np.full_like(model.chance, smoothing)
        # Words are stored in the order of their languages, so most tasks return one row.
        for row in words.mapInArrow(_expect(shared), "language bigint, used binary").toLocalIterator():
            used[:, row["language"]] += np.frombuffer(row["used"])
        shared.destroy()
        used[model.tables.piece < 0] = 0.0
        model = LanguageModel(model.tables, model.languages, model.shares, used / used.sum(axis=0))
    return model


def fit(
    labelled: DataFrame, model_file: str, text: str = "text", lang: str = "lang", documents: int = 2_000, rounds: int = 3, smoothing: float = 0.1
) -> list[LanguageModel]:
    """Learn every language that ``lang`` names, from about ``documents`` documents of each. Rows with a null text or
    label teach nothing; without any labelled row there is no model, and every text is UNKNOWN."""
    rows = labelled.select(named(text).alias("text"), named(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = written(rows.groupBy("lang").count())
    by_lang = {row["lang"]: row["count"] for row in sizes.collect()}
    if not by_lang:
        return []
    sample = rows.join(sizes, "lang").where(_spread(F.col("text")) < F.lit(float(documents)) / F.col("count")).select("lang", "text")
    counted = sample.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = written(counted.repartitionByRange("lang", "word"))
    tables, total, models = Pieces(read_vocabulary(model_file)[0]), sum(by_lang.values()), []
    for first in range(0, len(by_lang), LANGUAGES):
        languages = sorted(by_lang)[first : first + LANGUAGES]
        chance = np.where(tables.piece >= 0, 1.0 / max(1, int((tables.piece >= 0).sum())), 0.0)
        model = LanguageModel(tables, languages, np.array([by_lang[x] / total for x in languages]), np.repeat(chance[:, None], len(languages), axis=1))
        models.append(_learn(words.where(F.col("lang").between(languages[0], languages[-1])), model, rounds, smoothing))
    return models


def _compare(model: LanguageModel, last: bool) -> Callable[..., list[pa.Array]]:
    """Best language so far, its score, and the log of all languages' summed probabilities. After the last model the
    score is the best language's share of that sum."""

    def compute(texts: pa.Array, *known: pa.Array) -> list[pa.Array]:
        scores = model.text_scores(texts)
        best, each = scores.argmax(axis=1), np.arange(len(scores))
        top = scores[each, best]
        total = np.log(np.exp(scores - top[:, None]).sum(axis=1)) + top
        found = pa.array(model.languages, pa.string()).take(pa.array(best))
        if known:
            before, score, summed = known[0], known[1].to_numpy(), known[2].to_numpy()
            found = pc.if_else(pa.array(top > score), found, before)
            top, total = np.maximum(top, score), np.logaddexp(total, summed)
        if not last:
            return [found, pa.array(top), pa.array(total)]
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        return [pc.if_else(letters, found, UNKNOWN), pc.if_else(letters, pa.array(np.exp(top - total)), 0.0)]

    return compute


def identify(
    docs: DataFrame, models: Sequence[LanguageModel], text: str = "text", lang: str = "lang_pred", score: str = "score", keep: Sequence[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if None) with the predicted language of ``text`` and its
    probability. A null text, or one without a letter, is ``und`` with probability 0. Each model takes a pass over the texts."""
    keep, outputs = list(docs.columns if keep is None else keep), {lang: "string", score: "double"}
    if not models:
        return with_arrow_columns(docs, lambda texts: [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], [text], outputs, keep)
    so_far: dict[str, str] = {}
    for model in models[:-1]:
        after = {f"_{uuid.uuid4().hex}": kind for kind in ("string", "double", "double")}
        docs = written(with_arrow_columns(docs, _compare(model, False), [text, *so_far], after, list(dict.fromkeys([*keep, text]))))
        so_far = after
    return with_arrow_columns(docs, _compare(models[-1], True), [text, *so_far], outputs, keep)
