"""Encode texts as ids of a SentencePiece vocabulary, and decode them exactly.

Encoding picks, among all ways to cut a text into pieces, one with the highest sum of
piece scores. An Aho-Corasick automaton over the pieces reads the text once; at each
position its output links name every piece that ends there, and each relaxes the best score
up to that position. Bytes that no piece covers take the vocabulary's single-byte pieces at
a score below every other, so any text can be encoded and comes back unchanged.

A text counts as if one space stood before it, as is usual for such vocabularies; decoding
takes that space off again. Texts are not normalised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from memberlens.llm.batches import with_arrow_columns
from memberlens.llm.pieces import Pieces, Words, blocks, gather, lead_with_space, read_vocabulary, split_words, text_buffer

#: Words longer than this are encoded one at a time.
LONG = 512
#: Texts whose ids are put together at once.
TEXTS = 1_000


class Codec:
    """Encoder and decoder for columns of texts."""

    def __init__(self, model_file: str) -> None:
        pieces, scores, fallback = read_vocabulary(model_file)
        self.tables = Pieces(pieces)
        self.fallback = np.array(fallback, np.int32)
        known = self.tables.piece >= 0
        self.score = np.where(known, np.array(scores)[self.tables.piece], 0.0)
        self.byte_score = float(min(scores)) - 10.0
        spelled = [p or b"" for p in pieces]
        for byte, i in enumerate(fallback):
            spelled[i] = bytes([byte])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(p) for p in spelled], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def _many(self, words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best cuts of words of falling length: (word, place counted from its end, id)."""
        t = self.tables
        starts, lengths = words.starts[rows], words.lengths[rows]
        best = np.zeros((int(lengths[0]) + 1, len(rows)))
        taken = np.zeros(best.shape, np.int32)  # the state of the last piece; 0 is a single byte
        for end, n, visits in t.walk(words.data, starts, lengths):
            here, last = best[end], taken[end]
            here[:n] = best[end - 1, :n] + self.byte_score
            for at, states in visits:
                score = best[end - t.length[states], at] + self.score[states]
                better = score > here[at]
                at = at[better]
                here[at], last[at] = score[better], states[better]
        out = []
        at, end, place = np.arange(len(rows)), lengths.copy(), 0
        while at.size:
            states = taken[end, at]
            ids = np.where(states > 0, t.piece[states], self.fallback[words.data[starts[at] + end - 1]])
            out.append((rows[at], np.full(len(at), place), ids))
            end = end - np.where(states > 0, t.length[states], 1)
            more = end > 0
            at, end, place = at[more], end[more], place + 1
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def _one(self, word: bytes) -> list[int]:
        """Best cut of one word, last piece first."""
        t, state = self.tables, 0
        columns = t.column[np.frombuffer(word, np.uint8)].tolist()
        best, taken = [0.0], [0]
        for end, column in enumerate(columns, 1):
            state = int(t.step[state, column])
            here, last, at = best[-1] + self.byte_score, 0, int(t.ends[state])
            while at:
                score = best[end - int(t.length[at])] + float(self.score[at])
                if score > here:
                    here, last = score, at
                at = int(t.link[at])
            best.append(here)
            taken.append(last)
        ids, end = [], len(word)
        while end:
            last = taken[end]
            ids.append(int(t.piece[last]) if last else int(self.fallback[word[end - 1]]))
            end -= int(t.length[last]) if last else 1
        return ids

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, count of ids of each text) for TEXTS texts after another."""
        words = split_words(*lead_with_space(*text_buffer(texts)))
        short = words.lengths <= LONG
        found = [self._many(words, rows) for rows in blocks(words, np.flatnonzero(short))]
        for i in np.flatnonzero(~short):
            ids = self._one(words.data[words.starts[i] : words.starts[i] + words.lengths[i]].tobytes())
            found.append((np.full(len(ids), i), np.arange(len(ids)), np.array(ids, np.int32)))
        word, place, ids = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
        counts = np.bincount(word, minlength=len(words.starts))
        starts = np.cumsum(counts) - counts
        flat = np.empty(len(ids), np.int32)
        flat[starts[word] + counts[word] - 1 - place] = ids
        for i in range(0, len(texts), TEXTS):
            bounds = words.bounds[i : i + TEXTS + 1]
            at = words.index[bounds[0] : bounds[-1]]
            ends = np.append(0, np.cumsum(counts[at]))[bounds - bounds[0]]
            yield flat[gather(starts[at], counts[at])], np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts whose ids stand one after another in ``ids``."""
        sizes = self.sizes[ids]
        data = self.spelled[gather(self.offsets[ids], sizes)]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        keep = np.ones(len(data), bool)
        keep[ends[:-1][counts > 0]] = False  # the space before each text
        ends = ends - np.append(0, np.cumsum(counts > 0))
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))


def encode(
    docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", exact: str = "exact", keep: Sequence[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all but ``text``, if None), the array ``ids`` that encodes
    ``text``, and the boolean ``exact``: whether the ids decode to the same text. A null text
    has null in both; an empty one has the id of the leading space. Columns that already
    bear a new name are replaced."""
    codec = Codec(model_file)

    def encoded(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        lists, same, start = [], [], 0
        for flat, counts in codec.encode(texts):
            part = texts.slice(start, len(counts))
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            lists.append(pa.ListArray.from_arrays(offsets, pa.array(flat), mask=pc.is_null(part)))
            same.append(pc.equal(codec.decode(flat, counts), part.cast(pa.large_string())))
            start += len(counts)
        return pa.concat_arrays(lists), pa.concat_arrays(same)

    keep = [c for c in docs.columns if c != text] if keep is None else keep
    return with_arrow_columns(docs, encoded, [text], {ids: "array<int>", exact: "boolean"}, keep)


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``. Null ids have a null text."""
    codec = Codec(model_file)

    def decoded(lists: pa.Array) -> tuple[pa.Array]:
        counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
        return (pc.if_else(pc.is_null(lists), pa.scalar(None, pa.large_string()), texts).cast(pa.string()),)

    return with_arrow_columns(encoded, decoded, [ids], {text: "string"}, [c for c in encoded.columns if c != ids])
