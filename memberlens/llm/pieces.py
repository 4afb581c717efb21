"""A vocabulary of text pieces as an Aho-Corasick automaton over bytes.

``Pieces`` holds the automaton as flat tables and walks it over many words at once: one
step reads the next byte of every word, then follows the output links to visit each piece
that ends there, longest first. ``codec`` relaxes best scores on these visits and
``language`` sums probabilities over them.

``split_words`` cuts a column of texts into words that each start with their leading
spaces. No piece has a space after another character, so every piece lies inside one word,
and each distinct word of a batch needs to be worked on only once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 0x20
NO_SPACE = np.arange(256) != SPACE
#: Bytes that part words: ASCII white space.
WHITE = np.isin(np.arange(256), [SPACE, *range(9, 14)])
#: Bytes that part runs of letters: ASCII characters other than letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Most bytes times words that one walk holds in memory.
CELLS = 2_000_000


def read_vocabulary(model_file: str) -> tuple[list[bytes | None], list[float], list[int]]:
    """Pieces, their scores, and the ids of the 256 single-byte fallback pieces.

    A piece's bytes have a plain space where the file writes its space mark. Control
    symbols and fallback pieces are None: they never match text.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, scores, fallback = [], [], [-1] * 256
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            fallback[int(text[1:-1], 16)] = i
        special = model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces.append(None if special else text.replace("▁", " ").encode())
        scores.append(model.get_score(i))
    if min(fallback) < 0:
        raise ValueError("the vocabulary has no piece for every single byte")
    if any(p and b" " in p.lstrip(b" ") for p in pieces):
        raise ValueError("the vocabulary has pieces that cross a word boundary")
    return pieces, scores, fallback


class Pieces:
    """Automaton tables. State 0 is the start; ``piece[state]`` is the id of the piece that
    a state spells, or -1."""

    def __init__(self, pieces: list[bytes | None]) -> None:
        children: list[dict[int, int]] = [{}]
        spelled, depth = [-1], [0]
        for i, piece in enumerate(pieces):
            node = 0
            for byte in piece or b"":
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    spelled.append(-1)
                    depth.append(depth[node] + 1)
                node = children[node][byte]
            if node:
                spelled[node] = i
        used = sorted({byte for kids in children for byte in kids})
        self.column = np.zeros(256, np.intp)  # bytes in no piece share column 0
        self.column[used] = np.arange(1, len(used) + 1)
        self.step = np.zeros((len(children), len(used) + 1), np.uint16 if len(children) < 65_536 else np.int32)
        self.piece, self.length = np.array(spelled, np.int32), np.array(depth, np.int32)
        shorter = np.zeros(len(children), np.int32)  # longest proper suffix that is also a state
        self.link = np.zeros(len(children), np.int32)  # longest proper suffix that is a piece
        queue = deque([0])
        while queue:
            node = queue.popleft()
            row = self.step[shorter[node]].copy() if node else self.step[0].copy()
            for byte, child in children[node].items():
                suffix = int(row[self.column[byte]]) if node else 0
                shorter[child] = suffix
                self.link[child] = suffix if spelled[suffix] >= 0 else self.link[suffix]
                row[self.column[byte]] = child
                queue.append(child)
            self.step[node] = row
        #: The longest piece that ends at a state, as a state; 0 if none does.
        self.ends = np.where(self.piece >= 0, np.arange(len(children), dtype=np.int32), self.link)

    def walk(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, list]]:
        """Walk over words sorted by falling length, one byte of each at a time.

        Yields (end, n, visits) for end = 1, 2, ...: the first ``n`` words have that many
        bytes, and each visit is (words, states) of pieces that end there, at most one a
        word, longest first.
        """
        state = np.zeros(len(starts), self.step.dtype)
        n = len(starts)
        for end in range(1, int(lengths[0]) + 1 if n else 1):
            n = int(np.searchsorted(-lengths[:n], -end, side="right"))
            state = self.step[state[:n], self.column[data[starts[:n] + (end - 1)]]]
            at = self.ends[state]
            rows = np.flatnonzero(at)
            at, visits = at[rows], []
            while rows.size:
                visits.append((rows, at))
                at = self.link[at]
                more = at > 0
                rows, at = rows[more], at[more]
            yield end, n, visits


class Words(NamedTuple):
    """Distinct words of a column of texts, and where each text uses them."""

    data: np.ndarray  # bytes of the distinct words
    starts: np.ndarray
    lengths: np.ndarray
    index: np.ndarray  # the distinct word at each place, text by text
    bounds: np.ndarray  # text i has the places bounds[i] to bounds[i + 1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts, and where each text starts and the last ends.
    A null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def lead_with_space(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each after one more space."""
    return np.insert(data, at[:-1], SPACE), at + np.arange(len(at))


def split_words(data: np.ndarray, at: np.ndarray, longest: int | None = None, after: np.ndarray = NO_SPACE) -> Words:
    """Cut texts into words that start with their spaces: at each space that follows a byte which
    ``after`` marks. Words over ``longest`` bytes are cut into stretches of about that size,
    between characters."""
    first = data == SPACE
    first[1:] &= after[data[:-1]]
    first[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(first)
    if longest:
        sizes = np.diff(starts, append=len(data))
        cuts = [np.arange(s + longest, s + size, longest) for s, size in ((starts[i], sizes[i]) for i in np.flatnonzero(sizes > longest))]
        if cuts:
            cuts = np.concatenate(cuts)
            for _ in range(3):
                cuts = cuts - ((data[cuts] & 0xC0) == 0x80)
            starts = np.union1d(starts, cuts)
    offsets = np.append(starts, len(data))
    places = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    encoded = places.dictionary_encode()
    own, own_at = text_buffer(encoded.dictionary)
    return Words(own, own_at[:-1], np.diff(own_at), encoded.indices.to_numpy(), np.searchsorted(starts, at))


def part_words(texts: pa.Array, apart: np.ndarray, longest: int | None = None) -> Words:
    """The words between the bytes that ``apart`` marks, each with one space before it. A text's
    last place may be a lone space, which is no word; drop_empty() takes these out."""
    data, at = lead_with_space(*text_buffer(texts))
    data = np.where(apart, np.uint8(SPACE), np.arange(256, dtype=np.uint8))[data]
    keep = data != SPACE
    keep[1:] |= keep[:-1]
    keep[at[:-1]] = True
    return split_words(data[keep], np.append(0, np.cumsum(keep))[at], longest)


def drop_empty(words: Words) -> Words:
    """The same texts without places that hold a lone space."""
    full = (words.lengths > 1)[words.index]
    return words._replace(index=words.index[full], bounds=np.append(0, np.cumsum(full))[words.bounds])


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers spread over the whole range, equal for equal ones (SplitMix64's last steps)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def hash_words(words: Words, *heads: int) -> list[np.ndarray]:
    """A 64-bit hash of each distinct word, then one of its first bytes for each number of bytes in
    ``heads`` (of the whole word where it is shorter)."""
    out = [np.zeros(len(words.starts), np.uint64) for _ in range(1 + len(heads))]
    order = np.argsort(-words.lengths, kind="stable")
    starts, lengths = words.starts[order], words.lengths[order]
    value = np.full(len(order), 7, np.uint64)
    for at in range(int(lengths[0]) if len(order) else 0):
        n = int(np.searchsorted(-lengths, -at, side="left"))
        value[:n] = (value[:n] ^ words.data[starts[:n] + at]) * np.uint64(0x9E3779B97F4A7C15)
        value[:n] ^= value[:n] >> np.uint64(29)
        for head, found in zip(heads, out[1:], strict=True):
            if at + 1 == head:
                found[:n] = value[:n]
    for head, found in zip(heads, out[1:], strict=True):
        n = int(np.searchsorted(-lengths, -head, side="right"))
        found[n:] = value[n:]
    out[0][:] = value
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return [mixed(found)[back] for found in out]


def blocks(words: Words, rows: np.ndarray, cells: int = CELLS) -> Iterator[np.ndarray]:
    """The given distinct words by falling length, in blocks of about ``cells`` bytes."""
    rows = rows[np.argsort(-words.lengths[rows], kind="stable")]
    while rows.size:
        n = max(1, cells // int(words.lengths[rows[0]] + 1))
        yield rows[:n]
        rows = rows[n:]


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0] + 1, ... (counts[0] of them), then those of starts[1] and so on."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
