"""Double-array tries in which numpy moves many states at once."""

from __future__ import annotations

import numpy as np

from memberlens.llm.pieces import gather

RADIX = 256


class DoubleArray:
    """One level of a trie, from a node and a digit below RADIX to an edge. The edge for digit d of
    node n lies in slot base[n] + d, if check[slot] is n."""

    def __init__(self, nodes: np.ndarray, digits: np.ndarray) -> None:
        """Edges in the order of their nodes, which are numbered from 0; no node has a digit twice."""
        _, first, sizes = np.unique(nodes, return_index=True, return_counts=True)
        crowded = np.flatnonzero(sizes > RADIX // 8)  # these get a stretch of slots each
        waiting = np.flatnonzero(sizes <= RADIX // 8)  # these share what is free
        self.base = np.zeros(len(sizes), np.int64)
        self.check = np.full(RADIX * (1 + len(crowded)), -1, np.int32)
        self.edge = np.zeros(len(self.check), np.int32)
        self.base[crowded] = RADIX * np.arange(len(crowded))
        self._place(crowded, first, sizes, digits)
        pick = np.random.default_rng(0)
        while len(waiting):
            more = 2 * int(sizes[waiting].sum())
            self.check = np.append(self.check, np.full(more, -1, np.int32))
            self.edge = np.append(self.edge, np.zeros(more, np.int32))
            for _ in range(16):
                self.base[waiting] = pick.integers(0, len(self.check) - RADIX, len(waiting), endpoint=True)
                waiting = waiting[~self._place(waiting, first, sizes, digits)]

    def _place(self, nodes: np.ndarray, first: np.ndarray, sizes: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Enter the edges of those nodes whose slots are all free, and say which they are."""
        if not len(nodes):
            return np.zeros(0, bool)
        edges, sizes = gather(first[nodes], sizes[nodes]), sizes[nodes]
        owner = np.repeat(nodes, sizes)
        slots = self.base[owner] + digits[edges]
        free = self.check[slots] < 0
        self.edge[slots[free]] = owner[free]  # of several nodes that want a slot, the last one wins
        won = np.logical_and.reduceat(free & (self.edge[slots] == owner), np.cumsum(sizes) - sizes)
        done = np.repeat(won, sizes)
        self.check[slots[done]], self.edge[slots[done]] = owner[done], edges[done]
        return won

    def step(self, nodes: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """The edge of each node for its digit, or -1; node -1 has none."""
        slots = self.base[nodes] + digits
        return np.where((nodes >= 0) & (self.check[slots] == nodes), self.edge[slots], -1)


class PairTrie:
    """From a phrase and a further word to the phrase of both. Each number is read as digits, the highest first."""

    def __init__(self, phrases: np.ndarray, words: np.ndarray) -> None:
        """Numbers of phrases and words, sorted by both; no pair twice."""
        self.levels: list[tuple[int, int, DoubleArray]] = []  # which number, by how much it is shifted, and the step
        self.limits, nodes = [], np.zeros(len(words), np.int64)
        for column, numbers in enumerate((phrases, words)):
            top = max(0, int(numbers.max()).bit_length() - 1) // 8 * 8
            self.limits.append(RADIX << top)
            for shift in range(top, -1, -8):
                digits = (numbers >> shift) % RADIX
                new = np.append(True, (np.diff(nodes) != 0) | (np.diff(digits) != 0))
                self.levels.append((column, shift, DoubleArray(nodes[new], digits[new])))
                nodes = np.cumsum(new) - 1

    def find(self, phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each pair among those that the trie was made of, or -1."""
        nodes = np.where((phrases < self.limits[0]) & (words < self.limits[1]), 0, -1)
        for column, shift, level in self.levels:
            nodes = level.step(nodes, ((phrases, words)[column] >> shift) % RADIX)
        return nodes
