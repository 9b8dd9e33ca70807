"""An Aho-Corasick automaton over word numbers, in flat arrays.

States are numbered level by level, and within a level in the order of their
parent and word.  So one sorted array of (parent, word) keys holds all
transitions, and a state is its key's place in it.  With its fallback and its
nearest match a state takes 16 bytes, so the automaton of a million windows of
13 words takes some 200 MB.

Texts are read side by side: the words of many texts are cut into slices, and
all slices take a step at a time.  A slice starts as many words early as a
pattern can reach back.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np

#: Words of a slice, but for those it starts early.
SLICE = 256


class PatternSet:
    """Word windows of texts that are added one by one, each with the number of its text."""

    def __init__(self, length: int):
        self.length = length
        self.numbers: dict[bytes, int] = {}
        self.windows = 0
        self._texts: list[np.ndarray] = []

    def add(self, words: list[bytes]) -> None:
        """All windows of a text; all its words are one if they are fewer."""
        self._texts.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32))
        self.windows += max(len(words) - self.length, 0) + 1 if words else 0

    def automaton(self) -> Automaton:
        """The automaton that finds the windows."""
        sizes = np.array([len(t) for t in self._texts], np.int64)
        counts = np.where(sizes > 0, np.maximum(sizes - self.length, 0) + 1, 0)
        owner = np.repeat(np.arange(len(sizes)), counts)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + (np.cumsum(sizes) - sizes)[owner]
        words = np.concatenate([*self._texts, np.zeros(0, np.int32)])
        return Automaton(self.numbers, self.length, words, first, np.minimum(sizes, self.length)[owner], owner)


class Automaton:
    """Finds windows of ``words`` that begin at ``first`` and have ``size`` words; each belongs to an ``owner``."""

    def __init__(self, numbers: dict[bytes, int], length: int, words: np.ndarray, first: np.ndarray, size: np.ndarray, owner: np.ndarray):
        self.numbers, self.length, self.width = numbers, length, len(numbers) + 1
        self.keys = np.zeros(0, np.int64)
        self.fallback = self.match = np.zeros(1, np.int32)
        self.levels = [1]  # the first state of each level below the root
        state = np.zeros(len(first), np.int64)
        for depth in range(length):
            alive = np.flatnonzero(size > depth)
            if not len(alive):
                break
            keys, place = np.unique(state[alive] * self.width + words[first[alive] + depth], return_inverse=True)
            state[alive] = self.levels[-1] + place
            parents, last = np.divmod(keys, self.width)
            fallback = self.step(self.fallback[parents], last) if depth else np.zeros(len(keys), np.int32)
            match = self.match[fallback]
            ends = np.unique(state[size == depth + 1])
            match[ends - self.levels[-1]] = ends
            self.keys = np.concatenate([self.keys, keys])
            self.fallback = np.concatenate([self.fallback, fallback])
            self.match = np.concatenate([self.match, match])
            self.levels.append(self.levels[-1] + len(keys))
        order = np.argsort(state, kind="stable")
        self.ends, self.owners = state[order].astype(np.int32), owner[order].astype(np.int32)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states that follow ``states`` after one word each; unknown words (0) lead to the root."""
        after = np.zeros(len(states), np.int32)
        waiting = np.flatnonzero(words) if len(self.keys) else words[:0]
        states, words = states[waiting].astype(np.int64), words[waiting]
        while len(waiting):
            keys = states * self.width + words
            place = np.searchsorted(self.keys, keys)
            known = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
            after[waiting[known]] = place[known] + 1
            further = ~known & (states > 0)
            waiting, words, states = waiting[further], words[further], self.fallback[states[further]].astype(np.int64)
        return after

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """The numbers of words, 0 for those in no window."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every match in a row of word numbers: the place of its last word, and its state."""
        early, slices = self.length - 1, -(-len(words) // SLICE)
        padded = np.zeros(early + slices * SLICE, np.int32)
        padded[early:early + len(words)] = words
        columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, early + SLICE)[::SLICE].T) if slices else ()
        states, places, found = np.zeros(slices, np.int32), [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for at, column in enumerate(columns):
            states = self.step(states, column)
            if at < early:
                continue
            hit = np.flatnonzero(self.match[states])
            match = self.match[states[hit]]
            while len(hit):  # shorter windows may end at the same word
                places.append(hit * SLICE + at - early)
                found.append(match)
                match = self.match[self.fallback[match]]
                hit, match = hit[match > 0], match[match > 0]
        return np.concatenate(places), np.concatenate(found)

    def sizes(self, states: np.ndarray) -> np.ndarray:
        """Words of the windows that end in ``states``."""
        return np.searchsorted(self.levels, states, "right")

    def owners_of(self, states: Iterable[int]) -> set[int]:
        """The owners of the windows that end in any of ``states``."""
        states = np.unique(states)
        bounds = zip(np.searchsorted(self.ends, states), np.searchsorted(self.ends, states, "right"), strict=True)
        return {owner for a, b in bounds for owner in self.owners[a:b].tolist()}
