"""An FM-index of word ids: finds every occurrence of many phrases in one shard of text."""

from __future__ import annotations

import numpy as np


def suffix_order(runs: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Zeros end runs; an earlier zero sorts before a later one.

    Prefix doubling: suffixes sorted by 2^k words are sorted by twice as many, until none are tied.
    """
    n = len(runs)
    ends = runs == 0
    rank = runs.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    order = np.argsort(rank, kind="stable")
    sorted_rank = rank[order]
    fresh = np.concatenate([[True], sorted_rank[1:] != sorted_rank[:-1]])
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    step = 1
    while True:
        tied = ~fresh | ~np.append(fresh[1:], True)
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        group = order[places]
        key = rank[group] * (n + 1) + rank[group + step]  # a tied suffix has no zero yet, so step more words exist
        by_key = np.argsort(key, kind="stable")
        order[places], key = group[by_key], key[by_key]
        fresh[places] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[places]] = np.maximum.accumulate(np.where(fresh[places], places, 0))
        step *= 2


class WaveletRanks:
    """rank(c, i): how often id c occurs among the first i values, by one bit of the id per level."""

    def __init__(self, values: np.ndarray, n_ids: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_ids - 1).bit_length()))):
            ones = (values >> bit) & 1
            count = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((bit, len(values) - int(count[-1]), count))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros(len(ids), np.int64)
        for bit, zeros, count in self.levels:
            one = (ids >> bit) & 1 == 1
            start = np.where(one, zeros + count[start], start - count[start])
            place = np.where(one, zeros + count[place], place - count[place])
        return place - start


class FMIndex:
    """Index of runs of word ids 1 to n_ids - 1, each run ended by a 0."""

    SAMPLE = 8

    def __init__(self, runs: np.ndarray, n_ids: int):
        self.size = len(runs)
        order = suffix_order(runs) if self.size else np.zeros(0, np.int64)
        self.before = runs[order - 1].astype(np.int64)  # the word before each suffix; 0 at the start of a run
        self.ranks = WaveletRanks(self.before, n_ids)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(runs, minlength=n_ids))])
        kept = (order % self.SAMPLE == 0) | (self.before == 0)
        self.sampled = np.where(kept, order, -1).astype(np.int32)

    def _step_back(self, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.first[ids] + self.ranks.rank(ids, place)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and position of each occurrence. Row i of phrases has lengths[i] ids, then padding."""
        alive = np.flatnonzero(lengths > 0) if self.size else np.zeros(0, np.int64)
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.size)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for back in range(1, phrases.shape[1] + 1 if len(alive) else 0):
            ids = phrases[alive, lengths[alive] - back]
            low, high = self._step_back(ids, low), self._step_back(ids, high)
            found = high > low
            whole = found & (lengths[alive] == back)
            done.append((alive[whole], low[whole], high[whole]))
            found &= ~whole
            alive, low, high = alive[found], low[found], high[found]
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        phrase, low, high = map(np.concatenate, zip(*done))
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(phrase, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a sampled one and add the steps."""
        position, steps, open_ = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            known = self.sampled[row] >= 0
            position[open_[known]] = self.sampled[row[known]] + steps
            open_, row = open_[~known], row[~known]
            row = self._step_back(self.before[row], row)
            steps += 1
        return position
