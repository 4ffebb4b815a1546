"""How far two places of a sequence agree, from a sample of its sorted suffixes.

Suffixes are sorted only at places whose remainder by 7 is in a difference
cover: for any two places there is an offset below 7 that brings both into the
sample. So a question compares a few items, and then takes the least common
prefix between two sorted suffixes, which a sparse table holds.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo 7 lies between two of the cover's members.
PERIOD = 7
COVER = np.array([0, 1, 3])

_SLOT = np.zeros(PERIOD, np.int64)
_SLOT[COVER] = np.arange(len(COVER))
_FIRST, _SECOND, _OFFSET = np.ogrid[:PERIOD, :PERIOD, :PERIOD]
#: For the remainders of two places, the least offset that brings both into the sample.
_MEET = (np.isin((_FIRST + _OFFSET) % PERIOD, COVER) & np.isin((_SECOND + _OFFSET) % PERIOD, COVER)).argmax(axis=2)


class CommonExtensions:
    """Common extensions of the sequence `items`, whole numbers from 0."""

    def __init__(self, items: np.ndarray):
        top = int(items.max(initial=0)) + 1
        # The end differs from everything, so nothing extends past it.
        self.items = np.concatenate([items, np.arange(top, top + 2 * PERIOD)])
        self.places = (np.arange(len(items) // PERIOD + 1)[:, None] * PERIOD + COVER).ravel()
        self.rank, levels = self._sorted(top + 2 * PERIOD)
        self.least = self._sparse_table(self._common_prefixes(levels))

    def _sorted(self, top: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each sampled suffix, and the ranks by the first 7, 14, 28, ... items."""
        size = len(self.places)
        rank, alike = np.zeros(size + 1, np.int64), np.arange(size)
        rank[size] = -1

        def refine(after: np.ndarray, limit: int) -> np.ndarray:
            """Part the suffixes in `alike`, equal so far, by what comes next; returns those still equal to another."""
            order = np.argsort(rank[alike] * limit + after, kind="stable")
            members, after = alike[order], after[order]
            old = rank[members]
            parted = np.concatenate([[True], old[1:] != old[:-1]])
            new = parted | np.concatenate([[True], after[1:] != after[:-1]])
            at = np.arange(len(members))
            rank[members] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(parted, at, 0))
            return members[~(new & np.concatenate([new[1:], [True]]))]

        for k in range(PERIOD):
            if len(alike):
                alike = refine(self.items[self.places[alike] + k], top)
        levels, step = [rank.copy()], len(COVER)
        while len(alike):
            alike = refine(rank[np.minimum(alike + step, size)] + 1, size + 1)
            levels.append(rank.copy())
            step *= 2
        return rank[:size], levels

    def _common_prefixes(self, levels: list[np.ndarray]) -> np.ndarray:
        """Length of the common prefix of each sorted suffix and the next."""
        size = len(self.places)
        order = np.empty(size, np.int64)
        order[self.rank] = np.arange(size)
        a, b, length = order[:-1].copy(), order[1:].copy(), np.zeros(size - 1, np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][np.minimum(a, size)] == levels[k][np.minimum(b, size)]
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
            length[same] += PERIOD << k
        a, b = self.places[a], self.places[b]
        left = np.arange(size - 1)
        for k in range(PERIOD):
            left = left[self.items[a[left] + k] == self.items[b[left] + k]]
            length[left] += 1
        return length

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        """Least of each 1, 2, 4, ... values that follow each other."""
        table = [values]
        while len(table[-1]) > 1 << (len(table) - 1):
            width = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
        return table

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of items that agree from i and j on, i and j being different places."""
        meet = _MEET[i % PERIOD, j % PERIOD]
        length, left = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(PERIOD):
            open_ = left[meet[left] > k]
            if not len(open_):
                break
            same = self.items[i[open_] + k] == self.items[j[open_] + k]
            length[open_[same]] += 1
            left = np.concatenate([left[meet[left] <= k], open_[same]])
        a, b = i[left] + meet[left], j[left] + meet[left]
        inside = np.maximum(a, b) <= self.places[-1]
        left, a, b = left[inside], a[inside], b[inside]
        a, b = (self.rank[x // PERIOD * len(COVER) + _SLOT[x % PERIOD]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            length[left[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return length
