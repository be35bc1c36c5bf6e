"""Run-length grammars of whole-number sequences, and common extensions on them.

Recompression shortens a sequence level by level. Block compression replaces
each maximal run of one symbol by a symbol for (symbol, length). Pair
compression splits the symbols into two sets and replaces each pair that leads
from the first set to the second. Both look at neighbours only, so equal
stretches get equal symbols all the way up, but for a few symbols at their
ends. Two places are therefore compared in large steps: up the levels while
their symbols agree, then down again to the first difference.
"""

from __future__ import annotations

import numpy as np

#: A level with no more symbols than this is not compressed further.
TOP_SYMBOLS = 16


def _renamed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense numbers for the distinct pairs of two columns."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


class Grammar:
    """Levels of a sequence, from the sequence itself to a few symbols.

    ``levels`` holds, per level, the places where its symbols begin (and the
    sequence's end), its symbols between two marks for the outside, and whether
    the next level joins blocks.
    """

    def __init__(self, codes: np.ndarray):
        coin = np.random.default_rng(1)
        at, symbols, blocks = np.arange(len(codes) + 1), _renamed(codes, np.zeros_like(codes)), True
        self.levels: list[tuple[np.ndarray, np.ndarray, bool]] = []
        while True:
            self.levels.append((at, np.concatenate([[-1], symbols, [-1]]), blocks))
            if len(symbols) <= TOP_SYMBOLS:
                break
            if blocks:
                heads = np.flatnonzero(np.diff(symbols, prepend=-1))
                symbols = _renamed(symbols[heads], np.diff(heads, append=len(symbols)))
            else:
                side = coin.random(symbols.max() + 1)[symbols] < 0.5
                down, up = side[:-1] & ~side[1:], ~side[:-1] & side[1:]
                paired = np.append(down if down.sum() >= up.sum() else up, False)
                heads = np.flatnonzero(~np.append(False, paired[:-1]))
                partner = np.where(paired, np.append(symbols[1:], 0) + 1, 0)
                symbols = _renamed(symbols[heads], partner[heads])
            at, blocks = at[np.append(heads, len(at) - 1)], not blocks

    def _step(self, level: int, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How far both places can move by equal symbols of one level; 0 where they differ there."""
        at, symbols, blocks = self.levels[level]
        i, j = np.searchsorted(at, a), np.searchsorted(at, b)
        side = 0 if back else 1
        same = (at[i] == a) & (at[j] == b)
        same[same] = symbols[i[same] + side] == symbols[j[same] + side]
        step = np.zeros(len(a), np.int64)
        a, b, i = a[same], b[same], i[same]
        if blocks and level + 1 < len(self.levels):
            joined = self.levels[level + 1][0]
            if back:
                room = [x - joined[np.searchsorted(joined, x) - 1] for x in (a, b)]
            else:
                room = [joined[np.searchsorted(joined, x, "right")] - x for x in (a, b)]
            step[same] = np.minimum(*room)
        else:
            step[same] = a - at[i - 1] if back else at[i + 1] - a
        return step

    def extension(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal items from places ``a`` and ``b`` (all a < b) on, or before them if ``back``."""
        sign = -1 if back else 1
        length = np.zeros(len(a), np.int64)
        reached = np.zeros(len(a), np.int64)
        rising = np.arange(len(a))
        for level in range(len(self.levels) - 1):
            above = self.levels[level + 1][0]

            def inside(rows: np.ndarray) -> np.ndarray:
                x, y = a[rows] + sign * length[rows], b[rows] + sign * length[rows]
                return (above[np.searchsorted(above, x)] != x) | (above[np.searchsorted(above, y)] != y)

            rows = rising[inside(rising)]
            length[rows] += self._step(level, a[rows] + sign * length[rows], b[rows] + sign * length[rows], back)
            rising = rising[~inside(rising)]
            if not len(rising):
                break
            reached[rising] = level + 1
        for level in range(reached.max(initial=0), -1, -1):
            rows = np.flatnonzero(reached >= level)
            while len(rows):
                step = self._step(level, a[rows] + sign * length[rows], b[rows] + sign * length[rows], back)
                length[rows] += step
                rows = rows[step > 0]
        return length
