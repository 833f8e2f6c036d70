"""A tree as balanced parentheses, with whole arrays of nodes looked up at once.

Entering a node writes an opening parenthesis, leaving it a closing one.  The
excess at a place is the number of parentheses still open there.  A node's
subtree ends where the excess first falls below that of its opening; blocks
that keep their least excess let the search skip what lies between.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class RangeMinimum:
    """Least value of any range, from the least values of ranges of 2**k places."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The least value in each non-empty range ``[start, end)``."""
        level = np.frexp((ends - starts).astype(np.float64))[1] - 1
        found = np.empty(len(starts), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][starts[at]], self.levels[k][ends[at] - 2**k])
        return found

    def first_below(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is under ``limit``."""
        at = starts.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            inside = at < len(level)
            skip = inside.copy()
            skip[inside] = level[at[inside]] >= limits[inside]
            at[skip] += 2**k
        return at


class Parentheses:
    """The tree whose nodes, in order of entering, have ``depths`` (the root: 0)."""

    def __init__(self, depths: np.ndarray) -> None:
        n = len(depths)
        self.opens = 2 * np.arange(n) - depths
        steps = np.full(2 * n, -1, np.int32)
        steps[self.opens] = 1
        self.excess = np.cumsum(steps, dtype=np.int32)
        padded = np.full(-(-2 * n // BLOCK) * BLOCK, -1, np.int32)
        padded[: 2 * n] = self.excess
        self.blocks = padded.reshape(-1, BLOCK)
        self.least = RangeMinimum(self.blocks.min(axis=1))
        #: Pairs "()" before each place: the leaves entered so far.
        pairs = np.zeros(2 * n + 1, np.int64)
        np.cumsum((steps[:-1] == 1) & (steps[1:] == -1), out=pairs[1:-1])
        pairs[-1] = pairs[-2]
        self.pairs = pairs
        self.closes = self.find_close(self.opens)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        found = np.empty(len(opens), np.int64)
        for first in range(0, len(opens), 1 << 14):
            at = opens[first : first + (1 << 14)]
            limit = self.excess[at]
            row = at // BLOCK
            near = (self.blocks[row] < limit[:, None]) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
            far = ~near.any(axis=1)
            row[far] = self.least.first_below(row[far] + 1, limit[far])
            near[far] = self.blocks[row[far]] < limit[far, None]
            found[first : first + len(at)] = row * BLOCK + near.argmax(axis=1)
        return found

    def subtree_ends(self) -> np.ndarray:
        """Per node, the number of the first node after its subtree."""
        return np.arange(len(self.opens)) + (self.closes - self.opens + 1) // 2

    def leaves(self) -> np.ndarray:
        """Nodes without children in each subtree, a childless top included."""
        return self.pairs[self.closes] - self.pairs[self.opens]
