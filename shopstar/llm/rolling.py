"""Polynomial hashes of byte ranges, in whole arrays at a time."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def cover(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


class RangeHashes:
    """Hashes any range of ``raw`` (bytes as uint8) in constant time."""

    def __init__(self, raw: np.ndarray) -> None:
        _Powers.cover(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * _Powers.up[: len(raw)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range; equal bytes have equal hashes wherever they stand."""
        mixed = (self.sums[ends] - self.sums[starts]) * _Powers.down[starts]
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
