"""SetSketch registers: a mergeable, locality-sensitive summary of a set.

A register keeps the smallest of one exponentially distributed value per
element, rounded to powers of ``BASE`` and cut to the range of 16 bits.  The
sketch of a union is the larger of both registers, two sets agree in a
register about as often as their Jaccard similarity, and the counts of
larger, smaller and equal registers give the likelihood of a similarity.
"""

from __future__ import annotations

import numpy as np

BASE = 1.001
RATE = 20.0
TOP = 65535
#: Log-likelihood by which a pair must lose to be dismissed unread.
DOUBT = 16.0

_STEP = 512


def _multipliers(registers: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**32, registers, dtype=np.uint32) | np.uint32(1)
    return factor, rng.integers(0, 2**32, registers, dtype=np.uint32)


def sketch(hashes: np.ndarray, registers: int) -> np.ndarray:
    """Registers (uint16) of a set of 64-bit hashes; zeros for the empty set."""
    if not len(hashes):
        return np.zeros(registers, np.uint16)
    factor, shift = _multipliers(registers)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(registers, 2**32 - 1, np.uint32)
    for i in range(0, len(short), _STEP):
        least = np.minimum(least, (short[i : i + _STEP, None] * factor + shift).min(axis=0))
    value = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP).astype(np.uint16)


def may_reach(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float
) -> np.ndarray:
    """For rows of sketches: can the similarity be at least ``similarity``?

    False where the sizes rule it out, or where the best similarity in reach
    is less likely than the best of all by ``DOUBT``.
    """
    above = (a > b).sum(axis=1)[:, None]
    below = (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - above - below
    total = np.maximum(size_a + size_b, 1)
    share_a, share_b = (size_a / total)[:, None], (size_b / total)[:, None]
    highest = np.minimum(size_a, size_b) / np.maximum(np.maximum(size_a, size_b), 1)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(grid: np.ndarray) -> np.ndarray:
        more, less = chance(share_a - share_b * grid), chance(share_b - share_a * grid)
        tiny = 1e-9
        return (
            above * np.log(more + tiny) + below * np.log(less + tiny) + same * np.log(np.maximum(1 - more - less, tiny))
        ).max(axis=1)

    steps = np.linspace(0, 1, 41)[None, :]
    everywhere = likelihood(highest[:, None] * steps)
    in_reach = likelihood(similarity + (np.maximum(highest, similarity) - similarity)[:, None] * steps)
    return (highest >= similarity - 1e-12) & (in_reach >= everywhere - DOUBT)
