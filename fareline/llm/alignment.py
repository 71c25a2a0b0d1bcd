"""Alignment of word sequences."""

from __future__ import annotations

import numpy as np


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.

    Bit-parallel: one integer holds a whole row of the alignment table, so the
    cost is ``len(b)`` operations on ``len(a)``-bit numbers.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if matches := places.get(word, 0) & row:
            row = (row + matches | row - matches) & full
    return len(a) - row.bit_count()
