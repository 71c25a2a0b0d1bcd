"""Hashed byte n-grams of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from fareline.llm.text_arrays import LOWER

_TABLES = np.random.default_rng(23).integers(0, 1 << 32, (8, 256), dtype=np.uint32)[:, LOWER]


def gram_buckets(
    data: np.ndarray, bounds: np.ndarray, lengths: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the row and the bucket (of ``2**bits``) of every n-gram.

    ``data`` holds the rows' UTF-8 texts one after another and ``bounds`` their
    offsets.  A-Z count as a-z.  No n-gram crosses from one text to the next.
    """
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    total = _TABLES[0][data]
    for n in range(2, max(lengths) + 1):
        if len(data) < n:
            return
        total = total[:-1] + _TABLES[n - 1][data[n - 1 :]]
        if n in lengths:
            whole = rows[: len(total)] == rows[n - 1 :]
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            yield rows[: len(total)][whole], (mixed >> np.uint32(32 - bits))[whole]
