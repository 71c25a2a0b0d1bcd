"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]`` with A-Z lower-cased.
Whole columns are hashed at once from their UTF-8 buffers: no Python object
is made per word, and working memory is bounded by ``CHUNK_BYTES`` plus the
8 bytes per word of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything but letters, digits and characters beyond ASCII.
IS_MARK = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_STEP = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers[:] = made
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the ``len + 1`` offsets of its texts; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes, or of one longer row."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, end
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given spans of bytes, A-Z counting as a-z."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def _hash_piece(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjacent texts and the number of words before each text's end."""
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = bounds[1:][bounds[1:] > 0] - 1
    last[ends] = inside[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    hashes = span_hashes(data, starts, stops + 1)
    return hashes, np.searchsorted(starts, bounds[1:])


def _hash_long(data: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Word hashes of one long text, cut into pieces between words."""
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + CHUNK_BYTES)
        while end < len(data) and not (gap := gaps[data[end : end + CHUNK_BYTES]]).any():
            end = min(len(data), end + CHUNK_BYTES)
        if end < len(data):
            end += int(gap.argmax())
        found.append(_hash_piece(data[at:end], np.array([0, end - at]), gaps)[0])
        at = end
    return np.concatenate(found)


def hashed_words(
    column: pa.Array, gaps: np.ndarray = IS_SPACE
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For row ranges of the column: first row, end row, word hashes, and word offsets of each row.

    ``gaps`` tells which bytes separate words.
    """
    data, bounds = utf8(column)
    for row, end in row_chunks(bounds):
        piece = data[bounds[row] : bounds[end]]
        if end == row + 1 and len(piece) > CHUNK_BYTES:
            hashes = _hash_long(piece, gaps)
            yield row, end, hashes, np.array([0, len(hashes)])
        else:
            hashes, counts = _hash_piece(piece, bounds[row : end + 1] - bounds[row], gaps)
            yield row, end, hashes, np.concatenate([[0], counts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words of one text, or of all its words if there are fewer."""
    n = min(width, len(words))
    if n == 0:
        return words
    total = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _STEP[i]
    return mix(total)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
