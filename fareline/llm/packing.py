"""Packing of tokenised documents into sequences of fixed capacity.

The number of pieces of each length is all that packing depends on.  Patterns
of two or three lengths that fill a sequence exactly are enumerated, and
non-negative least squares fits how often to repeat each one so that together
they use up the histogram.  The rounded pattern counts are taken first;
what is left is packed by best fit, again length by length.  The plan's size
depends on the capacity, not on the number of documents, and pieces then find
their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator, Mapping
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm.ranking import with_group_rank

CAPACITY = 2048
CACHED_WORDS = 1_000_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

Pattern = tuple[tuple[int, ...], int]


class WordEncoder:
    """Token ids of texts, remembering those of each word.

    Valid for byte-level tokenizers that lower-case, and that split at white
    space and between letters and punctuation.
    """

    # Python splits at these, the tokenizer does not.
    SEPARATORS = re.compile("[\x1c-\x1f]")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        known = self.known
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            self._learn(set(words).difference(known))
            return b"".join([known[word] for word in words])

    def _learn(self, words: set[str]) -> None:
        """Encode new words, those differing by capitals or a final mark only once."""
        parts = {}
        for word in words:
            core, mark = (word[:-1], word[-1]) if word[-1] in ",." and word[:-1].isalpha() else (word, "")
            if core.isalpha():
                core = core.lower() if core.isascii() else core[0].lower() + core[1:]
            parts[word] = (core, mark)
        new = {part for pair in parts.values() for part in pair if part}.difference(self.known)
        plain = {part for part in new if part.isascii() and part.isalpha() and part.islower()}
        model = self.tokenizer.model
        for part in plain:
            self.known[part] = array("I", [token.id for token in model.tokenize(part)]).tobytes()
        new = list(new - plain)
        found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        ends = np.cumsum([len(part) + 1 for part in new])
        owners = np.searchsorted(ends, [start for start, _ in found.offsets], side="right")
        ids = np.array(found.ids, dtype="<u4").tobytes()
        edges = (4 * np.searchsorted(owners, np.arange(len(new) + 1))).tolist()
        self.known.update((part, ids[edges[i] : edges[i + 1]]) for i, part in enumerate(new))
        self.known[""] = b""
        self.known.update((word, self.known[core] + self.known[mark]) for word, (core, mark) in parts.items())


def _worker_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = sys.modules.setdefault("_word_encoders", ModuleType("_word_encoders")).__dict__
    key = zlib.crc32(vocabulary.encode())
    if key not in kept:
        kept[key] = WordEncoder(Tokenizer.from_str(vocabulary))
    return kept[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and cut those over ``capacity`` tokens.

    Every document ends with ``end_id``; a null text counts as empty.  Returns
    one row per piece with its number, start and length in tokens, and its ids
    as little-endian unsigned 32-bit numbers.
    """
    vocabulary = Tokenizer.from_file(tokenizer_path).to_str()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        size = 4 * capacity
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                part = batch.slice(first, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + end
                    rows += [(doc_id, at // size, at // 4, ids[at : at + size]) for at in range(0, len(ids), size)]
                doc_ids, numbers, starts, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(numbers, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, PIECE_SCHEMA)


def full_patterns(lengths: np.ndarray, capacity: int, choices: int = 24) -> np.ndarray:
    """Patterns of two or three of ``lengths`` that add up to ``capacity``, as rows (0: no third).

    For each longest length, ``choices`` middle lengths are tried, evenly spread.
    """
    there = np.zeros(capacity + 1, dtype=bool)
    there[lengths] = True
    found = []
    for longest in lengths:
        rest = capacity - longest
        if 0 < rest <= longest and there[rest]:
            found.append((longest, rest, 0))
        middle = lengths[(lengths <= longest) & (lengths < rest) & (2 * lengths >= rest)]
        middle = middle[there[rest - middle]]
        for length in middle[np.unique(np.linspace(0, len(middle) - 1, min(choices, len(middle))).astype(int))]:
            found.append((longest, length, rest - length))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats of each pattern to match ``counts``."""
    repeats = np.maximum(counts[patterns].min(axis=1, where=patterns > 0, initial=counts.max()) / 8, 1e-9)
    target = np.where(patterns > 0, counts[patterns], 0).sum(axis=1)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        used[0] = 0
        repeats = repeats * target / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return repeats


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram: sequences filled alike are handled as one group."""
    groups: dict[int, list[Pattern]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in range(length, capacity):
            while left and groups.get(room):
                lengths, bins = groups[room].pop()
                fit = room // length
                whole = min(bins, left // fit)
                if whole:
                    groups.setdefault(room - fit * length, []).append((lengths + (length,) * fit, whole))
                    left -= whole * fit
                    if whole < bins:
                        groups[room].append((lengths, bins - whole))
                else:
                    groups.setdefault(room - left * length, []).append((lengths + (length,) * left, 1))
                    if bins > 1:
                        groups[room].append((lengths, bins - 1))
                    left = 0
        fit = capacity // length
        if left // fit:
            groups.setdefault(capacity - fit * length, []).append(((length,) * fit, left // fit))
        if left % fit:
            groups.setdefault(capacity - left % fit * length, []).append(((length,) * (left % fit), 1))
    return [group for found in groups.values() for group in found]


def plan_patterns(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns of lengths and how many sequences to fill with each; they use up the histogram exactly."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, pieces in histogram.items():
        counts[length] = pieces
    plan: list[Pattern] = []
    patterns = full_patterns(np.flatnonzero(counts), capacity)
    if len(patterns):
        repeats = np.rint(fit_repeats(patterns, counts.astype(float))).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())]:
            lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            possible = int(min(repeats[i], (counts[lengths] // times).min()))
            if possible:
                counts[lengths] -= possible * times
                plan.append((tuple(int(x) for x in patterns[i] if x), possible))
    return plan + best_fit(counts, capacity)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    No piece may be longer than ``capacity``.  Sequences hold no gaps; only
    their ends may stay free.  ``pieces`` must be a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    segments: dict[int, list[tuple[int, int, int]]] = {length: [] for length in histogram}
    taken = dict.fromkeys(histogram, 0)
    sequence = 0
    for lengths, repeats in plan_patterns(histogram, capacity):
        offset = 0
        for length in lengths:
            segments[length].append((taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    schema = "length bigint, segments array<struct<first: bigint, sequence: bigint, offset: bigint>>"
    plan = pieces.sparkSession.createDataFrame(list(segments.items()), schema)
    segment = F.element_at(F.filter("segments", lambda s: s["first"] <= F.col("rank")), -1)
    return (
        with_group_rank(pieces, "length", ["doc_id", "piece"])
        .join(F.broadcast(plan), "length")
        .withColumn("segment", segment)
        .withColumn("sequence_id", F.col("segment.sequence") + F.col("rank") - F.col("segment.first"))
        .withColumn("offset", F.col("segment.offset"))
        .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset")
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that still carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
