"""I-Match fingerprints: hashes of the telling terms of a document.

The lexicon holds the terms within a band of document frequencies: neither the
common ones that every text has nor the rare ones that a typing error makes.  A
text's distinct lexicon terms are sorted and hashed, once for the whole lexicon and
once for each of several random subsets of it.  Large subsets agree only for texts with nearly
the same terms, small ones also for texts that have a part in common.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.text_arrays import IS_MARK, hashed_words, mix, span_hashes, utf8
from fareline.llm.workspace import Workspace

# Terms are counted in 2**LEXICON_BITS cells, so a lexicon takes 512 KB for any corpus.
# In the largest corpora, terms that share a cell add to one another's counts.
LEXICON_BITS = 22

# Shares of the lexicon in the random subsets, and the number of subsets of each share.
SHARES = tuple(2.0**-n for n in range(2, 12))
SUBSETS_PER_SHARE = 8
# Characters of each hash in the fingerprint, 6 bits each.
HASH_CHARS = 4

_LIMITS = np.concatenate([[np.uint64(2**64 - 1)], np.repeat([np.uint64(int(share * 2**64)) for share in SHARES], SUBSETS_PER_SHARE)])
_SEEDS = np.random.default_rng(31).integers(1, 1 << 63, len(_LIMITS), dtype=np.uint64) | np.uint64(1)


def _cells(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)


def _distinct_terms(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct terms, sorted by row and term."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], terms[new]


def _word_rows(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold a term of each cell; cell -1 counts those with any term."""
    counts, texts = np.zeros(1 << LEXICON_BITS, np.int64), 0
    for batch in batches:
        for _, _, words, offsets in hashed_words(batch.column("text"), IS_MARK):
            np.add.at(counts, _cells(_distinct_terms(_word_rows(offsets), words)[1]), 1)
            texts += np.count_nonzero(np.diff(offsets))
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1), pa.int32()), pa.array(np.append(counts[held], texts))], ["cell", "documents"]
    )


def fit_lexicon(docs: DataFrame, rarest: float = 0.0005, commonest: float = 0.05) -> np.ndarray:
    """The terms that between ``rarest`` and ``commonest`` of the documents hold, as one bit for each cell.

    Counts cover every ``text``.  Documents without any term are left out.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_term_counts, "cell int, documents bigint").groupBy("cell").agg(F.sum("documents").alias("n"))
    counts = Workspace(docs.sparkSession, "lexicon").table(counts, "counts")
    documents = counts.where("cell = -1").select(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    band = counts.where((F.col("cell") >= 0) & F.col("n").between(rarest * documents, commonest * documents)).select("cell").toArrow()
    marks = np.zeros(1 << LEXICON_BITS, bool)
    marks[band["cell"].to_numpy()] = True
    return np.packbits(marks)


def subset_hashes(column: pa.Array, lexicon: np.ndarray) -> Iterator[np.ndarray]:
    """24-bit hashes of every text's terms in each subset of the lexicon, 0 where it has none."""
    data, bounds = utf8(column)
    for row, end, words, offsets in hashed_words(column, IS_MARK):
        rows, size = _word_rows(offsets), end - row
        cells = _cells(words)
        telling = (lexicon[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        telling |= np.bincount(rows[telling], minlength=size)[rows] == 0
        mute = np.flatnonzero(np.diff(offsets) == 0)
        whole = span_hashes(data[bounds[row] : bounds[end]], bounds[row + mute] - bounds[row], bounds[row + mute + 1] - bounds[row])
        rows, terms = _distinct_terms(np.concatenate([rows[telling], mute]), np.concatenate([words[telling], whole]))
        edges, value = np.searchsorted(rows, np.arange(size + 1)), mix(terms)
        hashes = np.empty((size, len(_SEEDS)), np.uint32)
        for subset, (seed, limit) in enumerate(zip(_SEEDS, _LIMITS, strict=True)):
            kept = np.flatnonzero(terms * seed <= limit)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[kept], dtype=np.uint64)])
            places = np.searchsorted(kept, edges)
            found = np.diff(places) > 0
            total = mix(sums[places[1:]] - sums[places[:-1]]) >> np.uint64(40)
            hashes[:, subset] = np.where(found, np.maximum(total, np.uint64(1)), 0)
        yield hashes


def fingerprint(text: Column | str, lexicon: np.ndarray) -> Column:
    """The text's fingerprint: its hash over each subset of the lexicon, as ``HASH_CHARS`` characters.

    Equal texts have equal fingerprints.  A text without any lexicon term is
    known by all its terms, and one without terms by its characters.  Null counts as empty.
    """

    @F.arrow_udf("string")
    def hashed(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            base64.b64encode(np.ascontiguousarray(hashes.astype(">u4")).view(np.uint8).reshape(-1, 4)[:, 1:].tobytes())
            for hashes in subset_hashes(texts, lexicon)
        )
        size = len(_SEEDS) * HASH_CHARS
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.arange(0, len(packed) + 1, size, dtype=np.int32)), pa.py_buffer(packed))

    return hashed(text)


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal hashes among those for which either text has terms: 1 for equal fingerprints.

    It is 0 for unrelated texts, and null where a fingerprint is null.
    """
    known = np.flatnonzero(left.is_valid().to_numpy(zero_copy_only=False) & right.is_valid().to_numpy(zero_copy_only=False))
    a, b = (utf8(side.take(pa.array(known)))[0].reshape(len(known), len(_SEEDS), HASH_CHARS) for side in (left, right))
    same = (a == b).all(axis=2)
    empty = (a == ord("A")).all(axis=2) & same
    result = np.full(len(left), np.nan)
    result[known] = (same & ~empty).sum(axis=1) / np.maximum((~empty).sum(axis=1), 1)
    return pa.array(result, from_pandas=True)
