"""Fuzzy passages that documents share, found by collinear chaining.

Documents are seeded with minimizers: of every ``WINDOW`` neighbouring runs of
``SEED_WORDS`` words, the one with the smallest hash.  A seed found in several
documents links each of them to the first one that holds it, so a passage in
many documents makes as many links as it has copies, never pairs among them.
Two seeds nearly as far apart as the shortest passage is long link documents in
the same way: the first that holds both is often the first with a whole passage,
where earlier ones hold only parts of it.  Pairs that no passage found so far covers
link their document to all earlier ones that hold them.
The seed matches of two documents are chained in order, with a cost for gaps,
over a Fenwick tree.  Each chain is then aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.alignment import common_subsequence
from fareline.llm.text_arrays import hashed_words, mix, shingle_hashes
from fareline.llm.workspace import Workspace

SEED_WORDS = 5
WINDOW = 4
GAP_COST = 0.1
# Bits of a seed's hash that are stored; the others choose its bucket.
HASH_BITS = 48
# Seeds that a task packs together, and words whose seeds are compared in one group.
SEEDS_AT_ONCE = 250_000
WORDS_PER_BUCKET = 500_000
HOLDER_SCHEMA = "seed bigint, doc_id bigint, place int, end int, source_id bigint, source_place int, source_end int"
CHAIN_SCHEMA = "doc_id bigint, first int, last int, source_id bigint, source_first int, source_last int"


def minimizers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds of one text, each hash at its first position."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = shingle_hashes(words, SEED_WORDS)
    if len(runs) > WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
        places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    else:
        places = np.array([runs.argmin()])
    hashes, first = np.unique(runs[places], return_index=True)
    return places[first], hashes


def seed_pairs(places: np.ndarray, hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each seed and the last one that ends within ``span`` words: their places and a common hash."""
    order = np.argsort(places)
    places, hashes = places[order], hashes[order]
    last = np.searchsorted(places, places + span - SEED_WORDS, side="right") - 1
    far = np.flatnonzero(places[last] - places >= span // 2)
    return places[far], places[last[far]], mix(hashes[far] + mix(hashes[last[far]]))


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, words, offsets in hashed_words(column):
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield words[start:end]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length in words and a digest of every text's words, in order."""
    for batch in batches:
        sizes, digests = [], []
        for words in _texts(batch.column("text")):
            order = np.arange(1, len(words) + 1, dtype=np.uint64)
            sizes.append(len(words))
            digests.append(np.array([mix(words + order).sum(), mix(words * (2 * order + np.uint64(1))).sum()], np.uint64).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "n_words", "digest"])


def _packed(values: np.ndarray) -> bytes:
    """The values byte by byte, all lowest bytes first, so that equal higher bytes compress to nearly nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(cell.as_buffer(), np.uint8).reshape(size, -1) for cell in cells]
    return np.ascontiguousarray(np.concatenate(parts, axis=1).T).view(kind).ravel()


def _seeds(min_words: int, buckets: int):
    """Seeds and pairs of seeds of texts with enough words, many to a row, in buckets by their hash.

    Each has its document, its place and the distance to the pair's second seed, which is 0 for a single one.
    """

    def rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, docs, places, gaps = (np.concatenate(part) for part in zip(*found, strict=True))
        bucket = (hashes >> np.uint64(HASH_BITS)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        columns = [hashes & np.uint64((1 << HASH_BITS) - 1), docs, places.astype(np.int32), gaps.astype(np.int32)]
        packed = [pa.array([_packed(part) for part in np.split(c[order], starts[1:])], pa.binary()) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(bucket[order][starts], pa.int32()), *packed], ["bucket", "seeds", "docs", "places", "gaps"])

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for doc_id, words in zip(batch.column("doc_id").to_numpy(), _texts(batch.column("text")), strict=True):
                if len(words) < min_words:
                    continue
                places, hashes = minimizers(words)
                firsts, lasts, pairs = seed_pairs(places, hashes, min_words - 2 * WINDOW)
                n = len(places) + len(firsts)
                found.append((np.append(hashes, pairs), np.full(n, doc_id, np.int64), np.append(places, firsts), np.append(np.zeros_like(places), lasts - firsts)))
                waiting += n
                if waiting >= SEEDS_AT_ONCE:
                    yield rows(found)
                    found, waiting = [], 0
        if waiting:
            yield rows(found)

    return seeds


def _holders(bucket: pa.Table) -> pa.Table:
    """Every document that holds a seed of the bucket which others hold too, with the first one that does."""
    seeds, docs, places, gaps = (_unpacked(bucket[name], kind) for name, kind in (("seeds", np.int64), ("docs", np.int64), ("places", np.int32), ("gaps", np.int32)))
    order = np.lexsort((docs, seeds))
    starts = np.flatnonzero(np.diff(seeds[order], prepend=-1))
    sizes = np.diff(starts, append=len(order))
    first = np.repeat(order[starts], sizes)
    shared = np.repeat(sizes > 1, sizes)
    own, first = order[shared], first[shared]
    seed = seeds[own] | bucket["bucket"][0].as_py() << HASH_BITS
    columns = [seed, docs[own], places[own], places[own] + gaps[own], docs[first], places[first], places[first] + gaps[first]]
    return pa.table([pa.array(c) for c in columns], [part.split()[0] for part in HOLDER_SCHEMA.split(", ")])


def best_chains(places: np.ndarray, sources: np.ndarray, longest_gap: int = 64) -> list[tuple[int, int, int, int]]:
    """Chains of matches in order in both texts, as first and last places in each.

    A chain's score is its number of seed words less ``GAP_COST`` for every
    word between matches in either text.  A Fenwick tree over the places in the
    source holds the best chain ending before each place.  If that one ends too
    far away, the best is looked for among those that end near in both texts.
    """
    reach = longest_gap + SEED_WORDS
    order = np.lexsort((sources, places))
    x, y = places[order].tolist(), sources[order].tolist()
    ranks = np.unique(sources[order], return_inverse=True)[1].tolist()
    size = max(ranks) + 1
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    waiting: list[int] = []
    for i in range(len(x)):
        if i and x[i] != x[i - 1]:
            for j in waiting:
                entry, at = (score[j] + GAP_COST * (x[j] + y[j]), j), ranks[j] + 1
                while at <= size:
                    if entry > tree[at]:
                        tree[at] = entry
                    at += at & -at
            waiting.clear()
        best, at = (-1e18, -1), ranks[i]
        while at:
            best = max(best, tree[at])
            at -= at & -at
        if best[1] >= 0 and max(x[i] - x[best[1]], y[i] - y[best[1]]) > reach:
            best, k = (-1e18, -1), i - 1
            while k >= 0 and x[i] - x[k] <= reach:
                if x[k] < x[i] and 0 < y[i] - y[k] <= reach:
                    best = max(best, (score[k] + GAP_COST * (x[k] + y[k]), k))
                k -= 1
        j = best[1]
        gain = best[0] - GAP_COST * (x[i] + y[i]) if j >= 0 else -1.0
        new = min(SEED_WORDS, x[i] - x[j], y[i] - y[j]) if gain > 0 else SEED_WORDS
        score[i], before[i] = new + max(gain, 0.0), j if gain > 0 else -1
        waiting.append(i)
    chains, used = [], [False] * len(x)
    for i in sorted(range(len(x)), key=lambda k: -score[k]):
        if used[i]:
            continue
        end = start = i
        while True:
            used[start] = True
            if before[start] < 0 or used[before[start]]:
                break
            start = before[start]
        chains.append((x[start], x[end] + SEED_WORDS, y[start], y[end] + SEED_WORDS))
    return chains


def _chained(least_core: int):
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                matches = batch.column("matches")[row].values
                starts, source_starts, ends, source_ends = (matches.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                both = np.stack([np.append(starts, ends), np.append(source_starts, source_ends)])
                places, sources = np.unique(both, axis=1)
                for first, last, source_first, source_last in best_chains(places, sources):
                    if min(last - first, source_last - source_first) >= least_core:
                        rows.append((batch.column("doc_id")[row].as_py(), first, last, batch.column("source_id")[row].as_py(), source_first, source_last))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [part.split()[0] for part in CHAIN_SCHEMA.split(", ")])

    return chain


def _word_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every text as packed 32-bit hashes."""
    for batch in batches:
        packed = [(words >> np.uint64(32)).astype(np.uint32).tobytes() for words in _texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["id", "words"])


def align(own: np.ndarray, source: np.ndarray, lead: int, source_lead: int, core: int, source_core: int) -> tuple[int, int, float]:
    """Words to add before and after a chain's core, and the share of its words that align."""

    def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
        """Length and matches of the best run of word pairs; a differing pair costs two."""
        n = min(len(a), len(b))
        same = a[:n] == b[:n]
        gains = np.cumsum(np.where(same, 1, -2))
        length = int(gains.argmax()) + 1 if n and gains.max() > 0 else 0
        return length, int(same[:length].sum())

    before, matched_before = extend(own[:lead][::-1], source[:source_lead][::-1])
    after, matched_after = extend(own[lead + core :], source[source_lead + source_core :])
    a, b = own[lead : lead + core], source[source_lead : source_lead + source_core]
    shared = core if core == source_core and (a == b).all() else common_subsequence(a, b)
    return before, after, (matched_before + matched_after + shared) / (before + after + max(core, source_core))


ALIGNED = T.StructType(
    [T.StructField("before", T.IntegerType()), T.StructField("after", T.IntegerType()), T.StructField("similarity", T.DoubleType())]
)


@F.arrow_udf(ALIGNED)
def _align(own: pa.Array, source: pa.Array, lead: pa.Array, source_lead: pa.Array, core: pa.Array, source_core: pa.Array) -> pa.Array:
    rows = zip(own, source, *(x.to_pylist() for x in (lead, source_lead, core, source_core)), strict=True)
    found = [align(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32), *numbers) for a, b, *numbers in rows]
    before, after, similarity = zip(*found, strict=True) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(before, pa.int32()), pa.array(after, pa.int32()), pa.array(similarity, pa.float64())], ["before", "after", "similarity"])


def _aligned_passages(work: Workspace, name: str, texts: DataFrame, matches: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages in which a document and its source align, from the places (:data:`HOLDER_SCHEMA`) of seeds they share."""
    by_source = (
        matches.groupBy("doc_id", "source_id")
        .agg(F.collect_list(F.struct("place", "source_place", "end", "source_end")).alias("matches"), F.max(F.col("end") > F.col("place")).alias("paired"))
        .where("paired or size(matches) > 1")
    )
    # Changed words near its ends can leave a passage with seeds in its middle only.
    least_core = max(SEED_WORDS + 1, 2 * min_words // 5)
    chains = work.table(by_source.mapInArrow(_chained(least_core), CHAIN_SCHEMA), f"{name}-chains")

    # Stored first, so that Spark knows their size and need not move all texts to find a few.
    ids = work.table(chains.select("doc_id").unionByName(chains.select(F.col("source_id").alias("doc_id"))).distinct(), f"{name}-ids")
    words = work.table(texts.join(ids, "doc_id", "left_semi").mapInArrow(_word_numbers, "id bigint, words binary"), f"{name}-words")
    margin = 64

    def cut(first: str, last: str) -> Column:
        start = F.greatest(F.col(first) - margin, F.lit(0))
        return F.substring("words", 4 * start + 1, 4 * (F.col(last) + margin - start))

    slices = (
        chains.join(words, F.col("doc_id") == F.col("id"))
        .select(*chains.columns, cut("first", "last").alias("own"))
        .join(words, F.col("source_id") == F.col("id"))
        .select(*chains.columns, "own", cut("source_first", "source_last").alias("source"))
    )
    aligned = slices.withColumn(
        "fit",
        _align(
            "own", "source", F.least("first", F.lit(margin)), F.least("source_first", F.lit(margin)),
            F.col("last") - F.col("first"), F.col("source_last") - F.col("source_first"),
        ),
    )
    found = aligned.select(
        "doc_id",
        (F.col("first") - F.col("fit.before")).alias("first_word"),
        (F.col("last") - F.col("first") + F.col("fit.before") + F.col("fit.after")).alias("n_words"),
        "source_id",
        (F.col("source_first") - F.col("fit.before")).alias("source_first_word"),
        F.col("fit.similarity").alias("similarity"),
    ).where((F.col("n_words") >= min_words) & (F.col("similarity") >= similarity))
    return work.table(found, name)


def shared_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per passage of a document that an earlier document also holds.

    Columns: ``doc_id``, ``first_word``, ``n_words``, ``source_id``,
    ``source_first_word`` and ``similarity``, the share of aligned words.  A
    passage has at least ``min_words`` words.  A document that repeats another
    word for word gives one row for its whole text.  Null, empty and shorter
    texts share nothing.  One word repeated over and over is not a passage.
    """
    work = Workspace(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = work.table(texts.mapInArrow(_fingerprints, "doc_id bigint, n_words int, digest binary").where(F.col("n_words") >= min_words), "prints")
    firsts = work.table(prints.groupBy("digest").agg(F.min("doc_id").alias("source_id"), F.first("n_words").alias("words")), "firsts")
    copies = prints.join(firsts, "digest").where("doc_id <> source_id")
    whole = copies.select(
        "doc_id", F.lit(0).alias("first_word"), "n_words", "source_id", F.lit(0).alias("source_first_word"), F.lit(1.0).alias("similarity")
    )

    kept = firsts.select(F.col("source_id").alias("doc_id"))
    repeats = work.table(copies.select("doc_id").distinct().join(kept, "doc_id", "left_anti"), "repeats")
    originals = texts.where("doc_id is not null").join(repeats, "doc_id", "left_anti")
    buckets = min(1 << 15, 1 + (firsts.agg(F.sum("words")).first()[0] or 0) // WORDS_PER_BUCKET)
    seeds = originals.mapInArrow(_seeds(min_words, buckets), "bucket int, seeds binary, docs binary, places binary, gaps binary")
    holders = work.table(seeds.groupBy("bucket").applyInArrow(_holders, HOLDER_SCHEMA), "holders")
    later = holders.where("doc_id <> source_id")
    found = _aligned_passages(work, "first", texts, later, min_words, similarity)

    # The first holder of a pair may hold only a part of the passage; then every earlier one is a possible source.
    inside = (F.col("doc_id") == F.col("found_id")) & (F.col("place") >= F.col("first_word")) & (F.col("end") + SEED_WORDS <= F.col("first_word") + F.col("n_words"))
    covered = found.select(F.col("doc_id").alias("found_id"), "first_word", "n_words")
    pairs = holders.where("end > place")
    others = pairs.select("seed", F.col("doc_id").alias("other_id"), F.col("place").alias("other_place"), F.col("end").alias("other_end"))
    rest = (
        pairs.where("doc_id <> source_id").join(covered, inside, "left_anti").join(others, "seed")
        .where("other_id < doc_id and other_id <> source_id")
        .select("doc_id", "place", "end", F.col("other_id").alias("source_id"), F.col("other_place").alias("source_place"), F.col("other_end").alias("source_end"))
    )
    return whole.unionByName(found).unionByName(_aligned_passages(work, "rest", texts, rest, min_words, similarity))
