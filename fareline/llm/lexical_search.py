"""Ranked lexical search over posting lists with range-maximum tables.

One pass over the documents keeps the postings of the queries' terms.  Tasks then
search them in blocks of documents.  Every posting list of a block has a sparse
table that answers, for any interval of documents, the highest impact and the
document that has it.  The sum of these maxima over a query's terms bounds every
score in the interval.  The intervals with the highest bounds are opened first:
the document with the highest single impact is scored and splits its interval in
two.  Intervals whose bound is below the query's last place are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.best_of_groups import first_of_groups, leading
from fareline.llm.text_arrays import IS_MARK, distinct_sorted, hashed_words
from fareline.llm.workspace import Workspace

# Documents searched together; their number in a block needs BLOCK_BITS bits.
BLOCK_BITS = 12
# Intervals of one query that are opened at the same time.
OPENED = 16
# Queries searched in one pass over the postings.
QUERY_BLOCK = 10_000


def _postings(vocabulary: np.ndarray):
    """Each document's number of terms, and its terms of the vocabulary with their occurrences."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words, offsets in hashed_words(batch.column("text"), IS_MARK):
                places = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[places] == words)
                rows = np.searchsorted(offsets, known, side="right") - 1
                keys, counts = np.unique(rows * len(vocabulary) + places[known], return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(end - row + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[row:end],
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(keys % len(vocabulary), pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                    ],
                    ["doc_id", "n_terms", "terms", "counts"],
                )

    return scan


def _holders(size: int):
    """For each term, the number of a task's documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(found[held])], ["term", "documents"])

    return count


def range_maxima(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """Sparse table of ``values``: level ``k`` holds the maximum of each run of ``2**k``, up to ``longest``."""
    levels = [values]
    while 2 ** len(levels) <= longest:
        half, below = 2 ** (len(levels) - 1), levels[-1]
        level = below.copy()
        np.maximum(below[:-half], below[half:], out=level[:-half])
        levels.append(level)
    return levels


class PostingBlock:
    """Posting lists of up to ``2**BLOCK_BITS`` documents, ready for interval bounds.

    ``terms``, ``docs`` and ``impacts`` hold one posting each, ordered by term and
    then by the document's place in the block.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.keys = terms << BLOCK_BITS | docs
        self.present = distinct_sorted(terms)
        starts = np.searchsorted(terms, self.present)
        longest = int(np.diff(np.append(starts, len(terms))).max(initial=1))
        self.levels = np.stack(range_maxima(impacts << BLOCK_BITS | docs, longest))

    def bounds(self, terms: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score in each interval of documents, and the document with the highest impact.

        ``terms`` lists the terms of every interval's query, ``sizes`` of them for each.
        """
        owner = np.repeat(np.arange(len(sizes)), sizes)
        first = np.searchsorted(self.keys, terms << BLOCK_BITS | low[owner])
        last = np.searchsorted(self.keys, (terms << BLOCK_BITS) + high[owner])
        held = np.flatnonzero(last > first)
        first, last, owner = first[held], last[held], owner[held]
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        highest = np.maximum(self.levels[level, first], self.levels[level, last - (1 << level)])
        total = np.bincount(owner, highest >> BLOCK_BITS, minlength=len(sizes)).astype(np.int64)
        split = np.zeros(len(sizes), np.int64)
        np.maximum.at(split, owner, highest)
        return total, split & ((1 << BLOCK_BITS) - 1)


class BestDocuments:
    """The ``k`` highest-scoring documents found so far for each query."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query, self.score, self.doc_id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        good = score >= self.least[query]
        query, score, doc_id = (np.concatenate(pair) for pair in ((self.query, query[good]), (self.score, score[good]), (self.doc_id, doc_id[good])))
        best = leading(query, score, doc_id, self.k)
        self.query, self.score, self.doc_id = query[best], score[best], doc_id[best]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.least)) == self.k)
        self.least[full] = self.score[np.searchsorted(self.query, full, side="right") - 1]


def search_block(block: PostingBlock, ids: np.ndarray, query_terms: np.ndarray, starts: np.ndarray, best: BestDocuments) -> None:
    """Offer ``best`` every document of the block that may belong to a query's best ones.

    The terms of query ``q`` are ``query_terms[starts[q]:starts[q + 1]]``.
    """
    held = np.isin(query_terms, block.present)
    terms = query_terms[held]
    starts = np.concatenate([[0], np.cumsum(held)])[starts]
    sizes = np.diff(starts)

    def measure(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = sizes[query]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return block.bounds(terms[np.repeat(starts[query], count) + within], count, low, high)

    query = np.flatnonzero(sizes)
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(ids))
    bound, split = measure(query, low, high)
    while True:
        wanted = bound >= best.least[query]
        query, low, high, bound, split = (part[wanted] for part in (query, low, high, bound, split))
        if not len(query):
            return
        first = leading(query, bound, low, OPENED)
        rest = np.ones(len(query), bool)
        rest[first] = False
        q, at = query[first], split[first]
        best.offer(q, measure(q, at, at + 1)[0], ids[at])
        halves = np.concatenate([q, q]), np.concatenate([low[first], at + 1]), np.concatenate([at, high[first]])
        open_half = (halves[1] < halves[2]) & (np.concatenate([bound[first]] * 2) >= best.least[halves[0]])
        halves = tuple(part[open_half] for part in halves)
        bounds = measure(*halves)
        query, low, high, bound, split = (
            np.concatenate([old[rest], new]) for old, new in zip((query, low, high, bound, split), (*halves, *bounds), strict=True)
        )


def _search(weights: np.ndarray, documents: int, length: int, ids: pa.Array, query_terms: np.ndarray, starts: np.ndarray, k: int):
    """A task's best documents for every query."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            while len(batch):
                part = batch[: (1 << BLOCK_BITS) - rows]
                waiting.append(part)
                rows, batch = rows + len(part), batch[len(part) :]
                if rows == 1 << BLOCK_BITS:
                    yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    waiting, rows = [], 0
        if rows:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(ids), k)
        for batch in blocks(batches):
            terms = batch.column("terms").flatten().to_numpy().astype(np.int64)
            docs = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
            if len(terms):
                norm = 50 + 50 * batch.column("n_terms").to_numpy() * documents // length
                tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
                impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[docs]))
                order = np.lexsort((docs, terms))
                block = PostingBlock(terms[order], docs[order], impacts[order])
                search_block(block, batch.column("doc_id").to_numpy(), query_terms, starts, best)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(best.query)), pa.array(best.doc_id), pa.array(best.score)], ["item_id", "doc_id", "score"]
        )

    return search


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words, offsets in hashed_words(batch.column("text"), IS_MARK):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id")[row:end], lists], ["item_id", "terms"])


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``(item_id, rank, doc_id, score)``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  The score is a BM25 sum in integers: rare terms weigh more,
    repeats count less and less, and long documents score lower.  Each term of
    a query counts once; equal scores rank by the smaller id.

    The queries are a stated set whose terms fit the driver.  Rows with the same
    ``item_id`` are one query with the terms of all.  A null or empty text has
    no terms, so it finds nothing and is never found.  Documents without an id
    count in the statistics but cannot be returned.
    """
    work = Workspace(docs.sparkSession, "lexical-search")
    kind = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", F.col("text").cast("string").alias("text"))
    lists = asked.mapInArrow(_query_terms, f"item_id {kind}, terms array<bigint>").groupBy("item_id")
    found = lists.agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0).toArrow().combine_chunks()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = f"item_id {kind}, doc_id bigint, score bigint"
    if not len(found):
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")

    hashes = found["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
    starts = np.concatenate([[0], np.cumsum(found["terms"].combine_chunks().value_lengths().to_numpy())])
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    index = work.table(texts.mapInArrow(_postings(vocabulary), "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"), "postings")
    totals = index.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = index.select("terms").mapInArrow(_holders(len(vocabulary)), "term int, documents bigint").groupBy("term").agg(F.sum("documents").alias("n")).toArrow()
    holders[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    best = None
    for at in range(0, len(found), QUERY_BLOCK):
        end = min(at + QUERY_BLOCK, len(found))
        ids = found["item_id"].combine_chunks()[at:end]
        part = _search(weights, totals["documents"], max(totals["length"], 1), ids, terms[starts[at] : starts[end]], starts[at : end + 1] - starts[at], k)
        answers = index.where("doc_id is not null").mapInArrow(part, result)
        best = answers if best is None else best.unionByName(answers)
    ranked = first_of_groups(best, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")
