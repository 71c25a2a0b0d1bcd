"""Benchmark items inside documents, found by latent semantic retrieval.

Documents are cut into overlapping passages about as long as the items.  Both
become TF-IDF vectors over the items' words.  A passage is kept if words from the
items carry enough of its weight for the cosine threshold to be within reach, or
if it has enough words in the order they have in an item.  A randomised singular
value decomposition of all passages and items gives the latent space in which
they are compared.  Candidates
count as contaminated if the longest common subsequence covers most of the item,
or a smaller part of it and the whole answer (the item's last sentence).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.alignment import common_subsequence
from fareline.llm.text_arrays import IS_MARK, hashed_words, shingle_hashes
from fareline.llm.workspace import Workspace

# Items searched at a time; their words and vectors are all that is broadcast.
# No more than RANK, so that the latent space has room for every item's vector.
ITEMS_AT_ONCE = 250
RANK = 256
# Products of two words' values that a task makes at a time, and that it sums up before it passes them on.
PRODUCTS_AT_ONCE = 250_000
PRODUCTS_SUMMED = 4_000_000
# Least cosine of an item and a passage that holds it; passages are up to twice as long.
CANDIDATE_COSINE = 0.4
# Or least part of an item's weight that a passage holds, whatever words surround it.
CANDIDATE_PART = 0.6
# Shorter items say too little for a fuzzy match; they are found word for word.
SHORTEST_ITEM = 8


@dataclass
class Items:
    """A block of benchmark items as numbers of the words in ``vocabulary`` (sorted hashes)."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray


def _hash_text(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64)] + [h for _, _, h, _ in hashed_words(pa.array([text]), IS_MARK)])


def read_items(rows: list[tuple[int, str]]) -> Items:
    """Items of at least ``SHORTEST_ITEM`` words."""
    ids, words, answers = [], [], []
    for item_id, text in rows:
        hashes = _hash_text(text or "")
        if len(hashes) >= SHORTEST_ITEM:
            sentences = [s for s in re.split(r"[.?!:]\s+|\n", text) if _hash_text(s).size]
            ids.append(item_id)
            words.append(hashes)
            answers.append(_hash_text(sentences[-1]))
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    return Items(ids, [word_numbers(w, vocabulary) for w in words], [word_numbers(a, vocabulary) for a in answers], vocabulary)


def _short_items(rows: list[tuple[int, str]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Items too short for the latent space: for each number of words, their sorted hashes and their ids."""
    by_length: dict[int, list[tuple[int, int]]] = {}
    for item_id, text in rows:
        words = _hash_text(text or "")
        if 0 < len(words) < SHORTEST_ITEM:
            by_length.setdefault(len(words), []).append((int(shingle_hashes(words, len(words))[0]), item_id))
    return {length: (np.array([h for h, _ in found], np.uint64), np.array([i for _, i in found])) for length, items in by_length.items() if (found := sorted(items))}


def _short_matches(items: dict[int, tuple[np.ndarray, np.ndarray]]):
    """The first place of every short item that stands word for word in a document."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words, offsets in hashed_words(batch.column("text"), IS_MARK):
                for length, (hashes, ids) in items.items():
                    if len(words) < length:
                        continue
                    runs = shingle_hashes(words, length)
                    first, last = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right")
                    at = np.repeat(np.arange(len(runs)), last - first)
                    item = ids[np.arange(len(at)) - np.repeat(np.cumsum(last - first) - last, last - first)]
                    doc = np.searchsorted(offsets, at, side="right") - 1
                    inside = at + length <= offsets[doc + 1]
                    (doc, item), places = np.unique(np.stack([doc[inside], item[inside]]), axis=1, return_index=True)
                    starts = at[inside][places] - offsets[doc]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row + doc)), pa.array(item), pa.array(starts), pa.array(np.ones(len(doc)))],
                        ["doc_id", "item_id", "start", "covered"],
                    )

    return match


def word_numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Position of each word in the vocabulary, -1 for other words."""
    if not len(vocabulary):
        return np.full(len(hashes), -1, np.int32)
    low = np.zeros(1 << 16, dtype=bool)
    low[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    numbers = np.full(len(hashes), -1, dtype=np.int32)
    maybe = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    known = vocabulary[place] == hashes[maybe]
    numbers[maybe[known]] = place[known]
    return numbers


def _item_pairs(items: Items) -> np.ndarray:
    """Every two neighbouring words of an item as one number, sorted."""
    return np.unique(np.concatenate([w[:-1].astype(np.int64) * len(items.vocabulary) + w[1:] for w in items.words]))


def _paired(numbers: np.ndarray, pairs: np.ndarray, size: int) -> np.ndarray:
    """Places of the words that are followed by the same word as in an item."""
    both = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
    pair = numbers[both].astype(np.int64) * size + numbers[both + 1]
    return both[pairs[np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)] == pair]


def _word_counts(items: Items):
    """Number of texts (as word -1), and of each vocabulary word outside copies of the items.

    A word next to the neighbour it has in an item is taken as copied.  Counting
    copies would make the words of an item found in many documents look common.
    """
    size = len(items.vocabulary)
    pairs, vocabulary = _item_pairs(items), items.vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(size, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, _, hashes, _ in hashed_words(batch.column("text"), IS_MARK):
                numbers = word_numbers(hashes, vocabulary)
                known = numbers >= 0
                copied = _paired(numbers, pairs, size)
                known[copied] = known[copied + 1] = False
                found += np.bincount(numbers[known], minlength=size)
        words = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words, -1), pa.int64()), pa.array(np.append(found[words], texts), pa.int64())], ["word", "count"]
        )

    return count


def word_weights(texts: DataFrame, items: Items) -> tuple[np.ndarray, float]:
    """Inverse frequency of each vocabulary word over all texts, and the weight of all other words."""
    rows = texts.select("text").mapInArrow(_word_counts(items), "word bigint, count bigint")
    counts = {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    n_texts = counts.pop(-1, 0)
    seen = np.zeros(len(items.vocabulary))
    seen[list(counts)] = list(counts.values())
    most = float(np.log(n_texts + 2))
    return np.maximum(np.log((n_texts + 2) / (np.minimum(seen, n_texts) + 1)), most / 20), most


def passage_lengths(items: Items) -> list[int]:
    """Item lengths rounded up to powers of the square root of two."""
    return sorted({int(np.ceil(2 ** (np.ceil(2 * np.log2(len(words))) / 2))) for words in items.words})


def _passages(items: Items, weights: np.ndarray, other: float, lengths: list[int]):
    """Passages that may hold an item, as word numbers.

    Either their weight lies enough in the vocabulary, or as many words as half
    of the shortest item of that length stand in runs of three or more whose
    neighbours are neighbours in an item.  The second rule does not depend on
    the words around an item or on the number of texts.  Passages of half an item more than each length begin every half item, so an
    item lies whole inside one of them.
    """

    pairs, vocabulary = _item_pairs(items), items.vocabulary

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.append(weights**2, 0.0)
        for batch in batches:
            for row, _, hashes, offsets in hashed_words(batch.column("text"), IS_MARK):
                numbers = word_numbers(hashes, vocabulary)
                known = np.concatenate([[0.0], np.cumsum(squares[numbers])])
                unknown = np.concatenate([[0], np.cumsum(numbers < 0)])
                paired = _paired(numbers, pairs, len(vocabulary))
                runs = paired[:-1][np.diff(paired) == 1]
                in_run = np.zeros(len(numbers), dtype=bool)
                in_run[runs] = in_run[runs + 1] = in_run[runs + 2] = True
                copied = np.concatenate([[0], np.cumsum(in_run)])
                for length in lengths:
                    step = length // 2
                    counts = np.maximum(1, -(-(np.diff(offsets) - length - step) // step) + 1) * (np.diff(offsets) > 0)
                    docs = np.repeat(np.arange(len(counts)), counts)
                    starts = offsets[docs] + step * (np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts))
                    ends = np.minimum(starts + length + step, offsets[docs + 1])
                    inside = known[ends] - known[starts]
                    total = inside + (unknown[ends] - unknown[starts]) * other**2
                    likely = (inside > 0) & (inside >= CANDIDATE_COSINE**2 * total)
                    kept = np.flatnonzero(likely | (copied[ends] - copied[starts] >= length / 8**0.5))
                    if len(kept):
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(pa.array(row + docs[kept])),
                                pa.array(starts[kept] - offsets[docs[kept]], pa.int64()),
                                pa.array([numbers[s:e] for s, e in zip(starts[kept], ends[kept], strict=True)], pa.list_(pa.int32())),
                            ],
                            ["doc_id", "start", "words"],
                        )

    return cut


def _occurrences(words: list[np.ndarray], weights: np.ndarray, other: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and value of every known word, once per passage, and the rows' lengths.

    The values are divided by the lengths, which include unknown words.
    """
    numbers = np.concatenate(words)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    known = numbers >= 0
    rest = np.bincount(rows[~known], minlength=len(words)) * other**2
    rows, numbers = np.divmod(np.unique(rows[known] * len(weights) + numbers[known]), len(weights))
    values = weights[numbers]
    lengths = np.sqrt(rest + np.bincount(rows, values**2, len(words)))
    return rows, numbers, (values / lengths[rows]).astype(np.float32), lengths


def _grouped_sums(groups: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """Sum of the vectors of each group."""
    total = np.zeros((n, vectors.shape[1]), dtype=np.float32)
    if len(groups):
        order = np.argsort(groups, kind="stable")
        first = np.flatnonzero(np.diff(groups[order], prepend=-1))
        total[groups[order][first]] = np.add.reduceat(vectors[order], first)
    return total


def latent_vectors(words: list[np.ndarray], weights: np.ndarray, other: float, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vectors of passages, scaled to length 1 and projected on ``basis``, and their lengths before."""
    rows, numbers, values, lengths = _occurrences(words, weights, other)
    return _grouped_sums(rows, values[:, None] * basis[numbers], len(words)), lengths


def range_sum(words: list[np.ndarray], weights: np.ndarray, other: float, basis: np.ndarray) -> np.ndarray:
    """``A' A B`` for the passages' matrix ``A`` and the directions ``B``."""
    rows, numbers, values, _ = _occurrences(words, weights, other)
    images = _grouped_sums(rows, values[:, None] * basis[numbers], len(words))
    return _grouped_sums(numbers, values[:, None] * images[rows], len(weights))


def _row_blocks(column: pa.Array, size: int = 250) -> Iterator[tuple[int, list[np.ndarray]]]:
    for at in range(0, len(column), size):
        yield at, [words.values.to_numpy(zero_copy_only=False) for words in column.slice(at, size)]


def _word_pairs(words: list[np.ndarray], weights: np.ndarray, other: float) -> tuple[np.ndarray, np.ndarray]:
    """Every two words of a passage as one number, the lower word first, and the product of their values.

    A word's product with itself is halved, so that the pairs and their mirror images add up to ``A' A``.
    """
    rows, numbers, values, _ = _occurrences(words, weights, other)
    places = np.arange(len(rows))
    partners = np.cumsum(np.bincount(rows, minlength=len(words)))[rows] - places
    first = np.repeat(places, partners)
    second = first + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    return numbers[first] * len(weights) + numbers[second], values[first] * values[second] * np.where(first == second, 0.5, 1.0)


def _word_products(weights: np.ndarray, other: float, longest: int):
    """The summed products of :func:`_word_pairs`, one row for each lower word."""
    size = len(weights)
    dense = size**2 <= 4 * PRODUCTS_SUMMED

    def summed(keys: list[np.ndarray], products: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pairs, values = np.concatenate(keys), np.concatenate(products)
        order = np.argsort(pairs)
        first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        return pairs[order][first], np.add.reduceat(values[order], first)

    def by_word(pairs: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
        word, partner = np.divmod(pairs, size)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        offsets = pa.array(np.append(first, len(word)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(part, kind)) for part, kind in ((partner, pa.int32()), (products.astype(np.float32), pa.float32()))]
        return pa.RecordBatch.from_arrays([pa.array(word[first], pa.int32()), *lists], ["word", "partners", "products"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, products, waiting = [], [], 0
        totals = np.zeros(size**2 if dense else 0)
        for batch in batches:
            for _, words in _row_blocks(batch.column("words"), max(1, min(1000, PRODUCTS_AT_ONCE // longest**2))):
                pairs, values = _word_pairs(words, weights, other)
                if dense:
                    np.add.at(totals, pairs, values)
                    continue
                keys.append(pairs)
                products.append(values)
                waiting += len(pairs)
                if waiting >= PRODUCTS_SUMMED:
                    pairs, values = summed(keys, products)
                    keys, products, waiting = [pairs], [values], 0
                    if len(pairs) >= PRODUCTS_SUMMED:
                        yield by_word(pairs, values)
                        keys, products = [], []
        if dense and totals.any():
            found = np.flatnonzero(totals)
            yield by_word(found, totals[found])
        elif sum(map(len, keys)):
            yield by_word(*summed(keys, products))

    return add


def latent_space(passages: DataFrame, items: Items, weights: np.ndarray, other: float, work: Workspace, name: str) -> np.ndarray:
    """Leading right singular vectors of all passages and items, by randomised subspace iteration.

    The passages are read once, for the products of their words; the iterations
    read only these.  Each item weighs as much as a twentieth of all passages, so
    all items are represented.
    """
    size = len(weights)
    rank = min(RANK, size)
    longest = 2 * max(passage_lengths(items))
    products = work.table(passages.select("words").mapInArrow(_word_products(weights, other, longest), "word int, partners array<int>, products array<float>"), name)
    item_weight = max(1, passages.count() / 20)
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(size, rank)))[0].astype(np.float32)

    for _ in range(3):

        def add(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape, dtype=np.float64)
            for batch in batches:
                for at in range(0, len(batch), 100):
                    part = batch.slice(at, 100)
                    words, partners = part.column("word").to_numpy(), part.column("partners")
                    block = np.zeros((len(part), size), dtype=np.float32)
                    block[np.repeat(np.arange(len(part)), partners.value_lengths().to_numpy()), partners.flatten().to_numpy()] = part.column("products").flatten().to_numpy()
                    np.add.at(total, words, block @ basis)
                    total += block.T @ basis[words]
            words = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(list(total[words].astype(np.float32)), pa.list_(pa.float32()))], ["word", "sums"])

        total = range_sum(items.words, weights, other, basis) * item_weight
        for part in products.coalesce(8).mapInArrow(add, "word bigint, sums array<float>").toArrow().to_batches():
            rows = part.column("word").to_numpy()
            np.add.at(total, rows, part.column("sums").flatten().to_numpy().reshape(len(rows), rank))
        basis = np.linalg.qr(total)[0]
    return basis


def _matches(items: Items, weights: np.ndarray, other: float, basis: np.ndarray, share: float, answer_share: float):
    wanted_words, answers, ids = items.words, items.answers, items.ids

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent_items, item_lengths = latent_vectors(wanted_words, weights, other, basis)
        latent_items /= np.maximum(1e-9, np.linalg.norm(latent_items, axis=1, keepdims=True))
        for batch in batches:
            found = []
            for at, words in _row_blocks(batch.column("words")):
                vectors, lengths = latent_vectors(words, weights, other, basis)
                least = np.minimum(CANDIDATE_COSINE, CANDIDATE_PART * item_lengths / np.maximum(1e-9, lengths)[:, None])
                for passage, item in zip(*np.nonzero(vectors @ latent_items.T >= least), strict=True):
                    wanted, answer = wanted_words[item], answers[item]
                    covered = common_subsequence(wanted, words[passage]) / len(wanted)
                    if covered >= share or covered >= answer_share and common_subsequence(answer, words[passage]) == len(answer):
                        found.append((at + int(passage), ids[item], covered))
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    pa.array([f[1] for f in found], pa.int64()),
                    batch.column("start").take(rows),
                    pa.array([f[2] for f in found], pa.float64()),
                ],
                ["doc_id", "item_id", "start", "covered"],
            )

    return match


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.75, answer_share: float = 0.6) -> DataFrame:
    """One row ``(doc_id, item_id, first_word, covered)`` for every item found in a document.

    ``covered`` is the part of the item's words found in order in the passage
    that begins at word ``first_word``.  An item counts as found from ``share``
    on, or from ``answer_share`` on if its last sentence is there whole.  Items of fewer
    than ``SHORTEST_ITEM`` words must be there word for word.  Upper and lower case
    are alike in all scripts.  Null and empty texts match nothing.  Items are searched in blocks of ``ITEMS_AT_ONCE``.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "decontamination")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    results = [spark.createDataFrame([], "doc_id bigint, item_id bigint, start bigint, covered double")]
    block: list[tuple[int, str]] = []

    def search() -> None:
        items, short = read_items(block), _short_items(block)
        if short:
            results.append(work.table(texts.mapInArrow(_short_matches(short), results[0].schema), f"short-{len(results)}"))
        if not items.ids:
            return
        weights, other = word_weights(texts, items)
        lengths = passage_lengths(items)
        name = f"block-{len(results)}"
        passages = work.table(texts.mapInArrow(_passages(items, weights, other, lengths), "doc_id bigint, start bigint, words array<int>"), name)
        basis = latent_space(passages, items, weights, other, work, f"{name}-products")
        found = passages.mapInArrow(_matches(items, weights, other, basis, share, answer_share), results[0].schema)
        results.append(work.table(found, f"{name}-found"))

    for row in benchmark.select(F.col("item_id").cast("bigint"), F.lower(F.col("text").cast("string"))).toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            search()
            block.clear()
    search()
    everything = results[0]
    for found in results[1:]:
        everything = everything.unionByName(found)
    best = F.max(F.struct("covered", (-F.col("start")).alias("before"))).alias("best")
    return everything.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.covered").alias("covered")
    )
