"""Hard negatives by threshold joins over a bounded inverted index.

An anchor's negatives are wanted in windows of scores.  They are found by joins with
a threshold for every anchor.  Vectors are indexed by dimension, the heaviest
first, and only as far as needed: what is left of a vector is not indexed once
its norm is too small to reach any threshold by itself.  Partial scores are
accumulated list by list.  A pair is dropped when its partial score plus the norms of the
parts left over stays below the threshold; the others are completed.
Thresholds start high and are lowered until every window is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.best_of_groups import first_of_groups, leading
from fareline.llm.workspace import Workspace

# Dimensions whose posting lists are read together.
STEP = 8
# Anchors that a task joins with a batch of vectors at the same time.
ANCHORS_AT_ONCE = 256
# Anchors sent to the tasks in one pass over the vectors.
ANCHOR_BLOCK = 50_000
# First threshold, as a cosine with the anchor, and the factor that lowers it.
FIRST_COSINE = 0.5
LOWERED = 0.6
LAST_COSINE = 0.1


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every dimension on, and 0 after the last."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def threshold_join(anchors: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a vector whose inner product is at least the anchor's ``least``."""
    heaviest = np.argsort(-(vectors**2).sum(axis=0))
    anchors, vectors = anchors[:, heaviest], vectors[:, heaviest]
    anchor_rest, vector_rest = rest_norms(anchors), rest_norms(vectors)
    lengths = anchor_rest[:, 0]
    reach = np.divide(least, lengths, out=np.where(least > 0, np.inf, -np.inf), where=lengths > 0).min()
    indexed = (vector_rest[:, :-1] >= reach * (1 - 1e-9)).sum(axis=1) if reach > 0 else np.full(len(vectors), vectors.shape[1])
    indexed = np.minimum(-(-indexed // STEP) * STEP, vectors.shape[1])
    order = np.argsort(-indexed, kind="stable")
    order = order[: np.count_nonzero(indexed)]
    vectors, vector_rest, indexed = vectors[order], vector_rest[order], indexed[order]

    partial = np.zeros((len(anchors), len(order)))
    for start in range(0, vectors.shape[1], STEP):
        listed = np.count_nonzero(indexed > start)
        partial[:, :listed] += anchors[:, start : start + STEP] @ vectors[:listed, start : start + STEP].T
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for depth in np.unique(indexed).tolist():
        group = slice(np.searchsorted(-indexed, -depth), np.searchsorted(-indexed, -depth, side="right"))
        left_over = np.outer(anchor_rest[:, depth], vector_rest[group, depth]) * (1 + 1e-9)
        a, v = np.nonzero(partial[:, group] + left_over >= least[:, None])
        v += group.start
        score = partial[a, v] + np.einsum("ij,ij->i", anchors[a, depth:], vectors[v, depth:])
        good = score >= least[a]
        found.append((a[good], order[v[good]], score[good]))
    a, v, score = (np.concatenate(part) for part in zip(*found, strict=True))
    return a, v, score


class Windows:
    """The best ``k`` vectors of each score window of each anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.goal = low.astype(np.float64)
        self.slot, self.score, self.vec_id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def offer(self, anchor: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        width = self.low.shape[1]
        inside = (score[:, None] >= self.goal[anchor]) & (score[:, None] <= self.high[anchor])
        row, window = np.nonzero(inside)
        slot = np.concatenate([self.slot, anchor[row] * width + window])
        score, vec_id = np.concatenate([self.score, score[row]]), np.concatenate([self.vec_id, vec_id[row]])
        best = leading(slot, score, vec_id, self.k)
        self.slot, self.score, self.vec_id = slot[best], score[best], vec_id[best]
        full = np.flatnonzero(np.bincount(self.slot, minlength=self.low.size) == self.k)
        self.goal.flat[full] = self.score[np.searchsorted(self.slot, full, side="right") - 1]


def _vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows whose vectors have ``size`` components."""
    rows = batch.filter(pa.array(batch.column("vector").value_lengths().to_numpy() == size))
    flat = rows.column("vector").flatten().to_numpy().reshape(-1, size)
    return rows.column("vec_id").to_numpy(), rows.column("group").to_numpy(), flat


def _fill(anchors: pa.Table, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
    """Fill the windows of all anchors from a task's vectors."""
    lengths = anchors["vector"].combine_chunks().value_lengths().to_numpy()
    batch = anchors.combine_chunks().to_batches()[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for size in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == size)
            for at in range(0, len(rows), ANCHORS_AT_ONCE):
                chosen = rows[at : at + ANCHORS_AT_ONCE]
                parts.append((size, *_vectors(batch.take(pa.array(chosen)), size), Windows(low[chosen], high[chosen], k)))
        for vectors in batches:
            for size in np.unique(lengths).tolist():
                ids, groups, values = _vectors(vectors, size)
                if len(ids):
                    longest = np.linalg.norm(values, axis=1).max()
                    for part in parts:
                        if part[0] == size:
                            _fill_from(part, ids, groups, values, longest, same_label)
        for _, anchor_ids, _, _, windows in parts:
            row, window = np.divmod(windows.slot, windows.low.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[row]), pa.array(window, pa.int32()), pa.array(windows.vec_id), pa.array(windows.score.astype(np.int64))],
                ["anchor_id", "window", "vec_id", "score"],
            )

    return fill


def _fill_from(part: tuple, ids: np.ndarray, groups: np.ndarray, values: np.ndarray, longest: float, same_label: bool) -> None:
    _, anchor_ids, anchor_groups, anchors, windows = part
    scale = np.linalg.norm(anchors, axis=1) * longest
    above = np.full(len(anchors), np.inf)
    # Windows below the usual scores start below their upper limit.
    open_rows = np.flatnonzero((windows.goal <= windows.high).any(axis=1))
    threshold = np.minimum(FIRST_COSINE * scale, np.where(np.isfinite(windows.high), windows.high, np.inf).min(axis=1) * 0.9)
    while len(open_rows):
        goal = np.where(windows.low <= windows.high, windows.goal, np.inf)[open_rows].min(axis=1)
        least = np.maximum(goal, threshold[open_rows])
        a, v, score = threshold_join(anchors[open_rows], values, least)
        a = open_rows[a]
        wanted = (score < above[a]) & ((groups[v] == anchor_groups[a]) == same_label) & (ids[v] != anchor_ids[a])
        windows.offer(a[wanted], score[wanted], ids[v[wanted]])
        above[open_rows] = least
        goal = np.where(windows.low <= windows.high, windows.goal, np.inf)[open_rows].min(axis=1)
        open_rows = open_rows[goal < least]
        threshold = np.where(threshold * LOWERED > LAST_COSINE * scale, threshold * LOWERED, -np.inf)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's positives.

    Both tables have ``vec_id``, ``label`` and ``vector`` (integer components, whose
    inner products are exact below 2**53).  An anchor's positives are the ``positives``
    highest-scoring other vectors of its label.  For each one, the result has the
    first ``negatives`` vectors of other labels whose score lies between ``low`` and ``high`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Higher scores come first, equal
    ones by the smaller id.

    Rows with a null id, label or component, or without a vector, take no part.  Vectors of
    different lengths are not compared.  Anchors are told apart by their id, and
    are never their own positive; other repeated rows count each time.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")

    def usable(rows: DataFrame) -> DataFrame:
        known = rows.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        return known.select(
            F.col("vec_id").cast("bigint").alias("vec_id"), F.xxhash64("label").alias("group"), F.col("vector").cast("array<double>").alias("vector")
        )

    stored = work.table(usable(vectors), "vectors")
    asked = work.table(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("group", "vector")).alias("a")).select("vec_id", "a.*"), "anchors")
    blocks = max(1, -(-asked.count() // ANCHOR_BLOCK))
    scored = "anchor_id bigint, window int, vec_id bigint, score bigint"
    order = [F.desc("score"), F.asc("vec_id")]
    found = []
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        table = mine.toArrow()
        if not len(table):
            continue
        everything = np.full((len(table), 1), -np.inf), np.full((len(table), 1), np.inf)
        best = first_of_groups(stored.mapInArrow(_fill(table, *everything, positives, True), scored), ["anchor_id"], order, positives)
        best = work.table(best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), f"positives-{block}")

        known = best.toArrow()
        rows = np.argsort(table["vec_id"].to_numpy())
        row = rows[np.searchsorted(table["vec_id"].to_numpy(), known["anchor_id"].to_numpy(), sorter=rows)]
        window, score = known["window"].to_numpy(), known["positive_score"].to_numpy()
        least, most = np.full((len(table), positives), np.inf), np.full((len(table), positives), -np.inf)
        least[row, window], most[row, window] = -(-low * score // 100), high * score // 100
        near = first_of_groups(stored.mapInArrow(_fill(table, least, most, negatives, False), scored), ["anchor_id", "window"], order, negatives)
        found.append(near.join(best, ["anchor_id", "window"]))
    if not found:
        found = [vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, vec_id bigint, positive_score bigint, score bigint")]
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
