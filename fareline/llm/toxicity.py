"""Toxicity scoring by non-negative positive-unlabelled learning.

Only texts confirmed as toxic count as labelled; every other text is
unlabelled and may be toxic or not.  A linear classifier over the presence of
byte n-grams is trained with the non-negative risk estimator

    prior * R_P(+) + max(0, R_U(-) - prior * R_P(-)),

which corrects the unlabelled part for the toxic texts hidden in it.  Training
uses at most ``max_positive`` and ``max_unlabelled`` texts; the class prior is
the share of toxic rows among all labelled rows it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.byte_grams import gram_buckets
from fareline.llm.text_arrays import row_chunks, utf8
from fareline.llm.workspace import Workspace

# Short enough for common words, and long enough for a stem that joins common syllables.
GRAM_LENGTHS = (5, 8)
GRAM_BITS = 21
# Text whose n-grams are looked up together; they take some 60 times as much memory.
BYTES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Feature number of each n-gram bucket (0: none), weight of each feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_scores(
    features: np.ndarray, weights: np.ndarray, bias: float, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Probability of toxicity of each text."""
    total = np.full(len(bounds) - 1, bias)
    rows, found = present_features(features, data, bounds)
    np.add.at(total, rows, weights[found])
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def present_features(features: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature."""
    pairs = [np.zeros(0, np.int64)]
    for rows, buckets in gram_buckets(data, bounds, GRAM_LENGTHS, GRAM_BITS):
        found = features[buckets]
        hit = np.flatnonzero(found)
        pairs.append(rows[hit].astype(np.int64) * len(features) + found[hit])
    return np.divmod(np.unique(np.concatenate(pairs)), len(features))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of unlabelled texts with each n-gram bucket, as two packed arrays."""
    counts = np.zeros((2, 1 << GRAM_BITS), dtype=np.uint16)
    for batch in batches:
        positive = batch.column("positive").to_numpy(zero_copy_only=False).astype(np.int64)
        data, bounds = utf8(batch.column("text"))
        for row, end in row_chunks(bounds, BYTES_AT_ONCE):
            piece, edges = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
            found = [r.astype(np.int64) << GRAM_BITS | b for r, b in gram_buckets(piece, edges, GRAM_LENGTHS, GRAM_BITS)]
            if found:
                rows, buckets = np.divmod(np.unique(np.concatenate(found)), 1 << GRAM_BITS)
                np.add.at(counts, (positive[row + rows], buckets), 1)
    yield pa.RecordBatch.from_arrays([pa.array([counts[1].tobytes()]), pa.array([counts[0].tobytes()])], ["toxic", "unlabelled"])


def _feature_rows(features: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            lists: list[np.ndarray] = []
            for row, end in row_chunks(bounds, BYTES_AT_ONCE):
                rows, found = present_features(features, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
                lists += np.split(found.astype(np.int32), np.searchsorted(rows, np.arange(1, end - row)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), pa.array(lists, pa.list_(pa.int32()))], ["positive", "features"]
            )

    return scan


def _chosen(n_toxic: int, n_unlabelled: int, prior: float, limit: int):
    """The features chosen from all tasks' counts, as one packed array."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << GRAM_BITS), np.int64)
        for batch in batches:
            for total, column in zip(totals, batch.columns, strict=True):
                for counts in column:
                    total += np.frombuffer(counts.as_buffer(), np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([choose_features(*totals, n_toxic, n_unlabelled, prior, limit).tobytes()])], ["features"])

    return choose


def _fitted(n_features: int, prior: float):
    """The weights fitted to all texts' features, as one packed array, and the bias."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("positive", pa.bool_()), ("features", pa.list_(pa.int32()))])
        found = pa.Table.from_batches(list(batches), kinds).combine_chunks()
        positive = found["positive"].to_numpy().astype(bool)
        lists = found["features"].combine_chunks()
        rows = np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy())
        weights, bias = fit_weights(positive, rows, lists.flatten().to_numpy().astype(np.int64), n_features, prior)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([bias])], ["weights", "bias"])

    return fit


def choose_features(
    toxic: np.ndarray, unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int, prior: float, limit: int
) -> np.ndarray:
    """Number the buckets most typical of toxic texts from 1; all others get 0.

    A bucket counts only if toxic texts have it far more often than chance
    explains (by five standard deviations), and if at least half of the
    unlabelled texts with it must be toxic, given the class prior.
    """
    expected = (unlabelled + 1) / max(1, n_unlabelled) * n_toxic
    value = (toxic - expected) / np.sqrt(expected)
    value[(value < 5) | (prior * toxic < 0.5 * expected)] = 0
    best = np.argsort(-value, kind="stable")[:limit]
    best = best[value[best] > 0]
    features = np.zeros(len(toxic), dtype=np.int32)
    features[best] = np.arange(1, len(best) + 1)
    return features


def fit_weights(
    positive: np.ndarray, rows: np.ndarray, features: np.ndarray, n_features: int, prior: float, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk with the sigmoid loss (Adam steps).

    The loss is bounded, so a prior that is slightly off cannot outweigh the rest.
    """
    n_p, n_u = max(1, int(positive.sum())), max(1, int((~positive).sum()))
    weights, first, second = (np.zeros(n_features + 2) for _ in range(3))
    weights[:-1], weights[-1] = 0.5, np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[features], len(positive)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        steepness = chance * (1 - chance)
        negative_risk = chance[~positive].sum() / n_u - prior * chance[positive].sum() / n_p
        slope = np.where(positive, -prior * steepness / n_p, 0.0)
        corrected = np.where(positive, -prior * steepness / n_p, steepness / n_u)
        if negative_risk > 0:  # below zero it is clamped and has no slope
            slope += corrected
        gradient = np.bincount(features, slope[rows], n_features + 2) + 0.0  # an empty count is whole numbers
        gradient[-1] = slope.sum()
        gradient[:-1] += 1e-5 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _at_most(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """A repeatable sample of about ``limit`` rows, chosen by a hash of ``key``."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_positive: int = 3000,
    max_unlabelled: int = 6000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train on documents and the ``toxic`` marks (0 or 1) given for some of their ids.

    Rows with a null id, mark or text are not used.  Without any toxic text the
    model scores everything 0.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    marks = labels.where("doc_id is not null and toxic is not null")
    counted = marks.agg(F.count("*").alias("rows"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not counted["toxic"]:
        return ToxicityModel(np.zeros(1 << GRAM_BITS, np.int32), np.zeros(1), -50.0)
    prior = min(0.99, counted["toxic"] / counted["rows"])
    texts = docs.where("text is not null").select("doc_id", "text")
    toxic_ids = _at_most(marks.where("toxic = 1").select("doc_id").distinct(), F.col("doc_id"), max_positive)
    positive = texts.join(F.broadcast(toxic_ids), "doc_id", "left_semi").withColumn("positive", F.lit(True))
    unlabelled = _at_most(texts, F.col("doc_id"), max_unlabelled).withColumn("positive", F.lit(False))
    sample = work.table(positive.unionByName(unlabelled).repartition(8), "sample").select("positive", "text")
    size = sample.agg(F.count_if("positive").alias("toxic"), F.count_if(~F.col("positive")).alias("rest")).first()

    # One task puts the parts together, so that the driver holds the model only.
    counts = sample.mapInArrow(_count_grams, "toxic binary, unlabelled binary").repartition(1)
    packed = counts.mapInArrow(_chosen(size["toxic"], size["rest"], prior, max_features), "features binary").first()["features"]
    features = np.frombuffer(packed, np.int32)
    found = sample.mapInArrow(_feature_rows(features), "positive boolean, features array<int>").repartition(1)
    fitted = found.mapInArrow(_fitted(int(features.max()), prior), "weights binary, bias double").first()
    weights, bias = np.frombuffer(fitted["weights"], np.float64), fitted["bias"]
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, for every whole text; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast((model.features, model.weights, model.bias))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            data, bounds = utf8(texts)
            parts = [
                text_scores(*shared.value, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
                for row, end in row_chunks(bounds, BYTES_AT_ONCE)
            ]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("score", score(F.col("text").cast("string")))
