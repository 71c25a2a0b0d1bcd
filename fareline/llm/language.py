"""Language identification with string kernels.

The kernel of two texts is the normalised number of byte n-grams (of several
lengths at once: the blended spectrum) that both contain.  A sample of training
texts serves as Nyström landmarks, and kernel ridge regression learns one score
per language against all others.  Because the kernel is a product of n-gram
presence vectors, landmarks and regression weights fold into one matrix, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.byte_grams import gram_buckets
from fareline.llm.text_arrays import row_chunks, utf8

GRAM_LENGTHS = (1, 2, 3)
GRAM_BITS = 13
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the matrix from n-gram presence to one score per language."""

    languages: list[str]
    weights: np.ndarray


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which n-gram buckets each text contains, as rows of length 1 (or 0 for an empty text)."""
    seen = np.zeros((len(bounds) - 1, 1 << GRAM_BITS), dtype=np.float32)
    for rows, buckets in gram_buckets(data, bounds, GRAM_LENGTHS, GRAM_BITS):
        seen[rows, buckets] = 1
    return seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True)))


def fit_ridge(texts: np.ndarray, targets: np.ndarray, landmarks: np.ndarray, penalty: float) -> np.ndarray:
    """Nyström kernel ridge regression, folded into weights over n-gram presence."""
    to_landmarks = (texts @ landmarks.T).astype(np.float64)
    between = (landmarks @ landmarks.T).astype(np.float64)
    system = to_landmarks.T @ to_landmarks + penalty * between + 1e-6 * len(texts) * np.eye(len(landmarks))
    return (landmarks.T @ np.linalg.solve(system, to_landmarks.T @ targets)).astype(np.float32)


def train_language(
    docs: DataFrame, texts_per_language: int = 600, landmarks_per_language: int = 100, penalty: float = 0.1
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of the given documents.

    About ``texts_per_language`` different texts of each language are used, chosen by a
    hash of the text; a repeated text counts once.  Rows without text, letters or
    language are not used.
    """
    usable = docs.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", "text")
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")
    sizes = {r["lang"]: max(1, r["texts"]) for r in usable.groupBy("lang").agg(texts).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    languages = sorted(sizes)
    shares = docs.sparkSession.createDataFrame(
        [(name, min(1.0, texts_per_language / sizes[name])) for name in languages], "lang string, share double"
    )
    order = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000))
    sample = usable.join(F.broadcast(shares), "lang").where(order < F.col("share") * 1_000_000).select("lang", "text").distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for row, end in row_chunks(bounds):
                seen = presence(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]) > 0
                packed = pa.array([bits.tobytes() for bits in np.packbits(seen, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, end - row), packed], ["lang", "grams"])

    rows = sample.mapInArrow(describe, "lang string, grams binary").collect()
    seen = np.unpackbits(np.array([np.frombuffer(r["grams"], np.uint8) for r in rows]), axis=1).astype(np.float32)
    seen /= np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True)))
    marks = np.array([languages.index(r["lang"]) for r in rows])
    chosen = np.concatenate([np.flatnonzero(marks == i)[:landmarks_per_language] for i in range(len(languages))])
    targets = np.where(marks[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Rows of a language weigh alike however many texts it has.
    balance = np.sqrt(1 / np.maximum(1, np.bincount(marks, minlength=len(languages))))[marks][:, None]
    balance = balance / balance.mean()
    return LanguageModel(languages, fit_ridge(seen * balance.astype(np.float32), targets * balance, seen[chosen], penalty))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Texts that are null or have no letter get ``und`` and the score 0, as does
    every text when the model was trained on no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, weights = shared.value
        languages = pa.array(names, pa.string())
        for texts in columns:
            data, bounds = utf8(texts)
            totals = [np.zeros((0, len(languages)), np.float32)]
            for row, end in row_chunks(bounds):
                totals.append(presence(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]) @ weights)
            total = np.concatenate(totals).astype(np.float64)
            odds = np.exp(4 * (total - total.max(axis=1, keepdims=True))) if len(total) else total
            best = odds.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [languages.take(pa.array(best)), pa.array(1 / odds.sum(axis=1))], ["lang_pred", "score"]
            )

    text = F.col("text").cast("string")
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    guess = predict(text) if model.languages else F.lit(None).cast("struct<lang_pred: string, score: double>")
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (
        docs.select(*names, readable.alias("_readable"), guess.alias("_guess"))
        .select(
            *names,
            F.when(F.col("_readable"), F.col("_guess.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(F.col("_readable"), F.col("_guess.score")).otherwise(0.0).alias("score"),
        )
    )
