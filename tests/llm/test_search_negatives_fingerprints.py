"""Lexical search, hard negatives and term fingerprints against brute force, with odd rows."""

import collections
import math
import re

import numpy as np
from pyspark.sql import functions as F

from fareline.llm.hard_negatives import hard_negatives, threshold_join
from fareline.llm.lexical_search import search_documents
from fareline.llm.term_fingerprints import fingerprint, fit_lexicon, likeness

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return collections.Counter(TERM.findall((text or "").translate(LOWER)))


def made_texts(seed, rows, words):
    """Invented texts over a small vocabulary in which some words are much more common."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array([f"{'É' if n % 7 == 0 else 'w'}{n}" for n in range(400)])
    return [" ".join(vocabulary[(rng.pareto(0.6, rng.integers(0, words)) * 3).astype(int) % 400]) for _ in range(rows)]


def best_by_scoring_all(docs, queries, k):
    counted = [(doc_id, terms_of(text)) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = collections.Counter(term for _, c in counted for term in c)
    found = []
    for item_id, text in queries:
        scores = []
        for (doc_id, counts), size in zip(counted, sizes, strict=True):
            score = 0
            for term in terms_of(text):
                if tf := counts.get(term):
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * size * n // total)))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark):
    texts = made_texts(1, 5000, 60)
    docs = [*enumerate(texts), (9001, None), (9002, ""), (9003, "-- ?!"), (None, texts[5]), (9004, texts[5]), (9005, texts[5]), (9006, "w1 " * 50_000)]
    queries = [*enumerate(made_texts(2, 12, 20)), (50, None), (51, "unheard words"), (52, "W1 w1 é0 É0")]
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id bigint, text string, n_terms string, rank int").repartition(3)
    found = search_documents(frame, spark.createDataFrame(queries, "item_id int, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_scoring_all(docs, queries, 7)


def test_search_joins_repeated_queries_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue"), (3, "green green")], "doc_id bigint, text string")
    asked = spark.createDataFrame([("a", "fox"), ("a", "fox"), ("a", "blue")], "item_id string, text string")
    assert {(r.item_id, r.doc_id) for r in search_documents(docs, asked).collect()} == {("a", 1), ("a", 2)}
    assert search_documents(docs, asked.limit(0)).count() == 0
    assert search_documents(docs.limit(0), asked).count() == 0


def test_threshold_join_finds_every_pair():
    rng = np.random.default_rng(3)
    anchors, vectors = rng.integers(-50, 50, (20, 30)).astype(float), rng.integers(-50, 50, (300, 30)).astype(float)
    vectors[5], anchors[3] = 0, 0
    scores = anchors @ vectors.T
    for share in (-0.5, 0.0, 0.2, 0.6):
        least = np.sort(scores, axis=1)[:, -20] * share if share > 0 else np.full(20, share * 1000)
        a, v, score = threshold_join(anchors, vectors, least)
        assert set(zip(a.tolist(), v.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(scores >= least[:, None])), strict=True))
        assert (score == scores[a, v]).all()


def negatives_by_scoring_all(rows, anchors, positives, negatives):
    found = set()
    for anchor_id, label, vector in anchors:
        scored = sorted((-int(np.dot(v, vector)), i, other) for i, other, v in rows if i != anchor_id)
        for score, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * score >= 100 * s[0] >= 90 * score][:negatives]
            found |= {(anchor_id, positive_id, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return found


def test_hard_negatives_equal_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 30, (4, 12))
    rows = [(i, f"label {rng.integers(0, 3)}", (centre[rng.integers(0, 4)] + rng.integers(-9, 9, 12)).tolist()) for i in range(900)]
    rows += [(2000 + i, "label 0", rows[0][2]) for i in range(40)] + [(3000, "label 1", [0] * 12), (3001, "alone", rows[0][2])]
    odd = [(4000, None, rows[1][2]), (4001, "label 0", None), (4002, "label 1", [None] * 12), (None, "label 1", rows[1][2]), (4003, "label 1", [7, 7]), (4004, "label 1", [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, label string, vector array<bigint>, score string").repartition(3)
    found = hard_negatives(frame, frame.where("vec_id % 60 = 0 or vec_id > 2990"), positives=3, negatives=4)
    anchors = [r for r in rows if r[0] % 60 == 0 or r[0] > 2990]
    assert {tuple(r) for r in found.collect()} == negatives_by_scoring_all(rows, anchors, 3, 4)
    assert hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, rng.integers(20, 300))) for _ in range(400)]
    halves = [a[: len(a) // 2] + b[len(b) // 2 :] for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]
    odd = [(None, ""), ("", "?!"), ("?!", "?!"), ("only", "ONLY"), ("w1 " * 30_000, "w1")]
    rows = [*zip(texts, halves, strict=True), *odd]
    frame = spark.createDataFrame(rows, "text string, edited string")
    lexicon = fit_lexicon(frame, rarest=0.005, commonest=0.5)
    prints = frame.select(fingerprint("text", lexicon).alias("a"), fingerprint("edited", lexicon).alias("b"))
    found = [tuple(r) for r in prints.select("a", "b", likeness("a", "b"), likeness("a", "a")).collect()]
    near = [r[2] for r in found]
    assert [n == 1 for n in near[-5:]] == [True, False, True, True, True]
    assert all(r[3] == 1 for r in found)
    assert np.mean(near[:400]) > 0.05
    first = F.lit(found[0][0])
    others = prints.select(likeness("a", first)).collect()
    assert np.mean([r[0] for r in others[1:]]) < np.mean(near[:400]) / 3


def test_lexicon_keeps_the_band_of_frequencies(spark):
    docs = spark.createDataFrame([(f"all {'half' if n % 2 else ''} own{n}",) for n in range(100)], "text string")
    lexicon = fit_lexicon(docs, rarest=0.1, commonest=0.6)
    assert np.unpackbits(lexicon).sum() == 1
    assert np.unpackbits(fit_lexicon(docs.limit(0))).sum() == 0
