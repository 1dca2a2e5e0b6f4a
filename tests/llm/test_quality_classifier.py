"""Good documents score above bad ones the model has never been told about."""

from __future__ import annotations

import random

from checkmart.llm import quality_classifier as qc


def text(rng, good):
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(40, 120))]
    return " ".join(w if good else w.upper() + "!!" for w in words)


def test_learns_without_bad_labels(spark):
    rng = random.Random(1)
    good = spark.createDataFrame([(text(rng, True),) for _ in range(150)], "text string")
    mixed = spark.createDataFrame([(text(rng, k % 5 > 0),) for k in range(400)] + [(None,), ("",)], "text string")
    model = qc.train(good, mixed, prior=0.8)
    rows = [(k, text(rng, k % 2 == 0), 1.0) for k in range(100)] + [(100, None, 1.0), (101, "", 1.0), (102, "x " * 50000, 1.0)]
    scores = {r.doc_id: r.score for r in qc.with_scores(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()}
    assert len(scores) == 103 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[k] for k in range(0, 100, 2)) > max(scores[k] for k in range(1, 100, 2))


def test_prior_and_empty_tables(spark):
    labels = spark.createDataFrame([(1,), (1,), (1,), (0,), (None,)], "quality int")
    assert qc.class_prior(labels) == 4 / 6 and qc.class_prior(labels.limit(0)) == 0.5
    none = spark.createDataFrame([], "text string")
    assert qc.with_scores(none, qc.train(none, none, 0.5)).count() == 0


def test_copies_of_a_text_count_once(spark):
    rng = random.Random(2)
    good, mixed = [text(rng, True) for _ in range(60)], [text(rng, k % 5 > 0) for k in range(90)]
    once, copied = (qc.train(*(spark.createDataFrame([(t,) for t in ts + ts[:1] * n], "text string") for ts in (good, mixed)), prior=0.8, sample=40)
                    for n in (0, 400))
    assert (once.weights == copied.weights).all() and once.weights.any()


def test_prior_counts_texts(spark):
    docs = spark.createDataFrame([*((k, "copied") for k in range(8)), (8, "a"), (9, "b"), (10, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, 1) for k in range(8)), (8, 0), (8, 0), (9, None), (11, 1)], "doc_id long, quality int")
    assert qc.class_prior(qc.text_labels(docs, labels)) == 2 / 4
