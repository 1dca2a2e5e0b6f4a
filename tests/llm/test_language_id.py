"""The field's probabilities against summing over all labellings, and accuracy on text it has not seen."""

from __future__ import annotations

import itertools
import random

import numpy as np

from checkmart.llm import language_id as li

WORDS = {"xx": ["kalo", "mirka", "tolka", "ske"], "yy": ["ouin", "beau", "leux", "queau"]}  # made-up languages


def passage(rng, lang, n):
    return ["".join(rng.choices(WORDS[lang], k=rng.randint(1, 2))) + rng.choice(["", "", ",", "."]) for _ in range(n)]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    got, start = li.forward_backward(scores, lengths, moves), 0
    for n in lengths:
        want = np.zeros((n, 2))
        for path in itertools.product(range(2), repeat=int(n)):
            w = np.exp(sum(scores[start + t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            want[range(n), path] += w
        assert np.allclose(got[start:start + n], want / want.sum(axis=1, keepdims=True))
        start += n


def test_expected_moves_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, moves, want, total = rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)), np.zeros((3, 3)), 0.0
    for path in itertools.product(range(3), repeat=4):
        w = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += w
        for a, b in zip(path, path[1:]):
            want[a, b] += w
    assert np.allclose(li.chances(scores, np.array([4]), moves, np.array([1, 2, 3]))[1], want / total)


def test_documents_and_switching_text(spark):
    rng = random.Random(3)
    rows = [(" ".join(passage(rng, lang, 60)), lang) for lang in ("xx", "yy") for _ in range(40)]
    model = li.train(spark.createDataFrame([*rows, (None, "xx"), ("12 34", "yy"), ("kalo", None)], "text string, lang string"))
    new = [" ".join(passage(rng, lang, 30)) for lang in ("xx", "yy") for _ in range(10)]
    mixed = " ".join(passage(rng, "xx", 12) + passage(rng, "yy", 9))
    docs = spark.createDataFrame([(i, t, "odd") for i, t in enumerate([*new, mixed, None, "", "12 !", "kalo " * 30000])], "doc_id long, text string, lang_pred string")
    rows = li.label_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:20]] == ["xx"] * 10 + ["yy"] * 10
    assert [tuple(s) for s in rows[20].lang_spans] == [("xx", 12), ("yy", 9)]
    assert [(r.lang_pred, r.lang_score) for r in rows[21:24]] == [("und", 0.0)] * 3
    assert rows[24].lang_pred == "xx" and all(0 <= r.lang_score <= 1 for r in rows)


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(" ".join(passage(rng, lang, 20)), lang) for lang in ("xx", "yy") for _ in range(50)]
    learned = []
    monkeypatch.setattr(li, "fit", learned.append)
    for copies in (0, 300):
        li.train(spark.createDataFrame(rows + rows[:1] * copies + rows[-1:] * copies, "text string, lang string"), 20)
    assert learned[0] == learned[1] and 20 < len(learned[0]) < 60


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a text", None)], "text string, lang string")
    assert li.label_languages(docs, li.train(docs)).first().lang_pred == "und"
    assert li.label_languages(docs.limit(0), None).count() == 0
