"""The quality ledger against plain Python counting, and the policies built on it."""

from __future__ import annotations

import random
import re

from checkmart.llm import quality_rules as qr


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def texts():
    rng = random.Random(4)
    out = [None, "", " \t\n", "a", "a b", "a a a a", "x y z x y z", "één <b>twee</b>\r\n drie\n\n", "same\nsame\n same\nsame",
           "w " * 4000, "😀 # 😀\v#\f#"]
    return out + [" ".join(rng.choice("abcdé#\n") for _ in range(rng.randint(1, 80))) for _ in range(60)]


def test_measurements_equal_plain_counting(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n long")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in qr.ledger(docs).collect()}
    assert got == {i: by_hand(t) for i, t in rows}


def test_windows_with_nearly_equal_hashes_are_no_repeats(spark):
    # Invented words: the hashes of the first and the last three differ in the lowest three bits only.
    docs = spark.createDataFrame([("sunlight mountain evenings vigrtmue zzaqqtzx 6J4Vl7DF",)], "text string")
    assert qr.measure(docs).first().n_repeat_words == 0


def test_policies_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, clean), (2, "short"), (3, clean + " #" * 30), (4, "a b c " * 40), (5, None)],
                                 "doc_id long, text string")
    rows = qr.ledger(docs)
    kept = {p: {r.doc_id for r in rows.where(qr.keeps(p)).collect()} for p in qr.POLICIES}
    assert kept == {"base": {1, 3}, "v1": {1}, "v2": {1}}
    cost = {r.rule: (r.n_failed, r.n_only_this_rule) for r in qr.ablation(rows, "v1").collect()}
    assert cost["symbols"] == (1, 1)
    assert cost["few_words"] == (2, 2)


def test_empty_table(spark):
    assert qr.ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
