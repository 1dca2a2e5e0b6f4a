"""Index searches against a scan of every text."""

from __future__ import annotations

import itertools
import random
import re

from checkmart.llm import phrase_index as pi


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        w = plain_words(passage)
        for k in range(max(1, len(w) - size + 1)) if w else ():
            window = w[k:k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_scan(spark, monkeypatch):
    rng = random.Random(2)

    def text(n):
        return "".join(rng.choice(["the", "a", "É", "x9", "Of", "ünd"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.randint(1, 9))) for i in range(30)] + [(30, ""), (31, None), (None, "the a"), (32, "a"), (33, "zebra the")]
    rows = [(i, text(rng.randint(0, 60)), "x") for i in range(150)] + [(200, None, "x"), (201, "", "x"), (None, "a the", "x")]
    rows += rows[:3]
    want = [(i, *by_hand(t, [x for x in items if None not in x], 4)) for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block, terms in ((200_000, 1000), (7, 3)):  # one block; many blocks and an index of all words
        monkeypatch.setattr(pi, "PHRASES_PER_BLOCK", block)
        monkeypatch.setattr(pi, "MOST_TERMS", terms)
        got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in pi.contamination(docs, benchmark, 4).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, 1, "red big fox"), (2, 2, "red fox"), (3, 3, "fox red"), (4, 4, "red one two fox")], "doc_id long, row long, text string")
    index = pi.build_index(docs)
    found = {s: {r.row for r in pi.search(index, [("i", [b"red", b"fox"])], slop=s).collect()} for s in (0, 1, 2)}
    assert found == {0: {2}, 1: {1, 2}, 2: {1, 2, 4}}


def near(words, phrase, slop):
    """Whether the phrase occurs in order, each term up to ``slop`` words later than its place after the first."""
    return any(all(words[p] == t for p, t in zip(places, phrase))
               for s in range(len(words))
               for places in itertools.product([s], *(range(s + k, min(s + k + slop + 1, len(words))) for k in range(1, len(phrase))))
               if all(a < b for a, b in zip(places, places[1:])))


def test_proximity_equals_scan(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 7))) for _ in range(80)]
    phrases = ["a a", "a b", "b a c", "d", "a b a", "c c c"]
    index = pi.build_index(spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, row long, text string"))
    for slop in (0, 1, 2):
        found = {(r.row, r["item"]) for r in pi.search(index, [(p, p.encode().split()) for p in phrases], slop).collect()}
        assert found == {(i, p) for i, t in enumerate(texts) for p in phrases if near(t.split(), p.split(), slop)}


def test_short_items_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "it is the first of the two"), (2, "so a b c d e f g h it is"), (3, "a b c d e f g")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "The"), (2, "it is"), (3, "a b c d e f g"), (4, "a b c d e f g h")], "item_id long, text string")
    assert [r.doc_id for r in pi.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 3]
    assert pi.contamination(docs, benchmark).where("n_hit > 0").count() == 3


def test_drop_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "two three four"), (None, "one two"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "One, TWO")], "item_id long, text string")
    assert [r.doc_id for r in pi.drop_contaminated(docs, benchmark, 2).orderBy("doc_id").collect()] == [2, 3]
    assert pi.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert pi.contamination(docs.limit(0), benchmark).count() == 0
