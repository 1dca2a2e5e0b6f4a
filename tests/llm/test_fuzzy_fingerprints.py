"""Fingerprints and groups against direct comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from checkmart.llm import fuzzy_fingerprints as ff


def test_golay_code_covers_every_word():
    words = np.arange(1 << 23)
    nearest = words ^ ff.ERRORS[ff._remainders(words)]
    assert len(np.unique(nearest)) == 4096 and np.bitwise_count(words ^ nearest).max() == 3


def test_fingerprint():
    def by_hand(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    for text in ("", "  ", "One", "one two", "A b\x0bC d é\xa0É", "x y z " * 50, "the quick brown fox jumps over it"):
        assert ff.fingerprint(text) == by_hand(text)


def expected(fps):
    root = {f: f for f in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    fps = sorted(fps)
    for i, a in enumerate(fps):
        for b in fps[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    groups = {}
    for f in fps:
        groups.setdefault(find(f), set()).add(f)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("most_per_key", [64, 2, 0])
def test_groups_equal_all_pairs(spark, most_per_key):
    rng = random.Random(most_per_key)
    fps = {0, 1, (1 << 63) | 1}
    for _ in range(60):
        f = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            fps.add(f)
            for _ in range(rng.randint(1, 3)):
                f ^= 1 << rng.randrange(64)
    signed = [int(np.uint64(f).astype(np.int64)) for f in fps]
    roots = ff.components(ff.links(spark.createDataFrame([(f,) for f in signed], "fp long"), most_per_key))
    groups = {}
    for r in roots.collect():
        if r.node in set(signed):
            groups.setdefault(r.root, set()).add(r.node)
    assert {frozenset(g) for g in groups.values()} == expected(signed)


def test_documents(spark):
    text = " ".join(f"w{i % 97}x{i % 13}" for i in range(900))
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (None, text), (7, "something else here"), (8, None), (2, ""), (None, "alone it stands")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fp int")
    got = {(r.doc_id, r.component_id) for r in ff.near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (None, 3), (7, 7), (8, 2), (2, 2), (None, None)}
    kept = ff.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, text + " end"), (7, "something else here"), (2, ""), (None, "alone it stands")}
    assert ff.near_duplicates(docs.limit(0)).count() == 0
