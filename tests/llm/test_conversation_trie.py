"""The prefix tree against a plain one built turn by turn. All chat turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from checkmart.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not any(o[:-1] == n for o in members if o) for n in below)
        ended = ",".join(map(str, sorted(c for c in ids if len(talks[c]) == len(node))))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(o[:-1] == node for o in members if o), leaves, saved, hashlib.sha256(ended.encode()).hexdigest()))
    return out


def tree_of(spark, talks):
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return ct.conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long"))


@pytest.mark.parametrize("slice_size", [1, 7, 100_000])
def test_equals_a_plain_tree_whatever_the_slices(spark, monkeypatch, slice_size):
    monkeypatch.setattr(ct, "SLICE_SIZE", slice_size)
    rng = random.Random(slice_size)
    said = [("user", "hi there"), ("assistant", "a  b\tc"), ("user", ""), ("", "ü 漢字 x")]
    talks = {c: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))] for c in range(120)}
    talks |= {c: [said[0], said[1]] for c in range(200, 240)}  # many copies
    talks[300] = [said[0]] * 60
    found = [tuple(r) for r in tree_of(spark, talks).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(talks)


def test_nulls_count_as_empty_and_null_turns_come_first(spark):
    rows = [(1, 5, "user", None), (1, None, None, "first"), (2, 0, "", "first"), (2, 1, "user", "")]
    found = ct.conversation_trie(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_leaves) for r in found] == [(0, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_an_empty_log_has_no_nodes_and_other_columns_are_ignored(spark):
    none = spark.createDataFrame([], SCHEMA + ", depth string, node int")
    assert ct.conversation_trie(none).count() == 0
    one = spark.createDataFrame([(7, 0, "user", "x " * 300_000, "a", 1)], SCHEMA + ", depth string, node int")
    assert {(r.depth, r.conv_id, r.saved_tokens) for r in ct.conversation_trie(one).collect()} == {(0, 7, 0), (1, 7, 0)}
