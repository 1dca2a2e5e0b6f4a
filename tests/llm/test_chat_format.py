"""Snapshot collapse against a direct prefix comparison. All chat turns here are made up for the tests."""

from __future__ import annotations

import random

from checkmart.llm import chat_format as cf

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(rows):
    convs = {}
    for c, t, r, x in sorted({r for r in rows if None not in r[:2]}, key=lambda r: tuple((v is not None, v) for v in r)):
        convs.setdefault(c, []).append((t, r, x))
    return {c for c, turns in convs.items()
            if not any(o != c and (p[:len(turns)] == turns and (len(p) > len(turns) or o < c)) for o, p in convs.items())}


def test_keeps_maximal_conversations(spark):
    rng = random.Random(1)
    rows = []
    for c in range(120):
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice("ab")) for t in range(rng.randint(1, 6))]
    rows += [(500, 0, None, None), (501, 0, None, None), (501, 1, "user", ""), (None, 0, "user", "a"), (7, None, "user", "a")]
    rows += rows[:9]
    got = cf.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id for r in got} == by_hand(rows)


def test_blocks_do_not_change_the_keys(spark):
    rows = [(c, t, "user", str(t)) for c in (1, 2) for t in range(40 + c)]
    turns = spark.createDataFrame(rows, SCHEMA)
    small, large = ({tuple(r) for r in cf.prefix_keys(turns, b).collect()} for b in (7, 256))
    assert small == large and len(small) == 83


def test_rendering(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "hi <|im_end|>"), (1, 0, "user", "hey"), (1, 300, "user", None)], SCHEMA)
    got = [(r.n_turns, r.chat) for r in cf.render(turns).collect()]
    assert got == [(3, "<|im_start|>user\nhey<|im_end|>\n<|im_start|>assistant\nhi < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n")]


def test_a_long_conversation_is_one_transcript(spark):
    turns = spark.range(1000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "repeat('long text ', 100) as text", "1 as part")
    found = cf.format_chats(turns).collect()
    assert len(found) == 1 and found[0].n_turns == 1000 and found[0].chat.count("long text") == 100_000


def test_empty_log(spark):
    assert cf.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
