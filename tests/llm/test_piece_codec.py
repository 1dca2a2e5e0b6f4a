"""The streaming search against the SentencePiece library and against trying every segmentation."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece

from checkmart.llm import piece_codec as pc


def test_bpe_ids_equal_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    codec, library, rng = pc.PieceCodec.load(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    parts = ["a", "en", "t", " ", "   ", "the", "\n", "é", "日本", "😀", ".", "ing", "1", "A", "\t", "qz"]
    texts = ["", " ", "a" * 5000, "the" * 3000, " " * 999, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000))]
    for t in texts:
        ids = np.frombuffer(codec.encode(t), "<i4").tolist()
        assert ids == library.encode(t), t
        assert codec.decode(ids) == t == library.decode(ids)


def test_unigram_path_is_best_of_all():
    """Pieces and scores are made up for the test."""
    rng = random.Random(5)
    names = ["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bb"]
    scores = {p: -rng.random() * 5 for p in names}
    codec = pc.PieceCodec({p: i for i, p in enumerate(names)}, scores, list(range(20, 276)), unigram=True)

    def best(text):
        if not text:
            return 0.0
        return max(scores[text[:k]] + best(text[k:]) for k in range(1, 4) if text[:k] in scores)

    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 14)))
        runs = [i for run in codec.segments(text) for i in run]
        assert "".join(names[i] for i in runs) == text
        assert abs(sum(scores[names[i]] for i in runs) - best(text)) < 1e-9


def test_ids_are_given_out_before_the_end(tokenizer_dir):
    codec = pc.PieceCodec.load(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    runs = list(codec.segments("interesting" * 2000))
    assert len(runs) > 100 and max(map(len, runs)) < 100


def test_documents(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, None, 7), (1, "a b", 7), (None, "▁x", 8)], "doc_id long, text string, n_pieces long")
    rows = pc.encode_texts(docs, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    assert [(r.doc_id, r.n_pieces, r.restored) for r in rows] == [(1, 0, True), (1, 2, True), (None, rows[2].n_pieces, False)]
    assert pc.encode_texts(docs.limit(0), os.path.join(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
