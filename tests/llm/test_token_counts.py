"""Chunked encoding equals the library's, and the cache spares texts it already holds."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
import tokenizers

from checkmart.llm import token_counts as tc
from checkmart.llm.chunk_encoder import ChunkEncoder

TEXTS = ["", " ", "a", "It's, well, 12 o'clock.,! (ok).", "ABC abc\tÀÉ́ é\n\nx\x00y \x00 z", "<|endoftext|> x <|ENDOFTEXT|>",
         "ı İ ΑΣ ς straße", "a\xa0b\x1cc d", "lonnnng" * 3000, "the, the. The; the" * 50, "日本語 text 😀😀"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_library(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    library = tokenizers.Tokenizer.from_file(path)
    got = [np.frombuffer(b, "<u4").tolist() for b in ChunkEncoder(path).encode(TEXTS)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_a_tokenizer_that_drops_control_characters(tmp_path):
    path = str(tmp_path / "words.json")
    library = tokenizers.Tokenizer(tokenizers.models.WordLevel({"a": 0, "b": 1, "?": 2}, unk_token="?"))
    library.normalizer, library.pre_tokenizer = tokenizers.normalizers.BertNormalizer(), tokenizers.pre_tokenizers.BertPreTokenizer()
    library.save(path)
    got = [np.frombuffer(b, "<u4").tolist() for b in ChunkEncoder(path).encode(TEXTS)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_and_cache(spark, tokenizer_dir, tmp_path, name, monkeypatch):
    path, cache = os.path.join(tokenizer_dir, name), str(tmp_path / "cache")
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        library = tokenizers.Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    rows = [(i, t, i) for i, t in enumerate([None, *TEXTS, *TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long")
    want = {i: (len((t or "").encode()), count(t or "")) for i, t, _ in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in tc.with_token_counts(docs, path, cache).collect()} == want
    stored = spark.read.parquet(cache).count()
    assert stored == len(set(TEXTS))
    more = docs.union(spark.createDataFrame([(99, "a new text", 0)], docs.schema))
    assert tc.with_token_counts(more, path, cache).count() == len(rows) + 1
    assert spark.read.parquet(cache).count() == stored + 1


def test_empty_table(spark, tokenizer_dir, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tc.with_token_counts(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), str(tmp_path / "c")).count() == 0
