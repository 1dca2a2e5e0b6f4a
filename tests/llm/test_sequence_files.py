"""Round trip through the sequence files, against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import tokenizers

from checkmart.llm import sequence_files as sf

TEXTS = [None, "", "a b c", "word " * 700, "x", "x", "Hello, world!", "long " * 9000]


def test_round_trip(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in reversed(list(enumerate(TEXTS * 3)))], "doc_id long, text string, start string")
    files = sf.write_sequences(docs, path, f"file://{tmp_path}/out", end_id=2, length=16)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in sf.read_documents(files).collect()}
    start, want = 0, {}
    for i, t in enumerate(TEXTS * 3):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_random_access(tmp_path):
    uri = f"file://{tmp_path}/a.arrow"
    writer = sf.SequenceWriter(uri, length=8)
    ids = np.arange(8 * 600 + 3, dtype=np.uint32)
    writer.add(1, ids[:4500])
    writer.add(None, ids[4500:])
    writer.close()
    file = sf.SequenceFile(uri)
    for n in (0, 255, 256, 599):
        assert file.sequence(n)[0].tolist() == list(range(8 * n, 8 * n + 8)) and (file.sequence(n)[1] == 255).all()
    assert np.unpackbits(file.sequence(600)[1]).tolist() == [1, 1, 1, 0, 0, 0, 0, 0]
    assert not file.sequence(3)[0].flags.owndata
    assert [(d, s, len(x)) for d, s, x in file.documents()] == [(1, 0, 4500), (None, 4500, 303)]


def test_null_ids_and_empty_table(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    rows = sf.read_documents(sf.write_sequences(docs, path, f"file://{tmp_path}/n", end_id=2)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2, 2]
    assert sf.read_documents(sf.write_sequences(docs.limit(0), path, f"file://{tmp_path}/e", end_id=2)).count() == 0
