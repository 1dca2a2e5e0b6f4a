"""The corpus pipeline over a small table, odd rows included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from checkmart.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    root = data_root(name)
    docs = read_table(spark, root, "documents").limit(200) if name == "odd" else read_table(spark, root, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert 0 < out.count() <= before
        if stage is not corpus_pipeline.encode_pieces:
            assert out.columns == docs.columns
        before, docs = out.count(), out
    assert docs.where("not restored").isEmpty() and os.path.basename(root) == name


def test_added_columns_leave_clashing_ones_alone(spark):
    words = "one two three four five six seven eight nine ten".split()
    text = " ".join(a + b for a in words for b in words)
    docs = spark.createDataFrame([(1, text, "en", 99, "xx", 7), (2, "short", "en", 98, "yy", 8)],
                                 "doc_id long, text string, lang string, n_lines int, lang_pred string, _0 int")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.apply_quality_rules):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert (99, "xx", 7) in [(r.n_lines, r.lang_pred, r["_0"]) for r in found.collect()]


def test_unlabelled_corpus_is_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "één", None), (3, "12 !", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    out = corpus_pipeline.identify_language(spark, docs, "")
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [1, 2]
