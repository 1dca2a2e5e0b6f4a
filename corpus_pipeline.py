"""The training corpus pipeline: five stages from raw documents to token ids.

Each stage takes all documents that the one before it kept and is written as Parquet,
so a failed run can resume from the last stage. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.llm import fuzzy_fingerprints, language_id, phrase_index, piece_codec, quality_rules
from checkmart.llm.shared import stored
from checkmart.sources.tables import read_table

#: A document whose best language covers less of it is a mix of scraps. Two even halves pass.
LEAST_LANGUAGE_SHARE = 0.35


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, with their own columns as they were, whatever columns it adds to decide."""
    others = {c: f"_{k}" for k, c in enumerate(docs.columns) if c != "text"}
    kept = judge(docs.toDF(*[others.get(c, c) for c in docs.columns]))
    return kept.select([F.col(others.get(c, c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; without labels, all that have a letter."""
    model = language_id.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = f"lang_pred <> 'und' and lang_score >= {LEAST_LANGUAGE_SHARE}"
    return _keep(docs, lambda d: language_id.label_languages(d, model).where(known))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the newest quality policy."""
    return _keep(docs, lambda d: quality_rules.ledger(d).where(quality_rules.keeps("v2")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return fuzzy_fingerprints.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item; items of under eight words are no passage."""
    return phrase_index.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by the ids of their pieces."""
    return piece_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
