"""Token counts with a stored cache, so a text is encoded once for each tokenizer version.

The cache is a Parquet table of (tokenizer, digest, n_tokens). ``tokenizer`` is the digest
of the tokenizer file and ``digest`` that of the text as the tokenizer gets it. A run joins
the documents to the cache, encodes each distinct text it lacks, and appends the counts.

A null text counts as an empty one. Two runs that append the same text at the same
time store it twice; readers count it once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.llm.chunk_encoder import grouped, worker_encoder
from checkmart.llm.shared import shared_folder, stored
from checkmart.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(path: str):
    """A ``mapInArrow`` function from (digest, text) to (digest, n_tokens) by the tokenizer file at ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)

            def lengths(texts):
                return [len(ids) for group in grouped(texts) for ids in model.encode(group, num_threads=1)]
        else:
            encoder = worker_encoder(path)

            def lengths(texts):
                return [len(ids) // 4 for ids in encoder.encode(texts)]
        for batch in batches:
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array(lengths(batch["text"].to_pylist()), pa.int64())})
    return run


def read_cache(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) that the cache folder holds for one tokenizer version; none if it is new."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == tokenizer).select("digest", "n_tokens")


def with_token_counts(docs: DataFrame, path: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``n_bytes`` and ``n_tokens``; new counts are appended to ``cache``."""
    spark = docs.sparkSession
    with open(path, "rb") as f:
        tokenizer = hashlib.sha256(f.read()).hexdigest()
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({text: body, "_digest": F.unhex(F.sha2(body.cast("binary"), 256))})
    known = read_cache(spark, cache, tokenizer).select("digest").distinct()
    missing = (keyed.select(F.col("_digest").alias("digest"), F.col(text).alias("text"))
               .dropDuplicates(["digest"]).join(known, "digest", "left_anti"))
    (missing.mapInArrow(count_tokens(path), "digest binary, n_tokens long")
     .select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    counts = read_cache(spark, cache, tokenizer).groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))
    sized = keyed.withColumn("n_bytes", F.octet_length(text).cast("long")).drop(text)
    # Joined from a stored table, a digest that very many documents share can be split over tasks.
    return sized.join(stored(counts, "counts-by-digest"), "_digest").drop("_digest")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` defaults to word_bpe_49k.json in $TOKENIZER_DIR, ``cache`` to a new shared folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer, cache or shared_folder(spark, "token-counts")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
