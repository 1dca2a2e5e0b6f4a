"""Near-duplicate documents by SimHash fingerprints and a Golay code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's
three-word shingles. Two documents are linked when their fingerprints differ in at most
two bits, and linked documents form groups.

To find such pairs, a fingerprint is cut into two segments of 23 bits (A, B) and a rest of
18 (C). The binary Golay code places every 23-bit word within three bits of exactly one of
its 4,096 codewords, so a segment with one changed bit decodes to a codeword among the few
that its neighbours decode to. With at most two changed bits, one of these keys is shared:

* C unchanged, and A or B changed in at most one bit: C with the codeword of A, or of B;
* C changed, so A or B unchanged and the other changed in at most one bit: the unchanged
  segment with the other one's codeword.

Pairs that share a key are then verified on all 64 bits. Where a key gathers more than
``MOST_PER_KEY`` different fingerprints, its members are linked another exact way instead:
each names the 65 fingerprints within one bit of itself, and two fingerprints name a
common one just when they differ in at most two bits.

Equal fingerprints are one node throughout, so copies cost nothing. A null text, like any
text without words, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.llm.shared import row_key, stored
from checkmart.sources.tables import read_table

SHINGLE = 3
SEED = 42
MOST_PER_KEY = 64
#: Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space divides
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:], strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", size: int = SHINGLE) -> DataFrame:
    """``docs`` with ``text`` replaced by its fingerprint ``fp``, as a signed long."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t or "", size) for t in batch], dtype="uint64").astype("int64")

    run.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("fp", F.pandas_udf(run, "long")(text)).drop(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << bit - 11), words)
    return words


def _error_patterns() -> np.ndarray:
    """The one pattern of at most three changed bits for each remainder of the code's polynomial."""
    bits = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(bits[:, None, None] | bits[None, :, None] | bits[None, None, :])
    table = np.zeros(2048, np.int64)
    table[_remainders(errors)] = errors
    return table


ERRORS = _error_patterns()


def codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[_remainders(words)]) >> 11


def keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: (n, 4) own ones, and (n, 4, 24) those their one-bit neighbours may have."""
    fps = fps.astype(np.uint64)
    a, b, c = ((fps >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in ((0, 23), (23, 23), (46, 18)))
    flips = np.concatenate([[0], 1 << np.arange(23)])
    near_a, near_b = codeword(a[:, None] ^ flips), codeword(b[:, None] ^ flips)
    exact = [c, c, a, b]
    near = np.stack([e[:, None] << 14 | n << 2 | k for k, (e, n) in enumerate(zip(exact, (near_a, near_b, near_b, near_a), strict=True))], axis=1)
    return near[:, :, 0], near


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fp, own) for each key of each fingerprint; ``own`` marks the keys of its own codewords."""
    for batch in batches:
        for k in range(0, batch.num_rows, 4096):
            fps = batch["fp"].to_numpy()[k:k + 4096]
            own, near = keys(fps)
            near = np.sort(near.reshape(len(fps), -1), axis=1)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            row, _ = np.nonzero(new)
            found = near[new]
            yield pa.record_batch({"key": found, "fp": fps[row], "own": (found[:, None] == own[row]).any(axis=1)})


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(fps: DataFrame, most_per_key: int = MOST_PER_KEY) -> DataFrame:
    """(a, b) edges that connect the same distinct ``fp`` as links at up to two bits do."""
    rows = stored(fps.mapInArrow(_key_rows, "key long, fp long, own boolean"), "fingerprint-keys")
    crowded = stored(rows.groupBy("key").count().where(F.col("count") > most_per_key).select("key"), "crowded-keys")
    small = rows.join(crowded, "key", "left_anti")
    pairs = (small.where("own").select("key", F.col("fp").alias("a"))
             .join(small.select("key", F.col("fp").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (_differing_bits("a", "b") <= 2)).select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)])
    between = rows.join(crowded, "key", "left_semi").select("fp").distinct().select(
        F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("fp")))).alias("middle"), "fp")
    first = between.groupBy("middle").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("members"))  # 65 at most
    stars = first.select("a", F.explode("members").alias("b")).where("a < b")
    return pairs.union(stars).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node connected to each node that has an edge.

    Each round, a node takes the least root among its neighbours' and then that root's own
    root, so long chains shrink by jumps. Rounds end when no root changes.
    """
    edges = stored(edges.union(edges.select("b", "a")), "links")
    roots = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = edges.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = stored(roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next")), "roots")
        jump = lower.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        new = stored(lower.join(jump, "next").select("node", F.col("beyond").alias("root"), (F.col("beyond") != F.col("root")).alias("moved")), "roots")
        roots = new.select("node", "root")
        if new.where("moved").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, row, fp, component_id, first_row) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in the row's group, null where all are null.
    ``row`` is a key of (doc_id, text), and ``first_row`` that of the group's first document.
    """
    marked = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    rows = stored(with_fingerprints(marked, size=size), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    nodes = stored(rows.groupBy("fp").agg(first), "distinct-fingerprints")
    roots = components(links(nodes.select("fp")))
    grouped = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = stored(grouped.select("fp", "root", "first"), "grouped-fingerprints")
    firsts = stored(groups.groupBy("root").agg(F.min("first").alias("first")), "first-documents")
    found = stored(groups.select("fp", "root").join(firsts, "root").select(
        "fp", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row")), "near-duplicates")
    return rows.join(found, "fp")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` with the first document of every near-duplicate group, by doc_id; repeated rows count as one."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    first = near_duplicates(docs.select("doc_id", "text"), size).where("row = first_row").select(F.col("row").alias("_row"), name.alias("_id")).distinct()
    rows = docs.withColumns({"_row": row_key("doc_id", "text"), "_id": name})
    keys = ["_row", "_id"]  # the join and the removal of repeated rows share them, so texts move once
    return rows.join(stored(first, "kept-documents"), keys, "left_semi").dropDuplicates(keys).drop(*keys)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id that it is linked to."""
    rows = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
