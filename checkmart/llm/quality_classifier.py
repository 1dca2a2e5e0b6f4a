"""A quality score learned from trusted good documents and unlabelled text.

Known bad documents are rare and one-sided, so none are used. The unlabelled documents are
a mix of good and bad ones in which good ones have an estimated share, the class prior.
The training loss of calling unlabelled text bad, less the part that its good share
explains, estimates the loss on bad documents; where the estimate falls below zero the
model has begun to fit noise, and the step goes the other way (non-negative risk).

A document's features are how often each pair of neighbouring character kinds occurs in
its whole text, with a few repetition rates. A null or empty text is scored like any other.
The model learns from each text once, however many documents repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.llm.shared import held_out
from checkmart.sources.tables import read_table

#: The model is fitted on about this many different trusted texts and as many unlabelled ones.
SAMPLE = 3_000
#: Kinds of bytes: each group is one kind; digits, letters and all others follow.
KINDS = [b"\n", b" \t\r", b"aeiou", b".,;:", b"!?", b"#", b"*", b"$%&", b"|<>", b"-_/\\'\"()[]{}"]
_KIND = np.full(256, len(KINDS) + 3, np.uint8)
_KIND[[c for c in range(256) if chr(c).isdigit() and c < 128]] = len(KINDS)
_KIND[97:123] = len(KINDS) + 1
_KIND[65:91] = len(KINDS) + 2
for _k, _group in enumerate(KINDS):
    _KIND[list(_group)] = _k
N_KINDS = len(KINDS) + 4
N_FEATURES = N_KINDS ** 2 + 4


def features(text: str | None) -> np.ndarray:
    """Rates of character-kind pairs, then length, distinct words, distinct lines and word length."""
    data = (text or "").encode()
    out = np.zeros(N_FEATURES, np.float32)
    kinds = _KIND[np.frombuffer(data, np.uint8)]
    if len(kinds) > 1:
        out[:N_KINDS ** 2] = np.sqrt(np.bincount(kinds[:-1].astype(np.uint16) * N_KINDS + kinds[1:], minlength=N_KINDS ** 2) / (len(kinds) - 1))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    out[-4:] = np.log1p(len(words)) / 10, len(set(words)) / n, len(set(lines)) / len(lines), min(2.0, len(data) / n / 10)
    return out


class QualityModel:
    """Logistic model over features and random combinations of them."""

    def __init__(self, width: int = 64, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.first = rng.normal(0, 1, (N_FEATURES, width)).astype(np.float32)
        self.shift = rng.normal(0, 0.5, width).astype(np.float32)
        self.weights = np.zeros(N_FEATURES + width + 1)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.tanh(x @ self.first + self.shift), np.ones((len(x), 1), np.float32)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a document is a good one."""
        return 1 / (1 + np.exp(-np.clip(self._inputs(x) @ self.weights, -30, 30)))

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1000, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
        """Minimise the non-negative risk with the given share of good documents among the unlabelled."""
        good, unlabelled = (self._inputs(x).astype(np.float64) for x in (good, unlabelled))
        mean, past = np.zeros_like(self.weights), np.full_like(self.weights, 1e-8)
        for t in range(1, rounds + 1):
            p, u = (1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))) for x in (good, unlabelled))
            bad_risk = -np.log1p(-u + 1e-9).mean() + prior * np.log1p(-p + 1e-9).mean()
            as_bad = unlabelled.T @ u / len(u) - prior * (good.T @ p) / len(p)
            step = as_bad - prior * (good.T @ (1 - p)) / len(p) if bad_risk >= 0 else -as_bad
            step += decay * self.weights
            mean, past = 0.9 * mean + 0.1 * step, 0.999 * past + 0.001 * step ** 2
            self.weights -= rate * (mean / (1 - 0.9 ** t)) / np.sqrt(past / (1 - 0.999 ** t) + 1e-12)
        return self


def _vectors(docs: DataFrame) -> np.ndarray:
    """Feature vectors of a bounded sample, worked out where the texts are."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts])

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    rows = docs.select(F.pandas_udf(run, "binary")("text").alias("x")).collect()
    return np.frombuffer(b"".join(sorted(bytes(r.x) for r in rows)), np.float32).reshape(-1, N_FEATURES)


def train(good: DataFrame, unlabelled: DataFrame, prior: float, sample: int = SAMPLE) -> QualityModel:
    """Fit on samples of (text) tables of trusted good and of unlabelled documents.

    About ``sample`` different texts are drawn from each, and copies of a text count once;
    ``prior`` is the share of good ones among the different unlabelled texts. A table may
    bring the hashes of its texts as ``key``.
    """
    def drawn(docs: DataFrame) -> DataFrame:
        docs = docs if "key" in docs.columns else docs.withColumn("key", F.xxhash64("text"))
        share = min(1.0, sample / max(1, docs.select("key").distinct().count()))
        return docs.where(F.pmod("key", F.lit(1 << 30)) < int(share * (1 << 30))).select("text").distinct()

    x, u = _vectors(drawn(good)), _vectors(drawn(unlabelled))
    model = QualityModel()
    return model.fit(x, u, prior) if len(x) and len(u) else model


def text_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(quality) of each different labelled text: the mean over the documents that hold it."""
    marks = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return docs.select("doc_id", F.xxhash64("text").alias("key")).join(marks, "doc_id").groupBy("key").agg(F.avg("quality").alias("quality"))


def class_prior(labels: DataFrame) -> float:
    """Estimated share of good texts, from a labelled sample; kept off 0 and 1."""
    n, good = labels.agg(F.count("quality"), F.sum("quality")).first()
    return ((good or 0) + 1) / (n + 2)


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by its ``score``."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype="float64")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("score", F.pandas_udf(run, "double")("text")).drop("text")


def score_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from four fifths of them."""
    docs, labels = (read_table(spark, root, t).where(~held_out("doc_id")) for t in ("documents", "labels"))
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    # Hashed before an inner join, which Spark does not move below the hashing: texts that are only counted stay unshuffled.
    good = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(trusted, "doc_id")
    model = train(good.select("key", "text"), docs.select("text"), class_prior(text_labels(docs, labels)))
    return with_scores(read_table(spark, root, "documents").select("doc_id", held_out("doc_id").alias("held_out"), "text"), model).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
