"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and
one failure bit per rule, so a new policy (a named set of rules) or the effect of
leaving a rule out is bitwise arithmetic on the ledger and never reads a text again.

Words are runs of characters other than the space and the control characters tab
to carriage return. A null or empty text has no words and fails ``few_words``;
very long texts are measured whole. Other input columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.sources.tables import read_table

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Failure bit k belongs to the k-th rule. Append new rules; never reorder them.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}

#: Each policy rejects a document that fails any of its rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length"),
    "v2": tuple(RULES),
}


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Each window becomes its 64-bit hash and the place where it starts. Sorted, equal
    windows stand side by side; the starts of the repeated ones then cover three words
    each, less what the next one covers.
    """
    windows = F.transform(F.slice(words, 3, F.size(words)), lambda third, i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), third).alias("hash"), i.alias("at")))

    def starts(w: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(0), F.size(w) - 2), lambda k: F.get(w, k)["hash"] == F.get(w, k + 1)["hash"])
        both = F.transform(pairs, lambda k: F.array(F.get(w, k)["at"], F.get(w, k + 1)["at"]))
        return F.when(F.size(w) > 1, F.sort_array(F.array_distinct(F.flatten(both)))).otherwise(F.array().cast("array<int>"))

    def covered(s: Column) -> Column:
        steps = F.transform(s, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return bound(bound(F.sort_array(windows), starts), covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurement columns, all long, to ``docs``."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, GAP), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    marks = F.regexp_replace(body, f"[^A-Z{SYMBOLS}]+", "")
    parts = {
        "_w": bound(words, lambda w: F.struct(
            F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeats"))),
        "_l": bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
        "_m": bound(marks, lambda m: F.struct(
            F.length(m).alias("n"), F.length(F.regexp_replace(m, "[A-Z]+", "")).alias("symbols"))),
    }
    counts = {
        "n_words": F.col("_w.n"),
        "word_chars": F.col("_w.chars"),
        "n_symbols": F.col("_m.symbols"),
        "n_lines": F.col("_l.n"),
        "n_dup_lines": F.col("_l.n") - F.col("_l.distinct"),
        "n_repeat_words": F.col("_w.repeats"),
        "n_capitals": F.col("_m.n") - F.col("_m.symbols"),
    }
    return docs.withColumns(parts).withColumns({k: v.cast("long") for k, v in counts.items()}).drop(*parts)


def mask(policy: str) -> int:
    """The failure bits that the policy rejects."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``fail_bits``, one bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long"))
            for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measure(docs, text).withColumn("fail_bits", total)


def keeps(policy: str) -> Column:
    """True where a ledger row passes every rule of the policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents it fails, and documents only it rejects.

    The ledger is first counted by ``fail_bits``, so at most 2 ** rules rows are compared.
    """
    counts = rows.groupBy("fail_bits").count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, r in enumerate(RULES) if r in POLICIES[policy]])
    failed = F.col("fail_bits").bitwiseAND(F.lit(mask(policy)))
    return (counts.select("count", failed.alias("failed"), F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule")))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document, with the newest policy's verdict."""
    rows = ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~keeps("base")).alias("base_failed"), keeps("v2").alias("kept"),
                       "n_lines", "n_capitals", "fail_bits")
