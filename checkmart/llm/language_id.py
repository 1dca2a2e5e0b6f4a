"""Language of every word and document, by a linear-chain conditional random field.

A word's evidence for each language is the sum of learned weights of its affixes, its
character n-grams and, for words of the lexicon, the word itself. Learned transitions
say how likely the next word keeps the language. The forward-backward algorithm turns
both into a probability for each word in its context, so text that switches language is
labelled word by word.

The model is trained on passages from a bounded sample of labelled documents, joined
into sequences that switch language now and then. A document's language is the one with
the highest mean probability over its words with letters, and that mean is its score. A
text that is null or has no letter is ``und`` with score 0, as is any text when there is
nothing to learn from.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.llm.chunk_encoder import grouped
from checkmart.llm.shared import held_out, worker_copy
from checkmart.sources.tables import read_table

#: Bounds of the training sample: about so many different texts per language, one passage of so many words from each.
DOCS_PER_LANGUAGE = 300
PASSAGE_WORDS = 96
SEQUENCE_WORDS = 32
LEXICON_WORDS = 5_000
#: Words whose scores a worker keeps, of about 200 bytes each.
MOST_KEPT = 400_000
GROUP_CHARS = 2_000_000
UNKNOWN = "und"


def core(word: str) -> str:
    """The letters of a word, in lower case."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def features(word: str) -> list[str]:
    """Affixes, n-grams of two and three characters, and the word itself, of a word's letters."""
    held = f"^{word}$"
    return [f"{word[:4]}-", f"-{word[-4:]}", f"={word}", *map(held.__getitem__, _slices(len(held)))]


@lru_cache(maxsize=100)
def _slices(n: int) -> list[slice]:
    return [slice(k, k + size) for size in (2, 3) for k in range(n - size + 1)]


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each label for each word; ``scores`` stacks the words of sequences of given lengths."""
    return chances(scores, lengths, moves, np.zeros(0, np.int64))[0]


def chances(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and how often each move is expected before the words ``second``.

    ``moves`` are transition scores. Sequences advance together, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    step = np.exp(moves - moves.max())
    ahead, back = emit.copy(), np.ones_like(emit)
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # sequences longer than t
    for t in range(longest):
        at = starts[:active[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        b = (back[at + 1] * emit[at + 1]) @ step.T
        back[at] = b / b.sum(axis=1, keepdims=True)
    out = ahead * back
    out /= out.sum(axis=1, keepdims=True)
    joint = ahead[second - 1][:, :, None] * step * (emit * back)[second][:, None, :]
    return out, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


class LanguageModel:
    """Weights of a trained field. Words scored once are kept."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray, known: dict[str, int]):
        self.languages, self.weights, self.moves, self.known = languages, weights, moves, known
        self.key = uuid.uuid4().hex
        self.kept: dict[str, int] = {}
        self.rows = np.zeros((0, len(languages)), np.float32)
        self.spoken = np.zeros(0, bool)

    def _learn(self, words: set[str]) -> None:
        """Score new words. A word's letters are kept as a word too, so marks around them cost no new score."""
        cores = {w: core(w) for w in words}
        new = [c for c in set(cores.values()) if c not in self.kept]
        found = [[self.known[f] for f in features(c) if f in self.known] if c else [] for c in new]
        sizes = np.array([len(f) for f in found], np.int64)
        which, flat = np.repeat(np.arange(len(new)), sizes), np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        scores = np.stack([np.bincount(which, self.weights[flat, k], len(new)) for k in range(len(self.languages))], axis=1)
        self.kept.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.rows = np.concatenate([self.rows, scores.astype(np.float32)])
        self.spoken = np.concatenate([self.spoken, np.array([c != "" for c in new], bool)])
        self.kept.update({w: self.kept[c] for w, c in cores.items()})

    def _forget(self) -> None:
        """Drop the words met last."""
        keep = len(self.rows) // 2
        self.kept = {w: row for w, row in self.kept.items() if row < keep}
        self.rows, self.spoken = self.rows[:keep], self.spoken[:keep]

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        """(language, score, spans) of each text; spans are runs of words (white space between) in one language."""
        split = [t.split() for t in texts]
        if len(self.kept) > MOST_KEPT:
            self._forget()
        self._learn(set().union(*split).difference(self.kept))
        lengths = np.array([len(w) for w in split], np.int64)
        ids = np.fromiter(map(self.kept.__getitem__, chain.from_iterable(split)), np.int64, int(lengths.sum()))
        chance, spoken = forward_backward(self.rows[ids], lengths, self.moves), self.spoken[ids]
        best = chance.argmax(axis=1)
        out, end = [], 0
        for n in lengths.tolist():
            start, end = end, end + n
            if not spoken[start:end].any():
                out.append((UNKNOWN, 0.0, []))
                continue
            mean = chance[start:end][spoken[start:end]].mean(axis=0)
            top = int(mean.argmax())
            cuts = [0, *(np.flatnonzero(np.diff(best[start:end])) + 1).tolist(), n]
            spans = [{"lang": self.languages[best[start + a]], "words": b - a} for a, b in zip(cuts, cuts[1:], strict=False)]
            out.append((self.languages[top], min(1.0, float(mean[top])), spans))
        return out


def fit(passages: list[tuple[str, list[str]]], rounds: int = 50, rate: float = 0.2, decay: float = 1e-4, seed: int = 0) -> LanguageModel | None:
    """Train on (language, words) passages by gradient steps on the field's likelihood."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in passages})
    number = {lang: k for k, lang in enumerate(languages)}
    pieces = [(number[lang], ws[k:k + 8]) for lang, ws in passages for k in range(0, len(ws), 8)]
    if not pieces:
        return None
    by_lang = [[p for k, p in pieces if k == lang] for lang in range(len(languages))]
    for group in by_lang:
        rng.shuffle(group)
    words, labels = [], []
    while any(by_lang):  # stay with a language for a while, then switch to one that has words left
        lang = rng.choice([k for k, group in enumerate(by_lang) if group])
        for _ in range(1 + rng.geometric(0.25)):
            if by_lang[lang]:
                piece = by_lang[lang].pop()
                words += piece
                labels += [lang] * len(piece)
    vocabulary = {w: k for k, w in enumerate(dict.fromkeys(words))}
    ids, truth = np.array([vocabulary[w] for w in words]), np.array(labels)
    lengths = np.full(-(-len(ids) // SEQUENCE_WORDS), SEQUENCE_WORDS)
    lengths[-1] -= lengths.sum() - len(ids)
    follows = np.ones(len(ids), bool)
    follows[np.cumsum(lengths) - lengths] = False
    second = np.flatnonzero(follows)
    cores = [core(w) for w in vocabulary]
    lexicon = {w for w, _ in Counter(core(w) for w in words).most_common(LEXICON_WORDS)}
    named = [[f for f in features(c) if f[0] != "=" or c in lexicon] for c in cores]
    known = {f: k for k, f in enumerate(dict.fromkeys(chain.from_iterable(named)))}
    found = [[known[f] for f in fs] for fs in named]
    which, flat = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.array([i for f in found for i in f], np.int64)
    n, size = len(languages), len(vocabulary)
    weights, moves = np.zeros((len(known), n)), np.zeros((n, n))
    grown = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    observed = np.zeros((n, n))
    np.add.at(observed, (truth[second - 1], truth[second]), 1)
    hot = np.eye(n)[truth]
    for _ in range(rounds):
        per_word = np.stack([np.bincount(which, weights[flat, k], size) for k in range(n)], axis=1)
        chance, expected = chances(per_word[ids], lengths, moves, second)
        miss = hot - chance
        by_word = np.stack([np.bincount(ids, miss[:, k], size) for k in range(n)], axis=1)
        up = np.stack([np.bincount(flat, by_word[which, k], len(known)) for k in range(n)], axis=1) / len(ids) - decay * weights
        up_moves = (observed - expected) / len(ids) - decay * moves
        for value, step, past in ((weights, up, grown[0]), (moves, up_moves, grown[1])):
            past *= 0.9
            past += 0.1 * step ** 2
            value += rate * step / np.sqrt(past)
    return LanguageModel(languages, weights.astype(np.float32), moves, known)


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """Train on a sample of (text, lang): about ``docs_per_language`` different texts of each, one passage from each."""
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    share = known.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count_distinct(F.xxhash64("text"))).alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    passage = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.size("ws") - PASSAGE_WORDS)).cast("int") + 1
    # One row per language, and the model holds a column of weights for each.
    sample = known.withColumn("drawn", drawn).join(F.broadcast(share), "lang").where("drawn < share").select("lang", "text").distinct()
    rows = sample.withColumn("ws", F.split("text", r"\s+")).select("lang", F.slice("ws", passage, PASSAGE_WORDS).alias("ws")).collect()
    return fit(sorted((r.lang, [w for w in r.ws if any(map(str.isalpha, w))]) for r in rows))


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``; every other column stays."""
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(),
             "lang_spans": pa.list_(pa.struct({"lang": pa.string(), "words": pa.int64()}))}
    kept = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = worker_copy(model.key, lambda: model) if model else None
        for batch in batches:
            at = 0
            for texts in grouped([t or "" for t in batch["text"].to_pylist()], GROUP_CHARS):
                found = own.label(texts) if own else [(UNKNOWN, 0.0, [])] * len(texts)
                rows = batch.slice(at, len(texts))
                at += len(texts)
                new = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), added.values(), strict=True)]
                yield pa.record_batch([*(rows[c] for c in kept), *new], [*kept, *added])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.mapInArrow(run, f"{fields}lang_pred string, lang_score double, lang_spans array<struct<lang:string,words:long>>")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out("doc_id")))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_spans").alias("spans"))
