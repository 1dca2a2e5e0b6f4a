"""Benchmark passages in training text, found with a distributed positional inverted index.

The index is a table of segments. A segment covers some documents and stores, for every
indexed term, the ascending list of its positions. Positions run through the segment's
documents, with a gap between two documents that no phrase can bridge.

A phrase is searched per segment from its rarest term: that term's positions, less its
place in the phrase, are the possible starts; each further term, from rare to frequent,
keeps the starts that its own shifted list holds too. With ``slop`` each term after the first
may stand up to that many words later than its place, the order kept and no word used twice;
what remains are proximity matches.

Words are runs of digits, lower-case letters and characters beyond ASCII, after A-Z are
lowered. A null or empty text has none. Texts are indexed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.llm.shared import row_key, stored
from checkmart.sources.tables import read_table

WINDOW = 10
#: An item with fewer words than this may turn up in any text, so it does not mark a document as contaminated.
PASSAGE_WORDS = 8
#: A segment ends with the document that brings it to this many words.
SEGMENT_WORDS = 1_000_000
#: Above this many distinct terms the index covers all words instead of the searched ones.
MOST_TERMS = 2_000_000
#: Phrases are sent to the tasks in blocks of at most this many.
PHRASES_PER_BLOCK = 200_000
GAP = 1_000

_LETTERS = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

SEGMENT_SCHEMA = ("doc_id array<long>, row array<long>, start array<int>, n_words array<int>, "
                  "terms array<string>, ends array<int>, positions array<int>")
HIT_SCHEMA = "row long, item string, hits array<struct<first:int,last:int>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode().translate(_LETTERS).split()


def build_index(docs: DataFrame, terms: set[bytes] | None = None, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Index ``docs`` (doc_id, row, text), either every word or only those in ``terms``."""
    def segment(rows: list, known: dict[bytes, int], codes: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(codes)
        places = np.flatnonzero(found >= 0)
        order = places[np.argsort(found[places], kind="stable")]
        present, counts = np.unique(found[order], return_counts=True)
        names = list(known)
        doc_id, row, start, n_words = zip(*rows, strict=True)
        lists = [pa.array(doc_id, pa.int64()), pa.array(row, pa.int64()), pa.array(start, pa.int32()), pa.array(n_words, pa.int32()),
                 pa.array([names[k].decode() for k in present.tolist()], pa.string()), pa.array(counts.cumsum().astype(np.int32)),
                 pa.array(order.astype(np.int32))]
        return pa.record_batch([pa.ListArray.from_arrays([0, len(x)], x) for x in lists],
                               ["doc_id", "row", "start", "n_words", "terms", "ends", "positions"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed = {t: k for k, t in enumerate(sorted(terms))} if terms is not None else None
        rows, codes, at, known = [], [], 0, fixed if fixed is not None else {}
        gap = np.full(GAP, -1, np.int32)
        for batch in batches:
            for doc_id, row, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "text")), strict=True):
                found = words(text)
                if fixed is None:
                    for w in found:
                        known.setdefault(w, len(known))
                code = np.fromiter(map(known.get, found, repeat(-1)), np.int32, len(found))
                rows.append((doc_id, row, at, len(found)))
                codes += [code, gap]
                at += len(found) + GAP
                if at >= segment_words:
                    yield segment(rows, known, codes)
                    rows, codes, at, known = [], [], 0, fixed if fixed is not None else {}
        if rows:
            yield segment(rows, known, codes)

    return stored(docs.select("doc_id", "row", "text").mapInArrow(run, SEGMENT_SCHEMA), "phrase-index")


def find_phrases(positions: np.ndarray, bounds: np.ndarray, phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, start) of every match in one segment.

    ``phrases`` holds a term number per place, -1 past a phrase's end and -2 for a term that
    the segment lacks; the positions of term t are positions[bounds[t]:bounds[t + 1]].
    """
    sizes = np.append(np.diff(bounds), [0, np.iinfo(np.int64).max])  # [-2] absent, [-1] past the end
    counts = sizes[phrases]
    which = np.flatnonzero(counts.min(axis=1) > 0)
    order = np.argsort(counts[which], axis=1, kind="stable")  # places from the rarest term on
    rare = phrases[which, order[:, 0]]
    n = sizes[rare]
    which, order = np.repeat(which, n), np.repeat(order, n, axis=0)
    inner = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
    starts = positions[np.repeat(bounds[rare], n) + inner] - order[:, 0]
    if slop:  # the rarest term itself may stand late, so each earlier start is possible too
        which, order = np.repeat(which, slop + 1), np.repeat(order, slop + 1, axis=0)
        starts = np.repeat(starts, slop + 1) - np.tile(np.arange(slop + 1), len(starts))
    codes = np.full(max(positions.max(initial=0), starts.max(initial=0)) + phrases.shape[1] + slop + 2, -3, np.int32)
    codes[positions] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))  # the lists turned round: position to term
    inside = starts >= 0
    which, order, starts = which[inside], order[inside], starts[inside]
    for k in range(0 if slop else 1, phrases.shape[1]):
        place = order[:, k]
        term = phrases[which, place]
        fits = term == -1
        for late in range(slop + 1):
            fits |= codes[starts + place + late] == term
        which, order, starts = which[fits], order[fits], starts[fits]
    if not slop:
        return which, starts
    last, fits = starts - 1, np.full(len(starts), True)
    for k in range(phrases.shape[1]):  # each term takes its first place behind the term before
        term, taken = phrases[which, k], np.full(len(starts), -1)
        for at in (starts + k + late for late in (range(slop, -1, -1) if k else [0])):
            taken = np.where((codes[at] == term) & (at > last), at, taken)
        fits &= (term == -1) | (taken >= 0)
        last = np.where(term == -1, last, taken)
    return which[fits], starts[fits]


def search(index: DataFrame, phrases: list[tuple[str, list[bytes]]], slop: int = 0) -> DataFrame:
    """(row, item, hits): the word ranges of each document in which phrases of an item occur."""
    width = max((len(p) for _, p in phrases), default=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = {t: k for k, t in enumerate({w for _, p in phrases for w in p})}
        numbers = np.array([[vocabulary[w] for w in p] + [-1] * (width - len(p)) for _, p in phrases], np.int64).reshape(-1, width)
        lengths = (numbers >= 0).sum(axis=1)
        for batch in batches:
            for k in range(batch.num_rows):
                terms, ends, positions, row, start, n_words = (
                    batch[c][k].values for c in ("terms", "ends", "positions", "row", "start", "n_words"))
                here = np.full(len(vocabulary) + 1, -2)
                here[-1] = -1
                for t, name in enumerate(terms.to_pylist()):
                    if (v := vocabulary.get(name.encode())) is not None:
                        here[v] = t
                which, at = find_phrases(positions.to_numpy(), np.concatenate([[0], ends.to_numpy()]).astype(np.int64), here[numbers], slop)
                doc = np.searchsorted(start.to_numpy(), at, side="right") - 1
                first = at - start.to_numpy()[doc]
                found: dict[tuple[int, str], list] = {}
                for d, w, f in sorted(zip(doc.tolist(), which.tolist(), first.tolist(), strict=True), key=lambda x: (x[0], x[2])):
                    hits = found.setdefault((d, phrases[w][0]), [])
                    last = min(f + int(lengths[w]) + slop, n_words[d].as_py()) - 1
                    if hits and f <= hits[-1]["last"] + 1:
                        hits[-1]["last"] = max(hits[-1]["last"], last)
                    else:
                        hits.append({"first": f, "last": last})
                yield pa.record_batch({"row": pa.array([row[d].as_py() for d, _ in found], pa.int64()),
                                       "item": pa.array([i for _, i in found], pa.string()),
                                       "hits": pa.array(found.values(), pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})))})

    return index.mapInArrow(run, HIT_SCHEMA)


def windows(text: str | None, size: int = WINDOW, least: int = 1) -> list[list[bytes]]:
    """Every run of ``size`` words of an item; a shorter item is one window, one of under ``least`` words has none."""
    found = words(text)
    return [found[k:k + size] for k in range(max(1, len(found) - size + 1))] if len(found) >= least else []


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least: int = 1) -> DataFrame:
    """(doc_id, row, n_words, n_hit, items) for each row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a benchmark window and ``items`` lists
    the ids (as text) of the items concerned. The benchmark (item_id, text) is read in blocks;
    rows without an id or text in it, or with fewer than ``least`` words, find nothing.
    """
    blocks: list[list[tuple[str, list[bytes]]]] = [[]]
    terms: set[bytes] | None = set()
    results = None
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").distinct()
    for item in items.toLocalIterator():
        for window in windows(item.text, size, least):
            if terms is not None:
                terms.update(window)
                terms = terms if len(terms) <= MOST_TERMS else None
    index = build_index(rows, terms)
    for item in items.toLocalIterator():
        blocks[-1] += [(item.item_id, w) for w in windows(item.text, size, least)]
        if len(blocks[-1]) >= PHRASES_PER_BLOCK:
            results, blocks = _joined(results, search(index, blocks[-1])), [[]]
    if blocks[-1] or results is None:
        results = _joined(results, search(index, blocks[-1]))
    hits = F.sort_array(F.flatten(F.collect_list("hits")))
    covered = F.aggregate(hits, F.struct(F.lit(0).alias("n"), F.lit(-1).alias("to")), lambda a, h: F.struct(
        (a["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(a["to"], h["first"] - 1))).alias("n"),
        F.greatest(a["to"], h["last"]).alias("to")))["n"]
    found = stored(results.distinct().groupBy("row").agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")), "phrase-hits")
    listed = index.select(F.explode(F.arrays_zip("doc_id", "row", "n_words")).alias("d")).select("d.*")
    return listed.join(found, "row", "left").select(
        "doc_id", "row", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _joined(results: DataFrame | None, more: DataFrame) -> DataFrame:
    """Matches found so far, stored, so one block of phrases is held at a time."""
    more = stored(more, "phrase-matches")
    return more if results is None else results.union(more)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a benchmark window of ``size`` words, or a whole shorter item of ``PASSAGE_WORDS`` or more."""
    found = stored(contamination(docs, benchmark, size, min(size, PASSAGE_WORDS)).where("n_hit > 0").select("row", F.col("doc_id").alias("_id")), "contaminated")
    same = (row_key(docs["doc_id"], docs["text"]) == found["row"]) & docs["doc_id"].eqNullSafe(found["_id"])
    return docs.join(found, same, "left_anti")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items, and how many of their words."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
