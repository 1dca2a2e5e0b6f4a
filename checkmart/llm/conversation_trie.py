"""The prefix tree of a chat log: which beginnings its conversations share, and what sharing saves.

Every distinct sequence of a conversation's first d turns is a node of depth d. Sorted by
their turns, the conversations of a node stand side by side, so the tree follows from how
many first turns each conversation shares with the one before it. The sorted log is cut into
slices of bounded size. Within a slice, these links are taken from the deepest up and joined
by union-find: every merge makes a branching node, and the single-child nodes between two
branchings are read off afterwards. Only nodes that hold a slice's first or last conversation
can reach into another slice. Those are contracted to one row a slice and added up across the
boundaries, so no task or driver ever holds the whole tree.

A null role or text counts as empty. Turns come in ascending ``turn``, null first; equal turn
numbers are put in the order of a hash of the turn, so repeated rows are repeated turns. A
conversation without turns belongs to the root only. An empty log has no nodes, not even a
root. Other columns are ignored. A conversation's hashes (16 bytes a turn) must fit one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkmart.llm.shared import stored

#: A slice ends with the conversation that brings it to this many turns and conversations.
SLICE_SIZE = 100_000
DIGEST = 16
WORD = r"[^\x20\x09-\x0D]+"

PIECES = pa.schema([
    ("slice", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("shared_words", pa.int64()), ("words_before", pa.int64()), ("words_first", pa.int64()),
    ("is_first", pa.bool_()), ("is_last", pa.bool_()), ("ends_last", pa.bool_()), ("ends", pa.string()),
    ("ends_sha256", pa.string())])
PIECE_TYPES = ("slice long, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, shared_words long, words_before long, words_first long, "
               "is_first boolean, is_last boolean, ends_last boolean, ends string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list more conversation ids, for those without any turn. Columns:
    ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, members;
    ``n_children``; ``n_leaves`` in the subtree; ``saved_tokens``, the words of the subtree's
    turns that need not be processed again when members share them; ``ends_sha256``, the
    SHA-256 of the comma-joined ids of the members that end at the node.
    """
    pieces = stored(_ordered(turns, conversations).mapInArrow(_slice_forests, PIECE_TYPES), "trie")
    open_pieces = pieces.where("node IS NOT NULL")
    saved = (F.col("shared_words") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens")
    nodes = pieces.where("node IS NULL").unionByName(_merge_pieces(open_pieces), allowMissingColumns=True).select(
        "slice", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved, "ends_sha256")
    # A parent that reaches into other slices is looked up by slice, so that its many children stay spread.
    least = F.min("conv_id").over(Window.partitionBy("node"))
    parents = open_pieces.select("slice", F.col("node").alias("parent"), least.alias("_parent_conv_id"))
    known, below = nodes.where("parent IS NULL"), nodes.where("parent IS NOT NULL")
    found = below.join(parents, ["slice", "parent"]).withColumn("parent_conv_id", F.col("_parent_conv_id"))
    return known.drop("slice", "parent").unionByName(found.drop("slice", "parent", "_parent_conv_id"))


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, sorted by its turns: their hashes in a row, and the words of each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = stored(whole.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words")), "paths")
    return whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")


def _slice_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into slices and turn each into its part of the tree."""
    task, count, held, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words"))):
            held.append(row)
            size += 1 + len(row[2])
            if size >= SLICE_SIZE:
                yield from _forest(held, (task << 32) + count)
                count, held, size = count + 1, [], 0
    if held:
        yield from _forest(held, (task << 32) + count)


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    least = min(len(a), len(b))
    if a[:least] == b[:least]:
        return least // DIGEST
    at = 0
    while a[at:at + DIGEST] == b[at:at + DIGEST]:
        at += DIGEST
    return at // DIGEST


def _forest(rows: list[tuple[int, bytes, list[int]]], slice_id: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one slice. Nodes holding its first or last conversation get a ``node`` key, as
    other slices may hold more of their members; a ``parent`` key stands where the parent is such a node."""
    ids, paths, words = zip(*rows)
    m = len(rows)
    before = [np.concatenate(([0], np.cumsum(w, dtype=np.int64))).tolist() for w in words]
    links = [_shared_turns(paths[i - 1], paths[i]) for i in range(1, m)]

    # Node k < m is the one at which conversation k ends; merges add the branching nodes.
    depth = [len(p) // DIGEST for p in paths]
    first, last, least = list(range(m)), list(range(m)), list(ids)
    leaves, children, ends, shared = [1] * m, [0] * m, [1] * m, [0] * m
    above = [-1] * m
    top, leader = list(range(m)), list(range(m))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in sorted(range(1, m), key=lambda i: -links[i - 1]):
        d, left, right = links[i - 1], find(i - 1), find(i)
        a, b = top[left], top[right]
        if depth[a] == d:
            node, joined = a, [b]
        else:
            node, joined = len(depth), [a, b]
            for values, value in ((depth, d), (first, first[a]), (last, last[a]), (least, least[a]), (leaves, 0),
                                  (children, 0), (ends, 0), (shared, 0), (above, -1)):
                values.append(value)
        for child in joined:
            if depth[child] == d:  # the same node, met from the other side
                children[node] += children[child]
                ends[node] += ends[child]
                above[child] = -2
            else:
                children[node] += 1
                above[child] = node
            leaves[node] += leaves[child]
            shared[node] += shared[child]
            last[node] = last[child]
            least[node] = min(least[node], least[child])
        if depth[i - 1] == d:  # the earlier conversation goes on in the next one, so it is no leaf
            leaves[node] -= 1
        shared[node] += before[i][d]
        leader[right] = left
        top[left] = node
    yield from _rows_of(slice_id, ids, paths, before, depth, first, last, least, leaves, children, ends, shared, above)


def _rows_of(slice_id, ids, paths, before, depth, first, last, least, leaves, children, ends, shared, above) -> Iterator[pa.RecordBatch]:
    """Every node of the slice's compressed tree, with the single-child nodes above it."""
    m = len(ids)
    spine_keys = {0: _prefix_keys(paths[0]), m - 1: _prefix_keys(paths[-1])}
    out: list[tuple] = []
    for v, up in enumerate(above):
        if up == -2:
            continue
        is_first, is_last = first[v] == 0, last[v] == m - 1
        keys = spine_keys[0] if is_first else spine_keys[m - 1] if is_last else None
        n, i = last[v] - first[v] + 1, first[v]
        for d in range(depth[v], depth[up] if up >= 0 else -1, -1):
            own = d == depth[v]
            ended = ",".join(map(str, ids[i:i + ends[v]])) if own and ends[v] else ""
            node = parent = parent_conv = None
            if keys:
                node, parent = keys[d], keys[d - 1] if d else None
            elif up < 0 or d > depth[up] + 1:
                parent_conv = least[v]
            elif first[up] == 0 or last[up] == m - 1:
                parent = spine_keys[0 if first[up] == 0 else m - 1][depth[up]]
            else:
                parent_conv = least[up]
            out.append((slice_id, node, parent, d, least[v], parent_conv, n, children[v] if own else 1, leaves[v], shared[v],
                        before[i][d - 1] if d else 0, before[0][d] if is_first else None, is_first, is_last,
                        is_last and d == len(paths[-1]) // DIGEST, ended if keys else None,
                        None if keys else hashlib.sha256(ended.encode()).hexdigest()))
            if len(out) == 10_000:
                yield _batch(out)
                out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each prefix of a conversation, the empty one included."""
    rolling, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(rolling.digest())
        rolling.update(path[at:at + DIGEST])
    return keys


def _merge_pieces(pieces: DataFrame) -> DataFrame:
    """Add up the nodes that several slices hold a part of.

    A slice takes its first conversation for the first of every node it belongs to. Where an
    earlier slice holds the node too, it isn't, which changes the counts by what the two share.
    """
    node = Window.partitionBy("node")
    seen = pieces.select("*", (F.min("slice").over(node) < F.col("slice")).alias("_earlier"),
                         (F.max("slice").over(node) > F.col("slice")).alias("_later"))
    entered = F.when(F.col("is_first") & F.col("_earlier"), F.struct("depth", "words_first"))
    edges = seen.groupBy("slice").agg(F.max(entered).alias("_link"), F.max(F.col("ends_last") & F.col("_later")).alias("_goes_on"))
    known = seen.join(edges, "slice")
    link = F.when(F.col("is_first"), F.coalesce(F.col("_link.depth"), F.lit(-1))).otherwise(-1)
    merged = known.groupBy("node").agg(
        F.max("slice").alias("slice"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum(F.col("n_children") - (link > F.col("depth")).cast("long")).alias("n_children"),
        F.sum(F.col("n_leaves") - (F.col("is_last") & F.col("_goes_on")).cast("long")).alias("n_leaves"),
        F.sum(F.col("shared_words") + F.when(link >= F.col("depth"), F.col("_link.words_first")).otherwise(0)).alias("shared_words"),
        F.first("words_before").alias("words_before"))
    ends = pieces.where("ends <> ''").select("node", "slice", "ends").repartition("node").sortWithinPartitions("node", "slice")
    hashes = ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    return merged.join(hashes, "node", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, read in order from its slices; one slice is held at a time."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key == node:
                running.update(f",{ends}".encode())
                continue
            if node is not None:
                done.append((node, running.hexdigest()))
            node, running = key, hashlib.sha256(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])
