"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks the text and keeps, for each boundary between characters, the last piece
of the best segmentation up to there. Later pieces can start only within the longest
piece's length, so once the paths back from those boundaries meet in one boundary,
everything before it is final: its ids are given out and forgotten. Memory follows
the longest piece, not the text.

For a unigram model the best path has the highest sum of scores. For a BPE model it is the
one whose neighbouring pieces would survive the model's own merging side by side; exactly
one path does, and it gives the ids of the SentencePiece library.

Characters without a piece are encoded as UTF-8 byte pieces. A null text is encoded as
an empty one. Models with user-defined symbols are not supported.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from checkmart.llm.chunk_encoder import grouped
from checkmart.llm.shared import worker_copy
from checkmart.sources.tables import read_table

SPACE = "▁"
#: Words kept per worker. A full store drops those met last and works them out again.
MOST_KEPT = 700_000
UNKNOWN_PENALTY = 10.0


class PieceCodec:
    """Encoder and decoder over pieces with scores. ``byte_ids`` holds the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int], unigram: bool = False):
        self.pieces, self.scores, self.byte_ids, self.unigram = pieces, scores, byte_ids, unigram
        self.longest = max(map(len, pieces), default=1)
        #: Every piece with its id, and every mere beginning of a piece with -1.
        self.starts = {p[:k]: -1 for p in pieces for k in range(1, len(p))} | pieces
        self.names = {i: p for p, i in pieces.items()}
        self.inside = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        self.whole_words = all(pair[1] != SPACE or pair[0] == SPACE for pair in self.inside)
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.pairs: dict[int, dict[int, bool]] = defaultdict(dict)
        self.words: dict[str, bytes] = {}
        self.texts = [b""] * (1 + max([*pieces.values(), *byte_ids]))
        for p, i in pieces.items():
            self.texts[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(byte_ids):
            self.texts[i] = bytes([b])

    @classmethod
    def load(cls, path: str, unigram: bool = False) -> PieceCodec:
        """The codec of a SentencePiece model file with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in usual}
        codec = cls(pieces, {model.id_to_piece(i): model.get_score(i) for i in usual},
                    [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], unigram)
        codec.normalize = model.normalize
        return codec

    def normalize(self, text: str) -> str:
        return SPACE + text.replace(" ", SPACE) if text else ""

    def _merged(self, text: str) -> list[str]:
        """BPE on a short text: join the best-scored neighbours, the leftmost first, until none fit."""
        parts = list(text)
        while True:
            best = max(((self.scores[parts[k] + parts[k + 1]], -k) for k in range(len(parts) - 1)
                        if parts[k] + parts[k + 1] in self.scores), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _adjoin(self, left: int, right: int) -> bool:
        """Whether two pieces of a BPE model stay as they are next to each other. -1: the text's start."""
        if left < -1 or right < -1:
            return True
        names = [self.names[i] for i in (left, right) if i >= 0]
        self.pairs[left][right] = stays = self._merged("".join(names)) == names
        return stays

    def segments(self, text: str) -> Iterator[list[int]]:
        """Piece ids of the best path through a normalised text, given out as soon as they are final.

        A character without a piece stands as -2 less its code point.
        """
        lookup, unigram, n = self.starts.get, self.unigram, len(text)
        window = 4 * self.longest
        first = at = 0  # the boundary that paths[0] stands for, and the next one to extend
        paths: list = [(0, -1, 0.0), *[None] * min(n, window + self.longest)]  # start of the last piece, its id, the score
        while first < n:
            for at in range(at, min(n, first + window)):
                _, left, score = paths[at - first]
                allowed = self.pairs[left]
                for end in range(at + 1, n + 1):
                    piece = text[at:end]
                    right = lookup(piece)
                    if end == at + 1 and (right is None or right < 0):
                        self._offer(paths, end - first, (at, -2 - ord(piece), score + self.unknown_score))
                    if right is None:
                        break
                    if right < 0:
                        continue
                    if unigram:
                        self._offer(paths, end - first, (at, right, score + self.scores[piece]))
                    elif paths[end - first] is None and (allowed[right] if right in allowed else self._adjoin(left, right)):
                        paths[end - first] = (at, right, 0.0)
            at += 1
            # Boundaries up to ``at`` are settled; later pieces start at one of those within reach.
            alive = {n} if at == n else set(range(at + 1 - self.longest, at + 1))
            while len(alive) > 1 and min(alive) > first:
                latest = max(alive)
                alive.remove(latest)
                alive.add(paths[latest - first][0])
            meet = back = min(alive)
            final = []
            while back > first:
                back, piece_id, _ = paths[back - first]
                final.append(piece_id)
            yield final[::-1]
            if meet == first:
                window += self.longest
            paths = paths[meet - first:]
            first = meet
            paths += [None] * (min(n - first, window + self.longest) + 1 - len(paths))

    @staticmethod
    def _offer(paths: list, k: int, path: tuple[int, int, float]) -> None:
        if paths[k] is None or path[2] > paths[k][2]:
            paths[k] = path

    def _word(self, word: str) -> bytes:
        """Ids of a stretch that no piece crosses on either side, as 32-bit integers.

        It is cut further wherever no piece holds the two neighbouring characters.
        """
        cuts = [0, *(k for k in range(1, len(word)) if word[k - 1:k + 1] not in self.inside), len(word)]
        out = []
        for part in (word[a:b] for a, b in zip(cuts, cuts[1:], strict=False)):
            ids = self.words.get(part)
            if ids is None:
                found: list[int] = []
                for run in self.segments(part):
                    for i in run:
                        found += [i] if i >= 0 else [self.byte_ids[b] for b in chr(-2 - i).encode()]
                ids = array("i", found).tobytes()
                if len(part) <= 32:
                    self.words[part] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        text = self.normalize(text)
        words = re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text) if self.whole_words else [text]
        if len(self.words) > MOST_KEPT:
            self.words = dict(islice(self.words.items(), MOST_KEPT // 2))
        for word in set(words).difference(self.words):
            ids = self._word(word)
            if len(word) <= 32:
                self.words[word] = ids
        return b"".join([self.words[w] if w in self.words else self._word(w) for w in words])

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model: str, unigram: bool = False) -> DataFrame:
    """Replace ``text`` by ``piece_ids``, ``n_pieces`` and ``restored``: whether decoding gives the text again.

    ``restored`` is false only where the text itself holds the model's space sign or
    characters that the model's normaliser changes.
    """
    kept = [c for c in docs.columns if c not in ("text", "piece_ids", "n_pieces", "restored")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker's next task finds the words that earlier ones met.
        codec = worker_copy(("pieces", model, unigram), lambda: PieceCodec.load(model, unigram))
        for batch in batches:
            at = 0
            for texts in grouped([t or "" for t in batch["text"].to_pylist()]):
                ids = [codec.encode(t) for t in texts]
                restored = [codec.decode(np.frombuffer(i, "<i4").tolist()) == t for i, t in zip(ids, texts, strict=True)]
                sizes = np.array([len(i) // 4 for i in ids], np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], sizes.cumsum()]).astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch([*(rows[c] for c in kept), lists, pa.array(sizes.astype(np.int64)), pa.array(restored)],
                                      [*kept, "piece_ids", "n_pieces", "restored"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.mapInArrow(run, f"{fields}piece_ids array<int>, n_pieces long, restored boolean")


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document; ``model`` defaults to piece_bpe_32k.model in $TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), model)
