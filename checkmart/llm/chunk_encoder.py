"""Encoding with a tokenizer file, each distinct chunk of text once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np

from checkmart.llm.shared import worker_copy

#: Chunks kept per worker. A full store drops those met last, which costs time but changes no
#: result: frequent chunks come early.
MOST_KEPT = 1_200_000
GROUP_CHARS = 1_000_000


def grouped(texts: list[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Cut a batch into runs of about ``chars`` characters, so long texts don't pile up."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


class ChunkEncoder:
    """Token ids of texts by a file of the ``tokenizers`` library, without added special tokens.

    Where the tokenizer drops white space, what stands between two white spaces is
    encoded alike in every text. Such chunks are encoded once and their ids kept.
    Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_chunk = self._same("ab \t\ncd", "ab", "cd")
        self.any_case = self.by_chunk and self._same("ABCXYZ", "abcxyz")
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Marks that are always encoded apart from a word before them.
        self.tails = {m.encode(): self._bytes(m) for m in ".,;:!?" if self.by_chunk and self._same(f"ab{m}", "ab", m)}
        #: The boundary between chunks encoded together; some tokenizers drop it or split it.
        self.mark = self._plain(["\0"])[0]
        self.kept: dict[bytes, bytes] = {}

    def _same(self, whole: str, *parts: str) -> bool:
        return self._plain([whole])[0] == [i for ids in self._plain(list(parts)) for i in ids]

    def _bytes(self, text: str) -> bytes:
        return np.array(self._plain([text])[0], "<u4").tobytes()

    def _chunks(self, data: bytes) -> list[bytes]:
        """The text's chunks, in lower case where that changes no id."""
        low = data.lower()
        return (low if self.any_case and not any(s in low for s in self.special) else data).split()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: set[bytes]) -> None:
        """Keep the ids of new chunks; a word and the mark after it are put together from both."""
        tailed = [c for c in chunks if c[-1:] in self.tails and c[-2:-1].isalpha()]
        chunks.difference_update(tailed)
        chunks.update(c[:-1] for c in tailed)
        self._encode_chunks([c for c in chunks if c not in self.kept])
        for c in tailed:
            self.kept[c] = self.kept[c[:-1]] + self.tails[c[-1:]]

    def _encode_chunks(self, chunks: list[bytes]) -> None:
        """Encode chunks a few hundred at a time, with a lone NUL between them as the boundary."""
        together = len(self.mark) == 1
        alone = [c for c in chunks if b"\0" in c or not together]
        rest = [c for c in chunks if b"\0" not in c] if together else []
        groups = [rest[i:i + 256] for i in range(0, len(rest), 256)]
        for group, ids in zip(groups, self._plain([b" \0 ".join(g).decode() for g in groups]), strict=True):
            ids = np.array(ids, "<u4")
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(cuts) != len(group) - 1:
                alone += group
                continue
            data, starts, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            self.kept.update(zip(group, map(data.__getitem__, map(slice, starts, ends)), strict=True))
        self.kept.update((c, self._bytes(c.decode())) for c in alone)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_chunk:
            for t in texts:
                yield np.array(self._plain([t])[0], "<u4").tobytes()
            return
        for group in grouped(texts):
            chunks = [self._chunks(t.encode()) for t in group]
            if len(self.kept) > MOST_KEPT:
                self.kept = dict(islice(self.kept.items(), MOST_KEPT // 2))
            self._learn(set().union(*chunks).difference(self.kept))
            for words in chunks:
                yield b"".join(map(self.kept.__getitem__, words))


def worker_encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python worker, whose next task finds the chunks that earlier ones met."""
    return worker_copy(("chunks", path), lambda: ChunkEncoder(path))
