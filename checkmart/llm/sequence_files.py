"""Token sequences of equal length in Arrow files, for random access without copying.

Documents are encoded in ascending order of their id, an end id closes each, and the ids
are packed into sequences of one length. A file holds record batches with two fixed-size
lists per row: ``ids`` (unsigned, 16-bit where the vocabulary fits, else 32-bit) and ``mask``
(a bit per place: 1 for an id, 0 for the padding that fills a file's last sequence). Beside each file, an index file names its documents.

A reader maps a file into memory and takes any sequence as a view. Null texts count as
empty ones; documents with equal or null ids stay apart, in the order of their text hash.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from checkmart.llm.chunk_encoder import worker_encoder
from checkmart.llm.shared import shared_folder, stored
from checkmart.sources.tables import read_table

LENGTH = 2048
SEQUENCES_PER_BATCH = 256
FILES_SCHEMA = "path string, first_doc_id long, n_docs long, n_ids long"
DOCS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class SequenceWriter:
    """Writes ids as they come to one file, a record batch at a time."""

    def __init__(self, uri: str, length: int = LENGTH, id_type: type = np.uint32):
        if length % 8:
            raise ValueError("length must be a multiple of 8")
        self.length, self.n_ids, self.rest, self.docs = length, 0, [], []
        self.held = 0
        self.uri, self.id_type = uri, id_type
        self.files, self.path = fs.FileSystem.from_uri(uri)
        self.files.create_dir(os.path.dirname(self.path), recursive=True)
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(id_type), length), "mask": pa.list_(pa.uint8(), length // 8)})
        self.out = self.files.open_output_stream(self.path)
        self.writer = pa.ipc.new_file(self.out, self.schema)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.n_ids, len(ids)))
        self.n_ids += len(ids)
        self.rest.append(ids)
        self.held += len(ids)
        if full := self.held // (self.length * SEQUENCES_PER_BATCH):
            self._write(full * SEQUENCES_PER_BATCH)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.rest)
        cut = sequences * self.length
        self.rest, self.held = [ids[cut:]], max(0, len(ids) - cut)
        full = np.zeros(cut, self.id_type)
        full[:len(ids[:cut])] = ids[:cut]
        mask = np.packbits(np.arange(cut) < len(ids))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), n) for x, n in ((full, self.length), (mask, self.length // 8))]
        for k in range(0, sequences, SEQUENCES_PER_BATCH):
            self.writer.write_batch(pa.record_batch([c[k:k + SEQUENCES_PER_BATCH] for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()
        self.out.close()
        doc_ids, starts, sizes = zip(*self.docs, strict=True)
        index = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                                 "n_tokens": pa.array(sizes, pa.int64())})
        with self.files.open_output_stream(f"{self.path}.index") as out, pa.ipc.new_file(out, index.schema) as writer:
            writer.write_batch(index)


class SequenceFile:
    """Random access to the sequences of one file; a local file is mapped, not read."""

    def __init__(self, uri: str):
        files, path = fs.FileSystem.from_uri(uri)
        local = isinstance(files, fs.LocalFileSystem)
        open_ = pa.memory_map if local else files.open_input_file
        self.reader = pa.ipc.open_file(open_(path))
        self.index = pa.ipc.open_file(open_(f"{path}.index")).read_all()
        self.length = self.reader.schema.field("ids").type.list_size

    def batch(self, k: int, column: str = "ids") -> np.ndarray:
        """A column of the k-th record batch as a view with a row for each sequence."""
        values = self.reader.get_batch(k).column(column)
        return values.flatten().to_numpy(zero_copy_only=True).reshape(-1, values.type.list_size)

    def sequence(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and packed mask (see ``numpy.unpackbits``) of the n-th sequence, as views."""
        k, row = divmod(n, SEQUENCES_PER_BATCH)
        return self.batch(k)[row], self.batch(k, "mask")[row]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, start in this file, ids) of each document, reading one batch at a time."""
        ids, first, k = np.zeros(0, np.uint16), 0, 0
        for doc_id, start, size in zip(*(self.index[c].to_pylist() for c in ("doc_id", "start", "n_tokens")), strict=True):
            parts = [ids[start - first:]]
            have = len(parts[0])
            while have < size:
                parts.append(self.batch(k).reshape(-1))
                have += len(parts[-1])
                k += 1
            if len(parts) > 1:
                ids, first = np.concatenate(parts), start
            yield doc_id, start, ids[start - first:start - first + size]


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Encode (doc_id, text) into sequence files in ``folder``; returns one row per file, in document order.

    A retried task writes new files, and only the files of the attempt that succeeded are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = worker_encoder(tokenizer), None
        end = np.array([end_id], np.uint32).tobytes()
        id_type = np.uint16 if max(end_id + 1, encoder.tokenizer.get_vocab_size()) <= 1 << 16 else np.uint32
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                writer = writer or SequenceWriter(f"{folder}/{uuid.uuid4().hex}.arrow", length, id_type)
                writer.add(doc_id, np.frombuffer(ids + end, np.uint32).astype(id_type))
        if writer:
            writer.close()
            yield pa.record_batch({"path": [writer.uri], "first_doc_id": pa.array([writer.docs[0][0]], pa.int64()),
                                   "n_docs": [len(writer.docs)], "n_ids": [writer.n_ids]})

    body = F.coalesce(F.col("text"), F.lit("")).alias("text")
    ordered = docs.select("doc_id", body).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    part = F.spark_partition_id().alias("part")
    return stored(ordered.mapInArrow(write, FILES_SCHEMA).select(part, "*"), "sequence-files")


def read_documents(files: DataFrame) -> DataFrame:
    """Each document's place in the whole sequence of ids, its size and its checksum, read from the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                rows = [(d, before + s, len(ids), zlib.crc32(ids.astype("<u4", copy=False)))
                        for d, s, ids in SequenceFile(path).documents()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCS_SCHEMA)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None, folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token sequences, then list every document as the files hold it."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents")
    return read_documents(write_sequences(docs, tokenizer, folder or shared_folder(spark, "sequences"), end_id))
