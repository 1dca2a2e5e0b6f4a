"""Helpers the text operators share: stored intermediate tables and fold keys."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under ``spark.checkpoint.dir``, which every executor can reach.

    Spark removes the folder when the application ends. Without that setting, a local
    session gets a temporary folder, and one on a cluster an error, as its other
    machines could not read such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"file://{tempfile.mkdtemp(prefix='llm-')}"
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a shared folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read, and later joins know the table's size.
    """
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_in_worker: dict[Hashable, Any] = {}


def worker_copy(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that this Python worker keeps under ``key`` from task to task.

    A worker keeps one at a time: asking for another frees the one before, whichever
    operator it served, so a chain of operators needs no more memory than its largest.
    """
    if key not in _in_worker:
        _in_worker.clear()
        _in_worker[key] = make()
    return _in_worker[key]


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def row_key(*columns: str | Column) -> Column:
    """A 64-bit key of a row's identifying columns, nulls included. Different rows share one now and then
    among billions, so joins also compare a column."""
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*parts, *[p.isNull() for p in parts])
