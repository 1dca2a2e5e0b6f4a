"""Where a stream keeps the result of a batch until every table holds it.

A batch that is replayed after a failure must apply what it had staged, so staging folders
carry the batch's number. Numbers start again with every new checkpoint, so they also carry
the id that Spark keeps in the checkpoint: two streams never take each other's folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and isn't empty.

    Tables written with dynamic partition overwrite have no _SUCCESS marker at their root;
    partitions appear there only when a write commits.
    """
    fs, p = _path(spark, path)
    return fs.exists(p) and len(fs.listStatus(p)) > 0


class Staging:
    """The staging folders of one run of a stream under ``root``."""

    def __init__(self, root: str):
        self.root, self.last = root.rstrip("/"), None

    def folder(self, spark: SparkSession, batch_id: int) -> str:
        """The batch's folder. A batch starts only once the one before is complete, so that one's
        folder is removed, if this run made it."""
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        folder = f"{self.root}/stream={stream}/batch={batch_id:012d}"
        if self.last and self.last != folder:
            fs, p = _path(spark, self.last)
            fs.delete(p, True)
        self.last = folder
        return folder
