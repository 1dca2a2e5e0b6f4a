"""Raw guest-check documents: reading landed files and setting rejects aside."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _utc_wall_clock(instant):
    """An instant as its UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per JSON file under ``path`` (pretty-printed or compact):
    ``doc_path``, ``received_utc`` (the file's modification time) and ``body``.

    Each file is read whole (``wholetext``), so one file must fit in a task.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("doc_path"),
                      _utc_wall_clock(F.col("_metadata.file_modification_time")).alias("received_utc"),
                      F.col("value").alias("body"))


def write_quarantine(rejected: DataFrame, root: str) -> None:
    """Add rejected files (path, arrival, reason, body) under ``root``, one folder
    per reason. Files set aside earlier stay, and are not added again."""
    new = rejected.select("doc_path", "received_utc", "reason", "body")
    try:
        held = read_quarantine(rejected.sparkSession, root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        same = [new[c].eqNullSafe(held[c]) for c in ("doc_path", "received_utc", "reason")]
        new = new.join(held, same, "left_anti")
    new.write.mode("append").partitionBy("reason").parquet(root)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select("doc_path", "received_utc", "reason")
