"""Continuous archive of API responses as fetches are logged.

A Structured Streaming query reads the fetch log as it grows and, for each
micro-batch, merges the batch's successful fetches into the archive keyed by
(endpoint_name, store_id, bus_date): for each touched key it reads the
archived row, keeps whichever fetch is latest (greatest requested_utc, then
fetch_id) and rewrites only the touched partitions (dynamic partition
overwrite). The merge is a pure function of archive and batch, so replaying a
batch after a failure gives the same archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.operators import transforms as tx
from checkmart.sources import api
from checkmart.streaming.staging import Staging, has_files

LOG_SCHEMA = ("fetch_id bigint, endpoint string, store_id string, bus_date date, request_url string, "
              "requested_utc timestamp_ntz, attempt int, http_status int, body string")
KEYS = ["endpoint_name", "store_id", "bus_date"]


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, archive_root: str, staging: Staging) -> None:
    """Merge one micro-batch of the fetch log into the archive.

    The merged rows of the touched keys are staged first, so the archive is never
    overwritten while it is being read.
    """
    staged = staging.folder(spark, batch_id)
    if not has_files(spark, f"{staged}/_SUCCESS"):  # else a stopped run had staged the batch
        _merged(spark, batch, archive_root).write.mode("overwrite").parquet(staged)
    api.write_archive(spark.read.parquet(staged), archive_root)


def _merged(spark: SparkSession, batch: DataFrame, archive_root: str) -> DataFrame:
    """The latest fetch of every key that the batch touches."""
    new = api.archive_responses(batch)
    if has_files(spark, archive_root):
        # Only the folders of the batch's days are opened, however long the archive is.
        first, last = batch.agg(F.min("bus_date"), F.max("bus_date")).first()
        old = api.read_archive(spark, archive_root).where(F.col("bus_date").between(F.lit(first), F.lit(last)))
        touched = new.select(*KEYS).distinct()
        old = old.join(touched, KEYS, "left_semi")
        return tx.deduplicate(old.unionByName(new), KEYS, [("requested_utc", "desc"), ("fetch_id", "desc")])
    return new


def start(spark: SparkSession, landing: str, archive_root: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int = 1000):
    stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    staging = Staging(f"{archive_root.rstrip('/')}_merge")
    writer = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, archive_root, staging))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def archive(spark: SparkSession, archive_root: str) -> DataFrame:
    return api.read_archive(spark, archive_root).select(
        "endpoint_name", "store_id", F.col("bus_date").cast("date").alias("bus_date"),
        "fetch_id", "requested_utc", "body")
