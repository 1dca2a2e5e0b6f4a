"""Continuously maintained daily revenue per store from arriving documents.

Raw extraction files arrive as Parquet rows (doc_path, received_utc, body) in
a landing folder. A Structured Streaming query reads them and, for each
micro-batch (``foreachBatch``):

1. flattens the batch's usable documents to one row per check that has lines
   (no flat line x tax rows are needed for revenue) and stages them;
2. finds the business days the batch touches: the days of its checks and the
   days where earlier versions of those checks were kept (a scan of two
   columns of the state);
3. merges, for those days only, the kept check versions with the batch's,
   keeping each check's newest version (greatest lastUpdatedUTC, then curUTC),
   so a re-extracted or late check replaces its earlier version;
4. rewrites the touched days of the per-check state and of the result table
   (both partitioned by business day, dynamic partition overwrite). A touched
   day left with no check keeps one placeholder row, which readers skip.

The work of a batch is proportional to the days it touches, not to the whole
history. The merged rows are staged under the batch id before any table is
rewritten. A batch replayed after a failure applies what it had staged and works
nothing out anew from tables it may have changed, so it never counts twice. Progress is tracked in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.plans import flatten as fl
from checkmart.streaming.staging import Staging, has_files

DOC_SCHEMA = "doc_path string, received_utc timestamp_ntz, body string"
STATE = "check_state"
RESULT = "daily_store_revenue"
DAY = "opnBusDt"


def check_summaries(docs: DataFrame) -> DataFrame:
    """Newest version within ``docs`` of each check that has lines."""
    return fl.newest_check_summary(fl.check_versions(docs))


def daily_revenue(state: DataFrame) -> DataFrame:
    """Checks and revenue (each check's total once) per store and business day."""
    return (state.where(F.col("guestCheckId").isNotNull()).groupBy("locRef", DAY)
            .agg(F.count(F.lit(1)).alias("num_checks"),
                 F.sum("chkTtl").cast("decimal(28,6)").alias("revenue")))


def _write_days(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))


def _on_day(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    return df.join(days, df[DAY].eqNullSafe(days["_day"]), how).drop("_day")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, staging: Staging) -> None:
    """Fold one micro-batch of documents into the state and result tables."""
    base = root.rstrip("/")
    state_path, result_path = f"{base}/{STATE}", f"{base}/{RESULT}"
    staged = staging.folder(spark, batch_id)
    # The result is staged last, so its marker says that a stopped run had staged everything.
    if not has_files(spark, f"{staged}/result/_SUCCESS"):
        _stage(spark, batch, staged, state_path)
    _write_days(spark.read.parquet(f"{staged}/state"), state_path)
    _write_days(spark.read.parquet(f"{staged}/result"), result_path)


def _stage(spark: SparkSession, batch: DataFrame, staging: str, state_path: str) -> None:
    """Write the touched days as they are after the batch, without changing any table."""
    check_summaries(batch).write.mode("overwrite").parquet(f"{staging}/new")
    new = spark.read.parquet(f"{staging}/new")
    new_days = new.select(F.col(DAY).alias("_day"))
    if has_files(spark, state_path):
        state = spark.read.parquet(state_path)
        old_days = (state.select("guestCheckId", DAY)
                    .join(new.select("guestCheckId"), "guestCheckId", "left_semi")
                    .select(F.col(DAY).alias("_day")))
        touched = old_days.unionByName(new_days).distinct()
        kept = _on_day(state, touched, "left_semi").where(F.col("guestCheckId").isNotNull())
        merged = fl.newest_check_summary(kept.unionByName(new.select(*kept.columns)))
    else:
        touched = new_days.distinct()
        merged = new
    touched.write.mode("overwrite").parquet(f"{staging}/days")
    touched = spark.read.parquet(f"{staging}/days")
    columns = merged.columns
    empty_days = _on_day(touched.withColumn(DAY, F.col("_day")), merged.select(F.col(DAY).alias("_day")),
                         "left_anti").select(DAY)
    placeholders = empty_days.select(*[F.col(DAY) if c == DAY else F.lit(None).alias(c) for c in columns])
    state_rows = merged.select(*columns).unionByName(placeholders.select(
        *[placeholders[c].cast(merged.schema[c].dataType) for c in columns]))
    state_rows.write.mode("overwrite").parquet(f"{staging}/state")
    staged_state = spark.read.parquet(f"{staging}/state")
    result_rows = daily_revenue(staged_state).unionByName(
        empty_days.select(F.lit(None).cast("string").alias("locRef"), DAY,
                          F.lit(0).cast("bigint").alias("num_checks"),
                          F.lit(None).cast("decimal(28,6)").alias("revenue")))
    result_rows.write.mode("overwrite").parquet(f"{staging}/result")


def start(spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int = 1000):
    """Start the stream from ``landing``; state and result tables live under ``root``."""
    stream = (spark.readStream.schema(DOC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    staging = Staging(f"{root.rstrip('/')}/_staging")
    writer = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, root, staging))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current result table (placeholder rows of emptied days skipped)."""
    out = spark.read.parquet(f"{root.rstrip('/')}/{RESULT}").where(F.col("num_checks") > 0)
    return out.select("locRef", F.col(DAY).cast("date").alias(DAY), "num_checks", "revenue")
