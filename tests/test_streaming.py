"""Micro-batch merges: folding batches in arrival order gives the batch result,
and replaying a batch (as after a failure) changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from checkmart.plans import flatten as fl
from checkmart.sources import api
from checkmart.sources.tables import read_table
from checkmart.streaming import archive as arch
from checkmart.streaming import revenue as rev
from checkmart.streaming.staging import Staging
from tests.conftest import data_root, normalize_rows


def _batches(df, order, n):
    tagged = df.withColumn("_b", F.ntile(n).over(Window.orderBy(*order)))
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(1, n + 1)]


def test_revenue_batches_and_replay(spark, tmp_path):
    docs = read_table(spark, data_root("sf0.01"), "check_docs")
    root = str(tmp_path / "rev")
    staging = Staging(f"{root}/_staging")
    parts = _batches(docs, ["received_utc", "doc_path"], 4)
    for i, b in enumerate(parts):
        rev.merge_batch(spark, b, i, root, staging)
    rev.merge_batch(spark, parts[-1], len(parts) - 1, root, staging)
    expected = rev.daily_revenue(fl.newest_check_summary(fl.check_versions(docs)))
    assert normalize_rows(rev.result(spark, root).collect()) == normalize_rows(expected.collect())


def test_revenue_out_of_order_batches(spark, tmp_path):
    docs = read_table(spark, data_root("sf0.01"), "check_docs")
    root = str(tmp_path / "rev2")
    staging = Staging(f"{root}/_staging")
    for i, b in enumerate(reversed(_batches(docs, ["received_utc", "doc_path"], 3))):
        rev.merge_batch(spark, b, i, root, staging)
    expected = rev.daily_revenue(fl.newest_check_summary(fl.check_versions(docs)))
    assert normalize_rows(rev.result(spark, root).collect()) == normalize_rows(expected.collect())


def test_archive_batches_and_replay(spark, tmp_path):
    log = read_table(spark, data_root("sf0.01"), "api_responses")
    root = str(tmp_path / "archive")
    staging = Staging(f"{root}_merge")
    parts = _batches(log, ["fetch_id"], 3)
    for i, b in enumerate(reversed(parts)):
        arch.merge_batch(spark, b, i, root, staging)
    arch.merge_batch(spark, parts[0], 2, root, staging)
    expected = api.archive_responses(log)
    assert normalize_rows(arch.archive(spark, root).collect()) == normalize_rows(expected.collect())


def test_a_stream_with_a_new_checkpoint_adds_its_rows(spark, tmp_path):
    log = read_table(spark, data_root("sf0.001"), "api_responses")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "archive")
    for number, part in enumerate(_batches(log, ["fetch_id"], 2)):
        part.repartition(2).write.mode("append").parquet(landing)
        arch.start(spark, landing, root, str(tmp_path / f"checkpoint{number}"), max_files_per_trigger=1).awaitTermination()
    assert normalize_rows(arch.archive(spark, root).collect()) == normalize_rows(api.archive_responses(log).collect())
    staged = sorted(p.parent.name for p in (tmp_path / "archive_merge").glob("stream=*/batch=*"))
    assert len(staged) == len(set(staged)) == 2  # each stream keeps its last batch only


def test_the_archive_merge_opens_only_the_batch_days(spark, tmp_path):
    def batch(*days):
        return spark.createDataFrame([(d, "/x", "s", dt.date(2024, 1, d), "", dt.datetime(2024, 2, d), 1, 200, "{}") for d in days], arch.LOG_SCHEMA)

    api.write_archive(api.archive_responses(batch(1, 2, 3)), str(tmp_path))
    merged = arch._merged(spark, batch(2), str(tmp_path))
    scan = merged._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "2024-01-02" in scan and [r.bus_date.day for r in merged.collect()] == [2]
