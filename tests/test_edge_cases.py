"""Hand-made inputs with hand-worked results: broken bodies, text ids, replays, slices."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from checkmart.operators import quality as q
from checkmart.operators.neighbors import with_neighbor
from checkmart.plans import analytics as an
from checkmart.plans import flatten as fl
from checkmart.sources import api, documents, lake
from checkmart.streaming import revenue as rev
from checkmart.streaming.staging import Staging

T0 = dt.datetime(2024, 1, 2)


def test_only_one_json_object_is_a_document(spark):
    """The broken bodies are made up for the test."""
    bodies = ['{"locRef": "1"}', ' {"locRef": "1"}\n', '{"locRef": "1"} {"locRef": "2"}', '{"locRef": "1"}, {"locRef": "2"}',
              '{"locRef": "1"} tail', "{'locRef': '1'}", "[1]", "", "{", None]
    docs = fl.parse_documents(spark.createDataFrame(list(enumerate(bodies)), "doc_path int, body string"))
    assert {r.doc_path for r in docs.where("doc is not null").collect()} == {0, 1}


def test_null_tax_keeps_its_place(spark):
    tax = {"taxNum": 1, "txblSlsTtl": 1, "taxCollTtl": 1, "taxRate": 1, "type": 1}
    body = json.dumps({"guestChecks": [{"guestCheckId": 5, "taxes": [tax, None]}]})
    docs = fl.valid_documents(spark.createDataFrame([("a", T0, body)], "doc_path string, received_utc timestamp_ntz, body string"))
    assert sorted(r.tax_pos for r in fl.explode_check_taxes(fl.explode_checks(docs)).collect()) == [1, 2]


def test_quarantine_keeps_earlier_batches(spark, tmp_path):
    def batch(path):
        return spark.createDataFrame([(path, T0, "malformed", "{")], "doc_path string, received_utc timestamp_ntz, reason string, body string")

    for path in ("a", "b", "a"):
        documents.write_quarantine(batch(path), str(tmp_path / "q"))
    assert sorted(r.doc_path for r in documents.read_quarantine(spark, str(tmp_path / "q")).collect()) == ["a", "b"]


def test_store_ids_stay_text(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    row = spark.createDataFrame([("x", "007", day, 1, T0, "{}")], api.ARCHIVE_SCHEMA)
    api.write_archive(row, str(tmp_path / "archive"))
    assert api.read_archive(spark, str(tmp_path / "archive")).collect() == row.collect()
    blank = {c: F.lit(None).cast("string") for c in lake.LAKE_COLUMNS} | {"locRef": F.lit("0012"), "year": F.lit(2024), "month": F.lit(1), "day": F.lit(2)}
    lake.write_lake(spark.range(1).select(*[v.alias(k) for k, v in blank.items()]), str(tmp_path / "lake"))
    assert lake.load_raw(spark, str(tmp_path / "lake"), store="0012").first().locRef == "0012"


def test_neighbours_with_more_columns_equal_a_window(spark):
    rows = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), "id", F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("more"))
    got = with_neighbor(rows, ["g"], ["o"], ["id"], num_slices=16)
    want = rows.withColumn("w", F.lead("id").over(Window.partitionBy("g").orderBy("o"))).select("id", "w")
    assert got.select("id", "more", "_nb_id").join(want, "id").where("not (_nb_id <=> w)").count() == 0


def test_counts_with_nulls_and_fractions(spark):
    times = spark.createDataFrame([(T0,), (T0 + dt.timedelta(milliseconds=5),)], "t timestamp_ntz")
    assert q.profile_table(times).first().distinct_count == 2
    assert q.distinct_count("t", "t").metric is not None and times.limit(0).agg(q.distinct_count("t", "t").metric(times)).first()[0] is None
    log = spark.createDataFrame([("/a", 200, None, None, 1), ("/a", 200, "1", None, 1)], "endpoint string, http_status int, store_id string, bus_date date, attempt int")
    assert api.fetch_health(log).first().num_requests == 2
    checks = spark.createDataFrame([(None, 1, T0)], "locRef string, guestCheckId long, opnLcl timestamp_ntz")
    assert sum(r.num_checks for r in an.hour_of_day_profile(checks).collect()) == 1


@pytest.mark.parametrize("writes", [0, 1])
def test_replay_after_a_stopped_batch(spark, tmp_path, monkeypatch, writes):
    """A check moves to another day, and the batch stops after so many table writes."""
    def summaries(day, updated):
        return spark.createDataFrame([(7, updated, T0.date(), T0, day, "s", 100)],
                                     "guestCheckId long, lastUpdatedUTC timestamp_ntz, curUTC date, opnUTC timestamp_ntz, "
                                     "opnBusDt date, locRef string, chkTtl int").withColumn("chkTtl", F.col("chkTtl").cast("decimal(18,6)"))

    monkeypatch.setattr(rev, "check_summaries", lambda batch: batch)
    root = str(tmp_path / "tables")
    rev.merge_batch(spark, summaries(T0.date(), T0), 0, root, Staging(f"{root}/_staging"))
    moved, write, done = summaries(dt.date(2024, 1, 5), T0 + dt.timedelta(days=1)), rev._write_days, []

    def stopping(df, path):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(path)
        write(df, path)

    monkeypatch.setattr(rev, "_write_days", stopping)
    with pytest.raises(RuntimeError):
        rev.merge_batch(spark, moved, 1, root, Staging(f"{root}/_staging"))
    monkeypatch.setattr(rev, "_write_days", write)
    rev.merge_batch(spark, moved, 1, root, Staging(f"{root}/_staging"))
    assert [(r.opnBusDt, int(r.revenue)) for r in rev.result(spark, root).collect()] == [(dt.date(2024, 1, 5), 100)]
