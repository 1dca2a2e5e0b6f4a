"""Sinks, refreshes and plans: landing is idempotent, versions replace atomically,
the gate stops later layers, and the plans keep their intended shape."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from checkmart import jobs
from checkmart.plans import flatten as fl
from checkmart.plans import marts as mt
from checkmart.plans import pipeline as pl
from checkmart.schemas import CHECK_SCALARS, LINE_SCALARS, MENU_ITEM_FIELDS, TAX_FIELDS
from checkmart.sources import documents as docs
from checkmart.sources import lake
from checkmart.sources.tables import read_table
from tests.conftest import data_root, normalize_rows

SMALL = "sf0.001"


def test_write_lake_is_idempotent_per_day(spark, tmp_path):
    root = data_root(SMALL)
    flat = fl.ingest_check_documents(read_table(spark, root, "check_docs"))
    target = str(tmp_path / "lake")
    lake.write_lake(flat, target)
    first = lake.load_raw(spark, target).count()
    lake.write_lake(flat, target)
    assert lake.load_raw(spark, target).count() == first == flat.count()
    one = flat.select("locRef", "curUTC").first()
    day_rows = flat.where((F.col("locRef") == one.locRef) & (F.col("curUTC") == one.curUTC))
    lake.write_lake(day_rows.limit(1), target)
    assert lake.load_raw(spark, target, store=one.locRef, day=one.curUTC).count() == 1
    assert lake.load_raw(spark, target).count() == first - day_rows.count() + 1


def test_load_raw_prunes_partitions(spark, tmp_path):
    root = data_root(SMALL)
    target = str(tmp_path / "lake")
    lake.write_lake(fl.ingest_check_documents(read_table(spark, root, "check_docs")), target)
    plan = lake.load_raw(spark, target, store="x", day="2024-12-24")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "locRef" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_materialize_keeps_previous_version_readable(spark, tmp_path):
    root = str(tmp_path / "tables")
    lake.materialize(spark.range(3), root, "t")
    os.makedirs(os.path.join(root, "t", "v=99999999T999999999999-partial"))
    assert lake.read_table_version(spark, root, "t").count() == 3
    lake.materialize(spark.range(5), root, "t")
    assert lake.read_table_version(spark, root, "t").count() == 5


def test_refresh_writes_every_layer(spark, tmp_path):
    root = data_root(SMALL)
    out = str(tmp_path / "marts")
    layers = pl.refresh_guest_check_marts(spark, read_table(spark, root, "check_rows"), out)
    expected = set(mt.GuestCheckMarts.STAGING) | set(mt.GuestCheckMarts.DIMENSIONS) | \
        set(mt.GuestCheckMarts.REPORTS) | {"fct_guest_checks", "current_check_rows"}
    assert set(layers.tables) == expected
    for name in expected:
        assert os.path.isdir(os.path.join(out, name))
    written = normalize_rows(layers.tables["fct_guest_checks"].collect())
    assert written == normalize_rows(jobs.fct_guest_checks(spark, root).collect())


def _document(check=(), item=()):
    """A made-up document that every rule accepts, but for the given fields of its check and menu item."""
    at = {"date": "2025-01-31", "timestamp_ntz": "2025-01-31T12:00:00", "bigint": 1, "boolean": True, "string": "Bar 1", "decimal(18,6)": 20}
    line = {k: at[t] for k, t in LINE_SCALARS} | {"menuItem": {k: at[t] for k, t in MENU_ITEM_FIELDS} | dict(item)}
    tax = {k: at[t] for k, t in TAX_FIELDS}
    whole = {k: at[t] for k, t in CHECK_SCALARS} | {"taxes": [tax], "detailLines": [line]} | dict(check)
    return json.dumps({"curUTC": "2025-01-31T23:00:00", "locRef": "s 1", "guestChecks": [whole]})


@pytest.mark.parametrize("body,last", [
    (_document(), "report"), (_document(check={"tblName": None}), "sources"), (_document(item={"prcLvl": 9}), "transform"),
    (_document(check={"chkTtl": -20}), "report")], ids=["clean", "unnamed table", "unknown price level", "negative total"])
def test_the_gate_stops_at_the_first_unclean_layer(spark, tmp_path, body, last):
    docs = spark.createDataFrame([("d", dt.datetime(2025, 2, 1), body)], "doc_path string, received_utc timestamp_ntz, body string")
    found = pl.gated_mart_refresh(spark, docs, str(tmp_path), "2025-02-01")
    order = ["raw", "sources", "transform", "report"]
    assert {r.layer for r in found.select("layer").distinct().collect()} == set(order[:order.index(last) + 1])
    bad = {r.layer for r in found.where("outcome <> 'pass'").select("layer").distinct().collect()}
    assert bad == (set() if body == _document() else {last})
    built = [os.path.isdir(tmp_path / t) for t in ("stage_taxes", "dim_tax", "report_monthly_revenue")]
    assert built == [True, last != "sources", last == "report"]


def test_loading_files_replaces_their_store_days(spark, tmp_path):
    root, files, rejected = str(tmp_path / "lake"), tmp_path / "files", str(tmp_path / "rejected")
    flat = fl.ingest_check_documents(spark.createDataFrame(
        [(str(k), dt.datetime(2025, 1, 1), b) for k, b in enumerate([_document(), _document().replace("s 1", "s 2"), _document().replace("s 1", "s 3")])],
        "doc_path string, received_utc timestamp_ntz, body string"))
    lake.write_lake(flat, root)
    files.mkdir()
    empty = '{"curUTC": "2025-01-31T23:00:00", "locRef": "s 2", "guestChecks": []}'
    for name, body in {"a": _document(check={"chkTtl": 5}), "b": _document(check={"chkTtl": 5}), "c": empty, "d": "{", "e": '{"locRef": "s 3"}'}.items():
        (files / name).write_text(body)
    for replaced in ({"s 1": 1, "s 2": 1}, {"s 1": 1, "s 2": 0}):  # loading again leaves the same lake
        found = {r.loc_ref: r for r in pl.load_landed_documents(spark, str(files), root, rejected).collect()}
        assert {k: (r.num_files, r.num_checks, r.num_rows, r.replaced_rows) for k, r in found.items()} == {
            "s 1": (1, 1, 1, replaced["s 1"]), "s 2": (1, 0, 0, replaced["s 2"])}
        assert sorted((r.locRef, int(r.chkTtl)) for r in lake.load_raw(spark, root).collect()) == [("s 1", 5), ("s 3", 20)]
    kept = spark.read.option("mergeSchema", "true").parquet(root).where("doc_path is not null").first()
    assert kept.doc_path.endswith("/a") and kept.received_utc
    assert {(r.doc_path[-1], r.reason) for r in docs.read_quarantine(spark, rejected).collect()} == {("d", "malformed"), ("e", "missing_key")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_runs_without_python_and_parses_once(spark):
    root = data_root(SMALL)
    plan = _plan(fl.ingest_check_documents(read_table(spark, root, "check_docs")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json(ArrayType(StructType(StructField(curUTC") == 1


def test_staging_scan_prunes_columns(spark):
    root = data_root(SMALL)
    plan = _plan(jobs.stage_employee(spark, root))
    scans = [ln for ln in plan.splitlines() if "ReadSchema" in ln or "FileScan" in ln]
    assert scans and all("dspTtl" not in ln for ln in scans)


DOCUMENT_JOBS = ["parse_document_envelopes", "explode_guest_checks", "explode_detail_lines", "detect_tax_arrays",
                 "explode_check_taxes", "line_payload_texts", "typed_detail_lines", "missing_required_keys",
                 "tax_field_drift_report", "monthly_revenue_from_documents", "ingest_check_documents"]


def test_every_document_job_parses_each_body_once(spark):
    root = data_root(SMALL)
    for name in DOCUMENT_JOBS:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert plan.count("from_json(ArrayType(StructType(StructField(curUTC") == 1, name


def test_scan_tables_by_pattern_unions_matching_tables(spark):
    root = data_root(SMALL)
    out = jobs.scan_tables_by_pattern(spark, root, table_pattern="%s%", exclude="check%")
    names = {r[0] for r in out.select("_source_relation").distinct().collect()}
    assert names == {"api_responses", "till_sessions", "store_sites"}
    expected = sum(read_table(spark, root, n).count() for n in names)
    assert out.count() == expected
    assert out.columns[0] == "_source_relation" and "fetch_id" in out.columns and "drawer_id" in out.columns


def test_graded_data_tests_follow_thresholds(spark):
    root = data_root(SMALL)
    for r in jobs.graded_data_tests(spark, root).collect():
        op_e, lim_e = r.error_if[0], float(r.error_if[1:])
        op_w, lim_w = r.warn_if[0], float(r.warn_if[1:])
        assert op_e == ">" and op_w == ">"
        want = "error" if r.failures > lim_e else "warn" if r.failures > lim_w else "pass"
        assert r.outcome == want, r


def test_small_store_days_are_written_by_many_tasks(spark, tmp_path):
    blank = {c: F.lit(None).cast("string") for c in lake.LAKE_COLUMNS} | {
        "locRef": F.concat(F.lit("s"), F.col("id") % 20), "year": F.lit(2024), "month": F.lit(1), "day": (F.col("id") / 20 + 1).cast("int")}
    lake.write_lake(spark.range(400).select(*[v.alias(k) for k, v in blank.items()]), str(tmp_path))
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.startswith("part-")]
    assert len(files) == 400 == lake.load_raw(spark, str(tmp_path)).count()
    assert len({f.split("-")[1] for f in files}) >= spark.sparkContext.defaultParallelism
