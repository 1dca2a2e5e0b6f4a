"""End-to-end refreshes of the guest-check marts.

``refresh_guest_check_marts`` rebuilds every layer from the landed lake and
writes each table as a new complete version (readers never see a partial
table). Each layer is built from the *written* previous layer, which cuts the
lineage, lets Spark read compact Parquet instead of recomputing, and means a
lost executor only repeats the current layer.

``gated_mart_refresh`` flattens raw documents, lands them in the lake and then
builds the layers one at a time, running that layer's quality scan after it
and stopping before the next layer when the scan is not clean.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.operators import quality as q
from checkmart.plans import flatten as fl
from checkmart.plans import marts as mt
from checkmart.plans import staging as stg
from checkmart.sources import documents as docs
from checkmart.sources import lake


def output_root(spark: SparkSession, name: str) -> str:
    """Where a job writes its tables when the caller names no folder: under the
    cluster's shared checkpoint folder, else under the SQL warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base.replace("file:", "", 1) if base.startswith("file:") else base, name)


@dataclass
class Layers:
    """Every written table of one refresh, by name."""

    root: str
    tables: dict[str, DataFrame]


def _write(spark: SparkSession, df: DataFrame, root: str, name: str, tables: dict) -> DataFrame:
    lake.materialize(df, root, name)
    tables[name] = lake.read_table_version(spark, root, name)
    return tables[name]


def _write_all(spark: SparkSession, frames: dict[str, DataFrame], root: str, tables: dict) -> None:
    """Write independent tables of one layer as concurrent Spark jobs.

    Each table of a layer reads only earlier layers, so their jobs can share
    the cluster at once instead of leaving it idle between small writes.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(lake.materialize, df, root, name) for name, df in frames.items()}
        for name, fut in futures.items():
            fut.result()
            tables[name] = lake.read_table_version(spark, root, name)


def build_staging(spark: SparkSession, check_rows: DataFrame, root: str, tables: dict) -> None:
    cur = _write(spark, stg.current_check_rows(check_rows), root, "current_check_rows", tables)
    _write_all(spark, {name: getattr(stg, name)(cur) for name in mt.GuestCheckMarts.STAGING}, root, tables)


def build_dimensions(spark: SparkSession, root: str, tables: dict) -> None:
    frames = {}
    for name in mt.GuestCheckMarts.DIMENSIONS:
        source = tables[name.replace("dim_", "stage_").replace("stage_tax", "stage_taxes")]
        frames[name] = getattr(mt, name)(source)
    _write_all(spark, frames, root, tables)


def build_fact_and_reports(spark: SparkSession, root: str, tables: dict) -> None:
    t = tables
    totals = mt.check_totals(t["current_check_rows"], t["stage_detail_lines"], t["stage_taxes"])
    fct = _write(spark, mt.fct_guest_checks(totals, t["dim_datetime"], t["dim_restaurant"], t["dim_employee"],
                                            t["dim_tax"], t["dim_table"]), root, "fct_guest_checks", t)
    _write_all(spark, {
        "report_monthly_revenue": mt.report_monthly_revenue(fct, t["dim_datetime"]),
        "report_top_employees": mt.report_top_employees(fct, t["dim_employee"]),
        "report_top_products": mt.report_top_products(t["stage_detail_lines"], t["dim_product"]),
        "report_region_revenue": mt.report_region_revenue(fct),
    }, root, t)


def refresh_guest_check_marts(spark: SparkSession, check_rows: DataFrame, root: str) -> Layers:
    """Write staging (7), dimensions (6), the fact and the reports (4) under ``root``."""
    tables: dict[str, DataFrame] = {}
    build_staging(spark, check_rows, root, tables)
    build_dimensions(spark, root, tables)
    build_fact_and_reports(spark, root, tables)
    return Layers(root, tables)


def _tag(results: DataFrame, layer: str) -> DataFrame:
    return results.select(F.lit(layer).alias("layer"), "*")


def gated_mart_refresh(spark: SparkSession, check_docs: DataFrame, root: str, now,
                       fail_on: str = "warn") -> DataFrame:
    """Flatten and land documents, then build and scan each layer in turn.

    Returns every scan result produced (with its ``layer``); a layer whose scan
    is not clean stops the later layers, which are then neither built nor
    written. Only the small scan results are inspected on the driver.
    """
    lake_root = os.path.join(root, "lake")
    landed = lake.materialize(fl.ingest_check_documents(check_docs), root, "landed")
    lake.write_lake(spark.read.parquet(landed), lake_root)
    lake.remove_version(spark, landed)
    raw = lake.load_raw(spark, lake_root)
    tables: dict[str, DataFrame] = {}
    results = []

    def gate(layer: str, res: DataFrame) -> bool:
        done = _tag(res, layer)
        path = lake.materialize(done, root, f"scan_{layer}")
        results.append(spark.read.parquet(path))
        return q.scan_is_clean(results[-1], fail_on)

    steps = [
        ("raw", lambda: None, lambda: q.check_required_columns(spark, raw)),
        ("sources", lambda: build_staging(spark, raw, root, tables),
         lambda: q.run_rules(spark, tables, q.sources_suite())),
        ("transform", lambda: build_dimensions(spark, root, tables),
         lambda: q.run_rules(spark, tables, q.transform_suite(now))),
        ("report", lambda: build_fact_and_reports(spark, root, tables),
         lambda: q.run_rules(spark, tables, q.report_suite(now))),
    ]
    for layer, build, scan in steps:
        build()
        if not gate(layer, scan()):
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def load_landed_documents(spark: SparkSession, landing: str, lake_root: str, quarantine: str) -> DataFrame:
    """Load the document files of a landing folder into the lake, replacing the store-days they hold.

    Rows keep their file's path and arrival time. Rejected files are set aside with their reason.
    A loaded store-day without rows gets a marker row, which replaces what the lake held; ``load_raw``
    skips it. Rows are staged first, so a load that stops can be repeated and leaves the same lake.
    Returns one row per store-day: files, last arrival, checks, rows written and rows replaced.
    """
    files = docs.read_documents(spark, landing)
    docs.write_quarantine(fl.quarantine_bad_documents(files, with_body=True), quarantine)
    good, days = fl.good_documents(files), ["locRef", "curUTC"]
    loads = f"{lake_root.rstrip('/')}_loads"
    staged = lake.materialize(fl.flatten_guest_checks(good, "doc_path", "received_utc", require_envelope=True), loads, "rows")
    rows = spark.read.parquet(staged)
    # A document with a missing key has no list of checks here, while a usable one has at least an empty one.
    usable = fl.parse_envelope(good, "received_utc", "checks").where("checks is not null")
    found = lake.materialize(usable.groupBy(F.col("loc_ref").alias("locRef"), F.col("cur_date").alias("curUTC")).agg(
        F.count(F.lit(1)).alias("num_files"), F.max("received_utc").alias("last_received_utc"), F.sum("num_checks").alias("num_checks")), loads, "days")
    loaded = spark.read.parquet(found)
    # The lake's folders outside the loaded days are not opened.
    first, last = loaded.agg(F.min("curUTC"), F.max("curUTC")).first()
    held = lake.load_raw(spark, lake_root).where(F.make_date("year", "month", "day").between(F.lit(first), F.lit(last)))
    held = held.groupBy(*days).agg(F.count(F.lit(1)).alias("replaced_rows"))
    new = rows.groupBy(*days).agg(F.count(F.lit(1)).alias("num_rows"))
    summary = loaded.join(new, days, "left").join(held, days, "left").fillna(0, ["num_rows", "replaced_rows"])
    log = spark.read.parquet(lake.materialize(summary, loads, "log"))
    empty = log.where("num_rows = 0").select("locRef", F.year("curUTC").alias("year"), F.month("curUTC").alias("month"), F.dayofmonth("curUTC").alias("day"),
                                             F.lit("").alias("doc_path"))
    lake.write_lake(rows.unionByName(empty, allowMissingColumns=True), lake_root, "doc_path", "received_utc")
    for version in (staged, found):
        lake.remove_version(spark, version)
    return log.select(F.col("locRef").alias("loc_ref"), F.col("curUTC").alias("cur_date"), "num_files", "last_received_utc", "num_checks",
                      "num_rows", "replaced_rows")
