"""Runnable jobs: each takes a session and the folder holding the input tables
and returns the job's result as a DataFrame (nothing is collected).

These are the entry points a scheduler calls; the logic lives in ``plans``,
``operators``, ``functions``, ``sources`` and ``streaming``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.operators import assertions as at
from checkmart.operators import quality as q
from checkmart.operators import transforms as tx
from checkmart.plans import activity as act
from checkmart.plans import analytics as an
from checkmart.plans import flatten as fl
from checkmart.plans import history as hs
from checkmart.plans import inventory as inv
from checkmart.plans import marts as mt
from checkmart.plans import pipeline as pl
from checkmart.plans import planning as pn
from checkmart.plans import reconciliation as rc
from checkmart.plans import staging as stg
from checkmart.schemas import FLAT_SCHEMA, LAKE_COLUMNS, SENTINEL
from checkmart.sources import api, lake
from checkmart.sources import documents as docs
from checkmart.sources.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "check_rows")


def _marts(spark: SparkSession, root: str) -> mt.GuestCheckMarts:
    return mt.build_marts(_rows(spark, root))


# ---- staging ---------------------------------------------------------------

def stage_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Distinct check opening times with calendar parts and weekend flag."""
    return stg.stage_datetime(stg.current_check_rows(_rows(spark, root)))


def stage_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employees seen on current checks."""
    return stg.stage_employee(stg.current_check_rows(_rows(spark, root)))


def stage_product(spark: SparkSession, root: str) -> DataFrame:
    """Distinct menu-item attribute combinations sold."""
    return stg.stage_product(stg.current_check_rows(_rows(spark, root)))


def stage_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Store and revenue-center pairs."""
    return stg.stage_restaurant(stg.current_check_rows(_rows(spark, root)))


def stage_table(spark: SparkSession, root: str) -> DataFrame:
    """Dining tables used by each check."""
    return stg.stage_table(stg.current_check_rows(_rows(spark, root)))


def stage_taxes(spark: SparkSession, root: str) -> DataFrame:
    """Taxes of each check, the line x tax repetition undone."""
    return stg.stage_taxes(stg.current_check_rows(_rows(spark, root)))


def stage_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Detail lines, one row per line."""
    return stg.stage_detail_lines(stg.current_check_rows(_rows(spark, root)))


# ---- dimensions, fact, reports ---------------------------------------------

def dim_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Datetime dimension of check opening times."""
    return _marts(spark, root).dim_datetime


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension with placeholder name and position."""
    return _marts(spark, root).dim_employee


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return _marts(spark, root).dim_product


def dim_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Revenue-center dimension."""
    return _marts(spark, root).dim_restaurant


def dim_table(spark: SparkSession, root: str) -> DataFrame:
    """Table dimension with the largest check id per table."""
    return _marts(spark, root).dim_table


def dim_tax(spark: SparkSession, root: str) -> DataFrame:
    """Tax dimension."""
    return _marts(spark, root).dim_tax


def check_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per check: header measures plus line and tax sums, each child counted once."""
    return _marts(spark, root).check_totals


def fct_guest_checks(spark: SparkSession, root: str) -> DataFrame:
    """Guest-check fact table."""
    return _marts(spark, root).fct_guest_checks


def report_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Checks and revenue per year and month."""
    return _marts(spark, root).report_monthly_revenue


def report_top_employees(spark: SparkSession, root: str) -> DataFrame:
    """Top ten employees by line sales."""
    return _marts(spark, root).report_top_employees


def report_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top ten menu items by quantity sold."""
    return _marts(spark, root).report_top_products


def report_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Checks, items and line sales per store."""
    return _marts(spark, root).report_region_revenue


# ---- raw documents ---------------------------------------------------------

def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "check_docs")


def _checks(spark: SparkSession, root: str) -> DataFrame:
    return fl.explode_checks(fl.valid_documents(_docs(spark, root)))


def parse_document_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Store reference and extraction date of every distinct valid document."""
    return fl.parse_envelope(fl.valid_documents(_docs(spark, root)))


def explode_guest_checks(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per guest check with its document envelope."""
    return fl.check_scalars(_checks(spark, root)).drop("doc_path")


def explode_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per detail line with line scalars and menu-item fields."""
    return fl.explode_detail_lines(_checks(spark, root))


def detect_tax_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Which field of each check holds its taxes, surviving renames."""
    return fl.detect_tax_arrays(_checks(spark, root))


def explode_check_taxes(spark: SparkSession, root: str) -> DataFrame:
    """One row per tax of each check, with a zero placeholder when it has none."""
    return fl.explode_check_taxes(_checks(spark, root))


def line_payload_texts(spark: SparkSession, root: str) -> DataFrame:
    """The four optional payloads of every line as JSON text or the sentinel."""
    return fl.line_payload_texts(_checks(spark, root))


def typed_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Payload kind and typed payload fields of every line."""
    return fl.typed_detail_lines(_checks(spark, root))


def missing_required_keys(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every absent required key of every distinct valid document; in strict
    mode the run fails when there is any."""
    valid = fl.valid_documents(_docs(spark, root))
    if strict:
        fl.require_keys(valid)
    return fl.missing_required_keys(valid)


def quarantine_bad_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw files the ingest rejects, with the reason; the rejected files are
    written to a quarantine folder (``out`` or one under the shared output
    folder) and the result is read back from there."""
    target = out or pl.output_root(spark, f"quarantine-{uuid.uuid4().hex[:12]}")
    docs.write_quarantine(fl.quarantine_bad_documents(_docs(spark, root), with_body=True), target)
    return docs.read_quarantine(spark, target)


def tax_field_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks per store, extraction day and tax field name."""
    return fl.tax_field_drift_report(_docs(spark, root))


def monthly_revenue_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Monthly checks and revenue end to end from raw JSON documents."""
    return fl.monthly_revenue_from_documents(_docs(spark, root))


def ingest_check_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows (check x line x tax) of every usable raw document."""
    return fl.ingest_check_documents(_docs(spark, root))


# ---- analytics over the lake -----------------------------------------------

# Clock used by freshness and recency jobs when the caller passes none.
DEFAULT_NOW = dt.datetime(2025, 2, 1)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return stg.current_check_rows(_rows(spark, root))


def _fct(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).fct_guest_checks


def line_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hashed surrogate key of every landed row."""
    return an.line_surrogate_keys(_rows(spark, root))


def check_net_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Null-safe net sales and open amount per current check."""
    return an.check_net_amounts(_current(spark, root))


def spend_per_guest(spark: SparkSession, root: str) -> DataFrame:
    """Average spend per guest on each check."""
    return an.spend_per_guest(_fct(spark, root))


def check_total_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Checks per 50-wide bucket of check total from 0 to 500."""
    return an.check_total_histogram(_fct(spark, root))


def check_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of check totals per store."""
    return an.check_total_quantiles(_fct(spark, root))


def approx_monthly_distinct_checks(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct checks per store and business month over the whole lake."""
    return an.approx_monthly_distinct_checks(_rows(spark, root))


def store_distance_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distances between stores of the same region."""
    return an.store_distance_pairs(read_table(spark, root, "store_sites"))


def reextracted_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks landed more than once and how their payment changed."""
    return an.reextracted_checks(_rows(spark, root))


def tax_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Item-level included tax against collected tax per check."""
    return an.tax_reconciliation(_current(spark, root))


def discount_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Discount amounts per reason."""
    return an.discount_reason_summary(_current(spark, root))


def tender_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payments per tender type."""
    return an.tender_type_totals(_current(spark, root))


def error_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per store and code."""
    return an.error_code_counts(_current(spark, root))


def table_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Checks, tables and minutes open per store and business day."""
    return an.table_turnover(_current(spark, root))


def till_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cash-drawer sessions per store."""
    return an.till_session_summary(read_table(spark, root, "till_sessions"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Checks per store by days between business date and extraction day."""
    return an.late_arrival_profile(_current(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Checks opened per store and local hour, all 24 hours present."""
    return an.hour_of_day_profile(_current(spark, root))


def daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Checks and revenue per store and day over a gap-free calendar."""
    return an.daily_store_revenue(_fct(spark, root), read_table(spark, root, "store_sites"))


def line_kind_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Current lines per store and payload kind, one column per kind."""
    return an.line_kind_pivot(_current(spark, root))


def fact_measures_long(spark: SparkSession, root: str) -> DataFrame:
    """The fact's six measures as rows of text."""
    return an.fact_measures_long(_fct(spark, root))


def utc_columns_only(spark: SparkSession, root: str) -> DataFrame:
    """The landed table without local-time columns, prefixed raw_."""
    return an.utc_columns_only(_rows(spark, root))


def frequent_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct table names by frequency."""
    return an.frequent_table_names(_rows(spark, root))


def employee_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Line sales per employee and local hour, for shift planning."""
    return an.employee_hourly_sales(_current(spark, root))


def open_check_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Checks still open at extraction per store and age bucket."""
    return an.open_check_ageing(_current(spark, root))


# ---- row-level data tests ---------------------------------------------------

def check_total_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Check totals outside [0, 100000]."""
    totals = _marts(spark, root).check_totals.select("guest_check_id", "check_total")
    return at.accepted_range(totals, "check_total", 0, 100000)


def stores_without_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose landed rows carry no menu item."""
    rows = _rows(spark, root)
    return (rows.groupBy("locRef").agg(F.count("miNum").alias("_items"), F.count(F.lit(1)).alias("num_rows"))
            .where("_items = 0").select("locRef", "num_rows"))


def stores_without_guest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stores that never record a number of guests, so spend per guest can't be told."""
    return at.at_least_one(_rows(spark, root), "gstCnt", by="locRef").select("locRef")


def placeholder_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder texts that stand where a table's name should."""
    return at.not_accepted_values(_rows(spark, root), "tblName", ["", " ", SENTINEL])


def clean_check_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed check rows with empty texts as NULL."""
    return tx.nullcheck_table(_rows(spark, root))


def days_without_checks(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days on which no store opened a check."""
    return an.days_without_checks(_marts(spark, root).stage_datetime)


def fact_check_count_differences(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose fact rows differ in number from their current checks."""
    marts = _marts(spark, root)
    return an.fact_check_count_differences(marts.current, marts.fct_guest_checks)


def check_balance_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current checks whose payment plus balance due differs from the total."""
    hdr = _current(spark, root).select("guestCheckId", "payTtl", "balDueTtl", "chkTtl").distinct()
    return at.expression_is_true(hdr, "payTtl + coalesce(balDueTtl, 0) = chkTtl")


def fact_fewer_rows_than_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stores where the fact does not have fewer rows than the staged lines."""
    m = _marts(spark, root)
    lines = m.stage_detail_lines.join(m.check_totals.select("guest_check_id", "region_id"),
                                      "guest_check_id", "inner")
    return at.fewer_rows_than(m.fct_guest_checks, lines, by="region_id", a_name="fact_rows",
                              b_name="line_rows")


def till_session_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Cash-drawer sessions that overlap the next one on their drawer."""
    s = read_table(spark, root, "till_sessions")
    bad = at.mutually_exclusive_ranges(s, "opened_utc", "closed_utc", partition_by="drawer_id",
                                       gaps="allowed", zero_length_range_allowed=False,
                                       tie_breaker="session_id")
    return bad.select("session_id", "drawer_id", "opened_utc", "closed_utc", "lower_bound_ok", "upper_bound_ok")


def unknown_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint values outside the five documented ones."""
    return api.unknown_endpoints(read_table(spark, root, "api_responses"))


def single_employee_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores where every landed row has the same employee."""
    return at.not_constant(_rows(spark, root), "empNum", by="locRef")


def empty_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Table names that are empty after trimming spaces."""
    return at.not_empty_string(_rows(spark, root), "tblName").select("guestCheckId", "tblName")


def menu_line_share_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose share of menu-item rows is outside [0.75, 1]."""
    return at.not_null_proportion(_rows(spark, root), "miNum", 0.75, 1.0, by="locRef")


def store_recency(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Stores whose newest extraction day is more than 3 days before the clock."""
    return at.recency(_rows(spark, root), "curUTC", "day", 3, now or DEFAULT_NOW,
                      ignore_time_component=True, by="locRef")


def unknown_store_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Successful fetches for stores missing from the registry."""
    return api.unknown_store_fetches(read_table(spark, root, "api_responses"),
                                     read_table(spark, root, "store_sites"))


def line_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers that do not step by one within a check."""
    lines = _marts(spark, root).stage_detail_lines
    bad = at.sequential_values(lines, "line_num", 1, by="guest_check_id", tie_breaker="line_item_id")
    return bad.select("guest_check_id", "line_item_id", "line_num", "previous_line_num")


def repeated_lake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed row identities occurring more than once."""
    return at.unique_combination_of_columns(_rows(spark, root), ["guestCheckLineItemId", "taxNum", "curUTC"])


def agg_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose aggregated total differs from the displayed total."""
    rows = _rows(spark, root).select("guestCheckLineItemId", "dspTtl", "aggTtl").distinct()
    return at.assert_equal(rows, "dspTtl", "aggTtl")


def flat_columns_match_set(spark: SparkSession, root: str) -> DataFrame:
    """Landed column names against the expected flat layout."""
    return at.columns_match_set(spark, _rows(spark, root), LAKE_COLUMNS)


# Accepted region names of the store registry.
STORE_REGIONS = ["Norte Verde", "Litoral Sul", "Planalto", "Vale Alto", "Serra Leste", "Delta Oeste"]


def store_registry_core_tests(spark: SparkSession, root: str) -> DataFrame:
    """Not-null, unique and accepted-value tests on the store registry."""
    s = read_table(spark, root, "store_sites")
    out = []
    for c in ["loc_ref", "store_id", "store_name"]:
        nulls = at.not_null(s, c).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
        out.append(nulls.select(F.lit("not_null").alias("test"), F.lit(c).alias("column_name"),
                                F.lit(None).cast("string").alias("value"), "n"))
    for c in ["loc_ref", "store_id"]:
        out.append(at.unique(s, c).select(F.lit("unique").alias("test"), F.lit(c).alias("column_name"),
                                          F.col(c).cast("string").alias("value"), F.col("n")))
    bad = s.where(F.col("region").isNotNull() & ~F.col("region").isin(STORE_REGIONS)).groupBy("region").agg(
        F.count(F.lit(1)).alias("n"))
    out.append(bad.select(F.lit("accepted_values").alias("test"), F.lit("region").alias("column_name"),
                          F.col("region").alias("value"), "n"))
    return reduce(lambda a, b: a.unionByName(b), out)


def revenue_center_registry_diff(spark: SparkSession, root: str) -> DataFrame:
    """Revenue centers seen on checks but not declared, and declared but not seen."""
    a = _rows(spark, root).select(F.col("locRef").alias("loc_ref"), F.col("rvcNum").alias("rvc_num"))
    b = read_table(spark, root, "store_sites").select("loc_ref", F.explode("revenue_centers").alias("rvc_num"))
    return at.equality(a, b)


def graded_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failure count and grade of each configured data test of the lake and registry."""
    rows = _rows(spark, root)
    sites = read_table(spark, root, "store_sites")
    tests = [
        ("empty_table_names", at.not_empty_string(rows, "tblName"), ">0", ">1000", None),
        ("check_balance", at.expression_is_true(
            rows.where("clsdFlag").select("guestCheckId", "payTtl", "balDueTtl", "chkTtl").distinct(),
            "payTtl + coalesce(balDueTtl, 0) = chkTtl"), ">0", ">100", None),
        ("repeated_lake_rows", at.unique_combination_of_columns(
            rows, ["guestCheckLineItemId", "taxNum", "curUTC"]), ">0", ">10000", None),
        ("menu_line_share", at.not_null_proportion(rows, "miNum", 0.75, 1.0, by="locRef"), ">0", ">5", None),
        ("store_region_accepted", at.accepted_values(sites, "region", STORE_REGIONS), ">0", ">0", None),
        ("store_id_not_null", at.not_null(sites, "store_id"), ">0", ">0", None),
    ]
    return reduce(lambda a, b: a.unionByName(b),
                  [at.grade_violations(n, v, w, e, c) for n, v, w, e, c in tests])


# ---- metric rules and scans -------------------------------------------------

def _judge(spark: SparkSession, root: str, rules: list[q.Rule]) -> DataFrame:
    """The outcome of each rule over the marts of the landed rows.

    Only the tables that the rules name are computed, from the columns that the
    rules use. The fact is written for the run when several of them read it,
    and removed again; the result holds one row per rule.
    """
    named = {r.table for r in rules}
    marts = _marts(spark, root)
    written = None
    try:
        if len(named & {"fct_guest_checks", "report_monthly_revenue", "report_top_employees", "report_region_revenue"}) > 1:
            written = lake.materialize(marts.fct_guest_checks, pl.output_root(spark, "rule_runs"), "fct_guest_checks")
            marts = mt.build_marts(_rows(spark, root), spark.read.parquet(written))
        found = q.run_rules(spark, {name: marts.table(name) for name in named}, rules).collect()
    finally:
        if written:
            lake.remove_version(spark, written)
    return spark.createDataFrame(found, q.RESULT_SCHEMA)


def required_columns_check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Required-column gate on the landed flat table."""
    return q.check_required_columns(spark, _rows(spark, root))


def column_type_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared type family of every flat column."""
    return q.check_column_types(spark, _rows(spark, root))


def mart_row_count_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension, the fact and every report must be non-empty."""
    return _judge(spark, root, q.mart_row_count_rules())


def missing_value_rules(spark: SparkSession, root: str) -> DataFrame:
    """Missing-share rules on staging and dimension columns."""
    return _judge(spark, root, q.missing_value_rules())


def duplicate_key_rules(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness rules on staging, dimension, fact and report keys."""
    return _judge(spark, root, q.duplicate_key_rules())


def range_rules(spark: SparkSession, root: str) -> DataFrame:
    """Validity-range rules on staging and dimension columns."""
    return _judge(spark, root, q.range_rules())


def report_metric_rules(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate sanity rules on the fact and reports."""
    return _judge(spark, root, q.report_metric_rules())


def freshness_rules(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Age of the newest check opening in the fact and the datetime dimension."""
    return _judge(spark, root, q.freshness_rules(now or DEFAULT_NOW))


def null_key_rules(spark: SparkSession, root: str) -> DataFrame:
    """Key columns of staging, dimensions, fact and reports that hold NULLs."""
    return _judge(spark, root, q.null_key_rules())


def dimension_schema_rules(spark: SparkSession, root: str) -> DataFrame:
    """Expected columns of the six dimensions and the families of their types."""
    families = spark.createDataFrame([(t, c, f) for t, columns in q.DIMENSION_COLUMNS.items() for c, f in columns.items()],
                                     "table_name string, column_name string, family string")
    found = _judge(spark, root, q.dimension_schema_rules())
    return families.join(found, ["table_name", "column_name"]).select("table_name", "column_name", "family", "value", "outcome")


def expire_table_versions(spark: SparkSession, root: str, out: str | None = None, keep: int = 3) -> DataFrame:
    """Publish the landed rows once per landing month, each time as a new version of one table of
    which the newest ``keep`` stay readable; returns one row per version."""
    rows, month = _rows(spark, root), F.trunc("curUTC", "month")
    months = [r.month for r in rows.select(month.alias("month")).distinct().orderBy("month").collect()]
    table = lake.PublishedTable(spark, out or pl.output_root(spark, f"published-{uuid.uuid4().hex[:12]}"), "check_rows", keep)
    found = []
    for number, first in enumerate(months, 1):
        end = (first + dt.timedelta(days=32)).replace(day=1)
        version = table.publish(rows.where((F.col("curUTC") >= F.lit(first)) & (F.col("curUTC") < F.lit(end))))
        with table.reading(version) as published:
            found.append((number, first, published.count(), version))
    readable = set(table.versions())
    return spark.createDataFrame([(n, m, c, v in readable) for n, m, c, v in found], "version int, month date, num_rows long, readable boolean")


def profile_check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the landed flat table."""
    return q.profile_table(_rows(spark, root))


def scan_sources_suite(spark: SparkSession, root: str) -> DataFrame:
    """Source quality suite over the seven staged tables."""
    return _judge(spark, root, q.sources_suite())


def scan_transform_suite(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Transform quality suite over the six dimensions."""
    return _judge(spark, root, q.transform_suite(now or DEFAULT_NOW))


def scan_report_suite(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Report quality suite over the fact and the four reports."""
    return _judge(spark, root, q.report_suite(now or DEFAULT_NOW))


# ---- back-office API -------------------------------------------------------

def _api(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def api_request_grid(spark: SparkSession, root: str, bus_date="2024-11-01") -> DataFrame:
    """Requests of one business date: every endpoint for every registered store."""
    return api.request_grid(read_table(spark, root, "store_sites"), bus_date)


def api_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and two parameters of each request URL."""
    return api.url_parts(_api(spark, root))


def api_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Fetches, requests and retries per endpoint and status."""
    return api.fetch_health(_api(spark, root))


def latest_fetch_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest attempt per endpoint, store and business date."""
    return api.latest_fetch_per_key(_api(spark, root))


def archive_api_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest successful fetch per endpoint, store and date, written as one folder
    per endpoint partitioned by store and date (under ``out`` or the shared output
    folder) and read back from there."""
    target = out or pl.output_root(spark, f"api_archive-{uuid.uuid4().hex[:12]}")
    api.write_archive(api.archive_responses(_api(spark, root)), target)
    return api.read_archive(spark, target)


def normalize_cash_management_responses(spark: SparkSession, root: str) -> DataFrame:
    """Cash-management bodies flattened to one row per fetch."""
    return api.normalize_cash_management(_api(spark, root))


def union_endpoint_records(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, transactions and charge-backs of the archive in one table."""
    return api.union_endpoint_records(api.archive_responses(_api(spark, root)))


def fetch_coverage_parity(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose guest-check and transaction fetch counts differ."""
    return api.coverage_parity(_api(spark, root))


def scan_tables_by_pattern(spark: SparkSession, root: str, table_pattern: str = "%s%",
                           exclude: str = "check%") -> DataFrame:
    """Union of the catalog tables matching a pattern (the input tables named as views)."""
    lake.register_views(spark, root, ["check_docs", "check_rows", "api_responses", "till_sessions", "store_sites"])
    return lake.scan_tables_by_pattern(spark, table_pattern, exclude)


def lake_vs_documents_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per store, lake rows against new document rows on the store-days both hold.

    Both sides are first reduced to row counts per store-day (the document side
    without generating its flat rows), so only one small row per store-day is
    joined and summed.
    """
    lake_days = _rows(spark, root).groupBy("locRef", "curUTC").agg(F.count(F.lit(1)).alias("count_a"))
    doc_days = fl.flat_row_counts(_docs(spark, root)).withColumnRenamed("num_rows", "count_b")
    shared = lake_days.join(doc_days, ["locRef", "curUTC"], "inner")
    per_store = shared.groupBy("locRef").agg(F.sum("count_a").cast("bigint").alias("count_a"),
                                             F.sum("count_b").cast("bigint").alias("count_b"))
    return (per_store.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))
            .where(F.col("diff_count") > 0))


EXPIRE_TABLE_VERSIONS_SQL = """
SELECT row_number() OVER (ORDER BY month)::INT AS version, month, num_rows, row_number() OVER (ORDER BY month DESC) <= 3 AS readable
FROM (SELECT date_trunc('month', curUTC)::DATE AS month, count(*) AS num_rows FROM check_rows GROUP BY 1)"""

# Reference SQL (DuckDB) for the flat-table profile.
PROFILE_CHECK_ROWS_SQL = q.profile_sql("check_rows", FLAT_SCHEMA + [("year", "int"), ("month", "int"), ("day", "int")])


# Reference SQL (DuckDB) for the row-level tests above, over views named after
# the input tables; the mart layers come from ``marts.mart_sql``.
CHECK_TOTAL_RANGE_VIOLATIONS_SQL = mt.mart_sql(
    "SELECT guest_check_id, check_total FROM check_totals WHERE check_total < 0 OR check_total > 100000")

STORES_WITHOUT_MENU_ITEMS_SQL = """
SELECT locRef, count(*) AS num_rows FROM check_rows GROUP BY locRef HAVING count(miNum) = 0"""

CHECK_BALANCE_VIOLATIONS_SQL = mt.mart_sql("""
SELECT * FROM (SELECT DISTINCT guestCheckId, payTtl, balDueTtl, chkTtl FROM current_check_rows)
WHERE NOT (payTtl + coalesce(balDueTtl, 0) = chkTtl)""")

FACT_FEWER_ROWS_THAN_LINES_SQL = mt.mart_sql("""
SELECT * FROM (
  SELECT region_id, coalesce(sum(a), 0) AS fact_rows, coalesce(sum(b), 0) AS line_rows,
         CASE WHEN coalesce(sum(a), 0) > coalesce(sum(b), 0) THEN coalesce(sum(a), 0) - coalesce(sum(b), 0)
              WHEN coalesce(sum(a), 0) = coalesce(sum(b), 0) THEN 1 ELSE 0 END AS row_count_delta
  FROM (SELECT region_id, 1 AS a, 0 AS b FROM fct_guest_checks
        UNION ALL SELECT t.region_id, 0, 1 FROM stage_detail_lines l JOIN check_totals t USING (guest_check_id))
  GROUP BY region_id) WHERE row_count_delta > 0""")

TILL_SESSION_OVERLAPS_SQL = """
WITH w AS (SELECT session_id, drawer_id, opened_utc, closed_utc,
                  lead(opened_utc) OVER (PARTITION BY drawer_id ORDER BY opened_utc, closed_utc, session_id) AS nxt,
                  row_number() OVER (PARTITION BY drawer_id ORDER BY opened_utc, closed_utc, session_id) AS rn,
                  count(*) OVER (PARTITION BY drawer_id) AS n FROM till_sessions),
f AS (SELECT session_id, drawer_id, opened_utc, closed_utc, coalesce(opened_utc < closed_utc, false) AS lower_bound_ok,
             CASE WHEN rn = n THEN true ELSE coalesce(closed_utc <= nxt, false) END AS upper_bound_ok FROM w)
SELECT * FROM f WHERE NOT lower_bound_ok OR NOT upper_bound_ok"""

SINGLE_EMPLOYEE_STORES_SQL = """
SELECT locRef, min(empNum) AS empNum FROM check_rows GROUP BY locRef HAVING count(DISTINCT empNum) = 1"""

EMPTY_TABLE_NAMES_SQL = "SELECT guestCheckId, tblName FROM check_rows WHERE trim(tblName, ' ') = ''"

MENU_LINE_SHARE_OUTLIERS_SQL = """
SELECT locRef, count(miNum) / count(*) AS share FROM check_rows GROUP BY locRef
HAVING count(miNum) / count(*) < 0.75 OR count(miNum) / count(*) > 1"""

STORE_RECENCY_SQL = """
SELECT locRef, max(curUTC) AS most_recent, CAST(TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 3 DAY AS DATE) AS threshold
FROM check_rows GROUP BY locRef
HAVING max(curUTC) < CAST(TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 3 DAY AS DATE)"""

LINE_NUMBER_GAPS_SQL = mt.mart_sql("""
SELECT guest_check_id, line_item_id, line_num, previous_line_num FROM (
  SELECT *, lag(line_num) OVER (PARTITION BY guest_check_id ORDER BY line_num NULLS FIRST, line_item_id NULLS FIRST) AS previous_line_num
  FROM stage_detail_lines)
WHERE NOT (line_num = previous_line_num + 1)""")

REPEATED_LAKE_ROWS_SQL = """
SELECT guestCheckLineItemId, taxNum, curUTC, count(*) AS num_rows FROM check_rows
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

AGG_TOTAL_MISMATCHES_SQL = """
SELECT DISTINCT guestCheckLineItemId, dspTtl, aggTtl FROM check_rows WHERE dspTtl IS DISTINCT FROM aggTtl"""

REVENUE_CENTER_REGISTRY_DIFF_SQL = """
WITH a AS (SELECT locRef AS loc_ref, rvcNum AS rvc_num FROM check_rows),
b AS (SELECT loc_ref, unnest(revenue_centers) AS rvc_num FROM store_sites)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""

STORE_REGISTRY_CORE_TESTS_SQL = """
SELECT 'not_null' AS test, 'loc_ref' AS column_name, NULL::VARCHAR AS value, count(*) AS n FROM store_sites
  WHERE loc_ref IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null', 'store_id', NULL, count(*) FROM store_sites WHERE store_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'not_null', 'store_name', NULL, count(*) FROM store_sites WHERE store_name IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'unique', 'loc_ref', loc_ref, count(*) FROM store_sites WHERE loc_ref IS NOT NULL
  GROUP BY loc_ref HAVING count(*) > 1
UNION ALL SELECT 'unique', 'store_id', store_id, count(*) FROM store_sites WHERE store_id IS NOT NULL
  GROUP BY store_id HAVING count(*) > 1
UNION ALL SELECT 'accepted_values', 'region', region, count(*) FROM store_sites
  WHERE region IS NOT NULL AND region NOT IN ('Norte Verde', 'Litoral Sul', 'Planalto', 'Vale Alto', 'Serra Leste',
                                              'Delta Oeste') GROUP BY region"""


# ---- reconciliation and store activity ---------------------------------------

def api_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests for every endpoint, store and day that the archive lacks."""
    return api.backfill_requests(_api(spark, root), read_table(spark, root, "store_sites"))


def invoice_check_match(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal invoices beside their guest checks, with what is unmatched on either side."""
    return rc.match_invoices(read_table(spark, root, "fiscal_invoices"), _current(spark, root))


def unsettled_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per store that ended pending or cancelled."""
    return rc.unsettled_invoices(read_table(spark, root, "fiscal_invoices"))


def store_month_statement(spark: SparkSession, root: str) -> DataFrame:
    """Checks, fiscal invoices and charge-backs per store and month."""
    marts = _marts(spark, root)
    records = api.union_endpoint_records(api.archive_responses(_api(spark, root)))
    return rc.store_month_statement(marts.check_totals, marts.current, read_table(spark, root, "fiscal_invoices"), records,
                                    read_table(spark, root, "store_sites"))


def monthly_tax_return(spark: SparkSession, root: str) -> DataFrame:
    """Taxable sales and tax collected per store, month and tax code."""
    return rc.monthly_tax_return(_current(spark, root))


def drawers_open_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Cash drawers open per store and clock hour, idle hours included."""
    return act.drawers_open_by_hour(read_table(spark, root, "till_sessions"))


def menu_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Menu items sold on the same checks, with their lift."""
    return act.menu_item_pairs(_marts(spark, root).stage_detail_lines)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and payments per business month, as known at the end of every landing month."""
    return hs.revenue_restatements(_rows(spark, root))


def invoice_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Which status each fiscal invoice had from when to when."""
    return hs.invoice_status_history(read_table(spark, root, "fiscal_invoices"))


def employee_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Working shifts of each employee and store, from the times of their check lines."""
    return pn.employee_shifts(_current(spark, root))


def forecast_daily_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks that each store should expect on each of the next 14 days."""
    return pn.forecast_daily_checks(daily_store_revenue(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, guests and employees for the chain, each region, city and store."""
    return pn.revenue_rollup(check_totals(spark, root), read_table(spark, root, "store_sites"))


def document_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the raw documents with its value types, frequency and days seen."""
    return inv.document_field_inventory(_docs(spark, root))


def check_docs_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Documents, pages, resent copies and delay per store and day of arrival."""
    return act.document_arrivals(_docs(spark, root))


# ---- end-to-end refreshes ---------------------------------------------------

def refresh_guest_check_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild and write every mart layer from the landed lake; returns the written fact.

    Tables go under ``out``, or under the session's shared output folder.
    """
    target = out or pl.output_root(spark, f"guest_check_marts-{uuid.uuid4().hex[:12]}")
    layers = pl.refresh_guest_check_marts(spark, _rows(spark, root), target)
    return layers.tables["fct_guest_checks"]


def gated_mart_refresh(spark: SparkSession, root: str, out: str | None = None, now=None,
                       fail_on: str = "warn") -> DataFrame:
    """Flatten, land, build and scan each layer, stopping at the first unclean scan."""
    target = out or pl.output_root(spark, f"gated_refresh-{uuid.uuid4().hex[:12]}")
    return pl.gated_mart_refresh(spark, _docs(spark, root), target, now or DEFAULT_NOW, fail_on)
