"""Reconciliation and activity jobs: against SQL on whole tables, and worked out by hand on small ones."""

from __future__ import annotations

import datetime as dt

import pytest

from checkmart import jobs
from checkmart.plans import activity as act
from checkmart.plans import reconciliation as rc
from checkmart.sources import api
from tests.conftest import assert_same_rows, data_root

SQL = {
    jobs.api_backfill_requests: api.BACKFILL_REQUESTS_SQL,
    jobs.invoice_check_match: rc.MATCH_INVOICES_SQL,
    jobs.unsettled_invoices: rc.UNSETTLED_INVOICES_SQL,
    jobs.monthly_tax_return: rc.MONTHLY_TAX_RETURN_SQL,
    jobs.store_month_statement: rc.STORE_MONTH_STATEMENT_SQL,
    jobs.drawers_open_by_hour: act.DRAWERS_OPEN_BY_HOUR_SQL,
    jobs.menu_item_pairs: act.MENU_ITEM_PAIRS_SQL,
    jobs.check_docs_arrival_profile: act.DOCUMENT_ARRIVALS_SQL,
}


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_equals_sql(spark, job):
    assert_same_rows(job(spark, data_root("odd")), SQL[job], data_root("odd"))


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_gaps_know_their_last_attempt(spark):
    log = [(1, "/a/x/", "s1", at(1, 0).date(), at(5, 1), 500, None), (2, "/a/x", "s1", at(1, 0).date(), at(5, 2), 404, "{}"),
           (3, "/a/x", "s1", at(3, 0).date(), at(5, 3), 200, "{}"), (4, "/a/x", "s2", at(3, 0).date(), at(5, 3), 200, None)]
    fetches = spark.createDataFrame(log, "fetch_id long, endpoint string, store_id string, bus_date date, requested_utc timestamp_ntz, http_status int, body string")
    stores = spark.createDataFrame([("s1",), ("s1",), ("s2",)], "store_id string")
    found = {(r.store_id, r.bus_date.day): (r.num_fetches, r.last_http_status) for r in api.backfill_requests(fetches, stores, ["/a/x"]).collect()}
    assert found == {("s1", 1): (2, 404), ("s1", 2): (0, None), ("s2", 1): (0, None), ("s2", 2): (0, None), ("s2", 3): (1, 200)}
    assert api.backfill_requests(fetches.limit(0), stores).count() == 0


def test_every_invoice_and_check_is_accounted_for(spark):
    invoices = spark.createDataFrame(
        [(1, 10, 7, at(1, 0), "pending", 5), (2, 10, 7, at(2, 0), "issued", 6), (3, 11, 7, at(1, 0), None, 1), (4, 12, None, at(1, 0), "x", 2),
         (5, 13, 99, at(1, 0), " Cancelled ", 3)],
        "record_id long, invoiceId long, guestCheckId long, requested_utc timestamp_ntz, status string, total long"
    ).selectExpr("*", "'s' as store_id", "date'2024-03-01' as bus_date")
    checks = spark.createDataFrame([(7, 50), (7, None), (8, 60), (None, 70)], "guestCheckId long, chkTtl long")
    found = {(r.outcome, r.guestCheckId, r.invoiceId, r.invoice_total, r.check_total) for r in rc.match_invoices(invoices, checks).collect()}
    assert found == {("matched", 7, 10, 6, 50), ("matched", 7, 11, 1, 50), ("invoice_only", None, 12, 2, None), ("invoice_only", 99, 13, 3, None),
                     ("check_only", 8, None, None, 60)}
    assert [(r.status, r.num_invoices) for r in rc.unsettled_invoices(invoices).collect()] == [("cancelled", 1)]


def test_sessions_are_split_at_full_hours(spark):
    rows = [("a", "d1", at(1, 8, 30), at(1, 10)), ("a", "d1", at(1, 9), at(1, 9, 15)), ("b", "d2", at(1, 11, 59), at(1, 12, 1)),
            ("a", "d3", at(1, 7), None), ("c", "d4", at(1, 5), at(1, 5))]
    sessions = spark.createDataFrame(rows, "loc_ref string, drawer_id string, opened_utc timestamp_ntz, closed_utc timestamp_ntz")
    found = {(r.loc_ref, r.hour_utc.hour): (r.drawers_open, r.open_minutes) for r in act.drawers_open_by_hour(sessions).collect()}
    idle = {(s, h): (0, 0.0) for s in "ab" for h in range(8, 13)}
    assert found == idle | {("a", 8): (1, 30.0), ("a", 9): (1, 75.0), ("b", 11): (1, 1.0), ("b", 12): (1, 1.0)}


def test_long_checks_are_paired_in_blocks(spark):
    lines = spark.createDataFrame([(1, p) for p in range(25)] + [(2, 3), (2, 4), (2, 4), (3, 4), (4, None), (None, 5)], "guest_check_id long, product_id long")
    whole, cut = ({tuple(r) for r in act.menu_item_pairs(lines, block).collect()} for block in (200, 4))
    assert whole == cut and len(whole) == 25 * 24 / 2
    assert (3, 4, 2, 2 * 3 / (2 * 3)) in whole and (0, 1, 1, 3.0) in whole


def test_the_first_arrival_is_the_page(spark):
    # Bodies made up for the test.
    page = '{"curUTC":"2024-03-01T10:00:00","locRef":"a","guestChecks":[%s]}'
    rows = [("p2", at(2, 0), page % ""), ("p1", at(1, 11), page % ""), ("p3", at(1, 12), page % "{}"), ("p4", at(2, 1), page % ""),
            ("p5", at(2, 1), '{"locRef":"a"}'), ("p6", at(2, 1), None), ("p7", at(2, 1), (page % "") + "]")]
    found = act.document_arrivals(spark.createDataFrame(rows, "doc_path string, received_utc timestamp_ntz, body string")).orderBy("received_date").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 2, 0, 5400.0, 7200.0), (0, 0, 2, None, None)]
