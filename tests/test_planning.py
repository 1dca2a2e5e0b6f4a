"""Histories, shifts, forecasts, roll-ups and the field inventory: against SQL, and worked out by hand on small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from checkmart import jobs
from checkmart.operators.neighbors import with_runs
from checkmart.plans import history as hs
from checkmart.plans import inventory as inv
from checkmart.plans import planning as pn
from tests.conftest import assert_same_rows, data_root

SQL = {
    jobs.document_field_inventory: inv.DOCUMENT_FIELD_INVENTORY_SQL,
    jobs.employee_shifts: pn.EMPLOYEE_SHIFTS_SQL,
    jobs.invoice_status_history: hs.INVOICE_STATUS_HISTORY_SQL,
    jobs.revenue_restatements: hs.REVENUE_RESTATEMENTS_SQL,
    jobs.revenue_rollup: pn.REVENUE_ROLLUP_SQL,
}


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_equals_sql(spark, job):
    assert_same_rows(job(spark, data_root("odd")), SQL[job], data_root("odd"))


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_runs_continue_across_slices(spark, slices):
    values = {None: "ab", "x": "aabbbacc" * 6, "y": "a", "z": "a" * 30}
    rows = [(g, i, v) for g, text in values.items() for i, v in enumerate(text)]
    expected = []
    for g, text in values.items():
        run = 1
        for i, v in enumerate(text):
            run += i > 0 and text[i - 1] != v
            expected.append((g, i, run))
    df = spark.createDataFrame(rows, "g string, i int, v string").repartition(5)
    found = with_runs(df, ["g"], ["i"], ["v"], F.col("v") != F.col("_nb_v"), num_slices=slices)
    assert {(r.g, r.i, r.run_no) for r in found.collect()} == set(expected)
    assert with_runs(df.limit(0), ["g"], ["i"], ["v"], F.lit(True)).count() == 0


def test_a_status_that_returns_begins_a_new_period(spark):
    rows = [(1, 7, at(1), "Pending", 5), (2, 7, at(2), "pending ", 6), (3, 7, at(3), None, 6), (4, 7, at(3), "pending", 7), (5, 8, at(1), None, None)]
    invoices = spark.createDataFrame(rows, "record_id long, invoiceId long, requested_utc timestamp_ntz, status string, total long")
    assert sorted((tuple(r) for r in hs.invoice_status_history(invoices).collect()), key=lambda r: r[:2]) == [
        (7, 1, "pending", at(1), at(3), 2, 6), (7, 2, None, at(3), at(3), 1, 6), (7, 3, "pending", at(3), None, 1, 7), (8, 1, None, at(1), None, 1, None)]


def test_late_checks_restate_earlier_months(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    rows = [(1, at(1), jan, jan, 10, 4), (1, at(1), jan, jan, 10, 4), (1, at(2), feb, jan, 12, None), (2, at(1), feb, feb, 5, 5),
            (3, None, mar, None, None, None), (2, at(2), mar, jan, 5, 5), (1, None, mar, feb, 99, 99), (None, at(9), mar, jan, 7, 7)]
    landed = spark.createDataFrame(
        [(*r[:4], *(None if v is None else Decimal(v) for v in r[4:])) for r in rows],
        "guestCheckId long, lastUpdatedUTC timestamp_ntz, curUTC date, opnBusDt date, chkTtl decimal(18,6), payTtl decimal(18,6)")
    found = {tuple(r[:2]): tuple(int(v) for v in r[2:]) for r in hs.revenue_restatements(landed).collect()}
    assert found == {(jan, jan): (1, 10, 4, 10, 4), (feb, jan): (1, 12, 0, 2, -4), (feb, feb): (1, 5, 5, 5, 5),
                     (mar, jan): (2, 17, 5, 5, 5), (mar, None): (1, 0, 0, 0, 0)}


def test_a_shift_ends_with_a_break_of_over_four_hours(spark):
    rows = [("a", 1, 10, 1, at(1, 20), 5), ("a", 1, 10, 1, at(1, 20), 5), ("a", 1, None, 2, at(2, 0), None), ("a", 1, 11, 3, at(2, 4, 1), None),
            ("b", 1, 10, 4, at(1, 21), 2), ("a", None, 10, 5, at(1, 21), 2), ("a", 1, 10, 6, None, 2)]
    lines = spark.createDataFrame(rows, "locRef string, chkEmpNum long, guestCheckId long, guestCheckLineItemId long, detailUTC timestamp_ntz, dspTtl long")
    assert {tuple(r) for r in pn.employee_shifts(lines).collect()} == {
        ("a", 1, at(1, 20), at(2, 0), 2, 1, 5), ("a", 1, at(2, 4, 1), at(2, 4, 1), 1, 1, 0), ("b", 1, at(1, 21), at(1, 21), 1, 1, 2)}


def test_forecast_is_no_worse_than_weekday_means(spark):
    daily = [tuple(r) for r in jobs.daily_store_revenue(spark, data_root("sf0.01")).select("loc_ref", "date_day", "num_checks").collect()]
    last = max(day for _, day, _ in daily)
    schema = "loc_ref string, date_day date, num_checks long"
    for weeks_ago in (2, 10, 20):
        cut = last - dt.timedelta(weeks=weeks_ago)
        known = {(s, d): n for s, d, n in daily}
        earlier = spark.createDataFrame([r for r in daily if r[1] <= cut], schema)
        ours = plain = 0.0
        for r in pn.forecast_daily_checks(earlier).collect():
            truth = known[r.loc_ref, r.date_day]
            same_day = [known[r.loc_ref, day] for w in range(1, 11) if cut - dt.timedelta(weeks=8) < (day := r.date_day - dt.timedelta(weeks=w)) <= cut]
            assert len(same_day) == 8
            ours += (r.expected_checks - truth) ** 2
            plain += (sum(same_day) / 8 - truth) ** 2
        assert ours <= 1.05 * plain


def test_forecast_of_closed_stores_and_short_histories(spark):
    schema = "loc_ref string, date_day date, num_checks long"
    days = [at(d).date() for d in range(1, 4)]
    known = spark.createDataFrame([("open", d, 4) for d in days] + [("never", d, 0) for d in days], schema)
    found = pn.forecast_daily_checks(known).collect()
    assert len(found) == 28 and {(r.loc_ref, r.expected_checks) for r in found} == {("open", 4.0), ("never", 0.0)}
    assert {r.expected_checks for r in pn.forecast_daily_checks(known.where("loc_ref = 'never'")).collect()} == {0.0}
    assert pn.forecast_daily_checks(known.limit(0)).count() == 0


def test_roll_up_counts_an_employee_once_above_the_stores(spark):
    totals = spark.createDataFrame([("a", at(1), 1, 2, 10), ("b", at(2), 1, None, 5), ("c", at(3), 2, 1, None), ("x", None, None, None, None)],
                                   "region_id string, datetime_id timestamp_ntz, employee_id long, guest_count long, check_total long")
    stores = spark.createDataFrame([("a", "S", " Rio"), ("b", "S", "RIO "), ("c", None, None)], "loc_ref string, region string, city string")
    found = {tuple(r[:4]) + (r.month and r.month.month,): (r.num_checks, r.guests, int(r.revenue), r.num_employees)
             for r in pn.revenue_rollup(totals, stores).collect()}
    assert found == {
        ("chain", None, None, None, 3): (3, 3, 15, 2), ("region", "S", None, None, 3): (2, 2, 15, 1), ("region", None, None, None, 3): (1, 1, 0, 1),
        ("city", "S", "rio", None, 3): (2, 2, 15, 1), ("city", None, None, None, 3): (1, 1, 0, 1), ("store", "S", "rio", "a", 3): (1, 2, 10, 1),
        ("store", "S", "rio", "b", 3): (1, 0, 5, 1), ("store", None, None, "c", 3): (1, 1, 0, 1),
        ("chain", None, None, None, None): (1, 0, 0, 0), ("region", None, None, None, None): (1, 0, 0, 0),
        ("city", None, None, None, None): (1, 0, 0, 0), ("store", None, None, "x", None): (1, 0, 0, 0)}


def test_every_field_is_found_at_any_depth(spark):
    # Bodies made up for the test.
    bodies = ['{"curUTC":"2024-03-02T10","a":[1,"x",[null]],"b ":{}}', '{"curUTC":"2024-03-02T10","a":[1,"x",[null]],"b ":{}}', '{"a":[],"\\ud800":true}',
              '{"curUTC":"2024-03-01","a":2}', '{"a":1} ]', '[{"a":1}]', '{"a":NaN}', "", None]
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "doc_path string, body string")
    found = {tuple(r[:2]): tuple(r[2:4]) + tuple(d and d.day for d in r[4:]) for r in inv.document_field_inventory(docs).collect()}
    assert found == {
        ("curUTC", "string"): (2, 2, 1, 2), ("a", "array"): (2, 2, 2, 2), ("a", "number"): (1, 1, 1, 1), ("a[]", "number"): (1, 1, 2, 2),
        ("a[]", "string"): (1, 1, 2, 2), ("a[]", "array"): (1, 1, 2, 2), ("a[][]", "null"): (1, 1, 2, 2), ("b ", "object"): (1, 1, 2, 2),
        ("?", "boolean"): (1, 1, None, None)}
