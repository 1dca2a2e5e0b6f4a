"""Analytics, API and row-level test jobs against independent DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from checkmart import jobs
from checkmart.plans import analytics as an
from checkmart.plans import marts as mt
from checkmart.sources import api
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (jobs.line_surrogate_keys, an.LINE_SURROGATE_KEYS_SQL),
    (jobs.check_net_amounts, mt.mart_sql(an.CHECK_NET_AMOUNTS_BODY)),
    (jobs.spend_per_guest, mt.mart_sql(an.SPEND_PER_GUEST_BODY)),
    (jobs.check_total_histogram, mt.mart_sql(an.CHECK_TOTAL_HISTOGRAM_BODY)),
    (jobs.reextracted_checks, an.REEXTRACTED_CHECKS_SQL),
    (jobs.tax_reconciliation, mt.mart_sql(an.TAX_RECONCILIATION_BODY)),
    (jobs.table_turnover, mt.mart_sql(an.TABLE_TURNOVER_BODY)),
    (jobs.till_session_summary, an.TILL_SESSION_SUMMARY_SQL),
    (jobs.late_arrival_profile, mt.mart_sql(an.LATE_ARRIVAL_PROFILE_BODY)),
    (jobs.hour_of_day_profile, mt.mart_sql(an.HOUR_OF_DAY_PROFILE_BODY)),
    (jobs.daily_store_revenue, mt.mart_sql(an.DAILY_STORE_REVENUE_BODY)),
    (jobs.frequent_table_names, an.FREQUENT_TABLE_NAMES_SQL),
    (jobs.discount_reason_summary, mt.mart_sql(an.DISCOUNT_REASON_SUMMARY_BODY)),
    (jobs.tender_type_totals, mt.mart_sql(an.TENDER_TYPE_TOTALS_BODY)),
    (jobs.error_code_counts, mt.mart_sql(an.ERROR_CODE_COUNTS_BODY)),
    (jobs.store_distance_pairs, an.STORE_DISTANCE_PAIRS_SQL),
    (jobs.line_kind_pivot, mt.mart_sql(an.LINE_KIND_PIVOT_BODY)),
    (jobs.api_request_grid, api.API_REQUEST_GRID_SQL),
    (jobs.api_url_parts, api.API_URL_PARTS_SQL),
    (jobs.api_fetch_health, api.API_FETCH_HEALTH_SQL),
    (jobs.latest_fetch_per_key, api.LATEST_FETCH_PER_KEY_SQL),
    (jobs.archive_api_responses, api.ARCHIVE_API_RESPONSES_SQL),
    (jobs.unknown_endpoints, api.UNKNOWN_ENDPOINTS_SQL),
    (jobs.unknown_store_fetches, api.UNKNOWN_STORE_FETCHES_SQL),
    (jobs.fetch_coverage_parity, api.FETCH_COVERAGE_PARITY_SQL),
    (jobs.check_total_range_violations, jobs.CHECK_TOTAL_RANGE_VIOLATIONS_SQL),
    (jobs.stores_without_menu_items, jobs.STORES_WITHOUT_MENU_ITEMS_SQL),
    (jobs.check_balance_violations, jobs.CHECK_BALANCE_VIOLATIONS_SQL),
    (jobs.fact_fewer_rows_than_lines, jobs.FACT_FEWER_ROWS_THAN_LINES_SQL),
    (jobs.till_session_overlaps, jobs.TILL_SESSION_OVERLAPS_SQL),
    (jobs.single_employee_stores, jobs.SINGLE_EMPLOYEE_STORES_SQL),
    (jobs.empty_table_names, jobs.EMPTY_TABLE_NAMES_SQL),
    (jobs.menu_line_share_outliers, jobs.MENU_LINE_SHARE_OUTLIERS_SQL),
    (jobs.store_recency, jobs.STORE_RECENCY_SQL),
    (jobs.line_number_gaps, jobs.LINE_NUMBER_GAPS_SQL),
    (jobs.repeated_lake_rows, jobs.REPEATED_LAKE_ROWS_SQL),
    (jobs.agg_total_mismatches, jobs.AGG_TOTAL_MISMATCHES_SQL),
    (jobs.revenue_center_registry_diff, jobs.REVENUE_CENTER_REGISTRY_DIFF_SQL),
    (jobs.store_registry_core_tests, jobs.STORE_REGISTRY_CORE_TESTS_SQL),
    (jobs.profile_check_rows, jobs.PROFILE_CHECK_ROWS_SQL),
    (jobs.employee_hourly_sales, mt.mart_sql(an.EMPLOYEE_HOURLY_SALES_BODY)),
    (jobs.open_check_ageing, mt.mart_sql(an.OPEN_CHECK_AGEING_BODY)),
    (jobs.fact_measures_long, mt.mart_sql(an.FACT_MEASURES_LONG_BODY)),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_checks_within_tolerance(spark, dataset):
    root = data_root(dataset)
    con = duck(root)
    exact = {(r[0], r[1], r[2]): r[3] for r in con.execute(
        "SELECT locRef, CAST(year(opnBusDt) AS INT), CAST(month(opnBusDt) AS INT), count(DISTINCT guestCheckId) "
        "FROM check_rows WHERE opnBusDt IS NOT NULL GROUP BY 1, 2, 3").fetchall()}
    approx = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_monthly_distinct_checks(spark, root).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_check_total_quantiles_within_rank_tolerance(spark, dataset):
    import math
    root = data_root(dataset)
    totals = {}
    for r in jobs.fct_guest_checks(spark, root).select("region_id", "check_total").collect():
        if r[1] is not None:
            totals.setdefault(r[0], []).append(float(r[1]))
    for region, n, p50, p90 in jobs.check_total_quantiles(spark, root).collect():
        values = sorted(totals[region])
        assert n == len(values)
        for q, got in ((0.5, float(p50)), (0.9, float(p90))):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_store_distance_pairs_are_symmetric_and_skip_self(spark):
    rows = jobs.store_distance_pairs(spark, data_root("sf0.1")).collect()
    d = {(r.loc_ref_a, r.loc_ref_b): (r.distance_mi, r.distance_km) for r in rows}
    assert all(a != b for a, b in d)
    for (a, b), (mi, km) in d.items():
        assert abs(d[(b, a)][0] - mi) < 1e-9 and abs(km - mi * 1.60934) < 1e-9


def test_days_without_checks(spark):
    opened = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 1),), (dt.date(2024, 3, 1),)], "date date")
    assert sorted(r.date_day for r in an.days_without_checks(opened).collect()) == [dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    assert an.days_without_checks(opened.limit(0)).collect() == []


def test_fact_check_count_differences(spark):
    current = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", None)], "locRef string, guestCheckId int")
    fct = spark.createDataFrame([("a", 1), ("b", 3), (None, 4)], "region_id string, guest_check_id int")
    assert [tuple(r) for r in an.fact_check_count_differences(current, fct).collect()] == [("a", 2, 1, 1)]


def test_clean_check_rows(spark):
    root = data_root("sf0.001")
    con = duck(root)
    texts = [c for c, kind, *_ in con.execute("DESCRIBE check_rows").fetchall() if kind == "VARCHAR"]
    assert con.execute("SELECT count(*) FROM check_rows WHERE tblName = ''").fetchone()[0] > 0
    cleaned = ", ".join(f"nullif(\"{c}\", '') AS \"{c}\"" for c in texts)
    assert_same_rows(jobs.clean_check_rows(spark, root), f"SELECT * REPLACE ({cleaned}) FROM check_rows", root)
