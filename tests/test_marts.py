"""Staging, dimensions, fact and reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from checkmart import jobs
from checkmart.plans import marts as mt
from checkmart.plans import staging as stg
from tests.conftest import assert_same_rows, data_root

CASES = [
    (jobs.stage_datetime, stg.STAGE_DATETIME_SQL),
    (jobs.stage_employee, stg.STAGE_EMPLOYEE_SQL),
    (jobs.stage_product, stg.STAGE_PRODUCT_SQL),
    (jobs.stage_restaurant, stg.STAGE_RESTAURANT_SQL),
    (jobs.stage_table, stg.STAGE_TABLE_SQL),
    (jobs.stage_taxes, stg.STAGE_TAXES_SQL),
    (jobs.stage_detail_lines, stg.STAGE_DETAIL_LINES_SQL),
    (jobs.dim_datetime, mt.DIM_DATETIME_SQL),
    (jobs.dim_employee, mt.DIM_EMPLOYEE_SQL),
    (jobs.dim_product, mt.DIM_PRODUCT_SQL),
    (jobs.dim_restaurant, mt.DIM_RESTAURANT_SQL),
    (jobs.dim_table, mt.DIM_TABLE_SQL),
    (jobs.dim_tax, mt.DIM_TAX_SQL),
    (jobs.check_totals, mt.CHECK_TOTALS_SQL),
    (jobs.fct_guest_checks, mt.FCT_GUEST_CHECKS_SQL),
    (jobs.report_monthly_revenue, mt.REPORT_MONTHLY_REVENUE_SQL),
    (jobs.report_top_employees, mt.REPORT_TOP_EMPLOYEES_SQL),
    (jobs.report_top_products, mt.REPORT_TOP_PRODUCTS_SQL),
    (jobs.report_region_revenue, mt.REPORT_REGION_REVENUE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fact_invariants(spark, dataset):
    from pyspark.sql import functions as F

    from checkmart.sources.tables import read_table
    m = mt.build_marts(read_table(spark, data_root(dataset), "check_rows"))
    checks = m.current.where(F.col("guestCheckId").isNotNull()).select("guestCheckId").distinct().count()
    assert m.fct_guest_checks.count() == checks == m.fct_guest_checks.select("guest_check_id").distinct().count()
    fact_sales = m.fct_guest_checks.agg(F.sum("total_sales")).first()[0]
    line_sales = m.stage_detail_lines.where(F.col("guest_check_id").isNotNull()).agg(F.sum("total")).first()[0]
    assert fact_sales == line_sales
    fact_taxes = m.fct_guest_checks.agg(F.sum("total_taxes")).first()[0]
    staged_taxes = m.stage_taxes.where(F.col("guest_check_id").isNotNull()).agg(F.sum("tax_collected")).first()[0]
    assert fact_taxes == (staged_taxes or 0)
