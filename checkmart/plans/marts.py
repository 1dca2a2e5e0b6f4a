"""Dimensions, the guest-check fact and the revenue reports.

Header, line and tax amounts live at different grains in the flat table, so
``check_totals`` aggregates each child table on its own (lines from
``stage_detail_lines``, taxes from ``stage_taxes``) before joining them on the
check id. The three aggregates are hash-partitioned on the same key, so the
joins between them need no further exchange.

Fact keys are looked up on the dimension side: each lookup is a left join to
the dimension's *distinct* keys, so a repeated dimension key never multiplies
fact rows. Join strategy is left to adaptive execution, which broadcasts a
side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkmart.plans import staging as stg

TOP_N = 10


def _mean_double(col: str):
    """Mean as double sum / count, NULLs ignored (exact sum, no decimal rounding)."""
    return F.sum(F.col(col)).cast("double") / F.count(F.col(col))


def dim_datetime(stage_datetime: DataFrame) -> DataFrame:
    return stage_datetime.distinct()


def dim_employee(stage_employee: DataFrame) -> DataFrame:
    return stage_employee.distinct()


def dim_product(stage_product: DataFrame) -> DataFrame:
    """Per item: mean included tax over distinct staging rows, top price level,
    greatest active-taxes text (binary order) and whether any row was modified."""
    return stage_product.groupBy("product_id", "name", "category").agg(
        _mean_double("price_including_tax").alias("avg_price_including_tax"),
        F.max("price_level").alias("max_price_level"),
        F.max("active_taxes").alias("active_taxes"),
        F.max("is_modified").alias("is_modified"),
    )


def dim_restaurant(stage_restaurant: DataFrame) -> DataFrame:
    return stage_restaurant.select("restaurant_id", "region", "city", "name").distinct()


def dim_table(stage_table: DataFrame) -> DataFrame:
    """Per table number and name, the largest check id seen there."""
    return stage_table.groupBy("table_number", "table_name").agg(
        F.max("guest_check_id").alias("latest_guest_check_id")
    ).select(F.col("table_number").alias("table_id"), "table_name", "latest_guest_check_id")


def dim_tax(stage_taxes: DataFrame) -> DataFrame:
    return stage_taxes.groupBy("tax_id").agg(
        _mean_double("tax_rate").alias("avg_tax_rate"),
        F.sum("taxable_sales_total").alias("total_taxable_sales"),
        F.sum("tax_collected").alias("total_tax_collected"),
        F.max("tax_type").alias("tax_type"),
    )


def check_totals(current: DataFrame, lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """One row per check with lines: header measures plus each child summed once."""
    headers = (
        current.where(F.col("guestCheckId").isNotNull())
        .groupBy("guestCheckId")
        .agg(
            F.max("opnUTC").alias("datetime_id"),
            F.max("empNum").alias("employee_id"),
            F.max("tblNum").alias("table_number"),
            F.max("locRef").alias("region_id"),
            F.max("gstCnt").alias("guest_count"),
            F.max("chkTtl").alias("check_total"),
            F.max("dscTtl").alias("_dsc"),
        )
        .withColumnRenamed("guestCheckId", "guest_check_id")
    )
    # First line by (line_num, line_item_id), NULLs last; a line landed twice with
    # different revenue centers resolves to the non-NULL, then smallest, value.
    first_line_order = F.struct(
        F.col("line_num").isNull(), F.col("line_num"),
        F.col("line_item_id").isNull(), F.col("line_item_id"),
        F.col("rvc_num").isNull(), F.col("rvc_num"),
    )
    line_totals = lines.where(F.col("guest_check_id").isNotNull()).groupBy("guest_check_id").agg(
        F.min_by("rvc_num", first_line_order).alias("restaurant_id"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total").alias("total_sales"),
    )
    tax_totals = taxes.groupBy("guest_check_id").agg(
        F.sum("tax_collected").alias("_taxes"),
        F.min("tax_id").alias("tax_id"),
    )
    return (
        headers.join(line_totals, "guest_check_id", "inner")
        .join(tax_totals, "guest_check_id", "left")
        .select(
            "guest_check_id", "datetime_id", "restaurant_id", "employee_id", "tax_id",
            "table_number", "region_id", "guest_count", "check_total",
            "total_quantity", "total_sales",
            F.coalesce(F.col("_taxes"), F.lit(0).cast("decimal(28,6)")).alias("total_taxes"),
            F.coalesce(F.col("_dsc"), F.lit(0).cast("decimal(18,6)")).alias("discount_total"),
        )
    )


def _lookup(df: DataFrame, col: str, keys: DataFrame, key: str, out: str) -> DataFrame:
    """Replace ``col`` by the matching dimension key (NULL when unmatched)."""
    k = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(k, df[col] == k["_k"], "left").drop(col).withColumnRenamed("_k", out)


def fct_guest_checks(totals: DataFrame, d_datetime: DataFrame, d_restaurant: DataFrame,
                     d_employee: DataFrame, d_tax: DataFrame, d_table: DataFrame) -> DataFrame:
    """One row per check, keys read from the dimensions, measures from the totals."""
    f = totals
    f = _lookup(f, "datetime_id", d_datetime, "datetime_id", "datetime_id")
    f = _lookup(f, "restaurant_id", d_restaurant, "restaurant_id", "restaurant_id")
    f = _lookup(f, "employee_id", d_employee, "employee_id", "employee_id")
    f = _lookup(f, "tax_id", d_tax, "tax_id", "tax_id")
    f = _lookup(f, "table_number", d_table, "table_id", "table_id")
    return f.select(
        "guest_check_id", "datetime_id", "restaurant_id", "employee_id", "tax_id", "table_id",
        "guest_count", "check_total", "total_quantity", "total_sales", "total_taxes",
        "discount_total", "region_id",
    )


def report_monthly_revenue(fct: DataFrame, d_datetime: DataFrame) -> DataFrame:
    """Checks and check-total revenue per calendar year and month of opening."""
    cal = d_datetime.select("datetime_id", "year", "month")
    return (
        fct.join(cal, "datetime_id", "inner")
        .groupBy("year", "month")
        .agg(F.count_distinct("guest_check_id").alias("num_guest_checks"),
             F.sum("check_total").alias("total_revenue"))
        .orderBy("year", "month")
    )


def report_top_employees(fct: DataFrame, d_employee: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top employees by line sales (ties: smaller id first), with their check counts."""
    emp = d_employee.select("employee_id", "position").distinct()
    return (
        fct.where(F.col("employee_id").isNotNull())
        .join(emp, "employee_id", "inner")
        .groupBy("position", "employee_id")
        .agg(F.count(F.lit(1)).alias("total_guest_checks"),
             F.sum("total_sales").cast("decimal(28,6)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("employee_id").asc())
        .limit(n)
    )


def report_top_products(lines: DataFrame, d_product: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top menu items by quantity sold (ties: smaller id first), with sales revenue."""
    prod = d_product.select("product_id", F.col("name").alias("product_name"),
                            F.col("category").alias("product_category")).distinct()
    return (
        lines.where(F.col("product_id").isNotNull())
        .join(prod, "product_id", "inner")
        .groupBy("product_id", "product_name", "product_category")
        .agg(F.sum("quantity").alias("total_quantity_sold"),
             F.sum("total").alias("total_sales_revenue"))
        .orderBy(F.col("total_quantity_sold").desc_nulls_last(), F.col("product_id").asc())
        .limit(n)
    )


def report_region_revenue(fct: DataFrame) -> DataFrame:
    """Checks, items sold and line sales per store reference."""
    return fct.groupBy(F.col("region_id").alias("region")).agg(
        F.count_distinct("guest_check_id").alias("num_guest_checks"),
        F.sum("total_quantity").cast("decimal(28,6)").alias("total_items_sold"),
        F.sum("total_sales").cast("decimal(28,6)").alias("total_revenue"),
    )


@dataclass
class GuestCheckMarts:
    """Every layer of the guest-check star schema, built from the landed rows."""

    current: DataFrame
    stage_datetime: DataFrame
    stage_employee: DataFrame
    stage_product: DataFrame
    stage_restaurant: DataFrame
    stage_table: DataFrame
    stage_taxes: DataFrame
    stage_detail_lines: DataFrame
    dim_datetime: DataFrame
    dim_employee: DataFrame
    dim_product: DataFrame
    dim_restaurant: DataFrame
    dim_table: DataFrame
    dim_tax: DataFrame
    check_totals: DataFrame
    fct_guest_checks: DataFrame
    report_monthly_revenue: DataFrame
    report_top_employees: DataFrame
    report_top_products: DataFrame
    report_region_revenue: DataFrame

    STAGING = ("stage_datetime", "stage_employee", "stage_product", "stage_restaurant",
               "stage_table", "stage_taxes", "stage_detail_lines")
    DIMENSIONS = ("dim_datetime", "dim_employee", "dim_product", "dim_restaurant",
                  "dim_table", "dim_tax")
    REPORTS = ("report_monthly_revenue", "report_top_employees", "report_top_products",
               "report_region_revenue")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_marts(check_rows: DataFrame, fact: DataFrame | None = None) -> GuestCheckMarts:
    """Declare every layer from the landed flat rows (nothing runs until an action).

    The reports read ``fact`` when an already written fact table is given.
    """
    cur = stg.current_check_rows(check_rows)
    s_dt, s_emp = stg.stage_datetime(cur), stg.stage_employee(cur)
    s_prod, s_rest = stg.stage_product(cur), stg.stage_restaurant(cur)
    s_tab, s_tax, s_lines = stg.stage_table(cur), stg.stage_taxes(cur), stg.stage_detail_lines(cur)
    d_dt, d_emp, d_prod = dim_datetime(s_dt), dim_employee(s_emp), dim_product(s_prod)
    d_rest, d_tab, d_tax = dim_restaurant(s_rest), dim_table(s_tab), dim_tax(s_tax)
    totals = check_totals(cur, s_lines, s_tax)
    fct = fact or fct_guest_checks(totals, d_dt, d_rest, d_emp, d_tax, d_tab)
    return GuestCheckMarts(
        current=cur, stage_datetime=s_dt, stage_employee=s_emp, stage_product=s_prod,
        stage_restaurant=s_rest, stage_table=s_tab, stage_taxes=s_tax, stage_detail_lines=s_lines,
        dim_datetime=d_dt, dim_employee=d_emp, dim_product=d_prod, dim_restaurant=d_rest,
        dim_table=d_tab, dim_tax=d_tax, check_totals=totals, fct_guest_checks=fct,
        report_monthly_revenue=report_monthly_revenue(fct, d_dt),
        report_top_employees=report_top_employees(fct, d_emp),
        report_top_products=report_top_products(s_lines, d_prod),
        report_region_revenue=report_region_revenue(fct),
    )


# Reference SQL (DuckDB) for the dimensions, fact and reports over check_rows.
DIM_DATETIME_BODY = "SELECT DISTINCT * FROM stage_datetime"
DIM_EMPLOYEE_BODY = "SELECT DISTINCT * FROM stage_employee"
DIM_PRODUCT_BODY = """
  SELECT product_id, name, category,
         CAST(sum(price_including_tax) AS DOUBLE) / count(price_including_tax) AS avg_price_including_tax,
         max(price_level) AS max_price_level, max(active_taxes) AS active_taxes,
         bool_or(is_modified) AS is_modified
  FROM stage_product GROUP BY product_id, name, category"""
DIM_RESTAURANT_BODY = "SELECT DISTINCT restaurant_id, region, city, name FROM stage_restaurant"
DIM_TABLE_BODY = """
  SELECT table_number AS table_id, table_name, max(guest_check_id) AS latest_guest_check_id
  FROM stage_table GROUP BY table_number, table_name"""
DIM_TAX_BODY = """
  SELECT tax_id, CAST(sum(tax_rate) AS DOUBLE) / count(tax_rate) AS avg_tax_rate,
         CAST(sum(taxable_sales_total) AS DECIMAL(28,6)) AS total_taxable_sales,
         CAST(sum(tax_collected) AS DECIMAL(28,6)) AS total_tax_collected,
         max(tax_type) AS tax_type
  FROM stage_taxes GROUP BY tax_id"""
CHECK_TOTALS_BODY = """
  WITH hdr AS (
    SELECT guestCheckId AS guest_check_id, max(opnUTC) AS datetime_id, max(empNum) AS employee_id,
           max(tblNum) AS table_number, max(locRef) AS region_id, max(gstCnt) AS guest_count,
           max(chkTtl) AS check_total, max(dscTtl) AS dsc
    FROM current_check_rows WHERE guestCheckId IS NOT NULL GROUP BY guestCheckId),
  ln AS (
    SELECT guest_check_id,
           arg_min_null(rvc_num, (line_num IS NULL, line_num, line_item_id IS NULL, line_item_id,
                                    rvc_num IS NULL, rvc_num)) AS restaurant_id,
           CAST(sum(quantity) AS DECIMAL(28,6)) AS total_quantity,
           CAST(sum(total) AS DECIMAL(28,6)) AS total_sales
    FROM stage_detail_lines WHERE guest_check_id IS NOT NULL GROUP BY guest_check_id),
  tx AS (
    SELECT guest_check_id, sum(tax_collected) AS taxes, min(tax_id) AS tax_id
    FROM stage_taxes GROUP BY guest_check_id)
  SELECT hdr.guest_check_id, datetime_id, restaurant_id, employee_id, tax_id, table_number, region_id,
         guest_count, check_total, total_quantity, total_sales,
         CAST(coalesce(taxes, 0) AS DECIMAL(28,6)) AS total_taxes,
         CAST(coalesce(dsc, 0) AS DECIMAL(18,6)) AS discount_total
  FROM hdr JOIN ln USING (guest_check_id) LEFT JOIN tx USING (guest_check_id)"""
FCT_BODY = """
  SELECT t.guest_check_id, d.datetime_id, r.restaurant_id, e.employee_id, x.tax_id, b.table_id,
         t.guest_count, t.check_total, t.total_quantity, t.total_sales, t.total_taxes,
         t.discount_total, t.region_id
  FROM check_totals t
  LEFT JOIN (SELECT DISTINCT datetime_id FROM dim_datetime) d ON d.datetime_id = t.datetime_id
  LEFT JOIN (SELECT DISTINCT restaurant_id FROM dim_restaurant) r ON r.restaurant_id = t.restaurant_id
  LEFT JOIN (SELECT DISTINCT employee_id FROM dim_employee) e ON e.employee_id = t.employee_id
  LEFT JOIN (SELECT DISTINCT tax_id FROM dim_tax) x ON x.tax_id = t.tax_id
  LEFT JOIN (SELECT DISTINCT table_id FROM dim_table) b ON b.table_id = t.table_number"""
REPORT_MONTHLY_BODY = """
  SELECT d.year, d.month, count(DISTINCT f.guest_check_id) AS num_guest_checks,
         CAST(sum(f.check_total) AS DECIMAL(28,6)) AS total_revenue
  FROM fct_guest_checks f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  GROUP BY d.year, d.month ORDER BY d.year, d.month"""
REPORT_TOP_EMPLOYEES_BODY = """
  SELECT e.position, f.employee_id, count(*) AS total_guest_checks,
         CAST(sum(f.total_sales) AS DECIMAL(28,6)) AS total_revenue
  FROM fct_guest_checks f JOIN (SELECT DISTINCT employee_id, position FROM dim_employee) e
    ON f.employee_id = e.employee_id
  GROUP BY e.position, f.employee_id
  ORDER BY total_revenue DESC NULLS LAST, f.employee_id LIMIT 10"""
REPORT_TOP_PRODUCTS_BODY = """
  SELECT l.product_id, p.name AS product_name, p.category AS product_category,
         CAST(sum(l.quantity) AS DECIMAL(28,6)) AS total_quantity_sold,
         CAST(sum(l.total) AS DECIMAL(28,6)) AS total_sales_revenue
  FROM stage_detail_lines l JOIN (SELECT DISTINCT product_id, name, category FROM dim_product) p
    ON l.product_id = p.product_id
  GROUP BY l.product_id, p.name, p.category
  ORDER BY total_quantity_sold DESC NULLS LAST, l.product_id LIMIT 10"""
REPORT_REGION_BODY = """
  SELECT region_id AS region, count(DISTINCT guest_check_id) AS num_guest_checks,
         CAST(sum(total_quantity) AS DECIMAL(28,6)) AS total_items_sold,
         CAST(sum(total_sales) AS DECIMAL(28,6)) AS total_revenue
  FROM fct_guest_checks GROUP BY region_id"""

MART_CTES = ",\n".join([
    stg.STAGING_CTES,
    f"dim_datetime AS ({DIM_DATETIME_BODY})",
    f"dim_employee AS ({DIM_EMPLOYEE_BODY})",
    f"dim_product AS ({DIM_PRODUCT_BODY})",
    f"dim_restaurant AS ({DIM_RESTAURANT_BODY})",
    f"dim_table AS ({DIM_TABLE_BODY})",
    f"dim_tax AS ({DIM_TAX_BODY})",
    f"check_totals AS ({CHECK_TOTALS_BODY})",
    f"fct_guest_checks AS ({FCT_BODY})",
    f"report_monthly_revenue AS ({REPORT_MONTHLY_BODY})",
    f"report_top_employees AS ({REPORT_TOP_EMPLOYEES_BODY})",
    f"report_top_products AS ({REPORT_TOP_PRODUCTS_BODY})",
    f"report_region_revenue AS ({REPORT_REGION_BODY})",
])


def mart_sql(select: str) -> str:
    """DuckDB SQL running ``select`` with every mart layer defined as a CTE.

    A ``select`` that starts with its own WITH list extends the list.
    """
    body = select.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {MART_CTES},\n{body[5:]}"
    return f"WITH {MART_CTES}\n{body}"


DIM_DATETIME_SQL = mart_sql("SELECT * FROM dim_datetime")
DIM_EMPLOYEE_SQL = mart_sql("SELECT * FROM dim_employee")
DIM_PRODUCT_SQL = mart_sql("SELECT * FROM dim_product")
DIM_RESTAURANT_SQL = mart_sql("SELECT * FROM dim_restaurant")
DIM_TABLE_SQL = mart_sql("SELECT * FROM dim_table")
DIM_TAX_SQL = mart_sql("SELECT * FROM dim_tax")
CHECK_TOTALS_SQL = mart_sql("SELECT * FROM check_totals")
FCT_GUEST_CHECKS_SQL = mart_sql("SELECT * FROM fct_guest_checks")
REPORT_MONTHLY_REVENUE_SQL = mart_sql("SELECT * FROM report_monthly_revenue ORDER BY year, month")
REPORT_TOP_EMPLOYEES_SQL = mart_sql("SELECT * FROM report_top_employees")
REPORT_TOP_PRODUCTS_SQL = mart_sql("SELECT * FROM report_top_products")
REPORT_REGION_REVENUE_SQL = mart_sql("SELECT * FROM report_region_revenue")
