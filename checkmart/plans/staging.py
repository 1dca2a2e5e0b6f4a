"""Staging models over the landed flat table.

Every staging model is a projection of the *current* rows with one NOT NULL
filter and a DISTINCT; the DISTINCT undoes the check x line x tax repetition
of the flat grain. ``current_check_rows`` keeps, per check, only the rows of
its newest extraction, so a check landed again on a later day counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPLOYEE_NAME = "Employee Name Placeholder"
EMPLOYEE_POSITION = "Position Placeholder"
PRODUCT_NAME = "Product Name Placeholder"
PRODUCT_CATEGORY = "Category Placeholder"
REGION_NAME = "Region Placeholder"
CITY_NAME = "City Placeholder"
RESTAURANT_NAME = "Restaurant Name Placeholder"


def current_check_rows(rows: DataFrame) -> DataFrame:
    """Rows of each check's newest version, ordered by (lastUpdatedUTC, curUTC).

    NULL sorts lowest and tied rows are all kept. The newest version per check
    is found with a partial (map-side) aggregate and joined back on the check
    id, so no single task ever holds a whole check's rows in memory and a hot
    key is split by adaptive skew-join handling.
    """
    # Two steps over plain dates and times aggregate by hash; the maximum of a
    # struct would sort every row.
    updates = (rows.groupBy(F.col("guestCheckId").alias("_gid"), F.col("lastUpdatedUTC").alias("_at"))
               .agg(F.max("curUTC").alias("_seen")))
    newest = updates.groupBy("_gid").agg(
        F.max("_at").alias("_lu"),
        F.when(F.max("_at").isNull(), F.max("_seen")).otherwise(F.max_by("_seen", "_at")).alias("_cu"))
    cond = (
        rows["guestCheckId"].eqNullSafe(newest["_gid"])
        & rows["lastUpdatedUTC"].eqNullSafe(newest["_lu"])
        & rows["curUTC"].eqNullSafe(newest["_cu"])
    )
    return rows.join(newest, cond, "inner").select(*[rows[c] for c in rows.columns])


def stage_datetime(current: DataFrame) -> DataFrame:
    """One row per distinct opening timestamp with calendar parts and a weekend flag."""
    ts = F.col("opnUTC")
    return (
        current.where(ts.isNotNull())
        .select(
            ts.alias("datetime_id"),
            F.to_date(ts).alias("date"),
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"),
            F.hour(ts).alias("hour"),
            F.minute(ts).alias("minute"),
            F.dayofweek(ts).isin(1, 7).alias("is_weekend"),
        )
        .distinct()
    )


def stage_employee(current: DataFrame) -> DataFrame:
    """Employees seen on checks, with placeholder name and position."""
    return (
        current.where(F.col("empNum").isNotNull())
        .select(
            F.col("empNum").alias("employee_id"),
            F.col("chkEmpId").alias("check_employee_id"),
            F.lit(EMPLOYEE_NAME).alias("name"),
            F.lit(EMPLOYEE_POSITION).alias("position"),
        )
        .distinct()
    )


def stage_product(current: DataFrame) -> DataFrame:
    """Menu items sold, one row per distinct attribute combination.

    ``price_including_tax`` holds the item's included tax amount, kept under
    the historical column name.
    """
    return (
        current.where(F.col("miNum").isNotNull())
        .select(
            F.col("miNum").alias("product_id"),
            F.lit(PRODUCT_NAME).alias("name"),
            F.lit(PRODUCT_CATEGORY).alias("category"),
            F.col("inclTax").alias("price_including_tax"),
            F.col("prcLvl").alias("price_level"),
            F.col("activeTaxes").alias("active_taxes"),
            F.col("modFlag").alias("is_modified"),
        )
        .distinct()
    )


def stage_restaurant(current: DataFrame) -> DataFrame:
    """Store and revenue-center pairs with placeholder descriptive fields."""
    return (
        current.where(F.col("locRef").isNotNull())
        .select(
            F.col("locRef").alias("region_id"),
            F.col("rvcNum").alias("restaurant_id"),
            F.lit(REGION_NAME).alias("region"),
            F.lit(CITY_NAME).alias("city"),
            F.lit(RESTAURANT_NAME).alias("name"),
        )
        .distinct()
    )


def stage_table(current: DataFrame) -> DataFrame:
    """Dining tables used by each check; the name is kept exactly as given."""
    return (
        current.where(F.col("tblNum").isNotNull())
        .select(
            F.col("guestCheckId").alias("guest_check_id"),
            F.col("tblNum").alias("table_number"),
            F.col("tblName").alias("table_name"),
        )
        .distinct()
    )


def stage_taxes(current: DataFrame) -> DataFrame:
    """Taxes of each check, one row per check and tax."""
    return (
        current.where(F.col("taxNum").isNotNull())
        .select(
            F.col("guestCheckId").alias("guest_check_id"),
            F.col("taxNum").alias("tax_id"),
            F.col("txblSlsTtl").alias("taxable_sales_total"),
            F.col("taxCollTtl").alias("tax_collected"),
            F.col("taxRate").alias("tax_rate"),
            F.col("type").alias("tax_type"),
        )
        .distinct()
    )


def stage_detail_lines(current: DataFrame) -> DataFrame:
    """Detail lines, one row per line, so line amounts can be summed once."""
    return current.select(
        F.col("guestCheckId").alias("guest_check_id"),
        F.col("guestCheckLineItemId").alias("line_item_id"),
        F.col("lineNum").alias("line_num"),
        F.col("miNum").alias("product_id"),
        F.col("rvcNum").alias("rvc_num"),
        F.col("dspQty").alias("quantity"),
        F.col("dspTtl").alias("total"),
    ).distinct()


# Reference SQL (DuckDB) for the staging models over a view named check_rows.
# The newest version is found with a ranking window here, independently of the
# aggregate-and-join used above.
CURRENT_CHECK_ROWS_SQL = """
current_check_rows AS (
  SELECT * EXCLUDE (_rk) FROM (
    SELECT *, rank() OVER (PARTITION BY guestCheckId
                           ORDER BY lastUpdatedUTC DESC NULLS LAST, curUTC DESC NULLS LAST) AS _rk
    FROM check_rows) WHERE _rk = 1)"""

STAGE_DATETIME_BODY = """
  SELECT DISTINCT opnUTC AS datetime_id, CAST(opnUTC AS DATE) AS date,
         CAST(year(opnUTC) AS INT) AS year, CAST(month(opnUTC) AS INT) AS month,
         CAST(day(opnUTC) AS INT) AS day, CAST(hour(opnUTC) AS INT) AS hour,
         CAST(minute(opnUTC) AS INT) AS minute, isodow(opnUTC) IN (6, 7) AS is_weekend
  FROM current_check_rows WHERE opnUTC IS NOT NULL"""

STAGE_EMPLOYEE_BODY = """
  SELECT DISTINCT empNum AS employee_id, chkEmpId AS check_employee_id,
         'Employee Name Placeholder' AS name, 'Position Placeholder' AS position
  FROM current_check_rows WHERE empNum IS NOT NULL"""

STAGE_PRODUCT_BODY = """
  SELECT DISTINCT miNum AS product_id, 'Product Name Placeholder' AS name,
         'Category Placeholder' AS category, inclTax AS price_including_tax,
         prcLvl AS price_level, activeTaxes AS active_taxes, modFlag AS is_modified
  FROM current_check_rows WHERE miNum IS NOT NULL"""

STAGE_RESTAURANT_BODY = """
  SELECT DISTINCT locRef AS region_id, rvcNum AS restaurant_id, 'Region Placeholder' AS region,
         'City Placeholder' AS city, 'Restaurant Name Placeholder' AS name
  FROM current_check_rows WHERE locRef IS NOT NULL"""

STAGE_TABLE_BODY = """
  SELECT DISTINCT guestCheckId AS guest_check_id, tblNum AS table_number, tblName AS table_name
  FROM current_check_rows WHERE tblNum IS NOT NULL"""

STAGE_TAXES_BODY = """
  SELECT DISTINCT guestCheckId AS guest_check_id, taxNum AS tax_id, txblSlsTtl AS taxable_sales_total,
         taxCollTtl AS tax_collected, taxRate AS tax_rate, type AS tax_type
  FROM current_check_rows WHERE taxNum IS NOT NULL"""

STAGE_DETAIL_LINES_BODY = """
  SELECT DISTINCT guestCheckId AS guest_check_id, guestCheckLineItemId AS line_item_id,
         lineNum AS line_num, miNum AS product_id, rvcNum AS rvc_num,
         dspQty AS quantity, dspTtl AS total
  FROM current_check_rows"""

STAGING_CTES = ",\n".join([
    CURRENT_CHECK_ROWS_SQL,
    f"stage_datetime AS ({STAGE_DATETIME_BODY})",
    f"stage_employee AS ({STAGE_EMPLOYEE_BODY})",
    f"stage_product AS ({STAGE_PRODUCT_BODY})",
    f"stage_restaurant AS ({STAGE_RESTAURANT_BODY})",
    f"stage_table AS ({STAGE_TABLE_BODY})",
    f"stage_taxes AS ({STAGE_TAXES_BODY})",
    f"stage_detail_lines AS ({STAGE_DETAIL_LINES_BODY})",
])


def _staging_sql(body: str) -> str:
    return f"WITH {CURRENT_CHECK_ROWS_SQL}\n{body}"


STAGE_DATETIME_SQL = _staging_sql(STAGE_DATETIME_BODY)
STAGE_EMPLOYEE_SQL = _staging_sql(STAGE_EMPLOYEE_BODY)
STAGE_PRODUCT_SQL = _staging_sql(STAGE_PRODUCT_BODY)
STAGE_RESTAURANT_SQL = _staging_sql(STAGE_RESTAURANT_BODY)
STAGE_TABLE_SQL = _staging_sql(STAGE_TABLE_BODY)
STAGE_TAXES_SQL = _staging_sql(STAGE_TAXES_BODY)
STAGE_DETAIL_LINES_SQL = _staging_sql(STAGE_DETAIL_LINES_BODY)
