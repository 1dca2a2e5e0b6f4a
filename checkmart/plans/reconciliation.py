"""Guest checks beside what the back office says of them: fiscal invoices and charge-backs.

The API archive holds an invoice once for every time it was fetched. Every job here first
keeps the newest record of each, so an invoice counts once, with its latest status.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkmart.functions import columns as fx
from checkmart.operators import transforms as tx
from checkmart.plans import marts as mt

#: Statuses that an invoice must not end with.
UNSETTLED = ("pending", "cancelled")


def latest_invoices(fiscal_invoices: DataFrame) -> DataFrame:
    """The newest archived record of each invoice."""
    return tx.deduplicate(fiscal_invoices, "invoiceId", [("requested_utc", "desc"), ("record_id", "desc")])


def _status() -> F.Column:
    return F.lower(fx.trim_whitespace(F.col("status")))


def match_invoices(fiscal_invoices: DataFrame, current: DataFrame) -> DataFrame:
    """Every invoice with its check, and what has no partner on either side.

    Invoices that name no check can't match, so they skip the join: under one NULL key
    they would all meet in a single task.
    """
    invoices = latest_invoices(fiscal_invoices).select("invoiceId", "guestCheckId", "store_id", "status", F.col("total").alias("invoice_total"))
    checks = (current.where(F.col("guestCheckId").isNotNull()).groupBy("guestCheckId")
              .agg(F.max("chkTtl").alias("check_total"), F.lit(True).alias("_landed")))
    joined = invoices.where(F.col("guestCheckId").isNotNull()).join(checks, "guestCheckId", "full")
    outcome = (F.when(F.col("invoiceId").isNull(), "check_only").when(F.col("_landed"), "matched").otherwise("invoice_only"))
    return joined.unionByName(invoices.where(F.col("guestCheckId").isNull()), allowMissingColumns=True).select(
        outcome.alias("outcome"), "guestCheckId", "invoiceId", "store_id", "status", "invoice_total", "check_total")


def unsettled_invoices(fiscal_invoices: DataFrame) -> DataFrame:
    """Per store, invoices whose latest status is one that must not remain."""
    left = latest_invoices(fiscal_invoices).withColumn("status", _status()).where(F.col("status").isin(*UNSETTLED))
    return left.groupBy("store_id", "status").agg(
        F.count(F.lit(1)).alias("num_invoices"), _total("total").alias("total_amount"), F.min("bus_date").alias("oldest_bus_date"))


def _total(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,6)")


def _month(day) -> F.Column:
    return F.trunc(day, "month").alias("month")


STATEMENT_COUNTS = ("num_checks", "guests", "num_invoices", "num_chargebacks")
STATEMENT_AMOUNTS = ("revenue", "discounts", "taxes", "invoiced_total", "chargeback_total")


def store_month_statement(totals: DataFrame, current: DataFrame, fiscal_invoices: DataFrame, records: DataFrame,
                          store_sites: DataFrame) -> DataFrame:
    """Checks, invoices and charge-backs of each store and month, side by side.

    Checks, invoices and charge-backs are first added up by store and month, each on its own,
    so no amount is repeated by a join. The three small results are then stacked and added up again.
    """
    business_day = current.groupBy(F.col("guestCheckId").alias("guest_check_id")).agg(F.max("opnBusDt").alias("_day"))
    checks = totals.join(business_day, "guest_check_id").groupBy(F.col("region_id").alias("loc_ref"), _month("_day")).agg(
        F.count(F.lit(1)).alias("num_checks"), F.sum("guest_count").alias("guests"), F.sum("check_total").alias("revenue"),
        F.sum("discount_total").alias("discounts"), F.sum("total_taxes").alias("taxes"))
    valid = latest_invoices(fiscal_invoices).where(~_status().eqNullSafe(F.lit("cancelled")))
    invoices = valid.groupBy("store_id", _month("bus_date")).agg(F.count(F.lit(1)).alias("num_invoices"), F.sum("total").alias("invoiced_total"))
    returned = records.where(F.col("source_relation") == "chargebacks")
    chargebacks = returned.groupBy("store_id", _month("bus_date")).agg(F.count(F.lit(1)).alias("num_chargebacks"), F.sum("amount").alias("chargeback_total"))
    names = store_sites.groupBy("store_id").agg(F.min("loc_ref").alias("loc_ref"))
    facts = [checks, *(f.join(names, "store_id", "left").drop("store_id") for f in (invoices, chargebacks))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    sums = stacked.groupBy("loc_ref", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in STATEMENT_COUNTS], *[_total(c).alias(c) for c in STATEMENT_AMOUNTS])
    return sums.select("loc_ref", "month", "num_checks", "guests", "revenue", "discounts", "taxes", "num_invoices", "invoiced_total",
                       "num_chargebacks", "chargeback_total")


def monthly_tax_return(current: DataFrame) -> DataFrame:
    """Taxable sales and tax collected per store, month and tax code, each tax once per check."""
    taxes = current.where(F.col("taxNum").isNotNull()).select("locRef", "opnBusDt", "guestCheckId", "taxNum", "txblSlsTtl", "taxCollTtl").distinct()
    return taxes.groupBy("locRef", _month("opnBusDt"), "taxNum").agg(
        F.count_distinct("guestCheckId").alias("num_checks"), F.sum("txblSlsTtl").cast("decimal(28,6)").alias("taxable_sales"),
        F.sum("taxCollTtl").cast("decimal(28,6)").alias("tax_collected"))


# Reference SQL (DuckDB) over views named after the input tables.
LATEST_INVOICES = """(SELECT * FROM fiscal_invoices
  QUALIFY row_number() OVER (PARTITION BY invoiceId ORDER BY requested_utc DESC, record_id DESC) = 1)"""

MATCH_INVOICES_SQL = mt.mart_sql(f"""
SELECT CASE WHEN i.invoiceId IS NULL THEN 'check_only' WHEN c.id IS NULL THEN 'invoice_only' ELSE 'matched' END AS outcome,
       coalesce(i.guestCheckId, c.id) AS guestCheckId, i.invoiceId, i.store_id, i.status, i.total AS invoice_total, c.check_total
FROM {LATEST_INVOICES} i FULL JOIN (
  SELECT guestCheckId AS id, max(chkTtl) AS check_total FROM current_check_rows WHERE guestCheckId IS NOT NULL GROUP BY 1) c
ON i.guestCheckId = c.id""")

UNSETTLED_INVOICES_SQL = f"""
SELECT store_id, lower(trim(status)) AS status, count(*) AS num_invoices, coalesce(sum(total), 0) AS total_amount, min(bus_date) AS oldest_bus_date
FROM {LATEST_INVOICES} WHERE lower(trim(status)) IN ('pending', 'cancelled') GROUP BY 1, 2"""

MONTHLY_TAX_RETURN_SQL = mt.mart_sql("""
SELECT locRef, date_trunc('month', opnBusDt)::DATE AS month, taxNum, count(DISTINCT guestCheckId) AS num_checks,
       sum(txblSlsTtl) AS taxable_sales, sum(taxCollTtl) AS tax_collected
FROM (SELECT DISTINCT locRef, opnBusDt, guestCheckId, taxNum, txblSlsTtl, taxCollTtl FROM current_check_rows WHERE taxNum IS NOT NULL)
GROUP BY 1, 2, 3""")

STORE_MONTH_STATEMENT_SQL = mt.mart_sql(f"""
SELECT loc_ref, month, count(c)::BIGINT AS num_checks, coalesce(sum(g), 0)::BIGINT AS guests, coalesce(sum(r), 0) AS revenue,
       coalesce(sum(d), 0) AS discounts, coalesce(sum(t), 0) AS taxes, count(i)::BIGINT AS num_invoices, coalesce(sum(it), 0) AS invoiced_total,
       count(b)::BIGINT AS num_chargebacks, coalesce(sum(bt), 0) AS chargeback_total
FROM (
  SELECT region_id AS loc_ref, date_trunc('month', day)::DATE AS month, 1 AS c, guest_count AS g, check_total AS r, discount_total AS d,
         total_taxes AS t, NULL AS i, NULL AS it, NULL AS b, NULL AS bt
  FROM check_totals JOIN (SELECT guestCheckId, max(opnBusDt) AS day FROM current_check_rows GROUP BY 1) ON guestCheckId = guest_check_id
  UNION ALL
  SELECT s.loc_ref, date_trunc('month', bus_date)::DATE, NULL, NULL, NULL, NULL, NULL, 1, total, NULL, NULL
  FROM {LATEST_INVOICES} LEFT JOIN (SELECT store_id, min(loc_ref) AS loc_ref FROM store_sites GROUP BY 1) s USING (store_id)
  WHERE lower(trim(status)) IS DISTINCT FROM 'cancelled'
  UNION ALL
  SELECT s.loc_ref, date_trunc('month', bus_date)::DATE, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1, (item->>'amount')::DECIMAL(18,6)
  FROM (SELECT store_id, bus_date, unnest(from_json(body->'chargeBacks', '["JSON"]')) AS item FROM (
          SELECT store_id, bus_date, body::JSON AS body FROM api_responses
          WHERE http_status = 200 AND body IS NOT NULL AND trim(endpoint, '/') = 'org/getChargeBack'
          QUALIFY row_number() OVER (PARTITION BY store_id, bus_date ORDER BY requested_utc DESC, fetch_id DESC) = 1))
  LEFT JOIN (SELECT store_id, min(loc_ref) AS loc_ref FROM store_sites GROUP BY 1) s USING (store_id))
GROUP BY 1, 2""")
