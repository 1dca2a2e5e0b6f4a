"""How figures and statuses came to be: revenue as known at each month's end, statuses of invoices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkmart.functions import columns as fx
from checkmart.operators.neighbors import with_runs

AMOUNTS = ("revenue", "paid")


def _month(day: str):
    return F.trunc(day, "month")


def revenue_restatements(check_rows: DataFrame) -> DataFrame:
    """Checks, revenue and payments of each business month, as known at the end of every landing month.

    A check's state is worked out only for the months in which it landed. Where it differs from the
    state before, the old figures are taken back and the new ones added, so an unchanged check costs
    nothing in later months. Adding up these changes gives the figures known at each month's end.
    """
    rows = check_rows.where("guestCheckId is not null")
    versions = rows.groupBy("guestCheckId", "lastUpdatedUTC", "curUTC").agg(
        _month(F.max("opnBusDt")).alias("business_month"), F.coalesce(F.max("chkTtl"), F.lit(0)).alias("revenue"),
        F.coalesce(F.max("payTtl"), F.lit(0)).alias("paid"))
    figures = ["business_month", *AMOUNTS]
    landed = versions.groupBy("guestCheckId", _month("curUTC").alias("known_month")).agg(
        F.max(F.struct("lastUpdatedUTC", "curUTC", *figures)).alias("_state"))
    by_month = Window.partitionBy("guestCheckId").orderBy("known_month")
    states = landed.withColumn("_state", F.max("_state").over(by_month)).withColumn("_before", F.lag("_state").over(by_month))

    def change(state: str, sign: int):
        values = [(F.col(state)[c] * sign).cast("decimal(28,6)").alias(c) for c in AMOUNTS]
        return F.when(F.col(state).isNotNull(), F.struct(F.col(state)["business_month"].alias("business_month"), F.lit(sign).alias("num_checks"), *values))

    changes = states.select("known_month", F.explode(F.array(change("_state", 1), change("_before", -1))).alias("_c")).where("_c is not null")
    sums = [F.sum("num_checks").alias("num_checks"), *[F.sum(c).cast("decimal(28,6)").alias(c) for c in AMOUNTS]]
    changed = changes.select("known_month", "_c.*").groupBy("known_month", "business_month").agg(*sums)

    # One row for every later landing month, changed or not. These tables have one row per pair of months.
    months = rows.select(_month("curUTC").alias("m")).distinct().agg(F.sort_array(F.collect_list("m"))).scalar()
    later = changed.groupBy("business_month").agg(F.min("known_month").alias("_first")).withColumn("_months", months).select(
        F.explode(F.filter("_months", lambda m: m >= F.col("_first"))).alias("known_month"), "business_month", F.lit(0).alias("num_checks"),
        *[F.lit(0).cast("decimal(28,6)").alias(c) for c in AMOUNTS])
    steps = changed.unionByName(later).groupBy("known_month", "business_month").agg(*sums)
    known = Window.partitionBy("business_month").orderBy("known_month")
    return steps.select(
        "known_month", "business_month", F.sum("num_checks").over(known).alias("num_checks"),
        *[F.sum(c).over(known).cast("decimal(28,6)").alias(c) for c in AMOUNTS], *[F.col(c).alias(f"{c}_change") for c in AMOUNTS],
    ).where("num_checks > 0")


def invoice_status_history(fiscal_invoices: DataFrame) -> DataFrame:
    """The periods during which each invoice kept one status, without gaps, the latest one open-ended."""
    status = F.lower(fx.trim_whitespace("status"))
    records = fiscal_invoices.select("invoiceId", "requested_utc", "record_id", status.alias("status"), "total")
    ends = ~F.col("status").eqNullSafe(F.col("_nb_status"))
    runs = with_runs(records, ["invoiceId"], ["requested_utc", "record_id"], ["status", "requested_utc"], ends)
    last = F.max_by(F.struct("total", F.col("_nb_requested_utc").alias("until")), F.struct("requested_utc", "record_id"))
    return runs.groupBy("invoiceId", F.col("run_no").cast("int").alias("period_no"), "status").agg(
        F.min("requested_utc").alias("valid_from"), last.alias("_last"), F.count(F.lit(1)).alias("num_records")).select(
        "invoiceId", "period_no", "status", "valid_from", F.col("_last.until").alias("valid_to"), "num_records", "_last.total")


# Reference SQL (DuckDB) over views named after the input tables.
REVENUE_RESTATEMENTS_SQL = """
WITH r AS (SELECT *, date_trunc('month', curUTC)::DATE AS landed FROM check_rows WHERE guestCheckId IS NOT NULL),
k AS (SELECT DISTINCT landed AS known FROM r),
v AS (SELECT known, guestCheckId, opnBusDt, chkTtl, payTtl FROM r JOIN k ON landed <= known
      QUALIFY rank() OVER (PARTITION BY known, guestCheckId ORDER BY lastUpdatedUTC DESC NULLS LAST, curUTC DESC) = 1),
c AS (SELECT known, date_trunc('month', max(opnBusDt))::DATE AS month, coalesce(max(chkTtl), 0) AS t, coalesce(max(payTtl), 0) AS p
      FROM v GROUP BY known, guestCheckId),
f AS (SELECT known, month, count(*) AS n, sum(t) AS t, sum(p) AS p FROM c GROUP BY 1, 2),
b AS (SELECT known, lag(known) OVER (ORDER BY known) AS before FROM k)
SELECT f.known AS known_month, f.month AS business_month, f.n AS num_checks, f.t AS revenue, f.p AS paid,
       f.t - coalesce(o.t, 0) AS revenue_change, f.p - coalesce(o.p, 0) AS paid_change
FROM f JOIN b USING (known) LEFT JOIN f o ON o.known = b.before AND o.month IS NOT DISTINCT FROM f.month"""

INVOICE_STATUS_HISTORY_SQL = r"""
WITH r AS (SELECT invoiceId, requested_utc, record_id, total, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status FROM fiscal_invoices),
s AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts FROM r
      WINDOW w AS (PARTITION BY invoiceId ORDER BY requested_utc, record_id)),
p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY invoiceId ORDER BY requested_utc, record_id) AS period_no FROM s)
SELECT invoiceId, period_no::INT AS period_no, any_value(status) AS status, min(requested_utc) AS valid_from,
       lead(min(requested_utc)) OVER (PARTITION BY invoiceId ORDER BY period_no) AS valid_to, count(*) AS num_records,
       arg_max_null(total, (requested_utc, record_id)) AS total
FROM p GROUP BY invoiceId, period_no"""
