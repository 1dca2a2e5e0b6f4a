"""Analytics over the landed lake, the fact, the till log and the store registry.

Every job is a declarative plan: filters and projections reach the Parquet
scan, aggregations are combined map-side before their shuffle, and the few
joins are equi-joins whose strategy adaptive execution picks from measured
sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkmart.functions import columns as fx
from checkmart.functions.json_text import json_object
from checkmart.operators import assertions as at
from checkmart.operators import transforms as tx
from checkmart.schemas import SENTINEL


def line_surrogate_keys(check_rows: DataFrame) -> DataFrame:
    """Every landed row with an MD5 key of its line id, tax code and extraction day."""
    fields = ["guestCheckLineItemId", "taxNum", "curUTC"]
    return check_rows.select(*fields, fx.surrogate_key(fields).alias("row_key"))


def check_net_amounts(current: DataFrame) -> DataFrame:
    """Null-safe net sales and open amount per distinct check header."""
    hdr = current.select("guestCheckId", "subTtl", "dscTtl", "nonTxblSlsTtl", "chkTtl", "payTtl").distinct()
    return hdr.select(
        "guestCheckId",
        fx.safe_add(["subTtl", "dscTtl", "nonTxblSlsTtl"]).cast("decimal(18,6)").alias("net_sales"),
        fx.safe_subtract(["chkTtl", "payTtl"]).cast("decimal(18,6)").alias("open_amount"),
    )


def spend_per_guest(fct: DataFrame) -> DataFrame:
    """Check total per guest; NULL (never an error) for zero or missing guests."""
    return fct.select("guest_check_id",
                      fx.safe_divide(F.col("check_total").cast("double"),
                                     F.col("guest_count").cast("double")).alias("spend_per_guest"))


def check_total_histogram(fct: DataFrame, min_value=0, max_value=500, num_buckets=10) -> DataFrame:
    """Number of checks per equal-width bucket of check total (0 below, n+1 above)."""
    return (fct.where(F.col("check_total").isNotNull())
            .groupBy(fx.width_bucket("check_total", min_value, max_value, num_buckets).cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("num_checks")))


def check_total_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of check totals per store.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a store holding a large share of checks costs no more
    memory than a small one; rank error is about 1/accuracy of the group.
    """
    q = F.percentile_approx("check_total", [0.5, 0.9], accuracy)
    return (fct.where(F.col("check_total").isNotNull()).groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("num_checks"), q.alias("_q"))
            .select("region_id", "num_checks", F.col("_q")[0].cast("decimal(18,6)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,6)").alias("p90")))


def approx_monthly_distinct_checks(check_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct checks per store and business month."""
    return (check_rows.where(F.col("opnBusDt").isNotNull())
            .groupBy("locRef", F.year("opnBusDt").alias("year"), F.month("opnBusDt").alias("month"))
            .agg(F.approx_count_distinct("guestCheckId", rsd).alias("approx_checks")))


def store_distance_pairs(store_sites: DataFrame) -> DataFrame:
    """Great-circle distance of every ordered pair of distinct stores in one region.

    The registry is a fixed list of stores (it does not grow with check
    volume), so the number of pairs is bounded by its size squared; the pairs
    come from an equi-join on region.
    """
    s = store_sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("region").isNotNull()).select("loc_ref", "region", "latitude", "longitude")
    a = s.select(*[F.col(c).alias(f"{c}_a") for c in s.columns])
    b = s.select(*[F.col(c).alias(f"{c}_b") for c in s.columns])
    pairs = a.join(b, (a["region_a"] == b["region_b"]) & (a["loc_ref_a"] != b["loc_ref_b"]), "inner")
    mi = fx.haversine_distance("latitude_a", "longitude_a", "latitude_b", "longitude_b", "mi")
    return pairs.select("loc_ref_a", "loc_ref_b", mi.alias("distance_mi"),
                        (mi * fx.MI_TO_KM).alias("distance_km"))


def reextracted_checks(check_rows: DataFrame) -> DataFrame:
    """Checks landed in two or more versions, with payment at the first and newest."""
    versions = (check_rows.where(F.col("guestCheckId").isNotNull())
                .groupBy("guestCheckId", "lastUpdatedUTC", "curUTC").agg(F.max("payTtl").alias("payTtl")))
    v = F.struct("lastUpdatedUTC", "curUTC", "payTtl")
    return (versions.groupBy("guestCheckId")
            .agg(F.count(F.lit(1)).alias("num_versions"), F.min(v).alias("_first"), F.max(v).alias("_last"))
            .where("num_versions >= 2")
            .select("guestCheckId", "num_versions", F.col("_first.curUTC").alias("first_cur"),
                    F.col("_last.curUTC").alias("last_cur"), F.col("_first.payTtl").alias("first_pay"),
                    F.col("_last.payTtl").alias("last_pay")))


def tax_reconciliation(current: DataFrame) -> DataFrame:
    """Item-level included tax against the tax collected, per check with lines."""
    cur = current.where(F.col("guestCheckId").isNotNull())
    items = (cur.select("guestCheckId", "guestCheckLineItemId", "inclTax").distinct()
             .groupBy("guestCheckId").agg(F.sum("inclTax").alias("_item")))
    collected = (cur.where(F.col("taxNum").isNotNull()).select("guestCheckId", "taxNum", "taxCollTtl").distinct()
                 .groupBy("guestCheckId").agg(F.sum("taxCollTtl").alias("_coll")))
    zero = F.lit(0).cast("decimal(28,6)")
    out = items.join(collected, "guestCheckId", "left")
    item_tax = F.coalesce(F.col("_item"), zero).cast("decimal(28,6)")
    coll = F.coalesce(F.col("_coll"), zero).cast("decimal(28,6)")
    return out.select("guestCheckId", item_tax.alias("item_tax"), coll.alias("collected_tax"),
                      (coll - item_tax).cast("decimal(28,6)").alias("difference"))


def _payloads(current: DataFrame, column: str, keys, fields: dict[str, str]) -> DataFrame:
    """Distinct (keys, payload) rows whose payload is a JSON object, with its ``fields`` of the given types."""
    rows = current.where(F.col(column) != SENTINEL).select(*keys, column).distinct()
    parsed = rows.withColumn("p", json_object(F.col(column), ",".join(f"{f}:variant" for f in fields))).where(F.col("p").isNotNull())
    return parsed.select(*keys, *[F.try_variant_get(F.col("p")[f], "$", t).alias(f) for f, t in fields.items()])


def discount_reason_summary(current: DataFrame) -> DataFrame:
    """Discount lines and amounts per normalised reason."""
    d = _payloads(current, "discount", ["guestCheckLineItemId"], {"reason": "string", "amount": "decimal(18,6)"})
    reason = F.lower(fx.trim_whitespace(F.col("reason")))
    return (d.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.sum("amount").cast("decimal(28,6)").alias("total_amount")))


def tender_type_totals(current: DataFrame) -> DataFrame:
    """Payment lines and amounts per normalised tender type."""
    t = _payloads(current, "tenderMedia", ["guestCheckLineItemId"], {"type": "string", "amount": "decimal(18,6)"})
    kind = F.lower(F.regexp_replace(fx.trim_whitespace(F.col("type")), r"\s+", " "))
    return (t.groupBy(kind.alias("tender_type"))
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.sum("amount").cast("decimal(28,6)").alias("total_amount")))


def error_code_counts(current: DataFrame) -> DataFrame:
    """Error lines and checks per store and error code."""
    e = _payloads(current, "errorCode", ["locRef", "guestCheckId", "guestCheckLineItemId"], {"code": "bigint"})
    return (e.groupBy("locRef", "code")
            .agg(F.count(F.lit(1)).alias("num_lines"), F.count_distinct("guestCheckId").alias("num_checks")))


def table_turnover(current: DataFrame) -> DataFrame:
    """Per store and business day: checks, distinct tables, mean minutes a closed check was open."""
    d = current.select("locRef", "opnBusDt", "guestCheckId", "tblNum", "opnUTC", "clsdUTC").distinct()
    minutes = fx.seconds_between("opnUTC", "clsdUTC") / 60.0
    return (d.groupBy("locRef", "opnBusDt")
            .agg(F.count_distinct("guestCheckId").alias("num_checks"),
                 F.count_distinct("tblNum").alias("num_tables"),
                 F.avg(minutes).alias("avg_open_minutes")))


def till_session_summary(till_sessions: DataFrame) -> DataFrame:
    """Per store: sessions, open sessions, staffed hours, counted cash and drawers."""
    hours = F.when(F.col("closed_utc").isNotNull(), fx.seconds_between("opened_utc", "closed_utc") / 3600.0)
    return (till_sessions.groupBy("loc_ref")
            .agg(F.count(F.lit(1)).alias("num_sessions"),
                 F.count_if(F.col("closed_utc").isNull()).cast("bigint").alias("open_sessions"),
                 F.sum(hours).alias("closed_hours"),
                 F.sum("counted_cash").cast("decimal(22,2)").alias("counted_cash"),
                 F.count_distinct("drawer_id").alias("num_drawers")))


def late_arrival_profile(current: DataFrame) -> DataFrame:
    """Per store: checks by days between business date and extraction day."""
    d = (current.select("locRef", "guestCheckId", "opnBusDt", "curUTC").distinct()
         .where(F.col("opnBusDt").isNotNull() & F.col("curUTC").isNotNull()))
    return (d.groupBy("locRef", F.datediff("curUTC", "opnBusDt").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("num_checks")))


def hour_of_day_profile(current: DataFrame) -> DataFrame:
    """Per store and local hour 0-23, checks opened in that hour (0 when none).

    The 24 hours are generated per store from the series 1..24, then the
    counts are joined in on (store, hour).
    """
    checks = current.select("locRef", "guestCheckId", "opnLcl").distinct().where(F.col("opnLcl").isNotNull())
    opened = checks.groupBy("locRef", F.hour("opnLcl").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    stores = checks.select("locRef").distinct()
    grid = stores.select("locRef", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("_n1")) \
        .select("locRef", (F.col("_n1") - 1).alias("hour"))
    same = grid["locRef"].eqNullSafe(opened["locRef"]) & (grid["hour"] == opened["hour"])
    return (grid.join(opened, same, "left")
            .select(grid["locRef"], grid["hour"], F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_checks")))


def daily_store_revenue(fct: DataFrame, store_sites: DataFrame) -> DataFrame:
    """Checks and revenue per registered store and day over a gap-free calendar.

    The calendar runs from the fact's first to last opening day; each store's
    days are generated from those two bounds (scalar subqueries, no join), and
    the day totals are joined in with an equi-join on (store, day).
    """
    days = fct.where(F.col("datetime_id").isNotNull()).select(F.to_date("datetime_id").alias("d"))
    first, last = days.select(F.min("d")).scalar(), days.select(F.max("d")).scalar()
    grid = store_sites.select("loc_ref").select(
        "loc_ref", F.explode(F.sequence(first, last)).alias("date_day"))
    totals = (fct.where(F.col("datetime_id").isNotNull())
              .groupBy(F.col("region_id").alias("loc_ref"), F.to_date("datetime_id").alias("date_day"))
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("check_total").alias("_rev")))
    return grid.join(totals, ["loc_ref", "date_day"], "left").select(
        "loc_ref", "date_day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_checks"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(28,6)").alias("revenue"))


def days_without_checks(stage_datetime: DataFrame) -> DataFrame:
    """Days between the first and the last opened check on which no store opened one.

    Only the two bounding dates reach the driver. No opened check gives no days.
    """
    opened = stage_datetime.select("date").distinct()
    first, last = opened.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return opened.select(F.col("date").alias("date_day"))
    days = tx.date_spine(stage_datetime.sparkSession, "day", first, last)
    return days.join(opened, days["date_day"] == opened["date"], "left_anti")


def fact_check_count_differences(current: DataFrame, fct: DataFrame) -> DataFrame:
    """Stores whose current checks and fact rows differ in number, such as checks without lines."""
    checks = current.where("guestCheckId is not null").select("locRef", "guestCheckId").distinct()
    return at.equal_rowcount(checks, fct, by="locRef", compare_by="region_id", a_name="num_checks", b_name="num_fact_rows")


LINE_KINDS = ["menuItem", "discount", "serviceCharge", "tenderMedia", "errorCode", "none"]


def line_kind_pivot(current: DataFrame) -> DataFrame:
    """Per store, the number of current lines of each payload kind, one column per kind."""
    kind = F.when(F.col("miNum").isNotNull(), F.lit("menuItem"))
    for p in ["discount", "serviceCharge", "tenderMedia", "errorCode"]:
        kind = kind.when(F.col(p) != SENTINEL, F.lit(p))
    lines = current.select("locRef", "guestCheckLineItemId", kind.otherwise(F.lit("none")).alias("kind")).distinct()
    out = tx.pivot(lines, "locRef", "kind", LINE_KINDS, agg="sum", quote_identifiers=False)
    return out.select("locRef", *[F.col(tx.slugify(k)).cast("bigint").alias(tx.slugify(k)) for k in LINE_KINDS])


FACT_MEASURES = ["guest_count", "check_total", "total_quantity", "total_sales", "total_taxes", "discount_total"]


def fact_measures_long(fct: DataFrame) -> DataFrame:
    """The fact's six measures as (guest_check_id, field_name, value text) rows."""
    keys = ["datetime_id", "restaurant_id", "employee_id", "tax_id", "table_id", "region_id"]
    return tx.unpivot(fct, cast_to="string", exclude=["guest_check_id"], remove=keys)


def utc_columns_only(check_rows: DataFrame) -> DataFrame:
    """All landed columns but the local-time ones, prefixed ``raw_``."""
    local = [c for c in check_rows.columns if c.lower().endswith("lcl")]
    return tx.star(check_rows, except_=local, prefix="raw_")


def frequent_table_names(check_rows: DataFrame) -> DataFrame:
    """Distinct table names (NULL included) by frequency."""
    return tx.column_values(check_rows, "tblName")


# Reference SQL (DuckDB) for the jobs above, over views named after the input
# tables; the mart layers come from ``marts.mart_sql``.
LINE_SURROGATE_KEYS_SQL = """
SELECT guestCheckLineItemId, taxNum, curUTC,
       md5(concat_ws('-', coalesce(CAST(guestCheckLineItemId AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(taxNum AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(curUTC AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS row_key
FROM check_rows"""

CHECK_NET_AMOUNTS_BODY = """
SELECT guestCheckId,
       CAST(coalesce(subTtl, 0) + coalesce(dscTtl, 0) + coalesce(nonTxblSlsTtl, 0) AS DECIMAL(18,6)) AS net_sales,
       CAST(coalesce(chkTtl, 0) - coalesce(payTtl, 0) AS DECIMAL(18,6)) AS open_amount
FROM (SELECT DISTINCT guestCheckId, subTtl, dscTtl, nonTxblSlsTtl, chkTtl, payTtl FROM current_check_rows)"""

SPEND_PER_GUEST_BODY = """
SELECT guest_check_id,
       CASE WHEN guest_count IS NULL OR guest_count = 0 OR check_total IS NULL THEN NULL
            ELSE CAST(check_total AS DOUBLE) / guest_count END AS spend_per_guest
FROM fct_guest_checks"""

CHECK_TOTAL_HISTOGRAM_BODY = """
SELECT CAST(CASE WHEN check_total < 0 THEN 0 WHEN check_total >= 500 THEN 11
                 ELSE 1 + floor(check_total / 50) END AS BIGINT) AS bucket, count(*) AS num_checks
FROM fct_guest_checks WHERE check_total IS NOT NULL GROUP BY 1"""

REEXTRACTED_CHECKS_SQL = """
WITH v AS (SELECT guestCheckId, lastUpdatedUTC, curUTC, max(payTtl) AS payTtl
           FROM check_rows WHERE guestCheckId IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY guestCheckId ORDER BY lastUpdatedUTC NULLS FIRST, curUTC NULLS FIRST) AS a,
             row_number() OVER (PARTITION BY guestCheckId ORDER BY lastUpdatedUTC DESC NULLS LAST, curUTC DESC NULLS LAST) AS z,
             count(*) OVER (PARTITION BY guestCheckId) AS n FROM v)
SELECT f.guestCheckId, f.n AS num_versions, f.curUTC AS first_cur, l.curUTC AS last_cur,
       f.payTtl AS first_pay, l.payTtl AS last_pay
FROM r f JOIN r l ON f.guestCheckId = l.guestCheckId AND f.a = 1 AND l.z = 1 WHERE f.n >= 2"""

TAX_RECONCILIATION_BODY = """
WITH i AS (SELECT guestCheckId, sum(inclTax) AS s FROM (SELECT DISTINCT guestCheckId, guestCheckLineItemId, inclTax
           FROM current_check_rows WHERE guestCheckId IS NOT NULL) GROUP BY 1),
c AS (SELECT guestCheckId, sum(taxCollTtl) AS s FROM (SELECT DISTINCT guestCheckId, taxNum, taxCollTtl
      FROM current_check_rows WHERE guestCheckId IS NOT NULL AND taxNum IS NOT NULL) GROUP BY 1)
SELECT i.guestCheckId, CAST(coalesce(i.s, 0) AS DECIMAL(28,6)) AS item_tax,
       CAST(coalesce(c.s, 0) AS DECIMAL(28,6)) AS collected_tax,
       CAST(coalesce(c.s, 0) - coalesce(i.s, 0) AS DECIMAL(28,6)) AS difference
FROM i LEFT JOIN c USING (guestCheckId)"""

TABLE_TURNOVER_BODY = """
SELECT locRef, opnBusDt, count(DISTINCT guestCheckId) AS num_checks, count(DISTINCT tblNum) AS num_tables,
       avg(epoch(clsdUTC) - epoch(opnUTC)) / 60.0 AS avg_open_minutes
FROM (SELECT DISTINCT locRef, opnBusDt, guestCheckId, tblNum, opnUTC, clsdUTC FROM current_check_rows)
GROUP BY 1, 2"""

TILL_SESSION_SUMMARY_SQL = """
SELECT loc_ref, count(*) AS num_sessions, count(*) FILTER (WHERE closed_utc IS NULL) AS open_sessions,
       sum(CASE WHEN closed_utc IS NOT NULL THEN (epoch(closed_utc) - epoch(opened_utc)) / 3600.0 END) AS closed_hours,
       CAST(sum(counted_cash) AS DECIMAL(22,2)) AS counted_cash, count(DISTINCT drawer_id) AS num_drawers
FROM till_sessions GROUP BY loc_ref"""

LATE_ARRIVAL_PROFILE_BODY = """
SELECT locRef, CAST(curUTC - opnBusDt AS INT) AS lag_days, count(*) AS num_checks
FROM (SELECT DISTINCT locRef, guestCheckId, opnBusDt, curUTC FROM current_check_rows
      WHERE opnBusDt IS NOT NULL AND curUTC IS NOT NULL) GROUP BY 1, 2"""

HOUR_OF_DAY_PROFILE_BODY = """
WITH c AS (SELECT DISTINCT locRef, guestCheckId, opnLcl FROM current_check_rows WHERE opnLcl IS NOT NULL),
h AS (SELECT CAST(generate_series - 1 AS INT) AS hour FROM generate_series(1, 24)),
n AS (SELECT locRef, CAST(hour(opnLcl) AS INT) AS hour, count(*) AS k FROM c GROUP BY 1, 2)
SELECT s.locRef, h.hour, coalesce(n.k, 0) AS num_checks
FROM (SELECT DISTINCT locRef FROM c) s CROSS JOIN h LEFT JOIN n ON n.locRef = s.locRef AND n.hour = h.hour"""

DAILY_STORE_REVENUE_BODY = """
WITH b AS (SELECT min(CAST(datetime_id AS DATE)) AS lo, max(CAST(datetime_id AS DATE)) AS hi FROM fct_guest_checks),
d AS (SELECT CAST(x AS DATE) AS date_day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(x)),
t AS (SELECT region_id, CAST(datetime_id AS DATE) AS date_day, count(*) AS n, sum(check_total) AS r
      FROM fct_guest_checks WHERE datetime_id IS NOT NULL GROUP BY 1, 2)
SELECT s.loc_ref, d.date_day, coalesce(t.n, 0) AS num_checks, CAST(coalesce(t.r, 0) AS DECIMAL(28,6)) AS revenue
FROM store_sites s CROSS JOIN d LEFT JOIN t ON t.region_id = s.loc_ref AND t.date_day = d.date_day"""

FREQUENT_TABLE_NAMES_SQL = """
SELECT tblName, count(*) AS num_rows FROM check_rows GROUP BY tblName ORDER BY num_rows DESC, tblName NULLS LAST"""

DISCOUNT_REASON_SUMMARY_BODY = """
SELECT lower(regexp_replace(json_extract_string(discount, '$.reason'), '^\\s+|\\s+$', '', 'g')) AS reason, count(*) AS num_lines,
       CAST(sum(CAST(json_extract_string(discount, '$.amount') AS DECIMAL(18,6))) AS DECIMAL(28,6)) AS total_amount
FROM (SELECT DISTINCT guestCheckLineItemId, discount FROM current_check_rows
      WHERE discount <> 'Not Provided' AND json_valid(discount)) GROUP BY 1"""

TENDER_TYPE_TOTALS_BODY = """
SELECT lower(regexp_replace(regexp_replace(json_extract_string(tenderMedia, '$.type'), '^\\s+|\\s+$', '', 'g'),
                           '\\s+', ' ', 'g'))
         AS tender_type, count(*) AS num_lines,
       CAST(sum(CAST(json_extract_string(tenderMedia, '$.amount') AS DECIMAL(18,6))) AS DECIMAL(28,6)) AS total_amount
FROM (SELECT DISTINCT guestCheckLineItemId, tenderMedia FROM current_check_rows
      WHERE tenderMedia <> 'Not Provided' AND json_valid(tenderMedia)) GROUP BY 1"""

ERROR_CODE_COUNTS_BODY = """
SELECT locRef, CAST(json_extract_string(errorCode, '$.code') AS BIGINT) AS code, count(*) AS num_lines,
       count(DISTINCT guestCheckId) AS num_checks
FROM (SELECT DISTINCT locRef, guestCheckId, guestCheckLineItemId, errorCode FROM current_check_rows
      WHERE errorCode <> 'Not Provided' AND json_valid(errorCode)) GROUP BY 1, 2"""

STORE_DISTANCE_PAIRS_SQL = """
WITH s AS (SELECT loc_ref, region, radians(latitude) AS la, radians(longitude) AS lo FROM store_sites
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND region IS NOT NULL),
p AS (SELECT a.loc_ref AS loc_ref_a, b.loc_ref AS loc_ref_b,
             2 * 3961 * asin(sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))) AS mi
      FROM s a JOIN s b ON a.region = b.region AND a.loc_ref <> b.loc_ref)
SELECT loc_ref_a, loc_ref_b, mi AS distance_mi, mi * 1.60934 AS distance_km FROM p"""

LINE_KIND_PIVOT_BODY = """
WITH k AS (SELECT DISTINCT locRef, guestCheckLineItemId,
             CASE WHEN miNum IS NOT NULL THEN 'menuItem' WHEN discount <> 'Not Provided' THEN 'discount'
                  WHEN serviceCharge <> 'Not Provided' THEN 'serviceCharge'
                  WHEN tenderMedia <> 'Not Provided' THEN 'tenderMedia'
                  WHEN errorCode <> 'Not Provided' THEN 'errorCode' ELSE 'none' END AS kind
           FROM current_check_rows)
SELECT locRef, count(*) FILTER (WHERE kind = 'menuItem') AS menuitem, count(*) FILTER (WHERE kind = 'discount') AS discount,
       count(*) FILTER (WHERE kind = 'serviceCharge') AS servicecharge,
       count(*) FILTER (WHERE kind = 'tenderMedia') AS tendermedia,
       count(*) FILTER (WHERE kind = 'errorCode') AS errorcode, count(*) FILTER (WHERE kind = 'none') AS none
FROM k GROUP BY locRef"""


def employee_hourly_sales(current: DataFrame) -> DataFrame:
    """Line sales per employee and local hour of the line, each line counted once."""
    lines = (current.where(F.col("empNum").isNotNull() & F.col("detailLcl").isNotNull())
             .select("empNum", "guestCheckLineItemId", "detailLcl", "dspTtl").distinct())
    return (lines.groupBy(F.col("empNum").alias("employee_id"), F.hour("detailLcl").alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_lines"), F.sum("dspTtl").cast("decimal(28,6)").alias("line_sales")))


# Age buckets (days from business date to extraction day) for open checks.
AGE_BUCKETS = [(0, 0, "0"), (1, 1, "1"), (2, 3, "2-3"), (4, 7, "4-7")]
AGE_BUCKET_LAST = "8+"


def open_check_ageing(current: DataFrame) -> DataFrame:
    """Checks still open at extraction, per store and age bucket, with the amount left to pay."""
    hdr = (current.where(~F.coalesce(F.col("clsdFlag"), F.lit(False)) | F.col("clsdUTC").isNull())
           .select("locRef", "guestCheckId", "opnBusDt", "curUTC", "chkTtl", "payTtl").distinct()
           .where(F.col("opnBusDt").isNotNull() & F.col("curUTC").isNotNull()))
    age = F.datediff("curUTC", "opnBusDt")
    bucket = F.lit(AGE_BUCKET_LAST)
    for lo, hi, name in reversed(AGE_BUCKETS):
        bucket = F.when(age.between(lo, hi), F.lit(name)).otherwise(bucket)
    bucket = F.when(age < 0, F.lit("early")).otherwise(bucket)
    return (hdr.groupBy("locRef", bucket.alias("age_bucket"))
            .agg(F.count_distinct("guestCheckId").alias("num_checks"),
                 F.sum(fx.safe_subtract(["chkTtl", "payTtl"])).cast("decimal(28,6)").alias("open_amount")))


EMPLOYEE_HOURLY_SALES_BODY = """
SELECT empNum AS employee_id, CAST(hour(detailLcl) AS INT) AS hour, count(*) AS num_lines,
       CAST(sum(dspTtl) AS DECIMAL(28,6)) AS line_sales
FROM (SELECT DISTINCT empNum, guestCheckLineItemId, detailLcl, dspTtl FROM current_check_rows
      WHERE empNum IS NOT NULL AND detailLcl IS NOT NULL) GROUP BY 1, 2"""

OPEN_CHECK_AGEING_BODY = """
WITH h AS (SELECT DISTINCT locRef, guestCheckId, opnBusDt, curUTC, chkTtl, payTtl FROM current_check_rows
           WHERE (NOT coalesce(clsdFlag, false) OR clsdUTC IS NULL) AND opnBusDt IS NOT NULL AND curUTC IS NOT NULL)
SELECT locRef, CASE WHEN curUTC - opnBusDt < 0 THEN 'early' WHEN curUTC - opnBusDt = 0 THEN '0'
                    WHEN curUTC - opnBusDt = 1 THEN '1' WHEN curUTC - opnBusDt <= 3 THEN '2-3'
                    WHEN curUTC - opnBusDt <= 7 THEN '4-7' ELSE '8+' END AS age_bucket,
       count(DISTINCT guestCheckId) AS num_checks,
       CAST(sum(coalesce(chkTtl, 0) - coalesce(payTtl, 0)) AS DECIMAL(28,6)) AS open_amount
FROM h GROUP BY 1, 2"""

FACT_MEASURES_LONG_BODY = "\nUNION ALL\n".join(
    f"SELECT guest_check_id, '{m}' AS field_name, CAST({m} AS VARCHAR) AS value FROM fct_guest_checks"
    for m in FACT_MEASURES)
