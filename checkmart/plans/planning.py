"""Figures that managers plan with: shifts worked, checks to expect, revenue from chain to store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkmart.functions import columns as fx
from checkmart.operators.neighbors import with_runs
from checkmart.plans.marts import mart_sql


def employee_shifts(current: DataFrame, break_hours: int = 4) -> DataFrame:
    """Shifts of each employee and store: lines with no more than ``break_hours`` between one and the next."""
    line = ["locRef", "chkEmpNum", "detailUTC", "guestCheckId", "guestCheckLineItemId", "dspTtl"]
    lines = current.where("chkEmpNum is not null and detailUTC is not null").select(*line).distinct()
    ends = F.col("_nb_detailUTC") > F.col("detailUTC") + F.make_dt_interval(hours=F.lit(break_hours))
    shifts = with_runs(lines, line[:2], line[2:], ["detailUTC"], ends)
    return shifts.groupBy(F.col("locRef").alias("loc_ref"), F.col("chkEmpNum").alias("employee_number"), "run_no").agg(
        F.min("detailUTC").alias("shift_start"), F.max("detailUTC").alias("shift_end"), F.count(F.lit(1)).alias("num_lines"),
        F.count_distinct("guestCheckId").alias("num_checks"), F.coalesce(F.sum("dspTtl"), F.lit(0)).cast("decimal(28,6)").alias("sales"),
    ).drop("run_no")


def forecast_daily_checks(daily: DataFrame, days: int = 14, weeks: int = 8) -> DataFrame:
    """Checks each store should expect on each of the ``days`` after the last one known.

    ``daily`` has every day of one calendar for every store. Two means over the last ``weeks`` are
    averaged: the store's for that weekday, which follows its own habits but rests on few days, and
    the store's for all days times the whole chain's pattern over the week.
    """
    last = F.max("date_day").over(Window.partitionBy("loc_ref"))
    recent = daily.select("loc_ref", "date_day", "num_checks", last.alias("_last")).where(F.col("date_day") > F.date_sub("_last", 7 * weeks))
    weekdays = [F.avg(F.when(F.weekday("date_day") == d, F.col("num_checks"))) for d in range(7)]
    stores = recent.groupBy("loc_ref").agg(F.max("_last").alias("_last"), F.avg("num_checks").alias("_mean"), F.array(*weekdays).alias("_own"))
    # One row per store from here on.
    chain = Window.partitionBy()
    pattern = F.array(*[F.try_divide(F.avg(F.col("_own")[d]).over(chain), F.avg("_mean").over(chain)) for d in range(7)])
    ahead = stores.withColumn("_pattern", pattern).withColumn("date_day", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days))))

    def on_day(values: str) -> Column:
        return F.get(values, F.weekday("date_day"))

    shared = F.col("_mean") * F.coalesce(on_day("_pattern"), F.lit(1.0))
    return ahead.select("loc_ref", "date_day", ((F.coalesce(on_day("_own"), shared) + shared) / 2).alias("expected_checks"))


def revenue_rollup(totals: DataFrame, store_sites: DataFrame) -> DataFrame:
    """Checks, guests, revenue and employees per month for the chain, each region, city and store.

    Checks are first added up by store, month and employee. Only those sums are repeated for the four levels.
    """
    sums = totals.groupBy(F.col("region_id").alias("loc_ref"), F.to_date(F.trunc("datetime_id", "month")).alias("month"), "employee_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("guest_count").alias("_guests"), F.sum("check_total").alias("_revenue"))
    place = F.struct("region", F.lower(fx.trim_whitespace("city")).alias("city"))
    sites = store_sites.groupBy("loc_ref").agg(F.max(place).alias("_place")).select("loc_ref", "_place.*")
    levels = {"chain": [], "region": ["region"], "city": ["region", "city"], "store": ["region", "city", "loc_ref"]}
    keys = [*levels["store"], "month"]
    below = F.grouping("region") + F.grouping("city") + F.grouping("loc_ref")
    level = F.element_at(F.array(*[F.lit(name) for name in reversed(levels)]), below.cast("int") + 1)
    return sums.join(sites, "loc_ref", "left").groupingSets([[*k, "month"] for k in levels.values()], *keys).agg(
        level.alias("level"), F.sum("_n").alias("num_checks"), F.coalesce(F.sum("_guests"), F.lit(0)).alias("guests"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,6)").alias("revenue"), F.count_distinct("employee_id").alias("num_employees"),
    ).select("level", *keys, "num_checks", "guests", "revenue", "num_employees")


# Reference SQL (DuckDB) over views named after the input tables.
EMPLOYEE_SHIFTS_SQL = mart_sql("""
WITH l AS (SELECT DISTINCT locRef, chkEmpNum, guestCheckId, guestCheckLineItemId, detailUTC, dspTtl FROM current_check_rows
           WHERE chkEmpNum IS NOT NULL AND detailUTC IS NOT NULL),
s AS (SELECT *, detailUTC > lag(detailUTC) OVER (PARTITION BY locRef, chkEmpNum ORDER BY detailUTC) + INTERVAL 4 HOURS AS starts FROM l),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY locRef, chkEmpNum ORDER BY detailUTC) AS shift FROM s)
SELECT locRef AS loc_ref, chkEmpNum AS employee_number, min(detailUTC) AS shift_start, max(detailUTC) AS shift_end, count(*) AS num_lines,
       count(DISTINCT guestCheckId) AS num_checks, coalesce(sum(dspTtl), 0) AS sales FROM n GROUP BY locRef, chkEmpNum, shift""")

REVENUE_ROLLUP_SQL = mart_sql(r"""
WITH c AS (
  SELECT region, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city, region_id AS loc_ref,
         date_trunc('month', datetime_id)::DATE AS month, guest_count, check_total, employee_id
  FROM check_totals LEFT JOIN (SELECT DISTINCT loc_ref, region, city FROM store_sites) s ON s.loc_ref = region_id)
SELECT CASE grouping(region, city, loc_ref) WHEN 7 THEN 'chain' WHEN 3 THEN 'region' WHEN 1 THEN 'city' ELSE 'store' END AS level,
       region, city, loc_ref, month, count(*) AS num_checks, coalesce(sum(guest_count), 0)::BIGINT AS guests,
       coalesce(sum(check_total), 0) AS revenue, count(DISTINCT employee_id) AS num_employees
FROM c GROUP BY GROUPING SETS ((month), (region, month), (region, city, month), (region, city, loc_ref, month))""")
