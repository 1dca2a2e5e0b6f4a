"""What happens in the stores over time: drawers in use, items sold together, documents arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkmart.functions import columns as fx
from checkmart.functions.json_text import json_object
from checkmart.plans.marts import mart_sql

#: Items of a check are paired in blocks of this size, so a very long check spans several tasks.
PAIR_BLOCK = 200


def _hour(at: str | Column) -> Column:
    """The start of the clock hour that holds ``at``, whatever the session's time zone."""
    at = F.col(at) if isinstance(at, str) else at
    return at - F.make_dt_interval(mins=F.minute(at), secs=F.extract(F.lit("SECOND"), at))


def drawers_open_by_hour(till_sessions: DataFrame) -> DataFrame:
    """Drawers open and minutes covered per store and clock hour, hours without a session included.

    A session is split at the full hours it spans. It ends just before ``closed_utc``; sessions
    still open are left out.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    sessions = till_sessions.where("closed_utc > opened_utc").select("loc_ref", "drawer_id", "opened_utc", "closed_utc")
    last = _hour(F.col("closed_utc") - F.expr("INTERVAL 0.000001 SECOND"))
    hours = sessions.withColumn("hour_utc", F.explode(F.sequence(_hour("opened_utc"), last, one_hour)))
    covered = fx.seconds_between(F.greatest("opened_utc", "hour_utc"), F.least(F.col("closed_utc"), F.col("hour_utc") + one_hour)) / 60.0
    used = hours.groupBy("loc_ref", "hour_utc").agg(F.count_distinct("drawer_id").alias("_drawers"), F.sum(covered).alias("_minutes"))
    first, end = sessions.select(_hour(F.min("opened_utc"))).scalar(), sessions.select(_hour(F.max("closed_utc"))).scalar()
    grid = sessions.select("loc_ref").distinct().select("loc_ref", F.explode(F.sequence(first, end, one_hour)).alias("hour_utc"))
    return grid.join(used, ["loc_ref", "hour_utc"], "left").select(
        "loc_ref", "hour_utc", F.coalesce("_drawers", F.lit(0)).cast("bigint").alias("drawers_open"),
        F.coalesce("_minutes", F.lit(0.0)).alias("open_minutes"))


def menu_item_pairs(stage_detail_lines: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Items sold on the same check: on how many, and how much more often than chance (lift).

    The distinct items of a check are sorted and cut into blocks. Every pair of blocks becomes a row
    of its own, spread over the tasks before its items are paired.
    """
    items = stage_detail_lines.where("guest_check_id is not null and product_id is not null").select("guest_check_id", "product_id").distinct()
    checks = items.groupBy("guest_check_id").agg(F.sort_array(F.collect_list("product_id")).alias("ids"))
    last = F.ceil(F.size("ids") / block).cast("int") - 1
    left = checks.select("guest_check_id", "ids", last.alias("_last"), F.explode(F.sequence(F.lit(0), last)).alias("_a"))
    blocks = left.select("guest_check_id", "_a", "ids", F.explode(F.sequence("_a", "_last")).alias("_b")).select(
        "guest_check_id", "_a", "_b", *[F.slice("ids", F.col(c) * block + 1, F.lit(block)).alias(f"{c}_ids") for c in ("_a", "_b")])
    firsts = blocks.repartition("guest_check_id", "_a", "_b").select(F.explode("_a_ids").alias("product_a"), "_b_ids")
    pairs = firsts.select("product_a", F.explode(F.filter("_b_ids", lambda b: b > F.col("product_a"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("num_checks"))
    alone = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = items.select(F.count_distinct("guest_check_id")).scalar()
    for side in ("a", "b"):
        together = together.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("_n").alias(f"_n_{side}")), f"product_{side}")
    lift = F.col("num_checks").cast("double") * total / (F.col("_n_a").cast("double") * F.col("_n_b"))
    return together.select("product_a", "product_b", "num_checks", lift.alias("lift"))


def document_arrivals(check_docs: DataFrame) -> DataFrame:
    """Per store and day of arrival: documents, their pages, resent copies and the delay since extraction.

    The first arrival of a body is a page, every later one a copy. Bodies are reduced to a hash where
    they are read. Arrivals are added up by hash and day, so a body resent endlessly leaves one row a day.
    """
    doc = json_object(F.col("body"), "curUTC:variant,locRef:variant")
    text = {k: F.when(F.schema_of_variant(F.col("_d")[k]) == "STRING", F.try_variant_get(F.col("_d")[k], "$", "string")) for k in ("locRef", "curUTC")}
    read = check_docs.select("doc_path", "received_utc", F.sha2("body", 256).alias("_hash"), doc.alias("_d")).select(
        "doc_path", "received_utc", "_hash", text["locRef"].alias("loc_ref"),
        F.when(text["curUTC"].rlike(r"^\d{4}-\d\d-\d\d[T ]\d"), text["curUTC"]).try_cast("timestamp_ntz").alias("_cur"))
    known = read.where(F.col("loc_ref").isNotNull() & F.col("_cur").isNotNull())
    days = known.groupBy("_hash", "loc_ref", "_cur", F.to_date("received_utc").alias("received_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_utc").alias("_first"))
    is_page = (F.row_number().over(Window.partitionBy("_hash").orderBy("received_date")) == 1).cast("int")
    delay = F.when(F.col("_page") == 1, fx.seconds_between("_cur", "_first"))
    return days.withColumn("_page", is_page).groupBy("loc_ref", "received_date").agg(
        F.count_distinct(F.when(F.col("_page") == 1, F.col("_cur"))).alias("num_documents"), F.sum("_page").cast("bigint").alias("num_pages"),
        F.sum(F.col("_n") - F.col("_page")).alias("num_resent"), F.avg(delay).alias("avg_delay_s"), F.max(delay).alias("max_delay_s"))


# Reference SQL (DuckDB) over views named after the input tables.
DRAWERS_OPEN_BY_HOUR_SQL = """
WITH s AS (SELECT * FROM till_sessions WHERE closed_utc > opened_utc),
h AS (SELECT loc_ref, unnest(generate_series((SELECT date_trunc('hour', min(opened_utc)) FROM s), (SELECT max(closed_utc) FROM s),
                                             INTERVAL 1 HOUR)) AS hour_utc FROM (SELECT DISTINCT loc_ref FROM s))
SELECT h.loc_ref, hour_utc, count(DISTINCT drawer_id) AS drawers_open,
       coalesce(sum(epoch(least(closed_utc, hour_utc + INTERVAL 1 HOUR) - greatest(opened_utc, hour_utc))) FILTER (drawer_id IS NOT NULL), 0) / 60 AS open_minutes
FROM h LEFT JOIN s ON s.loc_ref = h.loc_ref AND opened_utc < hour_utc + INTERVAL 1 HOUR AND closed_utc > hour_utc GROUP BY 1, 2"""

MENU_ITEM_PAIRS_SQL = mart_sql("""
WITH i AS (SELECT DISTINCT guest_check_id AS c, product_id AS p FROM stage_detail_lines WHERE guest_check_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM i GROUP BY 1)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS num_checks,
       count(*) * (SELECT count(DISTINCT c) FROM i)::DOUBLE / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.c = b.c AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p GROUP BY 1, 2""")

DOCUMENT_ARRIVALS_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_utc, doc_path) = 1 AS page FROM (
  SELECT doc_path, received_utc, body, TRY_CAST(body AS JSON)->>'locRef' AS loc_ref, (TRY_CAST(body AS JSON)->>'curUTC')::TIMESTAMP AS cur
  FROM check_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT') WHERE loc_ref IS NOT NULL AND cur IS NOT NULL)
SELECT loc_ref, received_utc::DATE AS received_date, count(DISTINCT cur) FILTER (page) AS num_documents, count(*) FILTER (page) AS num_pages,
       count(*) FILTER (NOT page) AS num_resent, avg(epoch(received_utc - cur)) FILTER (page) AS avg_delay_s,
       max(epoch(received_utc - cur)) FILTER (page) AS max_delay_s
FROM d GROUP BY 1, 2"""
