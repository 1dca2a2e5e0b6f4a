"""The back-office API: request grid, fetching, the fetch log and its archive.

Fetching runs on executors with ``mapInPandas``: the request grid is spread
over a chosen number of partitions, which bounds how many requests are in
flight at once, and the transport (a callable) is passed in, so tests and
other environments supply their own. Spark may retry a task, so responses are
meant to be written once and re-read rather than recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from checkmart.functions import columns as fx
from checkmart.functions.json_text import is_json_object
from checkmart.operators import assertions as at
from checkmart.operators import transforms as tx
from checkmart.schemas import API_ENDPOINTS
from checkmart.sources.lake import replace_folders

GUEST_CHECKS = "/res/getGuestChecks"
TRANSACTIONS = "/trans/getTransactions"
CASH_MANAGEMENT = "/inv/getCashManagementDetails"

RESPONSE_SCHEMA = ("endpoint string, store_id string, bus_date date, request_body string, "
                   "http_status int, body string")

Transport = Callable[[str, str], tuple[int, str | None]]


def endpoint_name(col) -> F.Column:
    """Endpoint without leading and trailing '/'."""
    return F.regexp_replace(col, r"^/+|/+$", "")


def archive_name(col) -> F.Column:
    """Endpoint as a folder name: outer '/' removed, inner '/' replaced by '_'."""
    return F.replace(endpoint_name(col), F.lit("/"), F.lit("_"))


def request_grid(store_sites: DataFrame, bus_date, endpoints=API_ENDPOINTS) -> DataFrame:
    """Every endpoint for every registered store for one business date (or a
    list of dates), with the compact JSON body ``{"busDt": ..., "storeId": ...}``.

    The endpoint and date lists are literal arrays exploded per store row, so
    the grid is generated without a join.
    """
    dates = bus_date if isinstance(bus_date, (list, tuple)) else [bus_date]
    grid = store_sites.select(
        F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"), "store_id",
        F.explode(F.array(*[F.lit(str(d)).cast("date") for d in dates])).alias("bus_date"))
    return grid.select("endpoint", "store_id", "bus_date", request_body().alias("request_body"))


def request_body() -> F.Column:
    """The compact JSON body of a request for ``store_id`` and ``bus_date``."""
    return F.to_json(F.named_struct(F.lit("busDt"), F.date_format("bus_date", "yyyy-MM-dd"), F.lit("storeId"), F.col("store_id")))


def backfill_requests(api_responses: DataFrame, store_sites: DataFrame, endpoints=API_ENDPOINTS) -> DataFrame:
    """Requests that fill the archive's gaps: every endpoint and store on every day of the log
    without a successful response, with what the log knows of earlier attempts.

    The log is added up by key before the join, so retries of one request never meet the grid.
    """
    day = api_responses.select(F.min("bus_date")).scalar(), api_responses.select(F.max("bus_date")).scalar()
    wanted = store_sites.select("store_id").distinct().select(
        "store_id", F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint")).select(
        "endpoint", "store_id", F.explode(F.sequence(*day)).alias("bus_date"))
    attempts = api_responses.groupBy(archive_name(F.col("endpoint")).alias("_name"), "store_id", "bus_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("http_status", F.struct("requested_utc", "fetch_id")).alias("last_http_status"),
        F.bool_or((F.col("http_status") == 200) & F.col("body").isNotNull()).alias("_archived"))
    gaps = wanted.withColumn("_name", archive_name(F.col("endpoint"))).join(attempts, ["_name", "store_id", "bus_date"], "left")
    return gaps.where(~F.coalesce("_archived", F.lit(False))).select(
        "endpoint", "store_id", "bus_date", request_body().alias("request_body"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_fetches"),
        "last_http_status")


def fetch_responses(requests: DataFrame, transport: Transport, parallelism: int = 8,
                    fail_on_error: bool = False) -> DataFrame:
    """POST every request through ``transport`` and keep status and body.

    ``parallelism`` partitions bound the number of concurrent callers. With
    ``fail_on_error`` an HTTP status of 400 or more fails the task, so Spark
    retries it; otherwise the status is kept for the fetch log.
    """
    def call(batches):
        for pdf in batches:
            out = [transport(e, b) for e, b in zip(pdf["endpoint"], pdf["request_body"])]
            if fail_on_error:
                bad = [(e, s) for e, (s, _) in zip(pdf["endpoint"], out) if s >= 400]
                if bad:
                    raise RuntimeError(f"request to {bad[0][0]} failed with status {bad[0][1]}")
            pdf = pdf.assign(http_status=[s for s, _ in out], body=[b for _, b in out])
            yield pdf[["endpoint", "store_id", "bus_date", "request_body", "http_status", "body"]]
    return requests.repartition(parallelism).mapInPandas(call, RESPONSE_SCHEMA)


ARCHIVE_SCHEMA = ("endpoint_name string, store_id string, bus_date date, fetch_id bigint, "
                  "requested_utc timestamp_ntz, body string")


def latest_fetch_per_key(api_responses: DataFrame) -> DataFrame:
    """The latest attempt per endpoint (exact text), store and business date."""
    return tx.deduplicate(api_responses, ["endpoint", "store_id", "bus_date"],
                          [("requested_utc", "desc"), ("fetch_id", "desc")])


def archive_responses(api_responses: DataFrame) -> DataFrame:
    """The latest successful fetch per archive endpoint name, store and date."""
    ok = api_responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    named = ok.select(archive_name(F.col("endpoint")).alias("endpoint_name"), "store_id", "bus_date",
                      "fetch_id", "requested_utc", "body")
    return tx.deduplicate(named, ["endpoint_name", "store_id", "bus_date"],
                          [("requested_utc", "desc"), ("fetch_id", "desc")])


def write_archive(archive: DataFrame, root: str) -> None:
    """One folder per endpoint name, partitioned by store and date; a re-run
    replaces only the (endpoint, store, date) keys it writes."""
    replace_folders(archive, root, ["endpoint_name", "store_id", "bus_date"], "fetch_id")


def read_archive(spark, root: str) -> DataFrame:
    """The archive; partition values keep their types, so a store id such as 007 stays text."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select(
        "endpoint_name", "store_id", "bus_date", "fetch_id", "requested_utc", "body")


def flatten_struct(col: F.Column, dtype: T.DataType, name: str, sep: str) -> list[F.Column]:
    """Nested objects become one column per leaf, named by the key path joined with
    ``sep``; arrays (and leaves) are kept whole."""
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out += flatten_struct(col[f.name], f.dataType, f"{name}{sep}{f.name}" if name else f.name, sep)
        return out
    return [col.alias(name)]


def normalize_json(df: DataFrame, body: str, schema: T.StructType, keep=(), sep: str = "_",
                   records: bool = False) -> DataFrame:
    """One row per body that parses as a JSON object, flattened by ``schema``.

    Array fields declared as strings come back as their JSON text. With
    ``records`` the body is a top-level list and each element becomes a row.
    """
    if records:
        parsed = df.select(*keep, F.explode(F.from_json(F.col(body), T.ArrayType(schema))).alias("_j"))
    else:
        valid = df.where(is_json_object(F.col(body)))
        parsed = valid.select(*keep, F.from_json(F.col(body), schema).alias("_j"))
    return parsed.select(*keep, *flatten_struct(F.col("_j"), schema, "", sep))


MONEY = T.DecimalType(18, 6)
CASH_MANAGEMENT_SCHEMA = T.StructType([
    T.StructField("busDt", T.DateType()),
    T.StructField("locRef", T.StringType()),
    T.StructField("cashManagement", T.StructType([
        T.StructField("tills", T.StringType()),
        T.StructField("totals", T.StructType([T.StructField(k, MONEY) for k in ("cashIn", "cashOut", "over", "short")])),
        T.StructField("currency", T.StringType()),
    ])),
    T.StructField("apiVersion", T.StringType()),
])


def normalize_cash_management(api_responses: DataFrame) -> DataFrame:
    """Successful cash-management bodies as one flat row per fetch."""
    cm = api_responses.where((F.regexp_replace("endpoint", "/+$", "") == CASH_MANAGEMENT)
                             & (F.col("http_status") == 200) & F.col("body").isNotNull())
    return normalize_json(cm, "body", CASH_MANAGEMENT_SCHEMA, keep=["fetch_id"])


def _elements(archive: DataFrame, name: str, array_key: str, fields) -> DataFrame:
    schema = T.StructType([T.StructField(array_key, T.ArrayType(T.StructType(
        [T.StructField(n, t) for n, t in fields])))])
    rows = archive.where(F.col("endpoint_name") == name).select(
        "store_id", "bus_date", F.explode(F.from_json("body", schema)[array_key]).alias("e"))
    return rows.select("store_id", "bus_date", *[F.col("e")[n].alias(n) for n, _ in fields])


TS = T.TimestampNTZType()
INVOICE_FIELDS = [("invoiceId", T.LongType()), ("invoiceNum", T.StringType()), ("guestCheckId", T.LongType()),
                  ("issuedUTC", TS), ("total", MONEY), ("taxTotal", MONEY), ("status", T.StringType())]
TRANSACTION_FIELDS = [("transId", T.LongType()), ("guestCheckId", T.LongType()), ("type", T.StringType()),
                      ("amount", MONEY), ("wsNum", T.LongType()), ("transUTC", TS)]
CHARGEBACK_FIELDS = [("chargeBackId", T.LongType()), ("amount", MONEY), ("reason", T.StringType()),
                     ("tenderMediaId", T.LongType())]


def union_endpoint_records(archive: DataFrame) -> DataFrame:
    """Invoices, transactions and charge-backs of the archive in one table over
    the superset of their fields, each row tagged with its relation."""
    relations = [
        ("invoices", _elements(archive, "bi_getFiscalInvoice", "invoices", INVOICE_FIELDS)),
        ("transactions", _elements(archive, "trans_getTransactions", "transactions", TRANSACTION_FIELDS)),
        ("chargebacks", _elements(archive, "org_getChargeBack", "chargeBacks", CHARGEBACK_FIELDS)),
    ]
    return tx.union_relations(relations, source_column_name="source_relation")


def url_parts(api_responses: DataFrame) -> DataFrame:
    """Host, path and the storeId / ref parameters of each request URL."""
    u = F.col("request_url")
    return api_responses.select("fetch_id", fx.url_host(u).alias("url_host"), fx.url_path(u).alias("url_path"),
                                fx.url_parameter(u, "storeId").alias("store_param"),
                                fx.url_parameter(u, "ref").alias("ref_param"))


def fetch_health(api_responses: DataFrame) -> DataFrame:
    """Fetches, distinct requests and the highest attempt per endpoint and status."""
    return (api_responses.groupBy(endpoint_name(F.col("endpoint")).alias("endpoint_name"), "http_status")
            .agg(F.count(F.lit(1)).alias("num_fetches"),
                 F.count_distinct(F.struct("store_id", "bus_date")).alias("num_requests"),
                 F.max("attempt").alias("max_attempt")))


def coverage_parity(api_responses: DataFrame) -> DataFrame:
    """Stores whose successful guest-check and transaction fetch counts differ."""
    ok = api_responses.where(F.col("http_status") == 200)
    a = ok.where(F.col("endpoint") == GUEST_CHECKS)
    b = ok.where(F.col("endpoint") == TRANSACTIONS)
    diff = at.cardinality_equality(a, "store_id", b, "store_id")
    return diff.select("which_side", F.col("value").alias("store_id"), "num_rows")


def unknown_endpoints(api_responses: DataFrame) -> DataFrame:
    return at.accepted_values(api_responses, "endpoint", API_ENDPOINTS)


def unknown_store_fetches(api_responses: DataFrame, store_sites: DataFrame) -> DataFrame:
    """Successful fetches naming a store the registry lacks."""
    child = api_responses.where(F.col("http_status") == 200)
    orphans = at.relationships_where(child, "store_id", store_sites, "store_id")
    return orphans.select(F.col("fetch_id").alias("id"), "store_id")


# Reference SQL (DuckDB) over views named after the input tables.
API_REQUEST_GRID_SQL = """
SELECT e.endpoint, s.store_id, DATE '2024-11-01' AS bus_date,
       json_object('busDt', '2024-11-01', 'storeId', s.store_id)::VARCHAR AS request_body
FROM store_sites s CROSS JOIN (VALUES ('/bi/getFiscalInvoice'), ('/res/getGuestChecks'), ('/org/getChargeBack'),
                                      ('/trans/getTransactions'), ('/inv/getCashManagementDetails')) e(endpoint)"""

BACKFILL_REQUESTS_SQL = """
WITH w AS (
  SELECT endpoint, store_id, unnest(generate_series((SELECT min(bus_date) FROM api_responses), (SELECT max(bus_date) FROM api_responses),
                                                    INTERVAL 1 DAY))::DATE AS bus_date
  FROM (SELECT DISTINCT store_id FROM store_sites) CROSS JOIN (VALUES ('/bi/getFiscalInvoice'), ('/res/getGuestChecks'), ('/org/getChargeBack'),
                                      ('/trans/getTransactions'), ('/inv/getCashManagementDetails')) e(endpoint))
SELECT endpoint, store_id, bus_date, json_object('busDt', strftime(bus_date, '%Y-%m-%d'), 'storeId', store_id)::VARCHAR AS request_body,
       count(fetch_id) AS num_fetches, arg_max(http_status, (requested_utc, fetch_id)) AS last_http_status
FROM w LEFT JOIN (SELECT * REPLACE ('/' || trim(endpoint, '/') AS endpoint) FROM api_responses) a USING (endpoint, store_id, bus_date)
GROUP BY 1, 2, 3 HAVING NOT coalesce(bool_or(http_status = 200 AND body IS NOT NULL), false)"""

API_URL_PARTS_SQL = """
WITH u AS (SELECT fetch_id, request_url AS url,
                  replace(replace(replace(request_url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
                  replace(replace(request_url, 'http://', ''), 'https://', '') AS p FROM api_responses)
SELECT fetch_id, split_part(split_part(h, '/', 1), '?', 1) AS url_host,
       split_part(right(p, CAST(length(p) - coalesce(nullif(instr(p, '/'), 0), instr(p, '?') - 1) AS INT)), '?', 1)
         AS url_path,
       nullif(split_part(split_part(url, 'storeId=', 2), '&', 1), '') AS store_param,
       nullif(split_part(split_part(url, 'ref=', 2), '&', 1), '') AS ref_param
FROM u"""

API_FETCH_HEALTH_SQL = """
SELECT regexp_replace(endpoint, '^/+|/+$', '', 'g') AS endpoint_name, http_status, count(*) AS num_fetches,
       count(DISTINCT (store_id, bus_date)) AS num_requests, max(attempt) AS max_attempt
FROM api_responses GROUP BY 1, 2"""

LATEST_FETCH_PER_KEY_SQL = """
SELECT fetch_id, endpoint, store_id, bus_date, request_url, requested_utc, attempt, http_status, body
FROM api_responses
QUALIFY row_number() OVER (PARTITION BY endpoint, store_id, bus_date
                           ORDER BY requested_utc DESC NULLS LAST, fetch_id DESC NULLS LAST) = 1"""

ARCHIVE_API_RESPONSES_SQL = """
SELECT replace(regexp_replace(endpoint, '^/+|/+$', '', 'g'), '/', '_') AS endpoint_name, store_id, bus_date,
       fetch_id, requested_utc, body
FROM api_responses WHERE http_status = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint_name, store_id, bus_date
                           ORDER BY requested_utc DESC NULLS LAST, fetch_id DESC NULLS LAST) = 1"""

UNKNOWN_ENDPOINTS_SQL = """
SELECT DISTINCT endpoint AS value_field FROM api_responses
WHERE endpoint IS NOT NULL AND endpoint NOT IN ('/bi/getFiscalInvoice', '/res/getGuestChecks', '/org/getChargeBack',
                                               '/trans/getTransactions', '/inv/getCashManagementDetails')"""

UNKNOWN_STORE_FETCHES_SQL = """
SELECT a.fetch_id AS id, a.store_id FROM api_responses a
WHERE a.http_status = 200 AND a.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_sites s WHERE s.store_id = a.store_id)"""

FETCH_COVERAGE_PARITY_SQL = """
WITH a AS (SELECT store_id, count(*) AS num_rows FROM api_responses
           WHERE http_status = 200 AND endpoint = '/res/getGuestChecks' GROUP BY 1),
b AS (SELECT store_id, count(*) AS num_rows FROM api_responses
      WHERE http_status = 200 AND endpoint = '/trans/getTransactions' GROUP BY 1)
SELECT 'a' AS which_side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""
