"""API jobs against a brute-force Python reading of the fetch log, and the
document reader on files written by the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from checkmart import jobs
from checkmart.sources import api, documents
from tests.conftest import data_root, normalize_rows

MONEY = ("cashIn", "cashOut", "over", "short")


def _log(root):
    return pq.read_table(f"{root}/api_responses.parquet").to_pylist()


def _obj(body):
    try:
        v = json.loads(body, parse_float=Decimal) if body is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_normalize_cash_management(spark, dataset):
    root = data_root(dataset)
    expected = []
    for r in _log(root):
        if (r["endpoint"] or "").rstrip("/") != "/inv/getCashManagementDetails" or r["http_status"] != 200:
            continue
        b = _obj(r["body"])
        if b is None:
            continue
        cm = b.get("cashManagement") if isinstance(b.get("cashManagement"), dict) else {}
        totals = cm.get("totals") if isinstance(cm.get("totals"), dict) else {}
        tills = cm.get("tills")
        expected.append((r["fetch_id"], dt.date.fromisoformat(b["busDt"]) if b.get("busDt") else None, b.get("locRef"),
                         None if tills is None else json.dumps(json.loads(json.dumps(tills, default=float))),
                         *[None if totals.get(k) is None else round(float(totals[k]), 6) for k in MONEY],
                         cm.get("currency"), b.get("apiVersion")))
    got = [(r[0], r[1], r[2], None if r[3] is None else json.dumps(json.loads(r[3])), *r[4:])
           for r in jobs.normalize_cash_management_responses(spark, root).collect()]
    assert normalize_rows(got) == normalize_rows(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_union_endpoint_records(spark, dataset):
    root = data_root(dataset)
    latest = {}
    for r in _log(root):
        if r["http_status"] != 200 or r["body"] is None:
            continue
        name = r["endpoint"].strip("/").replace("/", "_")
        key = (name, r["store_id"], r["bus_date"])
        if key not in latest or (r["requested_utc"], r["fetch_id"]) > (latest[key]["requested_utc"], latest[key]["fetch_id"]):
            latest[key] = r
    sources = {"bi_getFiscalInvoice": ("invoices", "invoices"), "trans_getTransactions": ("transactions", "transactions"),
               "org_getChargeBack": ("chargebacks", "chargeBacks")}
    counts = {}
    for (name, _, _), r in latest.items():
        if name in sources:
            b = _obj(r["body"]) or {}
            items = b.get(sources[name][1])
            counts[sources[name][0]] = counts.get(sources[name][0], 0) + (len(items) if isinstance(items, list) else 0)
    out = jobs.union_endpoint_records(spark, root)
    got = {r[0]: r[1] for r in out.groupBy("source_relation").count().collect()}
    assert got == {k: v for k, v in counts.items() if v}
    assert out.columns[:3] == ["source_relation", "store_id", "bus_date"]


def test_read_documents_whole_files(spark, tmp_path):
    # Made-up extraction files for the test: one pretty-printed, one compact.
    folder = tmp_path / "landing" / "store-1"
    folder.mkdir(parents=True)
    doc = {"curUTC": "2024-05-05T06:06:06", "locRef": "99 CB CB", "guestChecks": []}
    (folder / "a.json").write_text(json.dumps(doc, indent=2))
    (folder / "b.json").write_text(json.dumps(doc))
    rows = documents.read_documents(spark, str(tmp_path / "landing")).collect()
    assert len(rows) == 2
    assert all(json.loads(r.body) == doc for r in rows)
    assert {r.doc_path.rsplit("/", 1)[1] for r in rows} == {"a.json", "b.json"}


def test_request_grid_many_dates_and_failing_fetch(spark):
    from checkmart.sources import api
    sites = spark.createDataFrame([("s1",), ("s2",)], "store_id string")
    grid = api.request_grid(sites, ["2024-11-01", "2024-11-02"])
    assert grid.count() == 2 * 2 * 5
    assert grid.where("store_id = 's1' AND bus_date = DATE'2024-11-02'").first().request_body == \
        '{"busDt":"2024-11-02","storeId":"s1"}'

    def flaky(endpoint, body):
        # made-up service for the test: one endpoint always answers 503
        return (503, None) if endpoint.endswith("getChargeBack") else (200, "{}")

    kept = api.fetch_responses(grid, flaky, parallelism=2)
    assert kept.where("http_status = 503").count() == 4
    with pytest.raises(Exception):
        api.fetch_responses(grid, flaky, parallelism=2, fail_on_error=True).collect()


def test_normalize_records_and_table_exists(spark):
    from pyspark.sql import types as T

    from checkmart.operators import quality as q
    from checkmart.sources import api
    df = spark.createDataFrame([(1, '[{"a": {"b": 1}, "c": [1, 2]}, {"a": null, "c": null}]')], "id int, body string")
    schema = T.StructType([T.StructField("a", T.StructType([T.StructField("b", T.LongType())])),
                           T.StructField("c", T.StringType())])
    out = api.normalize_json(df, "body", schema, keep=["id"], records=True)
    assert out.columns == ["id", "a_b", "c"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, 1, "[1,2]"), (1, None, None)], key=str)
    df.createOrReplaceTempView("exists_here")
    try:
        res = {r.table_name: r.outcome for r in q.check_table_exists(spark, ["exists_here", "nowhere"]).collect()}
    finally:
        spark.catalog.dropTempView("exists_here")
    assert res == {"exists_here": "pass", "nowhere": "fail"}


def test_neighbouring_archive_folders_share_a_task(spark, tmp_path):
    rows = spark.range(320).select(
        F.lit("x").alias("endpoint_name"), F.concat(F.lit("s"), F.col("id") % 40).alias("store_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 40).cast("int")).alias("bus_date"), F.col("id").alias("fetch_id"),
        F.lit("2024-02-01").cast("timestamp_ntz").alias("requested_utc"), F.lit("{}").alias("body"))
    api.write_archive(rows, str(tmp_path))
    files = list(tmp_path.glob("endpoint_name=x/store_id=*/bus_date=*/part-*"))
    assert len(files) == 320 == api.read_archive(spark, str(tmp_path)).count()
    tasks = {f.name.split("-")[1] for f in files}
    assert len({(f.parts[-3], f.name.split("-")[1]) for f in files}) < 40 + len(tasks)
