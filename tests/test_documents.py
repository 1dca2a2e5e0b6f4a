"""Document flattening against a brute-force Python reading of the same files.

The reference side walks each body with the standard ``json`` module, so it
shares no code with the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from checkmart import jobs
from checkmart.plans import analytics as an
from checkmart.plans import flatten as fl
from checkmart.schemas import (CHECK_REQUIRED, CHECK_SCALARS, LINE_REQUIRED, LINE_SCALARS,
                               MENU_ITEM_FIELDS, OPTIONAL_PAYLOADS, TAX_SHAPE_KEYS)
from tests.conftest import data_root, normalize_rows

DATASETS = ["sf0.01", "odd"]


def _parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _docs(root):
    return pq.read_table(f"{root}/check_docs.parquet").to_pylist()


def _distinct_valid(root):
    first = {}
    for d in _docs(root):
        if d["body"] not in first or d["doc_path"] < first[d["body"]]["doc_path"]:
            first[d["body"]] = d
    out = []
    for d in first.values():
        doc = _parse(d["body"])
        if doc is not None:
            out.append((d, doc))
    return out


def _typed(value, dtype):
    if value is None or isinstance(value, (dict, list)):
        return None
    try:
        if dtype == "bigint":
            return int(value)
        if dtype.startswith("decimal"):
            return round(float(value), 6)
        if dtype == "boolean":
            return value if isinstance(value, bool) else None
        if dtype == "date":
            return dt.date.fromisoformat(str(value)[:10])
        if dtype == "timestamp_ntz":
            return dt.datetime.fromisoformat(str(value))
        return value if isinstance(value, str) else str(value)
    except (TypeError, ValueError):
        return None


def _tax_field(chk):
    for key, value in chk.items():
        if isinstance(value, list) and value and isinstance(value[0], dict) \
                and all(k in value[0] for k in TAX_SHAPE_KEYS):
            return key
    return None


def _checks(root):
    for d, doc in _distinct_valid(root):
        checks = doc.get("guestChecks")
        if isinstance(checks, list):
            for chk in checks:
                if isinstance(chk, dict):
                    yield d, doc, chk


def _lines(chk):
    lines = chk.get("detailLines")
    return [ln for ln in lines if isinstance(ln, dict)] if isinstance(lines, list) else []


def _spark_rows(spark, job, root):
    return normalize_rows([tuple(r) for r in job(spark, root).collect()])


@pytest.mark.parametrize("dataset", DATASETS)
def test_explode_guest_checks(spark, dataset):
    root = data_root(dataset)
    expected = []
    for _, doc, chk in _checks(root):
        cur = _typed(doc.get("curUTC"), "date")
        expected.append((cur, doc.get("locRef"), *[_typed(chk.get(n), t) for n, t in CHECK_SCALARS]))
    assert _spark_rows(spark, jobs.explode_guest_checks, root) == normalize_rows(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_detect_and_explode_taxes(spark, dataset):
    root = data_root(dataset)
    detected, taxes = [], []
    for d, _, chk in _checks(root):
        gid = _typed(chk.get("guestCheckId"), "bigint")
        field = _tax_field(chk)
        items = chk[field] if field else []
        detected.append((d["doc_path"], gid, field, len(items)))
        if not items:
            taxes.append((d["doc_path"], gid, 0, None, 0.0, 0.0, 0.0, 0))
        for pos, t in enumerate(items, start=1):
            t = t if isinstance(t, dict) else {}

            def zero(k, ty, t=t):
                return _typed(t.get(k), ty) or 0

            taxes.append((d["doc_path"], gid, pos, _typed(t.get("taxNum"), "bigint"),
                          float(zero("txblSlsTtl", "decimal")), float(zero("taxCollTtl", "decimal")),
                          float(zero("taxRate", "decimal")), zero("type", "bigint")))
    assert _spark_rows(spark, jobs.detect_tax_arrays, root) == normalize_rows(detected)
    assert _spark_rows(spark, jobs.explode_check_taxes, root) == normalize_rows(taxes)


@pytest.mark.parametrize("dataset", DATASETS)
def test_detail_lines_and_payloads(spark, dataset):
    root = data_root(dataset)
    lines, payloads = [], []
    for d, _, chk in _checks(root):
        gid = _typed(chk.get("guestCheckId"), "bigint")
        for ln in _lines(chk):
            mi = ln.get("menuItem") if isinstance(ln.get("menuItem"), dict) else {}
            lines.append((gid, *[_typed(ln.get(n), t) for n, t in LINE_SCALARS],
                          *[_typed(mi.get(n), t) for n, t in MENU_ITEM_FIELDS]))
            texts = []
            for p in OPTIONAL_PAYLOADS:
                v = mi.get(p) if mi.get(p) is not None else ln.get(p)
                texts.append("Not Provided" if v is None else json.dumps(v, sort_keys=True, default=str))
            payloads.append((d["doc_path"], _typed(ln.get("guestCheckLineItemId"), "bigint"), *texts))
    assert _spark_rows(spark, jobs.explode_detail_lines, root) == normalize_rows(lines)

    def canon(text):
        if text == "Not Provided":
            return text
        return json.dumps(json.loads(text, parse_float=Decimal), sort_keys=True, default=str)

    got = [(r[0], r[1], *[canon(t) for t in r[2:]]) for r in
           jobs.line_payload_texts(spark, root).collect()]
    assert normalize_rows(got) == normalize_rows(payloads)


@pytest.mark.parametrize("dataset", DATASETS)
def test_missing_keys_and_quarantine(spark, dataset):
    root = data_root(dataset)
    missing = []
    bad_docs = set()
    for d, doc in _distinct_valid(root):
        for k in ("curUTC", "locRef", "guestChecks"):
            if k not in doc:
                missing.append((d["doc_path"], "document", None, None, k))
        checks = doc.get("guestChecks") if isinstance(doc.get("guestChecks"), list) else []
        for chk in checks:
            gid = _typed(chk.get("guestCheckId"), "bigint")
            missing += [(d["doc_path"], "check", gid, None, k) for k in CHECK_REQUIRED if k not in chk]
            for ln in _lines(chk):
                lid = _typed(ln.get("guestCheckLineItemId"), "bigint")
                missing += [(d["doc_path"], "line", gid, lid, k) for k in LINE_REQUIRED if k not in ln]
    assert _spark_rows(spark, jobs.missing_required_keys, root) == normalize_rows(missing)

    bodies_missing = set()
    for d, doc in _distinct_valid(root):
        if any(m[0] == d["doc_path"] for m in missing):
            bodies_missing.add(d["body"])
    expected = []
    for d in _docs(root):
        body = d["body"]
        if body is None or body.strip() == "":
            reason = "empty"
        elif _parse(body) is None:
            reason = "malformed"
        elif body in bodies_missing:
            reason = "missing_key"
        else:
            continue
        bad_docs.add(d["doc_path"])
        expected.append((d["doc_path"], d["received_utc"], reason))
    assert _spark_rows(spark, jobs.quarantine_bad_documents, root) == normalize_rows(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_envelopes(spark, dataset):
    root = data_root(dataset)
    expected = []
    for d, doc in _distinct_valid(root):
        cur = _typed(doc.get("curUTC"), "date") if isinstance(doc.get("curUTC"), str) else None
        loc = doc.get("locRef")
        if cur is None or not isinstance(loc, str):
            continue
        checks = doc.get("guestChecks")
        n = len(checks) if isinstance(checks, list) else 0
        expected.append((d["doc_path"], loc, cur, cur.year, cur.month, cur.day, n))
    assert _spark_rows(spark, jobs.parse_document_envelopes, root) == normalize_rows(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_monthly_revenue_from_documents(spark, dataset):
    root = data_root(dataset)
    quarantined = {r[0] for r in jobs.quarantine_bad_documents(spark, root).collect()}
    good_bodies = {d["body"] for d in _docs(root) if d["doc_path"] not in quarantined}
    best = {}
    for d, doc, chk in _checks(root):
        if d["body"] not in good_bodies or not _lines(chk):
            continue
        gid = _typed(chk.get("guestCheckId"), "bigint")
        if gid is None:
            continue
        lu = _typed(chk.get("lastUpdatedUTC"), "timestamp_ntz")
        cur = _typed(doc.get("curUTC"), "date")
        version = (lu is not None, lu or dt.datetime.min, cur is not None, cur or dt.date.min)
        if gid not in best or version > best[gid][0]:
            best[gid] = (version, chk)
    months = {}
    for gid, (_, chk) in best.items():
        opn = _typed(chk.get("opnUTC"), "timestamp_ntz")
        if opn is None:
            continue
        n, total = months.get((opn.year, opn.month), (0, 0.0))
        ttl = _typed(chk.get("chkTtl"), "decimal")
        months[(opn.year, opn.month)] = (n + 1, total + (ttl or 0.0))
    expected = [(y, m, n, round(t, 6)) for (y, m), (n, t) in months.items()]
    assert _spark_rows(spark, jobs.monthly_revenue_from_documents, root) == normalize_rows(expected)


KIND_FIELDS = {"menuItem": ("miNum", None, "activeTaxes"), "discount": ("discountId", "amount", "reason"),
               "serviceCharge": ("chargeId", "amount", None), "tenderMedia": ("mediaId", "amount", "type"),
               "errorCode": ("code", None, "message")}


@pytest.mark.parametrize("dataset", DATASETS)
def test_typed_detail_lines(spark, dataset):
    root = data_root(dataset)
    expected = []
    for d, _, chk in _checks(root):
        for ln in _lines(chk):
            kind = next((k for k in KIND_FIELDS if isinstance(ln.get(k), dict)), None)
            lid = _typed(ln.get("guestCheckLineItemId"), "bigint")
            if kind is None:
                expected.append((d["doc_path"], lid, None, None, None, None))
                continue
            p = ln[kind]
            id_f, amount_f, label_f = KIND_FIELDS[kind]
            amount = ln.get("dspTtl") if kind == "menuItem" else (p.get(amount_f) if amount_f else None)
            label = p.get(label_f) if label_f else None
            expected.append((d["doc_path"], lid, kind, _typed(p.get(id_f), "bigint"), _typed(amount, "decimal"),
                             label if label is None or isinstance(label, str) else str(label)))
    assert _spark_rows(spark, jobs.typed_detail_lines, root) == normalize_rows(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_tax_field_drift_report(spark, dataset):
    root = data_root(dataset)
    groups = {}
    for d, doc, chk in _checks(root):
        cur = _typed(doc.get("curUTC"), "date") if isinstance(doc.get("curUTC"), str) else None
        loc = doc.get("locRef")
        if cur is None or not isinstance(loc, str):
            continue
        key = (loc, cur, _tax_field(chk))
        n, paths = groups.get(key, (0, set()))
        paths.add(d["doc_path"])
        groups[key] = (n + 1, paths)
    expected = [(*k, n, len(p)) for k, (n, p) in groups.items()]
    assert _spark_rows(spark, jobs.tax_field_drift_report, root) == normalize_rows(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_row_counts_equal_generated_flat_rows(spark, dataset):
    from checkmart.sources.tables import read_table
    docs = read_table(spark, data_root(dataset), "check_docs")
    generated = fl.ingest_check_documents(docs).groupBy("locRef", "curUTC").count()
    counted = fl.flat_row_counts(docs)
    assert normalize_rows(generated.collect()) == normalize_rows(counted.collect())
    assert normalize_rows(jobs.lake_vs_documents_row_counts(spark, data_root(dataset)).collect()) == \
        normalize_rows(_lake_vs_docs_by_rows(spark, data_root(dataset)))


def _lake_vs_docs_by_rows(spark, root):
    from checkmart.sources.tables import read_table
    lake = {}
    for r in read_table(spark, root, "check_rows").groupBy("locRef", "curUTC").count().collect():
        lake[(r[0], r[1])] = r[2]
    new = {}
    for r in fl.ingest_check_documents(read_table(spark, root, "check_docs")).groupBy(
            "locRef", "curUTC").count().collect():
        new[(r[0], r[1])] = r[2]
    per = {}
    for k in set(lake) & set(new):
        a, b = per.get(k[0], (0, 0))
        per[k[0]] = (a + lake[k], b + new[k])
    return [(s, a, b, abs(a - b)) for s, (a, b) in per.items() if a != b]


# The documents below are made up for these tests.

def _made_up(spark, *bodies):
    rows = [(f"d{k}", dt.datetime(2024, 1, 1), body) for k, body in enumerate(bodies)]
    return fl.valid_documents(spark.createDataFrame(rows, "doc_path string, received_utc timestamp_ntz, body string"))


def test_only_whole_single_objects_are_documents(spark):
    good = '{"curUTC": "2024-05-01T00:00:00", "locRef": "S 1", "guestChecks": []}'
    number = '{"curUTC": "2024-05-01T00:00:00", "locRef": 17, "guestChecks": []}'
    bad = [f"{good} tail", f"{good} {number}", f"{good}, {number}", good.replace('"', "'"), f"[{good}]", "5", "null", "", None]
    found = fl.parse_envelope(_made_up(spark, good, number, *bad)).collect()
    assert [(r.doc_path, r.loc_ref, r.cur_date, r.num_checks) for r in found] == [("d0", "S 1", dt.date(2024, 5, 1), 0)]


def test_amounts_keep_every_digit_and_null_taxes_their_place(spark):
    tax = '{"taxNum": 3, "txblSlsTtl": 1, "taxCollTtl": 987654321098.654321, "taxRate": 2, "type": 1}'
    body = ('{"curUTC": "2024-05-01T00:00:00", "locRef": "0012", "guestChecks": [{"guestCheckId": 9, '
            f'"chkTtl": 123456789012.123456, "levies": [{tax}, null], '
            '"detailLines": [{"guestCheckLineItemId": 4, "dspTtl": 223456789012.123456, "discount": {"reason": "x", "amount": 1.50}}]}]}')
    checks = fl.explode_checks(_made_up(spark, body))
    header = fl.check_scalars(checks).first()
    assert (header.locRef, header.chkTtl) == ("0012", Decimal("123456789012.123456"))
    assert fl.explode_detail_lines(checks).first().dspTtl == Decimal("223456789012.123456")
    taxes = fl.explode_check_taxes(checks).orderBy("tax_pos").collect()
    assert [(t.tax_pos, t.taxNum, t.taxCollTtl) for t in taxes] == [(1, 3, Decimal("987654321098.654321")), (2, None, 0)]
    assert json.loads(fl.line_payload_texts(checks).first().discount) == {"reason": "x", "amount": 1.5}


def test_copies_of_a_body_keep_the_first_path(spark):
    docs = spark.createDataFrame([("b", "{}"), ("a", "{}"), ("c", "{ }"), ("d", None)], "doc_path string, body string")
    assert sorted(r.doc_path for r in fl.distinct_bodies(docs).where("body is not null").collect()) == ["a", "c"]


def test_text_behind_the_object_makes_a_body_invalid(spark):
    # Bodies made up for the test.
    whole = '{"curUTC":"2024-01-02T00:00:00","locRef":"a","guestChecks":[]}'
    bad = [whole + "] trailing", whole + ",{}", whole + whole, whole + '] {"_end":1}', whole + " x", "[" + whole + "]", "5", "{'a':1}"]
    found = fl.parse_envelope(_made_up(spark, whole, f" \n{whole}\n ", *bad))
    assert found.count() == 2


def test_odd_list_elements_leave_their_neighbours(spark):
    # A body made up for the test: numbers stand among the checks, lines and taxes.
    tax = '{"taxNum":7,"txblSlsTtl":1.5,"taxCollTtl":0.10}'
    check = ('{"guestCheckId":1,"chkTtl":123456789012.123456,"promotions":[{"a":1}],"taxes":[%s,4],"aTaxes":[%s],'
             '"detailLines":[{"guestCheckLineItemId":5},"x",{"guestCheckLineItemId":6}]}') % (tax, tax)
    valid = _made_up(spark, '{"curUTC":"2024-01-02T00:00:00","locRef":"a","guestChecks":[%s,3,null]}' % check)
    assert [r.num_checks for r in fl.parse_envelope(valid).collect()] == [3]
    checks = fl.explode_checks(valid)
    assert [str(r.chkTtl) for r in fl.check_scalars(checks).collect()] == ["123456789012.123456"]
    assert [(r.tax_field, r.num_taxes) for r in fl.detect_tax_arrays(checks).collect()] == [("taxes", 2)]
    assert [r.guestCheckLineItemId for r in fl.explode_detail_lines(checks).collect()] == [5, 6]


def test_payload_amounts_are_exact_and_broken_payloads_left_out(spark):
    # Payloads made up for the test.
    texts = ['{"reason":" Loyal ","amount":123456789012.123456}', '{"reason":"loyal","amount":0.000001}', "{'reason':'loyal','amount':1}",
             '{"reason":"loyal","amount":1} x', '{"amount":"2.5"}', "Not Provided"]
    lines = spark.createDataFrame(list(enumerate(texts)), "guestCheckLineItemId long, discount string")
    found = {r.reason: (r.num_lines, str(r.total_amount)) for r in an.discount_reason_summary(lines).collect()}
    assert found == {"loyal": (2, "123456789012.123457"), None: (1, "2.500000")}
