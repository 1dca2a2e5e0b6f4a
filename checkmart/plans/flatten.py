"""Flattening raw guest-check JSON documents.

A document is ``{curUTC, locRef, guestChecks:[check]}``; a check carries 28
scalars, a tax array (under a name that may drift: ``taxes``, ``taxation``,
...) and ``detailLines``; a line carries 20 scalars and one payload object.

Checks and lines are parsed as ``map<string,variant>``: keys keep document
order, a key present with ``null`` is kept (so absent and null can be told
apart), amounts keep all their digits, and text stays apart from numbers. A
job then reads each value as the type it needs; a value that doesn't fit is NULL.

All of this is narrow (per-row) work with no shuffle; only the search for
repeated bodies shuffles, and it moves hashes, not bodies.

Each body is parsed once: the parsed document, its checks and their lines are
columns of successive projections, and rows are dropped by exploding a NULL
(``explode_outer`` of ``when(keep, array)``, then a filter on the generated
column) rather than by a filter on parsed columns: the optimizer copies such a
filter's parse expressions below the projection, and an inner ``explode``
infers one, so either would parse each body again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkmart.functions.json_text import STRICT, json_object
from checkmart.schemas import (
    CHECK_REQUIRED, CHECK_SCALARS, ENVELOPE_KEYS, LINE_REQUIRED, LINE_SCALARS,
    MENU_ITEM_FIELDS, OPTIONAL_PAYLOADS, PAYLOAD_KINDS, SENTINEL, TAX_FIELDS, TAX_SHAPE_KEYS,
)

OBJ = "map<string,variant>"
OBJ_LIST = f"array<{OBJ}>"
DOCUMENT = f"curUTC:variant,locRef:variant,guestChecks:{OBJ_LIST}"
CHECKS = f"array<struct<chk:{OBJ},lines:{OBJ_LIST}>>"


def _read(value: Column, dtype: str) -> Column:
    """A JSON value as ``dtype``; NULL when it is absent, null or doesn't fit."""
    return F.try_variant_get(value, "$", dtype)


def _objects(value: Column) -> Column:
    """The objects of a JSON list, in order; elements of another kind are left out."""
    return F.filter(F.transform(_read(value, "array<variant>"), lambda x: _read(x, OBJ)), lambda x: x.isNotNull())


def _text(value: Column) -> Column:
    """A JSON value that is text; NULL for any other."""
    return F.when(F.schema_of_variant(value) == "STRING", _read(value, "string"))


# ---- documents -------------------------------------------------------------

def distinct_bodies(check_docs: DataFrame) -> DataFrame:
    """Keep one row per distinct body: the one with the smallest ``doc_path``.

    Only hashes are grouped. The few that occur more than once are then joined
    back to leave out the later copies, so Spark can broadcast them when they are
    small and the bodies stay where they were read.
    """
    digest = F.sha2(F.col("body"), 256)
    repeated = (check_docs.groupBy(digest.alias("_hash"))
                .agg(F.min("doc_path").alias("_first"), F.count(F.lit(1)).alias("_copies"))
                .where("_copies > 1"))
    later_copy = (digest == F.col("_hash")) & (F.col("doc_path") != F.col("_first"))
    return check_docs.join(repeated, later_copy, "left_anti")


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``doc``: the body's store, extraction time and checks; NULL when the
    body is not exactly one valid JSON object."""
    return docs.withColumn("doc", json_object(F.col("body"), DOCUMENT))


def _mixed_list() -> Column:
    """The body's checks when the list holds more than objects; other elements are NULL.

    Only such bodies are read again: as values, and as text, which alone keeps the order of keys.
    """
    body = F.col("body")
    values = F.from_json(body, "guestChecks array<variant>", STRICT)["guestChecks"]
    texts = F.from_json(body, "guestChecks array<string>", STRICT)["guestChecks"]

    def ordered(value: Column, text: Column) -> Column:
        return F.map_from_arrays(F.json_object_keys(text), F.transform(F.json_object_keys(text), lambda k: _read(value, OBJ)[k]))

    return F.when(F.col("doc").isNotNull(), F.zip_with(values, texts, ordered))


def _check_list() -> Column:
    """Every element of the document's guestChecks; one that is no object is NULL."""
    return F.coalesce(F.col("doc")["guestChecks"], _mixed_list())


def _parsed_checks() -> Column:
    """The document's checks, each as ``struct(chk, lines)`` with its lines parsed."""
    return F.transform(F.filter(_check_list(), lambda c: c.isNotNull()),
                       lambda c: F.struct(c.alias("chk"), _objects(c["detailLines"]).alias("lines")))


def valid_documents(check_docs: DataFrame) -> DataFrame:
    """Distinct bodies with their parsed ``doc`` (NULL when not one JSON
    object) and parsed ``checks``; invalid bodies yield no checks downstream."""
    return parse_documents(distinct_bodies(check_docs)).withColumn("checks", _parsed_checks())


def _keep_rows(df: DataFrame, keep: Column, row: Column) -> DataFrame:
    """Rows of ``row`` where ``keep`` holds, without a filter over parsed columns."""
    out = df.select(F.explode_outer(F.when(keep, F.array(row))).alias("_r"))
    return out.where(F.col("_r").isNotNull()).select("_r.*")


def _cur_date(doc: Column) -> Column:
    return F.substring(_text(doc["curUTC"]), 1, 10).try_cast("date")


def parse_envelope(valid: DataFrame, *more: str) -> DataFrame:
    """One row per valid document: store, extraction date and its parts, check count and ``more`` columns.

    A document whose ``curUTC`` or ``locRef`` is absent, not text or unreadable is left out.
    """
    doc = F.col("doc")
    env = valid.select(
        "doc_path",
        _text(doc["locRef"]).alias("loc_ref"),
        _cur_date(doc).alias("cur_date"),
        F.coalesce(F.size(_check_list()), F.lit(0)).cast("bigint").alias("num_checks"), *more,
    )
    keep = F.col("loc_ref").isNotNull() & F.col("cur_date").isNotNull()
    row = F.struct("doc_path", "loc_ref", "cur_date", F.year("cur_date").alias("year"),
                   F.month("cur_date").alias("month"), F.dayofmonth("cur_date").alias("day"), "num_checks", *more)
    return _keep_rows(env, keep, row)


def explode_checks(valid: DataFrame, require_envelope: bool = False) -> DataFrame:
    """One row per check: doc_path, the envelope (curUTC as a date, locRef), the
    check map ``chk`` and its parsed lines ``lines``. With ``require_envelope``,
    documents whose store or extraction date is missing or unreadable give no
    checks."""
    doc = F.col("doc")
    cur, loc = _cur_date(doc), _text(doc["locRef"])
    checks = F.when(loc.isNotNull() & cur.isNotNull(), F.col("checks")) if require_envelope else F.col("checks")
    # The envelope is read before the explode, so no part of the document passes through it.
    envelope = valid.select("doc_path", "received_utc", cur.alias("curUTC"), loc.alias("locRef"), checks.alias("_checks"))
    return envelope.select(
        "doc_path", "received_utc", "curUTC", "locRef", F.explode_outer("_checks").alias("_c"),
    ).where(F.col("_c").isNotNull()).select("doc_path", "received_utc", "curUTC", "locRef",
                                            F.col("_c.chk").alias("chk"), F.col("_c.lines").alias("lines"))


def _typed(m: Column, name: str, dtype: str) -> Column:
    return _read(m[name], dtype).alias(name)


def check_scalars(checks: DataFrame) -> DataFrame:
    """The envelope plus the 28 typed check scalars (``rvcNum`` is the check's own)."""
    chk = F.col("chk")
    return checks.select("doc_path", "curUTC", "locRef",
                         *[_typed(chk, n, t) for n, t in CHECK_SCALARS])


# ---- taxes -----------------------------------------------------------------

def _is_tax_list(value: Column) -> Column:
    """A non-empty list whose first element is an object with every tax-shape key."""
    return reduce(and_, [F.try_variant_get(value, f"$[0].{k}", "variant").isNotNull() for k in TAX_SHAPE_KEYS])


def tax_array(chk: Column) -> Column:
    """``struct(key, value)`` of the first field, in document order, holding the
    check's taxes; NULL when no field qualifies."""
    candidates = F.filter(F.map_entries(chk), lambda e: _is_tax_list(e["value"]))
    return F.try_element_at(candidates, F.lit(1))


def detect_tax_arrays(checks: DataFrame) -> DataFrame:
    """Per check: which field holds its taxes and how many there are."""
    tax = tax_array(F.col("chk"))
    return checks.select(
        "doc_path",
        _read(F.col("chk")["guestCheckId"], "bigint").alias("guestCheckId"),
        tax["key"].alias("tax_field"),
        F.coalesce(F.size(_read(tax["value"], "array<variant>")), F.lit(0)).cast("bigint").alias("num_taxes"),
    )


def _with_taxes(checks: DataFrame) -> DataFrame:
    """One row per tax of each check (placeholder row when it has none):
    ``tax_pos`` 1-based (0 for the placeholder) and the tax map ``tax``."""
    tax_list = F.transform(_read(tax_array(F.col("chk"))["value"], "array<variant>"), lambda x: _read(x, OBJ))
    exploded = checks.select("*", F.posexplode_outer(tax_list).alias("_tpos", "tax"))
    return exploded.withColumn(
        "tax_pos", F.coalesce(F.col("_tpos") + 1, F.lit(0)).cast("int")
    ).drop("_tpos")


def _tax_columns() -> list[Column]:
    tax = F.col("tax")
    cols = []
    for name, dtype in TAX_FIELDS:
        value = _read(tax[name], dtype)
        if name != "taxNum":
            value = F.coalesce(value, F.lit(0).cast(dtype))
        cols.append(value.alias(name))
    return cols


def explode_check_taxes(checks: DataFrame) -> DataFrame:
    """One row per tax of each check, zeros for missing amounts, rate or type;
    one placeholder row (NULL taxNum, zeros) for a check without taxes."""
    return _with_taxes(checks).select(
        "doc_path", _read(F.col("chk")["guestCheckId"], "bigint").alias("guestCheckId"),
        "tax_pos", *_tax_columns())


# ---- detail lines ----------------------------------------------------------

def explode_lines(checks: DataFrame) -> DataFrame:
    """One row per detail line (``ln``) with its check map; a check whose
    ``detailLines`` is empty or absent yields nothing."""
    return checks.select("*", F.explode("lines").alias("ln"))


def _menu_item() -> Column:
    return _read(F.col("ln")["menuItem"], OBJ)


def _line_scalar_columns() -> list[Column]:
    ln = F.col("ln")
    return [_read(ln[n], t).alias("line_type" if n == "type" else n) for n, t in LINE_SCALARS]


def _menu_item_columns(mi: Column) -> list[Column]:
    return [_read(mi[n], t).alias(n) for n, t in MENU_ITEM_FIELDS]


def explode_detail_lines(checks: DataFrame) -> DataFrame:
    """Line scalars and menu-item fields of every line, with its check id."""
    lines = explode_lines(checks).withColumn("_mi", _menu_item())
    return lines.select(
        _read(F.col("chk")["guestCheckId"], "bigint").alias("guestCheckId"),
        *_line_scalar_columns(), *_menu_item_columns(F.col("_mi")),
    )


def _payload_text(mi: Column, name: str) -> Column:
    """Payload JSON text found inside menuItem, else on the line, else the sentinel."""
    return F.coalesce(_read(mi[name], "string"), _read(F.col("ln")[name], "string"), F.lit(SENTINEL)).alias(name)


def line_payload_texts(checks: DataFrame) -> DataFrame:
    """The four optional payload columns of every line as JSON text or the sentinel."""
    lines = explode_lines(checks).withColumn("_mi", _menu_item())
    return lines.select(
        "doc_path", _read(F.col("ln")["guestCheckLineItemId"], "bigint").alias("guestCheckLineItemId"),
        *[_payload_text(F.col("_mi"), p) for p in OPTIONAL_PAYLOADS],
    )


# Identifier and label fields of each payload kind, in kind order.
PAYLOAD_ID_FIELD = {"menuItem": "miNum", "discount": "discountId", "serviceCharge": "chargeId",
                    "tenderMedia": "mediaId", "errorCode": "code"}
PAYLOAD_LABEL_FIELD = {"menuItem": "activeTaxes", "discount": "reason", "serviceCharge": None,
                       "tenderMedia": "type", "errorCode": "message"}


def typed_detail_lines(checks: DataFrame) -> DataFrame:
    """Each line labelled with its payload kind and that payload's typed fields."""
    ln = F.col("ln")
    payloads = [F.when(_read(ln[k], OBJ).isNotNull(), F.struct(F.lit(k).alias("kind"), ln[k].alias("value"))) for k in PAYLOAD_KINDS]
    lines = explode_lines(checks).select("doc_path", "ln", F.coalesce(*payloads).alias("_p"))
    k = F.col("_p.kind")

    def field(name: str, dtype: str) -> Column:
        return F.try_variant_get(F.col("_p.value"), f"$.{name}", dtype)

    pid = F.coalesce(*[F.when(k == kd, field(f, "bigint")) for kd, f in PAYLOAD_ID_FIELD.items()])
    amount = (F.when(k == "menuItem", _read(ln["dspTtl"], "decimal(18,6)"))
              .when(k.isin("discount", "serviceCharge", "tenderMedia"), field("amount", "decimal(18,6)")))
    label = F.coalesce(*[F.when(k == kd, field(f, "string")) for kd, f in PAYLOAD_LABEL_FIELD.items() if f])
    return lines.select(
        "doc_path", _read(ln["guestCheckLineItemId"], "bigint").alias("guestCheckLineItemId"),
        k.alias("payload_kind"), pid.alias("payload_id"), amount.alias("amount"), label.alias("label"),
    )


# ---- required keys ---------------------------------------------------------

def _absent(m: Column, required: list[str]) -> Column:
    return F.array_except(F.array(*[F.lit(k) for k in required]), F.map_keys(m))


def _absent_from_envelope() -> Column:
    """Absent document keys. The body's own keys tell an absent list of checks from a null one."""
    doc = F.col("doc")
    keys = F.array(*[F.lit(k) for k in ENVELOPE_KEYS])
    given = reduce(and_, [doc[k].isNotNull() for k in ENVELOPE_KEYS])
    return F.array_except(keys, F.when(given, keys).otherwise(F.json_object_keys("body")))


def _missing(level: str, gid: Column, lid: Column, keys: Column) -> Column:
    return F.transform(keys, lambda k: F.struct(F.lit(level).alias("level"), gid.alias("guestCheckId"),
                                                lid.alias("guestCheckLineItemId"), k.alias("missing_key")))


def missing_required_keys(valid: DataFrame) -> DataFrame:
    """One row per absent required key: document, check or line level.

    A key present with value null is not reported; names match exactly. All
    levels are listed from one pass over each parsed document.
    """
    none = F.lit(None).cast("bigint")
    doc_level = _missing("document", none, none, _absent_from_envelope())

    def per_check(c):
        gid = _read(c["chk"]["guestCheckId"], "bigint")
        lines = F.coalesce(c["lines"], F.array().cast(OBJ_LIST))
        line_level = F.flatten(F.transform(lines, lambda ln: _missing(
            "line", gid, _read(ln["guestCheckLineItemId"], "bigint"), _absent(ln, LINE_REQUIRED))))
        return F.concat(_missing("check", gid, none, _absent(c["chk"], CHECK_REQUIRED)), line_level)

    checks = F.coalesce(F.col("checks"), F.array().cast(CHECKS))
    found = F.when(F.col("doc").isNotNull(), F.concat(doc_level, F.flatten(F.transform(checks, per_check))))
    rows = valid.select("doc_path", F.explode_outer(found).alias("_m")).where(F.col("_m").isNotNull())
    return rows.select("doc_path", "_m.level", "_m.guestCheckId", "_m.guestCheckLineItemId", "_m.missing_key")


def has_missing_key(checks: Column) -> Column:
    """True when any required key is absent anywhere in the document (no explode)."""
    def check_missing(c):
        lines = F.coalesce(c["lines"], F.array().cast(OBJ_LIST))
        return (F.size(_absent(c["chk"], CHECK_REQUIRED)) > 0) | F.exists(
            lines, lambda ln: F.size(_absent(ln, LINE_REQUIRED)) > 0)

    all_checks = F.coalesce(checks, F.array().cast(CHECKS))
    return (F.size(_absent_from_envelope()) > 0) | F.exists(all_checks, check_missing)


def classify_documents(check_docs: DataFrame) -> DataFrame:
    """Every check_docs row with ``reason``: 'empty', 'malformed', 'missing_key'
    or NULL for a usable document (first applicable reason wins)."""
    parsed = parse_documents(check_docs).withColumn("checks", _parsed_checks())
    body, doc = F.col("body"), F.col("doc")
    reason = (
        F.when(body.isNull() | F.regexp_like(body, F.lit(r"^\s*$")), F.lit("empty"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(has_missing_key(F.col("checks")), F.lit("missing_key"))
    )
    return parsed.withColumn("reason", reason)


def quarantine_bad_documents(check_docs: DataFrame, with_body: bool = False) -> DataFrame:
    """The rejected files: doc_path, received_utc and why each was rejected
    (and the body itself when ``with_body``)."""
    cols = ["doc_path", "received_utc", "reason"] + (["body"] if with_body else [])
    classified = classify_documents(check_docs).select(*cols)
    return _keep_rows(classified, F.col("reason").isNotNull(), F.struct(*cols))


def require_keys(valid: DataFrame) -> None:
    """Strict mode: raise when any required key is absent from any document."""
    first = missing_required_keys(valid).limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"required key {r.missing_key!r} absent at {r.level} level in {r.doc_path}")


def good_documents(check_docs: DataFrame) -> DataFrame:
    """Distinct bodies; ``checks`` is NULL unless the body is a usable document
    (valid JSON object, no required key absent), so only usable ones yield checks."""
    valid = valid_documents(check_docs)
    usable = F.col("doc").isNotNull() & ~has_missing_key(F.col("checks"))
    return valid.withColumn("checks", F.when(usable, F.coalesce("checks", F.array().cast(CHECKS))))


# ---- the flat table --------------------------------------------------------

def flatten_guest_checks(valid: DataFrame, *more: str, require_envelope: bool = False) -> DataFrame:
    """The 63-column flat rows (plus lake partitions year, month, day): one row
    per check x line x max(taxes, 1). ``rvcNum`` takes the line's value. ``more`` may
    name ``doc_path`` and ``received_utc``, to tell where each row came from."""
    checks = explode_checks(valid, require_envelope)
    with_taxes = _with_taxes(checks)
    lines = explode_lines(with_taxes).withColumn("_mi", _menu_item())
    chk, ln, mi = F.col("chk"), F.col("ln"), F.col("_mi")
    check_cols = [_read((ln if n == "rvcNum" else chk)[n], t).alias(n) for n, t in CHECK_SCALARS]
    line_cols = [_read(ln[n], t).alias(n) for n, t in LINE_SCALARS if n not in ("rvcNum", "type")]
    return lines.select(
        "curUTC", "locRef", *check_cols, *_tax_columns(), *line_cols,
        *_menu_item_columns(mi), *[_payload_text(mi, p) for p in OPTIONAL_PAYLOADS],
        F.year("curUTC").alias("year"), F.month("curUTC").alias("month"),
        F.dayofmonth("curUTC").alias("day"), *more,
    )


def ingest_check_documents(check_docs: DataFrame) -> DataFrame:
    """Flat rows of every usable document, each distinct body once."""
    return flatten_guest_checks(good_documents(check_docs))


def flat_row_counts(check_docs: DataFrame) -> DataFrame:
    """Flat rows that ingest would produce, per store and extraction day, counted
    without generating them: each check contributes lines x max(taxes, 1)."""
    checks = explode_checks(good_documents(check_docs))
    taxes = F.size(_read(tax_array(F.col("chk"))["value"], "array<variant>"))
    lines = F.coalesce(F.size("lines"), F.lit(0))
    rows = F.greatest(lines, F.lit(0)) * F.greatest(F.coalesce(taxes, F.lit(0)), F.lit(1))
    counts = checks.groupBy("locRef", "curUTC").agg(F.sum(rows.cast("bigint")).alias("num_rows"))
    return counts.where(F.col("num_rows") > 0)


def check_versions(check_docs: DataFrame) -> DataFrame:
    """One row per check of every usable document that has at least one line,
    with the header fields the revenue jobs need.

    A check has flat rows exactly when it has a line (taxes add max(T, 1) rows),
    so this check-level view gives the same checks as the flat rows without
    multiplying them by lines and taxes.
    """
    checks = explode_checks(good_documents(check_docs))
    chk = F.col("chk")
    has_lines = F.coalesce(F.size("lines"), F.lit(0)) > 0
    return checks.where(has_lines).select(
        "doc_path", "received_utc", "curUTC", "locRef",
        *[_typed(chk, n, t) for n, t in CHECK_SCALARS if n in (
            "guestCheckId", "opnBusDt", "opnUTC", "lastUpdatedUTC", "chkTtl")],
    )


def newest_check_summary(versions: DataFrame) -> DataFrame:
    """Per check id, the newest version by (lastUpdatedUTC, curUTC), NULL lowest.

    One partial (map-side) aggregate: the max of a struct led by the version
    picks the newest version; among tied rows the greatest remaining fields.
    """
    newest = F.max(F.struct("lastUpdatedUTC", "curUTC", "opnUTC", "opnBusDt", "locRef", "chkTtl"))
    return (
        versions.where(F.col("guestCheckId").isNotNull())
        .groupBy("guestCheckId").agg(newest.alias("v"))
        .select("guestCheckId", "v.*")
    )


def monthly_revenue_from_documents(check_docs: DataFrame) -> DataFrame:
    """Monthly number of checks and check-total revenue, straight from raw JSON.

    Only each check's newest version counts; its total is taken once per check.
    """
    newest = newest_check_summary(check_versions(check_docs)).where(F.col("opnUTC").isNotNull())
    return (
        newest.groupBy(F.year("opnUTC").alias("year"), F.month("opnUTC").alias("month"))
        .agg(F.count("guestCheckId").alias("num_guest_checks"),
             F.sum("chkTtl").cast("decimal(28,6)").alias("total_revenue"))
        .orderBy("year", "month")
    )


def tax_field_drift_report(check_docs: DataFrame) -> DataFrame:
    """Per store, extraction day and tax field name: checks and documents.

    One pass over the documents: checks keep their envelope, so no join back to
    the documents is needed.
    """
    checks = explode_checks(valid_documents(check_docs), require_envelope=True)
    fields = checks.select("doc_path", F.col("locRef").alias("loc_ref"), F.col("curUTC").alias("cur_date"),
                           tax_array(F.col("chk"))["key"].alias("tax_field"))
    return (fields.groupBy("loc_ref", "cur_date", "tax_field")
            .agg(F.count(F.lit(1)).alias("num_checks"), F.count_distinct("doc_path").alias("num_documents")))
