"""Which fields the raw documents really hold, known or not.

Spark's JSON functions read the fields they are told of. Finding every field at any depth means
walking each document, which a small Python function does for a batch of bodies at a time.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkmart.plans.flatten import distinct_bodies

FOUND = "path string, value_type string, num_values long, num_documents long, first_cur date, last_cur date"
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}

#: A task hands on its counts when it has seen this many different fields, so names that are data can't fill its memory.
MAX_FIELDS = 100_000


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _read(body: str) -> dict | None:
    """The body's object; None when the body is anything else."""
    try:
        found = json.loads(body, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _day(doc: dict) -> dt.date | None:
    cur = doc.get("curUTC")
    try:
        return dt.datetime.strptime(cur[:10], "%Y-%m-%d").date() if isinstance(cur, str) else None
    except ValueError:
        return None


def field_counts(doc: dict) -> dict[tuple[str, str], int]:
    """How often each path and value type occurs in a document."""
    counts: dict[tuple[str, str], int] = {}
    left = [(key, value) for key, value in doc.items()]
    while left:
        path, value = left.pop()
        field = (path, TYPES[type(value)])
        counts[field] = counts.get(field, 0) + 1
        if isinstance(value, dict):
            left.extend((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}[]", inner) for inner in value)
    return counts


def _rows(found: dict) -> pa.RecordBatch:
    # A key may hold half of a surrogate pair, which is no valid text.
    rows = [(path.encode("utf-8", "replace").decode(), kind, *figures) for (path, kind), figures in found.items()]
    types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.date32(), pa.date32())
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in FOUND.split(", ")])


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, str], tuple] = {}
    for batch in batches:
        for body in batch.column(0):
            doc = _read(body.as_py())
            if doc is None:
                continue
            day = _day(doc)
            for field, n in field_counts(doc).items():
                values, documents, first, last = found.get(field, (0, 0, None, None))
                if day is not None:
                    first, last = min(first or day, day), max(last or day, day)
                found[field] = (values + n, documents + 1, first, last)
            if len(found) >= MAX_FIELDS:
                yield _rows(found)
                found = {}
    yield _rows(found)


def document_field_inventory(check_docs: DataFrame) -> DataFrame:
    """Every path found in valid documents with its value types, frequency and first and last day seen.

    Tasks hand on one row per field, not per value. Of a key repeated within one object, the last value counts.
    """
    bodies = distinct_bodies(check_docs).where("body is not null").select("body")
    return bodies.mapInArrow(_count_fields, FOUND).groupBy("path", "value_type").agg(
        F.sum("num_values").alias("num_values"), F.sum("num_documents").alias("num_documents"),
        F.min("first_cur").alias("first_cur"), F.max("last_cur").alias("last_cur"))


# Reference SQL (DuckDB) over views named after the input tables.
DOCUMENT_FIELD_INVENTORY_SQL = r"""
WITH d AS MATERIALIZED (SELECT DISTINCT body FROM check_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
v AS (SELECT body, TRY_CAST(left(body->>'curUTC', 10) AS DATE) AS cur, replace(regexp_replace(fullkey, '\[\d+\]', '[]', 'g')[3:], '"', '') AS path,
             CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                         WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
      FROM d, json_tree(d.body) t WHERE t.fullkey <> '$')
SELECT path, value_type, count(*) AS num_values, count(DISTINCT body) AS num_documents, min(cur) AS first_cur, max(cur) AS last_cur
FROM v GROUP BY 1, 2"""
