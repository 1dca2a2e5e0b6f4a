"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from checkmart.session import build_session


def data_root(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield s
    s.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, root: str, ordered: bool = False):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    got_rows = [tuple(r) for r in df.collect()]
    con = duck(root)
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    exp_rows = res.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in exp_cols], (df.columns, exp_cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [tuple(_norm(v) for v in r) for r in exp_rows]
    g, e = normalize_rows(got_rows), normalize_rows(exp_rows)
    assert len(g) == len(e), (len(g), len(e))
    assert g == e
