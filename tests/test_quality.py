"""Metric rules: each rule kind passes on good input and fails on bad input."""

from __future__ import annotations

import datetime as dt

import pytest

from checkmart import jobs
from checkmart.operators import quality as q
from checkmart.plans import marts as mt
from checkmart.plans import staging as stg
from checkmart.schemas import FLAT_COLUMNS
from tests.conftest import assert_same_rows, data_root


def results(spark, tables, rules):
    return {(r.table_name, r.check, r.column_name): (r.value, r.outcome)
            for r in q.run_rules(spark, tables, rules).collect()}


def test_metric_rules_pass_and_fail(spark):
    good = spark.createDataFrame([(1, 2001, 5, "a"), (2, 2002, 6, "b")], "id int, year int, month int, s string")
    bad = spark.createDataFrame([(1, 1999, 13, None), (1, None, 0, None)], "id int, year int, month int, s string")

    def rules(t):
        return [q.row_count(t), q.missing_percent(t, "s", 10), q.completeness(t, "s"),
                q.missing_count(t, "year"), q.invalid_count(t, "year", 2000),
                q.invalid_count(t, "month", 1, 12), q.duplicate_count(t, "id"),
                q.aggregate(t, "id", "sum"), q.valid_percent(t, "year"), q.distinct_count(t, "id")]

    res = results(spark, {"good": good, "bad": bad}, rules("good") + rules("bad"))
    assert all(v[1] == "pass" for k, v in res.items() if k[0] == "good")
    bad_out = {k[1]: v for k, v in res.items() if k[0] == "bad"}
    assert bad_out["missing_percent"][1] == "fail" and bad_out["missing_percent"][0] == 100.0
    assert bad_out["duplicate_count"] == (1.0, "fail")
    assert bad_out["missing_count"] == (1.0, "fail")
    assert bad_out["valid_percent"] == (50.0, "fail")
    assert res[("bad", "invalid_count", "month")] == (2.0, "fail")
    assert res[("bad", "invalid_count", "year")] == (1.0, "fail")


def test_empty_table_and_absent_column(spark):
    empty = spark.createDataFrame([], "x int")
    res = results(spark, {"e": empty}, [q.row_count("e"), q.missing_percent("e", "x", 5),
                                        q.aggregate("e", "x", "min"), q.missing_percent("e", "nope", 5)])
    assert res[("e", "row_count", None)] == (0.0, "fail")
    assert res[("e", "missing_percent", "x")] == (None, "fail")
    assert res[("e", "min", "x")] == (None, "fail")
    assert res[("e", "missing_percent", "nope")] == (None, "error")


def test_freshness_levels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp_ntz")
    for now, outcome in [("2024-01-02 00:00:00", "pass"), ("2024-01-04 00:00:00", "warn"),
                         ("2024-01-07 00:00:00", "fail")]:
        res = results(spark, {"f": df}, [q.freshness("f", "t", now, 2 * 86400, 5 * 86400)])
        assert res[("f", "freshness", "t")][1] == outcome


def test_schema_rules(spark):
    cols = [c for c in FLAT_COLUMNS if c not in ("miNum", "wsNum")]
    df = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))
    out = {r.column_name: (r.value, r.outcome) for r in q.check_required_columns(spark, df).collect()}
    assert out["miNum"] == (0.0, "fail") and out["wsNum"] == (0.0, "warn") and out["curUTC"] == (1.0, "pass")
    assert "aggQty" not in out and len(out) == 58
    types = {r.column_name: r.outcome for r in q.check_column_types(spark, df).collect()}
    assert types["locRef"] == "pass" and types["curUTC"] == "fail"


def test_scan_is_clean(spark):
    clean = spark.createDataFrame([("t", "c", None, 1.0, "pass")], q.RESULT_SCHEMA)
    warn = spark.createDataFrame([("t", "c", None, 1.0, "warn")], q.RESULT_SCHEMA)
    assert q.scan_is_clean(clean) and not q.scan_is_clean(warn) and q.scan_is_clean(warn, fail_on="fail")


RULE_SQL = [
    ("mart_row_count_rules", q.MART_ROW_COUNT_RULES_SELECT),
    ("missing_value_rules", q.MISSING_VALUE_RULES_SELECT),
    ("duplicate_key_rules", q.DUPLICATE_KEY_RULES_SELECT),
    ("range_rules", q.RANGE_RULES_SELECT),
    ("report_metric_rules", q.REPORT_METRIC_RULES_SELECT),
    ("freshness_rules", q.freshness_rules_select("2025-02-01 00:00:00")),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,select", RULE_SQL, ids=[r[0] for r in RULE_SQL])
def test_rule_sets_match_sql(spark, dataset, name, select):
    root = data_root(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), mt.mart_sql(select), root)


def test_rule_runs_leave_no_tables_behind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs.pl, "output_root", lambda spark, name: str(tmp_path / name))
    assert jobs.report_metric_rules(spark, data_root("sf0.001")).count() == len(q.report_metric_rules())
    assert tmp_path.joinpath("rule_runs").is_dir() and not list(tmp_path.rglob("*.parquet"))


def test_newest_version_puts_null_lowest(spark):
    rows = spark.createDataFrame([
        (1, None, dt.date(2024, 1, 9), "old"), (1, dt.datetime(2024, 1, 1), None, "new"),
        (2, None, dt.date(2024, 1, 1), "old"), (2, None, dt.date(2024, 1, 2), "new"), (2, None, dt.date(2024, 1, 2), "new"),
        (None, None, None, "new")], "guestCheckId int, lastUpdatedUTC timestamp_ntz, curUTC date, v string")
    assert sorted((r.guestCheckId or 0, r.v) for r in stg.current_check_rows(rows).collect()) == [(0, "new"), (1, "new"), (2, "new"), (2, "new")]
