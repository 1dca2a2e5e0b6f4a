"""Reusable transforms, column functions and data tests on small built tables.

Each table is written inline, with NULLs and repeats where the operator has
rules for them; every data test gets a passing and a failing case.
"""

from __future__ import annotations

import datetime as dt

import pytest

from checkmart.functions import columns as fx
from checkmart.operators import assertions as at


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


# ---- transforms ---------------------------------------------------------------


# ---- column functions ---------------------------------------------------------

def test_surrogate_key_matches_known_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    keys = [r[0] for r in df.select(fx.surrogate_key(["x", "y", "z"])).collect()]
    assert keys == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (4, None, 3), (None, None, 2)], "a int, b int, c int")
    assert [r[0] for r in df.select(fx.safe_add(["a", "b", "c"])).collect()] == [4, 0, 7, 2]
    assert [r[0] for r in df.select(fx.safe_subtract(["a", "b", "c"])).collect()] == [-2, 0, 1, -2]
    d = spark.createDataFrame([(6, 0), (10, 5), (0, 5), (1, None)], "n int, d int")
    assert [r[0] for r in d.select(fx.safe_divide("n", "d")).collect()] == [None, 2.0, 0.0, None]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(190000.0,), (399999.99,), (400000.0,), (610000.0,)], "v double")
    got = [r[0] for r in df.select(fx.width_bucket("v", 200000, 600000, 4)).collect()]
    assert got == [0, 2, 3, 5]


def test_haversine(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    mi, km = df.select(fx.haversine_distance("a", "b", "c", "d"), fx.haversine_distance("a", "b", "c", "d", "km")).first()
    assert round(mi) == 267 and round(km) == 430
    with pytest.raises(ValueError):
        fx.haversine_distance("a", "b", "c", "d", "ft")


def test_url_parts(spark):
    urls = ["android-app://m.facebook.com/", "www.google.co.uk?utm_source=google&utm_medium=cpc",
            "https://www.nytimes.com/2018/01/01/blog", "https://host:8443/a/b?ref=x#frag",
            "http://example.com/p#top?xref=9", "bare.host"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(fx.url_host("u"), fx.url_path("u"), fx.url_parameter("u", "utm_medium"),
                    fx.url_parameter("u", "ref")).collect()
    assert [r[0] for r in got] == ["m.facebook.com", "www.google.co.uk", "www.nytimes.com", "host:8443",
                                   "example.com", "bare.host"]
    assert [r[1] for r in got][1:] == ["", "2018/01/01/blog", "a/b", "p#top", "bare.host"]
    assert [r[2] for r in got][1] == "cpc" and got[0][2] is None
    assert got[3][3] == "x#frag" and got[4][3] == "9"


def test_seconds_between_has_no_zone_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(fx.seconds_between("a", "b")).first()[0] == 7200.0


# ---- data tests -----------------------------------------------------------------

def test_accepted_range(spark):
    df = spark.createDataFrame([(-1,), (11,), (None,)], "id int")
    assert at.accepted_range(df, "id", -1, 11).count() == 0
    assert at.accepted_range(df, "id", -2, 11.1, inclusive=False).count() == 0
    assert sorted(rows(at.accepted_range(df, "id", 0, 10))) == [(-1,), (11,)]


def test_at_least_one_tests_every_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None)], "g string, v int")
    assert at.at_least_one(df, "v").count() == 0
    assert rows(at.at_least_one(df, "v", by="g")) == [("b", 0)]


def test_cardinality_equality_and_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    c = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    assert at.cardinality_equality(a, "k", b, "k").count() == 0
    assert at.cardinality_equality(a, "k", c, "k").count() > 0
    assert at.equality(a, b).count() == 0
    diff = rows(at.equality(a, c), ["which_diff"])
    assert diff == [("a_minus_b", None)]


def test_row_count_comparisons(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("x",), ("z",), (None,)], "g string")
    eq = {r[0]: r[1:] for r in at.equal_rowcount(a, b, by="g").collect()}
    assert eq == {"y": (1, 0, 1), "z": (0, 1, 1)}
    assert at.equal_rowcount(a, b).count() == 0
    fewer = {r[0]: r[3] for r in at.fewer_rows_than(a, b, by="g").collect()}
    assert fewer == {"x": 1, "y": 1, None: 1}


def test_expression_is_true_ignores_null(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (None, 1)], "a int, b int")
    assert rows(at.expression_is_true(df, "a = b")) == [(2, 3)]
    assert at.expression_is_true(df, ">= 1", column="b").count() == 0


def test_mutually_exclusive_ranges(spark):
    ok = spark.createDataFrame([(0, 1), (1, 2), (2, 4)], "lo int, hi int")
    assert at.mutually_exclusive_ranges(ok, "lo", "hi", gaps="not_allowed").count() == 0
    gap = spark.createDataFrame([(0, 1), (2, 3)], "lo int, hi int")
    assert at.mutually_exclusive_ranges(gap, "lo", "hi", gaps="not_allowed").count() == 1
    assert at.mutually_exclusive_ranges(gap, "lo", "hi", gaps="required").count() == 0
    zero = spark.createDataFrame([("s", 1, 1), ("s", 1, 3), ("s", 3, None)], "sub string, lo int, hi int")
    allowed = at.mutually_exclusive_ranges(zero, "lo", "hi", partition_by="sub", zero_length_range_allowed=True)
    assert rows(allowed) == [("s", 3, None, False, True)]


def test_value_and_string_tests(spark):
    df = spark.createDataFrame([("a", "   "), ("b", ""), ("c", None), ("c", "x")], "k string, s string")
    assert rows(at.not_accepted_values(df, "k", ["b", "z"])) == [("b",)]
    assert rows(at.accepted_values(df, "k", ["a", "b"])) == [("c",)]
    assert len(rows(at.not_empty_string(df, "s"))) == 2
    assert len(rows(at.not_empty_string(df, "s", trim_whitespace=False))) == 1
    const = spark.createDataFrame([("g", 1), ("g", 1), ("h", 1), ("h", 2), ("n", None)], "g string, v int")
    assert rows(at.not_constant(const, "v", by="g")) == [("g", 1)]


def test_not_null_proportion_inclusive_bounds(spark):
    df = spark.createDataFrame([(i if i < 5 else None, i if i < 9 else None) for i in range(10)], "p5 int, p9 int")
    assert at.not_null_proportion(df, "p5", 0.5, 0.5).count() == 0
    assert at.not_null_proportion(df, "p9", 0.9).count() == 0
    assert at.not_null_proportion(df, "p5", 0.51).count() == 1


def test_recency(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 10)), ("b", dt.date(2024, 1, 1))], "g string, d date")
    stale = rows(at.recency(df, "d", "day", 3, dt.datetime(2024, 1, 12, 15), ignore_time_component=True, by="g"))
    assert stale == [("b", dt.date(2024, 1, 1), dt.date(2024, 1, 9))]
    empty = spark.createDataFrame([], "g string, d date")
    assert at.recency(empty, "d", "day", 3, dt.datetime(2024, 1, 12)).count() == 0


def test_relationships_where(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert rows(at.relationships_where(child, "id", parent, "id")) == [(4,)]
    assert at.relationships_where(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_sequential_values(spark):
    df = spark.createDataFrame([(2,), (4,), (6,), (8,), (10,)], "n int")
    assert at.sequential_values(df, "n", 2).count() == 0
    bad = spark.createDataFrame([(1,), (2,), (2,), (5,)], "n int")
    assert sorted(rows(at.sequential_values(bad, "n", 1))) == [(2, 2), (5, 2)]
    hours = spark.createDataFrame([(dt.datetime(2024, 1, 1, h),) for h in range(4)], "t timestamp_ntz")
    assert at.sequential_values(hours, "t", 1, datepart="hour").count() == 0


def test_unique_combination_and_assert_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)], "m int, p string")
    assert sorted(rows(at.unique_combination_of_columns(df, ["m", "p"])), key=str) == sorted(
        [(1, "a", 2), (None, None, 2)], key=str)
    pairs = spark.createDataFrame([(1, 1), (None, None), (None, 2), (3, 4)], "x int, y int")
    assert sorted(rows(at.assert_equal(pairs, "x", "y")), key=str) == sorted([(None, 2), (3, 4)], key=str)


def test_columns_match_set(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int")
    assert rows(at.columns_match_set(spark, df, ["a", "c"]), ["column_name"]) == [("b", "actual_only"),
                                                                                 ("c", "expected_only")]


def test_grade_violations(spark):
    v = spark.createDataFrame([(i,) for i in range(5)], "x int")
    assert at.grade_violations("t", v, ">0", ">10").first()["outcome"] == "warn"
    assert at.grade_violations("t", v, ">0", ">4").first()["outcome"] == "error"
    assert at.grade_violations("t", v.limit(0), ">0", ">4").first()["outcome"] == "pass"
    counts = spark.createDataFrame([(3,), (4,)], "n int")
    assert at.grade_violations("t", counts, ">5", ">100", count_column="n").first()["failures"] == 7


def test_profile_handles_all_null_column(spark):
    from checkmart.operators import quality as q
    df = spark.createDataFrame([(1, None, True), (1, None, False), (3, None, None)], "a int, b string, c boolean")
    prof = {r[0]: r[1:] for r in q.profile_table(df).collect()}
    assert prof["a"] == (3, 0, 2, 1, "1", "3")
    assert prof["b"] == (3, 3, 0, 0, None, None)
    assert prof["c"] == (3, 1, 2, 0, "false", "true")


def test_neighbor_matches_window_across_slices(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from checkmart.operators.neighbors import with_neighbor
    # one hot group spanning several range slices, small groups, a NULL group and NULL order values
    df = spark.range(3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 13).cast("string")).alias("g"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 500).alias("v"),
        F.col("id").alias("tie"))
    for direction, fn in (("next", F.lead), ("previous", F.lag)):
        got = with_neighbor(df, ["g"], ["v", "tie"], ["v"], direction, num_slices=8).select(
            "g", "tie", "_nb_v", "_nb_exists")
        w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "tie")
        want = df.select("g", "tie", fn("v").over(w).alias("_nb_v"), fn(F.lit(True)).over(w).isNotNull().alias("e"))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    slices = (df.repartitionByRange(8, "g", "v", "tie").where(F.col("g") == "hot")
              .select(F.spark_partition_id()).distinct().count())
    assert slices > 1


def _py_host(u):
    for p in ("android-app://", "http://", "https://"):
        u = u.replace(p, "")
    return u.split("/")[0].split("?")[0]


def _py_path(u):
    for p in ("http://", "https://"):
        u = u.replace(p, "")
    slash = u.find("/") + 1                      # 1-based position, 0 when absent
    pos = slash if slash else u.find("?")        # else the '?' position minus one
    n = len(u) - pos                             # characters kept from the right
    rest = u if n > len(u) else (u[-n:] if n > 0 else "")
    return rest.split("?")[0]


def _py_param(u, name):
    parts = u.split(f"{name}=")
    value = parts[1].split("&")[0] if len(parts) > 1 else ""
    return value or None


def test_url_functions_against_plain_python_on_random_urls(spark):
    import random
    rng = random.Random(11)
    schemes = ["", "http://", "https://", "android-app://"]
    hosts = ["gw.test", "gw.test:8443", "a.b.c"]
    paths = ["", "/", "/api/v2/x", "/p#frag", "/a/b/"]
    queries = ["", "?storeId=s1", "?ref=7&x=1", "?xref=9", "?storeId=&ref=", "?page=2#top"]
    urls = list({rng.choice(schemes) + rng.choice(hosts) + rng.choice(paths) + rng.choice(queries)
                 for _ in range(300)})
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select("u", fx.url_host("u"), fx.url_path("u"), fx.url_parameter("u", "storeId"),
                    fx.url_parameter("u", "ref")).collect()
    for u, host, path, store, ref in got:
        assert host == _py_host(u), u
        assert path == _py_path(u), u
        assert store == _py_param(u, "storeId") and ref == _py_param(u, "ref"), u


def test_width_bucket_and_haversine_against_python(spark):
    import math
    import random
    rng = random.Random(5)
    vals = [rng.uniform(-100, 700) for _ in range(200)] + [0.0, 50.0, 500.0, 499.999999]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for v, b in df.select("v", fx.width_bucket("v", 0, 500, 10)).collect():
        want = 0 if v < 0 else 11 if v >= 500 else 1 + math.floor(v / 50)
        assert b == want, v
    pts = [(rng.uniform(-60, 60), rng.uniform(-170, 170), rng.uniform(-60, 60), rng.uniform(-170, 170))
           for _ in range(50)]
    d = spark.createDataFrame(pts, "a double, b double, c double, e double")
    for a, b, c, e, mi in d.select("*", fx.haversine_distance("a", "b", "c", "e")).collect():
        la1, lo1, la2, lo2 = map(math.radians, (a, b, c, e))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        assert math.isclose(mi, 2 * 3961 * math.asin(math.sqrt(h)), rel_tol=1e-9)
