"""Row-level data tests.

Each test takes the table first and returns its violations as a DataFrame, so
an empty result means the test passes. ``by`` groups a test. A NULL predicate
is not a violation unless the test says so. ``grade_violations`` turns a
test's failure count into pass / warn / error.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkmart.operators.neighbors import with_neighbor


def _cols(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside the range; either bound is optional; NULL is not reported."""
    c = F.col(column)
    conds = []
    if min_value is not None:
        conds.append(c >= F.lit(min_value) if inclusive else c > F.lit(min_value))
    if max_value is not None:
        conds.append(c <= F.lit(max_value) if inclusive else c < F.lit(max_value))
    if not conds:
        return df.limit(0)
    return df.where(~reduce(lambda a, b: a & b, conds))


def at_least_one(df: DataFrame, column: str, by=()) -> DataFrame:
    """The table, or each group, having no non-NULL value of ``column``."""
    keys = _cols(by)
    counts = df.groupBy(*keys).agg(F.count(column).alias("n_values"))
    return counts.where(F.col("n_values") == 0)


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """``(value, num_rows)`` pairs found on only one side; NULL equals NULL."""
    a = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    b = to.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return a.subtract(b).withColumn("which_side", F.lit("a")).unionByName(
        b.subtract(a).withColumn("which_side", F.lit("b")))


def _both_counts(df: DataFrame, compare: DataFrame, by, a_name: str, b_name: str,
                 compare_by=None) -> DataFrame:
    """Row counts of both tables per group, in one aggregate over their tagged union.

    No join is needed: NULL keys group together and a group present on one
    side only gets 0 for the other.
    """
    keys = _cols(by)
    ckeys = _cols(compare_by) or keys
    a = df.select(*keys, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = compare.select(*[F.col(c).alias(k) for c, k in zip(ckeys, keys)],
                       F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    tagged = a.unionByName(b)
    counts = [F.sum("_a").cast("bigint").alias(a_name), F.sum("_b").cast("bigint").alias(b_name)]
    out = tagged.groupBy(*keys).agg(*counts) if keys else tagged.agg(*counts)
    return out.select(*keys, F.coalesce(F.col(a_name), F.lit(0)).alias(a_name),
                      F.coalesce(F.col(b_name), F.lit(0)).alias(b_name))


def equal_rowcount(df: DataFrame, compare: DataFrame, by=(), compare_by=None,
                   a_name: str = "count_a", b_name: str = "count_b") -> DataFrame:
    """Groups whose row counts differ: counts, and their absolute difference.

    A group on one side only counts 0 on the other; NULL keys match.
    """
    both = _both_counts(df, compare, by, a_name, b_name, compare_by)
    return both.withColumn("diff_count", F.abs(F.col(a_name) - F.col(b_name))).where("diff_count > 0")


def equality(df: DataFrame, compare: DataFrame, compare_columns=None) -> DataFrame:
    """Symmetric set difference tagged ``which_diff`` a_minus_b / b_minus_a."""
    cols = list(compare_columns) if compare_columns else df.columns
    a, b = df.select(*cols), compare.select(*cols)
    return a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), *cols).unionByName(
        b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), *cols))


def expression_is_true(df: DataFrame, expression: str, column: str | None = None) -> DataFrame:
    """Rows where the predicate is false (NULL is not reported)."""
    pred = F.expr(f"{column} {expression}" if column else expression)
    return df.where(~pred)


def fewer_rows_than(df: DataFrame, compare: DataFrame, by=(), compare_by=None,
                    a_name: str = "count_a", b_name: str = "count_b") -> DataFrame:
    """Groups where ``df`` does not have fewer rows than ``compare``.

    ``row_count_delta`` is the excess when larger, 1 when equal, else 0; only
    groups with a positive delta are returned. A missing side counts 0.
    """
    both = _both_counts(df, compare, by, a_name, b_name, compare_by)
    a, b = F.col(a_name), F.col(b_name)
    delta = F.when(a > b, a - b).when(a == b, F.lit(1)).otherwise(F.lit(0))
    return both.withColumn("row_count_delta", delta.cast("bigint")).where("row_count_delta > 0")


_GAP_OP = {"allowed": lambda u, n: u <= n, "not_allowed": lambda u, n: u == n,
           "required": lambda u, n: u < n}


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by=None,
                              gaps: str = "allowed", zero_length_range_allowed: bool = False,
                              tie_breaker=()) -> DataFrame:
    """Rows, ordered by (lower, upper) within each partition, that break the ranges.

    ``lower_bound_ok``: lower < upper (<= when zero length is allowed); a NULL
    bound fails. ``upper_bound_ok``: upper OP next lower, OP from ``gaps``;
    the last row of a partition skips it. The next row is found with
    ``with_neighbor``, so one large partition is spread over many tasks.
    """
    keys = _cols(partition_by)
    order = [lower, upper, *_cols(tie_breaker)]
    nb = with_neighbor(df, keys, order, [lower], "next", prefix="_next_")
    lo, up, nxt = F.col(lower), F.col(upper), F.col(f"_next_{lower}")
    lower_ok = F.coalesce(lo <= up if zero_length_range_allowed else lo < up, F.lit(False))
    upper_ok = F.when(~F.col("_next_exists"), F.lit(True)).otherwise(F.coalesce(_GAP_OP[gaps](up, nxt), F.lit(False)))
    flagged = nb.select(*df.columns, lower_ok.alias("lower_bound_ok"), upper_ok.alias("upper_bound_ok"))
    return flagged.where(~F.col("lower_bound_ok") | ~F.col("upper_bound_ok"))


def not_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """The distinct forbidden values present, as ``value_field``."""
    return df.where(F.col(column).isin(list(values))).select(F.col(column).alias("value_field")).distinct()


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """The distinct non-NULL values outside ``values``, as ``value_field``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).select(c.alias("value_field")).distinct()


def not_constant(df: DataFrame, column: str, by=()) -> DataFrame:
    """Groups with exactly one distinct non-NULL value (all-NULL passes)."""
    keys = _cols(by)
    return (df.groupBy(*keys)
            .agg(F.count_distinct(column).alias("_n"), F.min(column).alias(column))
            .where("_n = 1").drop("_n"))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming spaces when asked)."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == "")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        by=(), share_name: str = "share") -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most]."""
    keys = _cols(by)
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    out = df.groupBy(*keys).agg(share.alias(share_name))
    s = F.col(share_name)
    return out.where((s < at_least) | (s > at_most))


def recency(df: DataFrame, field: str, datepart: str, interval: int, now,
            ignore_time_component: bool = False, by=()) -> DataFrame:
    """Groups whose newest ``field`` is strictly older than now - interval."""
    keys = _cols(by)
    now_ts = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    clock = F.lit(now_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), clock)
    most_recent = F.max(F.col(field))
    if ignore_time_component:
        threshold, most_recent = F.to_date(threshold), F.to_date(most_recent)
    out = df.groupBy(*keys).agg(most_recent.alias("most_recent")).withColumn("threshold", threshold)
    return out.where(F.col("most_recent") < F.col("threshold"))


def relationships_where(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: str | None = None, to_condition: str | None = None) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    child = df.where(F.col(column).isNotNull())
    if from_condition:
        child = child.where(from_condition)
    parent = to.where(to_condition) if to_condition else to
    keys = parent.select(F.col(field).alias("_parent_key")).where("_parent_key IS NOT NULL")
    return child.join(keys, child[column] == keys["_parent_key"], "left_anti")


def sequential_values(df: DataFrame, column: str, interval=1, datepart: str | None = None, by=(),
                      tie_breaker=()) -> DataFrame:
    """Rows whose value is not the previous value plus the step, with ``previous_<column>``.

    The first row of each group passes; a repeated value fails; a comparison
    involving NULL is not a violation. The previous row is found with
    ``with_neighbor``, so one large group is spread over many tasks.
    """
    keys = _cols(by)
    nb = with_neighbor(df, keys, [column, *_cols(tie_breaker)], [column], "previous", prefix="_prev_")
    prev = F.col(f"_prev_{column}")
    expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + interval
    flagged = nb.select(*df.columns, prev.alias(f"previous_{column}"), expected.alias("_expected"))
    return flagged.where(~(F.col(column) == F.col("_expected"))).drop("_expected")


def unique_combination_of_columns(df: DataFrame, columns, count_name: str = "num_rows") -> DataFrame:
    """Key combinations occurring more than once (NULLs group together)."""
    cols = _cols(columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def assert_equal(df: DataFrame, actual: str, expected: str) -> DataFrame:
    """Rows where two columns differ; NULL against a value differs."""
    return df.where(~F.col(actual).eqNullSafe(F.col(expected)))


def columns_match_set(spark: SparkSession, df: DataFrame, column_list) -> DataFrame:
    """Column names found on one side only, lower-cased, with ``side``."""
    actual = {c.lower() for c in df.columns}
    expected = {c.lower() for c in column_list}
    rows = [(c, "actual_only") for c in sorted(actual - expected)] + \
           [(c, "expected_only") for c in sorted(expected - actual)]
    return spark.createDataFrame(rows, "column_name string, side string")


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def _threshold(spec: str) -> tuple[str, float]:
    spec = spec.strip()
    for op in (">=", "<=", "!=", "<>", ">", "<", "="):
        if spec.startswith(op):
            return op, float(spec[len(op):])
    raise ValueError(f"bad threshold {spec!r}")


def _compare(value: Column, spec: str) -> Column:
    op, x = _threshold(spec)
    return {">": value > x, ">=": value >= x, "<": value < x, "<=": value <= x,
            "=": value == x, "!=": value != x, "<>": value != x}[op]


def grade_violations(name: str, violations: DataFrame, warn_if: str = "!=0", error_if: str = "!=0",
                     count_column: str | None = None) -> DataFrame:
    """One row: the test's failure count and outcome 'pass', 'warn' or 'error'.

    The count is the number of violation rows, or the sum of ``count_column``
    when the test reports counts. Error is checked before warn.
    """
    n = F.sum(F.col(count_column)) if count_column else F.count(F.lit(1))
    failures = F.coalesce(n, F.lit(0)).cast("bigint")
    out = violations.agg(failures.alias("failures"))
    f = F.col("failures")
    grade = F.when(_compare(f, error_if), "error").when(_compare(f, warn_if), "warn").otherwise("pass")
    return out.select(F.lit(name).alias("test_name"), "failures",
                      F.lit(warn_if).alias("warn_if"), F.lit(error_if).alias("error_if"),
                      grade.alias("outcome"))
