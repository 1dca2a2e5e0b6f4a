"""Metric rules with thresholds, and scans that evaluate them.

A rule measures one value on one table (a row count, a missing share, a
count of out-of-range values, a duplicate count, an aggregate, a freshness
age or a schema fact) and grades it 'pass', 'warn' or 'fail'. A NULL value
(e.g. a minimum over no rows) fails; a rule naming an absent column gives
'error'.

``run_rules`` fuses every aggregate rule of a table into a single ``agg`` (one
scan of the table), evaluates duplicate rules as one grouped aggregate each,
and returns one row per rule: table_name, check, column_name, value, outcome.
Only these small result rows ever reach the driver, and only when a gate asks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from checkmart.schemas import FLAT_COLUMNS, flat_family

RESULT_SCHEMA = "table_name string, check string, column_name string, value double, outcome string"

Grade = Callable[[Column], Column]


def _grade(pass_if: Callable[[Column], Column], warn_if: Callable[[Column], Column] | None = None) -> Grade:
    def grade(v: Column) -> Column:
        out = F.when(v.isNull(), F.lit("fail")).when(pass_if(v), F.lit("pass"))
        if warn_if is not None:
            out = out.when(warn_if(v), F.lit("warn"))
        return out.otherwise(F.lit("fail"))
    return grade


def positive() -> Grade:
    return _grade(lambda v: v > 0)


def compare(operator: str, limit: float) -> Grade:
    """Pass while the value compares to ``limit`` as ``operator`` (>, >=, <, <=, =, !=) says."""
    test = {">": lambda v: v > limit, ">=": lambda v: v >= limit, "<": lambda v: v < limit, "<=": lambda v: v <= limit,
            "=": lambda v: v == limit, "!=": lambda v: v != limit}[operator]
    return _grade(test)


def zero() -> Grade:
    return _grade(lambda v: v == 0)


def below(limit: float) -> Grade:
    return _grade(lambda v: v < limit)


def equals(x: float) -> Grade:
    return _grade(lambda v: v == x)


@dataclass(frozen=True)
class Rule:
    """One metric on one table. ``metric`` builds an aggregate expression;
    ``grouped`` instead builds a one-row DataFrame with a ``value`` column, and
    ``schema`` reads value and outcome off the table's columns alone."""

    table: str
    check: str
    column: str | None
    grade: Grade
    metric: Callable[[DataFrame], Column] | None = None
    grouped: Callable[[DataFrame], DataFrame] | None = None
    needs: tuple[str, ...] = field(default=())
    schema: Callable[[T.StructType], tuple[float, str]] | None = None


def row_count(table: str) -> Rule:
    return Rule(table, "row_count", None, positive(), metric=lambda df: F.count(F.lit(1)))


def missing_percent(table: str, column: str, limit: float) -> Rule:
    """100 x NULL share strictly below ``limit``; NULL (empty table) fails."""
    def m(df):
        return F.try_divide(100.0 * F.count_if(F.col(column).isNull()), F.count(F.lit(1)))
    return Rule(table, "missing_percent", column, below(limit), metric=m, needs=(column,))


def completeness(table: str, column: str) -> Rule:
    """No NULL at all (missing share exactly 0)."""
    def m(df):
        return F.try_divide(100.0 * F.count_if(F.col(column).isNull()), F.count(F.lit(1)))
    return Rule(table, "missing_percent", column, zero(), metric=m, needs=(column,))


def missing_count(table: str, column: str) -> Rule:
    return Rule(table, "missing_count", column, zero(),
                metric=lambda df: F.count_if(F.col(column).isNull()), needs=(column,))


def invalid_count(table: str, column: str, min_value=None, max_value=None,
                  min_exclusive: bool = False) -> Rule:
    """Number of non-NULL values outside the range (bounds inclusive unless noted)."""
    def m(df):
        c = F.col(column)
        bad = []
        if min_value is not None:
            bad.append(c <= min_value if min_exclusive else c < min_value)
        if max_value is not None:
            bad.append(c > max_value)
        return F.count_if(c.isNotNull() & reduce(lambda a, b: a | b, bad))
    return Rule(table, "invalid_count", column, zero(), metric=m, needs=(column,))


def duplicate_count(table: str, columns) -> Rule:
    """Distinct key values (no NULL part) that occur more than once."""
    cols = [columns] if isinstance(columns, str) else list(columns)

    def g(df):
        keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        counts = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        return counts.agg(F.count_if(F.col("_n") > 1).alias("value"))
    return Rule(table, "duplicate_count", ",".join(cols), zero(), grouped=g, needs=tuple(cols))


def aggregate(table: str, column: str, fn: str, operator: str = ">", limit: float = 0) -> Rule:
    """``avg``, ``sum``, ``min`` or ``max`` of a column, compared to a limit."""
    agg = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max}[fn]
    return Rule(table, fn, column, compare(operator, limit), metric=lambda df: agg(F.col(column)), needs=(column,))


def expected_column(table: str, column: str, family: str | None = None) -> Rule:
    """1 if the table has the column, else 0; it must, and with values of ``family`` if one is given."""
    def look(schema: T.StructType) -> tuple[float, str]:
        found = {f.name: _family_of(f.dataType) for f in schema.fields}
        return float(column in found), "pass" if column in found and family in (None, found[column]) else "fail"
    return Rule(table, "expected_column", column, positive(), schema=look)


def valid_percent(table: str, column: str) -> Rule:
    """Share of non-NULL values x 100, which must be 100."""
    def m(df):
        return F.try_divide(100.0 * F.count(F.col(column)), F.count(F.lit(1)))
    return Rule(table, "valid_percent", column, equals(100.0), metric=m, needs=(column,))


def distinct_count(table: str, column: str) -> Rule:
    return Rule(table, "distinct_count", column, positive(),
                metric=lambda df: F.when(F.count(F.lit(1)) > 0, F.count_distinct(F.col(column))), needs=(column,))


def freshness(table: str, column: str, now, warn_after: float | None, fail_after: float) -> Rule:
    """Seconds from the newest ``column`` to ``now``: warn / fail past the limits."""
    now_ts = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    clock = F.lit(now_ts.isoformat(sep=" ")).cast("timestamp_ntz")

    def m(df):
        newest = F.max(F.col(column).cast("timestamp_ntz"))
        age = (clock - newest).cast("interval second")
        return age.cast("decimal(24,6)")
    grade = _grade(lambda v: v <= (warn_after if warn_after is not None else fail_after),
                   (lambda v: v <= fail_after) if warn_after is not None else None)
    return Rule(table, "freshness", column, grade, metric=m, needs=(column,))


def _schema_row(table: str, check: str, column: str, value: float, outcome: str):
    return (table, check, column, value, outcome)


def run_rules(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``tables`` (name -> DataFrame); one result row per rule."""
    parts: list[DataFrame] = []
    errors = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for name, table_rules in by_table.items():
        df = tables.get(name)
        present = set(df.columns) if df is not None else set()
        fused = []
        for r in table_rules:
            if df is None or any(c not in present for c in r.needs):
                errors.append((r.table, r.check, r.column, None, "error"))
            elif r.schema is not None:
                errors.append((r.table, r.check, r.column, *r.schema(df.schema)))
            elif r.metric is not None:
                fused.append(r)
            else:
                g = r.grouped(df)
                v = F.col("value").cast("double")
                parts.append(g.select(F.lit(r.table).alias("table_name"), F.lit(r.check).alias("check"),
                                      F.lit(r.column).cast("string").alias("column_name"),
                                      v.alias("value"), r.grade(v).alias("outcome")))
        if fused:
            values = df.agg(*[r.metric(df).cast("double").alias(f"m{i}") for i, r in enumerate(fused)])
            rows = F.array(*[
                F.struct(F.lit(r.table).alias("table_name"), F.lit(r.check).alias("check"),
                         F.lit(r.column).cast("string").alias("column_name"),
                         F.col(f"m{i}").alias("value"), r.grade(F.col(f"m{i}")).alias("outcome"))
                for i, r in enumerate(fused)])
            parts.append(values.select(F.inline(rows)))
    if errors:
        parts.append(spark.createDataFrame(errors, RESULT_SCHEMA))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---- schema rules ----------------------------------------------------------

# Flat columns whose absence fails the load; the four optional payload columns
# and aggQty are not checked; every other flat column warns when absent.
REQUIRED_FAIL = ["curUTC", "locRef", "guestCheckId", "taxNum", "guestCheckLineItemId", "miNum"]
REQUIRED_SKIP = ["aggQty", "discount", "serviceCharge", "tenderMedia", "errorCode"]


def check_required_columns(spark: SparkSession, df: DataFrame, table: str = "raw_guest_checks",
                           fail=REQUIRED_FAIL, warn=None) -> DataFrame:
    """1.0 / 0.0 per expected column, 'pass' when present, else its level."""
    warn = warn if warn is not None else [c for c in FLAT_COLUMNS if c not in fail and c not in REQUIRED_SKIP]
    present = set(df.columns)
    rows = [_schema_row(table, "required_column", c, 1.0 if c in present else 0.0,
                        "pass" if c in present else level)
            for level, cols in (("fail", fail), ("warn", warn)) for c in cols]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def check_table_exists(spark: SparkSession, names, check: str = "table_exists") -> DataFrame:
    """1.0 / 0.0 per catalog table name, 'pass' when the table exists, else 'fail'."""
    rows = []
    for n in ([names] if isinstance(names, str) else list(names)):
        ok = spark.catalog.tableExists(n)
        rows.append(_schema_row(n, check, None, 1.0 if ok else 0.0, "pass" if ok else "fail"))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _family_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return "decimal"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "int"
    return "other"


def check_column_types(spark: SparkSession, df: DataFrame, family=flat_family,
                       skip=("year", "month", "day")) -> DataFrame:
    """Per column: its declared family, its actual type and pass / fail."""
    rows = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        fam = family(f.name)
        rows.append((f.name, fam, f.dataType.simpleString(),
                     "pass" if _family_of(f.dataType) == fam else "fail"))
    return spark.createDataFrame(rows, "column_name string, family string, actual_type string, outcome string")


# ---- the rule sets of the guest-check marts ----------------------------------

STAGING_TABLES = ["stage_datetime", "stage_employee", "stage_product", "stage_restaurant",
                  "stage_table", "stage_taxes", "stage_detail_lines"]
DIMENSION_TABLES = ["dim_datetime", "dim_employee", "dim_product", "dim_restaurant", "dim_table", "dim_tax"]
REPORT_TABLES = ["report_monthly_revenue", "report_top_employees", "report_top_products",
                 "report_region_revenue"]


def missing_value_rules() -> list[Rule]:
    return [
        missing_percent("stage_employee", "check_employee_id", 10),
        missing_percent("stage_employee", "position", 20),
        missing_percent("stage_product", "active_taxes", 10),
        missing_percent("stage_restaurant", "region", 5),
        missing_percent("stage_restaurant", "city", 5),
        missing_percent("stage_table", "table_name", 10),
        completeness("dim_product", "name"),
        completeness("dim_product", "category"),
        completeness("dim_table", "table_name"),
        completeness("dim_table", "latest_guest_check_id"),
        completeness("dim_tax", "avg_tax_rate"),
    ]


def duplicate_key_rules() -> list[Rule]:
    keys = [
        ("stage_datetime", ["datetime_id"]), ("stage_employee", ["employee_id"]),
        ("stage_restaurant", ["region_id", "restaurant_id"]),
        ("stage_table", ["guest_check_id", "table_number"]),
        ("stage_taxes", ["guest_check_id", "tax_id"]), ("dim_employee", ["employee_id"]),
        ("dim_product", ["product_id"]), ("dim_restaurant", ["restaurant_id"]),
        ("dim_table", ["table_id"]), ("dim_tax", ["tax_id"]),
        ("fct_guest_checks", ["guest_check_id"]), ("report_top_employees", ["employee_id"]),
    ]
    return [duplicate_count(t, k) for t, k in keys]


#: Columns that name a row of their table.
KEY_COLUMNS = [("stage_datetime", "datetime_id"), ("stage_employee", "employee_id"), ("stage_product", "product_id"),
               ("stage_restaurant", "region_id"), ("stage_restaurant", "restaurant_id"), ("stage_table", "guest_check_id"),
               ("stage_table", "table_number"), ("stage_taxes", "guest_check_id"), ("stage_taxes", "tax_id"),
               ("dim_product", "product_id"), ("dim_table", "table_id"), ("dim_tax", "tax_id"),
               ("fct_guest_checks", "guest_check_id"), ("report_top_employees", "employee_id")]

#: The columns of each dimension with the family of their type, where it matters.
DIMENSION_COLUMNS = {
    "dim_datetime": {"datetime_id": "timestamp", "date": "date", "year": "int", "month": "int", "day": "int", "hour": "int",
                     "minute": "int", "is_weekend": "boolean"},
    "dim_employee": {"employee_id": "int", "check_employee_id": "int", "name": "string", "position": "string"},
    "dim_product": {"product_id": "int", "name": "string", "category": "string", "avg_price_including_tax": "decimal",
                    "max_price_level": "int", "active_taxes": "string", "is_modified": "boolean"},
    "dim_table": {"table_id": "int", "table_name": "string", "latest_guest_check_id": "int"},
    "dim_tax": {"tax_id": "int", "avg_tax_rate": "decimal", "total_taxable_sales": "decimal", "total_tax_collected": "decimal", "tax_type": "int"},
    "dim_restaurant": {"restaurant_id": None, "region": None, "city": None, "name": None},
}


def null_key_rules() -> list[Rule]:
    return [missing_count(t, c) for t, c in KEY_COLUMNS]


def dimension_schema_rules() -> list[Rule]:
    return [expected_column(t, c, family) for t, columns in DIMENSION_COLUMNS.items() for c, family in columns.items()]


def range_rules() -> list[Rule]:
    return [
        invalid_count("stage_datetime", "year", 2000),
        invalid_count("stage_datetime", "month", 1, 12),
        missing_count("stage_datetime", "year"),
        missing_count("stage_datetime", "month"),
        invalid_count("dim_datetime", "year", 2000),
        invalid_count("dim_datetime", "month", 1, 12),
        invalid_count("dim_datetime", "day", 1, 31),
        invalid_count("dim_datetime", "hour", 0, 23),
        invalid_count("dim_datetime", "minute", 0, 59),
        invalid_count("stage_taxes", "tax_rate", 0, 100, min_exclusive=True),
        invalid_count("stage_taxes", "taxable_sales_total", 0),
        invalid_count("stage_taxes", "tax_collected", 0),
        invalid_count("stage_product", "price_including_tax", 0, min_exclusive=True),
        invalid_count("dim_product", "max_price_level", 1, 5),
        invalid_count("dim_product", "avg_price_including_tax", 0),
        invalid_count("dim_tax", "avg_tax_rate", 0, 100),
        invalid_count("dim_tax", "total_taxable_sales", 0),
        invalid_count("dim_tax", "total_tax_collected", 0),
    ]


def report_metric_rules() -> list[Rule]:
    f, m, r, e = "fct_guest_checks", "report_monthly_revenue", "report_region_revenue", "report_top_employees"
    return [
        aggregate(f, "check_total", "avg"), aggregate(f, "total_quantity", "sum"),
        aggregate(f, "total_sales", "sum"),
        valid_percent(f, "check_total"), valid_percent(f, "total_quantity"), valid_percent(f, "total_sales"),
        aggregate(m, "num_guest_checks", "min"), aggregate(m, "total_revenue", "sum"),
        valid_percent(m, "num_guest_checks"), valid_percent(m, "total_revenue"), distinct_count(m, "year"),
        aggregate(r, "num_guest_checks", "min"), aggregate(r, "total_items_sold", "sum"),
        aggregate(r, "total_revenue", "sum"), valid_percent(r, "num_guest_checks"),
        valid_percent(r, "total_items_sold"), valid_percent(r, "total_revenue"), distinct_count(r, "region"),
        aggregate(e, "total_revenue", "sum"), valid_percent(e, "total_revenue"),
    ]


def mart_row_count_rules() -> list[Rule]:
    return [row_count(t) for t in DIMENSION_TABLES + ["fct_guest_checks"] + REPORT_TABLES]


def freshness_rules(now) -> list[Rule]:
    return [freshness("fct_guest_checks", "datetime_id", now, 2 * 86400, 5 * 86400),
            freshness("dim_datetime", "datetime_id", now, None, 7 * 86400)]


def _for_tables(rules: list[Rule], tables) -> list[Rule]:
    keep = set(tables)
    return [r for r in rules if r.table in keep]


def sources_suite() -> list[Rule]:
    """Rules over the seven staged tables."""
    extra = [aggregate("stage_product", "price_including_tax", "min")]
    return ([row_count(t) for t in STAGING_TABLES] + extra
            + _for_tables(missing_value_rules() + duplicate_key_rules() + null_key_rules() + range_rules(), STAGING_TABLES))


def transform_suite(now) -> list[Rule]:
    """Rules over the six dimensions."""
    return ([row_count(t) for t in DIMENSION_TABLES] + dimension_schema_rules()
            + _for_tables(missing_value_rules() + duplicate_key_rules() + null_key_rules() + range_rules(), DIMENSION_TABLES)
            + _for_tables(freshness_rules(now), DIMENSION_TABLES))


def report_suite(now) -> list[Rule]:
    """Rules over the fact and the four reports."""
    tables = ["fct_guest_checks"] + REPORT_TABLES
    return ([row_count(t) for t in tables] + report_metric_rules()
            + _for_tables(duplicate_key_rules() + null_key_rules() + freshness_rules(now), tables))


def profile_table(df: DataFrame, columns=None) -> DataFrame:
    """Per column: row count, missing, distinct and duplicate counts, min and max as text.

    Extremes come from one typed aggregate (numbers order numerically, text in
    binary order, false < true). Distinct and duplicate counts come from one
    aggregate over the column's number and a 128-bit hash of each value, so the
    shuffle moves 20 bytes a value at most, whatever its length.
    """
    cols = list(columns) if columns else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def text(c: Column, dtype) -> Column:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return c.cast("string")

    ext = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_miss{i}") for i, c in enumerate(cols)],
                 *[F.min(c).alias(f"_min{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"_max{i}") for i, c in enumerate(cols)])
    extremes = ext.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                 F.col(f"_miss{i}").cast("bigint").alias("missing_count"),
                 text(F.col(f"_min{i}"), types[c]).alias("min_value"),
                 text(F.col(f"_max{i}"), types[c]).alias("max_value"))
        for i, c in enumerate(cols)])))
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("a"), F.xxhash64(F.lit(i), c).alias("b"))
        for i, c in enumerate(cols)])))
    names = F.array(*[F.lit(c) for c in cols])
    counts = (stacked.where(F.col("a").isNotNull()).groupBy("i", "a", "b")
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(F.get(names, F.col("i")).alias("column_name"))
              .agg(F.count(F.lit(1)).alias("distinct_count"), F.count_if(F.col("_n") > 1).alias("duplicate_count")))
    return extremes.join(counts, "column_name", "left").select(
        "column_name", "row_count", "missing_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce("duplicate_count", F.lit(0)).cast("bigint").alias("duplicate_count"),
        "min_value", "max_value")


def run_scan(spark: SparkSession, tables: dict[str, DataFrame], suite: str, now=None) -> DataFrame:
    """Evaluate a named suite ('sources', 'transform' or 'report') over ``tables``."""
    rules = {"sources": lambda: sources_suite(), "transform": lambda: transform_suite(now),
             "report": lambda: report_suite(now)}[suite]()
    return run_rules(spark, tables, rules)


def scan_is_clean(results: DataFrame, fail_on: str = "warn") -> bool:
    """True when no result is at or above ``fail_on`` ('warn' or 'fail'); error always counts."""
    bad = ["warn", "fail", "error"] if fail_on == "warn" else ["fail", "error"]
    return results.where(F.col("outcome").isin(bad)).limit(1).count() == 0


# Reference SQL (DuckDB) for the rule sets above, over the mart layers of
# ``marts.mart_sql``. Each rule is one SELECT giving table_name, check,
# column_name, value and outcome; NULL values fail.
def _sql_rule(table: str, check: str, column: str | None, value: str, passes: str) -> str:
    col = "NULL" if column is None else f"'{column}'"
    return (f"SELECT '{table}' AS table_name, '{check}' AS \"check\", CAST({col} AS VARCHAR) AS column_name, "
            f"CAST(v AS DOUBLE) AS value, CASE WHEN v IS NULL THEN 'fail' WHEN {passes} THEN 'pass' "
            f"ELSE 'fail' END AS outcome FROM (SELECT {value} AS v FROM {table})")


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


MART_ROW_COUNT_RULES_SELECT = _union(
    _sql_rule(t, "row_count", None, "count(*)", "v > 0")
    for t in DIMENSION_TABLES + ["fct_guest_checks"] + REPORT_TABLES)

_MISSING_LIMITS = [("stage_employee", "check_employee_id", 10), ("stage_employee", "position", 20),
                   ("stage_product", "active_taxes", 10), ("stage_restaurant", "region", 5),
                   ("stage_restaurant", "city", 5), ("stage_table", "table_name", 10)]
_COMPLETE = [("dim_product", "name"), ("dim_product", "category"), ("dim_table", "table_name"),
             ("dim_table", "latest_guest_check_id"), ("dim_tax", "avg_tax_rate")]
_MISSING_SHARE = "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END"
MISSING_VALUE_RULES_SELECT = _union(
    [_sql_rule(t, "missing_percent", c, _MISSING_SHARE.format(c=c), f"v < {lim}") for t, c, lim in _MISSING_LIMITS]
    + [_sql_rule(t, "missing_percent", c, _MISSING_SHARE.format(c=c), "v = 0") for t, c in _COMPLETE])

_KEYS = [("stage_datetime", ["datetime_id"]), ("stage_employee", ["employee_id"]),
         ("stage_restaurant", ["region_id", "restaurant_id"]), ("stage_table", ["guest_check_id", "table_number"]),
         ("stage_taxes", ["guest_check_id", "tax_id"]), ("dim_employee", ["employee_id"]),
         ("dim_product", ["product_id"]), ("dim_restaurant", ["restaurant_id"]), ("dim_table", ["table_id"]),
         ("dim_tax", ["tax_id"]), ("fct_guest_checks", ["guest_check_id"]), ("report_top_employees", ["employee_id"])]
DUPLICATE_KEY_RULES_SELECT = _union(
    f"SELECT '{t}' AS table_name, 'duplicate_count' AS \"check\", '{','.join(k)}' AS column_name, "
    f"CAST(count(*) AS DOUBLE) AS value, CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS outcome "
    f"FROM (SELECT {', '.join(k)} FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1)"
    for t, k in _KEYS)

NULL_KEY_RULES_SELECT = _union(
    _sql_rule(t, "missing_count", c, f"count(*) FILTER (WHERE {c} IS NULL)", "v = 0") for t, c in KEY_COLUMNS)

_RANGES = [("stage_datetime", "year", "year < 2000"), ("stage_datetime", "month", "month < 1 OR month > 12"),
           ("dim_datetime", "year", "year < 2000"), ("dim_datetime", "month", "month < 1 OR month > 12"),
           ("dim_datetime", "day", "day < 1 OR day > 31"), ("dim_datetime", "hour", "hour < 0 OR hour > 23"),
           ("dim_datetime", "minute", "minute < 0 OR minute > 59"),
           ("stage_taxes", "tax_rate", "tax_rate <= 0 OR tax_rate > 100"),
           ("stage_taxes", "taxable_sales_total", "taxable_sales_total < 0"),
           ("stage_taxes", "tax_collected", "tax_collected < 0"),
           ("stage_product", "price_including_tax", "price_including_tax <= 0"),
           ("dim_product", "max_price_level", "max_price_level < 1 OR max_price_level > 5"),
           ("dim_product", "avg_price_including_tax", "avg_price_including_tax < 0"),
           ("dim_tax", "avg_tax_rate", "avg_tax_rate < 0 OR avg_tax_rate > 100"),
           ("dim_tax", "total_taxable_sales", "total_taxable_sales < 0"),
           ("dim_tax", "total_tax_collected", "total_tax_collected < 0")]
RANGE_RULES_SELECT = _union(
    [_sql_rule(t, "invalid_count", c, f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({bad}))", "v = 0")
     for t, c, bad in _RANGES]
    + [_sql_rule("stage_datetime", "missing_count", c, f"count(*) FILTER (WHERE {c} IS NULL)", "v = 0")
       for c in ("year", "month")])

_VALID = "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count({c}) / count(*) END"
_METRICS = [("fct_guest_checks", "avg", "check_total"), ("fct_guest_checks", "sum", "total_quantity"),
            ("fct_guest_checks", "sum", "total_sales"), ("report_monthly_revenue", "min", "num_guest_checks"),
            ("report_monthly_revenue", "sum", "total_revenue"), ("report_region_revenue", "min", "num_guest_checks"),
            ("report_region_revenue", "sum", "total_items_sold"), ("report_region_revenue", "sum", "total_revenue"),
            ("report_top_employees", "sum", "total_revenue")]
_VALID_COLS = [("fct_guest_checks", "check_total"), ("fct_guest_checks", "total_quantity"),
               ("fct_guest_checks", "total_sales"), ("report_monthly_revenue", "num_guest_checks"),
               ("report_monthly_revenue", "total_revenue"), ("report_region_revenue", "num_guest_checks"),
               ("report_region_revenue", "total_items_sold"), ("report_region_revenue", "total_revenue"),
               ("report_top_employees", "total_revenue")]
REPORT_METRIC_RULES_SELECT = _union(
    [_sql_rule(t, fn, c, f"{fn}({c})", "v > 0") for t, fn, c in _METRICS]
    + [_sql_rule(t, "valid_percent", c, _VALID.format(c=c), "v = 100") for t, c in _VALID_COLS]
    + [_sql_rule("report_monthly_revenue", "distinct_count", "year", "count(DISTINCT year)", "v > 0"),
       _sql_rule("report_region_revenue", "distinct_count", "region", "count(DISTINCT region)", "v > 0")])


def freshness_rules_select(now: str) -> str:
    """Freshness of the fact and the datetime dimension against the clock ``now``."""
    age = f"epoch(TIMESTAMP '{now}') - epoch(max(datetime_id))"
    fct = (f"SELECT 'fct_guest_checks' AS table_name, 'freshness' AS \"check\", 'datetime_id' AS column_name, "
           f"CAST(v AS DOUBLE) AS value, CASE WHEN v IS NULL THEN 'fail' WHEN v <= 172800 THEN 'pass' "
           f"WHEN v <= 432000 THEN 'warn' ELSE 'fail' END AS outcome FROM (SELECT {age} AS v FROM fct_guest_checks)")
    dim = _sql_rule("dim_datetime", "freshness", "datetime_id", age, "v <= 604800")
    return _union([fct, dim])


def profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB SQL profiling ``columns`` ((name, spark type) pairs) of ``table``
    the way ``profile_table`` does, one SELECT per column."""
    parts = []
    for name, dtype in columns:
        c = f'"{name}"'
        if dtype.startswith("timestamp"):
            text = "strftime({x}, '%Y-%m-%d %H:%M:%S')"
        else:
            text = "CAST({x} AS VARCHAR)"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
            f"count(DISTINCT {c}) AS distinct_count, "
            f"(SELECT count(*) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) "
            f"AS duplicate_count, {text.format(x=f'min({c})')} AS min_value, {text.format(x=f'max({c})')} AS max_value "
            f"FROM {table}")
    return _union(parts)
