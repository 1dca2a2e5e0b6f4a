"""Column expressions used by the enrichment jobs.

All are built from native Spark functions, so they stay inside whole-stage
code generation; each ``with_*`` helper adds one column to a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text standing in for a NULL field inside a surrogate key.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"
# Earth radius in miles, and miles -> kilometres, for great-circle distances.
EARTH_RADIUS_MI = 3961.0
MI_TO_KM = 1.60934
# URL scheme prefixes removed before reading a host or a path.
HOST_PREFIXES = ["android-app://", "http://", "https://"]
PATH_PREFIXES = ["http://", "https://"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key(fields, nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    A NULL field is written as ``SURROGATE_KEY_NULL`` (or '' in legacy mode).
    Fields are cast to text, so hash integers, text, dates and fixed-scale
    decimals when the key must match another engine.
    """
    null_text = F.lit("" if nulls_as_empty else SURROGATE_KEY_NULL)
    parts = [F.coalesce(_c(f).cast("string"), null_text) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(fields) -> Column:
    """Row-wise sum with NULL taken as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def safe_subtract(fields) -> Column:
    """First field minus the rest, NULL taken as 0."""
    cols = [F.coalesce(_c(f), F.lit(0)) for f in fields]
    return reduce(lambda a, b: a - b, cols)


def safe_divide(numerator, denominator) -> Column:
    """NULL when the denominator is 0 or NULL, never an error."""
    return F.try_divide(_c(numerator), _c(denominator))


def width_bucket(expr, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket 1..n; 0 below the range, n+1 at or above its end."""
    return F.width_bucket(_c(expr).cast("double"), F.lit(float(min_value)), F.lit(float(max_value)),
                          F.lit(int(num_buckets)))


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles, in 'mi' or 'km'."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(a))
    return miles * MI_TO_KM if unit == "km" else miles


def _strip(col: Column, prefixes) -> Column:
    for p in prefixes:
        col = F.replace(col, F.lit(p), F.lit(""))
    return col


def url_host(field) -> Column:
    """Host of a URL: schemes removed, cut at the first '/' then the first '?'.
    Works without a scheme and keeps any port."""
    stripped = _strip(_c(field), HOST_PREFIXES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(field) -> Column:
    """Text after the host's '/' and before '?', without a leading slash.

    A '#fragment' is kept, a URL with only a query gives '', and a bare host
    (no '/' and no '?') is returned as its own path.
    """
    stripped = _strip(_c(field), PATH_PREFIXES)
    first_slash = F.coalesce(F.nullif(F.instr(stripped, "/"), F.lit(0)), F.instr(stripped, "?") - 1)
    rest = F.right(stripped, F.length(stripped) - first_slash)
    return F.split_part(rest, F.lit("?"), F.lit(1))


def url_parameter(field, name: str) -> Column:
    """Text after the first ``name=`` up to the next '&'; NULL when absent or
    empty. No decoding; ``ref`` also matches inside ``xref=``."""
    after = F.split_part(_c(field), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double, with no time-zone shift."""
    interval = (_c(end) - _c(start)).cast("interval second")
    return interval.cast("decimal(24,6)").cast("double")


def trim_whitespace(col) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


# DataFrame forms, for use with ``df.transform``.

def with_surrogate_key(df: DataFrame, field_list, name: str = "surrogate_key",
                       nulls_as_empty: bool = False) -> DataFrame:
    return df.withColumn(name, surrogate_key(field_list, nulls_as_empty))


def with_safe_add(df: DataFrame, field_list, name: str = "safe_add") -> DataFrame:
    return df.withColumn(name, safe_add(field_list))


def with_safe_subtract(df: DataFrame, field_list, name: str = "safe_subtract") -> DataFrame:
    return df.withColumn(name, safe_subtract(field_list))


def with_safe_divide(df: DataFrame, numerator, denominator, name: str = "safe_divide") -> DataFrame:
    return df.withColumn(name, safe_divide(numerator, denominator))


def with_width_bucket(df: DataFrame, expr, min_value, max_value, num_buckets,
                      name: str = "bucket") -> DataFrame:
    return df.withColumn(name, width_bucket(expr, min_value, max_value, num_buckets))


def with_haversine_distance(df: DataFrame, lat1, lon1, lat2, lon2, unit: str = "mi",
                            name: str = "distance") -> DataFrame:
    return df.withColumn(name, haversine_distance(lat1, lon1, lat2, lon2, unit))


def with_url_host(df: DataFrame, field, name: str = "url_host") -> DataFrame:
    return df.withColumn(name, url_host(field))


def with_url_path(df: DataFrame, field, name: str = "url_path") -> DataFrame:
    return df.withColumn(name, url_path(field))


def with_url_parameter(df: DataFrame, field, url_parameter_name: str, name: str | None = None) -> DataFrame:
    return df.withColumn(name or url_parameter_name, url_parameter(field, url_parameter_name))
