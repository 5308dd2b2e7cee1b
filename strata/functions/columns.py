"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int = 3) -> Column:
    """Round half away from zero (0.5005 -> 0.501); NaN stays NaN."""
    return F.round(col(c), scale)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is zero, whatever the ANSI setting."""
    return F.try_divide(col(a), col(b))


def decode(code: str | Column, mapping: Iterable[tuple[int, str]]) -> Column:
    """Map an integer code to its name; NULL for an unmapped or NULL code."""
    expr = None
    for value, name in mapping:
        cond = col(code) == F.lit(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


# Leading or trailing white space of any kind, including no-break spaces.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_space(c: str | Column) -> Column:
    """Trim white space of any kind (spaces, tabs, no-break spaces) from both ends."""
    return F.regexp_replace(col(c), EDGE_SPACE, "")


def site_key(c: str | Column = "site_code") -> Column:
    """Site codes arrive in any case and with stray spaces; this is their clean form."""
    return F.upper(trim_space(c))


def species_label_key(c: str | Column) -> Column:
    """Normalise a typed species label: trim, lower-case, drop a leading 'i. ', trim again."""
    lowered = F.lower(trim_space(c))
    return trim_space(F.regexp_replace(lowered, r"^i\. ", ""))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from `earlier` to `later` (floor of the exact difference)."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def all_not_null(cols: Sequence[str | Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & col(c).isNotNull()
    return cond


def any_null(cols: Sequence[str | Column]) -> Column:
    return ~all_not_null(cols)


def flag(cond: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def join_names(pairs: Sequence[tuple[Column, str]], sep: str = ",") -> Column:
    """Comma-separated names whose condition holds, in the given order; '' if none."""
    parts = [F.when(cond, F.lit(name)) for cond, name in pairs]
    return F.concat_ws(sep, *parts)


def is_finite(c: str | Column) -> Column:
    return col(c).isNotNull() & ~F.isnan(col(c))
