"""Numeric column helpers: rounding, truthiness, safe division, parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number held in a string: optional sign, digits with an optional
# fraction, optional exponent, optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*$"
# A whole number held in a string (no fraction, no exponent).
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rd(c: str | Column, d: int) -> Column:
    """Round half up at ``d`` places: floor(x * 10^d + 0.5) / 10^d, as a double.

    NaN gives null. Spark's ``round`` and DuckDB's disagree on binary ties, so every rounded
    output uses this one definition.
    """
    scale = float(10 ** d)
    scaled = F.nanvl(col(c).cast("double") * F.lit(scale), F.lit(None).cast("double"))
    return (F.floor(scaled + F.lit(0.5)) / F.lit(scale)).cast("double")


def r2(c: str | Column) -> Column:
    return rd(c, 2)


def r4(c: str | Column) -> Column:
    return rd(c, 4)


def truthy(c: str | Column) -> Column:
    """True when the value is neither null nor zero."""
    x = col(c)
    return x.isNotNull() & (x != F.lit(0))


def nullif_zero(c: str | Column) -> Column:
    x = col(c)
    return F.when(x != F.lit(0), x)


def finite(c: str | Column) -> Column:
    """The value, or null when it is null, NaN or infinite."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is null or 0 (never raises under ANSI mode)."""
    return F.try_divide(col(a), nullif_zero(b))


def parse_number(s: str | Column) -> Column:
    """A string holding a decimal number as a double, else null."""
    x = col(s)
    return F.when(x.rlike(NUMBER_PATTERN), finite(F.trim(x).try_cast("double")))


def parse_whole(s: str | Column) -> Column:
    """A string holding a whole number as a bigint, else null."""
    x = col(s)
    return F.when(x.rlike(INTEGER_PATTERN), F.trim(x).try_cast("bigint"))


def whole(c: str | Column) -> Column:
    """Truncate toward zero to a bigint; null when out of range."""
    return col(c).try_cast("bigint")


def pct_change(last: str | Column, prev: str | Column) -> Column:
    """(last - prev) / prev * 100, 0 when prev is 0."""
    change = col(last) - col(prev)
    return F.when(col(prev) == F.lit(0), F.lit(0.0)).otherwise(
        F.try_divide(change, col(prev)) * F.lit(100.0))
