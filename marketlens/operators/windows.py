"""Trailing row-window helpers over each symbol's bars in date order.

Frames count rows, not calendar days. A value over n rows is null until n
values exist. Means use running sums differenced at a lag of
n rows, which costs O(1) per row whatever n is (a sliding frame re-aggregates
its whole buffer for every row). Running sums stay within a symbol's history,
so the difference of two running sums keeps about 14 significant digits.
Minimum, maximum and deviations use short sliding frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Type of the running sums.
SUM_TYPE = "double"


def by_symbol(key: str = "symbol", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "date"):
    return by_symbol(key, order).rowsBetween(1 - n, 0)


def running(key: str = "symbol", order: str = "date"):
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)


def full(agg, x: str | Column, n: int, key: str = "symbol", order: str = "date") -> Column:
    """agg(x) over the current and n - 1 previous rows, null unless all n exist."""
    x = F.col(x) if isinstance(x, str) else x
    w = trailing(n, key, order)
    return F.when(F.count(x).over(w) == F.lit(n), agg(x).over(w))


def with_mean(df: DataFrame, x: str | Column, n: int, out: str, key: str = "symbol",
              order: str = "date") -> DataFrame:
    """Add ``out``: mean of x over the current and n - 1 previous rows.

    Null until n rows exist or when any of the n values is null or NaN.
    """
    return with_means(df, {out: (x, n)}, key, order)


def with_means(df: DataFrame, means: dict[str, tuple[str | Column, int]], key: str = "symbol",
               order: str = "date") -> DataFrame:
    """Add several means as ``with_mean`` does, each given as ``out: (x, n)``.

    All running sums are taken in one pass over the rows and all differences in a second one.
    Means of one column share its sums.
    """
    run, plain = running(key, order), by_symbol(key, order)
    sums, names = {}, {}
    for out, (x, _) in means.items():
        names[out] = s, c = [f"_{what}_{x if isinstance(x, str) else out}" for what in ("sum", "cnt")]
        x = F.col(x) if isinstance(x, str) else x
        x = F.when(~F.isnan(x), x)  # NaN would stay in every later running sum
        sums[s] = F.sum(F.coalesce(x.cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))).over(run)
        sums[c] = F.count(x).over(run)
    added = {}
    for out, (_, n) in means.items():
        total, count = (F.col(c) - F.lag(c, n, 0).over(plain) for c in names[out])
        added[out] = F.when(count == F.lit(n), (total / F.lit(n)).cast("double"))
    return df.withColumns(sums).withColumns(added).drop(*sums)


def lag(x: str | Column, n: int = 1, key: str = "symbol", order: str = "date") -> Column:
    return F.lag(x, n).over(by_symbol(key, order))


def lead(x: str | Column, n: int = 1, key: str = "symbol", order: str = "date") -> Column:
    return F.lead(x, n).over(by_symbol(key, order))


def row_index(key: str = "symbol", order: str = "date") -> Column:
    """1-based row number in date order."""
    return F.row_number().over(by_symbol(key, order))
