"""Display labels for board and quote rows (number formats as shown on screen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact suffixes for big numbers, largest first.
BIG_UNITS = [(1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K")]


def up_to_4(x: Column) -> Column:
    """Comma thousands and up to 4 decimals (trailing zeros dropped)."""
    return F.regexp_replace(F.format_number(x, 4), r"\.?0+$", "")


def two_to_4(x: Column) -> Column:
    """Comma thousands and 2 to 4 decimals."""
    return F.regexp_replace(F.format_number(x, 4), r"(\.\d\d\d*?)0+$", "$1")


def big_number(x: Column) -> Column:
    """1.50K, 2.50B and so on from 1e3 up; smaller and negative values whole; N/A for null."""
    out = F.format_number(x, 0)
    for scale, suffix in reversed(BIG_UNITS):
        out = F.when(x >= F.lit(scale),
                     F.concat(F.format_string("%.2f", x / F.lit(scale)), F.lit(suffix))
                     ).otherwise(out)
    return F.when(x.isNull(), F.lit("N/A")).otherwise(out)


def or_na(s: Column, x: Column) -> Column:
    return F.when(x.isNull(), F.lit("N/A")).otherwise(s)


def strip_first_caret(symbol: Column) -> Column:
    """The symbol with its first '^' removed."""
    return F.regexp_replace(symbol, r"^([^\^]*)\^", "$1")
