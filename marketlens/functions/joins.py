"""Latest-row selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, ts: str = "fetched_at", as_of=None) -> DataFrame:
    """The row with the greatest ``ts`` (at or before ``as_of``) per key.

    An aggregation with ``max_by``, so copies of a hot key are reduced
    map-side before the shuffle.
    """
    from .timefn import ts_lit
    if as_of is not None:
        df = df.where(F.col(ts) <= ts_lit(as_of))
    others = [c for c in df.columns if c not in keys]
    order = F.struct(ts, *[c for c in others if c != ts])
    winner = F.max_by(F.struct(*others), order)
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")
