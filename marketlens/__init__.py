"""marketlens: market analytics on Spark.

Daily and intraday price bars, trade prints, security profiles, financial
statements, news and forum replies are read as landed tables and turned into
indicators, quote and fundamentals snapshots, boards, screeners, news mood,
trending tickers and per-symbol boosted-tree forecasts, for every symbol at
once.

Layout:
  functions/  column expressions shared by all jobs (rounding, parsing)
  sources/    readers that turn landed tables and raw JSON replies into clean frames
  operators/  DataFrame -> DataFrame building blocks (indicators, snapshots, text)
  plans/      whole jobs over a folder of tables: one function per report
  streaming/  Structured Streaming versions of the live boards and feeds
"""

__all__ = ["session", "tables"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's pandas kernels by value, so Python workers run them
# without having the package installed on every executor.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
