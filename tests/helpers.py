import datetime as dt

from pyspark.sql import types as T

DAILY = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


def daily_bars(spark, closes, symbol="AAA", start=dt.date(2024, 1, 1), volume=100,
               highs=None, lows=None):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        rows.append((symbol, start + dt.timedelta(days=i), float(c), float(h), float(lo),
                     float(c), volume))
    return spark.createDataFrame(rows, DAILY)


def by_date(rows, col):
    return [r[col] for r in sorted(rows, key=lambda r: r["date"])]
