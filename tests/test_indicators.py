import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import indicators as ind
from marketlens.operators import features as ft
from helpers import by_date, daily_bars


def test_rsi_rising_and_flat(spark):
    rising = ind.add_rsi(daily_bars(spark, [float(i) for i in range(1, 15)])).collect()
    vals = by_date(rising, "rsi")
    assert all(v is None for v in vals[:13])
    assert round(vals[13], 6) == 100.0
    flat = ind.add_rsi(daily_bars(spark, [5.0] * 14)).collect()
    assert by_date(flat, "rsi")[13] == 0.0


def test_ema_seeded_with_first_close(spark):
    df = ind.add_ema(daily_bars(spark, [1.0, 2.0, 3.0]).select("symbol", "date", "close"),
                     spans=(3,), macd=None)
    assert by_date(df.collect(), "ema3") == [1.0, 1.5, 2.25]


def test_bollinger_example(spark):
    rows = ind.add_bollinger(daily_bars(spark, [float(i) for i in range(1, 21)])).collect()
    last = sorted(rows, key=lambda r: r["date"])[-1]
    assert round(last["bb_upper"], 6) == 22.332160
    assert round(last["bb_lower"], 6) == -1.332160
    assert round(last["bb_position"], 6) == 0.901448
    assert sorted(rows, key=lambda r: r["date"])[18]["bb_position"] is None


def test_true_range_example(spark):
    df = daily_bars(spark, [10.0, 14.0], highs=[12.0, 15.0], lows=[9.0, 14.0])
    assert by_date(ind.add_atr(df).collect(), "true_range") == [3.0, 5.0]


def test_stoch_rsi_starts_at_row_27(spark):
    rng = np.random.RandomState(1)
    closes = list(100 + np.cumsum(rng.randn(40)))
    rows = ind.add_stoch_rsi(ind.add_rsi(daily_bars(spark, closes))).collect()
    vals = by_date(rows, "stoch_rsi")
    assert vals[25] is None and vals[26] is not None
    assert all(0 <= v <= 1 for v in vals[26:])


def test_means_share_their_passes_over_the_rows(spark, capsys):
    df = daily_bars(spark, [float(i) for i in range(1, 61)])
    ind.add_sma(df, ns=(5, 20, 50)).explain()
    assert capsys.readouterr().out.count("Window [") == 2
    last = max(ind.add_sma(df, ns=(5, 20, 50)).collect(), key=lambda r: r["date"])
    assert (last["sma5"], last["sma20"], last["sma50"]) == (58.0, 50.5, 35.5)


def _pandas_reference(closes, volumes):
    """Indicator formulas written out directly in pandas."""
    s = pd.Series(closes)
    v = pd.Series(volumes, dtype="float64")
    move = s.diff().fillna(0.0)
    gain = move.clip(lower=0).rolling(14).mean()
    loss = (-move).clip(lower=0).rolling(14).mean()
    out = pd.DataFrame({"rsi": 100 - 100 / (1 + gain / (loss + 1e-9))})
    for n in (20, 50, 200):
        out[f"sma{n}"] = s.rolling(n).mean()
    out["price_vs_sma50"] = s / out["sma50"] - 1
    m, sd = s.rolling(20).mean(), s.rolling(20).std()
    out["bb_position"] = (s - (m - 2 * sd)) / (4 * sd + 1e-9)
    ema12 = s.ewm(span=12, adjust=False).mean()
    ema26 = s.ewm(span=26, adjust=False).mean()
    out["macd"] = ema12 - ema26
    out["signal"] = out["macd"].ewm(span=9, adjust=False).mean()
    out["vol_ratio"] = v / v.rolling(20).mean()
    out["momentum_5d"] = s / s.shift(5) - 1
    return out


def test_indicators_match_pandas(spark):
    rng = np.random.RandomState(7)
    n = 260
    closes = list(50 + np.cumsum(rng.randn(n)))
    volumes = [int(x) for x in rng.randint(1, 10_000, n)]
    rows = [("ZZZ", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(c), float(c) + 1,
             float(c) - 1, float(c), volumes[i])
            for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, "
                                     "low double, close double, volume bigint")
    got = ind.indicator_columns(df).toPandas().sort_values("date").reset_index(drop=True)
    want = _pandas_reference(closes, volumes)
    for col in want.columns:
        a, b = got[col].to_numpy(dtype=float), want[col].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-9), col


def test_future_bars_do_not_change_the_past(spark):
    rng = np.random.RandomState(3)
    closes = list(20 + np.cumsum(rng.randn(240)))
    short = ind.indicator_columns(daily_bars(spark, closes[:220])).toPandas()
    longer = ind.indicator_columns(daily_bars(spark, closes)).toPandas()
    merged = short.merge(longer, on=["symbol", "date"], suffixes=("", "_l"))
    for col in ["rsi", "macd", "sma200", "bb_position", "atr_pct"]:
        a, b = merged[col].to_numpy(float), merged[f"{col}_l"].to_numpy(float)
        assert np.allclose(np.nan_to_num(a), np.nan_to_num(b), atol=1e-12), col


def test_symbols_do_not_affect_each_other(spark):
    a = daily_bars(spark, [float(i % 7 + 1) for i in range(60)], symbol="AAA")
    b = daily_bars(spark, [float(i % 5 + 10) for i in range(60)], symbol="BBB")
    alone = ind.add_rsi(a).collect()
    together = [r for r in ind.add_rsi(a.unionByName(b)).collect() if r["symbol"] == "AAA"]
    assert by_date(alone, "rsi") == by_date(together, "rsi")


def test_forward_labels_clip_and_label(spark):
    closes = [100.0] + [100.0] * 29 + [150.0] + [100.0] * 260
    df = daily_bars(spark, closes)
    rows = sorted(ft.forward_labels(df).collect(), key=lambda r: r["date"])
    assert rows[0]["ret_30d"] == pytest.approx(0.30)
    assert rows[0]["up_30d"] == 1
    assert rows[1]["up_30d"] == 0
    assert rows[-1]["ret_30d"] is None and rows[-1]["up_30d"] is None
    down = sorted(ft.forward_labels(daily_bars(spark, [100.0] + [40.0] * 252)).collect(),
                  key=lambda r: r["date"])
    assert down[0]["ret_1y"] == pytest.approx(-0.50)
    assert math.isclose(down[1]["ret_30d"], 0.0) and down[1]["up_30d"] == 0
