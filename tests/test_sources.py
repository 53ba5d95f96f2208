import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.operators import flights as fl
from marketlens.operators import fundamentals as fnd
from marketlens.operators import intraday, mentions, sentiment
from marketlens.sources import bars, feeds, profiles, social, statements, ticks
from marketlens.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a)


def test_clean_daily_bars_rules(spark):
    rows = [
        # revised bar: the later fetch wins
        ("aaa ", ts(2024, 3, 4, 5), "America/New_York", 1.0, 2.0, 0.5, 1.5, 10, ts(2024, 3, 5)),
        ("AAA", ts(2024, 3, 4, 5), "America/New_York", 1.0, 2.0, 0.5, 1.7, 12, ts(2024, 3, 6)),
        # exact repeat of the winner
        ("AAA", ts(2024, 3, 4, 5), "America/New_York", 1.0, 2.0, 0.5, 1.7, 12, ts(2024, 3, 6)),
        # NaN close is removed before the choice
        ("AAA", ts(2024, 3, 4, 5), "America/New_York", 1.0, 2.0, 0.5, float("nan"), 99,
         ts(2024, 3, 7)),
        # a Tokyo bar stamped 15:00 UTC belongs to the next local day
        ("TKY", ts(2021, 10, 31, 15), "Asia/Tokyo", 1.0, 1.0, 1.0, 1.0, None, ts(2021, 11, 1)),
        # only a null close: the day is absent
        ("BBB", ts(2024, 3, 4, 5), "America/New_York", 1.0, 1.0, 1.0, None, 1, ts(2024, 3, 5)),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["bars"])
    out = {(r["symbol"], r["date"]): r for r in bars.clean_daily_bars(raw).collect()}
    assert set(out) == {("AAA", dt.date(2024, 3, 4)), ("TKY", dt.date(2021, 11, 1))}
    assert out[("AAA", dt.date(2024, 3, 4))]["close"] == 1.7
    assert out[("TKY", dt.date(2021, 11, 1))]["volume"] is None
    assert bars.unusable_close(raw).count() == 2


def test_read_profiles_value_types(spark):
    # Made-up profile bags for the test, including a truncated body and a non-object body.
    body = ('{"a": 1.5, "b": "2.5", "c": "N/A", "d": NaN, "e": "Infinity", "f": null, '
            '"g": true, "h": "Tech", "i": 0}')
    rows = [("XYZ", "full", ts(2027, 1, 1), 200, body),
            ("XYZ", "full", ts(2026, 1, 1), 200, '{"a": 9}'),
            ("XYZ", "fast", ts(2027, 1, 2), 404, None),
            ("XYZ", "fast", ts(2027, 1, 1), 200, '{"a": 1, "b": '),
            ("QQQ", "full", ts(2027, 1, 1), 200, "[1, 2]")]
    df = spark.createDataFrame(rows, SCHEMAS["profiles"])
    got = {r["key"]: (r["num"], r["text"]) for r in profiles.read_profiles(df).collect()}
    assert got == {"a": (1.5, None), "b": (2.5, "2.5"), "c": (None, "N/A"), "d": (None, None),
                   "e": (None, "Infinity"), "f": (None, None), "g": (None, None),
                   "h": (None, "Tech"), "i": (0.0, None)}
    assert profiles.unusable(df).count() == 3


def test_percent_rules(spark):
    df = spark.createDataFrame([(0.1234,), (2.0,), (2.5,), (0.0044,), (0.44,), (0.0134,)], "x double")
    got = df.select(fnd.pct_ratio(F.col("x")).alias("r"), fnd.pct_dividend(F.col("x")).alias("d"),
                    fnd.pct_yield(F.col("x")).alias("y")).collect()
    assert [g["r"] for g in got[:3]] == [12.0, 200.0, 2.5]
    assert [g["d"] for g in got[3:5]] == [0.0, 44.0]
    assert got[2]["d"] == 2.5 and got[1]["d"] == 2.0
    assert got[5]["y"] == 1.34


def test_fund_metrics_double_scaling(spark):
    rows = [("F1", "full", ts(2027, 1, 1), 200,
             json.dumps({"annualReportExpenseRatio": 0.0095, "yield": 0.0134})),
            ("F2", "full", ts(2027, 1, 1), 200, json.dumps({"expenseRatio": 0.03}))]
    bags = profiles.wide_bags(spark.createDataFrame(rows, SCHEMAS["profiles"]))
    got = {r["symbol"]: r for r in fnd.fund_metrics(bags).collect()}
    assert got["F1"]["expense_ratio"] == 100.0 and got["F1"]["yield_pct"] == 1.34
    assert got["F2"]["expense_ratio"] == 3.0


def test_enterprise_value_and_coalesce(spark):
    rows = [("E1", "full", ts(2027, 1, 1), 200, json.dumps({"marketCap": 100, "totalDebt": 0})),
            ("E2", "full", ts(2027, 1, 1), 200, json.dumps({"marketCap": 100})),
            ("E3", "full", ts(2027, 1, 1), 200, json.dumps({"currentPrice": 0}))]
    bags = profiles.wide_bags(spark.createDataFrame(rows, SCHEMAS["profiles"]))
    ev = {r["symbol"]: r["enterprise_value"] for r in fnd.enterprise_value(bags).collect()}
    assert ev == {"E1": 100, "E2": None, "E3": None}
    price = {r["symbol"]: r["price"] for r in fnd.coalesce_price_fields(bags).collect()}
    assert price["E3"] is None


def test_unpivot_statements_pairs_and_ranks(spark):
    rows = [("S", "income", "Total Revenue", ts(2027, 1, 1),
             [dt.date(2025, 12, 31), dt.date(2024, 12, 31), dt.date(2023, 12, 31)],
             [float("nan"), 5.0]),
            ("S", "income", "Total Revenue", ts(2026, 1, 1), [dt.date(2024, 12, 31)], [1.0])]
    long = statements.unpivot_statements(spark.createDataFrame(rows, SCHEMAS["statements"]))
    got = [(r["period_end"], r["period_rank"], r["amount"]) for r in long.collect()]
    assert got == [(dt.date(2024, 12, 31), 2, 5.0)]
    first = statements.first_label_amount(long, "income", ["Total Revenue", "Revenue"]).collect()
    assert first[0]["amount"] is None


def test_read_movers_cases(spark):
    # Made-up vendor reply for the test, with malformed numbers on purpose.
    items = [{"ticker": "A", "price": "10", "change_amount": "1", "change_percentage": "1.5%",
              "volume": "100"},
             {"ticker": "B", "price": "10", "change_amount": "1", "change_percentage": "1%",
              "volume": "1.5"},
             {"ticker": "C", "change_amount": "1", "change_percentage": "1%", "volume": "5"},
             {"ticker": "D", "price": "n/a", "change_amount": "1", "change_percentage": "1%",
              "volume": "5"},
             {"ticker": "E", "price": "1", "change_amount": "1", "change_percentage": None,
              "volume": "5"}]
    body = json.dumps({"most_actively_traded": items})
    df = spark.createDataFrame([(ts(2027, 1, 1), 200, body), (ts(2027, 1, 2), 429, "{}")],
                               SCHEMAS["mover_payloads"])
    got = {r["ticker"]: r for r in feeds.read_movers(df).collect()}
    assert set(got) == {"A", "C"}
    assert got["A"]["change_pct"] == 1.5 and got["C"]["price"] == 0.0


def test_flight_positions_units(spark):
    # Made-up aircraft states for the test.
    states = [["x", "ABC123  ", "Land", 0, 0, -100.0, 40.0, 10000.0, False, 250.0, 90.0],
              ["y", "", "Land", 0, 0, -100.0, 40.0, None, False, None, None],
              ["z", None, "Land", 0, 0, 10.0, 40.0, 1.0, False, 1.0, 1.0]]
    body = json.dumps({"time": 1, "states": states})
    df = spark.createDataFrame([(ts(2027, 1, 1), 200, body)], SCHEMAS["flight_payloads"])
    got = fl.flight_positions(feeds.read_flight_states(df)).orderBy("pos").collect()
    assert [(r["callsign"], r["altitude_ft"], r["speed_kt"], r["heading"]) for r in got] == [
        ("ABC123", 32808, 486, 90.0), ("N/A", 0, 0, 0.0)]


def test_extract_mentions_example(spark):
    # Made-up forum listing for the test.
    post = {"data": {"title": "ÉTAT $TSLA BRK.B AMD's X_Y ABCDEF CAFÉ A1 GME CEO",
                     "selftext": None}}
    body = json.dumps({"data": {"children": [post]}})
    df = spark.createDataFrame([("forum", "stocks", ts(2027, 1, 1), 200, body)],
                               SCHEMAS["social_payloads"])
    got = mentions.extract_mentions(social.read_forum_posts(df)).orderBy("word_pos").collect()
    assert [r["ticker"] for r in got] == ["TSLA", "BRK", "B", "AMD", "GME"]


def test_trending_ties_first_seen(spark):
    rows = [("c", ts(2027, 1, 1), 0, 0, "BBB"), ("c", ts(2027, 1, 1), 0, 1, "AAA"),
            ("c", ts(2027, 1, 1), 1, 0, "AAA"), ("c", ts(2027, 1, 1), 1, 1, "BBB"),
            ("c", ts(2027, 1, 1), 2, 0, "ONE")]
    df = spark.createDataFrame(rows, "channel string, fetched_at timestamp, pos int, "
                                     "word_pos int, ticker string")
    got = mentions.trending_tickers(df).orderBy("rank").collect()
    assert [(r["rank"], r["ticker"], r["count"]) for r in got] == [(1, "BBB", 2), (2, "AAA", 2)]


def test_market_session_clock(spark):
    monday = [ts(2027, 1, 4, 13, 29), ts(2027, 1, 4, 13, 30), ts(2027, 1, 4, 19, 59),
              ts(2027, 1, 4, 20, 0), ts(2027, 1, 9, 15, 0)]
    df = spark.createDataFrame([(t,) for t in monday], "ts timestamp")
    got = [r[0] for r in df.select(intraday.session_status("ts")).collect()]
    assert got == ["MKT CLOSED", "MKT OPEN", "MKT OPEN", "MKT CLOSED", "MKT CLOSED"]


def test_clean_ticks_and_resample(spark):
    rows = [("spy", ts(2027, 1, 7, 14, 30, 5), 1, 10.0, 5, ts(2027, 1, 7, 14, 30, 6)),
            ("SPY", ts(2027, 1, 7, 14, 30, 5), 1, 10.0, 5, ts(2027, 1, 7, 14, 30, 6)),
            ("SPY", ts(2027, 1, 7, 14, 30, 5), 2, 12.0, 0, ts(2027, 1, 7, 14, 30, 7)),
            ("SPY", ts(2027, 1, 7, 14, 30, 50), 3, 11.0, 1, ts(2027, 1, 7, 16, 0)),
            ("SPY", ts(2027, 1, 7, 14, 30, 51), 4, 0.0, 1, ts(2027, 1, 7, 14, 31)),
            ("SPY", ts(2027, 1, 7, 14, 30, 52), 5, float("nan"), 1, ts(2027, 1, 7, 14, 31))]
    clean = ticks.clean_ticks(spark.createDataFrame(rows, SCHEMAS["ticks"]))
    assert sorted(r["seq"] for r in clean.collect()) == [1, 2, 3]
    bar = intraday.resample_ticks(clean, "1m").collect()
    assert len(bar) == 1
    b = bar[0]
    assert (b["open"], b["high"], b["low"], b["close"], b["volume"], b["trades"]) == (
        10.0, 12.0, 10.0, 11.0, 6, 3)


def test_sentiment_modifiers_and_labels(spark):
    lex = spark.createDataFrame(
        [("good", 0.5, None, False), ("very", None, 2.0, False), ("not", None, None, True),
         ("bad", -0.7, None, False)],
        "word string, polarity double, intensity double, is_negation boolean")
    items = spark.createDataFrame(
        [(1, "Good"), (2, "very good"), (3, "not very good"), (4, "not bad"), (5, None),
         (6, "nothing here"), (7, "very very good")], "k int, title string")
    got = {r["k"]: r["score"] for r in sentiment.score_sentiment(items, lex, ["k"]).collect()}
    assert got[1] == 0.5 and got[2] == 1.0 and got[3] == pytest.approx(-0.5)
    assert got[4] == pytest.approx(0.35) and got[5] == 0.0 and got[6] == 0.0
    labels = spark.createDataFrame([(0.1,), (0.104,), (-0.11,)], "score double")
    out = sentiment.label_sentiment(labels).collect()
    assert [(r["label"], r["score_r2"]) for r in out] == [("NEU", 0.1), ("POS", 0.1),
                                                          ("NEG", -0.11)]
    feed = spark.createDataFrame([("a", 0.15), ("b", 0.14), ("c", -0.15), ("c", None)],
                                 "query string, score double")
    mood = {r["query"]: r["label"] for r in sentiment.overall_sentiment(feed).collect()}
    assert mood == {"a": "POS", "b": "NEU", "c": "NEU"}


def test_options_precise_and_exchange_clock(spark):
    df = spark.createDataFrame([(0.1234,), (0.0044,)], "x double")
    got = df.select(fnd.pct_ratio(F.col("x"), precise=True).alias("r"),
                    fnd.pct_dividend(F.col("x"), precise=True).alias("d")).collect()
    assert got[0]["r"] == 12.34 and got[1]["d"] == 0.44
    winter = spark.createDataFrame([(ts(2027, 1, 4, 14, 29),), (ts(2027, 1, 4, 14, 30),)],
                                   "ts timestamp")
    fixed = [r[0] for r in winter.select(intraday.session_status("ts")).collect()]
    zoned = [r[0] for r in winter.select(
        intraday.session_status("ts", "America/New_York")).collect()]
    assert fixed == ["MKT OPEN", "MKT OPEN"] and zoned == ["MKT CLOSED", "MKT OPEN"]
