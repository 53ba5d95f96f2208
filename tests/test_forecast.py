import datetime as dt

import numpy as np
import pandas as pd

from marketlens.operators import boosting
from marketlens.operators import features as ft
from marketlens.operators import forecast as fc


def test_boosting_recovers_a_planted_signal():
    rng = np.random.RandomState(0)
    X = rng.randn(600, 5)
    y = 0.5 * X[:, 0] - 0.3 * (X[:, 1] > 0) + 0.05 * rng.randn(600)
    model = boosting.fit(X, y)
    train_mse = np.mean((boosting.predict(model, X) - y) ** 2)
    assert train_mse < 0.25 * y.var()
    Xt = rng.randn(300, 5)
    yt = 0.5 * Xt[:, 0] - 0.3 * (Xt[:, 1] > 0)
    assert np.mean((boosting.predict(model, Xt) - yt) ** 2) < 0.5 * yt.var()
    labels = (X[:, 2] > 0).astype(float)
    clf = boosting.fit(X, labels, loss="log")
    held = (Xt[:, 2] > 0).astype(float)
    assert np.mean((boosting.predict(clf, Xt) > 0.5) == held) > 0.9


def test_boosting_is_repeatable_and_loss_falls():
    rng = np.random.RandomState(1)
    X, y = rng.randn(300, 4), rng.randn(300)
    a, b = boosting.fit(X, y, n_trees=50), boosting.fit(X, y, n_trees=50)
    assert np.array_equal(boosting.predict(a, X), boosting.predict(b, X))
    short = boosting.fit(X, y, n_trees=5)
    assert np.mean((boosting.predict(a, X) - y) ** 2) < np.mean((boosting.predict(short, X) - y) ** 2)


def test_models_fitted_together_equal_those_fitted_alone():
    rng = np.random.RandomState(2)
    problems = []
    for n, loss in ((300, "squared"), (40, "log"), (3, "squared"), (170, "log")):
        X = np.round(rng.randn(n, 4), 1)
        X[:, 3] = X[:, 0]  # equal features: each split has a rival with the same gain
        y = X[:, 0] + rng.randn(n)
        problems.append((X, (y > 0).astype(float) if loss == "log" else y, loss))
    together = boosting.fit_many([(boosting.Binned(X), y, loss) for X, y, loss in problems], n_trees=30)
    for (X, y, loss), model in zip(problems, together):
        alone = boosting.fit(X, y, loss=loss, n_trees=30)
        for part in ("feature", "threshold", "value"):
            assert np.array_equal(model[part], alone[part])
        assert 3 not in model["feature"]
        assert np.array_equal(boosting.fitted(model, len(X)), boosting.predict(model, X))


def test_groups_cut_by_batches_are_fitted_whole(spark):
    rows = [(s, h, i, float(i * 7 % 11), (i % 5) / 100, i % 2)
            for s in "ABC" for h in ("30D", "1Y") for i in range(60)]
    train = spark.createDataFrame(rows, "symbol string, horizon string, row_index int, f double, "
                                        "target_return double, target_up int").repartition(3)
    small = {"n_trees": 5, "depth": 2, "learning_rate": 0.1, "subsample": 1.0, "seed": 1}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")

    def fitted():
        return sorted(map(tuple, fc.fit_models(train, ["f"], final=small, fold=small).collect()))

    whole = fitted()
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
        assert fitted() == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(whole) == 12 and {r[3] for r in whole} == {60}


def test_groups_of_several_batches_are_fitted_side_by_side(monkeypatch):
    frames = [pd.DataFrame({"symbol": s, "horizon": "30D", "f": np.arange(60.0) % 7,
                            "target_return": np.arange(60) % 5 / 100, "target_up": np.arange(60) % 2})
              for s in "ABCDEF"]
    together, fit_many = [], boosting.fit_many
    monkeypatch.setattr(boosting, "fit_many", lambda problems, **params: together.append(
        len(problems)) or fit_many(problems, **params))
    small = {"n_trees": 5, "depth": 2, "learning_rate": 0.1, "subsample": 1.0, "seed": 1}
    kernel = fc.training_kernel(["f"], ("return", "direction"), final=small)
    fitted = pd.concat(kernel(iter(frames)))
    assert together == [12]
    assert list(fitted["symbol"]) == list("AABBCCDDEEFF") and fitted["error"].isna().all()


def test_constant_model_for_single_class():
    model, single = fc._direction_model(np.zeros((5, 2)), np.ones(5), fc.FINAL)
    assert single and np.all(boosting.predict(model, np.zeros((3, 2))) == 1.0)


def test_walk_forward_splits_examples(spark):
    rows = [("A", "30D", i) for i in range(1000)] + [("B", "30D", i) for i in range(299)]
    df = spark.createDataFrame(rows, "symbol string, horizon string, row_index int")
    got = {(r["symbol"], r["fold"]): r for r in ft.walk_forward_splits(df).collect()}
    assert sorted(k[1] for k in got if k[0] == "A") == [1, 2, 3, 4, 5]
    assert (got[("A", 1)]["train_end"], got[("A", 5)]["test_end"]) == (166, 996)
    assert (got[("B", 0)]["train_end"], got[("B", 0)]["test_end"]) == (224, 299)


def test_stale_models_at_24_hours(spark):
    trained = dt.datetime(2027, 1, 8, 0, 0)
    store = spark.createDataFrame([("OLD", trained), ("NEW", trained + dt.timedelta(minutes=1))],
                                  "symbol string, trained_at timestamp")
    eligible = spark.createDataFrame([("OLD",), ("NEW",), ("NONE",)], "symbol string")
    now = trained + dt.timedelta(hours=24)
    got = {r["symbol"]: r["stale"] for r in fc.stale_symbols(eligible, store, now).collect()}
    assert got == {"OLD": True, "NEW": False, "NONE": True}


def test_models_score_the_same_after_a_round_trip(spark, tmp_dir):
    rng = np.random.RandomState(5)
    n = 120
    rows = []
    for i in range(n):
        a, b = float(rng.randn()), float(rng.randn())
        rows.append(("S", "30D", dt.date(2020, 1, 1) + dt.timedelta(days=i), i, a, b,
                     0.1 * a, int(a > 0)))
    train = spark.createDataFrame(rows, "symbol string, horizon string, date date, "
                                        "row_index int, f1 double, f2 double, "
                                        "target_return double, target_up int")
    small = {"n_trees": 20, "depth": 3, "learning_rate": 0.1, "subsample": 0.8, "seed": 42}
    models = fc.fit_models(train, ["f1", "f2"], ("return", "direction"), final=small)
    stored = fc.next_versions(models, None, dt.datetime(2027, 1, 8))
    stored.write.parquet(tmp_dir + "/store")
    back = fc.newest_models(spark.read.schema(fc.STORE_SCHEMA).parquet(tmp_dir + "/store"))
    latest = spark.createDataFrame(
        [("S", dt.date(2020, 5, 1), 10.0, {"f1": 0.3, "f2": -1.0})],
        "symbol string, feature_date date, current_price double, "
        "feature_values map<string,double>")
    scored = fc.score(latest, back).collect()[0]
    pdf = train.toPandas().sort_values("row_index")
    X = pdf[["f1", "f2"]].to_numpy()
    local = boosting.fit(X, pdf["target_return"].to_numpy(), **small)
    expect = boosting.predict(local, np.array([[0.3, -1.0]]))[0]
    want_price = np.floor(10.0 * (1 + expect) * 100 + 0.5) / 100
    assert scored["price"] == want_price
    assert 0 <= scored["prob"] <= 100 and scored["trend"] in ("UP", "DOWN")
    assert scored["trained_at"] == dt.datetime(2027, 1, 8)
    versions = fc.next_versions(models, back, dt.datetime(2027, 1, 9)).select("version").collect()
    assert {r["version"] for r in versions} == {2}


def test_embargo_shortens_training_ranges(spark):
    rows = [("A", "30D", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "symbol string, horizon string, row_index int")
    got = {r["fold"]: r for r in ft.walk_forward_splits(df, embargo=30).collect()}
    assert (got[1]["train_end"], got[1]["test_start"]) == (136, 166)
    folds, multi = fc._folds(1000, 5, embargo=30)
    assert multi and folds[0] == (136, 166, 332)


def test_pooled_mllib_option(spark, sf0001):
    from marketlens.plans import forecast as plans
    reg, clf, metrics = plans.fit_pooled_models(spark, sf0001, max_iter=3)
    row = metrics.collect()[0]
    assert row["n_rows"] > 0 and 0 <= row["train_accuracy"] <= 1


def test_dates_are_worked_out_for_the_benchmark_only(spark, tmp_path, capsys):
    from marketlens.plans import forecast as plans
    spark.sql("""select symbol, timestamp'2026-12-01 14:30:00' + make_interval(0, 0, 0, i) ts,
        'America/New_York' tz, 1d open, 1d high, 1d low, 1d + i close, 1L volume,
        timestamp'2027-01-01 00:00:00' fetched_at from values (' spy'), ('AAA') s(symbol), range(6) r(i)
        """).write.parquet(str(tmp_path / "bars.parquet"))
    found = plans.benchmark_features(spark, str(tmp_path))
    assert max(found.collect(), key=lambda r: r["date"])["spy_return_5d"] == 5.0
    found.explain()
    conditions = next(line for line in capsys.readouterr().out.splitlines()
                      if "Filter" in line and "from_utc_timestamp" in line)
    assert conditions.index("SPY") < conditions.index("from_utc_timestamp")


def test_jobs_with_several_steps_clean_the_landed_bars_once(spark, sf0001):
    from marketlens.plans import forecast as plans
    landed, stored = plans.Inputs(spark, sf0001), plans.Inputs(spark, sf0001).stored()
    for step in (lambda i: i.training()[0], lambda i: i.latest().drop("feature_values"), lambda i: i.eligible()):
        assert any("bars.parquet" in f for f in step(landed).inputFiles())
        assert not any("bars.parquet" in f for f in step(stored).inputFiles())
        assert sorted(map(str, step(stored).collect())) == sorted(map(str, step(landed).collect()))
