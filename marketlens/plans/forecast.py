"""Forecast jobs: market context, training sets, model fitting, the model table,
scoring and the forecast screener, for every symbol at once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import r2
from ..functions.timefn import as_timestamp, ts_lit
from ..operators import features as ft
from ..operators import forecast as fc
from ..operators.indicators import complete_rows, is_complete
from ..operators.indicators import indicator_table as _indicator_table
from ..operators.windows import lead
from ..session import prepare, run_path, settled
from ..sources.bars import bars_window
from ..sources.models import ModelStore
from ..sources.sinks import write_documents
from ..tables import Tables
from .prices import AS_OF, clean_bars

BENCHMARK, VOLATILITY = "SPY", "^VIX"
HISTORY_YEARS, RECENT_YEARS, MIN_HISTORY = 5, 1, 500
MODEL_COLUMNS = ["symbol", "horizon", "kind", "version", "trained_at", "accuracy", "features"]
LATEST_COLUMNS = ["symbol", "price_date", "current_price", "feature_date", "rsi", "macd",
                  "price_vs_sma50", "spy_trend", "vix_zscore"]
FORECAST_COLUMNS = ["symbol", "horizon", "current_price", "price", "prob", "trend", "accuracy",
                    "error"]

NO_HISTORY = "Insufficient data to train model"
NO_RECENT = "Insufficient recent data for inference"
NO_1Y = "Insufficient history for 1Y forecast"


class Inputs:
    """Shared inputs of the forecast jobs for one folder and as-of date."""

    def __init__(self, spark: SparkSession, root: str, as_of=AS_OF, benchmark=BENCHMARK,
                 volatility=VOLATILITY, min_rows=MIN_HISTORY):
        self.spark, self.root, self.as_of = prepare(spark), root, as_of
        self.benchmark, self.volatility, self.min_rows = benchmark, volatility, min_rows
        self.clean = clean_bars(spark, root)
        self.history = bars_window(clean_bars(spark, root, as_of, HISTORY_YEARS), as_of,
                                   HISTORY_YEARS)
        # Named before cleaning, so that the dates of other symbols' bars are not worked out for it.
        self.market = bars_window(clean_bars(spark, root, as_of, HISTORY_YEARS,
                                             symbols=[benchmark, volatility]), as_of, HISTORY_YEARS)
        self._features = None

    def stored(self):
        """These inputs with the history cleaned once and stored, for jobs that read it several times."""
        path = run_path(self.spark, "history")
        bars = self.history.select("symbol", "date", "open", "high", "low", "close", "volume")
        bars.write.parquet(path)
        self.history = self.spark.read.schema(bars.schema).parquet(path)
        self.market = self.history.where(F.col("symbol").isin(self.benchmark, self.volatility))
        return self

    def bench_feats(self):
        return ft.benchmark_features(self.market.where(F.col("symbol") == self.benchmark))

    def vol_feats(self):
        return ft.volatility_zscore(self.market.where(F.col("symbol") == self.volatility))

    def context(self):
        return ft.market_context(self.bench_feats(), self.vol_feats())

    def features(self) -> list[str]:
        """Model features; context features only when their instruments have bars.

        Decided once per run from at most two rows (the instruments present).
        """
        if self._features is None:
            syms = [r["symbol"] for r in self.market.select("symbol").distinct().collect()]
            self._features = ft.feature_list(self.benchmark in syms, self.volatility in syms)
        return self._features

    def eligible(self):
        counts = self.history.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
        return counts.where(F.col("n_bars") >= self.min_rows).select(
            "symbol", F.col("n_bars").cast("bigint"))

    def with_context(self, window):
        return ft.with_context(_indicator_table(window), self.context())

    def training(self, symbols: DataFrame | None = None):
        feats = self.features()
        gated = self.eligible().select("symbol")
        if symbols is not None:
            gated = gated.join(symbols.select("symbol"), "symbol", "left_semi")
        window = self.history.join(gated, "symbol", "left_semi")
        labelled = ft.forward_labels(complete_rows(self.with_context(window), feats))
        return ft.training_rows(labelled, feats), feats

    def latest(self, symbols: DataFrame | None = None):
        feats = self.features()
        recent = bars_window(self.history, self.as_of, RECENT_YEARS)
        if symbols is not None:
            recent = recent.join(symbols.select("symbol"), "symbol", "left_semi")
        rows = self.with_context(recent)
        shown = [c for c in LATEST_COLUMNS[4:] if c not in feats and c in rows.columns]
        df = rows.groupBy("symbol").agg(
            F.max_by(F.struct(F.col("date").alias("price_date"),
                              F.col("close").alias("current_price")), "date").alias("p"),
            F.max_by(F.struct(F.col("date").alias("feature_date"), *feats, *shown),
                     F.when(is_complete(feats), F.col("date"))).alias("f")).where("f is not null")
        values = F.map_from_arrays(F.array(*[F.lit(c) for c in feats]),
                                   F.array(*[F.col(f"f.{c}").cast("double") for c in feats]))
        return df.select("symbol", "p.price_date", "p.current_price", "f.feature_date",
                         *[F.col(f"f.{c}").alias(c) if c in rows.columns else
                           F.lit(None).cast("double").alias(c) for c in LATEST_COLUMNS[4:]],
                         values.alias("feature_values"))


def benchmark_features(spark: SparkSession, root: str, as_of=AS_OF,
                       benchmark: str = BENCHMARK) -> DataFrame:
    return Inputs(spark, root, as_of, benchmark=benchmark).bench_feats()


def volatility_zscore(spark: SparkSession, root: str, as_of=AS_OF,
                      volatility: str = VOLATILITY) -> DataFrame:
    return Inputs(spark, root, as_of, volatility=volatility).vol_feats()


def market_context(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return Inputs(spark, root, as_of).context()


def features_with_context(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    inp = Inputs(spark, root, as_of)
    return inp.with_context(inp.history).select("symbol", "date", "close", "rsi",
                                                *ft.CONTEXT_COLUMNS)


def symbols_with_history(spark: SparkSession, root: str, as_of=AS_OF,
                         min_rows: int = MIN_HISTORY) -> DataFrame:
    return Inputs(spark, root, as_of, min_rows=min_rows).eligible()


def forward_labels(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    inp = Inputs(spark, root, as_of)
    feats = inp.features()
    labelled = ft.forward_labels(complete_rows(inp.with_context(inp.history), feats))
    return labelled.select("symbol", "date", "ret_30d", "up_30d", "ret_1y", "up_1y")


def training_set(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    rows, _ = Inputs(spark, root, as_of).training()
    return rows.select("symbol", "horizon", "date", "row_index", "n_features", "target_return",
                       "target_up")


def walk_forward_splits(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    rows, _ = Inputs(spark, root, as_of).training()
    return ft.walk_forward_splits(rows)


def latest_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return Inputs(spark, root, as_of).latest().select(*LATEST_COLUMNS)


def _fit(spark, root, as_of, parts):
    rows, feats = Inputs(spark, root, as_of).training()
    return fc.fit_models(rows, feats, parts).where(F.col("kind") != fc.FAILED)


def fit_return_models(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _fit(spark, root, as_of, ("return",))
    return m.select("symbol", "horizon", "n_rows", "n_trees", "features",
                    F.col("train_metric").alias("train_mse"))


def fit_direction_models(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _fit(spark, root, as_of, ("direction",))
    return m.select("symbol", "horizon", "n_rows", "n_trees", "single_class", "up_share",
                    F.col("train_metric").alias("train_accuracy"))


def walk_forward_accuracy(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _fit(spark, root, as_of, ("accuracy",))
    return m.select("symbol", "horizon", "n_folds", "accuracy")


# ------------------------------------------------------------ model table ----

def train_models(inputs: Inputs, store: str, trained_at=None, symbols: DataFrame | None = None
                 ) -> DataFrame:
    """Fit and append versioned models for eligible symbols; returns the run's rows.

    The fitted rows are materialised once by the append, then read back from
    the store, so the fit is neither repeated nor kept in lineage. A symbol whose
    fit fails has a row of kind ``failed`` with its error; the others are not affected.
    """
    trained_at = as_timestamp(trained_at) if trained_at is not None else \
        _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows, feats = inputs.training(symbols)
    models = ModelStore(inputs.spark, store)
    return models.append(fc.next_versions(fc.fit_models(rows, feats), models.index(), trained_at))


def train_forecast_models(spark: SparkSession, root: str, as_of=AS_OF, trained_at=None,
                          store: str | None = None) -> DataFrame:
    """The nightly training job: append models for every eligible symbol."""
    store = store or run_path(spark, "models")
    trained = train_models(Inputs(spark, root, as_of).stored(), store, trained_at)
    return trained.where(F.col("kind") != fc.FAILED).select(*MODEL_COLUMNS)


def model_store_versions(spark: SparkSession, root: str, as_of=AS_OF,
                         store: str | None = None) -> DataFrame:
    """Newest stored version per (symbol, horizon, kind); trains into a fresh table if none."""
    if store is None:
        store = run_path(spark, "models")
        train_models(Inputs(spark, root, as_of).stored(), store)
    return ModelStore(spark, store).newest().select(*MODEL_COLUMNS, "n_trees")


def stale_model_symbols(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None,
                        now=None) -> DataFrame:
    """Eligible symbols whose newest stored model is missing or at least 24 hours old."""
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    existing = ModelStore(spark, store).index() if store else None
    df = fc.stale_symbols(Inputs(spark, root, as_of).eligible(), existing, now)
    return df.where("stale")


def score_forecasts(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None
                    ) -> DataFrame:
    """Score each symbol's newest feature row with its newest stored models."""
    inputs = Inputs(spark, root, as_of)
    if store is None:
        store = run_path(spark, "models")
        train_models(inputs.stored(), store)
    return fc.score(inputs.latest(), ModelStore(spark, store).newest())


def forecast_symbols(spark: SparkSession, root: str, as_of=AS_OF, store: str | None = None,
                     now=None, symbols: DataFrame | None = None, out: str | None = None
                     ) -> DataFrame:
    """The forecast service for every symbol: refresh stale models, score, explain gaps.

    Writes one JSON document per (symbol, horizon) with its error field to
    ``out`` (a fresh folder when not given) and returns the rows.
    """
    store = store or run_path(spark, "models")
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    inp = Inputs(spark, root, as_of).stored()
    universe = inp.clean.select("symbol").distinct()
    if symbols is not None:
        universe = universe.join(symbols.select("symbol"), "symbol", "left_semi")
    universe = settled(universe)
    models = ModelStore(spark, store)
    stale = fc.stale_symbols(inp.eligible(), models.index(), now).where("stale")
    stale = stale.join(universe, "symbol", "left_semi").select("symbol")
    failed = None
    if stale.limit(1).count() > 0:
        failed = train_models(inp, store, trained_at=now, symbols=stale).where(
            F.col("kind") == fc.FAILED).select("symbol", "horizon", F.col("error").alias("_failed"))
    stored = models.newest()
    latest = settled(inp.latest(universe))
    scored = fc.score(latest, stored) if stored is not None else None
    grid = universe.select("symbol", F.explode(F.array(*[F.lit(h) for h in ft.HORIZONS]))
                           .alias("horizon"))
    eligible = inp.eligible().select("symbol", F.lit(True).alias("_eligible"))
    has_latest = latest.select("symbol", F.lit(True).alias("_latest"))
    df = grid.join(eligible, "symbol", "left").join(has_latest, "symbol", "left")
    if scored is not None:
        df = df.join(scored, ["symbol", "horizon"], "left")
    else:
        for c, tp in [("current_price", "double"), ("price", "double"), ("prob", "double"),
                      ("trend", "string"), ("accuracy", "double")]:
            df = df.withColumn(c, F.lit(None).cast(tp))
    df = df.withColumn("_failed", F.lit(None).cast("string")) if failed is None else df.join(
        failed, ["symbol", "horizon"], "left")
    error = (F.when(F.col("_eligible").isNull(), F.lit(NO_HISTORY))
             .when(F.col("_latest").isNull(), F.lit(NO_RECENT))
             .when(F.col("price").isNull(), F.coalesce(
                 "_failed", F.when(F.col("horizon") == "1Y", F.lit(NO_1Y)).otherwise(F.lit(NO_HISTORY)))))
    df = df.withColumn("error", error)
    result = df.select("symbol", "horizon", *[
        F.when(F.col("error").isNull(), F.col(c)).alias(c)
        for c in ["current_price", "price", "prob", "trend", "accuracy"]], "error")
    out = out or run_path(spark, "forecasts")
    write_documents(result, out)
    return spark.read.schema(result.schema).json(out)


def forecast_screener(spark: SparkSession, root: str, as_of=AS_OF, n: int = 10,
                      store: str | None = None, now=None) -> DataFrame:
    """Among the ``n`` most active stocks, the best expected 30-day and 1-year returns.

    Forecasts are computed for the ``n`` board tickers only (a broadcast
    semi-join of at most n rows), not for the whole universe.
    """
    from .feeds import most_active_board
    board = (most_active_board(spark, root).where(F.col("rank") <= n)
             .select(F.col("ticker").alias("symbol"), F.col("rank").alias("board_rank"),
                     F.col("price").alias("board_price")))
    fcs = forecast_symbols(spark, root, as_of, store=store, now=now,
                           symbols=board.select("symbol"))
    ok = fcs.where(F.col("error").isNull())
    both = ok.groupBy("symbol").agg(F.countDistinct("horizon").alias("_h")).where(
        F.col("_h") == len(ft.HORIZONS)).select("symbol")
    cands = ok.join(both, "symbol", "left_semi").join(F.broadcast(board), "symbol")
    cands = cands.withColumn(
        "ret", F.try_divide(F.col("price") - F.col("board_price"), "board_price") * F.lit(100.0)
    ).where("ret is not null")
    best = cands.groupBy("horizon").agg(
        F.max_by(F.struct("symbol", "ret", "prob"),
                 F.struct(F.col("ret"), -F.col("board_rank"))).alias("b"))
    return best.select("horizon", F.col("b.symbol").alias("ticker"), F.col("b.ret").alias("ret"),
                       F.col("b.prob").alias("prob"))


# -------------------------------------------------------------- model log ----

def model_accuracy_history(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward accuracy of all logged model versions, with the change between versions."""
    return fc.accuracy_history(Tables(spark, root).model_runs)


def refresh_models(spark: SparkSession, root: str, as_of=AS_OF, now="2027-01-09T00:00:00",
                   store: str | None = None) -> DataFrame:
    """The scheduled refresh: reuse models trained within 24 hours, retrain the others.

    New models and their versions are added to ``store`` in one step; its index continues the landed
    log ``model_runs``. A second run at the same time with the same store trains nothing. Symbols
    whose training fails keep their error in the store and are due again next time.
    """
    models, now = ModelStore(spark, store or run_path(spark, "models")), as_timestamp(now)
    runs = Tables(spark, root).model_runs
    index = models.index()
    if index is not None:
        runs = runs.unionByName(index.where("kind = 'return'").select(
            "symbol", "horizon", F.col("version").cast("bigint"), "trained_at", "accuracy"))
    reused = settled(fc.reusable_runs(runs, now))
    inputs = Inputs(spark, root, as_of).stored()
    due = inputs.eligible().select("symbol").join(reused, "symbol", "left_anti")
    rows, feats = inputs.training(due)
    logged = runs.select("symbol", "horizon", "version", F.explode(F.array(
        F.lit("return"), F.lit("direction"))).alias("kind"))
    trained = models.append(fc.next_versions(fc.fit_models(rows, feats), logged, now)).where(
        "kind = 'return'").select("symbol", "horizon", F.lit("trained").alias("action"),
                                  F.col("version").cast("bigint"), "trained_at", "accuracy")
    return reused.select("symbol", "horizon", F.lit("reused").alias("action"), "version", "trained_at",
                         "accuracy").unionByName(trained)


BACKTEST_DATES = ("2025-12-31", "2026-03-31", "2026-06-30", "2026-09-30")


def forecast_backtest(spark: SparkSession, root: str, dates=BACKTEST_DATES) -> DataFrame:
    """Forecasts as they would have been made on past dates, beside the price that followed.

    Only models whose outcome is known by now are fitted.
    """
    ahead = F.array(*[
        F.struct(F.lit(h).alias("horizon"), lead("close", spec["rows"]).alias("later"))
        for h, spec in ft.HORIZONS.items()])
    outcomes = clean_bars(spark, root).select(
        "symbol", F.col("date").alias("price_date"), F.col("close").alias("then"),
        ahead.alias("ahead")).select("symbol", "price_date", "then", F.inline("ahead")).where(
        "later is not null")
    out = None
    for as_of in dates:
        inputs = Inputs(spark, root, as_of)
        latest = settled(inputs.latest())
        known = latest.select("symbol", "price_date").join(outcomes, ["symbol", "price_date"])
        rows, feats = inputs.training(latest)
        models = fc.fit_models(rows.join(known, ["symbol", "horizon"], "left_semi"), feats,
                               ("return", "direction")).where(F.col("kind") != fc.FAILED)
        stored = models.withColumns({"version": F.lit(1), "trained_at": ts_lit(as_of)})
        part = fc.score(latest, stored, "price_date").join(
            outcomes, ["symbol", "horizon", "price_date"]).select(
            F.lit(as_of).cast("date").alias("as_of"), "symbol", "horizon", "price_date",
            "current_price", "price", "prob", "trend", r2("later").alias("actual_price"),
            ((F.col("trend") == "UP") == (F.col("later") > F.col("then"))).alias("hit"))
        out = part if out is None else out.unionByName(part)
    return out


def fit_pooled_models(spark: SparkSession, root: str, horizon: str = "30D", as_of=AS_OF,
                      max_iter: int = 200, max_depth: int = 3, step_size: float = 0.05,
                      subsampling_rate: float = 0.8, seed: int = 42):
    """One pooled model per kind over every eligible symbol's rows, with Spark MLlib.

    The per-symbol models treat each symbol alone; this option trains a single
    return regressor and a single direction classifier on the pooled training
    rows of one horizon (distributed tree learning). Returns
    ``(regressor, classifier, metrics)`` where metrics has the training MSE and
    accuracy.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rows, feats = Inputs(spark, root, as_of).training()
    data = VectorAssembler(inputCols=feats, outputCol="x").transform(
        rows.where(F.col("horizon") == horizon).select(
            *[F.col(c).cast("double") for c in feats], "target_return",
            F.col("target_up").cast("double").alias("target_up")))
    common = {"featuresCol": "x", "maxIter": max_iter, "maxDepth": max_depth,
              "stepSize": step_size, "subsamplingRate": subsampling_rate, "seed": seed}
    reg = GBTRegressor(labelCol="target_return", **common).fit(data)
    clf = GBTClassifier(labelCol="target_up", **common).fit(data)
    scored = clf.transform(reg.transform(data).withColumnRenamed("prediction", "pred_return"))
    metrics = scored.agg(
        F.lit(horizon).alias("horizon"), F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("pred_return") - F.col("target_return")) ** 2).alias("train_mse"),
        F.avg((F.col("prediction") == F.col("target_up")).cast("double")).alias("train_accuracy"))
    return reg, clf, metrics
