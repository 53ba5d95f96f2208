"""Per-symbol forecast models: fitting, walk-forward accuracy, storage and scoring.

Training runs as one pandas pass over the rows sorted by (symbol, horizon): a
group is one symbol's labelled history for one horizon (bounded by the
calendar). The final return and direction models and the walk-forward fold
models of some dozen groups are fitted side by side, so no row is copied per
fold through a shuffle.
Models come back as rows of flat node arrays and are appended to a model
table; scoring joins each symbol's newest feature row to its newest models
and evaluates the trees in a pandas pass over the joined rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import r2
from . import boosting
from .features import HORIZONS, MIN_FOLD, SINGLE_SPLIT

# Final models and fold models, as configured for the forecasts.
FINAL = {"n_trees": 200, "depth": 3, "learning_rate": 0.05, "subsample": 0.8, "seed": 42}
FOLD = {"n_trees": 100, "depth": 3, "learning_rate": 0.05, "subsample": 1.0, "seed": 42}
MIN_FOLD_TRAIN, MIN_FOLD_TEST = 50, 10
MODEL_LIFETIME_HOURS = 24

MODEL_FIELDS = [
    ("symbol", T.StringType()), ("horizon", T.StringType()), ("kind", T.StringType()),
    ("n_rows", T.LongType()), ("n_trees", T.IntegerType()), ("features", T.ArrayType(T.StringType())),
    ("single_class", T.BooleanType()), ("up_share", T.DoubleType()),
    ("train_metric", T.DoubleType()), ("n_folds", T.IntegerType()), ("accuracy", T.DoubleType()),
    ("base", T.DoubleType()), ("learning_rate", T.DoubleType()), ("nodes_per_tree", T.IntegerType()),
    ("node_feature", T.ArrayType(T.IntegerType())), ("node_threshold", T.ArrayType(T.DoubleType())),
    ("node_value", T.ArrayType(T.DoubleType())), ("error", T.StringType()),
]
FAILED = "failed"  # kind of the row that stands for a group whose models could not be fitted
MODEL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MODEL_FIELDS])
STORE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in MODEL_FIELDS[:3]]
    + [T.StructField("version", T.IntegerType()), T.StructField("trained_at", T.TimestampType())]
    + [T.StructField(n, t) for n, t in MODEL_FIELDS[3:]])


def _folds(n: int, k: int, embargo: int = 0):
    """(train_end, test_start, test_end): k expanding folds of size n div (k+1), or one 75% split.

    Folds have no gap by default, so the last training labels look into the
    test period; ``embargo`` drops that many training rows before each test.
    """
    f = n // (k + 1)
    if f >= MIN_FOLD:
        return [(max(0, i * f - embargo), i * f, (i + 1) * f) for i in range(1, k + 1)], True
    cut = int(np.floor(n * SINGLE_SPLIT))
    return [(max(0, cut - embargo), cut, n)], False


ROWS_AT_ONCE = 40_000  # training rows, about, of the models that are fitted side by side
LEAST_ROWS = 400       # what a smaller model counts as: its sums take as much memory as another's


def _fit_all(problems, params):
    """Models of (binned rows, targets, loss), in order; a single class gives a constant."""
    single = [loss == "log" and bool(np.all(y == y[0])) for _, y, loss in problems]
    models = [boosting.constant(float(y[0]), "log") if one else None
              for one, (_, y, _) in zip(single, problems)]
    waiting = np.flatnonzero(~np.array(single, dtype=bool))
    ends = np.cumsum([max(problems[i][0].n, LEAST_ROWS) for i in waiting])
    parts = max(1, round(ends[-1] / ROWS_AT_ONCE)) if len(waiting) else 0
    cuts = np.searchsorted(ends, np.arange(1, parts) * (ends[-1] / parts)) if parts else []
    for part in np.split(waiting, cuts):      # of about equal size: few models together take longer each
        if len(part):
            for at, model in zip(part, boosting.fit_many([problems[i] for i in part], **params)):
                models[at] = model
    return models


def _direction_model(X, y, params):
    """The up or down model of one group, and whether it is a constant."""
    model, = _fit_all([(boosting.Binned(X), y, "log")], params)
    return model, model["n_trees"] == 0


def walk_forward_accuracies(groups, params=None, embargo: int = 0):
    """(mean out-of-sample direction accuracy, scored folds) of each (X, y, folds); 0.5 when none."""
    owners, tests, problems = [], [], []
    for i, (X, y, k) in enumerate(groups):
        folds, multi = _folds(len(y), k, embargo)
        for train_end, test_start, test_end in folds:
            if multi and (train_end < MIN_FOLD_TRAIN or test_end - test_start < MIN_FOLD_TEST):
                continue
            if train_end < 1 or test_end <= test_start:
                continue
            owners.append(i)
            tests.append((X[test_start:test_end], y[test_start:test_end]))
            problems.append((boosting.Binned(X[:train_end]), y[:train_end], "log"))
    scores: list[list[float]] = [[] for _ in groups]
    for i, (X, y), model in zip(owners, tests, _fit_all(problems, params or FOLD)):
        scores[i].append(float(np.mean((boosting.predict(model, X) > 0.5) == (y > 0.5))))
    return [(float(np.mean(s)) if s else 0.5, len(s)) for s in scores]


def _row(key, kind, n, feats, model, **extra):
    return {"symbol": key[0], "horizon": key[1], "kind": kind, "n_rows": n,
            "n_trees": int(model["n_trees"]), "features": list(feats),
            "base": float(model["base"]), "learning_rate": float(model["learning_rate"]),
            "nodes_per_tree": int(model["nodes"]),
            "node_feature": model["feature"].astype(np.int32).tolist(),
            "node_threshold": model["threshold"].astype(np.float64).tolist(),
            "node_value": model["value"].astype(np.float64).tolist(), "error": None, **extra}


def _whole_groups(frames):
    """The (symbol, horizon) groups of sorted rows, as lists with enough rows to be fitted together."""
    pending, done, rows = [], [], 0
    for pdf in frames:
        if pdf.empty:
            continue
        key = pdf[["symbol", "horizon"]].to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(pdf)]
        for start, end in zip(cuts, cuts[1:]):
            if pending and pending[0][0] != tuple(key[start]):
                done.append((pending[0][0], pd.concat([part for _, part in pending])))
                rows += len(done[-1][1])
                pending = []
                if rows >= ROWS_AT_ONCE // 2:
                    yield done
                    done, rows = [], 0
            pending.append((tuple(key[start]), pdf.iloc[start:end]))
    if pending:
        yield [*done, (pending[0][0], pd.concat([part for _, part in pending]))]


def training_kernel(features, parts=("return", "direction", "accuracy"), final=None, fold=None,
                    embargo: int = 0):
    """Pandas kernel over training rows sorted by symbol, horizon and row_index."""
    final = dict(FINAL if final is None else final)
    fold_params = dict(FOLD if fold is None else fold)
    names = [f.name for f in MODEL_SCHEMA.fields]

    def fitted(groups):
        """Model rows of several groups."""
        sets = [(key, pdf[list(features)].to_numpy(dtype=np.float64),
                 pdf["target_return"].to_numpy(dtype=np.float64),
                 pdf["target_up"].to_numpy(dtype=np.float64)) for key, pdf in groups]
        scores = [(None, None)] * len(sets)
        if "accuracy" in parts:
            scores = walk_forward_accuracies(
                [(X, y_up, HORIZONS[key[1]]["folds"]) for key, X, _, y_up in sets], fold_params, embargo)
        kinds = [kind for kind in ("return", "direction") if kind in parts]
        problems = []
        for _, X, y_ret, y_up in sets if kinds else []:
            data = boosting.Binned(X)
            problems += [(data, y_ret, "squared") if kind == "return" else (data, y_up, "log")
                         for kind in kinds]
        models = iter(_fit_all(problems, final))
        rows = []
        for (key, X, y_ret, y_up), (acc, n_folds) in zip(sets, scores):
            n = len(X)
            for kind in kinds:
                model = next(models)
                own = boosting.fitted(model, n)
                if kind == "return":
                    extra = {"single_class": None, "up_share": None,
                             "train_metric": float(np.mean((own - y_ret) ** 2))}
                else:
                    extra = {"single_class": model["n_trees"] == 0, "up_share": float(np.mean(y_up)),
                             "train_metric": float(np.mean((own > 0.5) == (y_up > 0.5)))}
                rows.append(_row(key, kind, n, features, model, n_folds=n_folds, accuracy=acc, **extra))
            if not kinds:
                rows.append({"symbol": key[0], "horizon": key[1], "kind": "accuracy", "n_rows": n,
                             "n_trees": 0, "features": list(features), "n_folds": n_folds,
                             "accuracy": acc, "nodes_per_tree": 0, "node_feature": [],
                             "node_threshold": [], "node_value": [], "error": None})
        return rows

    def guarded(groups):
        try:
            return fitted(groups)
        except Exception as e:  # one symbol's failure must not end the training of the others
            if len(groups) > 1:
                half = len(groups) // 2
                return guarded(groups[:half]) + guarded(groups[half:])
            (key, pdf), = groups
            return [dict.fromkeys(names) | {"symbol": key[0], "horizon": key[1], "kind": FAILED,
                                            "n_rows": len(pdf), "error": f"{type(e).__name__}: {e}"}]

    def kernel(frames):
        for groups in _whole_groups(frames):
            yield pd.DataFrame(guarded(groups), columns=names)

    return kernel


def fit_models(training: DataFrame, features, parts=("return", "direction", "accuracy"),
               final=None, fold=None, embargo: int = 0) -> DataFrame:
    """One model row per (symbol, horizon, kind) from the training rows.

    A (symbol, horizon) whose fit fails has one row of kind ``failed`` with its ``error`` instead.
    """
    cols = ["symbol", "horizon", "row_index", *features, "target_return", "target_up"]
    kernel = training_kernel(list(features), parts, final, fold, embargo)
    spark = training.sparkSession
    # Fitting is CPU-bound per group: spread the groups over an explicit number of
    # partitions (several per core, so uneven groups balance out), which adaptive
    # execution keeps instead of coalescing small ones.
    n = max(4 * spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = training.select(*cols).repartition(n, "symbol", "horizon")
    return spread.sortWithinPartitions("symbol", "horizon", "row_index").mapInPandas(
        kernel, MODEL_SCHEMA)


# ----------------------------------------------------------- model table ----

def next_versions(new_models: DataFrame, store: DataFrame | None, trained_at) -> DataFrame:
    """Stamp new model rows with training time and version = 1 + the key's greatest."""
    from ..functions.timefn import ts_lit
    df = new_models.withColumn("trained_at", ts_lit(trained_at))
    keys = ["symbol", "horizon", "kind"]
    if store is None:
        df = df.withColumn("version", F.lit(1))
    else:
        prev = store.groupBy(*keys).agg(F.max("version").alias("_v"))
        df = df.join(prev, keys, "left").withColumn(
            "version", (F.coalesce("_v", F.lit(0)) + 1).cast("int")).drop("_v")
    return df.select(*[f.name for f in STORE_SCHEMA.fields])


def newest_models(store: DataFrame) -> DataFrame:
    """The newest stored version per (symbol, horizon, kind)."""
    keys = ["symbol", "horizon", "kind"]
    others = [c for c in store.columns if c not in keys]
    latest = store.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("_m"))
    return latest.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in others])


def stale_symbols(eligible: DataFrame, store: DataFrame | None, now) -> DataFrame:
    """Eligible symbols whose newest model is missing or at least 24 hours old at ``now``."""
    from ..functions.timefn import ts_lit
    if store is None:
        newest = eligible.select("symbol").withColumn("trained_at", F.lit(None).cast("timestamp"))
    else:
        per = store.groupBy("symbol").agg(F.max("trained_at").alias("trained_at"))
        newest = eligible.select("symbol").join(per, "symbol", "left")
    age_h = (F.unix_micros(ts_lit(now)) - F.unix_micros("trained_at")) / F.lit(3.6e9)
    return newest.select("symbol", "trained_at", age_h.alias("age_hours"),
                         (F.col("trained_at").isNull() | (age_h >= MODEL_LIFETIME_HOURS))
                         .alias("stale"))


def accuracy_history(runs: DataFrame) -> DataFrame:
    """Accuracy of every logged version and its change since the last version that has one."""
    accuracy = F.when(~F.isnan("accuracy"), F.col("accuracy"))
    found = runs.groupBy("symbol", "horizon", "version").agg(
        F.max(F.struct("trained_at", accuracy.alias("accuracy"))).alias("r")).select(
        "symbol", "horizon", "version", "r.*")
    earlier = (Window.partitionBy("symbol", "horizon").orderBy("version")
               .rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("change", F.col("accuracy")
                            - F.last("accuracy", ignorenulls=True).over(earlier))


def reusable_runs(runs: DataFrame, now) -> DataFrame:
    """Newest version per horizon of each symbol's last training, where under 24 hours old."""
    from ..functions.timefn import ts_lit
    last = runs.groupBy("symbol", "trained_at", "horizon").agg(
        F.max(F.struct("version", "accuracy")).alias("r"))
    newest = F.max("trained_at").over(Window.partitionBy("symbol"))
    young = F.col("trained_at") > ts_lit(now) - F.expr(f"interval {MODEL_LIFETIME_HOURS} hours")
    return (last.withColumn("_newest", newest).where((F.col("trained_at") == F.col("_newest")) & young)
            .select("symbol", "horizon", "r.version", "trained_at", "r.accuracy"))


# ---------------------------------------------------------------- scoring ----

MODELS_AT_ONCE = 256  # models whose trees are laid side by side in memory


@F.pandas_udf(T.DoubleType())
def raw_score(x: pd.Series, base: pd.Series, rate: pd.Series, nodes: pd.Series,
              feature: pd.Series, threshold: pd.Series, value: pd.Series) -> pd.Series:
    """Each row's feature vector under the row's own model, before any link function."""
    out = base.to_numpy(dtype=np.float64).copy()
    shapes = pd.DataFrame({"nodes": nodes, "size": feature.str.len(), "x": x.str.len()})
    for (per_tree, size, _), rows in shapes.groupby(["nodes", "size", "x"]).indices.items():
        for start in range(0, len(rows) if size else 0, MODELS_AT_ONCE):
            at = rows[start:start + MODELS_AT_ONCE]
            out[at] = boosting.predict_each(
                np.stack(x.iloc[at]).astype(np.float64), out[at], rate.to_numpy()[at],
                np.stack(feature.iloc[at]), np.stack(threshold.iloc[at]),
                np.stack(value.iloc[at]), int(per_tree))
    return pd.Series(out)


def _raw(kind: str) -> Column:
    """The raw score of the joined row under its model of ``kind``."""
    m = F.col(kind)
    x = F.transform(m["features"], lambda f: F.coalesce(F.col("feature_values")[f],
                                                        F.lit(float("nan"))))
    return raw_score(x, *(m[c] for c in ("base", "learning_rate", "nodes_per_tree",
                                         "node_feature", "node_threshold", "node_value")))


def score(latest: DataFrame, models: DataFrame, *keep: str) -> DataFrame:
    """Forecast per (symbol, horizon) with both model kinds stored and a feature row.

    ``latest`` has symbol, feature_date, current_price and a feature_values
    map; ``models`` is the newest model per key. Columns of ``latest`` named in ``keep`` follow.
    """
    model = F.struct("features", "base", "learning_rate", "nodes_per_tree", "node_feature",
                     "node_threshold", "node_value", "accuracy", "trained_at")
    both = models.groupBy("symbol", "horizon").agg(*[
        F.max_by(model, F.when(F.col("kind") == kind, F.col("version"))).alias(kind)
        for kind in ("return", "direction")]).where("`return` is not null and direction is not null")
    out = both.join(latest, "symbol").select(
        "symbol", "horizon", "feature_date", "current_price", *keep,
        F.col("return.accuracy").alias("accuracy"), F.col("return.trained_at").alias("trained_at"),
        _raw("return").alias("pred_return"),
        (1 / (1 + F.exp(-_raw("direction")))).alias("p_up"))
    return out.select(
        "symbol", "horizon", "feature_date", r2("current_price").alias("current_price"),
        r2(F.col("current_price") * (F.lit(1.0) + F.col("pred_return"))).alias("price"),
        r2(F.col("p_up") * F.lit(100.0)).alias("prob"),
        F.when(F.col("p_up") > 0.5, "UP").otherwise("DOWN").alias("trend"),
        r2(F.col("accuracy") * F.lit(100.0)).alias("accuracy"), "trained_at", *keep)


__all__ = ["fit_models", "next_versions", "newest_models", "stale_symbols", "score",
           "MODEL_SCHEMA", "STORE_SCHEMA"]
