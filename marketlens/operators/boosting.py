"""Gradient-boosted regression trees in NumPy, for several small groups of rows at a time.

Friedman's gradient boosting ("Greedy Function Approximation", 2001) with
row subsampling ("Stochastic Gradient Boosting", 2002): squared loss for
returns, log loss with Newton leaf values for up/down labels. Trees are
grown level by level to a fixed depth with splits chosen by Friedman's MSE
improvement. Each feature is binned once per fit at midpoints between
neighbouring distinct values, taken at 127 evenly spaced ranks of them, so a
level's split search is one weighted histogram over its rows. Models fitted
together grow their trees side by side, each on its own rows: an array
operation costs more to start than to run on one group's few hundred rows.

A fitted model is stored as flat arrays: tree t's node i sits at
t * nodes_per_tree + i; node 0 is the root, children of node i are
2i + 1 and 2i + 2; feature -1 marks a leaf.
"""

from __future__ import annotations

import functools

import numpy as np


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


CUTS = 127


def _bin_edges(x: np.ndarray, cuts: int = CUTS) -> np.ndarray:
    """Candidate thresholds of one feature: midpoints between neighbouring distinct values,
    at ``cuts`` evenly spaced ranks."""
    u = np.unique(x[~np.isnan(x)])
    at = np.unique(np.arange(cuts) * max(len(u) - 1, 0) // cuts)[:max(len(u) - 1, 0)]
    return 0.5 * (u[at + 1] + u[at]) if len(u) > 1 else u[:0]


class Binned:
    """Features mapped once to bin numbers; bin b holds values between edges b-1 and b."""

    def __init__(self, X):
        X = np.asarray(X, dtype=np.float64)
        self.n, self.f = X.shape
        self.edges = [_bin_edges(X[:, j]) for j in range(self.f)]
        self.width = max(len(e) for e in self.edges) + 1
        self.bins = np.empty(X.shape, dtype=np.int64)
        for j in range(self.f):
            self.bins[:, j] = np.searchsorted(self.edges[j], X[:, j], side="left")


@functools.lru_cache(maxsize=64)
def _bags(n: int, size: int, n_trees: int, seed: int) -> np.ndarray:
    """Which rows each tree is grown on; the same for all groups of ``n`` rows."""
    rng = np.random.RandomState(seed)
    drawn = np.zeros((n_trees, n), dtype=bool)
    for rows in drawn:
        rows[rng.choice(n, size, replace=False)] = True
    return drawn


class _Forest:
    """Trees of several models, grown together one level at a time.

    Rows of the models take turns, so that neighbouring rows add to different sums. The sums of a
    level are laid out as feature, node, bin; a node's number is ``models`` times its number within
    its tree's level plus its model.

    Residuals are summed as whole numbers that also count the rows (``pack``). Such sums are exact
    in any order, so of two sibling nodes only the smaller one is summed and the other is its
    parent less that. A level's nodes are therefore numbered with the smaller siblings first;
    ``heap`` has their places in the tree. Where rounding leaves more than one best split,
    ``exact_splits`` decides on the residuals themselves.
    """

    def __init__(self, data: list[Binned], n_trees: int, depth: int):
        self.data, self.depth, self.f, self.models = data, depth, data[0].f, len(data)
        self.width = max(d.width for d in data)
        sizes = np.array([d.n for d in data])
        self.n, self.most = int(sizes.sum()), int(sizes.max())
        model = np.repeat(np.arange(self.models), sizes)
        self.order = np.argsort(np.concatenate([np.arange(n) for n in sizes]), kind="stable")
        self.model = model[self.order]
        self.rows = np.split(np.argsort(self.model, kind="stable"), np.cumsum(sizes)[:-1])
        bins = np.concatenate([d.bins for d in data])[self.order]
        self.keys = np.ascontiguousarray((bins + self.model[:, None] * self.width).T)
        self.bins = bins.astype(np.int16).ravel()
        self.cells = np.arange(self.n, dtype=np.int64) * self.f
        self.nodes = 2 ** (depth + 1) - 1
        shape = (self.models, n_trees, self.nodes)
        self.feature = np.full(shape, -1, dtype=np.int32)
        self.threshold, self.value = np.zeros(shape), np.zeros(shape)
        self.edges = np.full((self.models, self.f, self.width), np.nan)
        for i, d in enumerate(data):
            for j, e in enumerate(d.edges):
                self.edges[i, j, :len(e)] = e
        self.sums = [np.empty((self.f, 2 ** level * self.models, self.width)) for level in range(depth)]
        self.scratch = np.ones((6, *self.sums[-1][0].shape))
        self.one = 2.0 ** (52 - self.most.bit_length())

    def pack(self, r):
        """Each residual as a whole number plus ``one``; no sum over a model's rows reaches 2**53."""
        size = np.bincount(self.model, weights=np.abs(r), minlength=self.models)
        fits = (size > 1e-200) & (size < 1e200)
        scale = np.where(fits, max(0.5 * self.one - self.most, 0.0) / np.where(fits, size, 1.0), 0.0)
        if not fits.all():
            r = np.where(fits.take(self.model), r, 0.0)
        packed = r * scale.take(self.model)
        return np.add(np.rint(packed, out=packed), self.one, out=packed)

    def add_up(self, level: int, weights, rows=None, start=None):
        """Packed running sums over the bins of all nodes of a level, and the best gain of each
        feature in each node. One feature at a time, so that its numbers stay in the cache.

        ``weights`` are those of all rows at first; then those of ``rows``, which are in the smaller
        siblings, with the place where the sums of their node ``start``.
        """
        count = self.sums[level].shape[1]
        small = count // 2 if level else count
        tops, node = np.empty((self.f, count)), np.arange(count)
        counts, sides, gain, units, sizes, ones = self.scratch[:, :count]
        for j, (keys, sums) in enumerate(zip(self.keys, self.sums[level])):
            if level:
                keys = keys.take(rows)
                keys += start
            part = np.bincount(keys, weights=weights, minlength=small * self.width)
            np.add.accumulate(part.reshape(small, self.width), axis=1, out=sums[:small])
            if level:
                np.subtract(self.sums[level - 1][j], sums[:small], out=sums[small:])
            if j == 0:
                sizes[...], units[...] = self.totals(sums[:, -1:])
            np.rint(np.multiply(sums, 1.0 / self.one, out=counts), out=counts)
            np.subtract(sums, np.multiply(counts, units, out=gain), out=gain)
            np.multiply(gain, gain, out=gain)
            np.multiply(np.subtract(sizes, counts, out=sides), counts, out=sides)
            np.divide(gain, np.maximum(sides, ones, out=sides), out=gain)
            tops[j] = gain[node, gain.argmax(axis=1)]
        return tops

    def totals(self, sums):
        """Row counts of nodes from their packed sums, and what a row adds to these on average."""
        m = np.rint(sums / self.one)
        return m, self.one + (sums - m * self.one) / np.maximum(m, 1.0)

    def likely_splits(self, sums, tops):
        """Best place per node from packed running sums, whether the node can be split, and for nodes
        where the place is not certain, the features that may have it."""
        f, count, w = sums.shape
        m, unit = self.totals(sums[0, :, -1])
        best = np.sqrt(tops.max(axis=0))
        doubt = self.most + 4.0        # the most by which rounding moves a sum
        least = best - 2 * doubt / np.sqrt(np.maximum(m - 1.0, 1.0))
        split = m > 1
        clear = split & (best > 4 * doubt) & (least > 0)
        least = np.where(clear, least ** 2 * (1 - 1e-12), np.inf)
        node, j = np.nonzero((tops >= least).T)
        s = sums[j, node]
        counts = np.rint(s / self.one)
        gain = (s - counts * unit[node, None]) ** 2 / np.maximum(counts * (m[node, None] - counts), 1.0)
        near = gain >= least[node, None]
        low, high = near.argmax(axis=1), w - 1 - near[:, ::-1].argmax(axis=1)
        # Empty bins after the best place give the same split; the first of them counts.
        pair = np.arange(len(node))
        alike = counts[pair, low] == counts[pair, high]
        asked = np.zeros((count, f), dtype=bool)
        asked[node, j] = True
        asked[~clear] = True
        sure = clear & (np.bincount(node, minlength=count) == 1)
        sure[node[~alike]] = False
        asked[sure | ~split] = False
        place = np.zeros(count, dtype=np.int64)
        place[node] = j * w + low
        return place, split, asked

    def exact_splits(self, r, rows, node, asked):
        """Place of the greatest gain among the features ``asked`` per node, and whether it is one.

        ``rows`` are sorted by ``node``. Gain is Friedman's MSE improvement nL nR / n (meanL - meanR)^2.
        """
        nodes = np.flatnonzero(asked.any(axis=1))
        asked = asked[nodes]
        asked[:, 0] = True             # its bins give the node's total
        owner, j = np.nonzero(asked)
        starts = np.searchsorted(node, nodes)
        sizes = (np.searchsorted(node, nodes, side="right") - starts)[owner]
        ends = np.cumsum(sizes)
        pair = np.repeat(np.arange(len(owner)), sizes)
        at = rows.take(np.arange(ends[-1]) + (starts[owner] - ends + sizes).take(pair))
        key = pair * self.width + self.bins.take(at * self.f + j.take(pair))
        shape = (len(owner), self.width)
        sums = np.bincount(key, weights=r.take(at), minlength=shape[0] * shape[1]).reshape(shape)
        cc = np.cumsum(np.bincount(key, minlength=sums.size).reshape(shape), axis=1).astype(np.float64)
        cs, heads = np.cumsum(sums, axis=1), np.flatnonzero(j == 0)
        total = np.array([sums[i, :self.data[m].width].sum() for i, m in zip(
            heads.tolist(), (nodes % self.models).tolist())])[owner][:, None]
        m = cc[:, -1:]
        n_right = m - cc
        with np.errstate(divide="ignore", invalid="ignore"):
            diff = cs / cc - (total - cs) / n_right
            gain = cc * n_right / m * diff * diff
        gain = np.where((cc > 0) & (n_right > 0) & ~np.isnan(gain), gain, -np.inf)
        b = np.argmax(gain, axis=1)
        gain = gain[np.arange(len(b)), b]
        best = np.maximum.reduceat(gain, heads)
        winners = np.flatnonzero(gain == best[owner])
        winners = winners[np.searchsorted(owner[winners], np.arange(len(nodes)))]
        return nodes, j[winners] * self.width + b[winners], np.isfinite(best) & (best > 0)

    def grow(self, t: int, r, hess, bag):
        """Grow tree ``t`` of every model on the rows of ``bag``, or on all; returns every row's leaf value."""
        packed, models = self.pack(r), self.models
        node = self.model              # number of the row's node within the level, over all models
        heap, owner = np.zeros(models, dtype=np.int64), np.arange(models)
        tops = self.add_up(0, packed if bag is None else packed * bag)
        for level in range(self.depth):
            sums, count = self.sums[level], models * 2 ** level
            place, split, asked = self.likely_splits(sums, tops)
            unsure = asked.any(axis=1)
            if unsure.any():
                rows = unsure.take(node)
                rows = np.flatnonzero(rows if bag is None else rows & bag)
                of = node.take(rows)
                order = np.argsort(of, kind="stable")
                nodes, best, found = self.exact_splits(r, rows.take(order), of.take(order), asked)
                place[nodes], split[nodes] = best, found
            j, b = np.divmod(place, self.width)
            at = np.flatnonzero(split)
            self.feature[owner[at], t, heap[at]] = j[at]
            self.threshold[owner[at], t, heap[at]] = self.edges[owner[at], j[at], b[at]]
            # Rows of a node without a split all go left, so they stay together to the last level.
            b = np.where(split, b, self.width)
            right = self.bins.take(self.cells + j.take(node)) > b.take(node)
            left_heap, right_heap = np.where(split, 2 * heap + 1, heap), 2 * heap + 2
            if level + 1 == self.depth:
                break
            # Whether the right one of two siblings is the smaller one.
            side = ~split | (2 * sums[j, np.arange(count), b % self.width] > sums[0, :, -1])
            small = right == side.take(node)
            rows = np.flatnonzero(small if bag is None else small & bag)
            start = np.arange(count) // models * (models * self.width)
            tops = self.add_up(level + 1, packed.take(rows), rows, start.take(node.take(rows)))
            node = node + count * ~small
            heap = np.concatenate([np.where(side, right_heap, left_heap), np.where(side, left_heap, right_heap)])
            owner = np.concatenate([owner, owner])
        first = owner * self.nodes
        leaf = np.concatenate([left_heap + first, right_heap + first]).take(node + count * right)
        size = models * self.nodes
        num = np.bincount(leaf, weights=r if bag is None else r * bag, minlength=size)
        den = np.bincount(leaf, weights=hess if bag is None else hess * bag, minlength=size)
        values = np.divide(num, den, out=np.zeros(size), where=den > 0)
        self.value[:, t] = values.reshape(models, self.nodes)
        return values.take(leaf)


def fit_many(problems, n_trees=200, depth=3, learning_rate=0.05, subsample=0.8, seed=42):
    """Fit one model for each (``Binned`` rows, targets, loss); the models do not affect each other.

    Returns model dicts in the same order. ``fitted`` is the model's raw score of its own rows.
    """
    forest = _Forest([data for data, _, _ in problems], n_trees, depth)
    y = np.concatenate([np.asarray(target, dtype=np.float64) for _, target, _ in problems])[forest.order]
    init = []
    for _, target, loss in problems:
        mean = float(np.mean(target, dtype=np.float64))
        p = float(np.clip(mean, 1e-12, 1 - 1e-12))
        init.append(float(np.log(p / (1 - p))) if loss == "log" else mean)
    newton = np.flatnonzero(np.array([loss == "log" for _, _, loss in problems])[forest.model])
    raw, hess = np.array(init)[forest.model], np.ones(forest.n)
    bags = None
    if subsample < 1:
        bags = np.empty((n_trees, forest.n), dtype=bool)
        for data, rows in zip(forest.data, forest.rows):
            bags[:, rows] = _bags(data.n, max(1, int(round(subsample * data.n))), n_trees, seed)
    for t in range(n_trees):
        expected = raw
        if len(newton):
            prob = _sigmoid(raw[newton])
            expected = raw.copy()
            expected[newton], hess[newton] = prob, prob * (1 - prob)
        raw += learning_rate * forest.grow(t, y - expected, hess, None if bags is None else bags[t])
    return [{"base": init[i], "learning_rate": float(learning_rate), "nodes": forest.nodes,
             "n_trees": n_trees, "feature": forest.feature[i].ravel(),
             "threshold": forest.threshold[i].ravel(), "value": forest.value[i].ravel(),
             "loss": loss, "fitted": raw[rows]}
            for i, ((_, _, loss), rows) in enumerate(zip(problems, forest.rows))]


def fit(X, y, loss="squared", **params):
    """Fit a boosted model on rows X (n x f) and targets y; returns a model dict."""
    return fit_many([(Binned(X), y, loss)], **params)[0]


def constant(value: float, loss: str = "log"):
    """A model that always predicts ``value`` (a probability for log loss)."""
    if loss == "log":
        base = float("inf") if value >= 1 else (float("-inf") if value <= 0 else
                                                 float(np.log(value / (1 - value))))
    else:
        base = float(value)
    empty_i = np.zeros(0, dtype=np.int32)
    empty_d = np.zeros(0, dtype=np.float64)
    return {"base": base, "learning_rate": 0.0, "nodes": 0, "n_trees": 0, "feature": empty_i,
            "threshold": empty_d, "value": empty_d, "loss": loss}


ROWS_AT_ONCE = 256  # rows that go down all trees of a model together


def raw_predict(model, X):
    """Sum of the base score and every tree's leaf value, per row of X."""
    X = np.asarray(X, dtype=np.float64)
    out = np.full(X.shape[0], model["base"], dtype=np.float64)
    nodes, feature = model["nodes"], np.asarray(model["feature"])
    threshold, value = np.asarray(model["threshold"]), np.asarray(model["value"])
    roots = (np.arange(model["n_trees"]) * nodes)[:, None]
    for start in range(0, len(X) if model["n_trees"] else 0, ROWS_AT_ONCE):
        x = X[start:start + ROWS_AT_ONCE]
        cells = np.arange(len(x)) * X.shape[1]
        node = np.zeros((model["n_trees"], len(x)), dtype=np.int64)
        while True:
            f = feature.take(roots + node)
            inner = f >= 0
            if not inner.any():
                break
            right = ~(x.ravel().take(cells + np.maximum(f, 0)) <= threshold.take(roots + node))
            node = np.where(inner, 2 * node + 1 + right, node)
        for leaf in model["learning_rate"] * value.take(roots + node):
            out[start:start + ROWS_AT_ONCE] += leaf
    return out


def predict(model, X):
    """Predicted value (squared loss) or up probability (log loss)."""
    raw = raw_predict(model, X)
    return _sigmoid(raw) if model["loss"] == "log" else raw


def fitted(model, n: int):
    """What ``predict`` gives for the ``n`` rows that the model was fitted on."""
    raw = model.get("fitted", np.full(n, model["base"]))
    return _sigmoid(raw) if model["loss"] == "log" else raw


def predict_each(X, base, rate, feature, threshold, value, nodes: int):
    """Sum of base score and leaf values of row i of ``X`` under model i, all models at once.

    ``feature``, ``threshold`` and ``value`` hold one model per row, their trees one after
    another with ``nodes`` nodes each.
    """
    shape = (len(X), -1, nodes)
    feature, threshold, value = (a.reshape(shape) for a in (feature, threshold, value))
    at = np.zeros((*feature.shape[:2], 1), dtype=np.int64)
    while True:
        f = np.take_along_axis(feature, at, axis=2)
        inner = f >= 0
        if not inner.any():
            break
        x = np.take_along_axis(X[:, None, :], np.maximum(f, 0), axis=2)
        right = ~(x <= np.take_along_axis(threshold, at, axis=2))
        at = np.where(inner, 2 * at + 1 + right, at)
    return base + rate * np.take_along_axis(value, at, axis=2).sum(axis=(1, 2))
