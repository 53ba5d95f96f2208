"""Hard negatives against a plain search of all pairs; clustered, repeated and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import negatives
from marketlens.llm.negatives import cells_by_bound, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, every, positives=5, count=3):
    """The same by comparing every anchor with all rows, in whole numbers."""
    rows = sorted({(k, label, tuple(int(np.floor(256 * x)) for x in v)) for k, v, label in rows
                   if None not in (k, v, label) and v and None not in v and np.isfinite(v).all()})
    keys, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    vectors, out = np.array([r[2] for r in rows]), []
    for key, label, vector in rows:
        if key % every:
            continue
        scores = vectors @ np.array(vector)
        order = np.lexsort((keys, -scores))
        order = order[keys[order] != key]
        for p in order[labels[order] == label][:positives]:
            fit = order[(labels[order] != label) & (100 * scores[order] >= 50 * scores[p])
                        & (100 * scores[order] <= 95 * scores[p])][:count]
            out += [(key, keys[p], i + 1, keys[n], scores[p], scores[n]) for i, n in enumerate(fit)]
    return sorted(tuple(map(int, r)) for r in out)


def found(spark, rows, every, **more):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % every == 0, **more).collect())


def test_corpus(spark, sf0001):
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [tuple(r) for r in vectors.collect()]
    assert sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()) == plain(rows, 10)


def test_clusters_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD", 150)
    monkeypatch.setattr(negatives, "CELL", 20)
    monkeypatch.setattr(negatives, "ASKED", 10)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(12, size=900)] + 0.1 * rng.normal(size=(900, 8))
    vectors[::3] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.tolist(), int(i % 4)) for i, v in enumerate(vectors)]
    assert found(spark, rows, 30) == plain(rows, 30)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.8, 0.4], 2), (2, [0.8, 0.4], 2),
            (3, None, 1), (4, [], 1), (5, [nan, 1.0], 2), (6, [None, 1.0], 2), (7, [inf, 1.0], 2), (8, [0.9, 0.3], None),
            (9, [0.8, 0.4], 3), (10, [-1.0, 0.0], 2), (11, [0.0, 0.0], 1), (20, [0.7, 0.4], 1)]
    assert found(spark, rows, 10) == plain(rows, 10) != []
    assert found(spark, rows[5:10], 1) == []
    large = [(i, [v * 1e6 for v in row[1]], row[2]) for i, row in enumerate(rows[:3] + rows[11:14])]
    assert found(spark, large, 1) == plain(large, 1) != []


def test_cells_come_in_order_of_their_bounds():
    rng = np.random.default_rng(6)
    first, second = rng.normal(size=7), rng.normal(size=5)
    walked = list(cells_by_bound(first, second))
    assert [b for b, _, _ in walked] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in walked}) == 35
