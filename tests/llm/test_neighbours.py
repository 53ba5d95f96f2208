"""Nearest neighbours: recall against brute force, order, odd vectors."""

import numpy as np

from marketlens.llm import jobs
from marketlens.llm.neighbours import search

SCHEMA = "vec_id long, embedding array<double>"


def test_recall_on_the_corpus(spark, sf001):
    rows = [r for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding]
    keys = np.array([r.vec_id for r in rows])
    units = np.array([r.embedding for r in rows], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {}
    for row in jobs.nearest_vectors(spark, sf001).collect():
        found.setdefault(row.query_id, {})[row.rank] = row
    hits = 0
    for i in np.flatnonzero(keys % 50 == 0):
        cosines = units @ units[i]
        cosines[i] = -2
        best = found[keys[i]]
        assert sorted(best) == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in best.values()} & set(keys[np.lexsort((keys, -cosines))[:5]]))
        for row in best.values():
            assert abs(row.score - cosines[keys == row.vec_id][0]) < 1e-12
    assert hits >= 0.9 * 5 * len(found)


def test_many_copies_of_one_vector(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 16))
    copies = rng.permutation(3000)[:1000]
    vectors[copies] = vectors[copies[0]]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = rng.permutation(3000).tolist()
    rows = spark.createDataFrame([(i, vectors[i].tolist()) for i in order], SCHEMA).coalesce(1)
    asked = sorted(copies.tolist())[:3] + sorted(copies.tolist())[-2:]
    found = search(rows, rows.where(rows.vec_id.isin(asked)), 5).collect()
    for query in asked:
        best = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert [key for _, key in best] == [k for k in sorted(copies.tolist()) if k != query][:5]
    beside = units[copies[0]] + 0.5 * units[np.setdiff1d(np.arange(3000), copies)[0]]
    query = spark.createDataFrame([(9999, beside.tolist())], SCHEMA)
    best = sorted((r["rank"], r.vec_id) for r in search(rows, query, 5).collect())
    assert [key for _, key in best] == sorted(copies.tolist())[:5]


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, None), (4, [0.0, 0.0]),
            (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [0.0, 1e-200]),
            (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = search(vectors, vectors.where("vec_id in (0, 3, 4, 5)"), 5).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 9, 0.0)]
    empty = vectors.limit(0)
    assert search(empty, empty).count() == 0
    assert search(vectors, empty).count() == 0
