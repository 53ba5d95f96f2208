"""Toxicity: held-out accuracy, odd rows, and learning only from the rows given."""

import random

from pyspark.sql import functions as F

from marketlens.llm import jobs, toxicity


def invented(seed, rows):
    """Made-up texts; the toxic ones say 'you fool' somewhere, clean ones may say either word."""
    rng = random.Random(seed)
    out = []
    for key in range(rows):
        text = [rng.choice("ab cd ef gh ij kl mn op qr st".split()) for _ in range(rng.randint(3, 60))]
        label = key % 4 == 0
        text.insert(rng.randint(0, len(text)), "You fool" if label else rng.choice(["you", "fool"]))
        out.append((key, " ".join(text), int(label)))
    return out


def test_learns_word_pairs(spark):
    schema = "doc_id long, text string, label int"
    model = toxicity.train(spark.createDataFrame(invented(1, 1200), schema))
    scored = toxicity.score(spark.createDataFrame(invented(2, 400), schema), model)
    right = scored.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count()
    assert right >= 0.95 * 400


def test_odd_rows(spark):
    schema = "doc_id long, text string, label int, SCORE string"
    rows = [(1, None, 1, "x"), (1, None, 1, "x"), (None, "", 0, None), (3, "a " * 100_000, None, "y")]
    docs = spark.createDataFrame(rows, schema)
    scored = toxicity.score(docs, toxicity.train(docs))
    assert scored.columns == ["doc_id", "text", "label", "score"]
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 4
    empty = docs.limit(0)
    assert toxicity.train(empty) == {}
    assert toxicity.score(empty, {}).count() == 0
    assert {r.score for r in toxicity.score(docs, {}).collect()} == {0.5}


def test_corpus_scores(spark, sf001):
    scores = jobs.toxicity_scores(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert scores.count() == documents.count()
    assert scores.where(F.col("predicted") != (F.col("score") >= 0.7).cast("int")).count() == 0
