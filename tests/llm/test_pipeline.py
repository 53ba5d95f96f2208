"""The whole pipeline on the corpus tables: each stage's decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_chain(spark, sf001, tmp_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{tmp_dir}/{number}")
        docs = spark.read.parquet(f"{tmp_dir}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = docs.select("doc_id").distinct()
    assert packed.count() == counts[-1]
    assert docs.where("ids is null or length(ids) <> 4 * length").count() == 0


def test_stages_take_odd_rows(spark, sf0001):
    # Made up: nulls, empty and repeated rows, one id with two texts, columns named like those of the stages.
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, "en", "s", 9), (1, long, "en", "s", 9), (2, long + " more", None, None, None),
            (3, "another text", "en", "s", 12), (3, "a third one", "en", "s", 11), (4, None, "en", "s", None),
            (5, "", "en", "s", 0)]
    names = ("score", "removed", "hits", "items", "n_words", "key", "_extra", "print")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.withColumns({name: F.lit(name) for name in names})
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
        kept = stage(spark, kept, sf0001)
        assert kept.dtypes == docs.dtypes, name
    found = kept.collect()
    assert all(r[name] == name for r in found for name in names)
    assert {r.text for r in found} >= {"another text", "a third one"}
    assert sum(long in (r.text or "") for r in found) == 1
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert packed.select("doc_id").distinct().count() == len({r.doc_id for r in found})
