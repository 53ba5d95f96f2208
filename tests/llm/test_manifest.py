"""Merkle manifest against a plain tree of all rows; proofs, altered rows, odd tables."""

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from marketlens.llm import jobs, manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row, more=0):
    values = [row[c] if c != "n_chars" or row[c] is None else row[c] + more for c in COLUMNS]
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and for each leaf its siblings as (digest or None, whether it stands left)."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            proofs[i].append((level[other] if other < len(level) else None, bool(place & 1)))
            at[i] //= 2
        level = [joined(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def plain(rows, altered):
    """What the manifest says of each row, by one tree in memory."""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in sorted(groups[g], key=lambda r: (r["doc_id"], leaf(r)))])
             for g in order}
    root, upper = tree([trees[g][0] for g in order])
    out = []
    for g, above in zip(order, upper, strict=True):
        rows = sorted(groups[g], key=lambda r: (r["doc_id"], leaf(r)))
        for row, below in zip(rows, trees[g][1], strict=True):
            digest = leaf(row, int(altered(row)))
            for sibling, left in below + above:
                digest = joined(digest) if sibling is None else (
                    joined(sibling, digest) if left else joined(digest, sibling))
            proof = joined(*(s for s, _ in below + above if s is not None))
            out.append((row["doc_id"], leaf(row), trees[g][0], root, proof, digest, digest == root))
    return sorted(out)


def seventh(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0


def test_corpus_equals_plain_tree(spark, sf0001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    # Made up: a copy in which the count of a seventh of the rows was altered.
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn(
        "held", F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = sorted(tuple(r) for r in jobs.document_manifest(docs, {"n_chars": "held"}).collect())
    assert found == plain(rows, seventh)
    assert {r[6] for r in found} == {True, False}


def test_many_superblocks(spark):
    docs = spark.range(75).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.expr("if(id < 70, 'a', 'b')").alias("lang"),
        F.lit("s").alias("source"), F.lit(1).alias("n_chars"))
    found = manifest.manifest(docs, COLUMNS, "doc_id", "lang", bits=2).collect()
    expected = plain([r.asDict() for r in docs.collect()], lambda r: False)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, joined(*r.siblings)) for r in found) == [
        r[:5] for r in expected]
    assert all(r.folded_root == r.root for r in found)


def test_odd_rows(spark):
    rows = [(1, "a", None, "s", 1), (1, "a", None, "s", 1), (2, None, "", None, None), (3, "", "de", "é", 0),
            (4, "b", "-", "s", 1), (5, "c", "Ä", "s", 1), (5, "d", "Ä", "s", 1), (9, "e", "de", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("siblings", F.lit(1)).withColumn("place", F.lit("x"))
    found = manifest.manifest(docs, COLUMNS, "doc_id", "lang").collect()
    expected = plain([r.asDict() for r in docs.collect()], lambda r: False)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root) for r in found) == [r[:4] for r in expected]
    for r in found:
        assert manifest.fold(r.leaf, r.siblings, r.sides) == r.folded_root == r.root
    assert manifest.manifest(docs.limit(0), COLUMNS, "doc_id", "lang").count() == 0
    alone = manifest.manifest(docs.where("doc_id = 9"), COLUMNS, "doc_id", "lang").first()
    assert (alone.siblings, alone.sides) == ([], "") and alone.leaf == alone.subroot == alone.root
