"""Benchmark passages in documents, against a plain word-by-word search."""

import random
import re
from collections import defaultdict

from marketlens.llm import decontamination
from marketlens.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, items, size=10):
    tests = defaultdict(set)
    for item, text in items:
        found = WORD.findall((text or "").translate(LOWER))
        length = min(size, len(found))
        for start in range(len(found) - length + 1 if found else 0):
            tests[tuple(found[start:start + length])].add(item)
    out = []
    for key, text in docs:
        found, hit, which = WORD.findall((text or "").translate(LOWER)), set(), set()
        for test, items_of in tests.items():
            for start in range(len(found) - len(test) + 1):
                if tuple(found[start:start + len(test)]) == test:
                    hit.update(range(start, start + len(test)))
                    which |= items_of
        out.append((key, len(found), sorted(hit), sorted(str(i) for i in which if i is not None)))
    return sorted(out, key=str)


def searched(spark, docs, items, **options):
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted(((r.doc_id, r.n_words, [w for s in r.hits for w in range(s.start, s.end)], r["items"])
                   for r in found.collect()), key=str)


def invented(seed):
    """Random texts of few distinct words, so that passages overlap, repeat and nearly match."""
    rng = random.Random(seed)
    some = lambda n: [rng.choice(["a", "B", "cé", "d4", "É"]) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 3, 9, 10, 11, 25])))) for i in range(12)]
    docs = []
    for key in range(40):
        parts = some(rng.randint(0, 30))
        for _ in range(rng.randint(0, 2)):
            parts += rng.choice(items)[1].upper().split() + some(rng.randint(0, 5))
        docs.append((key, rng.choice([" ", ", ", "\n-"]).join(parts)))
    return docs, items


def test_matches_plain_search(spark):
    for seed in (1, 2):
        docs, items = invented(seed)
        items = [i for i in items if len(i[1].split()) > 1]
        assert searched(spark, docs, items) == plain(docs, items)


def test_search_in_several_blocks_gives_the_same(spark, monkeypatch):
    docs, items = invented(5)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    assert searched(spark, docs, items, size=4) == plain(docs, items, size=4)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "x y z"), (3, "x y z"), (None, "one two"), (4, "q " * 50_000 + "x y z")]
    items = [(7, "X-y"), (7, "X-y"), (None, "y z"), (8, None), (9, "!!"), (5, "two")]
    assert searched(spark, docs, items) == plain(docs, items)
    assert searched(spark, [], items) == []
    assert searched(spark, docs, []) == plain(docs, [])


def test_clashing_columns_are_replaced_and_others_kept(spark):
    docs = spark.createDataFrame([(1, "a b", "old", 5)], "doc_id long, text string, Hits string, n int")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    found = find_passages(docs, items)
    assert found.columns == ["doc_id", "text", "n", "n_words", "hits", "items"]
    assert found.first()["n"] == 5
