"""Similar documents, against all pairs compared exactly."""

import random

from marketlens.llm import similar
from marketlens.llm.similar import one_of_each, similar_documents
from marketlens.llm.common import words

SCHEMA = "doc_id long, text string"


def plain(docs, threshold=0.8):
    sets = {}
    for key, text in docs:
        found = words(text)
        size = min(5, len(found))
        sets[key] = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()
    least = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = str(rng.random())
    return text


def test_classes_match_all_pairs(spark):
    rng = random.Random(4)
    docs = []
    for length, members in ((6, 3), (40, 12), (60, 40), (400, 25), (900, 3), (1500, 8)):
        base = [str(rng.random()) for _ in range(length)]
        for _ in range(members):
            docs.append(" ".join(edited(rng, base, rng.randint(0, length // 45))))
    docs += [" ".join(str(rng.random()) for _ in range(30)) for _ in range(30)] + docs[:9]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    found = similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == plain(docs)
    kept = one_of_each(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id for r in kept} == set(plain(docs).values())


def test_near_copies_within_a_family_of_templates(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 16)
    rng = random.Random(5)
    template = [str(rng.random()) for _ in range(340)]
    docs = []
    for _ in range(60):  # about 0.74 alike across pairs, 0.9 within
        text = template + [str(rng.random()) for _ in range(60)]
        docs += [" ".join(text), " ".join(text[:-20] + [str(rng.random()) for _ in range(20)])]
    base = [str(rng.random()) for _ in range(80)]
    docs += [" ".join([*base, str(rng.random())]) for _ in range(50)]
    docs = list(enumerate(docs))
    found = similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == plain(docs)
    assert {r.n_links for r in found if r.doc_id < 120} == {1}
    assert {r.n_links for r in found if r.doc_id >= 120} == {49}


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?!"), (4, "a b"), (5, "A, b"), (5, "A, b"), (None, "a b"),
            (6, "w " * 80_000), (7, "w w w w w")]
    found = similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in found), key=str) == sorted(
        [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 4, 0), (5, 4, 0), (None, None, 0),
         (6, 6, 0), (7, 6, 0)], key=str)
    kept = one_of_each(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "3", "4", "6", "None"]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_id_with_two_texts_loses_neither(spark):
    one, other = "a b c d e f g h i j", "k l m n o p q r s t"
    rows = [(3, one, 1), (5, one, 2), (5, other, 3), (6, other, 4), (7, other + " u", 5), (7, None, 6), (8, "", 7),
            (8, "", 8), (None, one, 9), (9, "v w x y z v", 10), (9, "v w x y z v", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, p long")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.p for r in kept.collect()) == [1, 3, 6, 7, 8, 9, 10]
    assert one_of_each(docs.limit(0)).count() == 0
