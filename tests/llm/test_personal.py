"""Personal data spans, against Python's own regular expressions. All data is made up."""

import random
import re

from marketlens.llm import personal
from marketlens.llm.personal import KINDS, find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, match):
    number = [int(d) for d in match if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        twice = [d * 2 - 9 * (d > 4) for d in number[-2::-2]]
        return 14 <= len(number) <= 19 and (sum(number[::-2]) + sum(twice)) % 10 == 0
    return kind != "phone" or 10 <= len(number) <= 15


def plain(text):
    return sorted((m.start(), i, m.end()) for i, kind in enumerate(KINDS)
                  for m in re.finditer(PLAIN[kind], text or "") if holds(kind, m.group()))


def test_strict_spans_match_plain_search(spark):
    rng = random.Random(8)
    parts = ["a@b.c", "..d@e.f", "_x@y.z", "@", ".", "1.2.3.4", "256.1.1.1", "00255.0.0.1.7", " ", "-",
             "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "12", "+1 (555) 010-0199",
             "+", "(", "é", "😀", "a", "%", "+44 20 7946 0958."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "a" * 900, "1" * 900, "1 " * 900, "a@b" + ".c" * 900,
              "4111 1111 1111 1111; " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for row in find_personal_data(docs).collect():
        expected = plain(texts[row.doc_id])
        assert [tuple(s) for s in row.strict] == expected, texts[row.doc_id]
        assert set(expected) <= {tuple(s) for s in row.spans}
        ends = 0
        for start, end in sorted((s.start, s.end) for s in row.spans if s not in row.strict):
            assert start >= ends
            ends = end


def test_accepts_likely_proposals(spark):
    rows = [(i, f"please call +1 (555) 010-{i:04d} or mail u{i}@example.com") for i in range(200)]
    rows += [(900, "call 555-010-0199 now"), (901, "mail to jo (at) example (dot) com")]
    found = {r.doc_id: r for r in find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[900].spans] == [(5, 3, 17)] and found[900].strict == []
    assert [tuple(s) for s in found[901].spans] == [(8, 0, 33)]


def test_reliable_labelers_are_told_apart():
    rng = random.Random(1)
    votes = {}
    for _ in range(4000):
        truth = 1 if rng.random() < 0.4 else -1
        vote = tuple(truth if rng.random() < right else -truth for right in (0.95, 0.9, 0.6, 0.85))
        votes[vote] = votes.get(vote, 0) + 1
    share, right = personal.reliabilities(list(votes.items()))
    assert abs(share - 0.4) < 0.05
    assert all(abs(r - e) < 0.05 for r, e in zip(right, (0.95, 0.9, 0.6, 0.85), strict=True))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "x", "y", 2)], "doc_id long, text string, Spans string, n int")
    assert find_personal_data(docs).columns == ["doc_id", "n", "strict", "spans"]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_very_long_texts_take_linear_time(spark):
    texts = ["a" * 300_000 + "@", "1" * 300_000, "1 " * 200_000, "a@b" + ".c" * 100_000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: [tuple(s) for s in r.strict] for r in found.collect()} == {
        0: [], 1: [], 2: [], 3: [(0, 0, 200_003)]}
