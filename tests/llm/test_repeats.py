"""Deleting repeated lines and passages: what goes, what stays, odd rows."""

import random

from marketlens.llm import jobs
from marketlens.llm.alignment import common_blocks, delete_shared_blocks, longest_rising
from marketlens.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string"


def sentence(rng, words=9):
    return " ".join(str(rng.random()) [2:9] for _ in range(words)) + "."


def rebuilt(text, removed):
    at, out = 0, ""
    for span in removed:
        out, at = out + text[at:span.start], span.end
    return out + text[at:]


def test_longest_rising():
    rng = random.Random(1)
    for _ in range(200):
        others = rng.sample(range(9), rng.randint(0, 7))
        chain = longest_rising(list(enumerate(others)))
        assert [others[i] for i in chain] == sorted(others[i] for i in chain)
        best = 0
        for mask in range(1 << len(others)):
            run = [o for i, o in enumerate(others) if mask >> i & 1]
            best = max(best, len(run) if run == sorted(run) else 0)
        assert len(chain) == best


def test_blocks_are_joined_and_short_ones_stay():
    line = lambda nth, there, words=5: {"nth": nth, "start": nth * 10, "end": nth * 10 + 9,
                                        "words": words, "of": 1, "there": there}
    assert common_blocks([line(0, 4), line(1, 5), line(3, 1), line(5, 9, 4)], 8) == [
        {"start": 0, "end": 19, "of": 1}]


def test_shared_blocks_go_from_the_later_document(spark):
    rng = random.Random(2)
    own = lambda n: [sentence(rng) for _ in range(n)]
    block, other, common = own(4), own(3), "The same."
    docs = [(1, own(2) + block + own(1)), (2, own(1) + block + [common] + own(2)),
            (3, other + own(1) + [common]), (4, block[:2] + own(1) + other + [common])]
    docs += [(k, [common, *block, common]) for k in range(10, 60)]
    texts = {key: "\n".join(lines) for key, lines in docs}
    found = {r.doc_id: r for r in delete_shared_blocks(
        spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    assert len(found) == len(texts)
    for key, row in found.items():
        assert row.text == rebuilt(texts[key], row.removed)
    assert found[1].text == texts[1] and found[3].text == texts[3]
    assert not set(found[2].text.split("\n")) & set(block)
    assert not set(found[4].text.split("\n")) & {*block, *other}
    assert all(not set(found[k].text.split("\n")) & set(block) for k in range(10, 60))


def test_blocks_of_short_lines_that_others_hold_singly(spark):
    verse = [f"short line {i}" for i in range(12)]
    texts = {i: f"own text {i}\n{line}\nother text {i}" for i, line in enumerate(verse)}
    texts |= {50: "\n".join(verse), 60: "\n".join(["Mine.", *verse, "Mine too."]),
              70: "\n".join([verse[3], "Mine.", verse[5]])}
    found = {r.doc_id: r.text for r in delete_shared_blocks(
        spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    assert found[60].split() == ["Mine.", "Mine", "too."]
    assert {key: text for key, text in found.items() if key != 60} == {
        key: text for key, text in texts.items() if key != 60}


def test_blocks_in_another_order_and_further_copies(spark):
    rng = random.Random(8)
    first, second = ([sentence(rng) for _ in range(n)] for n in (4, 3))
    texts = {1: "\n".join([*first, "Between.", *second]),
             2: "\n".join([*second, "Mine.", *first, *second, first[2]])}
    found = {r.doc_id: r.text for r in delete_shared_blocks(
        spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    assert found[1] == texts[1] and found[2].split() == ["Mine."]


def test_every_shared_block_goes(spark):
    rng = random.Random(9)
    texts = {key: [rng.choice(["a", "b c", "d e f", "g h i j", "k l m n o p q r s"])
                   for _ in range(rng.randint(0, 14))] for key in range(60)}
    found = {r.doc_id: r.text for r in delete_shared_blocks(spark.createDataFrame(
        [(key, "\n".join(lines)) for key, lines in texts.items()], SCHEMA)).collect()}
    held = set()
    for key, lines in texts.items():
        blocks = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)
                  if len(" ".join(lines[i:j]).split()) >= 8]
        gone = {n for i, j in blocks if tuple(lines[i:j]) in held for n in range(i, j)}
        assert found[key].split() == " ".join(
            line for n, line in enumerate(lines) if n not in gone).split()
        held |= {tuple(lines[i:j]) for i, j in blocks}


def test_repeated_passages_keep_the_earliest(spark):
    rng = random.Random(3)
    own = lambda n: " ".join(sentence(rng) for _ in range(n))
    passage, phrase = own(6), "All rights reserved."
    texts = {5: f"{own(2)} {passage} {own(1)}", 7: f"{own(1)}\n{passage.upper()}\n{phrase}",
             8: f"{phrase} {own(3)}", 9: f"{own(1)} {passage} {own(1)} {passage}"}
    found = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    for key, row in found.items():
        assert row.text == rebuilt(texts[key], row.removed)
    assert found[5].text == texts[5] and found[8].text == texts[8]
    assert len(found[7].removed) == 1 and found[7].removed[0].of == 5
    assert passage.upper() not in found[7].text and phrase in found[7].text
    assert passage not in found[9].text and len(found[9].removed) == 2


def test_short_text_between_repeated_passages_stays(spark):
    rng = random.Random(10)
    first, second = (" ".join(sentence(rng) for _ in range(3)) for _ in range(2))
    texts = {1: f"{first} Price 5. {second}", 2: f"{first} Price 7. {second}",
             3: f"{first} Price 5. {second}", 4: "Yes.", 5: f"{first} Yes. {second}"}
    found = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    assert [found[key].text.strip() for key in (2, 3, 4, 5)] == ["Price 7.", "", "Yes.", "Yes."]
    assert len(found[3].removed) == 1


def test_all_documents_are_returned(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert jobs.repeated_passages(spark, sf001).count() == documents.count()


def test_odd_rows(spark):
    long = "\n".join(f"line {i} of a very long text with words" for i in range(20_000))
    rows = [(1, None, "x"), (2, "", None), (3, "\n\n", "y"), (None, long, "z"), (4, long, "a"),
            (4, long, "a"), (6, long, "b")]
    docs = spark.createDataFrame(rows, SCHEMA + ", Removed string")
    for operator in (delete_shared_blocks, remove_repeated_passages):
        out = operator(docs)
        assert out.columns == ["doc_id", "text", "removed"]
        texts = {(r.doc_id, r.text) for r in out.collect()}
        assert out.count() == 7
        assert {(1, None), (2, ""), (3, "\n\n"), (None, long), (4, long)} <= texts
        assert {t.strip() for k, t in texts if k == 6} == {""}
        assert operator(docs.limit(0)).count() == 0
