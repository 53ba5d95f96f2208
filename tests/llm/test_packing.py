"""Packing: exact token round trip, gapless windows, little padding, odd rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm import jobs, packing


def test_best_fit_plan_places_every_piece_once():
    rng = random.Random(3)
    for _ in range(40):
        window = rng.choice([7, 16, 50])
        counts = Counter(rng.choice([1, 2, window, rng.randint(1, window)])
                         for _ in range(rng.randint(1, 300)))
        windows, placed = defaultdict(list), Counter()
        for s in packing.best_fit(dict(counts), window):
            for rank in range(s.first, s.last):
                place, nth = divmod(rank - s.first, s.each)
                windows[s.window_id + place].append((s.offset + nth * s.length, s.length))
                placed[s.length] += 1
        assert placed == counts
        assert sorted(windows) == list(range(len(windows)))
        for pieces in windows.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= window
        total = sum(length * n for length, n in counts.items())
        assert len(windows) <= 11 / 9 * total / window * 2 + 1


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    # Made-up texts: null, empty, white space only, special strings, accents, one very long.
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "ab<|endoftext|>cd Été, it's 12 x"),
            (5, "word " * 30_000 + "end"), (5, "repeated key"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs, jobs.word_tokenizer(), 512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
                      for _, t in rows)
    whole = defaultdict(list)
    for p in pieces:
        whole[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        assert p.length * 4 == len(p.ids)
    # The null, empty and blank texts have one id each and distinct keys.
    found = sorted([i for _, ids in sorted(parts) for i in ids] for parts in whole.values())
    assert found == expected


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, jobs.word_tokenizer()).count() == 0
    pieces = spark.createDataFrame([(3, "a", 9), (2, "b", 9)], "length long, offset string, x int")
    packed = packing.pack(pieces, 5)
    assert packed.columns == ["length", "x", "sequence_id", "offset"]
    assert sorted((r.length, r.offset) for r in packed.collect()) == [(2, 3), (3, 0)]
    assert packed.select("sequence_id").distinct().count() == 1


def test_padding_equals_plain_best_fit_decreasing(spark):
    rng = random.Random(8)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    rooms = []  # of the plain version: one list of all open windows
    for length in sorted(lengths, reverse=True):
        fit = min((room for room in rooms if room >= length), default=None)
        if fit is None:
            rooms.append(100 - length)
        else:
            rooms[rooms.index(fit)] -= length
    pieces = spark.createDataFrame([(n, i) for i, n in enumerate(lengths)], "length long, x int")
    for parts, more in ((1, 0), (8, len(rooms) // 50)):  # tasks pack their own pieces first
        filled = Counter()
        rows = packing.pack(pieces.repartition(parts), 100).collect()
        assert sorted(r.x for r in rows) == list(range(3000))
        for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert row.offset == filled[row.sequence_id]
            filled[row.sequence_id] += row.length
        assert max(filled.values()) <= 100 and len(filled) <= len(rooms) + more


def test_corpus_packs_with_under_one_percent_padding(spark, sf001):
    rows = jobs.packed_pieces(spark, sf001).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    filled = Counter()
    for row in rows:
        filled[row.sequence_id] += row.length
    for row in rows[::20]:
        ids = tokenizer.encode(docs[row.doc_id], add_special_tokens=False).ids + [2]
        part = np.array(ids[row.start:row.start + row.length], dtype="<u4")
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids))
    assert sum(4096 - n for n in filled.values()) < 0.01 * sum(filled.values())
