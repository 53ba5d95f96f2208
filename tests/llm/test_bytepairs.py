"""Byte-pair encoding against the tokenizers library: whole corpus, odd characters, long words."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import jobs
from marketlens.llm.bytepairs import PairMerges, TextEncoder, byte_letters, decode, encode

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.word_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    with open(jobs.word_tokenizer(), encoding="utf-8") as file:
        return TextEncoder(file.read())


def test_corpus_digests(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    found = {r.doc_id: r for r in jobs.token_digests(spark, sf001).collect()}
    assert len(found) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        row = found[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_characters(library, encoder):
    parts = ["a", "ab", "the", "'s", "'re", "'LL", "can't", " ", "\n", "\t", "\xa0", "\x1c", "\x00", "1",
             "²", "½", "é", "é", "İ", "ŉ", "ǅ", "Σ", "ς", "ß", "中文", "😀", "👍🏽", "‍", "﻿", "٣",
             "՘", " ", "K", "한", "하", "<|endoftext|>", "<|startoftext|>", "<|", "!!", "..."]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_words(library, encoder):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=30_000)), "a" * 9_999, "ha" * 5_000, "!" * 3_001]
    for word, ids in zip(words, encoder.encode(words), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_odd_rows(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (4, "same text", "x"), (4, "same text", "x")]
    coded = encode(spark.createDataFrame(rows, SCHEMA), jobs.word_tokenizer())
    assert coded.columns == ["doc_id", "ids"]
    ids = library.encode("same text", add_special_tokens=False).ids
    assert sorted((r.doc_id, r.ids) for r in coded.collect()) == [(1, []), (2, []), (3, []), (4, ids), (4, ids)]
    assert encode(coded.select("ids", coded.doc_id.alias("text")).limit(0).selectExpr("'' as text"),
                  jobs.word_tokenizer()).count() == 0
    given = spark.createDataFrame([(1, None, "old"), (2, [], None), (3, ids + [-1, 10**9, 49407], None)],
                                  "key long, ids array<int>, decoded string")
    texts = {r.key: r.decoded for r in decode(given, jobs.word_tokenizer()).collect()}
    assert texts == {1: "", 2: "", 3: library.decode(ids + [49407], skip_special_tokens=False)}


def test_merges_out_of_order_are_refused():
    letters = byte_letters()
    names = [*letters, *(c + "</w>" for c in letters), "ab", "abc"]
    vocab = {name: i for i, name in enumerate(names)}
    with pytest.raises(ValueError, match="merge"):
        PairMerges({"vocab": vocab, "end_of_word_suffix": "</w>", "merges": [["ab", "c"], ["a", "b"]]})
