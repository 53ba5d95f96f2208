"""Byte-pair encoding and decoding of whole texts, many words at a time.

The symbols of all new words of a batch lie in one flat array. Every round looks up the rank of
each neighbouring pair by binary search over the sorted pair keys, merges the lowest-ranked pair
of each word wherever it stands, and drops the words that have no pair left. A worker remembers
the ids of the words it has met, so each distinct word goes through the rounds once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.common import slices, with_columns, without

CACHED_BYTES = 64 << 20  # of words and their ids that a worker remembers; it starts anew beyond that
ENTRY_BYTES = 160  # what one remembered word takes besides its ids
NO_PAIR = np.iinfo(np.int32).max
SPAN = 1 << 20  # characters of a long text that are split into words at once
LATIN = "\u0250"  # below it, letters are the same in every version of Unicode and need no composing
# White space as the tokenizer sees it; str.split() also splits at the controls U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTROL = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints."""
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = (b for b in range(256) if b not in set(printed))
    letters = {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


def _require(condition: bool, what: str) -> None:
    if not condition:
        raise ValueError(f"tokenizer not supported: {what}")


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one behind the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class PairMerges:
    """Merge rules as sorted pair keys, applied to many words in rounds."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = len(vocab) + 1
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
                         np.int64).reshape(-1, 3)
        made = np.full(self.width, -1)
        made[pairs[:, 2]] = np.arange(len(pairs))
        _require(len(set(pairs[:, 2].tolist())) == len(pairs)
                 and bool((made[pairs[:, :2]].max(axis=1, initial=-1) < np.arange(len(pairs))).all()),
                 "a merge must come after those that make its parts")
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys, self.result = keys[self.order], pairs[:, 2]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NO_PAIR`` where none is to be merged."""
        if not len(self.keys):
            return np.full(len(left), NO_PAIR, np.int32)
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_PAIR).astype(np.int32)

    def encode(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one behind the other, and how many each has.

        ``flat`` has the bytes of the words, ``sizes`` how many each of them has, at least one.
        """
        counts = np.zeros(len(sizes), np.int64)
        if not len(sizes):
            return np.empty(0, np.int64), counts
        ends = np.cumsum(sizes)
        symbols = self.inner[flat]
        symbols[ends - 1] = self.last[flat[ends - 1]]
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
        ranks[ends - 1] = NO_PAIR  # no pair reaches into the next word
        word, finished = np.arange(len(sizes)), []
        while len(word):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(ranks, starts)
            ready = lowest == NO_PAIR
            if ready.any():
                each = np.repeat(ready, sizes)
                finished.append((word[ready], symbols[each], sizes[ready]))
                symbols, ranks = symbols[~each], ranks[~each]
                word, sizes, lowest = word[~ready], sizes[~ready], lowest[~ready]
                if not len(word):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            beside = np.flatnonzero(np.diff(hits) == 1) + 1
            if len(beside):  # of a run like "aaaa", every second pair counts, from its start
                first = np.arange(len(hits))
                first[beside] = 0
                first = np.maximum.accumulate(first)
                hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            symbols[hits] = self.result[ranks[hits]]
            sizes = sizes - np.diff(np.searchsorted(hits, np.append(starts, len(ranks))))
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            hits = hits - np.arange(len(hits))  # where they stand after the merged ones are gone
            symbols, ranks = symbols[kept], ranks[kept]
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            ranks[changed] = NO_PAIR
            changed = changed[~last[changed]]
            ranks[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        which, parts, counted = (np.concatenate(p) for p in zip(*finished, strict=True))
        counts[which] = counted
        begins = np.empty(len(counts), np.int64)
        begins[which] = np.cumsum(counted) - counted
        return gathered(parts, begins, counts), counts


class TextEncoder:
    """Token ids of texts under a tokenizer that lowers case and drops white space.

    ``definition`` is a tokenizer file's content. Special tokens are recognised in texts.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, steps = rules["model"], (rules["normalizer"] or {}).get("normalizers", [])
        _require([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
                 and steps[1]["pattern"] == {"Regex": r"\s+"} and steps[1]["content"] == " ",
                 "its normalizer")
        split, level = rules["pre_tokenizer"]["pretokenizers"]
        _require(split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]
                 and level["type"] == "ByteLevel" and not level["add_prefix_space"]
                 and not level["use_regex"], "its way to split words")
        _require(not any(model.get(k) for k in (
            "dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")),
            "its model's options")
        _require(not any(t[k] for t in rules["added_tokens"] for k in (
            "single_word", "lstrip", "rstrip", "normalized")), "its added tokens' options")
        self.library = Tokenizer.from_str(definition)
        self.merges = PairMerges(model)
        self.split = regex.compile(split["pattern"]["Regex"] + "| ")
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes()
                        for t in rules["added_tokens"]}
        self.specials = re.compile("(" + ("|".join(map(re.escape, sorted(
            self.special, key=len, reverse=True))) or "(?!)") + ")")
        self.bytes_of = str.maketrans({letter: chr(b) for b, letter in enumerate(byte_letters())})
        self.known, self.held = dict(self.special), 0

    def words(self, text: str) -> list[str]:
        """What stands between white space, with special tokens on their own."""
        out, start = [], 0
        while start < len(text):
            end = text.find(" ", start + SPAN) if start + SPAN < len(text) else -1
            span = text[start:end] if end >= 0 else text[start:]
            start += len(span) + 1
            for part in self.specials.split(span) if self.specials.search(span) else (span,):
                out += [w for w in _SPACE.split(part) if w] if _CONTROL.search(part) else part.split()
        return out

    def learn(self, words: list[str]) -> None:
        """Encode new words. Their parts are laid out in one array of bytes."""
        plain = [word for word in words if max(word) < LATIN]
        cut = self.split.findall(" ".join(plain).lower())
        lines = ["\n".join(cut).encode()]
        if len(plain) < len(words):
            # Elsewhere, letters depend on the version of Unicode: let the tokenizer split them.
            other = [word for word in words if max(word) >= LATIN]
            plain += other
            for word in other:
                text = self.library.normalizer.normalize_str(word)
                parts = [part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
                lines += [b" ", *(p.translate(self.bytes_of).encode("latin-1") for p in parts)]
        flat = np.frombuffer(b"\n".join(lines if lines[0] else lines[2:]) + b"\n", np.uint8)
        ends = np.flatnonzero(flat == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        gap = flat[starts] == 32  # between words
        ids, sizes = self.merges.encode(flat[(flat != 10) & (flat != 32)], (ends - starts)[~gap])
        part_ends = np.concatenate([[0], np.cumsum(sizes)])
        word_ends = part_ends[np.append((np.cumsum(~gap))[gap], len(sizes))] * 4
        flat_ids, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(plain, word_ends.tolist(), strict=True):
            self.known[word] = flat_ids[start:end]
            start = end
        self.held += len(words) * ENTRY_BYTES + len(flat_ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        if self.held > CACHED_BYTES:
            self.known, self.held = dict(self.special), 0
        found = [self.words(text or "") for text in texts]
        new = {word for words in found for word in words if word not in self.known}
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in found]


def _definition(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in place of the text.

    Null and empty texts, and those of white space alone, have no ids; repeated rows are kept; an
    input column named like ``ids`` is replaced. No special tokens are added.
    """
    definition = _definition(docs, tokenizer_file)
    docs = docs if text.lower() == ids.lower() else without(docs, ids)
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        for batch in slices(batches, text):
            found = encoder.encode(batch.column(text).to_pylist())
            ends = np.cumsum([0] + [len(each) // 4 for each in found]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield with_columns(batch.select(kept), **{ids: pa.ListArray.from_arrays(ends, values)})

    schema = docs.select(*(f"`{c}`" for c in kept), F.lit(None).cast("array<int>").alias(ids)).schema
    return docs.mapInArrow(run, schema)


def decode(rows: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that their token ids stand for, special tokens included.

    The tokenizer has no rule to join tokens, so they stand as in its vocabulary, with a space
    between them. Null ids give an empty text, ids beyond the vocabulary nothing. An input column
    named like ``text`` is replaced.
    """
    definition = _definition(rows, tokenizer_file)
    rows = without(rows, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = json.loads(definition.value)
        _require(rules["decoder"] is None, "its decoder")
        names = {i: token for token, i in rules["model"]["vocab"].items()}
        names |= {t["id"]: t["content"] for t in rules["added_tokens"]}
        tokens = np.array([names.get(i) for i in range(max(names) + 1)], object)
        for batch in slices(batches, ids):
            texts = []
            for each in batch.column(ids):
                found = each.values.to_numpy(zero_copy_only=False) if each.is_valid else tokens[:0]
                if len(found) and not (0 <= found.min() and found.max() < len(tokens)):
                    found = found[(found >= 0) & (found < len(tokens))]
                texts.append(" ".join(tokens[found.astype(np.int64)]))
            yield with_columns(batch, **{text: pa.array(texts, pa.string())})

    return rows.mapInArrow(run, rows.withColumn(text, F.lit("")).schema)
