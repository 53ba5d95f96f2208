"""The corpus operators applied to the corpus tables, with production settings.

Every function takes the session and the folder that holds the tables, and works on whole
tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    alignment,
    bytepairs,
    chat,
    decontamination,
    manifest,
    negatives,
    neighbours,
    packing,
    pages,
    passages,
    personal,
    similar,
    toxicity,
)
from marketlens.llm.common import read

WINDOW = 4096
TOXIC_FROM = 0.7


def word_tokenizer() -> str:
    """Path of the tokenizer file that sequences are made with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into training sequences: the token ids of each piece and where it goes."""
    return packing.pack_documents(docs, word_tokenizer(), WINDOW)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document went in the training sequences.

    ``ids_crc32`` is the checksum of the piece's token ids, for checks against the sequences.
    """
    return packed(read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """A model learned from labelled documents outside the held-out third."""
    most = 20_000  # labelled rows to learn from, so the joined side has a fixed size at most
    labels = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_id"), F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most))
    docs = docs.select("doc_id", "text").join(F.broadcast(labels), F.col("doc_id") == F.col("_id"))
    return toxicity.train(docs, most)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the held-out third marked for honest accuracy figures."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark passages of ten words, and whose."""
    found = decontamination.find_passages(read(spark, root, "documents").select("doc_id", "text"),
                                          read(spark, root, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the blocks of lines that an earlier document already has."""
    return alignment.delete_shared_blocks(read(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that repeat an earlier one.

    ``removed`` has the original offsets of each passage and the document that keeps it.
    """
    return passages.remove_repeated_passages(
        read(spark, root, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-copies that every document belongs to, and its number of links."""
    return similar.similar_documents(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read(spark, root, "embeddings")
    return neighbours.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in every document, with offsets."""
    found = personal.find_personal_data(read(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        number = personal.KINDS.index(kind)
        return F.size(F.filter("strict", lambda s: s["kind"] == number)).cast("long")

    def listed(spans: str) -> Column:
        names = F.array(*map(F.lit, personal.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"], s["end"])), ",")

    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in personal.KINDS),
                        F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every landed web page."""
    return pages.extract_text(read(spark, root, "pages"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What every formatted conversation says when its training text is read back."""
    return chat.read_back(chat.format_conversations(turns))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every whole document and the text they decode to, as counts and digests."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    coded = bytepairs.decode(bytepairs.encode(docs, word_tokenizer()), word_tokenizer())
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_manifest(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Merkle proofs of all documents, and which rows of a received copy they verify.

    ``received`` names the columns with what the copy holds, where they are others.
    """
    found = manifest.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang",
                              received)
    return found.select("doc_id", "leaf", "subroot", "root",
                        F.sha2(F.array_join("siblings", "").cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Training triples: every fiftieth vector, its five nearest of the same label, three hard negatives each."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
