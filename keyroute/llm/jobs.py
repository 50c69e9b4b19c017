"""The text jobs over a folder of tables, each taking ``(spark, table_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.llm import (exact_dedup, lattice_lm, lexical_search, ordinal, packing, piece_merges, quality_rules,
                          secrets, simhash, token_files, warc, word_table)
from keyroute.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
SHINGLE_WORDS = 3
MAX_BITS = 2


def tokenizer_path(name: str) -> str:
    """File ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return read_table(spark, base, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return warc.archive_round_trip(read_table(spark, base, "pages"))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as token ids and read back: where each starts, its length and checksum."""
    return token_files.token_file_round_trip(read_table(spark, base, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID)


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.secret_report(read_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), SHINGLE_WORDS, MAX_BITS)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, likelihood score and verdict of every document."""
    docs = read_table(spark, base, "documents")
    ratios = quality_rules.log_ratios(docs, trusted_documents(spark, base))
    judged = quality_rules.with_quality(docs.select("doc_id", "text"), ratios)
    return judged.select("doc_id", *[F.col(f"quality.{c}").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which copy of every text stays."""
    return exact_dedup.duplicate_report(read_table(spark, base, "documents"))


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document under a subword model learned from most of them."""
    return lattice_lm.score_documents(read_table(spark, base, "documents"), tokenizer_path(PIECE_VOCABULARY))


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; kept if probably good."""
    docs = read_table(spark, base, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = ordinal.fit_on_ratings(docs, read_table(spark, base, "labels").select("doc_id", grade.alias("grade")), 3)
    return ordinal.grade_documents(docs, model)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    return word_table.encode_documents(read_table(spark, base, "documents"), tokenizer_path(BYTE_TOKENIZER))


def piece_encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to, as digests."""
    model_file = tokenizer_path(PIECE_VOCABULARY)
    coded = piece_merges.encode_texts(read_table(spark, base, "documents"), model_file)
    return piece_merges.decode_ids(coded, model_file).select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return lexical_search.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), 50)
