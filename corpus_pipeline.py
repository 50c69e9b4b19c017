"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, table_folder)`` and works on all documents that
the stage before it kept.  All but the last return the columns of ``documents``.
Without documents each stage returns an empty table.  Ids may be null or repeat, and
columns of any other name pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.llm import exact_dedup, jobs, packing, quality_rules, secrets, simhash
from keyroute.llm.storage import free_name, stored
from keyroute.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts have no words and fail."""
    ratios = quality_rules.log_ratios(docs, jobs.trusted_documents(spark, base))
    verdict = free_name(docs, "quality")
    judged = quality_rules.with_quality(docs, ratios, name=verdict)
    return judged.filter(F.col(verdict)["kept"]).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id, one row of it if rows repeat."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of nearly equal texts: that with the smallest id.  Blank texts are one group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def secrets_removed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths to match.  Null texts stay null."""
    clean = secrets.without_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents as pieces of training sequences.  A null text is empty: its end id alone."""
    return packing.pack_documents(docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER), jobs.END_ID)


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_duplicates),
    ("secret scan", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``, storing what each returns."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
