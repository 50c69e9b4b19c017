"""Exact deduplication that keeps very frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their lower-cased form (A-Z only).  A
Misra-Gries sketch names the digests that may be frequent; one aggregation
verifies their exact counts and winners, at most ``FREQUENT`` rows, which are
broadcast, so copies of those texts are settled where they are read.  All other
digests are grouped by an ordinary shuffle, where no group can be large: a
digest the sketch missed has at most about one in ``TRACKED`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.storage import numbered, stored
from keyroute.llm.text import ascii_lower, whole

FREQUENT = 1000
TRACKED = 20_000


def text_digest(text):
    return F.sha2(ascii_lower(whole(text)), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """``(text_sha256, winner, group_size)`` of the most frequent digests that repeat."""
    likely = digests.select(F.explode(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})")).alias("top"))
    likely = likely.filter("top.count > 1").select(F.col("top.item").alias("text_sha256"))
    return (digests.join(F.broadcast(likely), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")))


def resolve(digests: DataFrame) -> DataFrame:
    """Decide every row of a stored table ``(doc_id, row, text_sha256)``.

    Adds ``keep_id``, ``group_size`` and ``kept``.  The row with the largest
    ``doc_id`` stays (null ids come last, ties go to the larger row number), so
    exactly one row of each group is kept.
    """
    winners = stored(frequent_winners(digests), "frequent-texts")
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    rest = (marked.filter(F.col("winner").isNull())
            .withColumn("winner", F.max(F.struct("doc_id", "row")).over(group))
            .withColumn("group_size", F.count("*").over(group)))
    decided = marked.filter(F.col("winner").isNotNull()).unionByName(rest)
    return decided.select("doc_id", "row", F.col("winner.doc_id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Null texts count as empty, and empty texts are equal to each other.  An
    empty table gives an empty result; other columns are ignored.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                 text_digest(F.col(text_col)).alias("text_sha256")), "digests")
    return resolve(digests).drop("row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    rows, row = numbered(docs, "documents")
    digests = stored(rows.select(F.col(id_col).alias("doc_id"), F.col(row).alias("row"),
                                 text_digest(F.col(text_col)).alias("text_sha256")), "digests")
    kept = resolve(digests).filter("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)
