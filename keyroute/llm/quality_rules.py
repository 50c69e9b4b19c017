"""Quality rules: plain limits on a text's shape, and an n-gram likelihood ratio.

Words and pairs of neighbouring words are hashed into ``BUCKETS`` buckets.  Two
multinomials over the buckets are counted: one from trusted documents, one from
the whole corpus.  A document's score is the mean, over its words and pairs, of
the log ratio of the two probabilities, so it doesn't depend on length.  Every
document whose score is at least the threshold passes.

Everything runs as Spark expressions.  Bitmaps of the trusted ids, of one size
whatever their number, go to all executors, so that few texts but trusted ones are
shuffled to be matched with the ids themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.llm.storage import free_name, stored
from keyroute.llm.text import whole, words

BUCKETS = 1 << 15
PRIOR = 300
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
# Bits in one of Spark's bitmaps, and the number of bitmaps: 2 MB in all.
BITMAP_BITS = 1 << 15
BITMAPS = 512


@dataclass(frozen=True)
class Limits:
    """A document passes with at least these words and this score, and at most this repetition."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.055


def buckets(words: Column) -> Column:
    """Bucket numbers of all words and of all pairs of neighbouring words."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda w, i: F.pmod(F.xxhash64(F.get(words, i), w), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, pairs)


def bucket_counts(texts: DataFrame) -> dict[int, int]:
    """How often the words and pairs of column ``text`` fall into each bucket."""
    counts = (texts.select(words(F.col("text")).alias("words"))
              .select(F.explode(buckets(F.col("words"))).alias("bucket")).groupBy("bucket").count())
    return {r["bucket"]: r["count"] for r in counts.collect()}  # at most BUCKETS rows


def with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in the distinct ``ids``."""
    # Stored, so that Spark can split the rows of an id that many documents share.
    ids = stored(ids, "trusted-ids")

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast(ids.schema[0].dataType)), F.lit(BITMAPS * BITMAP_BITS))

    bitmaps = (ids.select(place("trusted_id").alias("place"))
               .groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("bitmap_number"))
               .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bitmap")))
    bit = F.col("place") % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (texts.withColumn("place", place("doc_id"))
              .withColumn("bitmap_number", F.floor(F.col("place") / BITMAP_BITS))
              .join(F.broadcast(bitmaps), "bitmap_number")
              .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
              .select("doc_id", "text"))
    # An inner join: Spark would move a semi join below the one with the bitmaps.
    return likely.join(ids.hint("merge"), F.col("doc_id") == F.col("trusted_id")).select("doc_id", "text")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log ratio of trusted to corpus probability by bucket.

    Corpus counts are raised by ``PRIOR``, trusted ones by their share of it, so
    a bucket with few words says little, and small corpora are judged mildly.

    The first column of ``trusted`` holds document ids.  Without any trusted
    document there is nothing to compare with, and all ratios are zero.
    """
    ids = trusted.toDF("trusted_id", *trusted.columns[1:]).select("trusted_id").dropna().distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    found, found_good = bucket_counts(texts), bucket_counts(with_ids(texts, ids))
    total, good = sum(found.values()), sum(found_good.values())
    if not good:
        return [0.0] * BUCKETS
    share = good / total
    pairs = ((found.get(b, 0), found_good.get(b, 0)) for b in range(BUCKETS))
    return [math.log((g + PRIOR * share) / (n + PRIOR) / share) for n, g in pairs]


def with_quality(docs: DataFrame, ratios: list[float], limits: Limits = Limits(),
                 text_col: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name`` of counts, score and verdict.

    Its fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows that occur twice or more),
    ``score``, ``base_failed`` and ``kept``.  A null text has no words and fails.
    """
    text, parts, windows, twins, starts = (
        free_name(docs, n) for n in ("whole_text", "text_words", "text_windows", "twin_windows", "twin_starts"))
    t, w, h, s, at = (F.col(n) for n in (text, parts, windows, twins, starts))
    n_words = F.size(w).cast("long")

    # Each window's hash; then, only where some hash repeats, hash and position sorted by hash.
    hashes = F.transform(F.slice(w, WINDOW, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
                         lambda last, i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW - 1)], last))
    by_hash = F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(
        F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))
    repeats = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["hash"] == x["hash"], F.lit(False))
                       | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False)))
    # A repeated window adds the words up to the next one's start, and at most its own.
    covered = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - a))

    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate(buckets(w), F.lit(0.0), lambda acc, b: acc + F.get(table, b))
    measured = (
        docs.withColumn(text, whole(F.col(text_col)))
        .withColumn(parts, words(t))
        .withColumn(windows, hashes)
        .withColumn(twins, by_hash)
        .withColumn(starts, F.sort_array(F.transform(repeats, lambda x: x["at"])))
        .withColumn(name, F.struct(
            n_words.alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0), lambda acc, n: acc + n), F.lit(0)).cast("long")
            .alias("n_repeat_words"),
            F.when(n_words > 0, total / (2 * n_words - 1)).otherwise(0.0).alias("score"))))
    q = F.col(name)
    failed = (q["n_words"] < limits.min_words) | (
        100 * q["n_repeat_words"] > limits.max_repeat_percent * q["n_words"])
    passed = ~failed & (q["score"] >= limits.min_score)
    judged = q.withField("base_failed", failed).withField("kept", passed)
    # Through a generator, so that a filter on the verdict isn't merged into the expressions
    # above: the arrays would then be built again for each of their elements.
    return measured.select(*docs.columns, F.explode(F.array(judged)).alias(name))
