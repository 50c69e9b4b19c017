"""Likelihood of texts under a subword unigram model, summed over all segmentations.

The pieces come from an existing vocabulary; their probabilities are counted here
from the training documents.  A piece never crosses white space, so a text's
probability is the product of its words' and that of the end.  A word's is the
sum over all ways to spell it in pieces, by a forward recursion in log space;
single characters can always be spelled in bytes, so no word is impossible.

Each distinct word is scored once.  The most frequent words, ``FREQUENT`` at
most, go to all workers, which sum them up where the texts are read.  Only the
other words are shuffled; by then none of them makes up a large share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.storage import stored
from keyroute.llm.text import ascii_lower, whole, words
from keyroute.session import reach_workers

FREQUENT = 300_000
START = "\N{LOWER ONE EIGHTH BLOCK}"  # how the vocabulary marks the start of a word
END = "</s>"
PRIOR = 0.1


@lru_cache(maxsize=1)
def vocabulary(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n, in_training)`` for the texts ``(words, held_out)``."""
    return texts.select(F.explode("words").alias("word"), "held_out").groupBy("word").agg(
        F.count("*").alias("n"), F.count_if(~F.col("held_out")).alias("in_training"))


def most_frequent(word_counts: DataFrame, limit: int) -> DataFrame:
    """The words of the largest counts ``n``, as many as come to at most ``limit``."""
    size = F.floor(F.log2("n") * 16)
    least, total = math.inf, 0
    for row in word_counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # 1,024 rows at most
        total += row["count"]
        if total > limit:
            break
        least = row["size"]
    return word_counts.filter(size >= least)


def piece_log_probabilities(word_counts: DataFrame, n_ends: int, model_file: str) -> dict[str, float]:
    """Natural logs of piece probabilities; every piece has ``PRIOR`` counts to begin with."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: Counter[int] = Counter()
        for batch in batches:
            for ids, n in zip(vocabulary(model_file).encode(batch["word"].tolist(), num_threads=1),
                              batch["in_training"].tolist(), strict=True):
                for i in ids:
                    pieces[i] += n
        yield pd.DataFrame({"id": list(pieces), "n": list(pieces.values())}, dtype="int64")

    found = (word_counts.filter("in_training > 0").select("word", "in_training")
             .mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect())
    model = vocabulary(model_file)
    counts = {model.id_to_piece(i): PRIOR for i in range(model.get_piece_size()) if not model.is_unknown(i)}
    for row in found:  # at most one row for each piece of the vocabulary
        if not model.is_unknown(row["id"]):
            counts[model.id_to_piece(row["id"])] += row["n"]
    counts[END] += n_ends
    total = math.log(sum(counts.values()))
    return {piece: math.log(n) - total for piece, n in counts.items()}


class Lattice:
    """Marginal probability of words over all their segmentations."""

    def __init__(self, log_p: dict[str, float]):
        self.bytes = [log_p[f"<0x{b:02X}>"] for b in range(256)]
        self.pieces = {p: v for p, v in log_p.items() if not (p.startswith("<0x") or p in (END, "<s>"))}
        self.longest = max(map(len, self.pieces))

    def log_probability(self, word: str) -> float:
        text = START + word
        reached = [0.0]
        for end in range(1, len(text) + 1):
            spelled = reached[-1] + sum(self.bytes[b] for b in text[end - 1].encode())
            ways = [spelled]
            for start in range(max(0, end - self.longest), end):
                p = self.pieces.get(text[start:end])
                if p is not None:
                    ways.append(reached[start] + p)
            best = max(ways)
            reached.append(best if len(ways) == 1 else best + math.log(sum([math.exp(w - best) for w in ways])))
        return reached[-1]


class FrequentWords(dict):
    """Number of each frequent word; collects the others."""

    def __init__(self, frequent: list[bytes]):
        super().__init__(zip(frequent, range(len(frequent)), strict=True))
        self.none, self.others = len(frequent), []

    def __missing__(self, word: bytes) -> int:
        self.others.append(word)
        return self.none


@lru_cache(maxsize=1)
def frequent_index(shared) -> tuple[FrequentWords, np.ndarray]:
    table = shared.value
    values = np.stack([table[c].to_numpy() for c in ("known", "base", "score")], axis=1).astype(float)
    return FrequentWords([w.encode() for w in table["word"].to_pylist()]), np.vstack([values, np.zeros((1, 3))])


def score_documents(docs: DataFrame, model_file: str, folds: int = 7, held_out_fold: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its score, learning from those that are not held out.

    Held out are documents whose CRC-32 of the id, as text, leaves
    ``held_out_fold`` when divided by ``folds``; those without an id are not.
    A-Z are lower-cased.  ``score`` is the log10 probability of the text and its
    end; ``base_score`` that of a word unigram model with each count raised by
    one.  ``n_tokens`` and ``n_known`` (seen in training) count the end as well.
    A null text is empty: its end is all it has.
    """
    spark = docs.sparkSession
    reach_workers(spark)
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == held_out_fold, F.lit(False))
    texts = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"),
                        ascii_lower(whole(F.col(text_col))).alias("text"))
    counts = stored(count_words(texts.select(words(F.col("text")).alias("words"), "held_out")), "word-counts")
    n_ends = texts.filter(~F.col("held_out")).count()
    seen = counts.agg(F.coalesce(F.sum("in_training"), F.lit(0)).alias("tokens"),
                      F.count_if(F.col("in_training") > 0).alias("distinct")).first()
    n_train = seen["tokens"] + n_ends
    n_distinct = seen["distinct"] + (n_ends > 0)
    rest = math.log10(n_train + n_distinct + 1)
    log_p = piece_log_probabilities(counts, n_ends, model_file)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(log_p)
        for batch in batches:
            yield batch.assign(score=[lattice.log_probability(w) / math.log(10) for w in batch["word"]])

    scored = stored(counts.mapInPandas(score, "word string, n long, in_training long, score double").select(
        "word", "n", (F.col("in_training") > 0).cast("long").alias("known"),
        (F.log10(F.col("in_training") + 1) - rest).alias("base"), "score"), "word-scores")
    shared = spark.sparkContext.broadcast(most_frequent(scored, FREQUENT).toArrow())

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, values = frequent_index(shared)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                index.others = []
                found = np.fromiter(map(index.__getitem__, text.encode().split()), np.int64)
                rows.append((len(found), *values[found].sum(axis=0), [w.decode() for w in index.others]))
            sums = pd.DataFrame(rows, columns=["n_words", "known", "base", "score", "others"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), sums], axis=1)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    partly = stored(texts.mapInPandas(
        add_up, f"doc_id {id_type}, held_out boolean, n_words long, known double, base double, score double, "
                "others array<string>").withColumn("row", F.monotonically_increasing_id()), "frequent-sums")
    others = (partly.select("row", F.explode("others").alias("word")).join(scored, "word")
              .groupBy("row").agg(*[F.sum(c).alias(f"other_{c}") for c in ("known", "base", "score")]))

    def total(column: str):
        return F.col(column) + F.coalesce(F.col(f"other_{column}"), F.lit(0))

    return partly.join(others, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (total("known").cast("long") + int(n_ends > 0)).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (total("base") + (math.log10(n_ends + 1) - rest)).alias("base_score"),
        (total("score") + log_p[END] / math.log(10)).alias("score"))
