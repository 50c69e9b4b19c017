"""Ranked search over all documents by hashed max-sketches.

A document's impact for a term is the term's share of its score before weighting.
Each document folds the impacts of all its terms into a sketch: a row of ``WIDTH``
numbers, each the greatest impact among the terms that hash to it.  A query looks
its terms up there, so weight times sketch, summed over its terms, is never below
the document's true score.  All queries of a block are looked up by one matrix
product.  Documents are then scored exactly, the highest bound first, until the
next bound is below the worst score that a query would still keep.

Every task holds the best ``k`` documents of each query so far and returns those, so
what is shuffled depends on queries and tasks and not on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.storage import numbered, stored
from keyroute.llm.text import whole
from keyroute.session import reach_workers

WIDTH = 4096
# Queries that one pass over the documents answers, about.
BLOCK_QUERIES = 256
# Documents whose sketches a task holds at a time, and those it scores between two looks at the bound.
SKETCHES = 512
STEP = 64
# Groups in which the tasks' results are cut to the best k first, so that no query gathers them all in one place.
GROUPS = 64
# Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z is lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """All terms of ``text`` in UTF-8, repeats included."""
    return text.encode().translate(TERM_BYTES).split()


def impact(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` uses of a term count in a document of relative ``length`` (100 is average)."""
    return 10**9 * tf // (1000 * tf + 20 * length)


def corpus_counts(texts: DataFrame, columns: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms in all, and by column the documents that hold that term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                own = terms(text.as_py())
                found[-1] += bool(own)
                found[-2] += len(own)
                found.update(map(columns.__getitem__, columns.keys() & set(own)))
        yield pa.record_batch({"what": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    total = texts.select("text").mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n"))
    found = {r["what"]: r["n"] for r in total.collect()}  # a row for each term of the queries
    return found.pop(-1, 0), found.pop(-2, 0), found


class Ranking:
    """The best ``k`` documents of every query among those added so far."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray, columns: dict[bytes, int], k: int,
                 n_docs: int, n_terms: int):
        self.columns, self.k, self.n_docs, self.n_terms = columns, k, n_docs, n_terms
        self.queries = [np.array(q, np.int64) for q in queries]
        self.weights = [weights[q] for q in self.queries]
        place = np.array([crc32(term) % WIDTH for term in columns], np.int64)
        # In floating point, but exact: all are whole numbers, and sums stay far below 2 ** 53.
        self.look_up = np.zeros((WIDTH, len(queries)))
        for i, (own, weight) in enumerate(zip(self.queries, self.weights, strict=True)):
            np.add.at(self.look_up[:, i], place[own], weight)
        self.best: list[list[tuple]] = [[] for _ in queries]
        self.least = np.ones(len(queries), np.int64)  # the lowest score that could still enter

    def add(self, ids: list, texts: list[str]) -> None:
        places, counts, sizes, lengths, cells = [], [], [], [], []
        for row, text in enumerate(texts):
            own = Counter(terms(text))
            places.extend(map(crc32, own))
            counts.extend(own.values())
            sizes.append(len(own))
            lengths.append(50 + 50 * own.total() * self.n_docs // self.n_terms)
            cells.extend((row, self.columns[term], own[term]) for term in own.keys() & self.columns.keys())
        length = np.array(lengths, np.int64)
        rows = np.repeat(np.arange(len(texts)), sizes)
        sketches = np.zeros((len(texts), WIDTH))
        np.maximum.at(sketches, (rows, np.array(places, np.int64) % WIDTH), impact(np.array(counts, np.int64), length[rows]))
        bounds = sketches @ self.look_up

        row, column, tf = np.array(cells, np.int64).reshape(-1, 3).T
        exact = np.zeros((len(texts), len(self.columns)), np.int32)
        exact[row, column] = impact(tf, length[row])
        for query in np.flatnonzero((bounds >= self.least).any(axis=0)).tolist():
            self._score(query, bounds[:, query], exact, ids)

    def _score(self, query: int, bound: np.ndarray, exact: np.ndarray, ids: list) -> None:
        left = np.flatnonzero(bound >= self.least[query])
        left = left[np.argsort(-bound[left], kind="stable")]
        while len(left) and bound[left[0]] >= self.least[query]:
            now, left = left[:STEP], left[STEP:]
            scores = exact[now[:, None], self.queries[query]] @ self.weights[query]
            good = scores >= self.least[query]
            if good.any():
                new = [(-score, ids[i] is not None, ids[i]) for score, i in zip(scores[good].tolist(), now[good].tolist())]
                self.best[query] = sorted(self.best[query] + new)[:self.k]
                if len(self.best[query]) == self.k:
                    self.least[query] = -self.best[query][-1][0]


def best_of_block(texts: DataFrame, queries: list[str], k: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``doc_id`` and ``score`` of at least the best ``k`` documents of each."""
    columns: dict[bytes, int] = {}
    numbers = [[columns.setdefault(term, len(columns)) for term in dict.fromkeys(terms(q))] for q in queries]
    n_docs, n_terms, holding = corpus_counts(texts, columns)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(c, 0) + 1)))
                        for c in range(len(columns))], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(numbers, weights, columns, k, n_docs, max(n_terms, 1))
        for batch in batches:
            for start in range(0, batch.num_rows, SKETCHES):
                part = batch.slice(start, SKETCHES)
                ranking.add(part["doc_id"].to_pylist(), part["text"].to_pylist())
        found = [(query, doc, -score) for query, best in enumerate(ranking.best) for score, _, doc in best]
        query, doc, score = zip(*found) if found else ((), (), ())
        yield pa.record_batch([pa.array(query, pa.int32()), pa.array(doc, id_type), pa.array(score, pa.int64())],
                              names=["query", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    return texts.mapInArrow(rank, f"query int, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    Only scores above 0 count; equal scores rank by ascending ``doc_id``, null first.
    Null texts have no terms.  Repeated rows are documents, or items, of their own.
    An empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    reach_workers(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    queries, row = numbered(items.select(F.col(item_col).alias("item_id"), whole(F.col(item_text_col)).alias("text")), "items")
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def ranked(found: DataFrame, *group: Column | str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    results = []
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64(row), F.lit(blocks)) == block).collect()
        found = best_of_block(texts, [r["text"] for r in own], k)
        found = ranked(ranked(found, "query", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))), "query")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)],
                                      f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results.append(stored(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.union, results)
