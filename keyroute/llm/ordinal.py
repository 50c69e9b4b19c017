"""Quality grades by ordinal regression on hashed text features.

A cumulative-link model: one score per text, from weights that all grades share,
and ordered thresholds between the grades.  The probability that a text's grade
is at least k is the logistic function of its score less the k-th threshold.
That gives the expected grade, and the probability of the top grade by which
documents are selected.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.storage import sample_by_hash
from keyroute.llm.text import whole
from keyroute.session import reach_workers

BUCKETS = 1 << 18
# The model is fitted on at most this many rated documents, chosen by a hash of the id.
MAX_RATED = 20_000
# Features in fewer rated documents than this get no weight.
MIN_DOCUMENTS = 5
MAX_WORDS = 1_000_000


class WordFeatures(dict):
    """Buckets of each word: one for its letters, without case, and one for its last two characters."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= MAX_WORDS:
            self.clear()
        bare = word.lower().strip(string.punctuation.encode())
        found = self[word] = (zlib.crc32(bare) % BUCKETS, zlib.crc32(b"end " + word[-2:]) % BUCKETS)
        return found


@lru_cache(maxsize=1)
def word_features() -> WordFeatures:
    return WordFeatures()


def features(text: str) -> np.ndarray:
    """Distinct buckets of the whole text; one of them tells how often its words repeat, in tenths."""
    words = text.encode().split()
    distinct = set(words)
    repeats = zlib.crc32(b"repeats %d" % (10 * len(distinct) // max(len(words), 1))) % BUCKETS
    return np.array(sorted({repeats}.union(*map(word_features().__getitem__, distinct))), np.int64)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of each grade from 1 up, or a better one, for each text's features."""
        scores = np.array([self.weights[r].sum() for r in rows])
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 200, rate: float = 0.05,
        shrink: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood with weights shrunk towards zero, by gradient steps over all rows."""
    common = np.bincount(np.concatenate(rows), minlength=BUCKETS) >= MIN_DOCUMENTS
    rows = [r[common[r]] for r in rows]
    lengths = np.array([len(r) for r in rows])
    names, flat = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), lengths)
    weights = np.zeros(len(names))
    shares = np.array([(grades >= k).mean() for k in range(1, n_grades)]).clip(1e-3, 1 - 1e-3)
    first = np.log(1 / shares - 1)  # rises with k, as fewer rows have the better grades
    params = np.concatenate([weights, first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    w = len(names)
    for step in range(1, steps + 1):
        gaps = np.exp(params[w + 1:])
        thresholds = params[w] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(owner, params[flat], len(rows))
        above = 1 / (1 + np.exp(thresholds - scores[:, None]))
        above = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        own = np.arange(len(rows))
        upper, lower = above[own, grades], above[own, grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        # Slopes of the log likelihood by the two thresholds around each row's grade.
        by_upper, by_lower = -upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.bincount(grades, by_upper, n_grades + 1)[1:n_grades] + np.bincount(
            grades + 1, by_lower, n_grades + 1)[1:n_grades]
        by_score = -(by_upper + by_lower)
        gradient = np.concatenate([
            np.bincount(flat, by_score[owner], w) / len(rows) - shrink * params[:w],
            [by_threshold.sum() / len(rows)],
            gaps * np.cumsum(by_threshold[::-1])[::-1][1:] / len(rows)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params = params + rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    full = np.zeros(BUCKETS)
    full[names] = params[:w]
    return OrdinalModel(full, params[w] + np.concatenate([[0], np.cumsum(np.exp(params[w + 1:]))]))


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id",
                   text_col: str = "text") -> OrdinalModel:
    """Fit on the documents that ``ratings`` (an id column, then ``grade`` from 0) rates.

    A null id or grade rates nothing, and of repeated ratings of one id one counts.
    If no document is rated, as in empty tables, all grades are equally likely.
    """
    reach_workers(docs.sparkSession)
    ids = ratings.toDF("rated_id", "grade").dropna().dropDuplicates(["rated_id"])
    sample = sample_by_hash(ids, "rated_id", MAX_RATED // 2)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [features(t).astype("<u4").tobytes() for t in batch["text"]]})

    rated = (docs.select(F.col(id_col).alias("rated_id"), whole(F.col(text_col)).alias("text"))
             .join(F.broadcast(sample), "rated_id").select("grade", "text")
             .mapInPandas(hashed, "grade int, found binary").toArrow().to_pandas())
    if rated.empty:
        grades = np.arange(1, n_grades)
        return OrdinalModel(np.zeros(BUCKETS), np.log(grades / (n_grades - grades)))
    rows = [np.frombuffer(f, "<u4").astype(np.int64) for f in rated["found"]]
    return fit(rows, rated["grade"].to_numpy(), n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, min_top: float = 0.5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: ``expected_grade``, ``top_probability`` and whether that is at least ``min_top``, as ``kept``.

    A null text has no words.  Repeated rows are each returned, an empty table gives
    none, and other columns are ignored.
    """
    reach_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        at_least = shared.value.at_least([features(t) for t in texts])
        return pd.DataFrame({"expected_grade": at_least.sum(axis=1), "top_probability": at_least[:, -1]})

    graded = docs.select(F.col(id_col).alias("doc_id"), grade(whole(F.col(text_col))).alias("graded"))
    return graded.select("doc_id", "graded.*", (F.col("graded.top_probability") >= min_top).alias("kept"))
