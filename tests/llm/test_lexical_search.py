"""Ranked search against a plain version that scores every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from keyroute.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding, found = Counter(term for _, c in counts for term in c), []
    for item, text in items:
        scores = []
        for doc, own in counts:
            score = 0
            for term in set(plain_terms(text)) & own.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                length = 100 - 50 + 50 * own.total() * n_docs // n_terms
                score += weight * (1000000000 * own[term] // (1000 * own[term] + 20 * length))
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.7))}" for _ in range(4000)] + ["É", "é", "THE", "the", "日本", "x-y", "don't"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 90)))) for i in range(900)]
    docs += [(i, docs[5][1]) for i in range(900, 1300)] + [(1300, None), (1301, ""), (1302, " .-"), (1303, "the " * 5000)]
    items = [(i, " ".join(pick.choices(words, k=20))) for i in range(40)]
    items += [(40, docs[5][1]), (41, None), (42, "zzz"), (43, "The the THE")]
    frames = (spark.createDataFrame([(*r, 1, 2) for r in rows], f"{name} long, text string, rank int, query int").repartition(5)
              for name, rows in (("doc_id", docs), ("item_id", items)))
    return docs, items, *frames


@pytest.mark.parametrize("block", [256, 10])
def test_search_equals_scoring_every_document(tables, monkeypatch, block):
    docs, items, doc_table, item_table = tables
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    found = lexical_search.search(doc_table, item_table, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 20)


def test_empty_tables_and_repeated_rows(tables):
    _, _, docs, items = tables
    assert lexical_search.search(docs.limit(0), items, 5).count() == 0
    assert lexical_search.search(docs, items.limit(0), 5).count() == 0
    twice = docs.filter("doc_id = 5").union(docs.filter("doc_id = 5"))
    rows = lexical_search.search(twice, items.filter("item_id = 40"), 5).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(rows)] == [(1, 5), (2, 5)]
