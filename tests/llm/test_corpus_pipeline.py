"""The stages from raw documents to packed sequences, on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline
from keyroute.llm.secrets import secret_report

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "river stone morning letter garden window market silver winter bread travel music harbour yellow paper engine".split()


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(120))


# The password is made up for the test.
SECRET = prose(3) + ' password = "hunter2hunter2" ' + prose(4)
TEXTS = {
    1: prose(1), 2: prose(2), 3: prose(1).upper(), 4: prose(2).replace(" ", "\n", 7), 5: SECRET,
    6: None, 7: "", 8: "too short", 9: "buy now " * 50, 10: prose(10),
}


@pytest.fixture()
def tables(spark, tmp_path):
    def write(texts):
        docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], COLUMNS)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(i, 1, 0) for i, t in texts if t and len(t) > 500]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return write


def test_every_stage_takes_effect(spark, tables):
    base = tables([*TEXTS.items(), (10, TEXTS[10])])  # one row twice
    docs, left = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        left[name] = sorted(r.doc_id for r in docs.collect())
    assert left == {"quality rules": [1, 2, 3, 4, 5, 10, 10], "exact dedup": [2, 3, 4, 5, 10],
                    "near dedup": [2, 3, 5, 10], "secret scan": [2, 3, 5, 10]}
    assert "hunter2" not in docs.filter("doc_id = 5").first().text
    assert docs.filter("n_chars != char_length(text)").isEmpty()
    assert secret_report(docs).filter("n_assign > 0").isEmpty()
    pieces = corpus_pipeline.run(spark, base).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert sorted(r.doc_id for r in pieces) == [2, 3, 5, 10]
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in pieces)


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).isEmpty()
