"""The vectorised piece encoder against the library, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from keyroute.llm import piece_merges

PARTS = [" ", "  ", "a", "b", "th", "é", "日本", "😀", "\n", "\t", "▁", "1", "0", "=", "/", "<s>", "</s>", "<0x0A>", "İ", "ing",
         "x" * 5, " " * 40, "\x00", "﻿", "ß", "ation"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model_file):
    own, library = piece_merges.PieceEncoder(model_file), SentencePieceProcessor(model_file=model_file)
    pick = random.Random(7)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 60))) for _ in range(5000)]
    texts += [" " * n for n in range(70)] + ["a" * 999, "ab" * 500, "".join(pick.choices("ACGT", k=5000)), " " * 50_000]
    texts += ["".join(chr(pick.choice([pick.randint(1, 0xD7FF), pick.randint(0xE000, 0x1FFFF)])) for _ in range(40))
              for _ in range(500)]
    for text, packed in zip(texts, own.encode(texts), strict=True):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert own.decode(packed) == library.decode(ids)


def test_tables_with_nulls_repeats_and_other_columns(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    rows = [(1, None, "x"), (2, "", "x"), (3, "one two", "x"), (3, "one two", "x"), (None, "three ▁ ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = piece_merges.decode_ids(piece_merges.encode_texts(docs, model_file), model_file)
    assert found.columns == ["doc_id", "ids", "decoded"]
    got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found.collect())
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for _, t, _ in rows]
    assert got == sorted((r[0] or 0, i, library.decode(i)) for r, i in zip(rows, ids))
    assert piece_merges.decode_ids(piece_merges.encode_texts(docs.limit(0), model_file), model_file).count() == 0
