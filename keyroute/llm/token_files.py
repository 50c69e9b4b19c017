"""Files of token ids with quick access to single documents.

Each document is one Zstandard frame, compressed on its own with a dictionary
shared by all files.  Layout, all numbers little-endian:

* ``TOKF``, the bytes per id (1 byte) and the SHA-256 of the dictionary
* the frames
* an index with one entry per document: where its frame starts, its id, its number of tokens
* the index's start and its number of entries, 8 bytes each

The dictionary lies beside the files, under its hash.  Files hold documents in
ascending order of id, and so do the files one after another.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from array import array
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm import dictionaries
from keyroute.llm.shared_files import new_file, open_file, open_store
from keyroute.llm.storage import new_folder, sample_by_hash, stored
from keyroute.llm.text import whole
from keyroute.llm.tokens import WordEncoder, word_encoder
from keyroute.session import reach_workers

MAGIC = b"TOKF"
HEADER = 37
ENTRY = np.dtype([("at", "<u8"), ("doc_id", "<i8"), ("n_tokens", "<u8")])
# The dictionary is trained on the beginnings of about this many documents, chosen by a hash of the id.
SAMPLE_DOCS = 1000


def train_dictionary(texts: DataFrame, tokenizer_file: str, end_id: int, id_type: str) -> bytes:
    """Dictionary for id arrays, from a sample of the column ``text``."""
    sample = sample_by_hash(texts, "doc_id", SAMPLE_DOCS).select(
        F.substring("text", 1, dictionaries.SAMPLE_BYTES).alias("text"))
    encoder = WordEncoder(tokenizer_file)
    return dictionaries.train([encoder.encode(r["text"], end_id).astype(id_type).tobytes() for r in sample.collect()])


def dictionary_path(folder: str, digest: str) -> str:
    return f"{folder}/{digest}.dict"


class TokenFile:
    """Reads one file: its index first, then single documents by position or all in order."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        head = file.read(HEADER)
        if head[:4] != MAGIC or head[5:] != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file, or one of another dictionary")
        self.file, self.id_type = file, f"<u{head[4]}"
        end = file.seek(0, 2)
        file.seek(end - 16)
        self.index_at, n = struct.unpack("<QQ", file.read(16))
        file.seek(self.index_at)
        self.index = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
        self.decoder = dictionaries.decompressor(dictionary)

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, k: int) -> np.ndarray:
        """Ids of the k-th document; reads no other."""
        if not 0 <= k < len(self.index):
            raise IndexError(k)
        start = int(self.index[k]["at"])
        end = int(self.index[k + 1]["at"]) if k + 1 < len(self.index) else self.index_at
        self.file.seek(start)
        return np.frombuffer(self.decoder.decompress(self.file.read(end - start)), self.id_type)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents into files in ``folder``; returns the stored list of files.

    Every document ends with ``end_id``; a null text is empty.  Rows with equal
    ids are ordered by a hash of their text.  Ids must be whole numbers; a null
    one comes first and is written as the smallest 64-bit number.
    """
    spark = docs.sparkSession
    reach_workers(spark)
    lowest = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), lowest).alias("doc_id"),
                        whole(F.col(text_col)).alias("text"))
    id_type = "<u2" if WordEncoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    dictionary = train_dictionary(texts, tokenizer_file, end_id, id_type)
    digest = hashlib.sha256(dictionary).digest()
    beside = dictionary_path(folder, digest.hex())
    store, inner = open_store(beside)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner) as file:
        file.write(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, encoder, total = word_encoder(tokenizer_file), dictionaries.compressor(dictionary), 0
        batch = next(batches, None)
        if batch is None:
            return
        first = (batch["doc_id"].iat[0], batch["tie"].iat[0]) if len(batch) else (0, 0)
        with new_file(folder, ".tokens") as (path, file):
            file.write(MAGIC + bytes([int(id_type[2])]) + digest)
            index = array("Q")
            while batch is not None:
                for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                    ids = words.encode(text, end_id)
                    index.extend((file.tell(), doc_id % (1 << 64), len(ids)))
                    file.write(encoder.compress(ids.astype(id_type).tobytes()))
                    total += len(ids)
                batch = next(batches, None)
            at = file.tell()
            file.write(index.tobytes() + struct.pack("<QQ", at, len(index) // 3))
        yield pd.DataFrame({"path": [path], "dictionary": [beside],
                            "first_id": [first[0]], "first_tie": [first[1]], "n_tokens": [total]})

    order = ["doc_id", "tie"]
    in_order = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(in_order.mapInPandas(write, "path string, dictionary string, first_id long, first_tie long, "
                                              "n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    reach_workers(files.sparkSession)
    # One row per file, so this window is small however long the documents are.
    before = Window.orderBy("first_id", "first_tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for entry in (e for batch in batches for e in batch.itertuples(index=False)):
            with open_file(entry.dictionary) as file:
                dictionary = file.read()
            with open_file(entry.path) as file:
                tokens = TokenFile(file, dictionary)
                counts = tokens.index["n_tokens"].astype(np.int64)
                read_back = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in tokens]
                lengths, sums = zip(*read_back, strict=True) if read_back else ((), ())
                yield pd.DataFrame({"doc_id": tokens.index["doc_id"], "start": entry.start + np.cumsum(counts) - counts,
                                    "n_tokens": lengths, "ids_crc32": sums})

    n = files.sparkSession.sparkContext.defaultParallelism * 4
    rows = placed.repartition(n, "path").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63)).cast("long")))


def token_file_round_trip(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the documents to token files in the shared folder and read every document back."""
    return read_token_files(write_token_files(docs, new_folder(docs.sparkSession, "tokens"), tokenizer_file, end_id))
