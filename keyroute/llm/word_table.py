"""Byte-pair encoding and decoding through a table of distinct words.

A word here is a run of white space with the text after it: byte-level
tokenizers never merge across its start, so a text's ids are those of its words
in order.  Each distinct word is encoded once.  Texts are decoded by looking up
their ids among the vocabulary's pieces.

The words that a sample of documents uses most, ``FREQUENT`` at most, go to all workers.
Other words are shuffled, so that all uses of one meet, and their ids join the
texts again by position.  None of them can be frequent, or the sample would have
had it.  Texts travel in chunks: a chunk's texts are compressed together, and it
sends for each of its other words once.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyroute.llm.storage import chosen_by_hash
from keyroute.llm.text import whole
from keyroute.llm.tokens import CHAR_OF, PLAIN, WHITE, byte_chars
from keyroute.session import reach_workers

SAMPLE_DOCS = 25_000
FREQUENT = 700_000
# A chunk ends with the text that takes it to this many characters.
CHUNK_CHARS = 2_000_000
# A worker forgets its encoded words beyond this many, which bounds the memory they take.
MAX_WORDS = 500_000
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def split_words(text: str) -> list[str]:
    """The words of ``text``, in order; joined they are the text."""
    # Where single spaces and line ends are all the white space, plain replacement finds the words faster.
    marked = text.replace(" ", "\0 ").replace("\n", "\0\n")
    if "\0 \0" in marked or "\0\n\0" in marked or not text.replace("\n", "").isprintable():
        return WORD.findall(text)
    return marked.split("\0")


@lru_cache
def pieces_and_numbers(tokenizer_file: str) -> tuple[pa.Array, pa.Array]:
    """By id: the bytes of its piece, and the id as a decimal number and a comma."""
    byte_of = {c: b for b, c in CHAR_OF.items()}
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(map(byte_of.__getitem__, piece))
    return pa.array(pieces, pa.large_binary()), pa.array([b"%d," % i for i in range(len(pieces))], pa.large_binary())


@lru_cache
def word_coder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from a word to its ids, as unsigned 32-bit numbers."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge = tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        if plain := PLAIN.fullmatch(word):
            ids = [t.id for part in plain.groups() if part for t in merge(byte_chars(part))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return encode


class WordIds(dict):
    """Ids by frequent word; those of a chunk's other words are in ``others`` while it is worked on."""

    others: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.others[word]


# This worker's frequent words, by the broadcast they came in: one at a time, as they take much memory.
HELD: dict[object, WordIds] = {}


def frequent_words(shared) -> WordIds:
    if shared not in HELD:
        HELD.clear()
        HELD[shared] = WordIds((word.as_py(), ids.as_py())
                               for word, ids in zip(shared.value["word"], shared.value["ids"], strict=True))
    return HELD[shared]


def look_up(table: pa.Array, ids: np.ndarray, ends: np.ndarray) -> list[memoryview]:
    """What ``table`` has for the ids of each text, joined; ``ends`` says where each text's ids end."""
    if not len(ids):
        return [memoryview(b"")] * len(ends)
    _, starts, found = table.take(pa.array(ids)).buffers()
    at = np.frombuffer(starts, np.int64)[np.concatenate([[0], ends])].tolist()
    return [memoryview(found)[start:end] for start, end in pairwise(at)]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Runs of documents of about ``CHUNK_CHARS`` characters: their ids and texts."""
    for batch in batches:
        texts, start, size = batch["text"].to_pylist(), 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK_CHARS or end == len(texts):
                yield batch["doc_id"].slice(start, end - start), texts[start:end]
                start, size = end, 0


def chunk_key(texts: list[str]) -> bytes:
    """Names a chunk by its texts, so that it has the same name whenever it is computed."""
    digest = hashlib.sha256(array("q", map(len, texts)).tobytes())
    for text in texts:
        digest.update(text.encode())
    return digest.digest()


def squeeze(values: list) -> bytes:
    """A list of strings or byte strings in little space, for this job's own exchanges."""
    return zstandard.compress(pickle.dumps(values))


def unsqueeze(packed: bytes) -> list:
    return pickle.loads(zstandard.decompress(packed))


def other_words(texts: list[list[str]], known: dict, groups: int) -> dict[int, list[str]]:
    """The distinct words that are not in ``known``, sorted, by the group that encodes them."""
    found = defaultdict(list)
    for word in sorted(w for w in set().union(*texts) if w not in known):
        found[zlib.crc32(word.encode()) % groups].append(word)
    return found


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids, joined by commas, and of the decoded
    text.  A null text is empty and has no ids.  Repeated rows are each returned.
    ``docs`` is read more than once and must give the same rows in the same order:
    a stored table does.
    """
    spark = docs.sparkSession
    reach_workers(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    # Several groups of words for each task that encodes them, so that the tasks are alike.
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses = Counter(w for t in batch["text"] for w in split_words(t))
            yield pd.DataFrame({"word": list(uses), "uses": list(uses.values())})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=[*map(word_coder(tokenizer_file), batch["word"])])

    sample = chosen_by_hash(texts, "doc_id", SAMPLE_DOCS).select("text")
    table = (sample.mapInPandas(split, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
             .orderBy(F.desc("uses"), "word").limit(FREQUENT).select("word")
             .repartition("word").mapInPandas(encode, "word string, ids binary").toArrow())
    shared = spark.sparkContext.broadcast(table)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent_words(shared)
        for _, own in chunks(batches):
            found = other_words([*map(split_words, own)], known, groups)
            yield pa.record_batch({"chunk": pa.array([chunk_key(own)] * len(found), pa.binary()),
                                   "word_group": pa.array(list(found), pa.int32()),
                                   "words": pa.array(map(squeeze, found.values()), pa.binary())})

    def encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded, group, encode_word = {}, None, word_coder(tokenizer_file)
        for batch in batches:
            out = []
            for other, words in zip(batch["word_group"].to_pylist(), batch["words"].to_pylist(), strict=True):
                if other != group or len(coded) > MAX_WORDS:  # sorted, so no later group has these words
                    coded, group = {}, other
                words = unsqueeze(words)
                for word in words:
                    if word not in coded:
                        coded[word] = encode_word(word)
                out.append(squeeze([coded[word] for word in words]))
            yield pa.record_batch({"chunk": batch["chunk"], "word_group": batch["word_group"],
                                   "ids": pa.array(out, pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, own in chunks(batches):
            yield pa.record_batch({
                "chunk": pa.array([chunk_key(own)], pa.binary()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), doc_ids),
                "packed": pa.array([squeeze(own)], pa.binary())})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (pieces, numbers) = frequent_words(shared), pieces_and_numbers(tokenizer_file)
        for batch in batches:
            for doc_ids, packed, found in zip(*batch.columns, strict=True):
                own = [*map(split_words, unsqueeze(packed.as_py()))]
                ids_of = {f["word_group"]: f["ids"] for f in found.as_py() or []}
                known.others = {word: ids for group, words in other_words(own, known, groups).items()
                                for word, ids in zip(words, unsqueeze(ids_of[group]), strict=True)}
                coded = [b"".join(map(known.__getitem__, words)) for words in own]
                n_tokens = np.array([len(ids) // 4 for ids in coded])
                ids, ends = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(n_tokens)
                ids_sha256 = [hashlib.sha256(part[:-1]).hexdigest() for part in look_up(numbers, ids, ends)]
                decoded_sha256 = [hashlib.sha256(str(part, "utf-8", "replace").encode()).hexdigest()
                                  for part in look_up(pieces, ids, ends)]
                yield pa.record_batch({"doc_id": doc_ids.values, "n_tokens": pa.array(n_tokens, pa.int64()),
                                       "ids_sha256": ids_sha256, "decoded_sha256": decoded_sha256})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rare = (texts.mapInArrow(others, "chunk binary, word_group int, words binary")
            .repartition("word_group").sortWithinPartitions("word_group")
            .mapInArrow(encode_groups, "chunk binary, word_group int, ids binary"))
    rare = rare.groupBy("chunk").agg(F.collect_list(F.struct("word_group", "ids")).alias("others"))
    packed = texts.mapInArrow(pack, f"chunk binary, doc_ids array<{id_type}>, packed binary")
    return packed.join(rare, "chunk", "left").select("doc_ids", "packed", "others").mapInArrow(
        assemble, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
