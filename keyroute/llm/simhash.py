"""Near-duplicate groups by SimHash fingerprints and a covering code.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits have a word
halfway between them.  The anchors are the words of the Hamming code on 63 of
the bits: every word lies within one bit of an anchor (the covering radius).
So both fingerprints lie within one bit plus half of ``max_bits``, rounded up,
of a common anchor.  Each distinct fingerprint is copied to every anchor within
that distance and compared only with those at the same anchor.  At two bits that
is at most 32 anchors for a fingerprint and 4,034 fingerprints at an anchor,
however many documents there are and however alike they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.components import connected_components
from keyroute.llm.storage import numbered, stored
from keyroute.llm.text import whole
from keyroute.session import reach_workers

HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 without words."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, n, 1 << 16)):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` as a signed 64-bit column ``name``."""
    reach_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64)

    return docs.withColumn(name, fingerprints(whole(F.col(text_col))))


@lru_cache
def flips_to_anchors(distance: int) -> list[np.ndarray]:
    """By syndrome, the masks of at most ``distance`` bits that turn a word into an anchor."""
    masks: list[list[int]] = [[] for _ in range(64)]
    for size in range(distance + 1):
        for positions in combinations(range(1, 64), size):
            masks[reduce(xor, positions, 0)].append(sum(1 << (p - 1) for p in positions))
    return [np.array(m, np.uint64) for m in masks]


def syndromes(words: np.ndarray) -> np.ndarray:
    """XOR of the positions 1 to 63 of each word's set bits; 0 for an anchor."""
    out = np.zeros(len(words), np.int64)
    for k in range(6):
        mask = np.uint64(sum(1 << (p - 1) for p in range(1, 64) if p >> k & 1))
        out |= (np.bitwise_count(words & mask).astype(np.int64) & 1) << k
    return out


def to_anchors(words: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``(anchors, words)``: every word beside each anchor within ``distance``."""
    low = np.uint64((1 << 63) - 1)
    found, kept = [], []
    for s, own in pd.Series(words).groupby(syndromes(words)):
        flips = flips_to_anchors(distance)[s]
        found.append(((own.to_numpy() & low)[:, None] ^ flips).ravel())
        kept.append(np.repeat(own.to_numpy(), len(flips)))
    return np.concatenate(found), np.concatenate(kept)


def links_at_anchor(words: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the words at one anchor, the smallest that it reaches over links among them."""
    near = np.bitwise_count(words[:, None] ^ words) <= max_bits
    reach = np.arange(len(words))
    while True:
        least = np.where(near, reach, len(words)).min(axis=1)
        if (least == reach).all():
            return words[reach]
        reach = least


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of column ``print`` as all links would."""

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                anchors, words = to_anchors(batch["print"].to_numpy().view(np.uint64), 1 + (max_bits + 1) // 2)
                yield pd.DataFrame({"anchor": anchors.view(np.int64), "print": words.view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"anchor": [], "print": []}, dtype=np.int64)
        for batch in _with_end(batches):
            rows = rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            anchors = rows["anchor"].to_numpy()
            starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(rows) else np.array([], int)
            ends = np.r_[starts[1:], len(rows)]
            if batch is not None and len(starts):  # the last anchor may go on in the next batch
                rest, starts, ends = rows.iloc[starts[-1]:], starts[:-1], ends[:-1]
            words, links = rows["print"].to_numpy().view(np.uint64), []
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                own = words[a:b]
                least = links_at_anchor(own, max_bits)
                links.append(np.stack([own, least])[:, own != least])
            if links:
                a, b = np.concatenate(links, axis=1).view(np.int64)
                yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    near = prints.repartition("print").mapInPandas(replicate, "anchor long, print long")
    return (near.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "a long, b long").distinct())


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches, then None."""
    yield from batches
    yield None


def group_prints(rows: DataFrame, max_bits: int) -> DataFrame:
    """``(print, root, component_id)`` for the stored ``(doc_id, print)``.

    ``root`` is the group's own fingerprint, which no other group has;
    ``component_id`` is its smallest id, which others share if ids repeat.
    """
    firsts = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = fingerprint_links(firsts.select("print"), max_bits)
    roots = connected_components(links)
    linked = stored(firsts.join(roots, firsts["print"] == roots["node"]).select("print", "root", "first_id"), "linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(stored(smallest, "groups"), "root").select("print", "root", "component_id")
    return firsts.join(linked, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), F.coalesce("component_id", "first_id").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of the documents reachable over links of
    at most ``max_bits`` differing bits.  Null and blank texts have fingerprint
    zero and link like any other; null ids only count where a group has no other.
    """
    rows = stored(with_fingerprints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                                    "text", shingle_words, "print").drop("text"), "document-prints")
    groups = stored(group_prints(rows, max_bits), "print-groups")
    return rows.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Ids may repeat: documents that share one are still told apart by their texts.
    """
    whole_rows, row = numbered(docs, "documents")
    rows = stored(with_fingerprints(
        whole_rows.select(F.col(id_col).alias("doc_id"), F.col(row).alias("row"), F.col(text_col).alias("text")),
        "text", shingle_words, "print").drop("text"), "document-prints")
    groups = stored(group_prints(rows.select("doc_id", "print"), max_bits), "print-groups")
    firsts = (rows.join(groups, "print")
              .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("root").agg(F.min("row").alias(row)))
    return whole_rows.join(firsts.select(row), row, "left_semi").select(docs.columns)
