"""Harmonic packing of documents into training sequences with little padding.

A piece of a document belongs to class k if k such pieces, and not one more, fit into
a sequence, and each sequence of class k holds exactly k pieces.  A document gives
full sequences first.  What is left stays whole if it nearly fills its share of a
sequence; otherwise a piece that fills its share is cut off, and the same holds for
the rest.  No cut makes a piece shorter than ``SHORTEST``.

Which sequence a piece goes to depends only on its number within its class.
Workers number their own pieces, each from where the blocks before it end, so
they fill sequences independently.  The fewer than k pieces that class k has left
over at the end, which don't grow in number with the documents, fill their sequences
together.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.storage import stored
from keyroute.llm.text import whole
from keyroute.llm.tokens import word_encoder
from keyroute.session import reach_workers

CAPACITY = 4096
BLOCKS = 1024
PIECES = "doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
# The shortest piece that a cut may make, and the part of its share that a piece may leave empty.
SHORTEST = 64
SLACK = 0.05


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths that add up to ``n_tokens``: ``capacity`` as often as it fits, then falling shares of it."""
    full, rest = divmod(n_tokens, capacity)
    lengths = [capacity] * full
    while rest:
        share = capacity // (capacity // rest)
        most = rest - SHORTEST
        # The greatest share that leaves enough for another piece.
        cut = capacity // -(-capacity // most) if most > 0 else 0
        if share - rest <= SLACK * share or cut < SHORTEST:
            return [*lengths, rest]
        lengths.append(cut)
        rest -= cut
    return lengths


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                  id_col: str, text_col: str) -> DataFrame:
    """One row per piece of every encoded document."""
    reach_workers(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids, start = encoder.encode(text, end_id), 0
                for length in piece_lengths(len(ids), capacity):
                    rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids)))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    return texts.mapInPandas(cut, PIECES.format(id_type=texts.schema["doc_id"].dataType.simpleString()))


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the stored ``pieces``."""
    in_class = F.floor(F.lit(capacity) / F.col("length")).alias("per_sequence")
    blocked = pieces.select("*", in_class, F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(BLOCKS)).alias("block"))
    # At most BLOCKS rows per class: how many pieces the earlier blocks hold, and all blocks.
    per_class = Window.partitionBy("per_sequence")
    earlier = per_class.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocked.groupBy("per_sequence", "block").agg(F.count("*").alias("n")).select(
        "per_sequence", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(per_class) / F.col("per_sequence")).alias("full")), "piece-counts")
    # One row per class in the single partition of this window.
    before = Window.orderBy("per_sequence").rowsBetween(Window.unboundedPreceding, -1)
    classes = stored(blocks.select("per_sequence", "full").distinct()
                     .withColumn("first_sequence", F.coalesce(F.sum("full").over(before), F.lit(0))), "piece-classes")
    n_full = classes.agg(F.sum("full")).first()[0] or 0

    own = Window.partitionBy("per_sequence", "block").orderBy("doc_id", "start", "ids_crc32")
    ranked = (blocked.join(F.broadcast(blocks.drop("full")), ["per_sequence", "block"])
              .withColumn("rank", F.col("before") + F.row_number().over(own) - 1)
              .join(F.broadcast(classes), "per_sequence")
              .withColumn("sequence_id", F.col("first_sequence") + F.floor(F.col("rank") / F.col("per_sequence"))))
    ranked = stored(ranked.select(*pieces.columns, "rank", "sequence_id",
                                  (F.col("rank") < F.col("full") * F.col("per_sequence")).alias("in_full")), "ranked-pieces")
    in_sequence = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    filled = ranked.filter("in_full").select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"))

    def fill(rest: pd.DataFrame) -> pd.DataFrame:
        """The longest pieces first, each into the fullest sequence that has room for it."""
        rest = rest.sort_values(["length", "start", "ids_crc32"], ascending=False, kind="stable")
        room: list[tuple[int, int]] = []  # free tokens and number of the sequences so far, in order
        places, new = [], count()
        for length in rest["length"].tolist():
            at = bisect_left(room, (length, 0))
            free, sequence = room.pop(at) if at < len(room) else (capacity, next(new))
            places.append((sequence, capacity - free))
            insort(room, (free - length, sequence))
        return rest.assign(sequence_id=[n_full + s for s, _ in places], offset=[o for _, o in places])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    rest = (ranked.filter("NOT in_full").select(*pieces.columns).groupBy()
            .applyInPandas(fill, f"{columns}, sequence_id long, offset long"))
    return filled.union(rest)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document and place there, and its sequence and place in it.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    A null text is empty and gives one piece with just the end token.  Repeated
    rows are separate documents.  Sequences are to be padded to ``capacity``.
    """
    pieces = cut_documents(docs, tokenizer_file, end_id, capacity, id_col, text_col)
    return place(stored(pieces, "pieces"), capacity)
