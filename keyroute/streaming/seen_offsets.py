"""Exact deduplication of a stream of log records by the offsets already seen.

A record is known by its topic, partition and offset.  What was seen is kept as ranges
of offsets, not as the offsets themselves: a log that is read in order needs one range
for each block, however many records the block has.  Blocks also spread a partition of
any length over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.session import reach_workers

BLOCK = 1 << 18
PLACE = ["topic", "partition", "block"]
RANGES = "array<struct<start: bigint, end: bigint>>"
SEEN = f"topic string, partition int, block bigint, ranges {RANGES}"


def merged(ranges: Iterable[tuple[int, int]], offsets: Iterable[int]) -> list[tuple[int, int]]:
    """``ranges`` (end exclusive) with ``offsets`` added: sorted, and as few as possible."""
    out: list[tuple[int, int]] = []
    for start, end in sorted([*ranges, *((o, o + 1) for o in offsets)]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _in_blocks(log: DataFrame) -> DataFrame:
    return log.withColumn("block", F.floor(F.col("offset") / BLOCK))


def first_reads(log: DataFrame, seen: DataFrame) -> DataFrame:
    """The records of ``log`` whose offsets are not in ``seen``, each once."""
    known = seen.select(*PLACE, F.inline("ranges")).withColumnRenamed("start", "offset")
    # A range stands before the records that it covers, also before that at its start.
    order = Window.partitionBy(*PLACE).orderBy("offset", F.col("end").desc_nulls_last())
    rows = (_in_blocks(log).unionByName(known, allowMissingColumns=True)
            .withColumn("seen_to", F.max("end").over(order)).withColumn("before", F.lag("offset").over(order)))
    new = F.coalesce(F.col("seen_to") <= F.col("offset"), F.lit(True)) & ~F.col("before").eqNullSafe(F.col("offset"))
    return rows.filter(F.col("end").isNull() & new).select(*log.columns)


def seen_with(seen: DataFrame, new: DataFrame) -> DataFrame:
    """``seen`` with the offsets of the records ``new``, none of which it has yet."""
    reach_workers(new.sparkSession)
    place = Window.partitionBy(*PLACE).orderBy("offset")
    runs = (_in_blocks(new).select(*PLACE, "offset", (F.col("offset") - F.row_number().over(place)).alias("run"))
            .groupBy(*PLACE, "run").agg(F.min("offset").alias("start"), (F.max("offset") + 1).alias("end")))
    ranges = seen.select(*PLACE, F.inline("ranges")).unionByName(runs.drop("run")).groupBy(*PLACE).agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"))
    return ranges.withColumn("ranges", F.udf(lambda found: merged(found, ()), RANGES)("ranges"))
