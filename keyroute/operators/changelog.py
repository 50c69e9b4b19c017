"""Changelog semantics shared by every table-backed job.

A changelog row is ``key, value, partition, offset, timestamp``; a null
``value`` is a tombstone.  Producer timestamps can run backwards, so each
change gets an *effective time*: the running maximum of ``timestamp`` over the
key's rows so far in offset order within its partition.  A key's changes are
ordered by ``(effective time, partition, offset)``; the last one decides the
table row, and a tombstone removes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.operators.running import DEFAULT_BLOCK, running_max

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record: rows equal in topic, partition and offset are copies."""
    cols = id_cols or [c for c in RECORD_ID if c in df.columns]
    return df.dropDuplicates(cols)


def keyed(df: DataFrame) -> DataFrame:
    """Rows with a record key; rows without one are never part of a table."""
    return df.filter(F.col("key").isNotNull())


def with_effective_time(changes: DataFrame, out_col: str = "effective_time",
                        block_size: int = DEFAULT_BLOCK, distinct: bool = False) -> DataFrame:
    """Add the effective time of every change (see module doc).

    Computed per (key, partition) in offset blocks, so a key that dominates a
    partition is still spread over many tasks.  With ``distinct``, copies of a
    record (same partition and offset) are reduced to one in the same shuffle.
    """
    return running_max(changes, ["key", "partition"], "offset", "timestamp", out_col,
                       inclusive=True, block_size=block_size, dedupe_on=["offset"] if distinct else None)


def change_order(eff_col: str = "effective_time") -> list[str]:
    """Columns that order one key's changes."""
    return [eff_col, "partition", "offset"]


def fold_latest(changes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Fold a changelog into its latest row per key, tombstones kept.

    Within one (key, partition) the effective time never decreases with the
    offset, so the change with the largest offset is that partition's last,
    and its effective time is simply the largest timestamp there.  The fold is
    therefore two partial aggregations (per key and partition, then per key)
    with no window and no sort of a whole key: a hot key is combined map-side.

    Returns ``key, value, partition, offset, timestamp, effective_time`` plus
    ``carry`` columns of the deciding change.  ``value`` is null when the last
    change is a tombstone.
    """
    return latest_of_partitions(last_per_partition(changes, carry), carry)


def last_per_partition(changes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The first step of the fold: per key and partition, the last change and its effective time."""
    rec = F.struct("offset", "value", "timestamp", *(carry or []))
    return (keyed(changes).groupBy("key", "partition")
            .agg(F.max("timestamp").alias("effective_time"), F.max_by(rec, "offset").alias("last")))


def latest_of_partitions(per_part: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The second step of the fold: of each key's partitions, the one that decides."""
    extra = carry or []
    winner = F.struct("effective_time", "partition", "last")
    per_key = (per_part.groupBy("key")
               .agg(F.max_by(winner, F.struct("effective_time", "partition",
                                              F.col("last.offset"))).alias("w")))
    return per_key.select(
        "key",
        F.col("w.last.value").alias("value"),
        F.col("w.partition").alias("partition"),
        F.col("w.last.offset").alias("offset"),
        F.col("w.last.timestamp").alias("timestamp"),
        F.col("w.effective_time").alias("effective_time"),
        *[F.col(f"w.last.{c}").alias(c) for c in extra],
    )


def fold_latest_ordered(changes: DataFrame, eff_col: str = "effective_time",
                        carry: list[str] | None = None) -> DataFrame:
    """Fold changes that already carry an effective time (e.g. a filtered subset).

    One partial aggregation per key ordered by (effective time, partition, offset).
    """
    extra = carry or []
    rec = F.struct(F.col(eff_col).alias("effective_time"), "partition", "offset",
                   "value", "timestamp", *extra)
    per_key = (keyed(changes).groupBy("key")
               .agg(F.max_by(rec, F.struct(*change_order(eff_col))).alias("w")))
    return per_key.select("key", *[F.col(f"w.{c}").alias(c) for c in
                                   ["value", "partition", "offset", "timestamp",
                                    "effective_time", *extra]])


def live(table: DataFrame) -> DataFrame:
    """Drop keys whose deciding change is a tombstone."""
    return table.filter(F.col("value").isNotNull())


def snapshot(changes: DataFrame) -> DataFrame:
    """The current table of a changelog: live keys with their deciding change."""
    return live(fold_latest(changes))


def flatten_value(df: DataFrame, value_col: str = "value", prefix: str = "") -> list:
    """Columns selecting every field of struct ``value_col`` at top level."""
    fields = df.schema[value_col].dataType.fieldNames()
    return [F.col(f"{value_col}.{f}").alias(prefix + f) for f in fields]
