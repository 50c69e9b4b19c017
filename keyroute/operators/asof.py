"""As-of join of a keyed stream to a changelog.

Each stream row sees the change of its key that was current at the row's time:
the key's last change (by effective time, partition, offset) whose effective
time is at or before the row's time.  A change at the same time as the row
precedes it.  This is how a key-at-a-time processor that reads both inputs in
time order behaves, replayed over history as one batch job.

Plan: both inputs are unioned, partitioned by key (and by share of time for hot
keys, see :mod:`keyroute.operators.shares`), sorted by ``(time, side, partition, offset)`` with table rows first on ties,
and a running ``last(version, ignorenulls)`` carries the newest change forward
to every stream row.  One exchange, one sort, no pairs are formed.  The
version is a non-null struct even for a tombstone, so a delete is carried
forward as a delete instead of being skipped.  Each share of a hot key begins with
the change that was current before it.

Pass changes whose ``value`` has only the fields that are needed: it travels whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyroute.operators.shares import ROWS_PER_SHARE, carried_in, find_cuts, with_share

_NOT_FOUND = object()


def version_struct(changes: DataFrame, eff_col: str = "effective_time"):
    """The struct carried forward for each change."""
    return F.struct(
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col(eff_col).alias("effective_time"),
        F.col("timestamp").alias("timestamp"),
        F.col("value").isNull().alias("deleted"),
        F.col("value").alias("value"),
    )


def existence(changes: DataFrame) -> DataFrame:
    """``changes`` for lookups that only ask whether there is a value, not what it is."""
    return changes.withColumn("value", F.when(F.col("value").isNotNull(), F.lit(True)))


def asof_lookup(stream: DataFrame, changes: DataFrame, *, key: str = "key",
                time: str = "timestamp", eff_col: str = "effective_time",
                match_col: str = "match", cuts=_NOT_FOUND,
                rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Every stream row with a non-null ``key`` plus ``match_col``: the change
    current at ``time`` (struct of partition, offset, effective_time, timestamp,
    deleted, value), or null when the key had no change yet.

    ``changes`` needs ``key, value, partition, offset, timestamp`` and
    ``eff_col``.  ``cuts`` may pass the shares of hot keys (see ``find_cuts``) or
    None for none; by default they are found from both sides.
    """
    stream_cols = stream.columns
    version = version_struct(changes, eff_col)
    s = stream.filter(F.col(key).isNotNull())
    c = changes.filter(F.col("key").isNotNull())
    if cuts is _NOT_FOUND:
        both = s.select(F.col(key).alias("key"), F.col(time).alias("at")).unionByName(
            c.select("key", F.col("timestamp").alias("at")))
        cuts = find_cuts(both, "key", "at", rows_per_share)

    payload = F.struct(*[F.col(x) for x in stream_cols])
    s_rows = with_share(s, cuts, key, time).select(
        F.col(key).alias("_k"), F.col("_share"), F.col(time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_o"),
        payload.alias("_s"), F.lit(None).cast(c.select(version).schema[0].dataType).alias("_v"))
    no_payload = F.lit(None).cast(s.select(payload).schema[0].dataType).alias("_s")
    c = with_share(c.select("key", F.col(eff_col).alias("_t"), "partition", "offset", version.alias("_v")), cuts, "key", "_t")
    c_rows = c.select(F.col("key").alias("_k"), "_share", "_t", F.lit(0).alias("_side"),
                      F.col("partition").alias("_p"), F.col("offset").alias("_o"), no_payload, "_v")
    rows = s_rows.unionByName(c_rows)
    if cuts is not None:  # without a time of their own, these come first
        rows = rows.unionByName(carried_in(c, cuts, ["_t", "partition", "offset"], ["_v"]).select(
            F.col("key").alias("_k"), "_share", F.lit(None).cast("timestamp").alias("_t"), F.lit(0).alias("_side"),
            F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_o"), no_payload, "_v"))

    w = (Window.partitionBy("_k", "_share").orderBy("_t", "_side", "_p", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = rows.withColumn("_m", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_side") == 1)
    return merged.select(*[F.col(f"_s.{x}").alias(x) for x in stream_cols],
                         F.col("_m").alias(match_col))


def asof_join(stream: DataFrame, changes: DataFrame, **kw) -> DataFrame:
    """Inner as-of join: stream rows whose current change exists and is not a delete."""
    match_col = kw.get("match_col", "match")
    out = asof_lookup(stream, changes, **kw)
    return out.filter(F.col(match_col).isNotNull() & ~F.col(f"{match_col}.deleted"))
