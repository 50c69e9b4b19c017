"""Log and consumer-progress jobs: commits, lag, resume points, gaps, lateness, skew."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyroute.operators.changelog import distinct_records
from keyroute.operators.running import running_max
from keyroute.sources.tables import read_table

ORDER_TOPIC = "shop.orders"
ENRICHED_TOPIC = "shop.orders-enriched"
DEFAULT_GROUP = "order-enricher"
# Ranges of partitions whose commits reach the scan as filters.
MAX_RANGES = 64


def current_commits(commits: DataFrame) -> DataFrame:
    """Current commit per (group, topic, partition): latest commit_time, ties by
    the larger offset; a later rewind still wins."""
    rec = F.struct("committed_offset", "commit_time", "metadata")
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by(rec, F.struct("commit_time", "committed_offset")).alias("c"),
                 F.count(F.lit(1)).alias("commits"))
            .select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed_offset"),
                    F.col("c.commit_time").alias("commit_time"), F.col("c.metadata").alias("metadata"),
                    "commits"))


def latest_commits(spark: SparkSession, base: str) -> DataFrame:
    """Current committed offset of every consumer group on every topic partition."""
    return current_commits(read_table(spark, base, "committed_offsets"))


def _maybe_pending(topic: str, starts: dict[int, int]) -> Column:
    """Whether a record of ``topic`` can be pending, in comparisons that parquet scans understand.

    ``starts`` has the commit of each partition.  Where there are many, neighbours share the lowest one.
    """
    partition, ordered = F.col("partition"), sorted(starts)
    found = partition.isNull() | (partition < ordered[0]) | (partition > ordered[-1])
    size, before = math.ceil(len(ordered) / MAX_RANGES), ordered[0] - 1
    for i in range(0, len(ordered), size):
        run = ordered[i:i + size]
        inside = (partition > before) & (partition <= run[-1])
        if run[-1] - before == len(run):  # else some partition between them has no commit
            inside &= F.col("offset") >= min(starts[p] for p in run)
        found, before = found | inside, run[-1]
    return (F.col("topic") == topic) & found


def pending_records(log: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records of ``log`` at or after the group's current commit of their
    partition; every record of a partition the group never committed.

    The commit table has one row per topic partition of one group, so it is
    bounded by the topic's partition count and is broadcast.  Its offsets also
    reach the scan: over files sorted by partition and offset, those read before are skipped.
    """
    c = (commits.filter((F.col("group_id") == group_id) & F.col("committed_offset").isNotNull())
         .select("topic", "partition", F.col("committed_offset").alias("_from")).dropna())
    starts: dict[str, dict[int, int]] = {}
    for topic, partition, start in c.collect():
        starts.setdefault(topic, {})[partition] = start
    other_topic = reduce(and_, [F.col("topic") != topic for topic in starts], F.lit(True))
    maybe = reduce(or_, [_maybe_pending(*own) for own in starts.items()], F.col("topic").isNull() | other_topic)
    j = log.filter(maybe).join(F.broadcast(c), ["topic", "partition"], "left")
    return (j.filter(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
            .select(*log.columns))


def resume_from_commits(spark: SparkSession, base: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Order records a consumer group still has to read after a stop."""
    commits = current_commits(read_table(spark, base, "committed_offsets"))
    orders = read_table(spark, base, "order_log").filter(F.col("topic") == ORDER_TOPIC)
    return pending_records(orders, commits, group_id)


def log_ends(log: DataFrame) -> DataFrame:
    """Log end offset (1 + largest offset) per topic partition."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each group is behind the end of each order and enriched-order partition."""
    ends = (log_ends(read_table(spark, base, "order_log").filter(F.col("topic") == ORDER_TOPIC))
            .unionByName(log_ends(read_table(spark, base, "enriched_log")
                                  .filter(F.col("topic") == ENRICHED_TOPIC))))
    commits = read_table(spark, base, "committed_offsets")
    groups = commits.select("group_id", "topic").distinct()
    current = current_commits(commits).select("group_id", "topic", "partition", "committed_offset")
    j = groups.join(ends, "topic").join(current, ["group_id", "topic", "partition"], "left")
    lag = F.greatest(F.col("log_end") - F.coalesce(F.col("committed_offset"), F.lit(0)), F.lit(0))
    return j.select("group_id", "topic", "partition", "log_end", "committed_offset", lag.alias("lag"))


def late(log: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than some record before them in the same
    partition, with that high-water mark and the lateness in whole milliseconds.

    The running maximum is computed in offset blocks, so a topic partition (a
    single ordered sequence of arbitrary length) is spread over many tasks.
    """
    hw = running_max(log, ["topic", "partition"], "offset", "timestamp", "high_water", inclusive=False,
                     dedupe_on=["offset"])
    lateness = F.floor((F.unix_micros("high_water") - F.unix_micros("timestamp")) / 1000).cast("long")
    return (hw.filter(F.col("timestamp") < F.col("high_water"))
            .select("topic", "partition", "offset", "key", "timestamp", "high_water",
                    lateness.alias("lateness_ms")))


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Order records written after a record with a later producer timestamp."""
    return late(read_table(spark, base, "order_log")).drop("topic")


def approx_lateness_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Lateness quantiles (p50, p90, p99) of late order records per partition,
    from a mergeable quantile sketch (rank error about 1/accuracy)."""
    lt = late(read_table(spark, base, "order_log"))
    q = F.percentile_approx(F.col("lateness_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (lt.groupBy("partition").agg(F.count(F.lit(1)).alias("late_records"), q.alias("q"))
            .select("partition", "late_records", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")))


def hot_keys(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Top ``k`` keys by share of the order stream (the skew plan for keyed work)."""
    log = read_table(spark, base, "order_log")
    total = log.count()
    top = (log.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
           .orderBy(F.desc("records"), F.asc("key")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("records"), F.asc("key"))).cast("int")
    return top.select(rank.alias("rank"), "key", "records",
                      (F.col("records") / F.lit(float(total) if total else None)).alias("share"))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition of every dump: missing offsets, repeated offsets and
    offsets whose copies disagree.

    Copies are compared through two independent 64-bit hashes of the whole row,
    with a flag for each null, as hashes skip nulls: an offset conflicts when its rows do not all share the
    same hashes.  The per-offset aggregation then carries a few longs instead
    of whole rows through the shuffle.
    """
    per_offset = None
    for name in ("order_log", "product_log", "endpoint_log", "enriched_log", "wire_log"):
        t = read_table(spark, base, name)
        value = t.schema["value"].dataType
        fields = [f"value.{f}" for f in value.fieldNames()] if isinstance(value, T.StructType) else []
        cols = [F.col(c) for c in t.columns] + [F.col(c).isNull() for c in [*t.columns, *fields]]
        h1, h2 = F.xxhash64(*cols), F.xxhash64(F.lit("second"), *cols)
        g = (t.groupBy("topic", "partition", "offset")
             .agg(F.count(F.lit(1)).alias("n"),
                  ((F.min(h1) != F.max(h1)) | (F.min(h2) != F.max(h2))).alias("conflict")))
        per_offset = g if per_offset is None else per_offset.unionByName(g)
    return (per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_offsets"),
        (F.max("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_offsets"),
        F.count(F.when(F.col("conflict"), 1)).alias("conflicting")))


def publish_report(spark: SparkSession, base: str, table: str = "wire_log") -> DataFrame:
    """What a written topic holds per partition: records, tombstones, offset range."""
    t = read_table(spark, base, table)
    # without the messages' bodies, which would be shuffled
    d = distinct_records(t.select("topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("no_value")))
    return d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("no_value").alias("tombstones"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_timestamp"))
