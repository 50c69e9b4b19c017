"""Order enrichment jobs: snapshot, as-of and replay joins, misses and diffs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.functions.time import utc_day
from keyroute.operators.asof import asof_lookup, existence
from keyroute.operators.changelog import fold_latest, keyed, with_effective_time
from keyroute.operators.enrich import (ENRICHED_FIELDS, Joiner, Mapper, by_product_id, enrich, enrich_asof,
                                       flat_endpoint, messages, order_product, route_asof, stream_rows)
from keyroute.operators.running import running_count
from keyroute.operators.shares import find_cuts, with_share
from keyroute.plans.offsets import current_commits, pending_records
from keyroute.plans.snapshots import stored_snapshot
from keyroute.session import scratch_dir, store
from keyroute.sources.tables import read_table

ENRICHER_GROUP = "order-enricher"


def _enriched_columns(df: DataFrame) -> list:
    return ["key", F.col("value.order_id").alias("order_id"), F.col("value.price").alias("price"),
            F.col("value.product_id").alias("product_id"), F.col("value.product_name").alias("product_name"),
            F.col("value.product_price").alias("product_price"),
            F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset")]


def product_changes(spark: SparkSession, base: str) -> DataFrame:
    """Keyed product changes with effective time."""
    return with_effective_time(keyed(read_table(spark, base, "product_log")))


def endpoint_changes(spark: SparkSession, base: str) -> DataFrame:
    """Keyed endpoint changes with effective time."""
    return with_effective_time(keyed(read_table(spark, base, "endpoint_log")))


def join_products(spark: SparkSession, base: str) -> DataFrame:
    """Enrich orders with the product under their record key from the final
    product snapshot (never matching on the order's own product_id)."""
    e = enrich(read_table(spark, base, "order_log"), stored_snapshot(spark, base, "product_log"))
    return e.select(*_enriched_columns(e))


def project_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Enriched-order records (key, OrderProduct) from orders and the product snapshot."""
    e = enrich(read_table(spark, base, "order_log"), stored_snapshot(spark, base, "product_log"))
    return e.select("key", "value")


def join_asof(spark: SparkSession, base: str) -> DataFrame:
    """Join each order to the product version current at the order's time."""
    e = enrich_asof(read_table(spark, base, "order_log"), product_changes(spark, base))
    return e.select(*_enriched_columns(e), "product_offset")


def enrich_misses(spark: SparkSession, base: str) -> DataFrame:
    """Orders dropped for lack of a current product, counted per key, UTC day and reason."""
    orders = stream_rows(read_table(spark, base, "order_log")).select("key", "timestamp")
    changes = existence(product_changes(spark, base))
    looked = asof_lookup(orders, changes)
    known = changes.select("key").distinct().withColumn("_known", F.lit(True))
    # counted before the join, so a key with many orders brings only a few rows to it
    missed = (looked.filter(F.col("match").isNull() | F.col("match.deleted"))
              .select("key", utc_day(F.col("timestamp")).alias("day"), F.col("match").isNotNull().alias("_deleted"))
              .groupBy("key", "day", "_deleted").agg(F.count(F.lit(1)).alias("missed")))
    reason = (F.when(F.col("_deleted"), F.lit("deleted"))
              .when(F.col("_known").isNotNull(), F.lit("no_product_yet"))
              .otherwise(F.lit("unknown_key")))
    return missed.join(known, "key", "left").select("key", "day", reason.alias("reason"), "missed")


def snapshot_asof_diff(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose product differs between the as-of join and the final snapshot."""
    orders = stream_rows(read_table(spark, base, "order_log"))
    log = existence(keyed(read_table(spark, base, "product_log")))
    looked = asof_lookup(orders.select("key", "partition", "offset", "timestamp"), with_effective_time(log))
    asof = looked.select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "key",
        F.when(F.col("match").isNotNull() & ~F.col("match.deleted"),
               F.struct("match.partition", "match.offset")).alias("_asof"))
    # stored before the join, so that Spark splits the rows of a hot key among tasks
    final = store(fold_latest(log).select(
        "key", F.when(F.col("value").isNotNull(), F.struct("partition", "offset")).alias("_snap")), "final_offsets")
    # the hash table has one short row a key; a join that sorts would hold the orders of a hot key in memory
    diff = asof.join(final.hint("shuffle_hash"), "key", "left").filter(~F.col("_asof").eqNullSafe(F.col("_snap"))).select(
        "order_partition", "order_offset", "key", F.col("_asof.offset").alias("asof_offset"),
        F.col("_snap.offset").alias("snapshot_offset"))
    # copies of an order record give identical rows; only the differing ones are deduplicated
    return diff.dropDuplicates(["order_partition", "order_offset"])


def align_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Product changes and orders of each key merged into one processing order."""
    t = with_effective_time(keyed(read_table(spark, base, "product_log")), distinct=True)
    t = t.select("key", F.lit("table").alias("side"), F.lit(0).alias("_rank"), "partition", "offset",
                 F.col("effective_time").alias("event_time"), F.col("value").isNull().alias("is_delete"))
    s = keyed(read_table(spark, base, "order_log"))
    s = s.select("key", F.lit("stream").alias("side"), F.lit(1).alias("_rank"), "partition", "offset",
                 F.col("timestamp").alias("event_time"), F.lit(False).alias("is_delete"))
    times = [keyed(read_table(spark, base, name)).select("key", "timestamp") for name in ("product_log", "order_log")]
    both = with_share(t.unionByName(s), find_cuts(times[0].union(times[1]), "key", "timestamp"), "key", "event_time")
    u = running_count(both, ["key"], ["event_time", "_rank", "partition", "offset"], "seq",
                      F.col("_share"), dedupe_on=["side", "partition", "offset"])
    return u.select("key", "seq", "side", "partition", "offset", "event_time", "is_delete")


def replay(spark: SparkSession, base: str, work: str) -> DataFrame:
    """Orders to products as of each order, re-keyed, endpoints as of each order.

    The enriched intermediate is written under ``work`` first: the second
    as-of stage then finds its hot keys and joins on stored rows instead of
    recomputing the first stage."""
    enriched = enrich_asof(read_table(spark, base, "order_log"), product_changes(spark, base))
    enriched.select("key", "value", "partition", "offset", "timestamp") \
        .write.mode("overwrite").parquet(f"{work}/enriched")
    stored = spark.read.parquet(f"{work}/enriched")
    routed = route_asof(messages(stored), endpoint_changes(spark, base))
    return routed.select("key", F.col("value.order_id").alias("message_id"), *flat_endpoint(),
                         F.col("value.price").alias("price"), F.col("value.product_id").alias("product_id"),
                         F.col("value.product_name").alias("product_name"),
                         F.col("value.product_price").alias("product_price"),
                         F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"))


def replay_enrich_route(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Replay history end to end and write the routed messages and the counts
    per endpoint_id next to them."""
    out = out_dir or scratch_dir(spark, "replay_enrich_route")
    replay(spark, base, out).write.mode("overwrite").parquet(f"{out}/routed")
    routed = spark.read.parquet(f"{out}/routed")
    (routed.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("processed_total"))
     .write.mode("overwrite").parquet(f"{out}/counts"))
    return routed


def resume_enrich(spark: SparkSession, base: str, group_id: str = ENRICHER_GROUP,
                  out_dir: str | None = None) -> DataFrame:
    """Enrich only the orders the enricher group has not committed yet, against
    the full product state, then record the new commit per partition.

    Runs in one ``out_dir`` continue each other: each reads the commits of those
    before it and adds its rows as a run of its own.  The commit is written last,
    so a run that fails is done again in its place.
    """
    out = out_dir or scratch_dir(spark, "resume_enrich")
    orders = read_table(spark, base, "order_log")
    commits = read_table(spark, base, "committed_offsets")
    try:
        own = spark.read.parquet(f"{out}/commits")
        run = own.agg(F.max("run")).first()[0] + 1
        commits = commits.unionByName(own.drop("run"))
    except AnalysisException:  # no run has committed here yet
        run = 0
    # stored, since it is read several times and is mostly a small part of the log
    pending = store(pending_records(orders, current_commits(commits), group_id), "pending_orders")
    e = enrich_asof(pending, product_changes(spark, base))
    e.select(*_enriched_columns(e)).write.mode("overwrite").parquet(f"{out}/enriched/run={run}")
    reached = pending.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"), F.lit(run).alias("run"))
    reached.write.mode("append").parquet(f"{out}/commits")
    return spark.read.parquet(f"{out}/enriched").drop("run")


def priced_order(order: Column, product: Column) -> Column:
    """OrderProduct with the order's share of the list price."""
    plain = order_product(order, product)
    ratio = F.when(product["price"] != 0, order["price"] / product["price"])
    return F.struct(*[plain[f].alias(f) for f in ENRICHED_FIELDS], ratio.alias("price_ratio"))


def custom_joiner(spark: SparkSession, base: str, joiner: Joiner = priced_order, mapper: Mapper = by_product_id,
                  tap: Callable[[str, DataFrame], DataFrame] = lambda stage, rows: rows) -> DataFrame:
    """Enrichment and routing with the caller's functions.

    ``joiner`` builds the enriched value from an order and its product, ``mapper``
    takes the routing key from that value, and ``tap`` sees the rows after each
    stage (``enriched``, then ``routed``); what it returns goes on.
    """
    e = tap("enriched", enrich(read_table(spark, base, "order_log"), stored_snapshot(spark, base, "product_log"),
                               joiner=joiner))
    m = messages(e.select("key", "value", "partition", "offset", "timestamp"), mapper=mapper)
    ep = stored_snapshot(spark, base, "endpoint_log").select("key", F.col("value").alias("endpoint"))
    r = tap("routed", m.join(ep, "key", "inner"))
    return r.select("key", *flat_endpoint(), "value.*", F.col("partition").alias("order_partition"),
                    F.col("offset").alias("order_offset"))
