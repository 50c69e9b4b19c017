"""Deliveries against orders: missing, repeated, late and recoverable messages, and daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyroute.functions.time import utc_day
from keyroute.operators.asof import asof_lookup, existence
from keyroute.operators.changelog import distinct_records, keyed
from keyroute.operators.enrich import messages, stream_rows
from keyroute.operators.shares import find_cuts
from keyroute.plans.enrichment import endpoint_changes, product_changes
from keyroute.plans.snapshots import stored_snapshot
from keyroute.session import scratch_dir, store
from keyroute.sources.tables import read_table

ORDER_LINK = ["order_partition", "order_offset"]
# Latencies are ranked in blocks of about a second, each with at most this many distinct values.
BLOCK_MICROS = 1 << 20


def _order_records(spark: SparkSession, base: str) -> DataFrame:
    """Orders with key and value, once each however often the dump repeats them."""
    return distinct_records(stream_rows(read_table(spark, base, "order_log")), ["partition", "offset"])


def daily_product_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales per UTC day and product, each order counted once by its last record,
    beside the catalog value of the same orders."""
    v = read_table(spark, base, "enriched_log").filter("value.order_id IS NOT NULL")
    last = v.groupBy("value.order_id").agg(F.max_by(
        F.struct("timestamp", "value.product_id", "value.price", "value.product_price"),
        F.struct("timestamp", "partition", "offset")).alias("o"))
    return (last.groupBy(utc_day(F.col("o.timestamp")).alias("day"), F.col("o.product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("o.price").cast("double")).alias("revenue"),
                 F.sum(F.col("o.product_price").cast("double")).alias("catalog_value")))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint id, how many messages carry an order id already routed there,
    and how many of those are only the same record read twice."""
    endpoints = stored_snapshot(spark, base, "endpoint_log").select("key", "value.endpoint_id")
    m = (messages(read_table(spark, base, "enriched_log"))
         .select("key", F.col("value.order_id").alias("id"), F.struct("topic", "partition", "offset").alias("record"))
         .join(endpoints, "key"))
    counted = m.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count("id").alias("with_id"), F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct(F.when(F.col("id").isNotNull(), F.col("record"))).alias("records"))
    return counted.select("endpoint_id", "messages", "distinct_ids", (F.col("with_id") - F.col("distinct_ids")).alias("duplicates"),
                          (F.col("with_id") - F.col("records")).alias("rereads"))


def reconcile_deliveries(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Order records without exactly one routed message: ``missing`` or ``repeated``.
    Messages that name no order record are written to ``<out_dir>/orphans``."""
    out = out_dir or scratch_dir(spark, "reconcile_deliveries")
    orders = _order_records(spark, base).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "key",
        F.col("value.order_id").alias("order_id"), F.col("timestamp").alias("order_time"))
    routed = distinct_records(read_table(spark, base, "routed_log"))
    # messages without a link are set aside before the join, where they would all meet in one task
    linked = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_LINK)
    orphans = routed.filter(linked).join(orders.select(ORDER_LINK), ORDER_LINK, "left_anti").select(routed.columns)
    orphans.unionByName(routed.filter(f"NOT ({linked})")).write.mode("overwrite").parquet(f"{out}/orphans")
    sent = routed.filter(linked).groupBy(ORDER_LINK).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("endpoint_id").alias("endpoints"),
        F.min("timestamp").alias("first_routed_at"))
    found = orders.join(sent, ORDER_LINK, "left").fillna(0, ["messages", "endpoints"]).filter("messages != 1")
    return found.select(F.col("order_partition").cast("int"), "order_offset", "key", "order_id", "order_time",
                        F.when(F.col("messages") == 0, "missing").otherwise("repeated").alias("status"),
                        "messages", "endpoints", "first_routed_at")


def _ranked(times: DataFrame) -> DataFrame:
    """``(endpoint_id, stage, us, share)``: each distinct value with the hundredths of rows up to it.

    Equal values are counted first and ranked within blocks of values, so no task
    gets all of a busy endpoint.
    """
    group = ["endpoint_id", "stage"]
    counts = (times.groupBy(*group, "us").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("block", F.floor(F.col("us") / BLOCK_MICROS)))
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy(*group, "block").agg(F.sum("n").alias("in_block")).select(
        *[F.col(c).alias(f"b_{c}") for c in [*group, "block"]],
        F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_block").over(Window.partitionBy(*group)).alias("total"))
    same = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in [*group, "block"]]
    within = Window.partitionBy(*group, "block").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("upto", F.sum("n").over(within)).join(blocks, same)
            .select(*group, "us", (F.col("before") + F.col("upto")).alias("rank"), "total"))


def delivery_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint, microseconds from an order record to its routed message: exact
    percentiles in total, to the enriched record, and from there to the message."""
    orders = distinct_records(read_table(spark, base, "order_log"), ["partition", "offset"]).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        F.col("timestamp").alias("ordered_at"), F.lit(1).alias("found"))
    routed = distinct_records(read_table(spark, base, "routed_log")).select(
        "endpoint_id", *ORDER_LINK, "timestamp", "enriched_at")
    timed = store(routed.filter("order_partition IS NOT NULL AND order_offset IS NOT NULL")
                  .join(orders, ORDER_LINK).drop(*ORDER_LINK), "timed_messages")
    sent, ordered, enriched = (F.unix_micros(c) for c in ("timestamp", "ordered_at", "enriched_at"))
    stages = {"total": sent - ordered, "enrich": enriched - ordered, "route": sent - enriched}
    times = timed.select("endpoint_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), us.alias("us")) for name, us in stages.items()])).alias("t")).select(
        "endpoint_id", "t.*").filter("us IS NOT NULL")

    def at(stage: str, percent: int):
        reached = (F.col("stage") == stage) & (F.col("rank") * 100 >= F.col("total") * percent)
        name = "max" if percent == 100 else f"p{percent}"
        return F.min(F.when(reached, F.col("us"))).alias(f"{stage}_{name}_us")

    figures = [at("total", p) for p in (50, 95, 99, 100)] + [at(s, p) for s in ("enrich", "route") for p in (50, 95)]
    quantiles = _ranked(times).groupBy(F.col("endpoint_id").alias("id")).agg(*figures)
    counts = timed.groupBy(F.col("endpoint_id").alias("timed_id")).agg(F.count(F.lit(1)).alias("timed"))
    return (routed.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("messages"))
            .join(counts, F.col("endpoint_id").eqNullSafe(F.col("timed_id")), "left")
            .join(quantiles, F.col("endpoint_id").eqNullSafe(F.col("id")), "left")
            .fillna(0, ["timed"]).drop("timed_id", "id"))


def recover_missed_orders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Orders dropped because their product or endpoint was missing at the time but
    exists now, as messages ready to send."""
    out = out_dir or scratch_dir(spark, "recover_missed_orders")
    orders = _order_records(spark, base).select("key", "partition", "offset", "timestamp", "value.order_id", "value.price")
    products = product_changes(spark, base).withColumn("value", F.when(F.col("value").isNotNull(), F.struct("value.product_id")))
    # hot keys are found in the logs as they are: a few copies don't matter to them, and removing them takes a shuffle
    times = [keyed(read_table(spark, base, name)).select("key", "timestamp") for name in ("order_log", "product_log")]
    asof = store(asof_lookup(orders, products, cuts=find_cuts(times[0].union(times[1]), "key", "timestamp"))
                 .select(*orders.columns, F.coalesce(~F.col("match.deleted"), F.lit(False)).alias("live"),
                         F.col("match.value.product_id").alias("product_id")), "products_asof")
    addressed = asof_lookup(asof.filter("live AND product_id IS NOT NULL"), existence(endpoint_changes(spark, base)),
                            key="product_id")
    missed = (asof.filter("NOT live OR product_id IS NULL")
              .unionByName(addressed.filter("match IS NULL OR match.deleted").drop("match"))
              .withColumn("failed_step", F.when(F.col("live"), "endpoint").otherwise("product"))
              .drop("live", "product_id"))
    products = stored_snapshot(spark, base, "product_log").select(
        "key", F.col("value.product_id").alias("product_id"), F.col("value.name").alias("product_name"),
        F.col("value.price").alias("product_price"))
    endpoints = stored_snapshot(spark, base, "endpoint_log").select(F.col("key").alias("product_id"), "value.*")
    found = missed.join(products, "key").drop("key").join(endpoints, "product_id")
    found.select(F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "failed_step",
                 F.col("product_id").alias("key"), F.col("order_id").alias("message_id"), "endpoint_id", "endpoint_url",
                 "http_method", "price", "product_name", "product_price").write.mode("overwrite").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")
