"""Routing jobs: re-key enriched orders, address them to endpoints, count and export."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyroute.functions.avro import avro_schema, frame, int_be, with_encoded_record
from keyroute.functions.labels import (endpoint_line, json_text, metric_help, metric_name,
                                       order_line, sending_line, valid_metric_name)
from keyroute.functions.time import utc_day
from keyroute.operators.asof import asof_lookup, existence
from keyroute.operators.changelog import snapshot
from keyroute.operators.enrich import (ENRICHED_FIELDS, flat_endpoint, flat_payload, messages,
                                       rekey as rekey_records, route, route_asof, routed_rows, stream_rows)
from keyroute.plans.enrichment import endpoint_changes
from keyroute.plans.snapshots import stored_snapshot
from keyroute.session import scratch_dir, store
from keyroute.sources.tables import read_table

MESSAGES_TOPIC = "routing.messages"
MESSAGE_SCHEMA_ID = 45
# Binary logarithm of the ids that a sketch holds at most; counts are within about 0.6 %.
SKETCH_SIZE = 15


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return messages(read_table(spark, base, "enriched_log"))


def _endpoints(spark: SparkSession, base: str) -> DataFrame:
    return snapshot(read_table(spark, base, "endpoint_log"))


def routed_snapshot(spark: SparkSession, base: str, how: str = "inner") -> DataFrame:
    """Enriched messages addressed through the final endpoint snapshot."""
    return route(_messages(spark, base), stored_snapshot(spark, base, "endpoint_log"), how=how)


def rekey(spark: SparkSession, base: str) -> DataFrame:
    """Enriched records re-keyed by their product id, value unchanged."""
    r = rekey_records(read_table(spark, base, "enriched_log"))
    return r.select("key", "old_key", "value", "partition", "offset", "timestamp")


def join_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Enriched orders re-keyed by product id and joined to the endpoint snapshot."""
    r = routed_snapshot(spark, base)
    return r.select("key", F.col("value.order_id").alias("message_id"), *flat_endpoint(), *flat_payload(),
                    F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def build_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Destination envelopes: message id, whole endpoint record, whole payload."""
    r = routed_snapshot(spark, base)
    return r.select("key", F.col("envelope.messageId").alias("messageId"),
                    F.col("envelope.endpoint").alias("endpoint"), F.col("envelope.payload").alias("payload"),
                    F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def flatten_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes (endpoint null when unrouted) flattened into plain columns."""
    enriched = read_table(spark, base, "enriched_log").filter(F.col("value").isNotNull())
    m = enriched.withColumn("key", F.col("value.product_id"))
    r = route(m, stored_snapshot(spark, base, "endpoint_log"), how="left")
    env = F.col("envelope")
    return r.select(env["messageId"].alias("message_id"),
                    *[env["endpoint"][f].alias(f) for f in ["endpoint_id", "endpoint_url", "http_method"]],
                    *[env["payload"][f].alias(f) for f in ENRICHED_FIELDS],
                    F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def counts_per_endpoint(key_counts: DataFrame, endpoints: DataFrame, count_name: str = "processed_total") -> DataFrame:
    """Messages per endpoint_id (exact text; null is its own group) with the
    smallest URL among them, from the counts ``(key, n)`` of messages per routing key.

    Counting before the join leaves one row for even the hottest key."""
    return (key_counts.join(endpoints, "key")
            .groupBy(F.col("value.endpoint_id").alias("endpoint_id"))
            .agg(F.min("value.endpoint_url").alias("endpoint_url"), F.sum("n").alias(count_name)))


def endpoint_counts(spark: SparkSession, base: str) -> DataFrame:
    """Routed messages per endpoint id against the final endpoint snapshot."""
    per_key = _messages(spark, base).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return counts_per_endpoint(per_key, _endpoints(spark, base))


def top_endpoints(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` endpoint ids receiving the most routed messages."""
    c = endpoint_counts(spark, base).filter(F.col("endpoint_id").isNotNull()).select(
        "endpoint_id", F.col("processed_total").alias("messages"))
    top = c.orderBy(F.desc("messages"), F.asc("endpoint_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("endpoint_id"))).cast("int")
    return top.select(rank.alias("rank"), "endpoint_id", "messages")


def endpoint_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint id of the current table: product keys, distinct URLs and methods."""
    e = _endpoints(spark, base)
    return (e.groupBy(F.col("value.endpoint_id").alias("endpoint_id"))
            .agg(F.count(F.lit(1)).alias("product_keys"),
                 F.count_distinct("value.endpoint_url").alias("urls"),
                 F.count_distinct("value.http_method").alias("methods")))


def format_labels(spark: SparkSession, base: str) -> DataFrame:
    """Counter name and help text of every current endpoint."""
    e = _endpoints(spark, base)
    return e.select("key", metric_name(F.col("value.endpoint_id")).alias("metric_name"),
                    metric_help(F.col("value.endpoint_url")).alias("help"))


def metric_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per-endpoint counters as exportable metric lines, with name validity."""
    c = endpoint_counts(spark, base)
    name = metric_name(F.col("endpoint_id"))
    return c.select(name.alias("metric_name"), metric_help(F.col("endpoint_url")).alias("help"),
                    F.col("processed_total").alias("value"), valid_metric_name(name).alias("valid"))


def approx_distinct_messages_per_endpoint(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Messages per endpoint and a HyperLogLog++ estimate of distinct message ids."""
    r = routed_snapshot(spark, base)
    return (r.groupBy(F.col("endpoint.endpoint_id").alias("endpoint_id"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("value.order_id", rsd).cast("double").alias("distinct_estimate")))


def approx_heavy_products(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Product ids carrying at least ``support`` of enriched-order traffic.

    Every task keeps a sketch of frequent items with a fixed number of counters, and
    the sketches are merged.  An estimate is never below the true count, and above it
    by less than a fiftieth of ``support`` of all rows.
    """
    ids = (read_table(spark, base, "enriched_log")
           .filter(F.col("value").isNotNull() & F.col("value.product_id").isNotNull())
           .select(F.col("value.product_id").alias("product_id")))
    most, counters = math.ceil(1.1 / support), math.ceil(100 / support)
    found = ids.agg(F.count(F.lit(1)).alias("total"),
                    F.expr(f"approx_top_k(product_id, {most}, {counters})").alias("top"))
    return (found.select("total", F.explode("top").alias("top"))
            .filter(F.col("top.count") >= support * F.col("total"))
            .select(F.col("top.item").alias("product_id"), F.col("top.count").cast("double").alias("est_records"),
                    (F.col("top.count") / F.col("total")).alias("share")))


def endpoint_overlap_weekly(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per endpoint id and week, the estimated distinct orders that reached it, and how
    many of them also reached the busiest endpoint.

    One theta sketch of order ids for each endpoint and day is stored under
    ``<out_dir>/daily``.  The weeks are answered from these alone: sketches can be
    merged over any period and intersected between endpoints.
    """
    out = out_dir or scratch_dir(spark, "endpoint_overlap_weekly")
    endpoints = stored_snapshot(spark, base, "endpoint_log").select("key", "value.endpoint_id").filter("endpoint_id IS NOT NULL")
    sent = (_messages(spark, base).filter("value.order_id IS NOT NULL")
            .select("key", F.col("value.order_id").alias("order_id"), utc_day(F.col("timestamp")).alias("day")))
    (sent.join(endpoints, "key").groupBy("endpoint_id", "day")
     .agg(F.count(F.lit(1)).alias("messages"), F.theta_sketch_agg("order_id", SKETCH_SIZE).alias("orders"))
     .write.mode("overwrite").parquet(f"{out}/daily"))

    daily = spark.read.parquet(f"{out}/daily")
    busiest = daily.groupBy("endpoint_id").agg(F.sum("messages").alias("n")).orderBy(F.desc("n"), "endpoint_id").limit(1)
    weekly = store(daily.groupBy("endpoint_id", F.trunc("day", "week").alias("week_start"))
                   .agg(F.sum("messages").alias("messages"), F.theta_union_agg("orders", SKETCH_SIZE).alias("orders")),
                   "weekly_sketches")
    # one sketch for each week
    top = weekly.join(F.broadcast(busiest), "endpoint_id").select("week_start", F.col("orders").alias("top_orders"))
    shared = F.theta_sketch_estimate(F.theta_intersection("orders", "top_orders"))
    return weekly.join(top, "week_start", "left").select(
        "week_start", "endpoint_id", "messages", F.theta_sketch_estimate("orders").cast("double").alias("orders_estimate"),
        F.coalesce(shared, F.lit(0)).cast("double").alias("shared_estimate"))


TRACE_STAGES = ["rekeyed", "joined_order", "joined_endpoint", "routed"]


def peek_trace(spark: SparkSession, base: str, observation: Observation | None = None) -> DataFrame:
    """Trace lines per record at each routing stage, as a side output.

    The routed records are not changed; totals per stage are attached as
    observed metrics (``observation``) that are filled when the trace is run.
    """
    enriched = read_table(spark, base, "enriched_log").filter(F.col("value").isNotNull())
    m = enriched.withColumn("key", F.col("value.product_id"))
    r = route(m, stored_snapshot(spark, base, "endpoint_log"), how="left")
    k = F.col("value.product_id")
    hit = F.col("endpoint").isNotNull()
    entry = lambda stage, msg: F.struct(F.lit(stage).alias("stage"), msg.alias("message"))
    stages = F.array(
        entry("rekeyed", sending_line(k, k)),
        F.when(hit, entry("joined_order", order_line(F.col("value.order_id")))),
        F.when(hit, entry("joined_endpoint", endpoint_line(F.col("endpoint.endpoint_id")))),
        F.when(hit, entry("routed", sending_line(k, F.col("endpoint.endpoint_url")))))
    t = (r.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                  F.explode(F.filter(stages, lambda x: x.isNotNull())).alias("t"))
         .select("source_partition", "source_offset", F.col("t.stage").alias("stage"),
                 F.col("t.message").alias("message")))
    obs = observation or Observation("trace_totals")
    return t.observe(obs, *[F.count(F.when(F.col("stage") == s, 1)).alias(s) for s in TRACE_STAGES])


def console_sink(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every enriched record as key plus a JSON rendering of its value, written
    as JSON lines."""
    out = out_dir or scratch_dir(spark, "console_sink")
    e = read_table(spark, base, "enriched_log").filter(F.col("value").isNotNull())
    rows = e.select("key", json_text(F.col("value")).alias("value_json"), "partition", "offset")
    rows.write.mode("overwrite").json(out)
    schema = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("value_json", T.StringType()),
                           T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
    return spark.read.schema(schema).json(out)


def routed_json_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Routed envelopes as JSON documents, written one per line for delivery."""
    out = out_dir or scratch_dir(spark, "routed_json_export")
    r = routed_snapshot(spark, base)
    rows = r.select("key", json_text(F.col("envelope")).alias("json"),
                    F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    written.select("json").write.mode("overwrite").text(f"{out}/json")
    return written


def unrouted_messages(spark: SparkSession, base: str) -> DataFrame:
    """Enriched orders that found no current endpoint under their product id."""
    m = _messages(spark, base).select("key", F.col("value.order_id").alias("order_id"), "partition", "offset", "timestamp")
    looked = asof_lookup(m, existence(endpoint_changes(spark, base)))
    missed = looked.filter(F.col("match").isNull() | F.col("match.deleted"))
    reason = F.when(F.col("match").isNull(), F.lit("no_endpoint")).otherwise(F.lit("deleted"))
    return missed.select(F.col("key").alias("routing_key"), "order_id",
                         F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                         "timestamp", reason.alias("reason"))


def route_messages(spark: SparkSession, base: str) -> DataFrame:
    """Enriched orders addressed to the endpoint current under their product id
    at each message's time."""
    r = route_asof(_messages(spark, base).select("key", "value", "partition", "offset", "timestamp"),
                   endpoint_changes(spark, base))
    return r.select("key", F.col("value.order_id").alias("message_id"), *flat_endpoint(), *flat_payload(),
                    F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    "timestamp")


def route_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The router: write addressed messages, their running counts per endpoint_id
    and a JSON export of every message."""
    out = out_dir or scratch_dir(spark, "route_job")
    route_messages(spark, base).write.mode("overwrite").parquet(f"{out}/routed")
    routed = spark.read.parquet(f"{out}/routed")
    (routed.groupBy("endpoint_id").agg(F.min("endpoint_url").alias("endpoint_url"),
                                       F.count(F.lit(1)).alias("processed_total"))
     .write.mode("overwrite").parquet(f"{out}/counts"))
    env = F.struct(F.col("message_id").alias("messageId"),
                   F.struct("endpoint_id", "endpoint_url", "http_method").alias("endpoint"),
                   F.struct(*ENRICHED_FIELDS).alias("payload"))
    routed.select(json_text(env).alias("value")).write.mode("overwrite").text(f"{out}/json")
    return routed


def order_routing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders reaching each endpoint with both tables taken as final snapshots."""
    orders = stream_rows(read_table(spark, base, "order_log")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    per_product = (orders.join(snapshot(read_table(spark, base, "product_log")), "key")
                   .filter(F.col("value.product_id").isNotNull())
                   .groupBy(F.col("value.product_id").alias("key")).agg(F.sum("n").alias("n")))
    return counts_per_endpoint(per_product, _endpoints(spark, base), "orders")


def endpoint_method_mix(spark: SparkSession, base: str) -> DataFrame:
    """Routing-table hygiene: per endpoint id of the current table and method as
    it would be sent (trimmed, upper case; null stays null), how many product
    keys use it, and whether the id is addressed with more than one method or
    with methods whose raw spelling differs."""
    e = _endpoints(spark, base).select(
        F.col("value.endpoint_id").alias("endpoint_id"),
        F.upper(F.trim(F.col("value.http_method"))).alias("method"),
        F.col("value.http_method").alias("raw_method"))
    per = e.groupBy("endpoint_id", "method").agg(F.count(F.lit(1)).alias("product_keys"),
                                                 F.count_distinct("raw_method").alias("spellings"))
    ids = per.groupBy("endpoint_id").agg(F.count("method").alias("_methods"),
                                        F.max("spellings").alias("_spellings"))
    return (per.join(ids, "endpoint_id", "left")
            .select("endpoint_id", "method", "product_keys", "spellings",
                    ((F.col("_methods") > 1) | (F.col("_spellings") > 1)).alias("inconsistent")))


def publish_messages(spark: SparkSession, base: str, schema_id: int = MESSAGE_SCHEMA_ID, topic: str = MESSAGES_TOPIC,
                     out_dir: str | None = None) -> DataFrame:
    """Addressed messages as a framed topic, the nested record whole, so that
    delivery services can read them.

    Written under ``out_dir``: the records (``topic``), messages with a null field,
    which can't be encoded (``quarantine``), and the schema to register
    (``schema_registry``).
    """
    out = out_dir or scratch_dir(spark, "publish_messages")
    routed = routed_rows(read_table(spark, base, "enriched_log"), endpoint_changes(spark, base))
    rows = routed.withColumn("message", F.struct("messageId", "endpoint", "payload"))
    schema = json.dumps(avro_schema("MessageDestination", rows.schema["message"].dataType))
    spark.createDataFrame([(schema_id, f"{topic}-value", 1, schema)],
                          "schema_id int, subject string, version int, schema string") \
        .write.mode("overwrite").parquet(f"{out}/schema_registry")

    encoded = store(with_encoded_record(rows, "message", "body").select(
        "key", "message", frame(F.lit(schema_id), F.col("body")).alias("value"), "source_partition", "source_offset",
        "timestamp"),
        "framed_messages")
    encoded.filter("value IS NULL").drop("value").write.mode("overwrite").parquet(f"{out}/quarantine")
    (encoded.filter("value IS NOT NULL")
     .select(int_be(F.col("key")).alias("key"), "value", "source_partition", "source_offset", "timestamp")
     .write.mode("overwrite").parquet(f"{out}/topic"))
    return spark.read.parquet(f"{out}/topic")
