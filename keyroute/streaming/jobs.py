"""Streaming jobs.  Each runs to completion over what is available (``availableNow``)
under a checkpoint, so calling it again with the same ``work_dir`` resumes
where it stopped, and returns its result as a batch DataFrame.

The live joins keep their changelog as state by key (see
:mod:`keyroute.streaming.live_join`): the cost of a micro-batch does not grow with the
history, and the result depends neither on how the input is cut into micro-batches nor
on a restart between them.  With a ``wait``, records are held for changes that arrive up
to that long after them.  A record is joined once: a later change does not revise it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyroute.functions.time import utc_hour_start
from keyroute.operators.changelog import last_per_partition, latest_of_partitions, live, snapshot
from keyroute.operators.enrich import flat_payload, messages, order_product
from keyroute.operators.parallel import spread
from keyroute.plans import wire
from keyroute.session import scratch_dir, store
from keyroute.sources.order_files import parse_lines, quarantined_lines, valid_orders
from keyroute.sources.tables import read_table, stream_table
from keyroute.sources.wire import classify, load_registry
from keyroute.streaming import live_join, seen_offsets
from keyroute.streaming.runner import (MAX_FILES, batch_writer, follow_batches, latest_per_key, read_batches,
                                       release_batches, run_available)

ENDPOINTS_TOPIC = "in.endpoints"
ENRICHED_ROWS = (
    "key int, order_id int, price float, product_id int, product_name string, product_price float, "
    "order_partition int, order_offset bigint, timestamp timestamp")
ROUTED_ROWS = (
    "key int, messageId int, endpoint struct<endpoint_id: string, endpoint_url: string, http_method: string>, "
    "payload struct<order_id: int, price: float, product_id: int, product_name: string, product_price: float>, "
    "source_partition int, source_offset bigint, timestamp timestamp")


def append_batches(stream: DataFrame, out: str, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                   checkpoint: str | None = None, mode: str = "append") -> None:
    """Write ``shape`` of every available micro-batch of ``stream`` under ``out``, each exactly once."""
    write = batch_writer(out)
    run_available(stream.writeStream.outputMode(mode).foreachBatch(lambda rows, n: write(shape(rows), n)),
                  checkpoint or f"{out}_checkpoint")


def running_totals(spark: SparkSession, totals: DataFrame, keys: list[str], out: str) -> DataFrame:
    """The streaming aggregation ``totals``, kept in checkpointed state, after all available input.

    Every micro-batch writes the totals that it changed; the last of each key counts.
    """
    run_available(totals.writeStream.outputMode("update").foreachBatch(batch_writer(out)), f"{out}_checkpoint")
    return latest_per_key(read_batches(spark, out, totals.schema), keys)


def append_matches(spark: SparkSession, changes: DataFrame, records: DataFrame, work: str, out: str, max_files: int,
                   wait: timedelta, matched: Callable[[DataFrame], DataFrame],
                   shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append ``matched`` of the records to ``out``, each with the change of its key current at its time.

    ``shape`` makes keyed records of the stream ``records``.  What is available of both
    streams is first put into one inbox, changes before records.  Records that ``wait``
    enter it in the first run that begins so long after their arrival.
    """
    begun = time.time()
    inbox, waiting = f"{work}/inbox", f"{work}/waiting"
    append_batches(changes, f"{inbox}/changes", live_join.change_rows)
    append_batches(records, waiting if wait else f"{inbox}/records", lambda rows: live_join.record_rows(shape(rows)),
                   f"{inbox}/records_checkpoint")
    release_batches(spark, waiting, f"{inbox}/records", begun - wait.total_seconds())
    change, record = changes.schema["value"].dataType, shape(records).schema["value"].dataType
    arrived = follow_batches(spark, f"{inbox}/*", live_join.inbox_schema(change), max_files)
    append_batches(live_join.histories(arrived), out, lambda found: matched(live_join.matches(spark, found, record)),
                   mode="update")


def _enriched(matches: DataFrame) -> DataFrame:
    """Orders matched to products, as plain columns."""
    return matches.withColumn("value", order_product(F.col("record"), F.col("change"))).select(
        "key", *flat_payload(), F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        "timestamp")


def _routed(matches: DataFrame) -> DataFrame:
    """Enriched orders matched to endpoints, as messages."""
    return matches.select(
        "key", F.col("record.order_id").alias("messageId"), F.col("change").alias("endpoint"),
        F.col("record").alias("payload"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "timestamp")


def _route(spark: SparkSession, enriched: DataFrame, endpoints: DataFrame, work: str, max_files: int,
           wait: timedelta = timedelta(0)) -> None:
    """Append enriched orders, re-keyed, with the endpoint current at their time to ``<work>/routed``."""
    append_matches(spark, endpoints, enriched, work, f"{work}/routed", max_files, wait, _routed, messages)


def latest_by_key_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                         max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """The product table kept as state while the changelog streams in.

    State has the last change and the latest time of every key and partition.  A
    deleted key stays in it, since a late value must not bring the key back.
    """
    work = work_dir or scratch_dir(spark, "latest_by_key_stream")
    changes = stream_table(spark, base, "product_log", max_files_per_trigger=max_files_per_trigger)
    last = running_totals(spark, last_per_partition(changes), ["key", "partition"], f"{work}/table")
    return live(latest_of_partitions(last)).select("key", "value.product_id", "value.name", "value.price", "offset")


def _enrich_orders(spark: SparkSession, base: str, out: str, max_files: int, wait: timedelta) -> DataFrame:
    """Append the orders with the product current at their time to ``out``, and return all of them."""
    products, orders = (stream_table(spark, base, name, max_files_per_trigger=max_files)
                        for name in ("product_log", "order_log"))
    append_matches(spark, products, orders, f"{out}_join", out, max_files, wait, _enriched)
    return read_batches(spark, out, ENRICHED_ROWS).drop("batch_id")


def enrich_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                  max_files_per_trigger: int = MAX_FILES, wait: timedelta = timedelta(0)) -> DataFrame:
    """Streaming enrichment: orders and product changes both stream in; each order
    gets the product current at its time; enriched rows are appended to the
    output topic folder, one folder per micro-batch."""
    work = work_dir or scratch_dir(spark, "enrich_stream")
    return _enrich_orders(spark, base, f"{work}/enriched", max_files_per_trigger, wait)


def join_live(spark: SparkSession, base: str, work_dir: str | None = None, max_files_per_trigger: int = MAX_FILES,
              wait: timedelta = timedelta(0)) -> DataFrame:
    """Live order stream joined to the live product changelog stream."""
    work = work_dir or scratch_dir(spark, "join_live")
    return _enrich_orders(spark, base, f"{work}/joined", max_files_per_trigger, wait).drop("timestamp")


def dedupe_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                  max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Order records appended to a topic folder once each, however often they are read
    again, also after a restart.  Producer retries are new offsets and are kept."""
    work = work_dir or scratch_dir(spark, "dedupe_stream")
    orders = stream_table(spark, base, "order_log", max_files_per_trigger=max_files_per_trigger)

    def handle(rows: DataFrame, batch_id: int) -> None:
        # Every micro-batch leaves all that was seen up to it, so one that is replayed finds the state before it.
        seen = (spark.read.schema(seen_offsets.SEEN).parquet(f"{work}/seen/batch_id={batch_id - 1}") if batch_id
                else spark.createDataFrame([], seen_offsets.SEEN))
        batch_writer(f"{work}/topic")(seen_offsets.first_reads(rows, seen), batch_id)
        new = spark.read.schema(orders.schema).parquet(f"{work}/topic/batch_id={batch_id}")
        batch_writer(f"{work}/seen")(seen_offsets.seen_with(seen, new), batch_id)

    run_available(orders.writeStream.foreachBatch(handle), f"{work}/topic_checkpoint")
    return read_batches(spark, f"{work}/topic", orders.schema).drop("batch_id")


def _message_counts(spark: SparkSession, work: str) -> DataFrame:
    """Running count per endpoint_id of the messages appended to ``<work>/routed``."""
    routed = follow_batches(spark, f"{work}/routed", ROUTED_ROWS).select("endpoint.*")
    return _count_stream(spark, routed, work)


def route_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                 max_files_per_trigger: int = MAX_FILES, wait: timedelta = timedelta(0)) -> DataFrame:
    """Streaming router: enriched orders re-keyed by product id get the endpoint
    current at their time and are appended to an output topic.  A second query
    follows that topic and keeps the counts per endpoint_id in checkpointed state,
    so a restart neither loses nor repeats any."""
    work = work_dir or scratch_dir(spark, "route_stream")
    endpoints, enriched = (stream_table(spark, base, name, max_files_per_trigger=max_files_per_trigger)
                           for name in ("endpoint_log", "enriched_log"))
    _route(spark, enriched, endpoints, work, max_files_per_trigger, wait)
    return _message_counts(spark, work)


def _count_stream(spark: SparkSession, source: DataFrame, work: str) -> DataFrame:
    """Running count per endpoint_id in Spark's state store."""
    counts = source.groupBy("endpoint_id").agg(F.min("endpoint_url").alias("endpoint_url"),
                                               F.count(F.lit(1)).alias("processed_total"))
    return running_totals(spark, counts, ["endpoint_id"], f"{work}/counts")


def endpoint_counts_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                           max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Running per-endpoint counts of the enriched stream against a fixed
    endpoint table loaded (and written) first; counts live in checkpointed state."""
    work = work_dir or scratch_dir(spark, "endpoint_counts_stream")
    table = store(snapshot(read_table(spark, base, "endpoint_log")).select(
        "key", "value.endpoint_id", "value.endpoint_url"), "endpoint_table")
    enriched = stream_table(spark, base, "enriched_log", max_files_per_trigger=max_files_per_trigger)
    return _count_stream(spark, messages(enriched).select("key").join(table, "key"), work)


def windowed_endpoint_counts(spark: SparkSession, base: str, work_dir: str | None = None,
                             max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Hourly routed-message counts per endpoint by message time.  Messages are
    routed as of their time; a second query counts them by hour in checkpointed
    state with no watermark, so late records update their old windows and nothing
    is dropped."""
    work = work_dir or scratch_dir(spark, "windowed_endpoint_counts")
    endpoints, enriched = (stream_table(spark, base, name, max_files_per_trigger=max_files_per_trigger)
                           for name in ("endpoint_log", "enriched_log"))
    _route(spark, enriched, endpoints, work, max_files_per_trigger)
    hourly = (follow_batches(spark, f"{work}/routed", ROUTED_ROWS)
              .groupBy("endpoint.endpoint_id", utc_hour_start(F.col("timestamp")).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("messages")))
    return running_totals(spark, hourly, ["endpoint_id", "window_start"], f"{work}/hourly")


def _decode_topics(spark: SparkSession, base: str, topics: list[str], work: str, max_files: int) -> list[StructType]:
    """Append the typed records of each of the raw ``topics`` to ``<work>/<topic>`` and
    the undecodable ones, with their reason, to ``<work>/quarantine``.  Returns the types."""
    registry = load_registry(spark, base)
    raw = stream_table(spark, base, "wire_log", max_files_per_trigger=max_files)

    def handle(rows: DataFrame, batch_id: int) -> None:
        decoded = store(wire.decode_topics(spread(rows), registry, topics), "decoded")
        for topic in topics:
            batch_writer(f"{work}/{topic}")(wire.typed(decoded, topics, topic), batch_id)
        batch_writer(f"{work}/quarantine")(wire.rejects(decoded), batch_id)

    run_available(raw.writeStream.foreachBatch(handle), f"{work}/decode_checkpoint")
    empty = wire.decode_topics(spark.createDataFrame([], raw.schema), registry, topics)
    return [wire.typed(empty, topics, topic).schema for topic in topics]


def enrich_raw_topics(spark: SparkSession, base: str, work_dir: str | None = None,
                      max_files_per_trigger: int = MAX_FILES, wait: timedelta = timedelta(0)) -> DataFrame:
    """The continuous enricher: raw order and product records stream in, each order
    gets the product current at its time, and framed records are appended to the
    enriched topic."""
    work = work_dir or scratch_dir(spark, "enrich_raw_topics")
    registry = load_registry(spark, base)
    orders, products = _decode_topics(spark, base, [wire.ORDERS_TOPIC, wire.PRODUCTS_TOPIC], work, max_files_per_trigger)

    def framed(matches: DataFrame) -> DataFrame:
        return wire.enriched_to_wire(_enriched(matches), registry).select(
            "key", "value", "timestamp", F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"))

    append_matches(spark, follow_batches(spark, f"{work}/{wire.PRODUCTS_TOPIC}", products),
                   follow_batches(spark, f"{work}/{wire.ORDERS_TOPIC}", orders), work, f"{work}/enriched",
                   max_files_per_trigger, wait, framed)
    return read_batches(spark, f"{work}/enriched", (
        "key binary, value binary, timestamp timestamp, order_partition int, order_offset bigint")).drop("batch_id")


def route_raw_topics(spark: SparkSession, base: str, work_dir: str | None = None,
                     max_files_per_trigger: int = MAX_FILES, wait: timedelta = timedelta(0)) -> DataFrame:
    """The continuous router: raw enriched orders and endpoints stream in, and each
    order, re-keyed by product id, is appended to the output with the endpoint
    current at its time.  Message counts per endpoint_id are kept under ``counts``."""
    work = work_dir or scratch_dir(spark, "route_raw_topics")
    enriched, endpoints = _decode_topics(spark, base, [wire.ENRICHED_TOPIC, ENDPOINTS_TOPIC], work, max_files_per_trigger)
    _route(spark, follow_batches(spark, f"{work}/{wire.ENRICHED_TOPIC}", enriched),
           follow_batches(spark, f"{work}/{ENDPOINTS_TOPIC}", endpoints), work, max_files_per_trigger, wait)
    _message_counts(spark, work)
    return read_batches(spark, f"{work}/routed", ROUTED_ROWS).drop("batch_id")


def decode_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                  max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Decode the raw topics as a stream: valid records go to typed per-topic
    outputs, quarantined ones (with reason) to their own output, and outcome
    counts per topic are written per micro-batch and summed."""
    work = work_dir or scratch_dir(spark, "decode_stream")
    registry = load_registry(spark, base)
    raw = stream_table(spark, base, "wire_log", max_files_per_trigger=max_files_per_trigger)
    columns = {t: f"_record_{i}" for i, t in enumerate(registry.topics())}

    def handle(df: DataFrame, batch_id: int) -> None:
        c = store(classify(spread(df), registry, record_columns=columns), "decoded")
        for t, col in columns.items():
            batch_writer(f"{work}/valid/topic={t}")(
                c.filter((F.col("topic") == t) & (F.col("outcome") == "valid"))
                .select(F.col("key_int").alias("key"), F.col(col).alias("value"), "partition", "offset", "timestamp"),
                batch_id)
        batch_writer(f"{work}/quarantine")(c.filter(F.col("outcome") == "quarantined")
                                           .select(*wire.QUARANTINE_COLUMNS), batch_id)
        batch_writer(f"{work}/outcomes")(c.groupBy("topic", "outcome").count(), batch_id)

    run_available(raw.writeStream.foreachBatch(handle), f"{work}/checkpoint")
    o = read_batches(spark, f"{work}/outcomes", "topic string, outcome string, count bigint")
    return o.groupBy("topic", "outcome").agg(F.sum("count").alias("rows"))


def ingest_orders_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                         max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Ingest the numbered lines of order batch files as they land, each once (the
    checkpoint records what was processed).  Valid orders are appended to the order
    topic folder, invalid lines to the quarantine."""
    work = work_dir or scratch_dir(spark, "ingest_orders_stream")
    lines = stream_table(spark, base, "order_files", max_files_per_trigger=max_files_per_trigger)

    def handle(rows: DataFrame, batch_id: int) -> None:
        parsed = store(parse_lines(spread(rows)), "parsed_lines")
        batch_writer(f"{work}/topic")(valid_orders(parsed), batch_id)
        batch_writer(f"{work}/quarantine")(quarantined_lines(parsed), batch_id)

    run_available(lines.writeStream.foreachBatch(handle), f"{work}/checkpoint")
    return read_batches(spark, f"{work}/topic", (
        "key int, order_id int, price float, product_id int, file_name string, line_no int")).drop("batch_id")
