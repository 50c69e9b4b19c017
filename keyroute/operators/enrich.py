"""Enrichment and routing projections.

The record shapes follow the message schemas of the service chain:

* Order ``(order_id, price, product_id)`` under a product key;
* Product ``(product_id, name, price)``;
* OrderProduct ``(order_id, price, product_id, product_name, product_price)``,
  where ``product_id`` comes from the product, never from the order;
* Endpoint ``(endpoint_id, endpoint_url, http_method)`` keyed by product id;
* MessageDestination ``(messageId, endpoint, payload)``.

Mapper, joiner and envelope logic are plain functions from Columns to a Column,
so callers can swap them (see :func:`enrich` and :func:`route`) while the join
itself stays a Spark join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.operators.asof import asof_join

Joiner = Callable[[Column, Column], Column]
Mapper = Callable[[Column], Column]

ENRICHED_FIELDS = ["order_id", "price", "product_id", "product_name", "product_price"]
ENDPOINT_FIELDS = ["endpoint_id", "endpoint_url", "http_method"]


def order_product(order: Column, product: Column) -> Column:
    """OrderProduct from an order and its product."""
    return F.struct(order["order_id"].alias("order_id"), order["price"].alias("price"),
                    product["product_id"].alias("product_id"), product["name"].alias("product_name"),
                    product["price"].alias("product_price"))


def destination(message_id: Column, endpoint: Column, payload: Column) -> Column:
    """MessageDestination: message id with the whole endpoint and payload."""
    return F.struct(message_id.alias("messageId"), endpoint.alias("endpoint"), payload.alias("payload"))


def by_product_id(value: Column) -> Column:
    """Routing key of an enriched order: its product id."""
    return value["product_id"]


def stream_rows(log: DataFrame) -> DataFrame:
    """Stream records that take part in a join: non-null key and value."""
    return log.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def enrich(orders: DataFrame, products: DataFrame, joiner: Joiner = order_product) -> DataFrame:
    """Inner join of order records to a fixed product table on the record key.

    ``orders``: ``key, value, partition, offset, timestamp``; ``products``: live
    ``key, value``.  Returns ``key, value`` (the joiner's result) and the order's
    ``partition, offset, timestamp``.  The join is a plain equi-join: adaptive
    execution broadcasts the table when its measured size allows.  It can split
    a skewed key only if ``products`` is a stored table, not an aggregation.
    """
    o = stream_rows(orders).select("key", F.col("value").alias("_order"), "partition", "offset", "timestamp")
    p = products.select("key", F.col("value").alias("_product"))
    j = o.join(p, "key", "inner")
    return j.select("key", joiner(F.col("_order"), F.col("_product")).alias("value"),
                    "partition", "offset", "timestamp")


def enrich_asof(orders: DataFrame, product_changes: DataFrame, joiner: Joiner = order_product,
                **kw) -> DataFrame:
    """Join each order to the product version current at its timestamp.

    ``product_changes`` must carry ``effective_time``.  Adds ``product_offset``
    and ``product_partition`` of the matched change.
    """
    o = stream_rows(orders).select("key", "value", "partition", "offset", "timestamp")
    j = asof_join(o, product_changes, **kw)
    return j.select("key", joiner(F.col("value"), F.col("match.value")).alias("value"),
                    "partition", "offset", "timestamp",
                    F.col("match.partition").alias("product_partition"),
                    F.col("match.offset").alias("product_offset"))


def rekey(records: DataFrame, mapper: Mapper = by_product_id) -> DataFrame:
    """Re-key records with a non-null value by ``mapper(value)``, value unchanged."""
    r = records.filter(F.col("value").isNotNull())
    rest = [c for c in r.columns if c not in ("key", "value")]
    return r.select(mapper(F.col("value")).alias("key"), F.col("key").alias("old_key"), "value", *rest)


def messages(enriched: DataFrame, mapper: Mapper = by_product_id) -> DataFrame:
    """Enriched records that can be routed: re-keyed, with a non-null new key."""
    return rekey(enriched, mapper).filter(F.col("key").isNotNull())


def route(messages_df: DataFrame, endpoints: DataFrame,
          envelope: Callable[[Column, Column, Column], Column] = destination,
          how: str = "inner") -> DataFrame:
    """Attach the endpoint under each message's key from a fixed endpoint table.

    Returns the message columns plus ``endpoint`` (the endpoint value) and
    ``envelope`` (the MessageDestination).  With ``how='left'`` unmatched
    messages keep a null endpoint.
    """
    e = endpoints.select("key", F.col("value").alias("endpoint"))
    j = messages_df.join(e, "key", how)
    return j.withColumn("envelope", envelope(F.col("value.order_id"), F.col("endpoint"), F.col("value")))


def route_asof(messages_df: DataFrame, endpoint_changes: DataFrame, time: str = "timestamp",
               **kw) -> DataFrame:
    """Attach the endpoint current under each message's key at the message's time."""
    j = asof_join(messages_df, endpoint_changes, time=time, match_col="_ep", **kw)
    return j.withColumn("endpoint", F.col("_ep.value")).drop("_ep")


def enriched_rows(orders: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Orders with the product current at their time, as plain columns."""
    e = enrich_asof(orders, product_changes)
    return e.select("key", *flat_payload(), F.col("partition").alias("order_partition"),
                    F.col("offset").alias("order_offset"), "timestamp")


def routed_rows(enriched: DataFrame, endpoint_changes: DataFrame) -> DataFrame:
    """Enriched records, re-keyed, with the endpoint current at their time: the messages to deliver."""
    m = messages(enriched.select("key", "value", "partition", "offset", "timestamp"))
    return route_asof(m, endpoint_changes).select(
        "key", F.col("value.order_id").alias("messageId"), "endpoint", F.col("value").alias("payload"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp")


def flat_endpoint(col: str = "endpoint") -> list[Column]:
    return [F.col(f"{col}.{f}").alias(f) for f in ENDPOINT_FIELDS]


def flat_payload(col: str = "value") -> list[Column]:
    return [F.col(f"{col}.{f}").alias(f) for f in ENRICHED_FIELDS]
