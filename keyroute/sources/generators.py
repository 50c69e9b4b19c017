"""Demo records for an empty deployment: endpoints, a product written n times,
and orders, each checked against the schema registered for its record type.

The values are fixed demo values: a seeded deployment routes exactly one
order (order 1, through the product under key 1, whose product id 3 routes to
endpoint3), which makes the seed a quick end-to-end check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.functions.avro import record_type
from keyroute.sources.wire import Registry

# Demo values: order price, and the one product (id, name, price) written n times under key 1.
ORDER_PRICE = 123.5
PRODUCT_KEY = 1
PRODUCT_ID = 3
PRODUCT_NAME = "Producto de Software"
PRODUCT_PRICE = 1234.5
ENDPOINT_METHOD = "POST"


def _check(df: DataFrame, registry: Registry | None, topic: str, cols: list[str]) -> DataFrame:
    """Fail unless every registered version of the topic's schema has these
    fields with these types (so every generated row is valid under it)."""
    if registry is not None:
        have = df.select(*cols).schema
        for s in registry.for_topic(topic):
            want = record_type(list(s.fields))
            if [(f.name, f.dataType) for f in want.fields] != [(f.name, f.dataType) for f in have.fields]:
                raise ValueError(f"generated {topic} rows do not match schema {s.schema_id}")
    return df


def generate_orders(spark: SparkSession, n: int = 9, registry: Registry | None = None,
                    topic: str = "in.orders") -> DataFrame:
    """Orders k = 1..n: key k, order k, price 123.5, product k."""
    df = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("key"), F.col("id").cast("int").alias("order_id"),
        F.lit(ORDER_PRICE).cast("float").alias("price"), F.col("id").cast("int").alias("product_id"))
    return _check(df, registry, topic, ["order_id", "price", "product_id"])


def generate_products(spark: SparkSession, n: int = 9, registry: Registry | None = None,
                      topic: str = "in.products") -> DataFrame:
    """The same product written n times under key 1 (seq = write number)."""
    df = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("seq"), F.lit(PRODUCT_KEY).alias("key"),
        F.lit(PRODUCT_ID).alias("product_id"), F.lit(PRODUCT_NAME).alias("name"),
        F.lit(PRODUCT_PRICE).cast("float").alias("price"))
    return _check(df, registry, topic, ["product_id", "name", "price"])


def generate_endpoints(spark: SparkSession, n: int = 9, registry: Registry | None = None,
                       topic: str = "in.endpoints") -> DataFrame:
    """Endpoints k = 1..n keyed by product number: endpoint{k}, http://endpoint{k}/, POST."""
    k = F.col("id").cast("string")
    df = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("key"), F.concat(F.lit("endpoint"), k).alias("endpoint_id"),
        F.concat(F.lit("http://endpoint"), k, F.lit("/")).alias("endpoint_url"),
        F.lit(ENDPOINT_METHOD).alias("http_method"))
    return _check(df, registry, topic, ["endpoint_id", "endpoint_url", "http_method"])


def seed_topics(spark: SparkSession, out_dir: str, n: int = 9, registry: Registry | None = None,
                endpoints_topic: str = "endpoints", products_topic: str = "products",
                orders_topic: str = "orders") -> DataFrame:
    """Write the two table topics, then the order topic (only after both table
    writes have committed), under ``out_dir/<topic>``; returns every published
    record with its topic and a report of records written per topic next to it."""
    e = generate_endpoints(spark, n, registry)
    p = generate_products(spark, n, registry)
    o = generate_orders(spark, n, registry)
    cols = ["topic", "seq", "key", "order_id", "price", "product_id", "name", "endpoint_id",
            "endpoint_url", "http_method"]

    def shape(df, topic, seq):
        present = set(df.columns)
        return df.select(F.lit(topic).alias("topic"), seq.alias("seq"),
                         *[F.col(c) if c in present else F.lit(None).alias(c) for c in cols[2:]])

    typed = {"key": "int", "order_id": "int", "price": "float", "product_id": "int", "name": "string",
             "endpoint_id": "string", "endpoint_url": "string", "http_method": "string"}
    frames = [(endpoints_topic, shape(e, endpoints_topic, F.col("key"))),
              (products_topic, shape(p, products_topic, F.col("seq"))),
              (orders_topic, shape(o, orders_topic, F.col("key")))]
    for topic, df in frames:  # sequential writes: orders only after both tables committed
        df.select(*[F.col(c).cast(typed[c]) if c in typed else F.col(c) for c in cols]) \
            .write.mode("overwrite").parquet(f"{out_dir}/{topic}")
    published = None
    for topic, _ in frames:
        t = spark.read.parquet(f"{out_dir}/{topic}")
        published = t if published is None else published.unionByName(t)
    published.groupBy("topic").count().write.mode("overwrite").parquet(f"{out_dir}/_report")
    return published


def seed_raw_topics(spark: SparkSession, registry: Registry, location: str, n: int = 9,
                    orders_topic: str = "in.orders", products_topic: str = "in.products",
                    endpoints_topic: str = "in.endpoints", start: str = "2026-03-02 00:00:00") -> DataFrame:
    """Publish the demo records as raw wire records (4-byte keys, values framed
    with the latest registered schema id of each topic) into topic folders under
    ``location``: endpoints and products first, orders after both are written.
    Offsets count from 0 per topic; timestamps put the tables before the orders.
    Returns the raw records written."""
    from keyroute.functions.avro import frame, int_be, with_encoded_body
    from keyroute.functions.time import utc_moment
    from keyroute.sources.topics import read_topic, write_topic

    t0 = utc_moment(start)
    plans = [
        (endpoints_topic, generate_endpoints(spark, n, registry, endpoints_topic), "key", 0),
        (products_topic, generate_products(spark, n, registry, products_topic), "seq", 0),
        (orders_topic, generate_orders(spark, n, registry, orders_topic), "key", 60),
    ]
    for topic, df, seq, delay in plans:
        schema = registry.latest(topic)
        fields = list(schema.fields)
        rec = df.withColumn("_rec", F.struct(*[F.col(name) for name, _ in fields]))
        rec = with_encoded_body(rec, "_rec", fields, "_body")
        raw = rec.select(int_be(F.col("key")).alias("key"), frame(F.lit(schema.schema_id), F.col("_body")).alias("value"),
                         F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                         (F.col(seq) - 1).cast("long").alias("offset"),
                         F.timestamp_seconds(F.unix_seconds(t0) + delay + F.col(seq)).alias("timestamp"))
        write_topic(raw, location, topic)
    out = None
    for topic, _, _, _ in plans:
        t = read_topic(spark, location, topic)
        out = t if out is None else out.unionByName(t)
    return out
