"""Order batch file ingestion: lines to keyed orders, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.operators.parallel import spread
from keyroute.session import scratch_dir, store
from keyroute.sources.order_files import parse_lines, quarantined_lines, valid_orders
from keyroute.sources.tables import read_table

ORDER_TOPIC = "shop.orders"


def write_orders(parsed: DataFrame, out: str) -> None:
    """Valid orders to the order topic folder (keyed records), invalid lines to
    the quarantine folder with file, line number, text and reason."""
    v = valid_orders(parsed)
    (v.select("key", F.struct("order_id", "price", "product_id").alias("value"),
              F.lit(ORDER_TOPIC).alias("topic"), "file_name", "line_no")
     .write.mode("append").parquet(f"{out}/topic"))
    quarantined_lines(parsed).write.mode("append").parquet(f"{out}/quarantine")


def ingest_orders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load order batch files into keyed order records; invalid lines are quarantined."""
    out = out_dir or scratch_dir(spark, "ingest_orders")
    write_orders(store(parse_lines(spread(read_table(spark, base, "order_files"))), "parsed_lines"), out)
    t = spark.read.parquet(f"{out}/topic")
    return t.select("key", "value.order_id", "value.price", "value.product_id", "file_name", "line_no")


def ingest_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: lines, and how many became orders, were skipped or quarantined."""
    p = parse_lines(spread(read_table(spark, base, "order_files")))
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("kind") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("kind") == "quarantined", 1)).alias("quarantined"),
        F.max(F.col("is_header")).alias("has_header"))
