"""Join of a live stream to a live changelog, with the changelog kept as state by key.

Both inputs pass through one streaming aggregation.  Its state has the changes of every
key, and a micro-batch puts out only those of the keys that it brings, however long the
history is.  Its records are then joined to them as of their own time, as in
:mod:`keyroute.operators.asof`, so the cut into micro-batches makes no difference, and
the records of a hot key are spread over many tasks.

A change can also arrive later than the records that need it.  With a ``wait``, records
are set aside for that long after their arrival (see :func:`keyroute.streaming.jobs.append_matches`).
A match is never revised.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyroute.operators.asof import asof_join
from keyroute.operators.changelog import keyed, with_effective_time
from keyroute.operators.enrich import stream_rows
from keyroute.session import scratch_dir

PLACE = "partition int, offset bigint, timestamp timestamp"
ROCKS_DB = ("spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def inbox_schema(change: StructType) -> str:
    """What the aggregation reads of both inputs; ``change`` is null for a record."""
    return f"key int, change struct<{PLACE}, value {change.simpleString()}>"


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes for the inbox; those without a key are no table rows."""
    return keyed(changes).select("key", F.struct("partition", "offset", "timestamp", "value").alias("change"))


def record_rows(records: DataFrame) -> DataFrame:
    """Records for the inbox; those without a key or value match nothing."""
    return stream_rows(records).select("key", "partition", "offset", "timestamp", "value")


def histories(inbox: DataFrame) -> DataFrame:
    """All ``changes`` so far of every key that a micro-batch of the streaming ``inbox`` brings.

    The files of ``inbox`` must hold changes before the records that arrived with them.
    One more row, without a key, names each ``file`` of records in the micro-batch.
    """
    inbox.sparkSession.conf.set(*ROCKS_DB)
    own = F.struct("key", F.lit(None).cast("string").alias("file"))
    named = F.struct(F.lit(None).cast("int").alias("key"), F.col("_metadata.file_path").alias("file"))
    begins = F.col("change").isNull() & (F.col("_metadata.row_index") == 0)
    rows = inbox.select("change", F.inline(F.when(begins, F.array(own, named)).otherwise(F.array(own))))
    return rows.groupBy("key", "file").agg(F.collect_set("change").alias("changes"))


def matches(spark: SparkSession, found: DataFrame, record: StructType) -> DataFrame:
    """The records of one micro-batch of :func:`histories`, each with its key's value at its time:
    ``key, record, change, partition, offset, timestamp``.  ``record`` is the type of their values.

    The session of a stream can't adapt its shuffles to their size, so ``spark`` must be another one.
    """
    path = f"{scratch_dir(spark, 'histories')}/rows"
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    files = [unquote(row.file) for row in found.filter("file IS NOT NULL").select("file").collect()]
    schema = f"key int, {PLACE}, value {record.simpleString()}"
    records = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    changes = found.select("key", F.explode("changes").alias("change")).select("key", "change.*")
    return asof_join(records, with_effective_time(changes)).select(
        "key", F.col("value").alias("record"), F.col("match.value").alias("change"), "partition", "offset", "timestamp")
