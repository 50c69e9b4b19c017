"""Running a streaming query to completion and writing its micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyroute.session import written_once
from keyroute.sources.tables import ANY_AGE

# Files that one micro-batch takes at most, so that a backlog does not become one huge batch.
MAX_FILES = 1000


def run_available(writer, checkpoint: str):
    """Start ``writer`` with ``availableNow`` and the given checkpoint and wait
    until every available input is processed.  Rerunning with the same
    checkpoint continues where the last run stopped."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def batch_writer(out: str, fmt: str = "parquet"):
    """foreachBatch function writing each micro-batch to ``<out>/batch_id=<id>``.

    A replayed batch overwrites its own folder, so output is written exactly
    once per batch id even across restarts."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(f"{out}/batch_id={batch_id}")
    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and len(fs.listStatus(jpath)) > 0


def read_batches(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """All written micro-batches with their ``batch_id``; when no micro-batch has
    run yet, an empty frame of ``schema`` (plus ``batch_id``)."""
    if not _exists(spark, out):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")


def follow_batches(spark: SparkSession, out: str, schema: StructType | str, max_files: int = MAX_FILES) -> DataFrame:
    """The micro-batches that another query wrote to ``out``, as a stream.

    Start it only when that query has ended: a batch that is replayed after a
    failure is written again, and must not have been read before.
    """
    return (spark.readStream.schema(schema).options(maxFilesPerTrigger=max_files, **ANY_AGE)
            .parquet(f"{out}/batch_id=*"))


def release_batches(spark: SparkSession, waiting: str, out: str, until: float) -> None:
    """Copy the micro-batches that were written to ``waiting`` by the time ``until`` to ``out``, each once."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{waiting}/batch_id=*/_SUCCESS")
    for status in done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []:
        if status.getModificationTime() <= until * 1000:
            batch = status.getPath().getParent()
            written_once(spark, f"{out}/{batch.getName()}", lambda batch=batch: spark.read.parquet(batch.toString()))


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Last emitted row per key over all batches (update-mode output folded)."""
    cols = [c for c in batches.columns if c not in keys]
    return (batches.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols if c != "batch_id"]))
