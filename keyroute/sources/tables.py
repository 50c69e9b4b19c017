"""Load the tables a job reads from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Files of a table for each task of a shuffle, at least.
BYTES_PER_TASK = 4 << 20
SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffled bytes for one task, also of a hot key in a join.  Rows of one key compress well:
# sorted, they take ten times as much memory or more.
SHUFFLED_BYTES = 8 << 20
TASK_SIZES = ("spark.sql.adaptive.advisoryPartitionSizeInBytes",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")


def size_shuffles(spark: SparkSession, pattern: str) -> None:
    """Let the session's shuffles have more tasks the larger the table at ``pattern`` is, so
    that one task's memory does not grow with it.  Adaptive execution joins small ones again,
    and splits hot keys, up to a size that is set here unless the session has one."""
    for name in TASK_SIZES:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(SHUFFLED_BYTES))
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(path) or [])
    tasks = -(-size // BYTES_PER_TASK)
    if tasks > int(spark.conf.get(SHUFFLE_TASKS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_TASKS, str(tasks))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` (file or folder).

    Logs are sorted whole by key, so shuffles are made ready for their size."""
    if name.endswith("_log"):
        size_shuffles(spark, table_path(base, name))
    return spark.read.parquet(table_path(base, name))


# File streams skip files that are older than the newest by more than a week, unless told otherwise.
ANY_AGE = {"maxFileAge": "36500d"}


def stream_table(spark: SparkSession, base: str, name: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base`` as a file stream.

    The source follows every ``<base>/<name>*.parquet`` entry, single files and
    Spark-written table folders alike, so a landing folder that receives new
    pieces of the table can be followed as it grows.  Files count as new whatever
    their date.
    """
    pattern = f"{base.rstrip('/')}/{name}*.parquet"
    size_shuffles(spark, pattern)
    if schema is None:
        schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)
