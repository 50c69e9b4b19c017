"""Intermediate tables and shared files of the text jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path for one run of ``name`` in the folder that all executors share.

    It names its file system, which Python workers could not tell from a bare path.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/text-{name}-{uuid.uuid4().hex}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read back.

    A lost executor then costs no recomputation, several readers share one
    computation, and generated row numbers stay what they were.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a unique number for every row, and that column's name."""
    row = free_name(df, "row_number")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name), row


def chosen_by_hash(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """About ``n`` rows, chosen by a hash of their ids: the same ones each time.  Rows of equal ids stay together."""
    share = n / max(df.select(id_col).count(), 1)
    return df if share >= 1 else df.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < int(share * (1 << 40)))


def sample_by_hash(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """As ``chosen_by_hash``, but never over twice as many rows."""
    return chosen_by_hash(df, id_col, n).limit(2 * n)
