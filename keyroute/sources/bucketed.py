"""Tables in buckets by key, of which a merge rewrites only those that change.

Each version is a folder ``<path>/version=<name>/bucket=<n>`` with just the buckets
that changed in it; a bucket's newest folder is current.  No file is ever altered, so
every version stays readable, and a merge that fails leaves the table as it was.
A version counts once its ``_SUCCESS`` file exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64


class BucketedTable:
    """A table of ``schema``, which has the columns ``key`` and ``value``; versions sort by name.

    A deleted key keeps a row with a null ``value`` until its bucket changes again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, n_buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.n_buckets = spark, path, schema, n_buckets

    def bucket(self, key: str = "key") -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.n_buckets)).cast("int")

    def folders(self, version: str | None = None) -> dict[int, str]:
        """The folder of every bucket that has rows, as of ``version`` or now."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*/*")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = sorted(str(f.getPath()).rsplit("/", 2)[1:] for f in files)
        done = {v for v, name in names if name == "_SUCCESS" and (version is None or v <= f"version={version}")}
        return {int(name.removeprefix("bucket=")): f"{self.path}/{v}/{name}" for v, name in names
                if v in done and name.startswith("bucket=")}

    def read(self, buckets: set[int] | None = None, version: str | None = None) -> DataFrame:
        """The live rows, of some buckets only if ``buckets`` names them."""
        paths = [path for n, path in self.folders(version).items() if buckets is None or n in buckets]
        found = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return found.filter("value IS NOT NULL")

    def merge(self, changes: DataFrame, version: str, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write as ``version`` what ``apply`` makes of the rows and changes of every bucket with changes.

        ``apply`` returns a row for each key, with a null ``value`` for a deleted one.
        """
        touched = {r[0] for r in changes.select(self.bucket()).distinct().collect()}  # at most ``n_buckets``
        (apply(self.read(touched), changes).select(*self.schema.names, self.bucket().alias("bucket"))
         .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/version={version}"))
