"""What a consumer group still has to read, without reading the rest."""

from pyspark.sql import functions as F

from keyroute.plans import offsets
from keyroute.sources.tables import read_table

COMMITS = "group_id string, topic string, partition int, committed_offset bigint"


def test_partitions_without_a_commit_are_read_whole(spark):
    log = spark.createDataFrame([(t, p, o) for t in ("a", "b", None) for p in (0, 1, None) for o in range(4)],
                                "topic string, partition int, offset bigint")
    commits = spark.createDataFrame([("g", "a", 0, 2), ("g", "b", 1, 4), ("g", "b", 0, None), ("other", "a", 1, 3)], COMMITS)
    found = {tuple(r) for r in offsets.pending_records(log, commits, "g").collect()}
    read_before = {("a", 0, 0), ("a", 0, 1)} | {("b", 1, o) for o in range(4)}
    assert found == {tuple(r) for r in log.collect()} - read_before
    assert offsets.pending_records(log, commits, "new group").count() == log.count()


def test_many_partitions(spark):
    log = spark.range(6000).selectExpr("'a' AS topic", "CAST(id % 2000 AS INT) AS partition", "id div 2000 AS offset")
    commits = spark.range(2000).selectExpr("'g' AS group_id", "'a' AS topic", "CAST(id AS INT) AS partition",
                                           "1L AS committed_offset")
    assert offsets.pending_records(log, commits, "g").count() == 4000


def test_old_files_are_skipped(spark, sf_mid, workdir):
    """Over files sorted by partition and offset, the scan itself drops those that the group has read."""
    log = read_table(spark, sf_mid, "order_log")
    (log.repartitionByRange(32, "partition", "offset").sortWithinPartitions("partition", "offset")
     .write.parquet(f"{workdir}/order_log.parquet"))
    ends = (log.groupBy("topic", "partition").agg(F.max("offset").alias("committed_offset"))
            .withColumn("group_id", F.lit("g")))
    stored = spark.read.parquet(f"{workdir}/order_log.parquet")
    assert offsets.pending_records(stored, ends, "g").distinct().count() == ends.count()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scans
    try:
        pending = offsets.pending_records(stored, ends, "g")
        pending.collect()
        scan = pending._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() < log.count() / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
