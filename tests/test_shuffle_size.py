"""The memory of one task must not grow with the log that is read."""

from pyspark.sql import functions as F

from keyroute.plans.enrichment import snapshot_asof_diff
from keyroute.sources import tables

EXACT = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def test_larger_logs_are_dealt_to_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 1000)
    try:
        for name, value in EXACT.items():  # so that small partitions stay apart
            spark.conf.set(name, value)
        keys = tables.read_table(spark, sf_small, "order_log").groupBy("key").count()
        assert keys.select(F.spark_partition_id()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name in (*EXACT, tables.SHUFFLE_TASKS):
            spark.conf.unset(name)


def test_orders_of_a_hot_key_are_joined_in_several_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "SHUFFLED_BYTES", 2000)
    names = (*tables.TASK_SIZES, "spark.sql.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    orders = spark.range(0, 40000, 1, 8).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("key"), "id")
    orders.write.parquet(f"{workdir}/order_log.parquet")
    spark.range(40000).withColumnRenamed("id", "key").write.parquet(f"{workdir}/products")
    try:
        for name in tables.TASK_SIZES:
            spark.conf.unset(name)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = tables.read_table(spark, workdir, "order_log").join(spark.read.parquet(f"{workdir}/products"), "key")
        assert len(joined.collect()) == 40000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_orders_are_compared_with_the_snapshot_without_sorting_them(spark, sf_small):
    plan = snapshot_asof_diff(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
